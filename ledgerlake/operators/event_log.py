"""Build events for the update event log, and derive reports from them.

An event's ``details`` column is JSON. Rows with the same ``event_id`` are duplicates, and null or
malformed details are treated as empty.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    inline,
    inline_outer,
    lit,
    max_by,
    posexplode_outer,
    struct,
    to_json,
    unix_date,
    when,
    xxhash64,
)

from ledgerlake.functions.accounts import ratio
from ledgerlake.functions.json_paths import (
    parse_document,
    extract_json_text,
    extract_values,
)
from ledgerlake.functions.times import millis_between
from ledgerlake.ledger import BRONZE, SILVER
from ledgerlake.operators.ordering import with_exclusive_running_total
from ledgerlake.operators.quality import EXPECTATIONS_TYPE
from ledgerlake.operators.staging import checkpoint_rows, prepare_lookup
from ledgerlake.sources.tables import TableSpec

COMPLETED, FAILED = "COMPLETED", "FAILED"

# JSON paths of the fields in an event's details.
STATE = "update_progress.state"
ERROR = "update_progress.error"
INPUT_ROWS = "flow_progress.metrics.num_input_rows"
OUTPUT_ROWS = "flow_progress.metrics.num_output_rows"
FIRST_FILE = "flow_progress.first_file"
QUALITY = "flow_progress.data_quality"
DROPPED_ROWS = f"{QUALITY}.dropped_records"
RULE_COUNTS = f"{QUALITY}.expectations"

EVENT_LOG = TableSpec(
    "event_log",
    layer="log",
    comment="How each update ended, and how many rows passed and failed each rule.",
    columns="event_id bigint, event_time timestamp_ntz, source_id bigint, update_id bigint, "
    "table_name string, details string",
    batched=True,
)


def flow_progress() -> Column:
    """Build the struct that describes an update's status and metrics in a table event.

    Requires the columns ``first_file``, ``rows_read``, ``rows_published``, ``rows_dropped``,
    ``expectations`` and ``failed_rules``, which is empty unless the update failed.
    """
    has_failed = col("failed_rules") != ""
    return json_object(
        status=when(has_failed, FAILED).otherwise(COMPLETED),
        error=when(has_failed, concat(lit("rows break "), "failed_rules")),
        first_file=col("first_file"),
        metrics=json_object(
            num_input_rows=col("rows_read"), num_output_rows=col("rows_published")
        ),
        data_quality=json_object(
            dropped_records=col("rows_dropped"), expectations=col("expectations")
        ),
    )


def build_update_events(
    updates: DataFrame,
    table_name: str = SILVER.name,
    source_id: int = 0,
    batch_id: int = 0,
) -> DataFrame:
    """Build two events per update: the table's :func:`flow_progress`, then the update's final state.

    ``updates`` must also have ``update_id`` and ``ingested_at``. Event IDs and timestamps are derived
    from the update and batch, so replaying a batch produces duplicates rather than new events.
    """
    flow = flow_progress()
    update_progress = json_object(state=flow["status"], error=flow["error"])
    events = array(
        json_object(
            table_name=lit(table_name), details=to_json(json_object(flow_progress=flow))
        ),
        json_object(
            table_name=lit(None),
            details=to_json(json_object(update_progress=update_progress)),
        ),
    )
    return updates.select("ingested_at", "update_id", inline(events)).select(
        xxhash64(
            lit(source_id), lit(batch_id), "update_id", "table_name", "details"
        ).alias("event_id"),
        col("ingested_at").alias("event_time"),
        lit(source_id).cast("long").alias("source_id"),
        "update_id",
        "table_name",
        "details",
    )


def filter_table_events(events: DataFrame, table_name: str = SILVER.name) -> DataFrame:
    """Return the events logged for the given table."""
    return events.filter(col("table_name") == table_name)


def with_details(events: DataFrame, **fields: tuple[str, str]) -> DataFrame:
    """Parse ``details`` once and replace it with one column per field, each specified as ``(path, type)``."""
    parsed = events.withColumn("_document", parse_document(col("details")))
    # The generator blocks predicate pushdown, so downstream filters don't parse the JSON again.
    values = inline_outer(
        array(extract_values(col("details"), col("_document"), fields))
    )
    return parsed.select(
        *(name for name in events.columns if name != "details"), values
    )


def get_write_events(events: DataFrame) -> DataFrame:
    """Return the events that report rows written to a table, without the ``details`` column."""
    return with_details(events, rows=(OUTPUT_ROWS, "long")).filter(col("rows") > 0)


def sort_newest_first(events: DataFrame) -> DataFrame:
    """Sort by time, descending. The ID breaks ties and lets Spark split a skewed timestamp across partitions."""
    return events.orderBy(desc("event_time"), desc("event_id"))


def quality_history(events: DataFrame, table_name: str = SILVER.name) -> DataFrame:
    """Return a table's log rows that have data quality metrics, newest first, with rule counts as JSON text.

    ``recency_rank`` is 1 plus the number of later rows, so rows with the same timestamp share a rank.
    """
    table_events = filter_table_events(events, table_name).withColumn(
        "text", col("details")
    )
    quality_events = with_details(table_events, quality=(QUALITY, "string")).filter(
        col("quality").isNotNull()
    )
    expectations = extract_json_text(col("text"), RULE_COUNTS).alias("expectations")
    history = checkpoint_rows(
        quality_events.select("event_id", "event_time", expectations)
    )
    counts_by_time = history.groupBy("event_time").count()
    cumulative = with_exclusive_running_total(
        counts_by_time, "later", col("count"), order_by=[desc("event_time")]
    )
    ranks = cumulative.select("event_time", (col("later") + 1).alias("recency_rank"))
    return sort_newest_first(
        history.join(prepare_lookup(ranks), "event_time").select(
            *history.columns, "recency_rank"
        )
    )


def explode_rule_entries(events: DataFrame) -> DataFrame:
    """Explode each event's rule counts into one typed row per entry. Duplicate events produce duplicate rows."""
    entries = with_details(events, entries=(RULE_COUNTS, EXPECTATIONS_TYPE)).select(
        "*", posexplode_outer("entries").alias("rule_index", "entry")
    )
    return entries.filter(col("rule_index").isNotNull()).select(
        "event_id",
        "rule_index",
        "event_time",
        "source_id",
        "table_name",
        col("entry.name").alias("rule_name"),
        col("entry.action").alias("rule_action"),
        "entry.passed",
        "entry.failed",
    )


def get_complete_rule_entries(
    events: DataFrame, table_name: str = SILVER.name
) -> DataFrame:
    """Return a table's :func:`explode_rule_entries` rows where the name and both counts are non-null."""
    return explode_rule_entries(filter_table_events(events, table_name)).dropna(
        subset=["rule_name", "passed", "failed"]
    )


def failure_rate(passed: Column, failed: Column) -> Column:
    """Return the fraction of rows that failed, or null if no rows were evaluated."""
    return ratio(failed, passed.cast("double") + failed)


def flatten_rule_metrics(events: DataFrame) -> DataFrame:
    """Flatten the log for SQL and dashboards into one row per event and rule, with its failure rate."""
    rate = failure_rate(col("passed"), col("failed"))
    return explode_rule_entries(events).distinct().withColumn("failure_rate", rate)


def failure_trend(events: DataFrame, table_name: str = SILVER.name) -> DataFrame:
    """Compute each rule's daily failure rate per source, along with its rate over the previous seven days."""
    prior_week = Window.partitionBy("source_id", "rule_name").orderBy(
        unix_date("event_date")
    )
    prior_week = prior_week.rangeBetween(-7, -1)
    daily_counts = (
        get_complete_rule_entries(events, table_name)
        .distinct()
        .groupBy(
            "source_id", "rule_name", col("event_time").cast("date").alias("event_date")
        )
        .agg(F.sum("passed").alias("passed"), F.sum("failed").alias("failed"))
    )
    return daily_counts.withColumns(
        {
            "failure_rate": failure_rate(col("passed"), col("failed")),
            "prior_week_rate": failure_rate(
                F.sum("passed").over(prior_week), F.sum("failed").over(prior_week)
            ),
        }
    )


def summarize_runs(
    events: DataFrame, bronze_name: str = BRONZE.name, silver_name: str = SILVER.name
) -> DataFrame:
    """Return one row per logged update with its timing, last known state, and written and dropped row counts."""
    parsed = with_details(
        events,
        state=(STATE, "string"),
        rows=(OUTPUT_ROWS, "long"),
        dropped=(DROPPED_ROWS, "long"),
    )
    state_sort_key = when(col("state").isNotNull(), struct("event_time", "event_id"))

    def sum_metric(metric: str, table_name: str) -> Column:
        return coalesce(
            F.sum(when(col("table_name") == table_name, col(metric))), lit(0)
        )

    return (
        parsed.distinct()
        .groupBy("source_id", "update_id")
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            millis_between(F.min("event_time"), F.max("event_time")).alias(
                "duration_ms"
            ),
            max_by("state", state_sort_key).alias("final_state"),
            sum_metric("rows", bronze_name).alias("bronze_rows"),
            sum_metric("rows", silver_name).alias("silver_rows"),
            sum_metric("dropped", silver_name).alias("dropped_rows"),
        )
    )


def get_update_outcomes(events: DataFrame) -> DataFrame:
    """Parse :func:`build_update_events` output into each update's outcome, row counts, error and first file."""
    count_paths = {
        "rows_read": INPUT_ROWS,
        "rows_published": OUTPUT_ROWS,
        "rows_dropped": DROPPED_ROWS,
    }
    string_fields = {"error": (ERROR, "string"), "first_file": (FIRST_FILE, "string")}
    parsed = with_details(
        events,
        **string_fields,
        **{name: (path, "long") for name, path in count_paths.items()},
    )
    return parsed.groupBy("update_id", col("event_time").alias("ingested_at")).agg(
        when(count("error") > 0, "failed").otherwise("published").alias("outcome"),
        *(F.sum(name).alias(name) for name in count_paths),
        *(F.max(name).alias(name) for name in string_fields),
    )


def find_outages(events: DataFrame) -> DataFrame:
    """Find each streak of consecutive failed updates per source, with its recovery time, if any."""
    terminal_events = (
        with_details(
            events.select("source_id", "event_time", "event_id", "details"),
            state=(STATE, "string"),
        )
        .filter(col("state").isin(FAILED, COMPLETED))
        .distinct()
    )
    is_completed = col("state") == COMPLETED
    # Gaps and islands: consecutive failures and the next success share the same count of prior successes.
    numbered = with_exclusive_running_total(
        terminal_events,
        "successes",
        is_completed.cast("int"),
        ["event_time", "event_id"],
        partition_by=["source_id"],
    )
    started_at = F.min("event_time")
    recovered_at = F.max(when(is_completed, col("event_time")))
    return (
        numbered.groupBy("source_id", "successes")
        .agg(
            F.min(struct("event_time", "event_id"))["event_id"].alias("first_event_id"),
            started_at.alias("started_at"),
            count_if(~is_completed).alias("failures"),
            recovered_at.alias("recovered_at"),
            millis_between(started_at, recovered_at).alias("outage_ms"),
        )
        .filter(col("failures") > 0)
        .drop("successes")
    )


def json_object(**fields: Column) -> Column:
    """Build a struct that ``to_json`` serializes as an object with the given fields, omitting nulls."""
    return struct(*(value.alias(name) for name, value in fields.items()))
