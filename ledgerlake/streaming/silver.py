"""The silver layer: typed, deduplicated balances that passed the quality rules."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    struct,
    transform,
    when,
)

from ledgerlake.ledger import (
    CURRENT_LAYOUT,
    KEY,
    SILVER,
    Layout,
    ledger_rules,
    with_typed_fields,
)
from ledgerlake.operators.changes import read_changes
from ledgerlake.operators.dedup import first_per_key, first_per_new_key
from ledgerlake.operators.event_log import (
    EVENT_LOG,
    get_write_events,
    build_update_events,
    get_update_outcomes,
)
from ledgerlake.operators.gating import find_sequential_failures, is_key_only_rule
from ledgerlake.operators.quality import (
    DROP,
    EXPECTATIONS_TYPE,
    FAIL,
    SCREEN,
    Rule,
    broken_rules,
    expectations,
    passes_all_rules,
    evaluate_updates,
    warn_failed_updates,
    filter_rules_by_action,
    empty_expectations,
)
from ledgerlake.operators.staging import checkpoint_rows, apply_join_hint
from ledgerlake.session import ANSI_SETTING, bounded_tasks
from ledgerlake.sources.tables import BATCH_ID, SplitTables, Warehouse
from ledgerlake.streaming.bronze import Bronze
from ledgerlake.streaming.first_seen import read_prior_candidates
from ledgerlake.streaming.runner import run_available_now

SILVER_SPEC = replace(
    SILVER,
    columns=f"{SILVER.columns}, update_id bigint, bronze_ingested_at timestamp_ntz",
    batched=True,
)

QUARANTINE_SPEC = replace(
    SILVER_SPEC,
    name="silver_quarantine",
    comment="First rows that broke a drop rule. They keep their keys, so later copies stay out too.",
    columns=f"{SILVER_SPEC.columns}, broken_rules string",
)

_UPDATE_KEYS = ["ingested_at", "update_id"]
_ORDER_COLUMNS = ["ingested_at", "position"]


class SilverLoad:
    """Incrementally loads new bronze rows into the silver table.

    Rows that violate a screen rule are filtered out first. The rest are deduplicated across all runs, keeping
    the first row per key. If a retained row violates a fail rule, its update publishes nothing and reserves
    no keys, and later updates still load. Otherwise the drop rules route each retained row to silver or to
    quarantine. Division by zero or a failed cast in a rule counts as a violation for that row. Counts are
    logged for every update.

    A micro-batch may hold any number of complete updates, so a backlog takes one shuffle. Each table is
    partitioned by batch, so replaying a batch after a crash duplicates no rows or events. Batches are
    subpartitioned by quarter, so an update scans only its own quarters for existing rows.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        rules: Sequence[Rule] | None = None,
        layout: Layout = CURRENT_LAYOUT,
        source_id: int = 0,
    ):
        self.rules = ledger_rules() if rules is None else rules
        self.layout = layout
        self.source_id = source_id
        self._survivors = SplitTables(warehouse, SILVER_SPEC, QUARANTINE_SPEC)
        self.table = self._survivors.kept
        self.quarantine = self._survivors.others
        self.events = warehouse.table(EVENT_LOG)

    def run(
        self,
        bronze: Bronze,
        after_rows: Callable[[int], None] | None = None,
        listener: Callable[[DataFrame, int], None] | None = None,
    ) -> DataFrame:
        """Load the new updates and return their :meth:`outcomes`.

        ``after_rows`` is called with each batch's id once its rows are written, and ``listener`` with the
        per-update counts and the batch id. If either raises, the next run replays the batch.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A stream has its own session. Rules are only applied to plans derived from its rows.
            batch_df.sparkSession.conf.set(ANSI_SETTING, "false")
            rows = with_typed_fields(batch_df, self.layout).select(
                *self.table.columns, "position"
            )
            eligible = rows.filter(
                passes_all_rules(filter_rules_by_action(self.rules, SCREEN))
            )
            results = self._judge(rows, eligible, batch_id)
            failed_ids = results.filter("failed_rules <> ''").select("update_id")
            accepted, rejected = eligible, eligible.limit(0)
            if failure_count := failed_ids.count():
                failed_ids = apply_join_hint(failed_ids)
                accepted, rejected = (
                    eligible.join(failed_ids, "update_id", how)
                    for how in ("left_anti", "left_semi")
                )
            row_count = results.agg(F.sum("row_count")).first()[0] or 0
            self._publish(accepted, row_count, batch_id)
            if after_rows:
                after_rows(batch_id)
            with bounded_tasks(batch_df.sparkSession, row_count):
                updates = checkpoint_rows(self._count(results, rejected, batch_id))
            self.events.write_batch(
                build_update_events(
                    updates, self.table.spec.name, self.source_id, batch_id
                ),
                batch_id,
            )
            warn_failed_updates(failure_count, self.events)
            if listener:
                listener(updates, batch_id)

        # A batch is split into tasks before foreachBatch receives it, using the settings its stream started with.
        with bounded_tasks(bronze.table.spark):
            batch_ids = run_available_now(
                bronze.stream(self.layout.columns), self.table.progress(), process_batch
            )
        return get_update_outcomes(
            self.events.scan().filter(col(BATCH_ID).isin(batch_ids))
        )

    def outcomes(self) -> DataFrame:
        """Return one row per loaded update, with its status (published or failed), row counts and any error."""
        return get_update_outcomes(self.events.read())

    def changes(
        self, since: datetime | int | None = None, until: datetime | int | None = None
    ) -> DataFrame:
        """Return the rows added by the commits from ``since`` up to ``until``, each a timestamp or a version."""
        commits = get_write_events(self.events.scan()).select(
            BATCH_ID, col("event_time").alias("ingested_at")
        )
        return read_changes(self.table, commits, since, until)

    def rows_of(self, events: DataFrame) -> DataFrame:
        """Return the rows published in the batch range of ``events``, reading only those partitions."""
        min_batch_id, max_batch_id = events.agg(
            F.min(BATCH_ID), F.max(BATCH_ID)
        ).first()
        return (
            self.table.scan()
            .filter(col(BATCH_ID).between(min_batch_id, max_batch_id))
            .select(*self.table.columns)
        )

    def _claimed_near(self, rows: DataFrame, batch_id: int) -> DataFrame:
        return read_prior_candidates(rows, batch_id, self.table, self.quarantine)

    def _judge(self, rows: DataFrame, eligible: DataFrame, batch_id: int) -> DataFrame:
        """Evaluate the rules and return one row per update, with its ``failed_rules`` and screen rule counts."""
        screen_rules = filter_rules_by_action(self.rules, SCREEN)
        fail_rules = filter_rules_by_action(self.rules, FAIL)
        screen_aggs = count_if(~passes_all_rules(screen_rules)).alias(
            "rows_screened"
        ), expectations(screen_rules).alias("screen_counts")
        # min() on strings forces a sort-based aggregation, so defer it until there is one row per file.
        file_results = evaluate_updates(
            rows, self.rules, [*_UPDATE_KEYS, "source_file"], *screen_aggs
        )
        results = checkpoint_rows(
            _aggregate_by_update(file_results, fail_rules, screen_rules)
        )
        if (
            all(is_key_only_rule(rule, rows.columns) for rule in fail_rules)
            or results.filter("violations > 0").isEmpty()
        ):
            return results
        failures = find_sequential_failures(
            eligible,
            lambda df: self._claimed_near(df, batch_id),
            fail_rules,
            _ORDER_COLUMNS,
        )
        return checkpoint_rows(
            results.drop("failed_rules")
            .join(failures, "update_id", "left")
            .fillna({"failed_rules": ""})
        )

    def _publish(self, rows: DataFrame, row_count: int, batch_id: int) -> None:
        existing = self._claimed_near(rows, batch_id)
        deduplicated = first_per_new_key(rows, existing, KEY, _ORDER_COLUMNS)
        evaluated = deduplicated.withColumn(
            "broken_rules", broken_rules(filter_rules_by_action(self.rules, DROP))
        )
        with bounded_tasks(rows.sparkSession, row_count + existing.count()):
            self._survivors.write_batch(evaluated, col("broken_rules") == "", batch_id)

    def _count(
        self, results: DataFrame, rejected: DataFrame, batch_id: int
    ) -> DataFrame:
        """Count each update's rows after deduplication. A failed update is deduplicated only within itself."""
        rules = filter_rules_by_action(self.rules, DROP, FAIL)
        deduplicated_rejects = first_per_key(
            rejected, [*KEY, "update_id"], ["position"]
        ).drop("position")
        unpublished = (
            deduplicated_rejects.unionByName(
                self.quarantine.read_batch(batch_id).drop("broken_rules")
            )
            .groupBy("update_id")
            .agg(
                count("*").alias("rows_unpublished"),
                expectations(rules).alias("expectations"),
            )
        )
        # Published rows passed every rule, so counting them is enough.
        published = (
            self.table.read_batch(batch_id)
            .groupBy("update_id")
            .agg(count("*").alias("rows_published"))
        )
        rule_counts = transform(
            coalesce("expectations", empty_expectations(rules)),
            lambda rule: rule.withField(
                "passed", rule["passed"] + col("rows_published")
            ),
        )
        counts = {
            "rows_read": col("row_count"),
            "rows_dropped": expr(
                "if(failed_rules = '', rows_unpublished + rows_screened, 0)"
            ),
            "expectations": concat("screen_counts", rule_counts),
        }
        return (
            results.join(published, "update_id", "left")
            .join(unpublished, "update_id", "left")
            .fillna({"rows_published": 0, "rows_unpublished": 0})
            .withColumns(counts)
        )


def _aggregate_by_update(
    file_results: DataFrame, fail_rules: Sequence[Rule], screen_rules: Sequence[Rule]
) -> DataFrame:
    """Aggregate per-file validation results into one row per update."""
    delimited_names = concat(lit(","), "failed_rules", lit(","))
    failed_names = (
        when(bool_or(delimited_names.contains(f",{rule.name},")), rule.name)
        for rule in fail_rules
    )
    counts = (col("screen_counts")[index] for index in range(len(screen_rules)))
    screen_totals = (
        struct(
            lit(rule.name),
            lit(rule.action),
            F.sum(rule_counts["passed"]),
            F.sum(rule_counts["failed"]),
        )
        for rule, rule_counts in zip(screen_rules, counts)
    )
    return file_results.groupBy(*_UPDATE_KEYS).agg(
        F.min("source_file").alias("first_file"),
        concat_ws(",", *failed_names).alias("failed_rules"),
        array(*screen_totals).cast(EXPECTATIONS_TYPE).alias("screen_counts"),
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "violations", "rows_screened")
        ),
    )
