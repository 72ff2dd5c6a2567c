"""Data profiling of raw text and cleaned amounts, used to detect drift and design quality rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    percentile_approx,
    row_number,
    sequence,
    shiftright,
    trim,
    when,
    xxhash64,
)

from ledgerlake.functions.accounts import account_class, ratio
from ledgerlake.functions.parsing import MONEY, value_pattern
from ledgerlake.ledger import KEY, RAW_KEY, RAW_TEXT_COLUMNS, UPDATE_KEY
from ledgerlake.operators.staging import checkpoint_rows, apply_join_hint
from ledgerlake.session import bounded_tasks

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8 percent.
_SKETCH_BITS = 14

# Below this magnitude, every amount with cent precision maps to a distinct double.
_MAX_EXACT_AMOUNT = 10**13


def profile_columns(
    raw: DataFrame, columns: Sequence[str] = RAW_TEXT_COLUMNS
) -> DataFrame:
    """Return row, null, blank and exact distinct counts, and min/max lengths, per update and text column."""
    value, frequency = col("value"), col("count")
    grouped = raw.unpivot(UPDATE_KEY, list(columns), "column_name", "value").groupBy(
        *UPDATE_KEY, "column_name", "value"
    )
    profile = (
        grouped.count()
        .groupBy(*UPDATE_KEY, "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
            F.sum(when(trim(value) == "", frequency).otherwise(0)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
        )
    )
    # Bound the task size: each task holds every distinct value it sees, and amounts have high cardinality.
    with bounded_tasks(raw.sparkSession, raw.count() * len(columns)):
        return checkpoint_rows(profile)


def profile_value_patterns(
    raw: DataFrame, columns: Sequence[str] = (*RAW_KEY, "vl_saldo_final")
) -> DataFrame:
    """Return row and file counts, with an example, per column, ingestion year and :func:`value_pattern`."""
    group_keys = ["column_name", "ingest_year", "shape"]
    return (
        raw.withColumn("ingest_year", F.year("ingested_at"))
        .unpivot(["ingest_year", "source_file"], list(columns), "column_name", "value")
        .filter(col("value").isNotNull())
        .withColumn("shape", value_pattern(col("value")))
        # Each file has few patterns, so pre-aggregating by file keeps the shuffle small.
        .groupBy("source_file", *group_keys)
        .agg(F.count("*").alias("count"), F.min("value").alias("value"))
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("file_count"),
            F.min("value").alias("example"),
        )
    )


def estimate_key_counts(raw: DataFrame) -> DataFrame:
    """Count rows and estimate distinct entities, keys and cumulative keys per update, in a single scan."""
    # xxhash64 skips nulls, so also hash a null flag for each key column.
    key_hash = xxhash64(*RAW_KEY, *(col(name).isNull() for name in RAW_KEY))
    entity_hash = when(col("reg_ans").isNotNull(), xxhash64("reg_ans"))
    updates = checkpoint_rows(
        raw.groupBy(*UPDATE_KEY)
        .agg(
            F.count("*").alias("row_count"),
            hll_sketch_estimate(hll_sketch_agg(entity_hash, _SKETCH_BITS)).alias(
                "approx_entities"
            ),
            hll_sketch_agg(key_hash, _SKETCH_BITS).alias("keys"),
        )
        .withColumn("year", F.year("ingested_at"))
    )
    # Seed each year with the sketches of all prior years so the cumulative window can be partitioned by year.
    year = col("year")
    max_year = updates.agg(F.max("year")).scalar()
    seed_sketches = (
        updates.filter(year < max_year)
        .groupBy("year")
        .agg(hll_union_agg("keys").alias("keys"))
        .withColumn("year", explode(sequence(year + 1, max_year)))
    )
    cumulative_sketch = hll_union_agg("keys").over(
        Window.partitionBy("year").orderBy(asc_nulls_first("ingested_at"))
    )
    return (
        updates.unionByName(seed_sketches, allowMissingColumns=True)
        .withColumn("approx_keys", hll_sketch_estimate("keys"))
        .withColumn("approx_keys_so_far", hll_sketch_estimate(cumulative_sketch))
        .filter(col("row_count").isNotNull())
        .drop("keys", "year")
    )


def balance_quantiles(balances: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Return exact min/max balances and approximate quantiles per period and account class.

    Every quantile is an actual balance, with a relative rank error of at most 1/accuracy. Spark's sketch
    stores doubles, which lose cent precision for very large amounts, so a second scan recovers those
    exact values. That scan's filter skips nearly all other rows.
    """
    group_keys = ["period_date", "account_class"]
    balance = col("closing_balance")
    classified = balances.withColumn(
        "account_class", account_class(col("account_code"))
    )
    stats = checkpoint_rows(
        classified.groupBy(*group_keys).agg(
            F.count("*").alias("row_count"),
            F.min(balance).alias("min_balance"),
            F.max(balance).alias("max_balance"),
            percentile_approx(
                balance.cast("double"), list(QUANTILES.values()), accuracy
            ).alias("estimates"),
        )
    )
    estimates = {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
    large_quantiles = (
        classified.filter(
            (balance >= _MAX_EXACT_AMOUNT) | (balance <= -_MAX_EXACT_AMOUNT)
        )
        .join(apply_join_hint(stats.select(*group_keys, "estimates")), group_keys)
        .groupBy(*group_keys)
        .agg(
            *(
                F.min(when(balance.cast("double") == estimate, balance)).alias(name)
                for name, estimate in estimates.items()
            )
        )
    )
    decimal_quantiles = {
        name: coalesce(name, estimate.try_cast(MONEY))
        for name, estimate in estimates.items()
    }
    return (
        stats.join(large_quantiles, group_keys, "left")
        .withColumns(decimal_quantiles)
        .drop("estimates")
    )


def find_balance_outliers(
    balances: DataFrame, factor: int = 20, min_rows: int = 5
) -> DataFrame:
    """Return balances whose magnitude exceeds ``factor`` times the median magnitude for their entity and account.

    Zero balances are ignored. A series has at most one row per day, so its window stays small regardless
    of entity size.
    """
    magnitude = F.abs("closing_balance")
    median = col("typical_balance")
    account_window = Window.partitionBy("entity_id", "account_code")
    rank_window = account_window.orderBy(magnitude)
    series_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_median = col("place") == lower_median_rank(col("series_rows"))
    return (
        balances.filter(col("closing_balance") != 0)
        .select(*KEY, "closing_balance")
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "series_rows": F.count("*").over(series_window),
            }
        )
        .filter(col("series_rows") >= min_rows)
        .withColumn(
            "typical_balance", F.max(when(is_median, magnitude)).over(account_window)
        )
        .filter(magnitude > median * factor)
        .select(
            *KEY,
            "closing_balance",
            median,
            "series_rows",
            ratio(magnitude, median).alias("ratio")
        )
    )


def lower_median_rank(count: Column) -> Column:
    """Return the one-based rank of the median of ``count`` sorted values (the lower median for an even count)."""
    return shiftright(count + 1, 1)
