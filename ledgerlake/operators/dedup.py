"""Deduplicate by key, keeping the first or last row in a given order.

These use aggregations rather than window functions to handle skew: partial aggregation reduces each key
to one row per task, so a hot key costs no more than any other. Null keys are treated as equal.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key. The remaining columns break ties, so the result is deterministic."""
    return _deduplicate_by_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key."""
    return _deduplicate_by_key(df, keys, order_by, F.max)


def first_per_new_key(
    df: DataFrame, existing: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key that is not in ``existing``.

    Existing keys are added to the aggregation as sentinel rows that sort first, so a single shuffle
    performs both the deduplication and a null-safe anti-join.
    """
    existing_keys = existing.select(*keys, lit(False).alias("_new"))
    candidates = df.withColumn("_new", lit(True)).unionByName(
        existing_keys, allowMissingColumns=True
    )
    return (
        first_per_key(candidates, keys, ["_new", *order_by]).filter("_new").drop("_new")
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    sort_key = struct(*(name for name in order_by if name not in keys), *other_cols)
    return (
        df.groupBy(*keys)
        .agg(agg_func(sort_key).alias("_row"))
        .select(*keys, "_row.*")
        .select(*df.columns)
    )
