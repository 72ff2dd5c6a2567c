"""Helpers for materializing reused intermediate results and avoiding shuffles of large tables."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    nvl,
    octet_length,
    pmod,
    struct,
)
from pyspark.sql.types import BooleanType, DatetimeType, NumericType, StructField

from ledgerlake.sources.storage import create_scratch_folder, get_shared_folder

BROADCAST_LIMIT_SETTING = "spark.ledgerlake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

_BYTES_PER_FIELD = 16
_NUM_HASH_BUCKETS = 2**20


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder. Use instead of :func:`checkpoint_rows` in loops.

    A checkpoint inherits Spark's size estimate. Estimates multiply at every join, and after a dozen
    iterations they have so many digits that planning stalls. A Parquet table reports its actual size.
    All iterations of a loop should use the same scratch folder as ``parent_dir``.
    """
    path = (
        f"{parent_dir}/{uuid.uuid4().hex}"
        if parent_dir
        else create_scratch_folder(df.sparkSession)
    )
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a per-key aggregate and hint it with :func:`apply_join_hint` for joining to a large table."""
    return apply_join_hint(checkpoint_rows(df))


def apply_join_hint(checkpointed_df: DataFrame) -> DataFrame:
    """Estimate the size of a :func:`checkpoint_rows` result and choose a hint for a potentially skewed join.

    Up to ``spark.ledgerlake.broadcastLimitBytes`` it is broadcast, which avoids shuffling the large side.
    Above that both sides are shuffled and adaptive query execution splits the skewed partitions, which
    it can't do when one side comes directly from an aggregation on the join key.
    """
    size_bytes = (
        checkpointed_df.agg(
            F.sum(sum(map(_estimate_field_bytes, checkpointed_df.schema)))
        ).first()[0]
        or 0
    )
    limit_bytes = int(
        checkpointed_df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    return (
        broadcast(checkpointed_df)
        if size_bytes <= limit_bytes
        else prevent_broadcast(checkpointed_df)
    )


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that ``df`` is not broadcast.

    Spark estimates a scan from its size on disk, and ledger keys compress so well that millions of rows
    can fall under the broadcast threshold.
    """
    return df.hint("merge")


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters from recomputing the expensive ``columns``.

    Spark pushes a filter through a projection by inlining the expression of every column it references.
    It doesn't push a filter through the generator that produces these columns.
    """
    exploded_df = df.withColumn("_once", explode(array(struct(*columns))))
    return exploded_df.withColumns({name: col("_once")[name] for name in columns}).drop(
        "_once"
    )


def prefilter_by_hash(
    existing_df: DataFrame, incoming_df: DataFrame, *keys: Column
) -> DataFrame:
    """Filter ``existing_df``, without shuffling it, to the rows whose ``keys`` may appear in ``incoming_df``.

    Keys are hashed into 2^20 buckets and the occupied buckets are broadcast: at most about a million
    integers, regardless of input size. False positives increase as more buckets are occupied.
    """
    bucket = pmod(F.hash(*keys), lit(_NUM_HASH_BUCKETS))
    incoming_buckets = incoming_df.select(bucket.alias("_slot")).distinct()
    return existing_df.join(
        broadcast(incoming_buckets), bucket == col("_slot"), "left_semi"
    )


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, BooleanType | DatetimeType | NumericType):
        return lit(_BYTES_PER_FIELD)
    return (
        nvl(octet_length(col(field.name).cast("string")), lit(0)).cast("long")
        + _BYTES_PER_FIELD
    )
