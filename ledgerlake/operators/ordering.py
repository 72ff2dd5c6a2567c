"""Distributed running totals for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from ledgerlake.operators.staging import checkpoint_rows


def with_exclusive_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over the preceding rows in each row's group.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned evenly
    regardless of group size; each partition computes a local running sum and adds an offset from the
    preceding partitions. With an amount of 1, the result is a zero-based row index.
    """
    repartitioned = df.withColumn("_amount", amount).repartitionByRange(
        *partition_by, *order_by
    )
    # Range boundaries are sampled, so checkpoint to keep the partitions stable after an executor loss.
    checkpointed = checkpoint_rows(
        repartitioned.withColumn("_slice", spark_partition_id())
    )
    join_key = struct(*partition_by, "_slice").alias("_part")

    # This window has one row per range partition, so it is small even if Spark warns that it is unpartitioned.
    offset_window = Window.partitionBy(*partition_by).orderBy("_slice")
    offsets = (
        checkpointed.groupBy(*partition_by, "_slice")
        .agg(F.sum("_amount").alias("_amount"))
        .select(join_key, _exclusive_running_sum(offset_window).alias("_carried"))
        .filter(col("_carried") != 0)
    )
    local_window = Window.partitionBy(*partition_by, "_slice").orderBy(*order_by)
    return (
        checkpointed.select(
            "*", join_key, _exclusive_running_sum(local_window).alias(output_col)
        )
        # Safe to broadcast: at most one offset per partition, as only its first group can start in an earlier one.
        .join(broadcast(offsets), "_part", "left").select(
            *df.columns,
            (col(output_col) + coalesce("_carried", lit(0))).alias(output_col)
        )
    )


def _exclusive_running_sum(window: WindowSpec) -> Column:
    return coalesce(
        F.sum("_amount").over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
