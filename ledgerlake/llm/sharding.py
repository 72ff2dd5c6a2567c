"""Size-balanced sharding by sample-based range partitioning, using only DataFrame operations.

A size-weighted sample of the keys gives quantile boundaries for many more ranges than shards. Exact range
sizes are then computed, and oversized ranges are resampled and split. Consecutive ranges make up a
shard, and a task sorts one range, so no shard has to fit into a single task.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    floor,
    from_json,
    get,
    greatest,
    lit,
    nullif,
    row_number,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ledgerlake.llm.columns import unpack_row, pack_row
from ledgerlake.operators.staging import prevent_filter_pushdown, checkpoint_rows

MAX_RANGE_SIZE = 2**30

_SAMPLES_PER_RANGE = 32
_MAX_PARTS = 128
_MEMBER_BITS = 24


def grouped_key(group: Column, member: Column) -> Column:
    """Build a hash key that keeps the members of a group adjacent while allowing large groups to be split."""
    group_bits = shiftleft(xxhash64(group), _MEMBER_BITS)
    return group_bits.bitwiseOR(shiftrightunsigned(xxhash64(member), 64 - _MEMBER_BITS))


def assign_shards(
    records: DataFrame,
    n_shards: int,
    key: Column,
    size: Column,
    tolerance: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the record's gapless position in its shard, ordered by an integer key.

    A shard's total ``size`` differs from the mean by at most ``tolerance`` times the mean or the size of the
    largest single key, whichever is greater. Only the range boundaries are collected: about ``2 * n_shards /
    tolerance`` integers or two per ``MAX_RANGE_SIZE`` of data, whichever is greater.

    Records with equal keys, such as duplicate rows, share a shard and get consecutive slots. Null keys sort
    first. A size that is null or below 1 counts as 1. With fewer keys than shards, some shards stay empty.
    Empty input returns an empty DataFrame. The new columns replace input columns of the same names.
    """
    if n_shards < 1 or tolerance <= 0:
        raise ValueError("n_shards and tolerance must be positive")
    keyed = records.select(
        pack_row(),
        coalesce(key.cast("long"), lit(-(2**63))).alias("key"),
        greatest(size.cast("long"), lit(1)).alias("size"),
    )
    sizes = checkpoint_rows(keyed.select("key", "size"))
    boundaries, ranges = [], _collect_range_stats(sizes, [])
    total_size = sum(stats.size for stats in ranges)
    size_limit = min(total_size / n_shards * tolerance, MAX_RANGE_SIZE)
    while oversized := [
        stats for stats in ranges if stats.size > size_limit and stats.low < stats.high
    ]:
        boundaries = sorted(
            {
                *boundaries,
                *_split_oversized_ranges(
                    sizes, boundaries, oversized, size_limit / 2, seed
                ),
            }
        )
        ranges = _collect_range_stats(sizes, boundaries)

    shards = {}
    slot_offsets = {}
    shard_row_counts = Counter()
    cumulative_size = 0
    for stats in ranges:
        shard = (2 * cumulative_size + stats.size) * n_shards // (2 * total_size)
        shards[stats.range], slot_offsets[stats.range] = shard, shard_row_counts[shard]
        shard_row_counts[shard] += stats.rows
        cumulative_size += stats.size
    position = row_number().over(Window.partitionBy("range").orderBy("key", "size")) - 1
    ranked = keyed.withColumn("range", _range_index(boundaries)).withColumn(
        "position", position
    )
    return unpack_row(
        ranked,
        shard=_lookup_by_range(shards).cast("int"),
        slot=_lookup_by_range(slot_offsets) + col("position"),
    )


def write_shards(sharded: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write the result of :func:`assign_shards` to a new directory, partitioned by shard (``shard=N``).

    Multiple tasks write to each shard. Each file holds consecutive slots in sorted order.
    """
    sharded.sort("shard", "slot").write.partitionBy("shard").format(file_format).save(
        path
    )


def _collect_range_stats(sizes: DataFrame, boundaries: Sequence[int]) -> list[Row]:
    """Collect the exact size, row count and min/max keys of each non-empty range, in key order."""
    ranges = sizes.groupBy(_range_index(boundaries).alias("range")).agg(
        F.sum("size").alias("size"),
        count("*").alias("rows"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
    )
    return sorted(ranges.collect())


def _split_oversized_ranges(
    sizes: DataFrame,
    boundaries: Sequence[int],
    oversized: Sequence[Row],
    target_size: float,
    seed: int,
) -> list[int]:
    """Return new boundaries that split the oversized ranges into parts of about ``target_size``.

    Records are sampled with probability proportional to size and weighted by the sampling interval, or by
    their own size if larger. A single task processes each range's sample, so a very large range is split
    into ``_MAX_PARTS`` parts first and split further in later passes.
    """
    part_counts = {
        stats.range: min(math.ceil(stats.size / target_size), _MAX_PARTS)
        for stats in oversized
    }
    interval = (
        _lookup_by_range({stats.range: stats.size for stats in oversized})
        / col("parts")
        / _SAMPLES_PER_RANGE
    )
    uniform_draw = (
        shiftrightunsigned(xxhash64("key", lit(seed), lit(len(boundaries))), 11)
        / 2.0**53
    )
    sample = (
        prevent_filter_pushdown(
            sizes.withColumn("range", _range_index(boundaries)), "range"
        )
        .withColumn("parts", nullif(_lookup_by_range(part_counts), lit(0)))
        .filter(uniform_draw * interval < col("size"))
        .groupBy("range", "parts", "key")
        .agg(F.sum(greatest("size", interval)).alias("weight"))
    )
    range_window = Window.partitionBy("range")
    ordered_window = range_window.orderBy("key")
    weighted_rank = (F.sum("weight").over(ordered_window) - col("weight")) / F.sum(
        "weight"
    ).over(range_window)
    quantiles = sample.withColumn("part", floor(weighted_rank * col("parts")))
    new_boundaries = (
        quantiles.filter("part > 0").groupBy("range", "part").agg(F.min("key"))
    )
    # Also split at each range's max key to ensure progress when the sample yields no boundary or that key is skewed.
    return [key for _, _, key in new_boundaries.collect()] + [
        stats.high for stats in oversized
    ]


def _range_index(boundaries: Sequence[int]) -> Column:
    """Count the sorted boundaries that are less than or equal to ``key``, using binary search."""
    steps = _array_literal(
        [2**power for power in reversed(range(len(boundaries).bit_length()))]
    )

    def advance(index: Column, step: Column) -> Column:
        can_advance = get(
            _array_literal(boundaries), (index + step - 1).cast("int")
        ) <= col("key")
        return when(can_advance, index + step).otherwise(index)

    return aggregate(steps, lit(0).cast("long"), advance)


def _lookup_by_range(values: dict[int, int]) -> Column:
    lookup = _array_literal(
        [values.get(index, 0) for index in range(max(values, default=0) + 1)]
    )
    return get(lookup, col("range").cast("int"))


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array literal in a single JVM call, whereas ``lit`` would make one call per element."""
    return from_json(lit(json.dumps(values)), "array<long>")
