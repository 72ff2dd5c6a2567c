"""Mix sources to target weights with exact token counts, using only DataFrame operations.

Each document gets a pseudo-random hash key. Each source is range-partitioned and sorted by that key,
prefix sums give each document's offset within the source, and the source is truncated at its token budget.
A budget larger than the source is filled with full epochs first.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ledgerlake.llm.columns import (
    first_words,
    unpack_row,
    text_or_empty,
    pack_row,
    words,
)
from ledgerlake.operators.staging import checkpoint_rows, prevent_broadcast

_RANGES_PER_PARTITION = 16


def word_count() -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.size(words(text_or_empty())).cast("long")


def with_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column to ``sources``, which has one row per source with ``source_size`` and ``weight``.

    The total budget, ``share`` times the combined source size, is split by weight. Each target is capped at
    ``max_epochs`` times its source's size; the excess is redistributed by weight until none exceeds its cap.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = cap < weight * scale
        remaining_budget = F.sum("source_size") * float(share) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = next_scale


def allocate_tokens(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many tokens each document contributes to a mix. ``weights`` maps ``source`` to ``weight``.

    Every row is returned with its ``size``, its source's ``source_size`` and ``target`` (see
    :func:`with_source_targets`), and ``taken``, its token count across all epochs. These overwrite input columns
    of the same name. Per source, ``taken`` sums to the rounded target and at most one document is truncated.
    The result depends only on ``doc_id``, the sizes and ``seed``, not on partitioning or row order.

    A null source is treated as its own source. A source with a missing, null or negative weight contributes
    nothing, and duplicate weight rows are summed. A null or negative size counts as 0. Rows with the same
    ``doc_id``, including null, sort together and are each counted. Empty input produces empty output.
    """
    n_ranges = _RANGES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key = xxhash64(lit(seed), "doc_id")
    # Keys are uniform, so their leading bits give balanced ranges without sampling, even with skewed sources.
    key_range = shiftright(key, 64 - n_ranges.bit_length())
    # Wrap the source in a struct to make the join key null-safe.
    source = struct(col("source").cast("string").alias("name")).alias("source")
    size = greatest(size.cast("long"), lit(0))
    keyed = docs.select(
        pack_row(),
        source,
        key.alias("key"),
        key_range.alias("key_range"),
        size.alias("size"),
    )

    ranges = checkpoint_rows(
        keyed.groupBy("source", "key_range").agg(F.sum("size").alias("size"))
    )
    sizes = ranges.select("source", "size", lit(0.0).alias("weight"))
    sources = sizes.union(
        weights.select(source, lit(0), greatest(col("weight").cast("double"), lit(0.0)))
    )
    sources = sources.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum("weight").alias("weight")
    )
    offsets = ranges.select(
        "source",
        "key_range",
        _cumulative_size_before(["source"], ["key_range"]).alias("range_offset"),
    )
    offsets = offsets.join(
        prevent_broadcast(
            with_source_targets(checkpoint_rows(sources), share, max_epochs)
        ),
        "source",
    )

    joined = keyed.join(prevent_broadcast(offsets), ["source", "key_range"])
    offset = col("range_offset") + _cumulative_size_before(
        ["source", "key_range"], ["key", "size"]
    )
    budget = least(
        F.round("target"), floor(col("source_size") * float(max_epochs))
    ).cast("long")
    epoch_size = greatest("source_size", lit(1))
    partial_epoch_tokens = least(
        col("size"), greatest(budget % epoch_size - offset, lit(0))
    )
    taken = (
        call_function("div", budget, epoch_size) * col("size") + partial_epoch_tokens
    )
    return unpack_row(
        joined,
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        taken=taken,
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed corpus, budgeted in words, with one row per document and zero-based ``epoch`` it appears in.

    The document that exhausts a source's budget has its ``text`` truncated after the last allocated word. Texts
    that are null or have no words are excluded. See :func:`allocate_tokens` for the other edge cases.
    """
    packed = docs.select(pack_row(), "doc_id", "source", word_count().alias("size"))
    allocations = allocate_tokens(
        packed, weights, col("size"), share, max_epochs, seed
    ).filter("taken > 0")
    exploded = allocations.withColumn(
        "epoch", explode(sequence(lit(0), expr("int((taken - 1) div size)")))
    )
    remaining = col("taken") - col("epoch") * col("size")
    text = when(
        remaining < col("size"), first_words(col("row.text"), remaining)
    ).otherwise(col("row.text"))
    return unpack_row(exploded, text=text, epoch=col("epoch"))


def _cumulative_size_before(partition_by: list[str], order_by: list[str]) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - col("size")
