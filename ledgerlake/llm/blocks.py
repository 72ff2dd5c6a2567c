"""Partition documents into evenly sized blocks and give each block corpus-wide aggregates for its n-grams.

A corpus has about as many n-grams as words. Shuffling them as Spark rows would move ten times the size of
the text, so they are exchanged in sorted, compressed messages at about two bytes per n-gram.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    nvl,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.llm.arrays import lengths_to_offsets, segment_ids, runs
from ledgerlake.operators.staging import checkpoint_rows, apply_join_hint

BLOCK_BYTES = 4 * 2**20
MAX_FAN_OUT = 512
REPEAT_BYTES_PER_BLOCK = BLOCK_BYTES // 4
ROW_IDENTITY = ["doc_id", "row_hash"]

_ROW_BYTES = 64
_SLOT_BITS = 26
_PARCEL = "block long, sender long, entries long, content binary"


def apply_per_block(
    function: Callable[..., Mapping], output_schema: str | StructType, *dfs: DataFrame
) -> DataFrame:
    """Apply ``function`` to each ``block`` of one or two DataFrames, passing one Arrow table per DataFrame.

    The function must return a mapping of column names to values.
    """
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_schema = to_arrow_schema(schema)

    def apply(*tables: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(dict(function(*tables)), arrow_schema)

    first, *others = (df.groupBy("block") for df in dfs)
    if others:
        return first.cogroup(*others).applyInArrow(
            lambda left, right: apply(left, right), schema
        )
    return first.applyInArrow(lambda table: apply(table), schema)


def row_hash() -> Column:
    """Hash ``doc_id`` and ``text``. Collisions occur over billions of rows, so a key must also include the id."""
    return xxhash64("doc_id", "text").alias("row_hash")


@dataclass(frozen=True)
class Corpus:
    """Documents prepared for partitioning into blocks, with their total ``size`` in bytes.

    Rows with the same ``doc_id`` and ``text`` go to the same block. Duplicates that would skew a block are
    moved to ``repeats`` and replaced in ``rows`` by one representative row, with nulls in all other columns.
    """

    rows: DataFrame
    repeats: DataFrame | None
    size: int

    @classmethod
    def of(cls, docs_df: DataFrame) -> "Corpus":
        """Add ``row_hash`` and compute the corpus size in a single scan that shuffles no text."""
        docs_df, key = docs_df.select("*", row_hash()), struct(*ROW_IDENTITY).alias(
            "key"
        )
        size = nvl(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES
        key_sizes_df = docs_df.groupBy(*ROW_IDENTITY).agg(
            F.sum(size).alias("all"), F.max(size).alias("one")
        )
        is_skewed = col("all") - col("one") > REPEAT_BYTES_PER_BLOCK
        effective_size = F.sum(when(is_skewed, col("one")).otherwise(col("all"))).alias(
            "size"
        )
        sizes_df = checkpoint_rows(
            key_sizes_df.groupBy(when(is_skewed, key).alias("key")).agg(effective_size)
        )
        total_bytes, n_skewed_keys = sizes_df.agg(F.sum("size"), F.count("key")).first()
        if not n_skewed_keys:
            return cls(docs_df, None, total_bytes or 0)
        skewed_keys_df = apply_join_hint(sizes_df.dropna().select("key.*"))
        skewed_df, unskewed_df = (
            docs_df.join(skewed_keys_df, ROW_IDENTITY, how)
            for how in ("left_semi", "left_anti")
        )
        deduplicated_df = checkpoint_rows(
            skewed_df.select(*ROW_IDENTITY, "text").distinct()
        )
        return cls(
            unskewed_df.unionByName(deduplicated_df, allowMissingColumns=True),
            skewed_df,
            total_bytes,
        )


@dataclass(frozen=True)
class Blocks:
    """A butterfly network of ``fan_out ** hops`` blocks.

    Each fingerprint is routed to its owner block in ``hops`` shuffles. Every shuffle resolves one digit of
    the block id and partially aggregates equal fingerprints, and the totals return along the same route.
    A block receives messages from at most ``fan_out`` others, so messages stay well batched at any corpus
    size, and an n-gram that occurs in every document adds at most ``fan_out`` entries to any block.
    """

    fan_out: int
    hops: int

    @classmethod
    def sized_for(
        cls, size: int, block_bytes: int = BLOCK_BYTES, max_fan_out: int = MAX_FAN_OUT
    ) -> "Blocks":
        """Size the network for ``size`` bytes at about ``block_bytes`` per block, with the fewest possible hops."""
        min_blocks = math.ceil((size or 1) / block_bytes)
        hops = next(hops for hops in count(1) if max_fan_out**hops >= min_blocks)
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**hops >= min_blocks), hops
        )

    @property
    def count(self) -> int:
        return self.fan_out**self.hops

    def deal(self, corpus: Corpus) -> DataFrame:
        """Assign each row a ``block`` by hash. Duplicate texts with different ids are spread across blocks."""
        return corpus.rows.withColumn("block", pmod("row_hash", lit(self.count)))

    def documents(self, block: pa.Table) -> tuple[pa.Table, np.ndarray]:
        """Deduplicate a block on ``doc_id`` and ``text``, returning the documents and each row's index into them.

        The output order is independent of the input order and determines each document's ``row_key``,
        which is unique across the corpus and equals the block id modulo :attr:`count`.
        """
        hashes = block["row_hash"].to_numpy()
        ids = block["doc_id"].to_numpy()
        order = np.lexsort([ids, hashes])
        starts, lengths = runs(hashes[order], ids[order])
        distinct = block.select(["block", "doc_id", "text"]).take(order[starts])
        keys = np.arange(len(distinct)) * self.count + distinct["block"].to_numpy()
        return (
            distinct.append_column("row_key", pa.array(keys)),
            segment_ids(lengths)[np.argsort(order)],
        )

    def tally(
        self,
        blocks_df: DataFrame,
        entries: Callable[[pa.Table], Sequence[np.ndarray]],
        reducers: Sequence[np.ufunc],
    ) -> DataFrame:
        """Aggregate values by fingerprint across all blocks and return the replies for :meth:`look_up`.

        ``entries`` returns a block's fingerprints, followed by one array of values per reducer.
        About 1% of fingerprints collide with another in the same slot and therefore share its totals.
        """
        width = 1 + len(reducers)

        def build_requests(block: pa.Table) -> dict:
            fingerprints, *values = entries(block)
            local_entries = np.array(
                [
                    self._slots(fingerprints),
                    *(value.astype(np.uint64) for value in values),
                ]
            )
            return self._send(
                _get_block_id(block), _reduce_by_slot(local_entries, reducers)[0], hop=1
            )

        def reduce_and_reply(requests: pa.Table) -> dict:
            reduced, inverse = _reduce_by_slot(
                _unpack(requests, width, slotted=True), reducers
            )
            return _build_replies(requests, reduced[1:, inverse])

        def relay_replies(requests: pa.Table, replies: pa.Table) -> dict:
            inverse = np.unique(
                _unpack(requests, width, slotted=True)[0], return_inverse=True
            )[1]
            return _build_replies(requests, _unpack(replies, len(reducers))[:, inverse])

        def exchange(requests_df: DataFrame, hop: int) -> DataFrame:
            def forward_requests(requests: pa.Table) -> dict:
                reduced, _ = _reduce_by_slot(
                    _unpack(requests, width, slotted=True), reducers
                )
                return self._send(_get_block_id(requests), reduced, hop + 1)

            if hop == self.hops:
                return apply_per_block(reduce_and_reply, _PARCEL, requests_df)
            return apply_per_block(
                relay_replies,
                _PARCEL,
                requests_df,
                exchange(
                    apply_per_block(forward_requests, _PARCEL, requests_df), hop + 1
                ),
            )

        return exchange(apply_per_block(build_requests, _PARCEL, blocks_df), hop=1)

    def look_up(
        self, fingerprints: np.ndarray, replies: pa.Table, width: int
    ) -> np.ndarray:
        """Return ``width`` totals per fingerprint. Pass exactly the fingerprints the block gave to :meth:`tally`."""
        return _unpack(replies, width)[
            :, np.unique(self._slots(fingerprints), return_inverse=True)[1]
        ]

    def _slots(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints % (self.count << _SLOT_BITS)

    def _send(self, sender: int, entries: np.ndarray, hop: int) -> dict:
        stride = self.fan_out ** (self.hops - hop)
        digits = (entries[0] >> _SLOT_BITS).astype(np.int64) // stride % self.fan_out
        starts, lengths = runs(digits)
        deltas = entries.copy()
        deltas[0, 1:] -= entries[0, :-1]
        deltas[0, starts] = entries[0, starts]
        return _pack(
            sender,
            sender + (digits[starts] - sender // stride % self.fan_out) * stride,
            lengths,
            deltas,
        )


def _get_block_id(block: pa.Table) -> int:
    return block["block"][0].as_py()


def _reduce_by_slot(
    entries: np.ndarray, reducers: Sequence[np.ufunc]
) -> tuple[np.ndarray, np.ndarray]:
    """Return one reduced entry per slot, in ascending order, and each input entry's index into the result."""
    order = np.argsort(entries[0])
    slots, *values = entries.take(order, axis=1)
    starts, lengths = runs(slots)
    inverse = np.empty_like(order)
    inverse[order] = np.repeat(np.arange(len(starts)), lengths)
    totals = [
        reducer.reduceat(value, starts) for reducer, value in zip(reducers, values)
    ]
    return np.array([slots[starts], *totals]), inverse


def _build_replies(requests: pa.Table, totals: np.ndarray) -> dict:
    """Build one reply per request. Totals are listed in request order, so the slots can be omitted."""
    headers = requests.select(["sender", "entries"]).sort_by("sender")
    return _pack(
        _get_block_id(requests),
        headers["sender"].to_numpy(),
        headers["entries"].to_numpy(),
        totals,
    )


def _pack(
    sender: int, receivers: np.ndarray, lengths: np.ndarray, values: np.ndarray
) -> dict:
    # Split values into byte planes to improve compression, since most high-order bytes are zero.
    planes = (
        np.ascontiguousarray(values, "<u8")[:, :, None]
        .view(np.uint8)
        .transpose(0, 2, 1)
    )
    codec = pa.Codec("zstd")
    offsets = lengths_to_offsets(lengths)
    content = [
        codec.compress(planes[:, :, a:b].tobytes(), asbytes=True)
        for a, b in zip(offsets, offsets[1:])
    ]
    return {
        "block": receivers,
        "sender": np.full(len(receivers), sender),
        "entries": lengths,
        "content": content,
    }


def _unpack(messages: pa.Table, width: int, slotted: bool = False) -> np.ndarray:
    messages = messages.sort_by("sender")
    codec = pa.Codec("zstd")
    offsets = lengths_to_offsets(messages["entries"].to_numpy())
    values = np.empty((width, offsets[-1]), "<u8")
    planes = values[:, :, None].view(np.uint8).transpose(0, 2, 1)
    for start, end, content in zip(
        offsets, offsets[1:], messages["content"].to_pylist()
    ):
        unpacked = np.frombuffer(
            codec.decompress(content, 8 * width * (end - start)), np.uint8
        ).reshape(width, 8, -1)
        for byte in range(8):
            planes[:, byte, start:end] = unpacked[:, byte]
        if slotted:
            np.cumsum(values[0, start:end], out=values[0, start:end])
    return values
