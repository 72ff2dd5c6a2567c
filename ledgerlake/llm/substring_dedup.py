"""Exact substring deduplication across documents, using one compressed FM-index per shard.

Querying every shard with every document would be quadratic in corpus size, so text is routed instead:

1. Each word window has an anchor (minimizer): the minimum hash of its shorter n-grams. Equal windows have
   equal anchors, so a window whose anchor is unique to its document can't be a duplicate and is skipped.
2. Anchors are sharded by the location of their first occurrence. Adjacent anchors usually share that
   location, so duplicated text is shuffled as long passages.
3. Each shard indexes its distinct passages, queries the index with all its passages, and emits the
   intervals whose matching statistics against earlier documents reach the window length.
4. Frequent anchors are salted across many shards. Windows with no earlier match in their shard are
   reshuffled into fewer shards, until each has been compared with its earliest occurrence in the corpus.

Hashes are used only for routing. The index decides what to remove by comparing the actual words.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit
from pyspark.sql.types import StructType

from ledgerlake.llm.arrays import (
    coverage_mask,
    to_list_array,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    runs,
)
from ledgerlake.llm.blocks import ROW_IDENTITY, Blocks, Corpus, apply_per_block
from ledgerlake.llm.columns import unpack_row, pack_row_without_text
from ledgerlake.llm.fm_index import STRETCH, FMIndex
from ledgerlake.llm.words import Words, ngram_hashes
from ledgerlake.operators.staging import checkpoint_rows, prepare_lookup

_MAX_ID = 2**63 - 1
_PLACE_WORDS = 1024
_PASSTHROUGH_COLUMNS = [*ROW_IDENTITY, "row"]

# Rows with text are passages still to be searched; rows with null text are confirmed duplicate intervals.
_PASSAGE_SCHEMA = "block long, row_key long, age long, start long, end long, salt long, salts long, text string"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    copies_per_shard: int = 256,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Return every row with its deduplicated ``text``, plus ``n_words`` (before removal), ``n_removed`` and
    ``removed_spans`` (half-open ranges of zero-based word indices). These overwrite input columns of the
    same names. Whitespace following a removed word is removed too; all other whitespace is preserved.
    Words are compared exactly, and windows are matched against the original text, not the output.

    Null texts stay null, and texts shorter than a window are unchanged. Duplicates within a document, or
    across rows with the same ``doc_id``, are kept. A null ``doc_id`` sorts last. Empty input produces
    empty output. ``copies_per_shard`` and ``blocks`` only control task size and never affect the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    doc_order = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    corpus = Corpus.of(
        docs.select(
            doc_order.alias("doc_id"),
            col("text").cast("string"),
            pack_row_without_text(),
        )
    )
    blocks = blocks or Blocks.sized_for(corpus.size)
    tasks = _DedupTasks(blocks, min_words, copies_per_shard)
    partitioned = blocks.deal(corpus)

    # All three consumers of the partitioned documents are in one plan, so the text is shuffled only once.
    anchor_stats = blocks.tally(
        partitioned, tasks.describe_anchors, (np.add, np.add, np.minimum)
    )
    passages = apply_per_block(tasks.route, _PASSAGE_SCHEMA, partitioned, anchor_stats)
    for _ in range(blocks.hops + 1):
        passages = apply_per_block(tasks.search, _PASSAGE_SCHEMA, passages)
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    intervals = passages.select("block", "row_key", "start", "end")
    deduped = apply_per_block(
        tasks.cut,
        StructType(
            [*partitioned.select(_PASSTHROUGH_COLUMNS).schema, *result_schema]
        ).toNullable(),
        partitioned,
        intervals,
    )
    if corpus.repeats is not None:
        deduped = _expand_duplicates(checkpoint_rows(deduped), corpus.repeats)
    return unpack_row(deduped, **{name: col(name) for name in result_schema.names})


def _expand_duplicates(deduped: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Replace each representative row with the duplicate rows it represents, copying its result to each."""
    representatives = prepare_lookup(deduped.filter(isnull("row")).drop("row"))
    return deduped.filter(isnotnull("row")).unionByName(
        duplicates.select(_PASSTHROUGH_COLUMNS).join(representatives, ROW_IDENTITY)
    )


class _Anchors:
    """A block's runs of consecutive windows sharing an anchor, each with its hash, row, first word and window count."""

    def __init__(self, rows: pa.Table, width: int):
        self.rows, self.words = rows, Words(rows["text"])
        ngram_size = width // 2 + 1
        ngrams = ngram_hashes(self.words.hashes(), ngram_size)
        n_starts = max(len(self.words) - width + 1, 0)
        minimizers = reduce(
            np.minimum,
            (
                ngrams[offset : offset + n_starts]
                for offset in range(width - ngram_size + 1)
            ),
        )
        window_counts = np.maximum(self.words.counts - width + 1, 0)
        windows = concat_ranges(self.words.first[:-1], window_counts)
        rows = segment_ids(window_counts)
        run_starts, self.n_windows = runs(minimizers[windows], rows)
        self.first = windows[run_starts]
        self.row = rows[run_starts]
        self.hashes = mix64(minimizers[self.first])
        self.ages = self.rows["doc_id"].to_numpy()[self.row]
        self.starts = self.first - self.words.first[self.row]


@dataclass(frozen=True)
class _DedupTasks:
    """Executor-side steps, each applied to a block of documents or a shard of passages."""

    blocks: Blocks
    width: int
    copies_per_shard: int

    def describe_anchors(self, block: pa.Table) -> tuple[np.ndarray, ...]:
        """Return each anchor's hash, partial document count, partial occurrence count and corpus location."""
        anchors = _Anchors(self.blocks.documents(block)[0], self.width)
        is_first_in_row = np.zeros(len(anchors.row), bool)
        is_first_in_row[
            np.unique(
                anchors.hashes + anchors.row.astype(np.uint64), return_index=True
            )[1]
        ] = True
        locations = (anchors.ages << 16) + anchors.starts // _PLACE_WORDS
        return (
            anchors.hashes,
            is_first_in_row,
            -(-anchors.n_windows // self.width),
            locations,
        )

    def route(self, block: pa.Table, anchor_stats: pa.Table) -> dict:
        """Extract the passages whose anchors occur in multiple documents, and assign each to a shard."""
        anchors = _Anchors(self.blocks.documents(block)[0], self.width)
        doc_counts, occurrence_counts, locations = self.blocks.look_up(
            anchors.hashes, anchor_stats, 3
        )
        # Round salt counts up to powers of two, so adjacent anchors with similar counts stay in one passage.
        salt_bits = np.frexp((occurrence_counts - 1) // self.copies_per_shard)[
            1
        ].astype(np.int64)
        n_salts = np.where(
            doc_counts > 1, np.minimum(1 << salt_bits, self.blocks.count), 0
        )
        run_starts, _ = runs(anchors.row, locations, n_salts)
        lengths = np.add.reduceat(anchors.n_windows, run_starts) + self.width - 1
        is_shared = n_salts[run_starts] > 0
        run_starts = run_starts[is_shared]
        lengths = lengths[is_shared]
        row_keys = anchors.rows["row_key"].to_numpy()[anchors.row[run_starts]]
        salt = mix64(row_keys).view(np.int64) % n_salts[run_starts]
        return {
            "block": self._shards(locations[run_starts], salt),
            "row_key": row_keys,
            "age": anchors.ages[run_starts],
            "start": anchors.starts[run_starts],
            "end": anchors.starts[run_starts] + lengths,
            "salt": salt,
            "salts": n_salts[run_starts],
            "text": anchors.words.passages(anchors.first[run_starts], lengths),
        }

    def search(self, shard: pa.Table) -> dict:
        """Route duplicate intervals back to their documents, and unresolved windows to their next shard."""
        parts = [shard.filter(shard["text"].is_null())]
        passages = shard.filter(shard["text"].is_valid()).sort_by("age")
        if len(passages):
            lengths = passages["end"].to_numpy() - passages["start"].to_numpy()
            matched = self._match(passages, lengths)
            parts += [
                self._intervals(passages, lengths, matched),
                self._open_windows(passages, lengths, matched),
            ]
        result = pa.concat_tables(parts, promote_options="permissive")
        return dict(zip(result.column_names, result.columns))

    def cut(self, block: pa.Table, intervals: pa.Table) -> dict:
        """Return every row of a block with the duplicate intervals removed from its text."""
        docs, doc_indices = self.blocks.documents(block)
        results = {
            name: values.take(doc_indices)
            for name, values in _remove_intervals(docs, intervals).items()
        }
        return {name: block[name] for name in _PASSTHROUGH_COLUMNS} | results

    def _match(self, passages: pa.Table, lengths: np.ndarray) -> np.ndarray:
        texts = passages["text"].combine_chunks()
        word_ids = (
            pc.ascii_split_whitespace(texts)
            .flatten()
            .dictionary_encode()
            .indices.to_numpy()
        )
        doc_ranks = segment_ids(runs(passages["age"].to_numpy())[1])
        distinct = np.unique(
            texts.dictionary_encode().indices.to_numpy(), return_index=True
        )[1]
        indexed_words = word_ids[
            concat_ranges(lengths_to_offsets(lengths)[distinct], lengths[distinct])
        ]
        index = FMIndex(
            indexed_words,
            lengths[distinct],
            doc_ranks[distinct],
            longest=STRETCH + self.width,
        )
        return index.matched_windows(word_ids, lengths, doc_ranks, self.width)

    def _intervals(
        self, passages: pa.Table, lengths: np.ndarray, matched: np.ndarray
    ) -> pa.Table:
        passage_ids = segment_ids(lengths)
        run_starts, n_windows = runs(matched, passage_ids)
        run_starts, n_windows = (
            run_starts[matched[run_starts]],
            n_windows[matched[run_starts]],
        )
        row_keys = passages["row_key"].to_numpy()[passage_ids[run_starts]]
        starts = (
            run_starts
            + (passages["start"].to_numpy() - lengths_to_offsets(lengths)[:-1])[
                passage_ids[run_starts]
            ]
        )
        ends = starts + n_windows + self.width - 1
        return pa.table(
            {
                "block": row_keys % self.blocks.count,
                "row_key": row_keys,
                "start": starts,
                "end": ends,
            }
        )

    def _open_windows(
        self, passages: pa.Table, lengths: np.ndarray, matched: np.ndarray
    ) -> pa.Table:
        """Emit one row per unmatched window of a salted passage, since another shard may hold an earlier copy."""
        is_salted = passages["salts"].to_numpy() > 1
        passages, matched = (
            passages.filter(is_salted),
            matched[np.repeat(is_salted, lengths)],
        )
        words = Words(passages["text"])
        windows = concat_ranges(words.first[:-1], words.counts - self.width + 1)
        windows = windows[~matched[windows]]
        passage_ids = segment_ids(words.counts)[windows]
        source = {
            name: passages[name].to_numpy()[passage_ids]
            for name in ("row_key", "age", "start", "salt", "salts")
        }
        starts = source["start"] + windows - words.first[passage_ids]
        salt = source["salt"] // self.blocks.fan_out
        overrides = {
            "block": self._shards(
                ngram_hashes(words.hashes(), self.width)[windows], salt
            ),
            "start": starts,
            "end": starts + self.width,
            "salt": salt,
            "salts": -(-source["salts"] // self.blocks.fan_out),
            "text": pa.array(words.passages(windows, self.width), pa.string()),
        }
        return pa.table(source | overrides)

    def _shards(self, keys: np.ndarray, salt: np.ndarray) -> np.ndarray:
        return (
            (mix64(keys) % self.blocks.count).astype(np.int64) + salt
        ) % self.blocks.count


def _remove_intervals(rows: pa.Table, intervals: pa.Table) -> dict:
    """Merge each document's duplicate intervals and remove the words they cover from its text."""
    row_keys = rows["row_key"].to_numpy()
    words = Words(rows["text"])
    offsets = words.first[np.searchsorted(row_keys, intervals["row_key"].to_numpy())]
    is_removed = coverage_mask(
        len(words),
        offsets + intervals["start"].to_numpy(),
        offsets + intervals["end"].to_numpy(),
    )
    word_rows = segment_ids(words.counts)
    run_starts, lengths = runs(is_removed, word_rows)
    run_starts, lengths = (
        run_starts[is_removed[run_starts]],
        lengths[is_removed[run_starts]],
    )
    span_rows = word_rows[run_starts]
    starts = run_starts - words.first[span_rows]
    spans = pa.StructArray.from_arrays([starts, starts + lengths], ["start", "end"])

    text_ends = words.text_starts[1:] - 1
    span_ends = np.minimum(
        np.append(words.starts, len(words.data))[run_starts + lengths],
        text_ends[span_rows],
    )
    bounds = np.sort(
        np.concatenate(
            [words.text_starts[:-1], words.starts[run_starts], span_ends, text_ends]
        )
    )
    fragments = pa.array(
        [words.data[start:end] for start, end in bounds.reshape(-1, 2).tolist()],
        pa.string(),
    )
    n_spans = np.bincount(span_rows, minlength=len(rows))
    fragments_by_row = to_list_array(
        n_spans + 1, fragments, rows["text"].is_null().combine_chunks()
    )
    return {
        "text": pc.binary_join(fragments_by_row, ""),
        "n_words": words.counts,
        "n_removed": np.bincount(word_rows[is_removed], minlength=len(rows)),
        "removed_spans": to_list_array(n_spans, spans),
    }
