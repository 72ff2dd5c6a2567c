"""Exact Jaccard self-join on word shingles using token-combination prefix filtering and connected components.

1. Count shingle frequencies across the corpus to order each shingle set from rare to frequent.
2. Generate prefix signatures for each document, skipping those with too many unique shingles to match.
   Documents with identical sets are linked immediately and deduplicated to one representative.
3. Choose a pivot document for each signature; documents with the same pivot form a neighbourhood. Every
   similar pair shares a neighbourhood, and a text is shuffled once per neighbourhood, not once per pair.
4. Verify candidate pairs that share a signature, skipping those the task has already connected.
5. Hash-partition each oversized neighbourhood twice, with different salts, to connect its dense core.
   Then compare the members outside its largest component against all members, tile by tile.

The cost of a duplicate group is therefore linear rather than quadratic in its size, with no false negatives.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ledgerlake.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from ledgerlake.llm.blocks import Blocks, Corpus, apply_per_block
from ledgerlake.llm.shingles import PrefixScheme, shingle_sets
from ledgerlake.operators.graph import connected_components
from ledgerlake.operators.staging import (
    checkpoint_rows,
    prevent_broadcast,
    prepare_lookup,
)
from ledgerlake.session import tuned

_MIN_PART_SIZE = 4
_PROFILE_SCHEMA = (
    "row_key long, doc_id long, n_shingles long, n_unique long, weight long,"
    " digest binary, signatures array<long>, text string"
)


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    class_bounds: Sequence[int] = (64, 4096),
    part_bytes: int = 2**20,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component).

    Two documents are linked if the Jaccard similarity of their sets of lower-cased ``shingle_words``-word
    shingles is at least ``threshold``. Shingles are compared by 64-bit hash. A text with fewer words is a
    single shingle; a null or blank text has no shingles and matches nothing. Texts are never truncated.

    Rows with a null ``doc_id`` are dropped, and duplicate rows count once. Different texts with the same id
    each get a row, in the same component. Other columns are ignored, and empty input produces empty output.
    ``class_bounds`` (see :class:`PrefixScheme`), ``part_bytes`` and ``blocks`` only affect performance.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    docs = docs.select(col("doc_id").cast("long"), col("text").cast("string")).dropna(
        subset="doc_id"
    )
    scheme = PrefixScheme(
        Fraction(threshold).limit_denominator(10**6), tuple(class_bounds)
    )
    with tuned(docs.sparkSession):
        corpus = Corpus.of(docs)
        join = _JaccardJoin(
            blocks or Blocks.sized_for(corpus.size), scheme, shingle_words, part_bytes
        )
        profiles = join.profiles(corpus)
        components = join.components(profiles.filter(col("digest").isNotNull()))
    return _with_component(profiles.select("doc_id", "n_shingles"), components)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep rows whose ``doc_id`` is null or the smallest in its group (see :func:`find_near_duplicate_groups`)."""
    groups = find_near_duplicate_groups(docs, threshold, shingle_words)
    duplicate_ids = prepare_lookup(
        groups.filter("doc_id <> component_id").select(col("doc_id").alias("later_id"))
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["later_id"], "left_anti"
    )


@dataclass(frozen=True)
class _JaccardJoin:
    blocks: Blocks
    scheme: PrefixScheme
    shingle_words: int
    part_bytes: int

    def profiles(self, corpus: Corpus) -> DataFrame:
        """Build one profile row per document. Only match candidates carry a set digest, signatures and text."""
        partitioned = self.blocks.deal(corpus)
        frequencies = self.blocks.tally(partitioned, self._count_shingles, (np.add,))
        return checkpoint_rows(
            apply_per_block(self._profile, _PROFILE_SCHEMA, partitioned, frequencies)
        )

    def components(self, profiles: DataFrame) -> DataFrame:
        """Map each linked ``node`` to its ``root``, the smallest id in its connected component."""
        canonical = profiles.groupBy("digest").agg(
            F.min(struct("doc_id", "row_key")).alias("first")
        )
        canonical = prevent_broadcast(checkpoint_rows(canonical))
        # Checkpoint this join as its own stage so Spark can split partitions skewed by large duplicate groups.
        exact_edges = checkpoint_rows(
            profiles.join(canonical, "digest").select(
                "doc_id", col("first.doc_id").alias("other")
            )
        )
        members = self._neighbourhoods(
            profiles.join(canonical.select("first.row_key"), "row_key", "left_semi")
        )

        salt = explode(sequence(lit(0), (col("parts") > 1).cast("int")))
        tiled = members.withColumn("cut", salt).withColumn(
            "tile", struct("cut", _assign_part("parts", col("cut")))
        )
        components = connected_components(
            exact_edges.union(self._links(tiled, "doc_id", profiles))
        )

        tiled = self._stray_tiles(
            checkpoint_rows(_with_component(members.filter("parts > 1"), components))
        )
        cross_edges = checkpoint_rows(self._links(tiled, "component_id", profiles))
        return (
            components
            if cross_edges.isEmpty()
            else connected_components(components.union(cross_edges))
        )

    def _neighbourhoods(self, profiles: DataFrame) -> DataFrame:
        """Return one row per document and signature ``pivot``, with that neighbourhood's number of ``parts``."""
        profiles = checkpoint_rows(profiles.drop("text", "digest"))
        postings = profiles.select(
            "row_key", "n_unique", explode("signatures").alias("signature")
        )
        # Prefer the document with the fewest unique shingles, as it shares most of its neighbours' signatures.
        priority = col("n_unique") + col("row_key") / 2.0**64
        pivot = min_by("row_key", priority).alias("pivot")
        pivots = postings.groupBy("signature").agg(pivot, count("*").alias("n"))
        pivots = prevent_broadcast(checkpoint_rows(pivots.filter("n > 1").drop("n")))
        members = (
            postings.join(pivots, "signature").select("pivot", "row_key").distinct()
        )
        members = checkpoint_rows(
            members.join(prevent_broadcast(profiles.drop("signatures")), "row_key")
        )
        n_parts = self._parts(F.sum("weight"), count("*"))
        sizes = members.groupBy("pivot").agg(
            n_parts.alias("parts"), F.min("n_shingles").alias("smallest")
        )
        max_overlap = col("n_shingles") - col("n_unique")
        can_link = self.scheme.is_similar(
            max_overlap, col("n_shingles"), col("smallest")
        )
        return checkpoint_rows(
            members.join(prevent_broadcast(checkpoint_rows(sizes)), "pivot").filter(
                can_link
            )
        )

    def _stray_tiles(self, members: DataFrame) -> DataFrame:
        """Tile each neighbourhood: grid rows hold members outside its largest component, columns hold all members."""
        components = members.groupBy("pivot", "component_id")
        sizes = components.agg(
            F.sum("weight").alias("weight"), count("*").alias("members")
        )
        largest = F.max(struct("weight", "members", "component_id"))
        n_rows = self._parts(
            *(F.sum(metric) - largest[metric] for metric in ("weight", "members"))
        )
        grids = sizes.groupBy("pivot").agg(
            largest["component_id"].alias("largest"), n_rows.alias("rows")
        )
        with_grid = checkpoint_rows(
            members.join(
                prevent_broadcast(checkpoint_rows(grids.filter("rows > 0"))), "pivot"
            )
        )

        def explode_range(count_col: str) -> Column:
            return explode(sequence(lit(0), col(count_col) - 1))

        by_column = with_grid.withColumn("row", explode_range("rows")).withColumn(
            "column", _assign_part("parts", lit(0))
        )
        unmerged = with_grid.filter("component_id <> largest")
        by_row = unmerged.withColumn("row", _assign_part("rows", lit(1))).withColumn(
            "column", explode_range("parts")
        )
        return by_column.union(by_row).withColumn("tile", struct("row", "column"))

    def _parts(self, total_bytes: Column, n_members: Column) -> Column:
        """Compute a group's partition count, capped because splitting a few very long documents gains nothing."""
        return ceil(least(total_bytes / self.part_bytes, n_members / _MIN_PART_SIZE))

    def _links(self, tiled: DataFrame, node_col: str, profiles: DataFrame) -> DataFrame:
        """Return ``node_col`` edges that connect all similar documents in each tile. Small tiles share a task."""
        n_buckets = math.ceil(
            (tiled.agg(F.sum("weight")).first()[0] or 1) / self.part_bytes
        )
        bucket = pmod(xxhash64("pivot", "tile"), lit(n_buckets))
        bucketed = tiled.select(
            bucket.alias("block"), "row_key", col(node_col).alias("node")
        )
        with_text = bucketed.join(
            prevent_broadcast(profiles.select("row_key", "signatures", "text")),
            "row_key",
        )
        return apply_per_block(self._verify, "node long, root long", with_text)

    def _count_shingles(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        rows, _ = self.blocks.documents(block)
        tokens, _ = shingle_sets(rows["text"], self.shingle_words)
        return tokens, np.ones_like(tokens)

    def _profile(self, block: pa.Table, shingle_counts: pa.Table) -> dict:
        rows, _ = self.blocks.documents(block)
        tokens, sizes = shingle_sets(rows["text"], self.shingle_words)
        [frequencies] = self.blocks.look_up(tokens, shingle_counts, 1).astype(np.int64)
        n_unique = np.bincount(
            segment_ids(sizes)[frequencies == 1], minlength=len(rows)
        )
        may_link = self.scheme.may_link(sizes, n_unique)
        offsets = lengths_to_offsets(sizes)
        digests = [None] * len(rows)
        signatures = [tokens[:0]] * len(rows)
        for row in np.flatnonzero(may_link):
            row_slice = slice(offsets[row], offsets[row + 1])
            digests[row] = hashlib.blake2b(tokens[row_slice], digest_size=16).digest()
            signatures[row] = self.scheme.signatures(
                tokens[row_slice], frequencies[row_slice]
            )
        return {
            # A bijective hash keeps the keys unique and makes them usable as pseudo-random tie-breakers.
            "row_key": mix64(rows["row_key"].to_numpy()).view(np.int64),
            "doc_id": rows["doc_id"],
            "n_shingles": sizes,
            "n_unique": n_unique,
            "weight": pc.binary_length(rows["text"]),
            "digest": digests,
            "signatures": to_list_array(
                [len(sigs) for sigs in signatures],
                np.concatenate(signatures).view(np.int64),
            ),
            "text": rows["text"].take(pa.array(np.arange(len(rows)), mask=~may_link)),
        }

    def _verify(self, bucket: pa.Table) -> dict:
        """Find components by graph traversal, comparing each document only with unvisited candidates."""
        rows = bucket.take(
            np.unique(bucket["row_key"].to_numpy(), return_index=True)[1]
        ).sort_by("node")
        sets = _ShingleSets(*shingle_sets(rows["text"], self.shingle_words))
        index = _SignatureIndex(rows["signatures"].combine_chunks())
        nodes = rows["node"].to_numpy()
        roots = nodes.copy()
        for seed in range(len(rows)):
            frontier = index.remove(np.array([seed])) if index.holds[seed] else []
            while frontier:
                row = frontier.pop()
                roots[row] = nodes[seed]
                candidates = index.candidates(row)
                if len(candidates):
                    frontier += index.remove(sets.similar(row, candidates, self.scheme))
        return {"node": nodes[nodes != roots], "root": roots[nodes != roots]}


class _SignatureIndex:
    """Task-local inverted index from signatures to rows, with support for removing rows."""

    def __init__(self, signatures: pa.ListArray):
        self._lengths = signatures.value_lengths().to_numpy()
        self._starts = lengths_to_offsets(self._lengths)
        _, self._signatures, self._n_rows = np.unique(
            signatures.flatten(), return_inverse=True, return_counts=True
        )
        self._rows = segment_ids(self._lengths)[np.argsort(self._signatures)]
        self._first_row, self._n_held = (
            lengths_to_offsets(self._n_rows),
            self._n_rows.copy(),
        )
        self.holds = np.ones(len(signatures), bool)

    def remove(self, rows: np.ndarray) -> list[int]:
        self.holds[rows] = False
        np.subtract.at(
            self._n_held,
            self._signatures[concat_ranges(self._starts[rows], self._lengths[rows])],
            1,
        )
        return rows.tolist()

    def candidates(self, row: int) -> np.ndarray:
        signature_ids = self._signatures[self._starts[row] : self._starts[row + 1]]
        signature_ids = signature_ids[self._n_held[signature_ids] > 0]
        shares_signature = np.zeros_like(self.holds)
        shares_signature[
            self._rows[
                concat_ranges(
                    self._first_row[signature_ids], self._n_rows[signature_ids]
                )
            ]
        ] = True
        return np.flatnonzero(shares_signature & self.holds)


class _ShingleSets:
    """Task-local shingle sets, pruned to the tokens that occur in at least two sets."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        _, token_ids, counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = counts[token_ids] > 1
        self._sizes = sizes
        self._n_shared = np.bincount(
            segment_ids(sizes)[is_shared], minlength=len(sizes)
        )
        self._tokens, self._starts = token_ids[is_shared], lengths_to_offsets(
            self._n_shared
        )
        self._marked = np.zeros(len(counts), bool)

    def similar(
        self, row: int, candidates: np.ndarray, scheme: PrefixScheme
    ) -> np.ndarray:
        """Return the ``candidates`` whose exact Jaccard similarity to ``row`` meets the threshold."""
        max_overlap = np.minimum(self._n_shared[row], self._n_shared[candidates])
        candidates = candidates[
            scheme.is_similar(max_overlap, self._sizes[row], self._sizes[candidates])
        ]
        row_tokens = self._tokens[self._starts[row] : self._starts[row + 1]]
        lengths = self._n_shared[candidates]
        self._marked[row_tokens] = True
        hits = self._marked[
            self._tokens[concat_ranges(self._starts[candidates], lengths)]
        ]
        self._marked[row_tokens] = False
        overlap = np.add.reduceat(
            hits, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
        return candidates[
            scheme.is_similar(overlap, self._sizes[row], self._sizes[candidates])
        ]


def _assign_part(count_col: str, salt: Column) -> Column:
    """Assign a member to one of its neighbourhood's ``count_col`` partitions using a salted hash."""
    return pmod(xxhash64("pivot", "row_key", salt), col(count_col))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    roots = prevent_broadcast(components.toDF("doc_id", "root"))
    return (
        df.join(roots, "doc_id", "left")
        .withColumn("component_id", coalesce("root", "doc_id"))
        .drop("root")
    )
