"""Exact top-k inner product search, implemented as a Voronoi kNN join.

Based on Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012).

1. Data vectors and queries are assigned to the cell of their nearest pivot. Each data cell is summarized by
   its radius, its maximum norm and the few vectors closest to its pivot (the witnesses).
2. The witnesses give a lower bound on each query's k-th best score. By the triangle inequality, only
   vectors within a range of distances from each pivot (a ring) can reach that bound.
3. Queries are ordered by cell and split into groups of bounded size. A vector is replicated only to groups
   whose ring contains it. Each group's candidates are searched in tiles, and the per-tile top-k are merged.

Pruning skips most cells for clustered data. For uniform data it skips none, and every group scans all vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    size,
    transform,
    when,
    xxhash64,
)

from ledgerlake.llm.arrays import bounded_slices, segment_ids, concat_ranges, runs
from ledgerlake.llm.blocks import apply_per_block
from ledgerlake.operators.ordering import with_exclusive_running_total
from ledgerlake.operators.staging import checkpoint_rows, prepare_lookup

MAX_PIVOTS = 1024
SAMPLES_PER_PIVOT = 8

_LLOYD_STEPS = 3
# Relative tolerance that widens the bounds, so rounding errors never prune a valid result.
_MARGIN = 1e-6
_MAX_SQUARED_NORM = 2.0**62
_MAX_EXACT_DOUBLE = 2.0**53
_SCORES_PER_BATCH = 2**21


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null, non-finite or overflows 32 bits."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**31, floor(x)))


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    group_size: int = 1024,
    tile_size: int = 8192,
) -> DataFrame:
    """Return up to ``k`` best matches per query, as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Scores are exact, ties
    go to the smaller id, and a query never matches its own id. Shorter vectors are padded with zeros.

    Rows are dropped if the id, the vector or a component is null, or if their scores could overflow 64 bits.
    Duplicate ids keep the lexicographically smallest vector. If either input is empty, so is the result.
    A task compares at most ``group_size`` queries with about ``tile_size`` vectors. Planning uses at most
    ``MAX_PIVOTS`` pivots, and collects ``SAMPLES_PER_PIVOT`` training vectors and ``k + 1`` witnesses per pivot.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    groups, replicas = plan_search(queries, data, k, group_size)
    tile_counts = prepare_lookup(
        replicas.groupBy("group").agg(ceil(count("*") / tile_size).alias("tiles"))
    )
    query_tiles = groups.join(tile_counts, "group").withColumn(
        "tile", explode(sequence(lit(0), col("tiles") - 1))
    )
    data_tiles = replicas.join(tile_counts, "group").withColumn(
        "tile", pmod(xxhash64("vec_id"), col("tiles"))
    )
    block = (shiftleft("group", 32) + col("tile")).alias("block")
    tile_top_k = apply_per_block(
        lambda query_tile, data_tile: _search_tile(query_tile, data_tile, k),
        "query_id long, vec_id long, score long",
        *(side.select(block, "vec_id", "vector") for side in (query_tiles, data_tiles)),
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def plan_search(
    queries: DataFrame, data: DataFrame, k: int, group_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the queries with their ``group``, and the data vectors replicated to each group they may match."""
    queries = _select_valid_vectors(queries)
    data = checkpoint_rows(_select_valid_vectors(data))
    dim = queries.union(data).agg(F.max(size("vector"))).first()[0] or 1
    pivots = _fit_pivots(data, dim)
    data = checkpoint_rows(_with_cells(data, pivots))
    summary = data.sparkSession.sparkContext.broadcast(
        vars(_Summary.of(data, pivots, k))
    )

    numbered = with_exclusive_running_total(
        _with_cells(queries, pivots), "position", lit(1), ["cell", "vec_id"]
    )
    groups = checkpoint_rows(
        numbered.select(
            floor(col("position") / group_size).alias("group"), "vec_id", "vector"
        )
    )
    rings = apply_per_block(
        lambda group: _Summary(**summary.value).rings(group, k),
        "group long, cell long, inner double, outer double",
        groups.withColumnRenamed("group", "block"),
    )
    replicas = data.join(prepare_lookup(rings), "cell").filter(
        col("distance").between(col("inner"), col("outer"))
    )
    return groups, replicas.select("group", "vec_id", "vector")


@dataclass(frozen=True)
class _Summary:
    """Pruning statistics for the non-empty cells: pivots, radii, maximum norms and pooled witness vectors."""

    cells: np.ndarray
    pivots: np.ndarray
    radii: np.ndarray
    norms: np.ndarray
    witnesses: np.ndarray

    @classmethod
    def of(cls, data: DataFrame, pivots: np.ndarray, k: int) -> "_Summary":
        cells, radii, norms = (
            column.to_numpy()
            for column in data.groupBy("cell").max("distance", "norm").toArrow()
        )
        distance_rank = row_number().over(
            Window.partitionBy("cell").orderBy("distance", "vec_id")
        )
        witnesses = (
            data.withColumn("place", distance_rank)
            .filter(col("place") <= k + 1)
            .select("vector")
            .toArrow()
        )
        return cls(
            cells,
            pivots[cells],
            radii,
            norms,
            _to_matrix(witnesses["vector"], pivots.shape[1]),
        )

    def rings(self, group: pa.Table, k: int) -> dict:
        """Return the candidate cells of a query group, each with the range of pivot distances to search."""
        queries = _to_matrix(group["vector"], self.pivots.shape[1])
        query_norms = np.linalg.norm(queries, axis=1, keepdims=True)
        margin = _MARGIN * (1 + query_norms.max() + self.norms.max(initial=0))
        # One witness may be the query itself, so bounding the k-th best score requires k + 1 witnesses.
        lower_bound = np.full_like(query_norms, -np.inf)
        if len(self.witnesses) > k:
            lower_bound = (
                np.partition(queries @ self.witnesses.T, -k - 1, axis=1)[:, [-k - 1]]
                - margin * query_norms
            )

        # Any result x satisfies q.x <= q.p + |q| |x - p|, and |q - x|^2 = |q|^2 + |x|^2 - 2 q.x.
        min_radius = (lower_bound - queries @ self.pivots.T) / np.maximum(
            query_norms, 1
        )
        search_radius = np.sqrt(
            np.maximum(query_norms**2 + self.norms**2 - 2 * lower_bound, 0)
        )
        pivot_dist = np.sqrt(np.maximum(_squared_distances(queries, self.pivots), 0))
        inner = np.maximum(min_radius, pivot_dist - search_radius) - margin
        outer = pivot_dist + search_radius + margin
        is_candidate = (inner <= self.radii) & (
            query_norms * (self.norms + margin) >= lower_bound
        )
        cell_mask = is_candidate.any(axis=0)
        return {
            "group": np.full(cell_mask.sum(), group["block"][0].as_py()),
            "cell": self.cells[cell_mask],
            "inner": np.where(is_candidate, inner, np.inf).min(axis=0)[cell_mask],
            "outer": np.where(is_candidate, outer, -np.inf).max(axis=0)[cell_mask],
        }


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).dropna()
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = df.filter(squared_norm < _MAX_SQUARED_NORM)
    return valid_df.groupBy("vec_id").agg(
        F.min(col("vector").cast("array<int>")).alias("vector")
    )


def _fit_pivots(data: DataFrame, dim: int) -> np.ndarray:
    """Fit about sqrt(row count) pivots by running a few k-means iterations on a sample."""
    n_pivots = min(math.isqrt(data.count()) + 1, MAX_PIVOTS)
    sample_table = (
        data.orderBy(xxhash64("vec_id")).limit(n_pivots * SAMPLES_PER_PIVOT).toArrow()
    )
    sample = _to_matrix(sample_table["vector"], dim)
    pivots = np.unique(sample[:n_pivots], axis=0) if len(sample) else np.zeros((1, dim))
    for _ in range(_LLOYD_STEPS if len(sample) else 0):
        cells = _squared_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def _with_cells(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's ``cell``, its ``distance`` from that cell's pivot, and its ``norm``."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(batch, batch["vector"]):
                vectors = _to_matrix(chunk["vector"], pivots.shape[1])
                cells = _squared_distances(vectors, pivots).argmin(axis=1)
                new_columns = [
                    cells,
                    np.linalg.norm(vectors - pivots[cells], axis=1),
                    np.linalg.norm(vectors, axis=1),
                ]
                yield pa.record_batch(
                    [*chunk.columns, *new_columns],
                    [*chunk.schema.names, "cell", "distance", "norm"],
                )

    return df.mapInArrow(
        assign_cells,
        "vec_id long, vector array<int>, cell long, distance double, norm double",
    )


def _search_tile(query_tile: pa.Table, data_tile: pa.Table, k: int) -> dict:
    """Return the top ``k`` matches within a tile for each query in its group."""
    dim = max(
        _lengths(side["vector"]).max(initial=0) for side in (query_tile, data_tile)
    )
    queries = _to_matrix(query_tile["vector"], dim)
    vectors = _to_matrix(data_tile["vector"], dim)
    if (
        np.abs(queries).sum(axis=1).max(initial=0) * np.abs(vectors).max(initial=0)
        >= _MAX_EXACT_DOUBLE
    ):
        queries = queries.astype(np.int64)
        vectors = vectors.astype(np.int64)
    query_ids = query_tile["vec_id"].to_numpy()
    vec_ids = data_tile["vec_id"].to_numpy()
    results = [np.empty((3, 0), np.int64)]
    batch_size = _SCORES_PER_BATCH // (len(vec_ids) + 1) + 1
    n_candidates = min(k + 1, len(vec_ids))
    for start in range(0, len(queries) if n_candidates else 0, batch_size):
        scores = queries[start : start + batch_size] @ vectors.T
        row, column = np.nonzero(
            scores >= np.partition(scores, -n_candidates, axis=1)[:, [-n_candidates]]
        )
        matches = np.array(
            [
                query_ids[start + row],
                vec_ids[column],
                scores[row, column].astype(np.int64),
            ]
        )
        matches = matches[:, matches[0] != matches[1]]
        matches = matches[:, np.lexsort([matches[1], -matches[2], matches[0]])]
        results.append(matches[:, concat_ranges(0, runs(matches[0])[1]) < k])
    return dict(zip(("query_id", "vec_id", "score"), np.hstack(results)))


def _lengths(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(vectors).to_numpy()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    lengths = _lengths(vectors)
    matrix = np.zeros((len(vectors), dim))
    matrix[segment_ids(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _squared_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    distances = vectors @ (-2 * pivots.T)
    distances += (vectors**2).sum(axis=1, keepdims=True)
    distances += (pivots**2).sum(axis=1)
    return distances
