"""Iterative algorithms for graphs of any depth, with an iteration count logarithmic in the depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from ledgerlake.operators.staging import checkpoint_rows, prepare_lookup, written
from ledgerlake.sources.storage import create_scratch_folder

# Extra hops within an iteration reuse the same lookup table, so they are cheaper than extra iterations.
_MOVES_PER_PASS = 4


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return one row for each ``origin`` and each ``target`` reachable from it, including itself.

    ``edges`` has one row per origin, with a null target for terminal nodes. Each iteration doubles the
    maximum path length. A fully traversed cycle adds no new pairs, so the search still terminates.
    """
    self_loops = edges.selectExpr("origin", "origin AS target", "0 AS steps")
    scratch_dir = create_scratch_folder(edges.sparkSession)
    depth = 1
    paths = written(
        self_loops.union(
            edges.filter("origin <> target").selectExpr("origin", "target", "1")
        ),
        scratch_dir,
    )
    while not (
        frontier := paths.filter(col("steps") == depth).selectExpr(
            "origin", "target AS via"
        )
    ).isEmpty():
        extended_paths = frontier.join(paths.withColumnRenamed("origin", "via"), "via")
        all_paths = paths.union(
            extended_paths.select("origin", "target", col("steps") + depth)
        )
        paths = written(
            all_paths.groupBy("origin", "target").agg(F.min("steps").alias("steps")),
            scratch_dir,
        )
        depth *= 2
    return paths.drop("steps")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the smallest node of its component as ``root``.

    Roots themselves are omitted. Uses the large-star/small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). It never increases the edge count and needs
    only each node's minimum neighbour, so high-degree nodes cost no more than others.
    """
    src, dst = map(col, pairs.columns)
    edges = pairs.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    scratch_dir = create_scratch_folder(pairs.sparkSession)
    edges = written(edges.distinct(), scratch_dir)
    while not _is_star_forest(edges):
        edges = written(_small_star(checkpoint_rows(_large_star(edges))), scratch_dir)
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_lookup(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repeatedly replace each edge's smaller endpoint with that endpoint's minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    for _ in range(_MOVES_PER_PASS):
        edges = edges.join(min_neighbours, "root", "left").select(
            "node", coalesce("lowest", "root").alias("root")
        )
    return edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(new_node.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one root, and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, roots)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("roots").alias("roots"), count("*").alias("links")
    )
    return degrees.filter("roots > 0 AND links > 1").isEmpty()
