import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ledgerlake.llm import jobs, jobs_sql
from ledgerlake.llm.voronoi_search import plan_search, quantize, top_k_inner_products
from tests.comparison import assert_matches_sql, rows_of

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def table(spark, matrix):
    return spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)


def clustered() -> np.ndarray:
    rng = np.random.default_rng(0)
    return 1000 * np.eye(16, dtype=int)[rng.integers(0, 16, 1600)] + rng.integers(
        -30, 30, (1600, 16)
    )


def uneven() -> np.ndarray:
    """Generate skewed data: widely varying norms, zero vectors, many ties, and one vector in a third of the rows."""
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (900, 3)) * rng.integers(0, 9, (900, 1))
    matrix[::3] = [5, 5, 5]
    return matrix


def huge() -> np.ndarray:
    """Generate vectors whose inner products are too large to rank correctly in double precision."""
    return 2**29 + np.random.default_rng(2).integers(-2, 3, (100, 4))


@pytest.mark.parametrize("vectors", [clustered, uneven, huge])
def test_top_k_matches_brute_force_search(spark, vectors):
    matrix, expected = vectors(), []
    for query_id in range(0, len(matrix), 5):
        scores = (matrix @ matrix[query_id]).tolist()
        ranked = sorted(
            (-score, neighbor_id)
            for neighbor_id, score in enumerate(scores)
            if neighbor_id != query_id
        )
        expected += [
            (query_id, rank, neighbor_id, -score)
            for rank, (score, neighbor_id) in enumerate(ranked[:4], 1)
        ]
    vectors_df = table(spark, matrix)
    assert (
        rows_of(
            top_k_inner_products(
                vectors_df.filter("vec_id % 5 = 0"),
                vectors_df,
                4,
                group_size=8,
                tile_size=100,
            )
        )
        == expected
    )


def test_clustered_vectors_are_replicated_only_to_relevant_groups(spark):
    vectors_df = table(spark, clustered())
    groups_df, replicas_df = plan_search(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k=4, group_size=10
    )
    assert groups_df.select("group").distinct().count() == 32
    assert replicas_df.count() < 32 * 1600 / 5


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, -0.1]),
        (1, [1.0, -0.1]),
        (2, [2.0]),
        (3, []),
        (None, [9.0, 9.0]),
        (4, None),
    ]
    rows += [
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (8, [1e30, 1.0]),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    edge_case_df = embeddings_df.withColumns(
        {"vector": quantize(col("embedding"), 2), "cell": lit("x"), "score": lit(None)}
    )
    assert rows_of(top_k_inner_products(edge_case_df, edge_case_df, 5)) == [
        *[(1, 1, 2, 8), (1, 2, 3, 0), (2, 1, 1, 8)],
        *[(2, 2, 3, 0), (3, 1, 1, 0), (3, 2, 2, 0)],
    ]
    assert top_k_inner_products(edge_case_df, edge_case_df.limit(0), 5).collect() == []
    assert top_k_inner_products(edge_case_df.limit(0), edge_case_df, 5).collect() == []


def test_job_matches_reference_sql(spark, medium_tables):
    assert_matches_sql(
        jobs.nearest_vectors(spark, medium_tables),
        jobs_sql.NEAREST_VECTORS,
        medium_tables,
    )
