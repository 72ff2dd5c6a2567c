import re

from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, try_mod

from ledgerlake.llm import jobs
from ledgerlake.llm.mixing import (
    allocate_tokens,
    mix_sources,
    with_source_targets,
    word_count,
)
from tests.comparison import get_query_plan, rows_of
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    make_random_text,
    split,
)


def weights(spark, *pairs):
    return spark.createDataFrame(list(pairs), "source string, weight int")


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    rows = [("a", 10, 3.0), ("b", 130, 2.0), ("c", 260, 1.0), ("d", 0, 1.0)]
    sources = spark.createDataFrame(
        rows, "source string, source_size long, weight double"
    )
    assert rows_of(with_source_targets(sources, 1.5, 2), "source", "target") == [
        ("a", 20),
        ("b", 260),
        ("c", 320),
        ("d", 0),
    ]
    assert rows_of(with_source_targets(sources, 9, 2), "source", "target") == [
        ("a", 20),
        ("b", 260),
        ("c", 520),
        ("d", 0),
    ]


def test_token_budgets_are_met_regardless_of_partitioning(spark, configure):
    docs = documents(
        spark,
        [
            (
                n,
                make_random_text(n, n % 17),
                ["hot", "hot", "hot", "small", None][n % 5],
            )
            for n in range(600)
        ],
    )
    source_weights = weights(spark, ("hot", 1), ("small", 3), (None, 1))
    allocations = allocate_tokens(
        docs, source_weights, word_count(), share=1, max_epochs=2
    )
    totals = allocations.groupBy("source", "source_size", "target").agg(
        F.sum("taken").alias("taken"),
        count_if(try_mod("taken", "size") > 0).alias("cut"),
    )
    totals = {row.source: row for row in totals.collect()}
    assert all(
        abs(row.taken - row.target) <= 0.5 and row.cut <= 1 for row in totals.values()
    )
    assert totals["small"].taken == 2 * totals["small"].source_size
    assert (
        totals[None].source_size
        < totals[None].taken
        == totals["hot"].taken
        < totals["hot"].source_size
    )

    baseline = rows_of(allocations, "doc_id", "taken")
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        rows_of(
            allocate_tokens(docs.repartition(5), source_weights, word_count(), 1, 2),
            "doc_id",
            "taken",
        )
        == baseline
    )
    assert (
        rows_of(
            allocate_tokens(docs, source_weights, word_count(), 1, 2, seed=1),
            "doc_id",
            "taken",
        )
        != baseline
    )


def test_mix_repeats_epochs_and_truncates_last_document(spark):
    docs = documents(spark, [(1, " a\nb  c d", "web"), (2, "x y z w", "unweighted")])
    mixed = mix_sources(docs, weights(spark, ("web", 1)), share=11 / 8)
    assert rows_of(mixed, "doc_id", "epoch", "text") == [
        (1, 0, " a\nb  c d"),
        (1, 1, " a\nb  c d"),
        (1, 2, " a\nb  c"),
    ]
    assert not re.search("EvalPython|InPandas|InArrow", get_query_plan(mixed))


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    source_weights = jobs.cyclic_weights(docs)
    assert rows_of(source_weights) == [("books", 3), ("web", 1), (None, 2)]
    allocations = allocate_tokens(
        docs, source_weights, word_count(), share=1.5, max_epochs=2
    )
    assert rows_of(allocations, "doc_id", "taken") == [
        *[(1, 160), (1, 160), (2, 0), (3, 0), (4, 0)],
        *[(5, 89_840), (6, 2), (7, 160), (None, 160)],
    ]
    assert_columns_preserved(allocations, "size")
    mixed = mix_sources(docs, source_weights, share=1.5, max_epochs=2)
    assert sum(len(split(row.text)) for row in mixed.collect()) == 90_482
    assert_columns_preserved(mixed, "epoch")
    assert (
        mix_sources(
            documents(spark, []), jobs.cyclic_weights(documents(spark, []))
        ).count()
        == 0
    )


def test_job_allocates_150_percent_of_corpus_size(spark, medium_tables):
    rows = jobs.source_mix(spark, medium_tables).collect()
    targets = {row.source: row.target for row in rows}
    assert round(sum(targets.values()), 3) == 1.5 * sum(row.size for row in rows)
    assert all(
        abs(sum(row.taken for row in rows if row.source == source) - targets[source])
        <= 0.5
        for source in targets
    )
    assert all(
        row.taken <= 2 * row.size and row.target <= 2 * row.source_size for row in rows
    )
