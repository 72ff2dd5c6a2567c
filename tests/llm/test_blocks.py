import pytest
from pyspark.sql.functions import col, count, count_distinct, explode, lit, sequence

from ledgerlake.llm import blocks
from ledgerlake.llm.blocks import Blocks, Corpus
from ledgerlake.llm.jaccard_join import find_near_duplicate_groups
from ledgerlake.llm.substring_dedup import remove_repeated_passages
from ledgerlake.operators.staging import BROADCAST_LIMIT_SETTING
from tests.comparison import rows_of
from tests.llm.corpora import documents, make_random_text

REPEATED = make_random_text("repeated", 100)
OTHER = make_random_text("other", 100)
N_REPEATS = 3000


def make_skewed_documents(spark):
    """Build three unique documents, plus one text duplicated thousands of times under ID 2 and under a null ID."""
    unique_docs = documents(spark, [(1, OTHER), (3, f"{REPEATED} end"), (4, None)])
    repeated_docs = documents(spark, [(2, REPEATED), (None, REPEATED)])
    fetch_ids = explode(sequence(lit(1), lit(N_REPEATS)))
    return unique_docs.withColumn("fetch", lit(1)).union(
        repeated_docs.withColumn("fetch", fetch_ids)
    )


@pytest.mark.parametrize(
    "size, expected",
    [(0, (1, 1)), (2**31, (512, 1)), (2**31 + 1, (23, 2)), (10**14, (288, 3))],
)
def test_fan_out_stays_bounded_as_corpus_grows(size, expected):
    assert Blocks.sized_for(size) == Blocks(*expected)


def test_heavily_duplicated_rows_collapse_to_one_representative(spark):
    corpus = Corpus.of(make_skewed_documents(spark).dropna(subset="doc_id"))
    assert rows_of(corpus.rows, "doc_id", "fetch") == [
        (1, 1),
        (2, None),
        (3, 1),
        (4, 1),
    ]
    assert corpus.repeats.count() == N_REPEATS and corpus.size < 10_000


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_representative_result_propagates_to_all_duplicates(
    spark, configure, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    deduped = remove_repeated_passages(make_skewed_documents(spark))
    assert rows_of(
        deduped.groupBy("doc_id", "text", "n_removed").agg(
            count("*"), count_distinct("fetch")
        )
    ) == [
        (1, OTHER, 0, 1, 1),
        (2, REPEATED, 0, N_REPEATS, N_REPEATS),
        (3, "end", 100, 1, 1),
        (4, None, 0, 1, 1),
        (None, "", 100, N_REPEATS, N_REPEATS),
    ]


def test_heavily_duplicated_rows_appear_once_in_near_duplicate_groups(spark):
    assert rows_of(find_near_duplicate_groups(make_skewed_documents(spark))) == [
        (1, 96, 1),
        (2, 96, 2),
        (3, 97, 2),
        (4, 0, 4),
    ]


def test_hash_collisions_do_not_merge_documents(spark, monkeypatch):
    monkeypatch.setattr(
        blocks, "row_hash", lambda: (col("doc_id") % 2).alias("row_hash")
    )
    docs = documents(spark, [(n, make_random_text(n % 5, 30)) for n in range(8)])
    deduped = remove_repeated_passages(docs, blocks=Blocks(3, 1))
    assert rows_of(deduped, "doc_id", "text") == [
        (n, make_random_text(n, 30) if n < 5 else "") for n in range(8)
    ]
    assert rows_of(find_near_duplicate_groups(docs, blocks=Blocks(3, 1))) == [
        (n, 26, n % 5) for n in range(8)
    ]
