import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import jobs, jobs_sql
from ledgerlake.llm.blocks import Blocks
from ledgerlake.llm.fm_index import STRETCH, FMIndex
from ledgerlake.llm.substring_dedup import remove_repeated_passages
from tests.comparison import assert_matches_sql, get_query_plan, rows_of
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    make_random_text,
    split,
)


def expected_words_after_dedup(
    texts: dict[int, str], window_size: int
) -> dict[int, list[str]]:
    seen_windows, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split(text)
        windows = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        duplicate_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen_windows
            for offset in range(window_size)
        }
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
        seen_windows.update(windows)
    return deduplicated


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 3), min_size=4, max_size=90), min_size=1, max_size=6
    ),
    st.integers(1, 4),
)
def test_fm_index_finds_exactly_the_windows_seen_in_earlier_passages(
    passages, window_size
):
    word_ids = np.unique(np.concatenate(passages), return_inverse=True)[1]
    lengths = np.array([len(passage) for passage in passages])
    doc_ranks = np.arange(len(passages)) // 2
    texts = [bytes(passage) for passage in passages]
    expected = [
        start + window_size <= len(text)
        and any(
            text[start : start + window_size] in earlier_text
            for earlier_text in texts[: 2 * doc_rank]
        )
        for text, doc_rank in zip(texts, doc_ranks)
        for start in range(len(text))
    ]
    index = FMIndex(word_ids, lengths, doc_ranks, longest=STRETCH + window_size)
    assert (
        index.matched_windows(word_ids, lengths, doc_ranks, window_size).tolist()
        == expected
    )


def test_removes_duplicate_passage_from_later_documents_and_preserves_whitespace(spark):
    docs_df = documents(
        spark,
        [(9, "Hi,\n\ta b  c d\nbye é"), (4, "a b c d"), (5, "a b c e a b c e A b c d")],
    )
    assert rows_of(
        remove_repeated_passages(docs_df, min_words=4),
        "doc_id",
        "text",
        "n_removed",
        "removed_spans",
    ) == [
        (4, "a b c d", 0, []),
        (5, "a b c e a b c e A b c d", 0, []),
        (9, "Hi,\n\tbye é", 4, [(1, 5)]),
    ]


@pytest.mark.parametrize(
    "blocks, copies_per_shard",
    [(Blocks(1, 1), 256), (Blocks(7, 1), 4), (Blocks(2, 3), 1)],
)
def test_deduplication_is_exact_regardless_of_partitioning(
    spark, blocks, copies_per_shard
):
    rng = random.Random(1)
    boilerplate = make_random_text("everywhere", 40)
    texts = [
        f"{make_random_text(n, n % 30)}\n{boilerplate} {make_random_text(-n, 5)}"
        for n in range(120)
    ]
    texts += [
        apply_random_edits(make_random_text("original", 1500), rng.randrange(40), rng)
        for _ in range(12)
    ]
    texts += [make_random_text(n, 200, vocabulary=2) for n in range(20)] + [
        "la " * n for n in (12, 13, 500, 40)
    ]
    texts = dict(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))
    deduplicated_df = remove_repeated_passages(
        documents(spark, texts.items()), 13, copies_per_shard, blocks
    )
    assert {
        row.doc_id: split(row.text) for row in deduplicated_df.collect()
    } == expected_words_after_dedup(texts, 13)


def test_handles_edge_case_rows(spark):
    deduplicated_df = remove_repeated_passages(make_edge_case_documents(spark))
    assert rows_of(deduplicated_df, "doc_id", "n_words", "n_removed") == [
        *[(1, 80, 0)] * 2,
        *[
            (2, 0, 0),
            (3, 0, 0),
            (4, 0, 0),
            (5, 60_000, 0),
            (6, 1, 0),
            (7, 80, 80),
            (None, 80, 80),
        ],
    ]
    blank_rows = rows_of(
        deduplicated_df.filter("doc_id IN (2, 3, 4, 7)"), "doc_id", "text"
    )
    assert blank_rows == [(2, None), (3, ""), (4, " \t\r\n\v\f "), (7, "")]
    assert_columns_preserved(deduplicated_df, "n_words")
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    assert rows_of(
        remove_repeated_passages(documents(spark, [(1, None)])), "text", "n_words"
    ) == [(None, 0)]


def test_job_matches_reference_sql_and_scans_input_once(spark, medium_tables):
    result_df = jobs.repeated_passages(spark, medium_tables)
    assert_matches_sql(result_df, jobs_sql.REPEATED_PASSAGES, medium_tables)
    assert (
        get_query_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("Scan parquet")
        == 1
    )
