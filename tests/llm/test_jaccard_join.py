import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from ledgerlake.llm import jobs, jobs_sql
from ledgerlake.llm.blocks import Blocks
from ledgerlake.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from ledgerlake.llm.shingles import PrefixScheme
from tests.comparison import assert_matches_sql, rows_of, collect_column
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    make_random_text,
    split,
)


def brute_force_groups(texts: list[str]) -> list[tuple[int, int, int]]:
    shingle_sets = [
        {tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)}
        for words in map(split, texts)
    ]
    roots = list(range(len(texts)))
    for i, j in combinations(roots, 2):
        if roots[i] != roots[j] and 5 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= 4 * len(shingle_sets[i] | shingle_sets[j]):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(shingles), root)
        for doc_id, (shingles, root) in enumerate(zip(shingle_sets, roots))
    ]


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(4, 5), Fraction(1)])
def test_sets_at_similarity_threshold_share_a_signature(threshold):
    rng = np.random.default_rng(0)
    scheme = PrefixScheme(threshold, (4, 7))
    for n_shared in [*range(1, 140), 1000, 4000] * 3:
        n_unshared = int(n_shared / threshold) - n_shared
        tokens = np.sort(
            rng.integers(2**64, size=n_shared + n_unshared, dtype=np.uint64)
        )
        membership = rng.permutation(
            [0] * n_shared
            + rng.choice([1, 2], n_unshared, p=rng.dirichlet([0.3, 0.3])).tolist()
        )
        frequencies = np.where(
            membership == 0, rng.integers(2, 10, len(tokens)), rng.integers(1, 8)
        )
        left_signatures, right_signatures = (
            scheme.signatures(
                tokens[membership != side], frequencies[membership != side]
            )
            for side in (1, 2)
        )
        assert len(np.intersect1d(left_signatures, right_signatures))


def test_signatures_use_rare_tokens_directly_and_combine_frequent_tokens():
    tokens = np.sort(
        np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    )
    scheme = PrefixScheme(Fraction(4, 5), (64, 4096))
    unique, rare, frequent = (
        scheme.signatures(tokens, np.full(len(tokens), count))
        for count in (1, 2, 10**6)
    )
    assert len(unique) == 0
    assert rare.tolist() == tokens[:4001].tolist()
    assert not np.isin(frequent, tokens).any() and len(frequent) < 2 * len(tokens)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{n}" for n in range(30)]
    texts = [" ".join(words[: n_shingles + 4]) for n_shingles in (25, 20, 16, 12)] + [
        "A b",
        "a\nB",
        "a b É",
        "a b é",
    ]
    assert rows_of(find_near_duplicate_groups(documents(spark, enumerate(texts)))) == [
        *[(0, 25, 0), (1, 20, 0), (2, 16, 0), (3, 12, 3)],
        *[(4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 7)],
    ]


@pytest.mark.parametrize("part_bytes, blocks", [(2**20, None), (12_000, Blocks(2, 2))])
def test_large_groups_match_brute_force(spark, part_bytes, blocks):
    rng = random.Random(2)
    base_text = make_random_text("base", 150)
    texts = [
        apply_random_edits(base_text, rng.randrange(2, 9), rng) for _ in range(150)
    ] + [make_random_text("copied", 50)] * 60
    texts += [
        apply_random_edits(
            f"{base_text} {make_random_text('tail', 40)}", rng.randrange(3), rng
        )
        for _ in range(50)
    ]
    texts += [apply_random_edits(text, 3, rng) for text in texts[:80]] + [
        make_random_text(n, 70, vocabulary=2) for n in range(40)
    ]
    rng.shuffle(texts)
    docs = documents(spark, enumerate(texts))
    groups = find_near_duplicate_groups(
        docs, class_bounds=(4, 50), part_bytes=part_bytes, blocks=blocks
    )
    assert rows_of(groups) == brute_force_groups(texts)


def test_handles_edge_case_rows(spark):
    groups = find_near_duplicate_groups(make_edge_case_documents(spark))
    assert rows_of(groups) == [
        (1, 76, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 0, 4),
        (5, 59_996, 5),
        (6, 1, 6),
        (7, 76, 1),
    ]
    deduped = drop_near_duplicates(make_edge_case_documents(spark))
    assert collect_column(deduped, "doc_id") == [1, 1, 2, 3, 4, 5, 6, None]
    assert_columns_preserved(deduped)
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
    assert rows_of(find_near_duplicate_groups(documents(spark, [(1, None)]))) == [
        (1, 0, 1)
    ]


def test_job_matches_reference_sql(spark, medium_tables):
    assert_matches_sql(
        jobs.near_duplicates(spark, medium_tables),
        jobs_sql.NEAR_DUPLICATES,
        medium_tables,
    )
