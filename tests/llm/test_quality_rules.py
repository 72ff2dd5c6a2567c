import random
import re
from collections import Counter

import numpy as np

from ledgerlake.llm import jobs
from ledgerlake.llm.decision_list import DecisionList, learn_decision_list
from ledgerlake.llm.quality_rules import (
    apply_quality_rules,
    filter_by_quality_rules,
    learn_quality_rules,
)
from ledgerlake.plans.inputs import read
from tests.comparison import get_query_plan, rows_of, collect_column
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    make_random_text,
    split,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_quality_metrics(text: str) -> tuple:
    words = split(text)
    lines = [line for line in text.split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_python_reference(spark):
    rng, fragments = random.Random(0), [
        "a",
        "b ",
        "a ",
        "\n",
        "\r\n",
        "\v",
        "  ",
        "𐍈",
        " ",
        "\x85",
        "#<",
        "a b c\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        make_random_text(1, 49),
        make_random_text(1, 50),
        f"{make_random_text(1, 25)} {'x ' * 25}",
        f"{make_random_text(1, 25)} {'x ' * 26}",
        "a a a a",
    ]
    classified_df = apply_quality_rules(
        documents(spark, enumerate(texts)), DecisionList()
    )
    assert rows_of(classified_df, "doc_id", *BASE_COLUMNS) == [
        (doc_id, *expected_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.integers(0, 10, 6000).astype(float) for name in "abcd"}
    true_labels = (features["a"] > 7) | (features["b"] <= 2) & (features["c"] > 4)
    learned_rules = learn_decision_list(
        features, true_labels ^ (rng.random(6000) < 0.02)
    )
    assert [sorted(rule.split(" AND ")) for rule in learned_rules.conditions()] == [
        ["a > 7.5"],
        ["b <= 2.5", "c > 4.5"],
    ]


def test_learned_rules_are_accurate_on_held_out_labels(spark, medium_tables):
    docs_df = read(spark, medium_tables, "documents")
    labels_df = read(spark, medium_tables, "labels")
    classified_df = apply_quality_rules(
        docs_df, learn_quality_rules(docs_df, labels_df.where("doc_id % 3 > 0"))
    )
    held_out_rows = (
        classified_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
        .where("n_words >= 50")
        .collect()
    )
    assert np.mean([row.kept == row.quality for row in held_out_rows]) >= 0.95
    assert not re.search(
        "EvalPython|InPandas|InArrow|Exchange", get_query_plan(classified_df)
    )


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    labels_df = spark.createDataFrame(
        [(1, 1), (1, 0), (2, None), (None, 0), (3, 1), (99, 0)],
        "doc_id long, quality int",
    )
    rules = learn_quality_rules(docs_df, labels_df)
    assert (
        rules
        == DecisionList()
        == learn_quality_rules(documents(spark, []), labels_df.limit(0))
    )
    classified_df = apply_quality_rules(docs_df, rules)
    assert (
        rows_of(classified_df.where("doc_id IN (2, 3, 4)"), *BASE_COLUMNS, "kept")
        == [(0, 0, 0, 0, 0, True, False)] * 3
    )
    assert_columns_preserved(classified_df, "n_words", "kept")
    assert collect_column(filter_by_quality_rules(docs_df, rules), "doc_id") == [
        1,
        1,
        5,
        7,
        None,
    ]
    assert_columns_preserved(filter_by_quality_rules(docs_df, rules))
    assert apply_quality_rules(documents(spark, []), rules).collect() == []


def test_job_computes_metrics_for_every_document(spark, small_tables):
    texts = rows_of(read(spark, small_tables, "documents"), "doc_id", "text")
    result_df = jobs.quality_verdicts(spark, small_tables)
    assert rows_of(result_df, "doc_id", *BASE_COLUMNS) == [
        (doc_id, *expected_quality_metrics(text)) for doc_id, text in texts
    ]
    assert result_df.where("kept AND base_failed").isEmpty()
