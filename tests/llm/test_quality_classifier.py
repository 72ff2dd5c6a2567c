import numpy as np

from ledgerlake.llm import jobs
from ledgerlake.llm.quality_classifier import (
    co_train,
    score_quality,
    extract_view_features,
)
from ledgerlake.operators.staging import checkpoint_rows
from ledgerlake.plans.inputs import read
from tests.comparison import rows_of
from tests.llm.corpora import documents, make_edge_case_documents, make_random_text

LABELS_SCHEMA = "doc_id long, quality int"


def test_metadata_pseudo_labels_train_text_view_to_reject_unlabelled_junk(spark):
    # Synthetic junk: the all-caps documents are labelled; the numeric ones are unlabelled but share their source.
    clean = [(n, make_random_text(n, 60), "library") for n in range(400)]
    all_caps = [(n, make_random_text(n, 60).upper(), "farm") for n in range(400, 600)]
    letters_to_digits = str.maketrans("abdeiklmnorstu", "01234567890123")
    numeric = [
        (n, make_random_text(n, 60).translate(letters_to_digits), "farm")
        for n in range(600, 800)
    ]
    features = checkpoint_rows(
        extract_view_features(documents(spark, clean + all_caps + numeric), ["source"])
    )
    labels = spark.createDataFrame(
        [(n, int(n < 400)) for n in range(200, 600)], LABELS_SCHEMA
    )

    def mean_numeric_text_score(classifier) -> float:
        return (
            classifier.score(features)
            .filter("doc_id >= 600")
            .agg({"text_score": "avg"})
            .first()[0]
        )

    baseline = co_train(features, labels, exchanges=0)
    co_trained = co_train(features, labels, confidence=0.9)
    assert baseline.pseudo_labels == (0, 0) and min(co_trained.pseudo_labels) > 0
    assert mean_numeric_text_score(co_trained) < 0.1 < mean_numeric_text_score(baseline)


def test_scores_are_accurate_and_calibrated_on_held_out_labels(spark, medium_tables):
    docs = read(spark, medium_tables, "documents")
    labels = read(spark, medium_tables, "labels")
    rows = (
        score_quality(docs, labels.filter("doc_id % 3 > 0"))
        .join(labels.filter("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept == row.quality for row in rows]) >= 0.95
    assert np.mean([(row.score - row.quality) ** 2 for row in rows]) <= 0.03


def test_handles_edge_case_rows(spark):
    labels = spark.createDataFrame(
        [(1, 1), (1, 1), (2, None), (None, 0), (6, 0), (99, 0)], LABELS_SCHEMA
    )
    scores = rows_of(
        score_quality(make_edge_case_documents(spark), labels), "doc_id", "score"
    )
    assert [doc_id for doc_id, _ in scores] == [1, 1, 2, 3, 4, 5, 6, 7, None]
    assert (
        scores[0] == scores[1]
        and scores[0][1] > 0.5 > scores[6][1]
        and all(0 <= score <= 1 for _, score in scores)
    )
    assert set(
        rows_of(
            score_quality(make_edge_case_documents(spark), labels.limit(0)),
            "score",
            "kept",
        )
    ) == {(0.5, True)}
    assert score_quality(documents(spark, []), labels).collect() == []


def test_job_scores_every_document(spark, small_tables):
    result = jobs.quality_scores(spark, small_tables)
    assert rows_of(result.dropna(), "doc_id") == rows_of(
        read(spark, small_tables, "documents"), "doc_id"
    )
