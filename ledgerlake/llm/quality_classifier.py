"""A quality classifier by co-training (Blum and Mitchell, 1998) of a text view and a page-metadata view.

Each view has its own logistic regression model. In every round, both models score the unlabelled
documents, and each model's most confident predictions become pseudo-labels for the other. A holdout
set is used to calibrate the models and fit their ensemble weights.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, desc, lit, xxhash64

from ledgerlake.llm.arrays import bounded_slices
from ledgerlake.llm.labelled import sample_labels
from ledgerlake.llm.quality_views import (
    METADATA_WIDTH,
    TEXT_WIDTH,
    metadata_features,
    text_features,
)
from ledgerlake.llm.words import Words
from ledgerlake.operators.staging import checkpoint_rows

_VIEWS = {"text_score": slice(0, TEXT_WIDTH), "metadata_score": slice(TEXT_WIDTH, None)}
_HOLDOUT_INTERVAL = 4
_PSEUDO_LABEL_WEIGHT = 0.3
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model that predicts whether a document is good."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        targets: np.ndarray,
        sample_weight: np.ndarray | float,
        ridge: float,
    ) -> "Logistic":
        """Fit an L2-regularized model with Newton's method. With no training rows, the model predicts 0.5."""
        design = np.column_stack([features, np.ones(len(features))])
        coefs = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = _sigmoid(design @ coefs)
            gradient = design.T @ (sample_weight * (probs - targets)) + ridge * coefs
            scaled = design * np.sqrt(sample_weight * probs * (1 - probs))[:, None]
            step = np.linalg.solve(
                scaled.T @ scaled + ridge * np.eye(len(coefs)), gradient
            )
            coefs -= step
            if np.abs(step).max() < 1e-3:
                break
        return cls(coefs[:-1], coefs[-1])

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return (features * self.weights).sum(axis=1) + self.intercept

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Logistic":
        """Return a model calibrated by Platt scaling on holdout rows, or this model if either class is missing."""
        if labels.all() or not labels.any():
            return self
        platt = Logistic.fit(
            self.log_odds(features)[:, None], _platt_targets(labels), 1.0, ridge=0.1
        )
        return Logistic(
            self.weights * platt.weights[0],
            self.intercept * platt.weights[0] + platt.intercept,
        )


@dataclass(frozen=True)
class QualityClassifier:
    """The calibrated per-view models, their ensemble model, and the number of pseudo-labels each view received."""

    views: tuple[Logistic, Logistic]
    combination: Logistic = Logistic(np.full(2, 0.5), 0.0)
    pseudo_labels: tuple[int, int] = (0, 0)

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``text_score``, ``metadata_score`` and ``score`` to the output of :func:`extract_view_features`.

        Each score is a predicted probability that the document is good.
        """

        def add_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                log_odds = self.view_log_odds(_to_feature_matrix(batch["features"]))
                scores = [
                    *_sigmoid(log_odds).T,
                    _sigmoid(self.combination.log_odds(log_odds)),
                ]
                yield pa.record_batch(
                    [*batch.columns, *scores], [*batch.schema.names, *_VIEWS, "score"]
                )

        schema = f"{features.schema.toDDL()}, text_score double, metadata_score double, score double"
        return features.mapInArrow(add_scores, schema)

    def view_log_odds(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                view.log_odds(features[:, cols])
                for view, cols in zip(self.views, _VIEWS.values())
            ]
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    attributes: Sequence[str] = ("source", "lang"),
    label: str = "quality",
    max_labelled: int = 10_000,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``text_score``, ``metadata_score``, the combined ``score`` and ``kept`` for every row.

    ``attributes`` names the metadata columns, where null is treated as a regular value. Null text is treated
    as empty, texts are not truncated, and duplicate rows get identical scores. Other columns are ignored.
    Without labels every score is 0.5, which passes the default threshold. Empty input returns an empty
    DataFrame. See :func:`co_train`.
    """
    features = checkpoint_rows(extract_view_features(docs, attributes))
    scored = co_train(features, labels, label, max_labelled).score(features)
    return scored.drop("features").withColumn("kept", col("score") >= min_score)


def extract_view_features(docs: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return ``doc_id`` and ``features``, with both views packed as float16 in under 700 bytes per row."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(batch, batch["text"]):
                words = Words(rows["text"])
                features = np.hstack(
                    [text_features(words), metadata_features(words, rows["attributes"])]
                ).astype("<f2")
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "features": [row.tobytes() for row in features],
                    }
                )

    hashed = array(*(xxhash64(lit(name), col(name)) for name in attributes)).cast(
        "array<long>"
    )
    inputs = docs.select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        hashed.alias("attributes"),
    )
    return inputs.mapInArrow(extract, "doc_id long, features binary")


def co_train(
    features: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_labelled: int = 10_000,
    exchanges: int = 3,
    max_per_exchange: int = 1_000,
    confidence: float = 0.95,
    seed: int = 0,
) -> QualityClassifier:
    """Fit both views on at most ``max_labelled`` labelled documents, then refit on each other's pseudo-labels.

    In each round, a view pseudo-labels at most ``max_per_exchange`` documents whose calibrated probability is
    at least ``confidence``, with class quotas proportional to the labelled sample. Training therefore collects
    at most ``max_labelled + 2 * exchanges * max_per_exchange`` feature rows to the driver.
    """
    labelled = _Examples.collect(
        features.join(sample_labels(labels, label, max_labelled, seed), "doc_id")
    )
    # Stratify the split by ranking on the label, so the same fraction of each class is held out.
    is_holdout = (
        np.argsort(np.argsort(labelled.good, kind="stable")) % _HOLDOUT_INTERVAL
        == _HOLDOUT_INTERVAL - 1
    )
    training = labelled.take(~is_holdout)
    holdout = labelled.take(is_holdout)
    positive_quota = round(
        max_per_exchange * (labelled.good.sum() + 1) / (len(labelled.good) + 2)
    )
    quotas = {True: positive_quota, False: max_per_exchange - positive_quota}

    pseudo_labelled, used_ids = ([], []), labelled.ids
    classifier = QualityClassifier(_fit_views(training, pseudo_labelled, holdout))
    for _ in range(exchanges):
        used_ids_df = features.sparkSession.createDataFrame(
            pa.table({"doc_id": used_ids})
        )
        scored = classifier.score(
            features.dropna().join(broadcast(used_ids_df), "doc_id", "left_anti")
        )
        new_batches = [
            _select_most_confident(scored, view, quotas, confidence) for view in _VIEWS
        ]
        if not any(len(batch.ids) for batch in new_batches):
            break
        for view_batches, batch in zip(pseudo_labelled, reversed(new_batches)):
            view_batches.append(batch)
        used_ids = np.concatenate([used_ids, *(batch.ids for batch in new_batches)])
        classifier = QualityClassifier(_fit_views(training, pseudo_labelled, holdout))

    ensemble = classifier.combination
    if holdout.good.any() and not holdout.good.all():
        log_odds = classifier.view_log_odds(holdout.features)
        ensemble = Logistic.fit(log_odds, _platt_targets(holdout.good), 1.0, ridge=0.1)
    pseudo_label_counts = tuple(
        sum(len(batch.ids) for batch in view_batches)
        for view_batches in pseudo_labelled
    )
    return QualityClassifier(classifier.views, ensemble, pseudo_label_counts)


@dataclass(frozen=True)
class _Examples:
    """A bounded set of labelled or pseudo-labelled documents, collected to the driver and sorted by id."""

    ids: np.ndarray
    good: np.ndarray
    features: np.ndarray

    @classmethod
    def collect(cls, df: DataFrame) -> "_Examples":
        deduplicated = df.groupBy("doc_id").agg(
            F.min("good").alias("good"), F.min("features").alias("features")
        )
        table = deduplicated.toArrow().sort_by("doc_id")
        return cls(
            table["doc_id"].to_numpy(),
            table["good"].to_numpy(),
            _to_feature_matrix(table["features"]),
        )

    def take(self, mask: np.ndarray) -> "_Examples":
        return _Examples(self.ids[mask], self.good[mask], self.features[mask])


def _fit_views(
    training: _Examples, pseudo_labelled: Sequence[list[_Examples]], holdout: _Examples
) -> tuple[Logistic, ...]:
    """Fit each view's model on the true labels and the other view's pseudo-labels, then calibrate it."""
    models = []
    for cols, view_batches in zip(_VIEWS.values(), pseudo_labelled):
        features = np.vstack(
            [examples.features[:, cols] for examples in (training, *view_batches)]
        )
        labels = np.concatenate(
            [examples.good for examples in (training, *view_batches)]
        )
        sample_weight = np.where(
            np.arange(len(labels)) < len(training.good), 1.0, _PSEUDO_LABEL_WEIGHT
        )
        model = Logistic.fit(features, labels, sample_weight, ridge=0.01)
        models.append(model.calibrated(holdout.features[:, cols], holdout.good))
    return tuple(models)


def _select_most_confident(
    scored: DataFrame, score_col: str, quotas: dict[bool, int], confidence: float
) -> _Examples:
    """Collect one view's most confident positive and negative predictions across the corpus."""
    top_positives, top_negatives = (
        scored.filter(probability >= confidence)
        .select(
            "doc_id", "features", lit(label).alias("good"), probability.alias("chance")
        )
        .orderBy(desc("chance"), "doc_id")
        .limit(quotas[label])
        for label, probability in ((True, col(score_col)), (False, 1 - col(score_col)))
    )
    return _Examples.collect(top_positives.union(top_negatives))


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(features.to_pylist()), "<f2").reshape(
        -1, TEXT_WIDTH + METADATA_WIDTH
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _platt_targets(labels: np.ndarray) -> np.ndarray:
    """Return Platt's smoothed targets, which prevent overconfidence on small, perfectly separable samples."""
    return np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
