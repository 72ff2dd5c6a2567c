"""Predict the probability that an entity's next statement reports a loss."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, lead, lit, nvl, tanh

from ledgerlake.functions.accounts import ratio
from ledgerlake.ledger import STATEMENT_KEY
from ledgerlake.operators.staging import checkpoint_rows

_FEATURES = ["is_loss", "margin", "recent_margin", "loss_share"]


def predict_losses(statements: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the ``loss_probability`` and actual outcome for each statement on or after ``cutoff_date``.

    A logistic regression is trained on statements whose next statement is dated before ``cutoff_date``.
    Features use only a statement's own margin and its entity's history up to that date, to avoid leakage.
    """
    history = checkpoint_rows(_with_features(statements))
    # Features are discretized, so training iterates over a table of counts with bounded size.
    train_df = checkpoint_rows(
        history.filter(col("next_date") < cutoff_date)
        .groupBy(*_FEATURES, col("next_is_loss").cast("int").alias("label"))
        .count()
    )
    return history.filter(col("period_date") >= cutoff_date).select(
        *STATEMENT_KEY,
        "next_is_loss",
        _fit_loss_model(train_df).alias("loss_probability"),
    )


def _with_features(statements: DataFrame) -> DataFrame:
    entity_window = Window.partitionBy("entity_id").orderBy("period_date")
    is_loss = col("net_result") < 0
    turnover = F.abs("revenue") + F.abs("expense")
    # Squash to [-1, 1], so a mistyped amount has no more influence than any clear profit or loss.
    margin = tanh(nvl(ratio(col("net_result"), turnover), lit(0)) * 10)
    features = {
        "is_loss": is_loss.cast("double"),
        "margin": margin,
        "recent_margin": avg(margin).over(entity_window.rowsBetween(-3, 0)),
        "loss_share": avg(is_loss.cast("double")).over(entity_window),
    }
    return statements.select(
        *STATEMENT_KEY,
        *(F.round(features[name], 1).alias(name) for name in _FEATURES),
        lead("period_date").over(entity_window).alias("next_date"),
        lead(is_loss).over(entity_window).alias("next_is_loss"),
    )


def _fit_loss_model(train_df: DataFrame) -> Column:
    """Return the fitted probability as a column expression, or the smoothed base rate if a class is missing."""
    label_counts = dict(train_df.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        return lit((label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2))
    features_df = train_df.withColumn("features", array_to_vector(array(*_FEATURES)))
    model = LogisticRegression(weightCol="count", regParam=0.01).fit(features_df)
    # Round to six decimals so reruns match exactly despite nondeterministic floating-point summation order.
    terms = (
        col(name) * round(float(weight), 6)
        for name, weight in zip(_FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, 6)))))
