"""Quality filtering with a learned list of interpretable rules, using only DataFrame operations."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct

from ledgerlake.llm.columns import unpack_row, text_or_empty, pack_row
from ledgerlake.llm.decision_list import DecisionList, learn_decision_list
from ledgerlake.llm.labelled import sample_labels
from ledgerlake.llm.text_statistics import COUNTS, RATIOS, text_statistics


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_labelled: int = 10_000,
    seed: int = 0,
) -> DecisionList:
    """Learn rules over the text ratios that reject the documents whose ``label`` is 0.

    Collects statistics for at most ``max_labelled`` documents to the driver, deduplicated by id. If either
    class is missing from the labelled sample, the list is empty and rejects nothing.
    """
    sample = docs.select("doc_id", "text").join(
        sample_labels(labels, label, max_labelled, seed), "doc_id"
    )
    stats = sample.select(
        "doc_id", "good", inline(array(text_statistics(text_or_empty())))
    )
    deduplicated = stats.groupBy("doc_id").agg(
        F.min(struct(col("good").cast("double"), *RATIOS))
    )
    rows = [values for _, values in sorted(deduplicated.collect())]
    targets, *ratios = np.array(rows, float).reshape(-1, 1 + len(RATIOS)).T
    return learn_decision_list(dict(zip(RATIOS, ratios)), targets == 0, seed=seed)


def apply_quality_rules(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Evaluate the rules in one pass without a shuffle, adding the text counts and three result columns.

    ``base_failed`` flags a text with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` of them in repeated windows. ``rejected_by`` is the first learned rule that the
    text matches. ``kept`` is true if neither applies. New columns replace input columns of the same names.

    Null text is treated as empty, with zero words. Texts are not truncated, duplicate rows get identical
    results, and nulls in other columns have no effect. Empty input returns an empty DataFrame.
    """
    evaluated = _judge(docs, rules, min_words, max_repeat_percent)
    return unpack_row(
        evaluated,
        **{name: col(name) for name in (*COUNTS, "base_failed", "rejected_by", "kept")},
    )


def filter_by_quality_rules(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return the input rows that pass :func:`apply_quality_rules`, unchanged."""
    return unpack_row(_judge(docs, rules, min_words, max_repeat_percent).filter("kept"))


def _judge(
    docs: DataFrame, rules: DecisionList, min_words: int, max_repeat_percent: int
) -> DataFrame:
    # The inline generator stops Spark from recomputing the statistics for each rule or filter that reads them.
    stats = docs.select(pack_row(), inline(array(text_statistics(text_or_empty()))))
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    result_cols = {
        "base_failed": (col("n_words") < min_words) | is_repetitive,
        "rejected_by": rules.first_match(),
    }
    return stats.withColumns(result_cols).withColumn(
        "kept", ~col("base_failed") & col("rejected_by").isNull()
    )
