"""Bounded sampling of labelled documents for training the quality models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64


def sample_labels(
    labels: DataFrame, label_col: str, max_labelled: int, seed: int
) -> DataFrame:
    """Sample up to ``max_labelled`` ids by hash, with a ``good`` flag that is true if ``label_col`` is above 0.

    Rows with a null id or label are ignored. Conflicting labels for an id resolve to the minimum.
    The size limit makes the result safe to broadcast, so joining it never shuffles the documents.
    """
    valid_labels = labels.select(
        "doc_id", (col(label_col).cast("double") > 0).alias("good")
    ).dropna()
    deduplicated = valid_labels.groupBy("doc_id").agg(F.min("good").alias("good"))
    return broadcast(
        deduplicated.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(
            max_labelled
        )
    )
