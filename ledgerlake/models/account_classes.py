"""Suggest an account's class from its description, for rows without a valid account code."""

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    trim,
    when,
)

from ledgerlake.functions.accounts import account_class
from ledgerlake.functions.times import time_literal
from ledgerlake.operators.staging import checkpoint_rows, prepare_lookup

_WORD_BUCKETS = 2**15


def suggest_classes(raw: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Train on coded rows ingested before ``train_cutoff``, and classify all other rows with a description.

    Descriptions seen in training get their most frequent class. Unseen ones fall back to naive Bayes on
    word counts. Case and surrounding spaces are ignored. Each distinct description is scored once, and
    the predictions are joined back to the rows.
    """
    first_character = account_class(col("cd_conta_contabil"))
    actual_class = when(first_character.between("0", "9"), first_character)
    rows = raw.filter(trim("descricao") != "").select(
        "row_id",
        "descricao",
        actual_class.alias("actual_class"),
        when(col("ingested_at") < time_literal(train_cutoff), actual_class).alias(
            "taught_class"
        ),
    )
    description_counts = checkpoint_rows(
        rows.groupBy("descricao", "taught_class")
        .count()
        .withColumn("name", lower(trim("descricao")))
    )
    is_train = col("taught_class").isNotNull()
    train_df = (
        description_counts.filter(is_train)
        .groupBy("name", "taught_class")
        .agg(F.sum("count").alias("count"))
    )
    most_frequent_class = F.min(struct(-col("count"), "taught_class"))["taught_class"]
    predictions = (
        _with_class_by_words(description_counts.filter(~is_train), train_df)
        .join(
            train_df.groupBy("name").agg(most_frequent_class.alias("class_by_name")),
            "name",
            "left",
        )
        .select(
            "descricao",
            coalesce("class_by_name", "class_by_words").alias("predicted_class"),
        )
    )
    scored_df = rows.filter(~is_train).join(prepare_lookup(predictions), "descricao")
    return scored_df.select("row_id", "actual_class", "predicted_class")


def _with_class_by_words(descriptions: DataFrame, train_df: DataFrame) -> DataFrame:
    classes = train_df.agg(sort_array(collect_set("taught_class"))).first()[0]
    if not classes:
        return descriptions.withColumn("class_by_words", lit(None).cast("string"))
    labelled_df = train_df.withColumn(
        "label", array_position(lit(classes), col("taught_class")) - 1
    )
    model = NaiveBayes(weightCol="count", smoothing=0.1).fit(
        _with_word_counts(labelled_df)
    )
    scored_df = model.transform(_with_word_counts(descriptions))
    return scored_df.withColumn(
        "class_by_words", get(lit(classes), col("prediction").cast("int"))
    )


def _with_word_counts(descriptions: DataFrame) -> DataFrame:
    tokenized_df = descriptions.withColumn(
        "words", regexp_extract_all("name", lit(r"\p{L}+"), 0)
    )
    return HashingTF(
        inputCol="words", outputCol="features", numFeatures=_WORD_BUCKETS
    ).transform(tokenized_df)
