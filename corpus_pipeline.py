"""Preprocess raw documents into training token IDs: filter, deduplicate documents and passages, mix and tokenize.

Every stage takes a SparkSession, the previous stage's output, and the directory of input tables.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from ledgerlake.llm import sentence_pieces
from ledgerlake.llm.columns import unpack_row, pack_row_without_text
from ledgerlake.llm.jaccard_join import drop_near_duplicates
from ledgerlake.llm.jobs import (
    MIX_MAX_EPOCHS,
    MIX_SHARE,
    cyclic_weights,
    default_tokenizer,
)
from ledgerlake.llm.mixing import mix_sources
from ledgerlake.llm.quality_rules import filter_by_quality_rules, learn_quality_rules
from ledgerlake.llm.substring_dedup import remove_repeated_passages
from ledgerlake.operators.staging import written
from ledgerlake.plans.inputs import read


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or rejected by rules learned from ``labels``."""
    return filter_by_quality_rules(
        docs, learn_quality_rules(docs, read(spark, sf_dir, "labels"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in earlier documents, and drop documents left empty as a result."""
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", pack_row_without_text())
    )
    return _with_updated_text(
        docs, deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words. A document sampled twice produces two rows."""
    packed_df = docs.select("doc_id", "source", "text", pack_row_without_text())
    return _with_updated_text(
        docs, mix_sources(packed_df, cyclic_weights(docs), MIX_SHARE, MIX_MAX_EPOCHS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece ``token_ids`` and token count."""
    return sentence_pieces.encode(docs, default_tokenizer()).drop("text")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs


def _with_updated_text(docs: DataFrame, edited_df: DataFrame) -> DataFrame:
    """Unpack ``edited_df`` to the schema of ``docs``, using the edited ``text`` and recomputing ``n_chars``."""
    return unpack_row(edited_df, text=col("text"), n_chars=length("text")).to(
        docs.schema.toNullable()
    )
