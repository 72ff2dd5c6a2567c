"""Predefined corpus jobs. Each runs one operator with production settings on full tables in a directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
)

from ledgerlake.llm import sentence_pieces
from ledgerlake.llm.chat_format import format_chats
from ledgerlake.llm.columns import text_or_empty, words
from ledgerlake.llm.jaccard_join import find_near_duplicate_groups
from ledgerlake.llm.license_scan import scan_licenses
from ledgerlake.llm.license_templates import FAMILY_NAMES
from ledgerlake.llm.mixing import allocate_tokens, word_count
from ledgerlake.llm.quality_classifier import score_quality
from ledgerlake.llm.quality_rules import apply_quality_rules, learn_quality_rules
from ledgerlake.llm.sharding import assign_shards, grouped_key
from ledgerlake.llm.substring_dedup import remove_repeated_passages
from ledgerlake.llm.voronoi_search import quantize, top_k_inner_products
from ledgerlake.operators.ordering import with_exclusive_running_total
from ledgerlake.plans.inputs import read

MIX_SHARE = 1.5
MIX_MAX_EPOCHS = 2
MIX_WEIGHT_CYCLE = (3, 1, 2)
N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOKENIZER_FILE = "piece_bpe_32k.model"


def default_tokenizer() -> str:
    """Return the default SentencePiece model path, based on the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"give a model's path, or set TOKENIZER_DIR to the folder of {TOKENIZER_FILE}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``MIX_WEIGHT_CYCLE``, in code point order, nulls last."""
    ranked = with_exclusive_running_total(
        docs.select("source").distinct(), "rank", lit(1), [asc_nulls_last("source")]
    )
    weight = lit(list(MIX_WEIGHT_CYCLE))[
        (col("rank") % len(MIX_WEIGHT_CYCLE)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text, metadata and combined quality probabilities, and whether it is kept."""
    return score_quality(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its component id at a Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(read(spark, data_dir, "documents"))


def token_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode back to the original text."""
    model_path = model_path or default_tokenizer()
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    decoded = sentence_pieces.decode(
        sentence_pieces.encode(docs, model_path), model_path, "decoded"
    )
    return decoded.select(
        "doc_id", "n_tokens", "token_ids", expr("decoded <=> text").alias("round_trip")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate words per document for a mix of 150% of the corpus size, with at most two epochs per source."""
    docs = read(spark, data_dir, "documents")
    doc_sizes = docs.select("doc_id", "source", word_count().alias("size"))
    allocations = allocate_tokens(
        doc_sizes, cyclic_weights(docs), col("size"), MIX_SHARE, MIX_MAX_EPOCHS
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; return word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(concat_ws(" ", words(text_or_empty())), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's checksum and position in 40 byte-balanced shards. Identical texts are adjacent."""
    text = text_or_empty()
    records = read(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        grouped_key(text, col("doc_id")).alias("key"),
    )
    sharded = assign_shards(records, N_SHARDS, col("key"), col("size"))
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, with the count and position range of MIT, Apache and GPL mentions."""
    scanned = scan_licenses(read(spark, data_dir, "documents").select("doc_id", "text"))
    family_matches = F.filter(
        "matches",
        lambda match: match["template"].isin([family.name for family in FAMILY_NAMES]),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches["first_word"]).alias("first_word"),
        array_max(family_matches["first_word"]).alias("last_word"),
        _join_labels(family_matches["label"]).alias("base_labels"),
        _join_labels(col("labels")).alias("labels"),
        "score",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's roles and render it for training, along with the spans to train on."""
    return format_chats(read(spark, data_dir, "conversations"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by quantized inner product for each embedding whose id is divisible by 50."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_k_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, fixed and learned rule outcomes, and the rejecting rule, if any."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    evaluated = apply_quality_rules(
        docs, learn_quality_rules(docs, read(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def _join_labels(labels: Column) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")
