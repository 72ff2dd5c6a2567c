"""Pre-ingestion checks on delivered files (``file_id``, ``file_path``, ``arrived_at``, ``file_bytes``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    greatest,
    is_valid_utf8,
    length,
    lit,
    sha2,
    struct,
    transform,
    when,
)

from ledgerlake.functions.delimited import split_file_lines, parse_header, split_fields
from ledgerlake.ledger import (
    ALL_YEARS_LAYOUT,
    CURRENT_LAYOUT,
    FIELDS,
    Layout,
    with_typed_fields,
)
from ledgerlake.operators.staging import checkpoint_rows, prepare_lookup
from ledgerlake.sources.delimited import parse_files, extract_columns
from ledgerlake.sources.landing import DELIVERY_ORDER


def normalize_layouts(files: DataFrame, layout: Layout = ALL_YEARS_LAYOUT) -> DataFrame:
    """Parse every file's data lines into the typed ledger schema, whichever layout variant the file uses."""
    raw = extract_columns(
        parse_files(files.select("file_id", "file_bytes")), layout.columns
    )
    return with_typed_fields(raw, layout).select("file_id", "line_no", *FIELDS)


def audit_files(files: DataFrame, layout: Layout = CURRENT_LAYOUT) -> DataFrame:
    """Report each file's detected charset, counts of lines with too few or too many fields, and missing columns."""
    size = length("file_bytes")
    as_utf8 = col("file_bytes").cast("string")
    charset = (
        when(~is_valid_utf8(as_utf8), "latin1")
        .when(length(as_utf8) < size, "utf8")
        .otherwise("ascii")
    )
    file_lines = files.select(
        "file_id",
        size.cast("long").alias("size_bytes"),
        charset.alias("charset"),
        split_file_lines(col("file_bytes")).alias("lines"),
    )
    file_stats = file_lines.withColumns(
        {
            "header": coalesce(parse_header(get("lines", 0)), array()),
            "widths": transform("lines", lambda line: F.size(split_fields(line))),
        }
    )
    expected_width = F.size("header")
    missing_cols = (
        when(~array_contains("header", name), name) for name in sorted(layout.columns)
    )
    return file_stats.select(
        "file_id",
        "size_bytes",
        "charset",
        greatest(F.size("widths") - 1, lit(0)).cast("long").alias("data_lines"),
        F.size(F.filter("widths", lambda width: width < expected_width))
        .cast("long")
        .alias("short_lines"),
        F.size(F.filter("widths", lambda width: width > expected_width))
        .cast("long")
        .alias("long_lines"),
        concat_ws(",", *missing_cols).alias("missing_columns"),
    )


def find_redeliveries(files: DataFrame) -> DataFrame:
    """Find overwritten paths, which ingestion ignores, and duplicate content at new paths, which it reads twice.

    ``kind`` is ``same_rewrite``, ``changed_rewrite`` or ``copy``, and ``original_file_id`` identifies the
    earliest delivery. Contents are compared by SHA-256, so the bytes are read once and never shuffled.
    """
    digest = when(length("file_bytes") > 0, sha2("file_bytes", 256))
    fingerprints = checkpoint_rows(
        files.select(*DELIVERY_ORDER, "file_path", digest.alias("digest"))
    )
    earliest = F.min(struct(*fingerprints.columns)).alias("original")

    def find_duplicates(deliveries: DataFrame, key: str) -> DataFrame:
        originals = (
            deliveries.groupBy(key)
            .agg(earliest, count("*").alias("deliveries"))
            .filter("deliveries > 1")
        )
        return deliveries.join(prepare_lookup(originals), key).filter(
            "file_id <> original.file_id"
        )

    kind = when(
        col("digest").eqNullSafe(col("original.digest")), "same_rewrite"
    ).otherwise("changed_rewrite")
    rewrites = find_duplicates(fingerprints, "file_path").withColumn("kind", kind)
    ingested = (
        fingerprints.groupBy("file_path")
        .agg(earliest)
        .select("original.*")
        .filter(col("digest").isNotNull())
    )
    copies = find_duplicates(ingested, "digest").withColumn("kind", lit("copy"))
    redeliveries = rewrites.unionByName(copies)
    return redeliveries.selectExpr(
        "file_id", "file_path", "kind", "original.file_id AS original_file_id"
    )
