"""Parse delimited statement files into one row per data line, with ``line_no``, ``fields`` and the file's ``header``.

Files are read from either a binary column or a folder. When reading a folder, Spark splits large files
into blocks across tasks, and the header is joined to each block from a small lookup table.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    get,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    raise_error,
    regexp_replace,
    replace,
    struct,
    substr,
    transform,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from ledgerlake.functions.delimited import (
    field_value,
    split_file_lines,
    parse_header,
    is_filled,
    decode_line,
    header_index,
    split_fields,
)
from ledgerlake.operators.staging import checkpoint_rows, apply_join_hint
from ledgerlake.session import pin_file_splits
from ledgerlake.sources.landing import get_receipts_table
from ledgerlake.sources.storage import qualify_path


class ParsedFiles(NamedTuple):
    """Files with parsed headers whose data lines are read on demand.

    ``headers`` has one row per file that has a header. ``parts`` has one row per chunk of lines, including the
    ``header``. ``records_of`` expands any subset of ``parts`` into one row per line, preserving added columns.
    """

    headers: DataFrame
    parts: DataFrame
    records_of: Callable[[DataFrame], DataFrame]


def parse_files(files: DataFrame) -> ParsedFiles:
    """Parse the files in the ``file_bytes`` column, passing all other columns through to the records."""
    lines_df = files.withColumn("lines", split_file_lines(col("file_bytes"))).drop(
        "file_bytes"
    )
    parts = lines_df.withColumn("header", parse_header(get("lines", 0)))
    return ParsedFiles(parts.drop("lines"), parts, _explode_lines)


def parse_chunks(chunks: DataFrame) -> ParsedFiles:
    """Parse the file chunks in ``file_bytes``, offsetting each chunk's line numbers by ``lines_before``."""

    def explode_with_offset(parts: DataFrame) -> DataFrame:
        return (
            _explode_lines(parts)
            .withColumn("line_no", col("lines_before") + col("line_no"))
            .drop("lines_before")
        )

    return parse_files(chunks)._replace(records_of=explode_with_offset)


def extract_records(files: ParsedFiles) -> DataFrame:
    """Return one row per data line, with ``line_no``, ``fields`` and the file's ``header``."""
    return files.records_of(files.parts)


def resolve_named_fields(
    files: ParsedFiles, column_names: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Return the records and a string column for each lowercase header name.

    A value is null if the field is empty, missing from a short row or absent from the header.
    Header positions are resolved once per file part rather than once per line.
    """
    positions = transform(
        lit(list(column_names)).cast("array<string>"),
        lambda name: header_index(col("header"), name),
    )
    records = files.records_of(
        files.parts.withColumn("positions", positions).drop("header")
    )
    return records, [
        field_value(expr(f"get(fields, positions[{index}])"))
        for index in range(len(column_names))
    ]


def extract_columns(files: ParsedFiles, column_names: Sequence[str]) -> DataFrame:
    """Return the records with ``header`` and ``fields`` replaced by a string column for each of ``column_names``."""
    records, values = resolve_named_fields(files, column_names)
    return records.withColumns(dict(zip(column_names, values))).drop(
        "positions", "fields"
    )


def read_folder(
    spark: SparkSession, root: str, column_names: Sequence[str]
) -> DataFrame:
    """Read ``column_names`` from all CSV files under a folder, adding ``source_file`` and ``line_no``.

    A first pass records each block's header and offset. The returned DataFrame rescans the files for the data.
    """
    root = qualify_path(spark, root)

    def with_source_file(blocks: DataFrame) -> DataFrame:
        return with_receipt_metadata(blocks, root).select(
            *blocks.columns, col("file_path").alias("source_file")
        )

    pin_file_splits(spark)
    return extract_columns(
        parse_lines(read_folder_lines(spark.read, root), with_source_file), column_names
    )


def with_receipt_metadata(files: DataFrame, root: str) -> DataFrame:
    """Add the original ``file_path`` for each ``file_uri``, plus ``arrived_at`` and ``file_id`` where available."""
    paths_df = files.withColumn("stored_path", relative_path(col("file_uri"), root))
    joined_df = paths_df.join(
        get_receipts_table(files.sparkSession, root).read(), "stored_path", "left"
    )
    return joined_df.withColumn("file_path", coalesce("file_path", "stored_path"))


def read_folder_lines(
    reader: DataFrameReader | DataStreamReader, root: str
) -> DataFrame:
    """Read each non-blank ``line`` of the CSV files under a folder as bytes, with its ``file_uri`` and ``block``."""
    text_df = reader.text(
        root, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.[cC][sS][vV]"
    )
    # Spark can't open paths containing a colon, so those files are read from a substitute path instead.
    text_df = text_df.filter(~col("_metadata.file_name").contains(":"))
    # The text source strips the byte-order mark and preserves all other bytes.
    return text_df.filter(is_filled(col("value"))).select(
        col("_metadata.file_path").alias("file_uri"),
        col("_metadata.file_block_start").alias("block"),
        col("value").cast("binary").alias("line"),
    )


def parse_lines(
    lines: DataFrame, add_file_metadata: Callable[[DataFrame], DataFrame]
) -> ParsedFiles:
    """Parse the output of :func:`read_folder_lines` into records.

    ``add_file_metadata`` adds file-level columns; it receives one row per block rather than per line.
    ``lines`` is scanned twice and must come directly from a micro-batch or a scan with pinned splits,
    so that row order is deterministic across both passes and any task retries.
    """
    block_key = ["file_uri", "block"]
    indexed_lines = lines.withColumn("ordinal", monotonically_increasing_id())
    file_window = Window.partitionBy("file_uri").orderBy("block")
    blocks = (
        indexed_lines.groupBy(*block_key)
        .agg(F.min(struct("ordinal", "line")).alias("first"), count("*").alias("lines"))
        .select(
            *block_key,
            "lines",
            col("first.ordinal").alias("first_ordinal"),
            (F.sum("lines").over(file_window) - col("lines")).alias("lines_before"),
            first("first.line").over(file_window).alias("header"),
        )
        .withColumn("header", parse_header(decode_line(col("header"))))
    )
    blocks = checkpoint_rows(add_file_metadata(blocks))
    temp_cols = [
        *block_key,
        "line",
        "lines",
        "ordinal",
        "first_ordinal",
        "lines_before",
    ]

    def build_records(parts: DataFrame) -> DataFrame:
        offset_in_block = col("ordinal") - col("first_ordinal")
        line_no = when(
            offset_in_block.between(0, col("lines") - 1),
            col("lines_before") + offset_in_block,
        )
        return (
            indexed_lines.join(apply_join_hint(parts), block_key)
            .withColumn(
                "line_no",
                line_no.otherwise(
                    raise_error("files or their splits changed while being read")
                ),
            )
            .filter(col("line_no") > 0)
            .withColumn("line", decode_line(col("line")))
            .withColumn("fields", split_fields(col("line")))
            .drop(*temp_cols)
        )

    return ParsedFiles(
        blocks.filter(col("lines_before") == 0).drop(*temp_cols), blocks, build_records
    )


def relative_path(file_uri: Column, root: str) -> Column:
    """Return a scanned file's path relative to ``root``, the fully qualified URI of the scanned folder."""
    decoded_uri = url_decode(replace(file_uri, lit("+"), lit("%2B")))
    normalized_uri = regexp_replace(decoded_uri, "^file:/+", "file:/")
    return substr(normalized_uri, lit(len(root.rstrip("/")) + 2))


def _explode_lines(parts: DataFrame) -> DataFrame:
    passthrough_cols = [name for name in parts.columns if name != "lines"]
    # With a non-outer explode, the optimizer would add a non-empty filter that splits every file a second time.
    lines = parts.select(
        *passthrough_cols, posexplode_outer("lines").alias("line_no", "line")
    ).filter(col("line_no") > 0)
    return lines.select(
        *passthrough_cols,
        col("line_no").cast("long"),
        split_fields(col("line")).alias("fields"),
    )
