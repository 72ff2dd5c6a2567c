"""The bronze layer: all delivered data, stored as text and never modified or reset.

There is one class per input format for statements: pre-parsed rows, files in a landing folder,
and ZIP archives. All expose the same interface to the silver load.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    array_sort,
    coalesce,
    col,
    count,
    explode,
    format_string,
    get,
    inline,
    lit,
    regexp_extract,
    struct,
    substring_index,
    when,
    xxhash64,
)

from ledgerlake.functions.delimited import split_file_lines, parse_header
from ledgerlake.functions.periods import parse_quarter_label, quarter_label
from ledgerlake.functions.times import epoch_micros, time_literal, utc_now
from ledgerlake.ledger import BRONZE
from ledgerlake.operators.staging import (
    checkpoint_rows,
    prepare_lookup,
    apply_join_hint,
)
from ledgerlake.session import tuned
from ledgerlake.sources.archives import (
    PIECE_BYTES,
    inspect_archives,
    split_members_into_chunks,
    filter_latest_members,
)
from ledgerlake.sources.delimited import (
    ParsedFiles,
    read_folder_lines,
    resolve_named_fields,
    parse_lines,
    parse_chunks,
    with_receipt_metadata,
)
from ledgerlake.sources.storage import Journal, make_folder
from ledgerlake.sources.tables import (
    BATCH_ID,
    NO_FILE_EXPIRY_OPTIONS,
    Table,
    TableSpec,
    Warehouse,
    quoted,
)
from ledgerlake.streaming.replacements import ReplacementRegistry
from ledgerlake.streaming.runner import run_available_now

# _update_order breaks ties between updates with the same arrival time. _version identifies a replacement delivery.
LINEAGE = {
    "_source_file": "string",
    "_line_no": "bigint",
    "_file_id": "bigint",
    "_version": "bigint",
    "_update_id": "bigint",
    "_update_order": "bigint",
    "_arrived_at": "timestamp_ntz",
    "_ingested_at": "timestamp_ntz",
}

# Small enough to broadcast the files' headers and lineage, which avoids shuffling their lines.
FILES_PER_BATCH = 50_000

# Layouts share a write up to this many distinct columns in total. A wider layout is written separately.
MAX_COLUMNS_PER_WRITE = 200

# Called with the ``update_id`` and ``ingested_at`` of each row of a stored batch, and with the batch id.
BatchListener = Callable[[DataFrame, int], None]

KNOWN_COLUMNS = TableSpec(
    "bronze_columns",
    layer="bronze",
    comment="The header names in each batch of files, with the first file that had each.",
    columns="column_name string, first_seen_at timestamp_ntz, first_file_id bigint, first_file string, "
    "file_count bigint",
    batched=True,
    protected=True,
)

ARCHIVE_REGISTRY = TableSpec(
    "bronze_archives",
    layer="bronze",
    comment="Every archive that was received, and whether it could be read.",
    columns="archive_id bigint, source_id bigint, label string, verdict string, problem string",
    batched=True,
    protected=True,
)


class Bronze(Protocol):
    """The interface that a bronze table exposes to downstream layers."""

    @property
    def table(self) -> Table:
        """The underlying bronze table."""

    def ingest(self, listener: BatchListener | None = None) -> None:
        """Append the data that has arrived since the last call, notifying ``listener`` of each batch."""

    def stream(self, text_columns: Sequence[str]) -> DataFrame:
        """Stream the rows, with ``text_columns`` and their lineage.

        The lineage is ``source_file``, the ``update_id`` and ``ingested_at`` of the update, the row's
        own ``bronze_ingested_at``, and a ``position`` that orders rows with the same ``ingested_at``.
        """


class RowBronze:
    """Raw rows that an upstream job has already parsed and numbered, in the warehouse or at ``location``."""

    def __init__(self, warehouse: Warehouse, location: str | None = None):
        self.table = Table(warehouse, BRONZE, location)

    def ingest(self, listener: BatchListener | None = None) -> None:
        """Only notify ``listener`` of new rows, since the upstream job appends complete updates to ``table``."""
        if listener:
            arrivals = self.stream([]).select("update_id", "ingested_at")
            run_available_now(arrivals, self.table.progress("announced"), listener)

    def stream(self, text_columns: Sequence[str]) -> DataFrame:
        return self.table.stream().select(
            *(name for name in text_columns if name in self.table.columns),
            "source_file",
            "ingested_at",
            col("ingested_at").alias("bronze_ingested_at"),
            epoch_micros(col("ingested_at")).alias("update_id"),
            col("row_id").alias("position"),
        )


class FileBronze:
    """A bronze table of file lines with schema evolution: each new header name adds a string column."""

    def __init__(self, warehouse: Warehouse, clock: Callable[[], datetime] = utc_now):
        self.warehouse = warehouse
        self._clock = clock
        self._known = warehouse.table(KNOWN_COLUMNS)

    @property
    def table(self) -> Table:
        """The table with all columns known so far. A column is null in rows written before it was added."""
        return self._with_columns(self.column_names())

    def column_names(self) -> list[str]:
        """Return all header names seen so far, trimmed and lowercased, in first-seen order."""
        names = (
            self._known.read()
            .groupBy("column_name")
            .agg(F.min("first_seen_at").alias("since"))
        )
        return [
            row.column_name for row in names.orderBy("since", "column_name").collect()
        ]

    def read(self, text_columns: Sequence[str]) -> DataFrame:
        """Read the lineage and ``text_columns`` of all rows, including columns not yet seen in any header."""
        return self._with_columns(text_columns).read()

    def stream(self, text_columns: Sequence[str]) -> DataFrame:
        rows = self._in_force(self._with_columns(text_columns).stream())
        return rows.select(
            *map(quoted, text_columns),
            col("_source_file").alias("source_file"),
            col("_arrived_at").alias("ingested_at"),
            col("_ingested_at").alias("bronze_ingested_at"),
            col("_update_id").alias("update_id"),
            struct("_update_order", "_file_id", "_source_file", "_line_no").alias(
                "position"
            ),
        )

    def column_history(self) -> DataFrame:
        """Return each column's first-seen time and file, file count, and non-null and null row counts."""
        names = self.column_names()
        # The source file is never null, so its count, at position 0, is the total row count.
        text_df = self.read(names).drop(*LINEAGE.keys() - {"_source_file"})
        cells = text_df.selectExpr("posexplode(array(*)) AS (position, value)")
        non_null_counts = dict(cells.dropna().groupBy("position").count().collect())
        counts = [
            (name, non_null_counts.get(position, 0))
            for position, name in enumerate(names, 1)
        ]
        column_stats = self.warehouse.spark.createDataFrame(
            counts, "column_name string, filled_rows long"
        )
        column_stats = column_stats.withColumn(
            "null_rows", non_null_counts.get(0, 0) - col("filled_rows")
        )
        first_seen = F.min(struct("first_seen_at", "first_file_id", "first_file"))
        by_column = self._known.read().groupBy("column_name")
        return by_column.agg(
            first_seen["first_seen_at"].alias("first_seen_at"),
            first_seen["first_file"].alias("first_file"),
            F.sum("file_count").alias("file_count"),
        ).join(column_stats, "column_name")

    def append(
        self, files: ParsedFiles, batch_id: int, listener: BatchListener | None = None
    ) -> None:
        """Store parsed files with their lineage as one batch. Only the columns in their headers are written."""
        header_columns = files.headers.withColumn(
            "column_name", explode(array_distinct(array_remove("header", "")))
        )
        first_seen = F.min(struct("_arrived_at", "_file_id", "_source_file")).alias(
            "first"
        )
        column_stats = header_columns.groupBy("column_name").agg(
            first_seen, count("*").alias("file_count")
        )
        self._known.write_batch(
            column_stats.select("column_name", "first.*", "file_count").toDF(
                *self._known.columns
            ),
            batch_id,
        )
        layout = array_sort(array_distinct(array_remove("header", "")))
        layouts = files.headers.dropna(subset="header").select(xxhash64(layout), layout)
        write_groups = _group_layouts_for_write(layouts.distinct().collect())
        audit_columns = {
            "_line_no": col("line_no"),
            "_ingested_at": time_literal(self._clock()),
        }
        for index, (layout_ids, names) in enumerate(write_groups):
            parts = (
                files.parts.filter(xxhash64(layout).isin(layout_ids))
                if len(write_groups) > 1
                else files.parts
            )
            records, values = resolve_named_fields(files._replace(parts=parts), names)
            columns = (
                value.alias(to_bronze_column_name(name))
                for name, value in zip(names, values)
            )
            rows = records.withColumns(audit_columns).select(*LINEAGE, *columns)
            self._with_columns(names).write_batch(rows, batch_id, continued=index > 0)
        if listener:
            stored = self._with_columns([]).read_batch(batch_id)
            listener(
                stored.selectExpr(
                    "_update_id AS update_id", "_arrived_at AS ingested_at"
                ),
                batch_id,
            )

    def _in_force(self, rows: DataFrame) -> DataFrame:
        """Return the rows to expose to downstream layers. By default, all of them."""
        return rows

    def _progress(self, source: str) -> str:
        return self._with_columns([]).progress(source)

    def _with_columns(self, names: Sequence[str]) -> Table:
        types = LINEAGE | {to_bronze_column_name(name): "string" for name in names}
        schema_ddl = ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in types.items()
        )
        return self.warehouse.table(replace(BRONZE, columns=schema_ddl, batched=True))


class LandingBronze(FileBronze):
    """Ingests CSV files from a landing folder (the warehouse's by default), reading each path once.

    Files whose receipts share an arrival time form one update. Files without a receipt, such as
    downloaded ones, form one update per run and folder. These are ordered by the quarter in the folder
    name, then by path. A run ingests all new files, ``files_per_batch`` at a time. An interrupted run
    resumes with its original timestamp, so a crash never splits an update.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        landing_root: str | None = None,
        clock: Callable[[], datetime] = utc_now,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        super().__init__(warehouse, clock)
        self.landing_root = make_folder(
            warehouse.spark, landing_root or warehouse.folder("landing")
        )
        self.replacements = ReplacementRegistry(warehouse, self.landing_root)
        self._files_per_batch = files_per_batch
        self._runs = Journal(warehouse.spark, warehouse.folder("bronze_runs"))

    @property
    def in_a_run(self) -> bool:
        """Whether a run has started but not finished, in which case bronze may hold a partial update."""
        return "running_since" in self._runs.latest()

    def ingest(self, listener: BatchListener | None = None) -> None:
        def process_batch(lines: DataFrame, batch_id: int) -> None:
            if not self.in_a_run:
                self._runs.append({"running_since": self._clock().isoformat()})
            self.append(parse_lines(lines, self._with_lineage), batch_id, listener)

        spark = self.warehouse.spark
        reader = spark.readStream.options(
            maxFilesPerTrigger=self._files_per_batch, **NO_FILE_EXPIRY_OPTIONS
        )
        with tuned(spark):
            lines = read_folder_lines(reader, self.landing_root)
        run_available_now(lines, self._progress("landing"), process_batch)
        if self.in_a_run:
            self._runs.append({"finished_at": self._clock().isoformat()})

    def _with_lineage(self, files: DataFrame) -> DataFrame:
        run_started_at = time_literal(
            datetime.fromisoformat(self._runs.latest()["running_since"])
        )
        folder = regexp_extract("file_path", "(?s)^(.*)/", 1)
        quarter = parse_quarter_label(substring_index(folder, "/", -1))
        return with_receipt_metadata(files, self.landing_root).select(
            *files.columns,
            col("file_path").alias("_source_file"),
            col("file_id").alias("_file_id"),
            lit(None).cast("long").alias("_version"),
            coalesce(
                epoch_micros(col("arrived_at")), xxhash64(run_started_at, folder)
            ).alias("_update_id"),
            when(col("arrived_at").isNull(), quarter).alias("_update_order"),
            coalesce("arrived_at", run_started_at).alias("_arrived_at"),
        )

    def _in_force(self, rows: DataFrame) -> DataFrame:
        return self.replacements.current_lines(rows)


class ArchiveBronze(FileBronze):
    """Ingests the CSV members of a stream of published archives. Each archive is a separate update.

    ``archives`` has ``archive_id``, ``source_id``, ``period_year``, ``period_quarter``, ``published_at``
    and ``zip_bytes``. A row's source file has the format ``<source>/<label>/<archive_id>.zip!<member>``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        archives: DataFrame,
        clock: Callable[[], datetime] = utc_now,
        piece_bytes: int = PIECE_BYTES,
    ):
        super().__init__(warehouse, clock)
        self.register = warehouse.table(ARCHIVE_REGISTRY)
        self._archives = archives
        self._piece_bytes = piece_bytes

    def ingest(self, listener: BatchListener | None = None) -> None:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.append(self._open(batch_df, batch_id), batch_id, listener)

        label = quarter_label(col("period_year"), col("period_quarter")).alias("label")
        archives = self._archives.select(
            "archive_id", "source_id", label, "published_at", "zip_bytes"
        )
        run_available_now(archives, self._progress("archives"), process_batch)

    def set_aside(self, outcomes: DataFrame) -> DataFrame:
        """Return the archives that failed validation or have an error in ``outcomes``, each with its ``reason``."""
        errors = outcomes.select(col("update_id").alias("archive_id"), "error")
        return (
            self.register.read()
            .join(errors, "archive_id", "left")
            .select(
                "archive_id",
                "source_id",
                "label",
                coalesce("problem", "error").alias("reason"),
            )
            .filter(col("reason").isNotNull())
        )

    def _open(self, archives: DataFrame, batch_id: int) -> ParsedFiles:
        """Validate, register and parse new archives. Members are decompressed twice to avoid storing them."""
        if batch_id > 0:
            duplicate_ids = archives.select("archive_id").join(
                self.register.scan_before(batch_id), "archive_id", "left_semi"
            )
            archives = archives.join(
                prepare_lookup(duplicate_ids), "archive_id", "left_anti"
            )
        inspected = inspect_archives(archives, "header_line")
        manifests = checkpoint_rows(
            inspected.withColumn("members", filter_latest_members(col("members")))
        )
        self.register.write_batch(manifests, batch_id)
        headers = manifests.select("*", inline("members"))
        headers = headers.withColumn(
            "header", parse_header(get(split_file_lines(col("header_line")), 0))
        )

        def extract_chunks(selected: DataFrame) -> DataFrame:
            indexes = apply_join_hint(
                selected.select(
                    "archive_id", col("members.member_index").alias("member_indexes")
                )
            )
            return _with_member_lineage(
                split_members_into_chunks(
                    archives.join(indexes, "archive_id"), self._piece_bytes
                )
            )

        # An archive must be decompressed by a single task. Rebalance a large one's chunks to parse them in parallel.
        is_large = (
            aggregate("members.size_bytes", lit(0).cast("long"), lambda acc, x: acc + x)
            > self._piece_bytes
        )
        chunks = extract_chunks(manifests.filter(~is_large))
        large_archives = manifests.filter(is_large)
        if not large_archives.isEmpty():
            chunks = chunks.union(extract_chunks(large_archives).hint("rebalance"))
        return parse_chunks(chunks)._replace(headers=_with_member_lineage(headers))


def to_bronze_column_name(header_name: str) -> str:
    """Map a header name to its bronze column name, appending an underscore to reserved names."""
    is_reserved = header_name.rstrip("_") in (*LINEAGE, BATCH_ID, "_metadata")
    return f"{header_name}_" if is_reserved else header_name


def _group_layouts_for_write(
    layouts: Iterable[tuple[int, list[str]]],
) -> list[tuple[list[int], list[str]]]:
    """Group (id, column names) layouts into writes, so that one unusually wide file doesn't widen all rows."""
    write_groups = [([], set())]
    for layout_id, names in sorted(
        layouts, key=lambda layout: (len(layout[1]), layout[1])
    ):
        if (
            write_groups[-1][0]
            and len(write_groups[-1][1].union(names)) > MAX_COLUMNS_PER_WRITE
        ):
            write_groups.append(([], set()))
        write_groups[-1][0].append(layout_id)
        write_groups[-1][1].update(names)
    return [(layout_ids, sorted(names)) for layout_ids, names in write_groups]


def _with_member_lineage(members: DataFrame) -> DataFrame:
    return members.withColumns(
        {
            "_source_file": format_string(
                "%d/%s/%d.zip!%s", "source_id", "label", "archive_id", "member_name"
            ),
            "_file_id": col("member_index").cast("long"),
            "_version": lit(None).cast("long"),
            "_update_id": col("archive_id"),
            "_update_order": col("archive_id"),
            "_arrived_at": col("published_at"),
        }
    )
