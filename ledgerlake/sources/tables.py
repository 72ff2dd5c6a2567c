"""Named Parquet tables under one root, registered in the session catalog with a comment and a layer tag."""

import json
from collections.abc import Sequence, Set
from contextlib import nullcontext
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from ledgerlake.session import tuned
from ledgerlake.sources.storage import (
    exists,
    qualify_path,
    has_files,
    is_folder,
    make_folder,
    list_folder,
    create_scratch_folder,
)

BATCH_ID = "batch_id"

# The value Spark uses in the folder name when a partition value is null or empty.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# By default a file stream skips and stops tracking files a week older than its newest. Deliveries are quarterly.
NO_FILE_EXPIRY_OPTIONS = {"maxFileAge": "36500d"}

# With concurrent output writers, a task rarely needs to sort its rows by partition.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class ProtectedTableError(RuntimeError):
    """Raised when an operation would overwrite rows that must be preserved."""


@dataclass(frozen=True)
class Partition:
    """A partition column and the SQL expression that derives it from a row."""

    name: str
    data_type: str
    expression: str


@dataclass(frozen=True)
class TableSpec:
    """A table definition, independent of its storage location.

    A ``batched`` table is partitioned by micro-batch first and then by ``partition``, if any, which makes
    batch retries idempotent. A ``protected`` table is append-only.
    """

    name: str
    layer: str
    comment: str
    columns: str
    partition: Partition | None = None
    batched: bool = False
    protected: bool = False


@dataclass(frozen=True)
class Warehouse:
    """The storage root for tables and their streaming checkpoints.

    Tables are registered in the catalog under ``database``; if it is None, they are only written to storage.
    ``subfolder`` isolates a set of tables from an earlier set with the same names.
    """

    spark: SparkSession
    root: str
    database: str | None = "ledger"
    subfolder: str = "."

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared folder, with its own database."""
        root = create_scratch_folder(spark)
        return cls(spark, root, database=root.rsplit("/", 1)[1])

    def folder(self, name: str) -> str:
        """Return the fully qualified path of a warehouse folder, creating it if needed."""
        return make_folder(self.spark, f"{self.root}/{self.subfolder}/{name}")

    def table(self, spec: TableSpec) -> "Table":
        """Open a table. A table that has never been written reads as empty."""
        return Table(self, spec)


class Table:
    """A Parquet table. Like any plain Parquet folder, it supports only one writer at a time."""

    def __init__(
        self, warehouse: Warehouse, spec: TableSpec, location: str | None = None
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.spec = spec
        self.name = (
            f"{warehouse.database}.{spec.name}" if warehouse.database else spec.name
        )
        self.location = (
            qualify_path(self.spark, location)
            if location
            else warehouse.folder(spec.name)
        )
        self.columns = StructType.fromDDL(spec.columns).names

    def progress(self, source: str = "stream") -> str:
        """Return the checkpoint location for loading this table from ``source``.

        A stream without saved offsets numbers its batches from 0. Raises :class:`ProtectedTableError`
        if that would overwrite batches written by another source or under a lost checkpoint.
        """
        checkpoint_dir = self.warehouse.folder(f"progress/{self.spec.name}/{source}")
        if self.has_batch(0) and not has_files(self.spark, f"{checkpoint_dir}/offsets"):
            raise ProtectedTableError(
                f"{self.name} has batches that the progress in {checkpoint_dir} doesn't know of"
            )
        return checkpoint_dir

    def read(self) -> DataFrame:
        """Read all rows, selecting the declared columns."""
        return self._declared(self.scan())

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` belong to."""
        return self._declared(self.scan(self.partitions_of(rows)))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one micro-batch without listing the folders of other batches."""
        folder = make_folder(self.spark, self._batch_folder(batch_id))
        with tuned(self.spark):
            return self._declared(
                self.spark.read.schema(self.spec.columns).parquet(folder)
            )

    def scan_before(
        self, batch_id: int, partitions: Set[str] | None = None
    ) -> DataFrame:
        """:meth:`scan` the micro-batches before ``batch_id``, excluding any partial output of that batch."""
        previous_batches_df = self.scan(partitions).filter(col(BATCH_ID) < batch_id)
        # A relation known to be empty lets the optimizer eliminate downstream joins and unions.
        return previous_batches_df if batch_id > 0 else previous_batches_df.limit(0)

    def scan(self, partitions: Set[str] | None = None) -> DataFrame:
        """Read the table, including partition columns. If ``partitions`` is given, only their files are listed."""
        if partitions is None:
            paths = [self.location] if exists(self.spark, self.location) else []
        else:
            paths = [
                self._path(leaf)
                for leaf in self._leaves_below()
                if _parse_partition_value(leaf[-1]) in partitions
            ]
        if not paths:
            return self.spark.createDataFrame([], self._schema).limit(0)
        with tuned(self.spark):
            return (
                self.spark.read.schema(self._schema)
                .option("basePath", self.location)
                .parquet(*paths)
            )

    def partitions(self) -> set[str]:
        """Return the partition values present in storage."""
        return {_parse_partition_value(leaf[-1]) for leaf in self._leaves_below()}

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``.

        Partitions are calendar periods, so the number of values collected doesn't grow with the row count.
        """
        values_df = rows.select(
            expr(self.spec.partition.expression).cast("string")
        ).distinct()
        return {value or _NULL_PARTITION for (value,) in values_df.collect()}

    def stream(self, with_folders: bool = False) -> DataFrame:
        """Stream the table, reading each new file once. ``with_folders`` includes the partition columns."""
        with tuned(self.spark):
            stream_df = stream_parquet(self.spark, self.location, self._schema)
        return stream_df if with_folders else self._declared(stream_df)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._writer(rows).mode("append").parquet(self.location)
        self.register_written()

    def write_batch(
        self, rows: DataFrame, batch_id: int, continued: bool = False
    ) -> None:
        """Write a micro-batch, overwriting any output of an interrupted attempt. If ``continued``, append instead."""
        self._writer(rows).mode("append" if continued else "overwrite").parquet(
            self._batch_folder(batch_id)
        )
        self.register_written(f"{BATCH_ID}={batch_id}")

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch's folder exists, even if the write was incomplete."""
        return is_folder(self.spark, self._batch_folder(batch_id))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self.require_unprotected()
        self._writer(rows).mode("overwrite").parquet(self.location)
        self.register()

    def replace_partitions(self, rows: DataFrame, clustered: bool = False) -> None:
        """Replace the partitions that ``rows`` belong to, using dynamic partition overwrite.

        Spark swaps partitions only after all tasks succeed, so ``rows`` may be read from this table.
        Set ``clustered`` to skip the shuffle when each task already holds rows for only a few partitions.
        """
        self.require_unprotected()
        writer = self._writer(rows, overwrite_mode="dynamic", clustered=clustered)
        with (
            tuned(rows.sparkSession, _CONCURRENT_WRITER_SETTINGS)
            if clustered
            else nullcontext()
        ):
            writer.mode("overwrite").parquet(self.location)
        self.register_written()

    def require_unprotected(self) -> None:
        """Raise :class:`ProtectedTableError` if this table is append-only."""
        if self.spec.protected:
            raise ProtectedTableError(
                f"{self.name} is protected: it can't be replaced or reset"
            )

    def register(self) -> None:
        """Sync the catalog entry with the table's schema and all stored partitions."""
        if self.warehouse.database is not None:
            self._sync_entry()
            self._sync_partitions()

    def register_written(self, *folders: str) -> None:
        """Like :meth:`register`, but list only the nested ``column=value`` path that was just written."""
        if self.warehouse.database is None:
            return
        if self._sync_entry() or not self._folder_columns:
            self._sync_partitions()
        elif partition_clauses := [
            self._partition_clause(leaf) for leaf in self._leaves_below(*folders)
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
            )
            self.spark.catalog.refreshTable(self.name)

    def _leaves_below(self, *folders: str) -> list[Sequence[str]]:
        """List the leaf partitions under ``folders``, each as a sequence of ``column=value`` path segments."""
        if len(folders) == len(self._folder_columns):
            return [folders]
        subfolders = (
            name for name in list_folder(self.spark, self._path(folders)) if "=" in name
        )
        return [
            leaf for name in subfolders for leaf in self._leaves_below(*folders, name)
        ]

    def _path(self, folders: Sequence[str]) -> str:
        return "/".join([self.location, *folders])

    def _partition_clause(self, leaf: Sequence[str]) -> str:
        values = (
            f"{name} = {_quote_sql_string(_parse_partition_value(folder))}"
            for name, folder in zip(self._folder_columns, leaf)
        )
        return f"PARTITION ({', '.join(values)}) LOCATION {_quote_sql_string(self._path(leaf))}"

    def _sync_partitions(self) -> None:
        if self._folder_columns:
            self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        else:
            self.spark.catalog.refreshTable(self.name)

    def _create_entry(self) -> None:
        partitioned_by = (
            f"PARTITIONED BY ({', '.join(self._folder_columns)})"
            if self._folder_columns
            else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.warehouse.database} LOCATION {_quote_sql_string(self._root)}"
        )
        self._define(
            f"CREATE TABLE {self.name} ({self._schema.toDDL()}) USING parquet {partitioned_by} "
            f"LOCATION {_quote_sql_string(self.location)} COMMENT {_quote_sql_string(self.spec.comment)} "
            f"TBLPROPERTIES (layer = {_quote_sql_string(self.spec.layer)}, protected = {self.spec.protected})"
        )

    def _sync_entry(self) -> bool:
        """Create or update the catalog entry. Return True if it was newly created and so has no partitions yet."""
        if not self.spark.catalog.tableExists(self.name):
            self._create_entry()
            return True
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} AS JSON").first()[0]
        )
        if metadata["location"] != self.location:
            if metadata["type"] != "EXTERNAL" or not metadata["location"].startswith(
                f"{self._root}/"
            ):
                raise ValueError(
                    f"{self.name} already names another table, at {metadata['location']}"
                )
            # Dropping an external table removes its catalog entry but keeps its data files.
            self.spark.sql(f"DROP TABLE {self.name}")
            self._create_entry()
            return True
        catalog_columns = {column["name"] for column in metadata["columns"]}
        new_columns = StructType(
            [field for field in self._schema if field.name not in catalog_columns]
        )
        if new_columns.fields:
            self._define(f"ALTER TABLE {self.name} ADD COLUMNS ({new_columns.toDDL()})")
        return False

    def _define(self, statement: str) -> None:
        """Run DDL with variable substitution disabled, as column names from file headers may contain ``${...}``."""
        with tuned(self.spark, {"spark.sql.variable.substitute": "false"}):
            self.spark.sql(statement)

    def _writer(
        self, rows: DataFrame, overwrite_mode: str = "static", clustered: bool = False
    ) -> DataFrameWriter:
        rows = self._declared(rows)
        partition = self.spec.partition
        if partition is None:
            return rows.write
        rows = rows.withColumn(partition.name, expr(partition.expression))
        if not clustered:
            # Rebalancing merges small partitions into few files and splits large ones over many tasks.
            rows = rows.hint("rebalance", partition.name)
        return rows.write.partitionBy(partition.name).option(
            "partitionOverwriteMode", overwrite_mode
        )

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self.location}/{BATCH_ID}={batch_id}"

    def _declared(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if rows.columns == self.columns
            else rows.select(*map(quoted, self.columns))
        )

    @cached_property
    def _root(self) -> str:
        return make_folder(self.spark, self.warehouse.root)

    @cached_property
    def _folder_columns(self) -> dict[str, str]:
        batch_columns = {BATCH_ID: "bigint"} if self.spec.batched else {}
        partition = self.spec.partition
        return batch_columns | (
            {partition.name: partition.data_type} if partition else {}
        )

    @cached_property
    def _schema(self) -> StructType:
        derived_columns = [
            f"{name} {data_type}"
            for name, data_type in self._folder_columns.items()
            if name not in self.columns
        ]
        return StructType.fromDDL(", ".join([self.spec.columns, *derived_columns]))


class SplitTables:
    """Two batched tables written in a single pass: one for rows that match a condition, one for the rest.

    Separate writes would have to compute the rows twice or materialize them. Instead, the tables are stored
    as sibling partitions, ``kept=true`` and ``kept=false``. Both must use the same partitioning.
    """

    def __init__(
        self, warehouse: Warehouse, kept_spec: TableSpec, others_spec: TableSpec
    ):
        self._folder = warehouse.folder(kept_spec.name)
        self.kept = Table(
            warehouse, kept_spec, warehouse.folder(f"{kept_spec.name}/kept=true")
        )
        self.others = Table(
            warehouse, others_spec, warehouse.folder(f"{kept_spec.name}/kept=false")
        )

    def write_batch(
        self, rows: DataFrame, keep_condition: Column, batch_id: int
    ) -> None:
        """Write a micro-batch split by ``keep_condition``, overwriting any output of an interrupted attempt."""
        tables = (self.kept, self.others)
        for table in tables:
            # Clear stale output: dynamic overwrite would leave it in place if this attempt has no rows for the table.
            if table.has_batch(batch_id):
                table.write_batch(rows.limit(0), batch_id)

        columns = map(quoted, dict.fromkeys(self.kept.columns + self.others.columns))
        routed_df = rows.select(
            *columns,
            keep_condition.eqNullSafe(True).alias("kept"),
            lit(batch_id).alias(BATCH_ID),
        )
        partition_columns = ["kept", BATCH_ID]
        if partition := self.kept.spec.partition:
            partition_columns.append(partition.name)
            routed_df = routed_df.withColumn(
                partition.name, expr(partition.expression)
            ).hint("rebalance", partition.name)
        writer = routed_df.write.partitionBy(*partition_columns).option(
            "partitionOverwriteMode", "dynamic"
        )
        with tuned(rows.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            writer.mode("overwrite").parquet(self._folder)
        for table in tables:
            table.register_written(f"{BATCH_ID}={batch_id}")


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Stream a Parquet folder or file, reading each file once regardless of its age."""
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema).options(
        **NO_FILE_EXPIRY_OPTIONS
    )
    if is_folder(spark, path):
        return reader.parquet(path)
    # A file stream accepts a single file only as a glob pattern.
    folder, separator, file_name = path.rpartition("/")
    return reader.parquet(f"{folder}{separator}{{{file_name}}}")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, allowing for dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.partition("=")[2])


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
