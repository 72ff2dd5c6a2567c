"""Jobs that land, audit and ingest delivered statement files."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from ledgerlake.ledger import ALL_YEARS_LAYOUT, RAW_KEY, RAW_TEXT_COLUMNS, Layout
from ledgerlake.operators.file_audit import (
    audit_files,
    normalize_layouts,
    find_redeliveries,
)
from ledgerlake.operators.layout_inference import infer_layouts
from ledgerlake.plans.inputs import AS_OF, read, split_by_arrival_time
from ledgerlake.sources.delimited import read_folder
from ledgerlake.sources.landing import land_files
from ledgerlake.sources.storage import create_scratch_folder
from ledgerlake.sources.tables import Warehouse
from ledgerlake.streaming.bronze import LandingBronze

_NOW = datetime.combine(AS_OF, time())


def landing_write(
    spark: SparkSession, data_dir: str, landing_root: str | None = None
) -> DataFrame:
    """Write the first delivery of each path to a landing folder and list the files with their stored paths."""
    landed_files = land_files(
        read(spark, data_dir, "landing_files"),
        landing_root or create_scratch_folder(spark),
    )
    return landed_files.select("file_id", "file_path", "size_bytes", "stored_path")


def csv_scan(
    spark: SparkSession, data_dir: str, landing_root: str | None = None
) -> DataFrame:
    """Land the files and batch-read the whole folder as string columns, without writing a table."""
    landing_root = landing_root or create_scratch_folder(spark)
    land_files(read(spark, data_dir, "landing_files"), landing_root)
    return read_folder(spark, landing_root, RAW_TEXT_COLUMNS)


def bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    landing_root: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Land the files, ingest the new ones into bronze, and return the ledger columns of all bronze rows."""
    bronze_df = _load_bronze(spark, data_dir, landing_root, warehouse).read(
        RAW_TEXT_COLUMNS
    )
    return bronze_df.select(col("_source_file").alias("source_file"), *RAW_TEXT_COLUMNS)


def schema_evolution(
    spark: SparkSession,
    data_dir: str,
    landing_root: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Ingest new files and report when each bronze column first appeared and how many rows populate it."""
    return _load_bronze(spark, data_dir, landing_root, warehouse).column_history()


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2024, 7, 1),
    now: datetime = _NOW,
) -> DataFrame:
    """Ingest files that arrived before ``first_run``, then the rest; count the files and rows added per run."""
    warehouse = Warehouse.scratch(spark)
    first_batch, second_batch = split_by_arrival_time(
        read(spark, data_dir, "landing_files"), "arrived_at", first_run
    )
    _land_and_ingest(first_batch, LandingBronze(warehouse, clock=lambda: first_run))
    bronze = _land_and_ingest(second_batch, LandingBronze(warehouse, clock=lambda: now))
    runs = bronze.table.read().groupBy(col("_ingested_at").alias("ingested_at"))
    return runs.agg(
        count_distinct("_source_file").alias("file_count"),
        count("*").alias("row_count"),
    )


def lineage_columns(
    spark: SparkSession,
    data_dir: str,
    landing_root: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Ingest new files and return each raw key with its lineage: source file, line number and delivery."""
    bronze_df = _load_bronze(spark, data_dir, landing_root, warehouse).read(RAW_KEY)
    lineage = ("source_file", "line_no", "file_id", "arrived_at")
    return bronze_df.select(
        *(col(f"_{name}").alias(name) for name in lineage), *RAW_KEY
    )


def ingest_clock(spark: SparkSession, data_dir: str, now: datetime = _NOW) -> DataFrame:
    """Ingest all files at time ``now`` and return each file's ingestion timestamp and days since arrival."""
    bronze = LandingBronze(Warehouse.scratch(spark), clock=lambda: now)
    _land_and_ingest(read(spark, data_dir, "landing_files"), bronze)
    ingestion_times = bronze.table.read().selectExpr(
        "_source_file AS source_file",
        "_ingested_at AS ingested_at",
        "date_diff(DATE(_ingested_at), DATE(_arrived_at)) AS waited_days",
    )
    return ingestion_times.distinct()


def layout_normalize(
    spark: SparkSession, data_dir: str, layout: Layout = ALL_YEARS_LAYOUT
) -> DataFrame:
    """Normalize the records of all files, including legacy layouts, to a single typed schema."""
    return normalize_layouts(read(spark, data_dir, "landing_files"), layout)


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file's encoding, header and field counts before ingestion."""
    return audit_files(read(spark, data_dir, "landing_files"))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that reuse an existing path or duplicate an earlier file under a new path."""
    return find_redeliveries(read(spark, data_dir, "landing_files"))


def layout_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the ledger field and format of each file's columns from their values."""
    return infer_layouts(read(spark, data_dir, "landing_files"))


def _load_bronze(
    spark: SparkSession,
    data_dir: str,
    landing_root: str | None,
    warehouse: Warehouse | None,
) -> LandingBronze:
    bronze = LandingBronze(warehouse or Warehouse.scratch(spark), landing_root)
    return _land_and_ingest(read(spark, data_dir, "landing_files"), bronze)


def _land_and_ingest(files: DataFrame, bronze: LandingBronze) -> LandingBronze:
    land_files(files, bronze.landing_root)
    bronze.ingest()
    return bronze
