"""Jobs that plan, download, validate and extract the publishers' quarterly archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from ledgerlake.functions.periods import FIRST_YEAR, period_error, quarter_label
from ledgerlake.plans.inputs import read
from ledgerlake.sources.archives import csv_members, validate_archives
from ledgerlake.sources.download import (
    DOWNLOAD_REPORT,
    PERIOD,
    DownloadResult,
    build_manifest,
    download_quarters,
    find_missing_quarters,
)
from ledgerlake.sources.fetch import RecordedSource
from ledgerlake.sources.tables import Warehouse


def period_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested period with its request count and validation error, if any."""
    periods = read(spark, data_dir, "period_requests").groupBy(*PERIOD)
    request_counts = periods.agg(count_distinct("request_id").alias("requests"))
    return request_counts.withColumn("error", period_error(*map(col, PERIOD)))


def period_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its quarter label and URL, or the error that prevents its download."""
    manifest = build_manifest(read(spark, data_dir, "period_requests"))
    return manifest.select("request_id", *PERIOD, "label", "url", "error")


def backfill_plan(
    spark: SparkSession, data_dir: str, through: tuple[int, int] = (2024, 4)
) -> DataFrame:
    """List the missing quarters that still need to be downloaded for each source."""
    archives = read(spark, data_dir, "quarter_archives")
    requests = read(spark, data_dir, "period_requests")
    return find_missing_quarters(archives, requests, (FIRST_YEAR, 1), through)


def archive_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each requested URL from the recorded HTTP responses, with retries, and report the outcome."""
    urls = (
        build_manifest(read(spark, data_dir, "period_requests")).select("url").dropna()
    )
    return _build_recorded_source(spark, data_dir).fetch(urls).report()


def archive_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV members of all readable archives, with the size and digest of their uncompressed content."""
    return csv_members(
        read(spark, data_dir, "quarter_archives").select("archive_id", "zip_bytes")
    )


def archive_guard(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Classify archives as valid, unreadable or containing no CSV; if ``strict``, fail on those with no CSV."""
    label = quarter_label(*map(col, PERIOD)).alias("label")
    archives = read(spark, data_dir, "quarter_archives").select(
        "archive_id", label, "zip_bytes"
    )
    return validate_archives(archives, strict)


def quarter_download(
    spark: SparkSession,
    data_dir: str,
    landing_root: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Download the requested quarters to a landing folder, save a report, and list the files written.

    Files that are read from a fallback path are listed in the landing folder's receipts.
    """
    return _run_download(spark, data_dir, landing_root, warehouse).files.drop(
        "stored_path"
    )


def download_report(
    spark: SparkSession,
    data_dir: str,
    landing_root: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Download the requested quarters and return each request with its failure reason, if any."""
    return _run_download(spark, data_dir, landing_root, warehouse).requests


def _run_download(
    spark: SparkSession,
    data_dir: str,
    landing_root: str | None,
    warehouse: Warehouse | None,
) -> DownloadResult:
    warehouse = warehouse or Warehouse.scratch(spark)
    requests = read(spark, data_dir, "period_requests")
    source = _build_recorded_source(spark, data_dir)
    result = download_quarters(
        requests, source, landing_root or warehouse.folder("landing")
    )
    report_table = warehouse.table(DOWNLOAD_REPORT)
    report_table.replace(result.requests)
    return DownloadResult(result.files, report_table.read())


def _build_recorded_source(spark: SparkSession, data_dir: str) -> RecordedSource:
    return RecordedSource(
        read(spark, data_dir, "http_replies"), read(spark, data_dir, "quarter_archives")
    )
