"""Spark session creation and performance tuning."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ANSI_SETTING = "spark.sql.ansi.enabled"
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
TASK_ROWS_SETTING = "spark.ledgerlake.rowsPerTask"
DEFAULT_TASK_ROWS = 1_000_000

# Approximate ledger row size in Parquet. Sorting takes over 200 bytes per row, so Spark's 128 MB splits are too large.
_STORED_BYTES_PER_ROW = 16

STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming query has its own session. These two settings let queries share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

QUERY_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which Spark would generate for wide files.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # By default a task reads at most 32 files, however small, which creates many small files downstream.
    "spark.sql.files.openCostInBytes": "128k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session without overriding query settings that are already set."""
    builder = SparkSession.builder.appName("ledgerlake").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_default_settings(spark, QUERY_SETTINGS)
    return spark


@contextmanager
def tuned(spark: SparkSession, more: Mapping[str, str] | None = None) -> Iterator[None]:
    """Temporarily apply the query settings and any extra settings in ``more``, skipping keys already set.

    File listing uses one task per core, since Spark's default of one task per path is mostly overhead.
    """
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    applied_keys = _apply_default_settings(
        spark, {**QUERY_SETTINGS, **listing_settings, **(more or {})}
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Give the tasks that run within the block about ``spark.ledgerlake.rowsPerTask`` rows at most.

    Files are read in small splits, and shuffles get enough partitions for so many ``rows``. More input
    then makes more tasks instead of larger ones. Where the session asks for smaller tasks, it gets them.
    """
    overrides = {SPLIT_SETTING: _compute_split_bytes(spark)}
    for key in (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    ):
        if (num_partitions := spark.conf.get(key)) and int(
            num_partitions
        ) < estimate_task_count(spark, rows):
            overrides[key] = estimate_task_count(spark, rows)
    previous_settings = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per sort or aggregation task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks needed to sort or aggregate the given number of rows."""
    return -(-rows // rows_per_task(spark))


def create_non_ansi_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings but ANSI mode off, so invalid casts and division by zero return null."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, ANSI_SETTING: "false"}.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def limit_file_splits(spark: SparkSession) -> None:
    """Apply the :func:`bounded_tasks` split size for the rest of the session, unless one is already set."""
    _apply_default_settings(spark, {SPLIT_SETTING: str(_compute_split_bytes(spark))})


def pin_file_splits(spark: SparkSession) -> None:
    """Keep file split boundaries stable for the rest of the session, even if the executor count changes."""
    _apply_default_settings(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    )
    # Pin the split size too, or the boundaries would shift when the files are read inside bounded_tasks.
    spark.conf.set(SPLIT_SETTING, _compute_split_bytes(spark))


def _compute_split_bytes(spark: SparkSession) -> int:
    size, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(SPLIT_SETTING).lower()
    ).groups()
    return min(
        int(size) * 1024 ** "bkmgtp".index(unit or "b"),
        rows_per_task(spark) * _STORED_BYTES_PER_ROW,
    )


def _apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
