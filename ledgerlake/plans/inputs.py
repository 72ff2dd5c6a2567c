"""Readers for the jobs' input tables, each stored in the data folder as a ``<name>.parquet`` file or directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlake.functions.times import time_literal
from ledgerlake.session import limit_file_splits
from ledgerlake.sources.tables import stream_parquet

# Used instead of the current date so that job results are reproducible.
AS_OF = date(2025, 12, 31)


def location(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table. For ``ledger_raw``, limit the split size so that each task can deduplicate in memory."""
    if name == "ledger_raw":
        # Many jobs return lazily evaluated DataFrames, so the setting must stay in effect after they return.
        limit_file_splits(spark)
    return spark.read.parquet(location(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's files in place as a streaming source."""
    return stream_parquet(spark, location(data_dir, name))


def split_by_arrival_time(
    df: DataFrame, arrival_column: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that arrived before ``cutoff`` and the rest. Rows of one update stay together."""
    is_before_cutoff = col(arrival_column) < time_literal(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
