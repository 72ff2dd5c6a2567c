"""Write statement files to the landing folder for ingestion and record their delivery receipts.

Files normally keep their original paths. If a path is unsafe to write, or Spark can't list or open it, the
file is stored under a hash-based alias. Its receipt records the original path, which is what readers report.
"""

import logging
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    exists,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    split,
    struct,
    when,
)

from ledgerlake.operators.dedup import first_per_new_key
from ledgerlake.operators.staging import checkpoint_rows, apply_join_hint
from ledgerlake.sources.storage import make_folder
from ledgerlake.sources.tables import Table, TableSpec, Warehouse
from ledgerlake.sources.tasks import TaskFolder, flat_map, iter_chunks

DELIVERY_ORDER = ["arrived_at", "file_id"]

RECEIPTS = TableSpec(
    "deliveries",
    layer="landing",
    comment="When each file arrived, and the path from which it is read.",
    columns="stored_path string, file_path string, arrived_at timestamp_ntz, file_id bigint",
    protected=True,
)

FINISHED_WRITES = TableSpec(
    "written",
    layer="landing",
    comment="The deliveries whose files are completely stored.",
    columns=f"{RECEIPTS.columns}, size_bytes bigint",
    protected=True,
)

# Paths that are never written: they escape the root, are too long, or could conflict with another path.
_UNSAFE = r"(?si)(^|/)\.{0,2}(/|\z)|[\x00-\x1F]|\.csv/|(?<!\.csv)\z|^_receipts/|^_spark_metadata/"
_LONGEST_NAME_BYTES = 255
_LONGEST_PATH_BYTES = 900
# Paths that are written, but that Spark skips or fails to open.
_UNREADABLE = r"(^|/)[._]|:[^/]*\z|\._COPYING_/"

log = logging.getLogger(__name__)


class LandingWriter(TaskFolder):
    """Writes files under a landing root from executor tasks."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(make_folder(spark, root))

    def land(self, place: dict, chunks: Iterable[bytes]) -> int:
        """Write a file to the paths from :func:`resolve_landing_paths` and return its size in bytes."""
        size = self.write(place["stored_path"], chunks)
        if original_path := place["also_at"]:
            try:
                with self.open(place["stored_path"]) as aliased_file:
                    self.write(original_path, iter_chunks(aliased_file))
            except OSError:
                # HDFS rejects colons in paths. The alias is then the only copy, as it is for an unsafe path.
                if ":" not in original_path:
                    raise
        return size


def resolve_landing_paths(file_path: Column) -> Column:
    """Return a struct of ``stored_path`` (the read path) and ``also_at`` (the original path, if safe but aliased)."""
    is_too_long = exists(
        split(file_path, "/"),
        lambda segment: octet_length(segment) > _LONGEST_NAME_BYTES,
    )
    is_unsafe = (
        file_path.rlike(_UNSAFE)
        | is_too_long
        | (octet_length(file_path) > _LONGEST_PATH_BYTES)
    )
    is_unreadable = file_path.rlike(_UNREADABLE)
    safe_prefix = regexp_extract(file_path, r"^([A-Za-z0-9][\w-]{0,63}/){0,8}", 0)
    alias_path = concat(
        safe_prefix, lit("stand-in."), sha2(file_path, 256), lit(".csv")
    )
    return struct(
        when(is_unsafe | is_unreadable, alias_path)
        .otherwise(file_path)
        .alias("stored_path"),
        when(is_unreadable & ~is_unsafe, file_path).alias("also_at"),
    )


def land_files(files_df: DataFrame, landing_root: str) -> DataFrame:
    """Land delivered files (``file_id``, ``file_path``, ``arrived_at``, ``file_bytes``) and record receipts.

    Only the first delivery of a path is written. Ingestion reads each path once, so whether it picked up
    an overwrite would depend on timing. Receipts are written first, so no file is ever visible without
    one, and completed writes are recorded last. Files with a receipt but no completed write are pending,
    and only their contents are processed, regardless of how much history ``files_df`` contains.
    Returns the first deliveries with their ``stored_path`` and ``size_bytes``.
    """
    spark = files_df.sparkSession
    join_keys = ["file_id", "file_path"]
    receipts = get_receipts_table(spark, landing_root)
    finished_writes = _get_metadata_table(spark, landing_root, FINISHED_WRITES)
    record_receipts(
        files_df.withColumn(
            "stored_path", resolve_landing_paths(col("file_path"))["stored_path"]
        ),
        landing_root,
    )
    pending_df = checkpoint_rows(
        receipts.read()
        .dropna()
        .join(finished_writes.read(), "stored_path", "left_anti")
    )
    aliased_count_expr = count_if(col("stored_path") != col("file_path"))
    min_file_id, max_file_id, aliased_count = pending_df.agg(
        F.min("file_id"), F.max("file_id"), aliased_count_expr
    ).first()
    if min_file_id is not None:
        warn_aliased_files(aliased_count, receipts)
        candidates_df = files_df.filter(
            col("file_id").between(min_file_id, max_file_id)
        ).select(*join_keys, "file_bytes")
        finished_writes.append(
            _write(
                candidates_df.join(apply_join_hint(pending_df), join_keys),
                LandingWriter(spark, landing_root),
            )
        )
    return finished_writes.read().join(
        files_df.select(*join_keys), join_keys, "left_semi"
    )


def get_receipts_table(spark: SparkSession, landing_root: str) -> Table:
    """Return the receipts table, which covers only delivered files and downloaded files that have an alias."""
    return _get_metadata_table(spark, landing_root, RECEIPTS)


def record_receipts(files_df: DataFrame, landing_root: str) -> None:
    """Append a receipt for the earliest delivery of each ``stored_path`` that is not yet recorded."""
    receipts = get_receipts_table(files_df.sparkSession, landing_root)
    receipts.append(
        first_per_new_key(
            files_df.select(*receipts.columns),
            receipts.read(),
            ["stored_path"],
            DELIVERY_ORDER,
        )
    )


def warn_aliased_files(count: int, receipts: Table) -> None:
    """If any files are aliased, log a warning with their count and the location of the receipts table."""
    if count:
        log.warning(
            "%d files are read through stand-ins; see stored_path in %s",
            count,
            receipts.location,
        )


def _write(files_df: DataFrame, writer: LandingWriter) -> DataFrame:
    def write_if_needed(place: dict, content: bytes) -> Iterator[tuple]:
        existing_size = (
            None if place["also_at"] else writer.size_of(place["stored_path"])
        )
        yield (
            writer.land(place, [content]) if existing_size is None else existing_size,
        )

    resolved_df = files_df.withColumn("place", resolve_landing_paths(col("file_path")))
    return flat_map(
        resolved_df, write_if_needed, ["place", "file_bytes"], "size_bytes long"
    )


def _get_metadata_table(
    spark: SparkSession, landing_root: str, spec: TableSpec
) -> Table:
    return Table(
        Warehouse(spark, landing_root, database=None),
        spec,
        f"{landing_root}/_receipts/{spec.name}",
    )
