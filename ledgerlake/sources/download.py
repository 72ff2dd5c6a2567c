"""Download the requested quarterly archives and extract their CSV files to the landing folder."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    format_string,
    inline,
    lit,
    nvl,
    posexplode,
    struct,
    when,
)

from ledgerlake.functions.periods import (
    archive_url,
    period_error,
    quarter_label,
    quarters_between,
)
from ledgerlake.operators.dedup import last_per_key
from ledgerlake.operators.staging import checkpoint_rows, prepare_lookup
from ledgerlake.sources import fetch
from ledgerlake.sources.archives import (
    inspect_stored_archives,
    open_members,
    filter_latest_members,
)
from ledgerlake.sources.landing import (
    LandingWriter,
    record_receipts,
    resolve_landing_paths,
    get_receipts_table,
    warn_aliased_files,
)
from ledgerlake.sources.tables import TableSpec
from ledgerlake.sources.tasks import TaskFolder, flat_map, iter_chunks

# The open-data site on which the health-plan regulator publishes the quarterly archives.
DEFAULT_BASE_URL = "https://dadosabertos.ans.gov.br/FTP/PDA/demonstracoes_contabeis"

PERIOD = ["period_year", "period_quarter"]

DOWNLOAD_REPORT = TableSpec(
    "download_report",
    layer="log",
    comment="Each request of the latest download, with the reason why it failed, if it did.",
    columns="request_id bigint, source_id bigint, period_year int, period_quarter int, url string, attempts int, "
    "failure string",
)


class DownloadResult(NamedTuple):
    """The landed files, and each request with its ``failure`` reason (null on success).

    A file's ``stored_path`` equals its ``file_path`` unless it has to be read through an alias.
    """

    files: DataFrame
    requests: DataFrame


def build_quarter_requests(
    spark: SparkSession,
    start_quarter: tuple[int, int],
    end_quarter: tuple[int, int],
    base_url: str = DEFAULT_BASE_URL,
    source_id: int = 0,
) -> DataFrame:
    """Build one request per quarter for a single source. Both bounds are inclusive (year, quarter) tuples."""
    quarters_df = spark.range(1).select(
        posexplode(quarters_between(start_quarter, end_quarter)).alias(
            "request_id", "period"
        )
    )
    return quarters_df.select(
        col("request_id").cast("long"),
        lit(source_id).cast("long").alias("source_id"),
        "period.*",
        lit(base_url).alias("base_url"),
    )


def build_manifest(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests and add ``label`` and ``url``, or ``error`` if the period is invalid."""
    year, quarter = map(col, PERIOD)
    error = period_error(year, quarter)
    return requests_df.distinct().withColumns(
        {
            "label": when(error.isNull(), quarter_label(year, quarter)),
            "url": when(error.isNull(), archive_url(col("base_url"), year, quarter)),
            "error": error,
        }
    )


def find_missing_quarters(
    archives_df: DataFrame,
    requests_df: DataFrame,
    start_quarter: tuple[int, int],
    end_quarter: tuple[int, int],
) -> DataFrame:
    """Return the quarters in the inclusive range for which a known source has no archive.

    The ``requests`` column counts the distinct requests made for each missing quarter.
    """
    join_keys = ["source_id", *PERIOD]
    sources_df = (
        archives_df.select("source_id")
        .union(requests_df.select("source_id"))
        .distinct()
    )
    available_df = (
        archives_df.filter(col("zip_bytes").isNotNull()).select(*join_keys).distinct()
    )
    request_counts_df = requests_df.groupBy(*join_keys).agg(
        count_distinct("request_id").alias("requests")
    )
    return (
        sources_df.select(
            "source_id", inline(quarters_between(start_quarter, end_quarter))
        )
        .join(available_df, join_keys, "left_anti")
        .withColumn("label", quarter_label(*map(col, PERIOD)))
        .join(request_counts_df, join_keys, "left")
        .fillna({"requests": 0})
    )


def download_quarters(
    requests_df: DataFrame, source: fetch.ArchiveSource, landing_root: str
) -> DownloadResult:
    """Fetch the archives for valid requests and extract their CSV files to ``<root>/<source_id>/<label>/``.

    Members are written under their base names to prevent path traversal. An archive is extracted only if
    all its CSV members are valid. Path conflicts are resolved before writing, in favour of the latest
    request, so no two tasks write the same path. A rerun overwrites those paths and leaves others untouched.
    """
    manifest_df = checkpoint_rows(build_manifest(requests_df))
    valid_df = manifest_df.filter(col("error").isNull())
    outcomes_df, archive_folder = source.fetch(valid_df.select("url"))
    inspected_df = prepare_lookup(
        inspect_stored_archives(
            _repartition_archives(outcomes_df, "url"), archive_folder
        )
    )

    latest_requests_df = valid_df.groupBy("url", "source_id", "label").agg(
        F.max("request_id").alias("request_id")
    )
    candidates_df = (
        latest_requests_df.join(inspected_df, "url")
        .select(
            *latest_requests_df.columns,
            "archive_id",
            "zip_path",
            inline(filter_latest_members(col("members"))),
        )
        .withColumn("file_path", concat_ws("/", "source_id", "label", "base_name"))
    )
    members_df = last_per_key(candidates_df, ["file_path"], ["request_id"]).withColumn(
        "place", resolve_landing_paths(col("file_path"))
    )
    return DownloadResult(
        _land_members(checkpoint_rows(members_df), archive_folder, landing_root),
        _build_request_report(manifest_df, inspected_df),
    )


def _repartition_archives(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition for parallelism. Rows that only reference archives are tiny, so Spark would use a single task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def _land_members(
    members_df: DataFrame, archive_folder: TaskFolder, landing_root: str
) -> DataFrame:
    writer = LandingWriter(members_df.sparkSession, landing_root)
    aliased_df = members_df.filter("place.stored_path <> file_path")
    if aliased_count := aliased_df.count():
        null_delivery_exprs = (
            "NULL::timestamp_ntz AS arrived_at",
            "NULL::bigint AS file_id",
        )
        record_receipts(
            aliased_df.selectExpr(
                "place.stored_path", "file_path", *null_delivery_exprs
            ),
            landing_root,
        )
        warn_aliased_files(
            aliased_count, get_receipts_table(members_df.sparkSession, landing_root)
        )

    def extract_members(zip_path: str, targets: list[dict]) -> Iterator[tuple]:
        targets_by_index = {target["member_index"]: target for target in targets}
        with archive_folder.open(zip_path) as archive_file:
            for index, stream in open_members(archive_file, sorted(targets_by_index)):
                target, digest = targets_by_index[index], hashlib.sha256()
                size = writer.land(
                    target["place"], _observe_chunks(digest.update, iter_chunks(stream))
                )
                yield target["file_path"], size, digest.hexdigest(), target["place"][
                    "stored_path"
                ]

    # Group by archive and target folder so each collected list is bounded by the archive's member count.
    group_keys = ["archive_id", "zip_path", "source_id", "label"]
    targets = collect_list(struct("member_index", "file_path", "place")).alias(
        "targets"
    )
    grouped_df = (
        _repartition_archives(members_df, *group_keys).groupBy(*group_keys).agg(targets)
    )
    result_schema = (
        "file_path string, size_bytes long, sha256 string, stored_path string"
    )
    landed_df = flat_map(
        grouped_df, extract_members, ["zip_path", "targets"], result_schema
    )
    return checkpoint_rows(
        landed_df.select(
            "file_path", "archive_id", "size_bytes", "sha256", "stored_path"
        )
    )


def _observe_chunks(
    callback: Callable[[bytes], None], chunks: Iterable[bytes]
) -> Iterator[bytes]:
    for chunk in chunks:
        callback(chunk)
        yield chunk


def _build_request_report(manifest_df: DataFrame, inspected_df: DataFrame) -> DataFrame:
    status = nvl(col("http_status").cast("string"), lit("no reply"))
    fetch_error = format_string(
        "%s: %s (%s) on attempt %d", "url", "outcome", status, "attempts"
    )
    failure = (
        when(col("error").isNotNull(), concat(lit("invalid "), "error"))
        .when(col("outcome") != fetch.OK, fetch_error)
        .otherwise(concat("url", lit(": "), "problem"))
    )
    return manifest_df.join(inspected_df.drop("members"), "url", "left").select(
        "request_id", "source_id", *PERIOD, "url", "attempts", failure.alias("failure")
    )
