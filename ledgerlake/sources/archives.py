"""Read and validate ZIP archives from a ``zip_bytes`` column (one per row) or from files.

Members are always streamed, so a task holds only one chunk in memory regardless of uncompressed size.
"""

import codecs
import hashlib
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_size, col, inline, lit, xxhash64

from ledgerlake.operators.staging import checkpoint_rows
from ledgerlake.sources.tasks import TaskFolder, flat_map, iter_chunks

OK = "ok"
NO_CSV = "no_csv"
UNREADABLE = "unreadable"
MISSING_ARCHIVE = "archive is missing"
PIECE_BYTES = 8 * 1024 * 1024

_FILLED_LINE = re.compile(rb"^ *+(?!\r?$)", re.MULTILINE)

_FINDINGS = (
    "verdict string, problem string, other_members int, members array<struct<"
    "member_index: int, member_name: string, base_name: string, size_bytes: bigint, sha256: string, "
    "header_line: binary, superseded: boolean>>"
)

# Exceptions raised by zipfile and its codecs for corrupt, encrypted or unsupported archives.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    IndexError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class ArchiveError(RuntimeError):
    """Raised when an archive is unreadable or contains no CSV file."""


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ZIP files in a folder, with ``archive_path`` and its hash as ``archive_id``."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.[zZ][iI][pP]"
    )
    return reader.load(folder).select(
        xxhash64("path").alias("archive_id"),
        col("path").alias("archive_path"),
        col("content").alias("zip_bytes"),
    )


def inspect_archives(archives: DataFrame, extra_field: str | None = None) -> DataFrame:
    """Replace ``zip_bytes`` with inspection results: ``verdict``, ``problem``, ``other_members`` and ``members``.

    ``members`` describes the ``.csv`` entries (case-insensitive). Each is decompressed to verify its checksum,
    and any failure marks the archive unreadable. A member is ``superseded`` if a later one has the same
    base name, since both would extract to the same path. Set ``extra_field`` to ``sha256`` or
    ``header_line`` to populate that field for each member in the same pass.
    """
    return flat_map(
        archives,
        lambda content: _inspect_archive(_to_buffer(content), extra_field),
        ["zip_bytes"],
        _FINDINGS,
    )


def inspect_stored_archives(archives: DataFrame, folder: TaskFolder) -> DataFrame:
    """Inspect archives of any size stored at ``zip_path`` in ``folder``. See :func:`inspect_archives`."""

    def inspect_file(path: str | None) -> Iterator[tuple]:
        if path is None:
            yield from _inspect_archive(None, None)
            return
        with folder.open(path) as content:
            yield from _inspect_archive(content, None)

    return flat_map(
        archives.withColumn("_path", col("zip_path")),
        inspect_file,
        ["_path"],
        _FINDINGS,
    )


def csv_members(archives: DataFrame) -> DataFrame:
    """Return one row per CSV member of each readable archive, with the size and SHA-256 of its uncompressed bytes."""
    passthrough_cols = [name for name in archives.columns if name != "zip_bytes"]
    return (
        inspect_archives(archives, "sha256")
        .select(*passthrough_cols, inline("members"))
        .drop("header_line", "superseded")
    )


def validate_archives(archives: DataFrame, strict: bool = False) -> DataFrame:
    """Return the validation status and member counts of each archive.

    If ``strict``, raise :class:`ArchiveError` for the first archive whose ``verdict`` is not ``ok``.
    """
    passthrough_cols = [name for name in archives.columns if name != "zip_bytes"]
    inspected_df = inspect_archives(archives)
    if strict:
        inspected_df = checkpoint_rows(inspected_df)
        if (
            invalid_row := inspected_df.filter(col("verdict") != OK)
            .drop("members")
            .orderBy(*passthrough_cols)
            .first()
        ):
            raise ArchiveError(
                ", ".join(f"{name} {invalid_row[name]}" for name in passthrough_cols)
                + f": {invalid_row.problem}"
            )
    return inspected_df.select(
        *passthrough_cols,
        "verdict",
        array_size("members").alias("csv_members"),
        "other_members",
        aggregate(
            "members.size_bytes", lit(0).cast("long"), lambda acc, x: acc + x
        ).alias("csv_bytes"),
    )


def filter_latest_members(members: Column) -> Column:
    """Remove superseded entries from an inspected archive's ``members`` array."""
    return F.filter(members, lambda member: ~member["superseded"])


def split_members_into_chunks(
    archives: DataFrame, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Split the members at ``member_indexes`` of inspected archives into chunks that each start with the header.

    Returns one row per chunk: ``member_index``, ``member_name``, ``file_bytes`` and ``lines_before``,
    the number of preceding data lines in the member.
    """

    def split_members(zip_bytes: bytes, indexes: list[int]) -> Iterator[tuple]:
        for index, stream in open_members(io.BytesIO(zip_bytes), indexes):
            header_line = _read_header(stream)
            lines_before = 0
            while chunk := stream.read(piece_bytes) + stream.readline():
                yield index, stream.name, header_line + chunk, lines_before
                lines_before += len(_FILLED_LINE.findall(chunk))

    output_schema = (
        "member_index int, member_name string, file_bytes binary, lines_before long"
    )
    return flat_map(
        archives, split_members, ["zip_bytes", "member_indexes"], output_schema
    )


def open_members(
    content: BinaryIO, indexes: Sequence[int]
) -> Iterator[tuple[int, zipfile.ZipExtFile]]:
    """Yield ``(index, stream)`` for the entries at ``indexes``, opening one at a time. Runs on executors."""
    with zipfile.ZipFile(content) as archive:
        entries = archive.infolist()
        for index in indexes:
            with archive.open(entries[index]) as stream:
                yield index, stream


def _to_buffer(zip_bytes: bytes | None) -> BinaryIO | None:
    return None if zip_bytes is None else io.BytesIO(zip_bytes)


def _read_header(stream: zipfile.ZipExtFile) -> bytes:
    lines = chain([stream.readline().removeprefix(codecs.BOM_UTF8)], stream)
    return next(filter(_FILLED_LINE.match, lines), b"")


def _inspect_archive(
    content: BinaryIO | None, extra_field: str | None
) -> Iterator[tuple]:
    if content is None:
        yield UNREADABLE, MISSING_ARCHIVE, None, None
        return
    try:
        with zipfile.ZipFile(content) as archive:
            names = archive.namelist()
            members = [
                _describe_member(archive, i, extra_field)
                for i, name in enumerate(names)
                if name.lower().endswith(".csv")
            ]
    except _DAMAGE as error:
        yield UNREADABLE, f"unreadable ZIP: {error}", None, None
        return
    latest_by_base_name = {member["base_name"]: member for member in members}
    for member in members:
        member["superseded"] = latest_by_base_name[member["base_name"]] is not member
    status, error_message = (
        (OK, None) if members else (NO_CSV, "no CSV file in the archive")
    )
    yield status, error_message, len(names) - len(members), members


def _describe_member(
    archive: zipfile.ZipFile, index: int, extra_field: str | None
) -> dict:
    """Return a member's metadata, reading to EOF to trigger checksum verification."""
    entry = archive.infolist()[index]
    digest = hashlib.sha256() if extra_field == "sha256" else None
    with archive.open(entry) as stream:
        header_line = _read_header(stream) if extra_field == "header_line" else None
        for chunk in iter_chunks(stream):
            if digest:
                digest.update(chunk)
        size = stream.tell()
    return {
        "member_index": index,
        "member_name": entry.filename,
        "base_name": entry.filename.rpartition("/")[2],
        "size_bytes": size,
        "sha256": digest and digest.hexdigest(),
        "header_line": header_line,
    }
