import zipfile
from hashlib import sha256

import pytest

from ledgerlake.plans.acquisition import archive_expand, archive_guard
from ledgerlake.sources.archives import (
    ArchiveError,
    csv_members,
    validate_archives,
    split_members_into_chunks,
    read_archive_folder,
)
from ledgerlake.sources.delimited import extract_records, parse_files, parse_chunks
from tests import brute_force
from tests.builders import make_df, zip_bytes, make_zip_with_bad_checksum
from tests.comparison import rows_of, collect_column

VALID_ARCHIVE = zip_bytes(
    ("d/", b""),
    ("d/A.CSV", b"abc"),
    ("x.csv.bak", b"old"),
    ("../b.csv", b""),
    ("e/A.CSV", b"de"),
)


def archives(spark, *contents):
    return make_df(spark, "archive_id long, zip_bytes binary", enumerate(contents))


def test_finds_csv_members_by_case_insensitive_suffix_in_any_directory(spark):
    members_df = csv_members(
        archives(spark, VALID_ARCHIVE, make_zip_with_bad_checksum(("good.csv", b"1")))
    )
    assert rows_of(members_df.drop("sha256")) == [
        (0, 1, "d/A.CSV", "A.CSV", 3),
        (0, 3, "../b.csv", "b.csv", 0),
        (0, 4, "e/A.CSV", "A.CSV", 2),
    ]


def test_validation_classifies_archives(spark):
    # The corrupt archives are synthetic.
    unreadable = [
        None,
        b"",
        b"<html>",
        VALID_ARCHIVE[:-10],
        VALID_ARCHIVE[40:],
        make_zip_with_bad_checksum(),
    ]
    readable = [
        VALID_ARCHIVE,
        zip_bytes(),
        zip_bytes(("a.txt", b"")),
        make_zip_with_bad_checksum(("a.csv", b"1"), name="a.pdf"),
    ]
    assert [
        row[1:]
        for row in rows_of(validate_archives(archives(spark, *readable, *unreadable)))
    ] == [
        ("ok", 3, 2, 5),
        ("no_csv", 0, 0, 0),
        ("no_csv", 0, 1, 0),
        ("ok", 1, 1, 1),
        *[("unreadable", None, None, None)] * len(unreadable),
    ]


def test_single_byte_corruption_does_not_fail_job(spark):
    corrupted = [
        VALID_ARCHIVE[:i] + bytes([byte ^ mask]) + VALID_ARCHIVE[i + 1 :]
        for i, byte in enumerate(VALID_ARCHIVE)
        for mask in (1, 255)
    ]
    assert len(
        collect_column(validate_archives(archives(spark, *corrupted)), "verdict")
    ) == len(corrupted)


def test_strict_mode_error_includes_archive_id(spark):
    assert collect_column(
        validate_archives(archives(spark, VALID_ARCHIVE), strict=True), "verdict"
    ) == ["ok"]
    with pytest.raises(ArchiveError, match="archive_id 1: no CSV"):
        validate_archives(
            archives(spark, VALID_ARCHIVE, zip_bytes(("note.txt", b""))), strict=True
        )


def test_reads_zip_files_recursively(spark, tmp_path):
    (tmp_path / "2024").mkdir()
    (tmp_path / "2024" / "1T2024.ZIP").write_bytes(
        zip_bytes(("a.csv", b"1"), method=zipfile.ZIP_STORED)
    )
    (tmp_path / "notes.txt").write_text("not an archive")
    members_df = csv_members(read_archive_folder(spark, str(tmp_path)))
    assert rows_of(members_df, "archive_path", "base_name") == [
        (f"file:{tmp_path}/2024/1T2024.ZIP", "a.csv")
    ]


def test_chunked_parsing_matches_whole_file_parsing(spark):
    lines = b"".join(
        b"%d;%s%s" % (n, b"\xe9" * n, [b"\n", b"\r\n\r\n", b"\n  \n\t\n"][n % 3])
        for n in range(60)
    )
    content = b"\xef\xbb\xbf\r\n \nID;Name\r\n" + lines + b"no line end"
    archive_df = archives(spark, zip_bytes(("a.csv", content))).selectExpr(
        "*", "array(0) AS member_indexes"
    )
    chunks_df = split_members_into_chunks(archive_df, piece_bytes=40)
    chunked_rows = rows_of(
        extract_records(parse_chunks(chunks_df)), "line_no", "header", "fields"
    )
    assert chunks_df.count() > 10
    whole_file_df = extract_records(
        parse_files(make_df(spark, "file_bytes binary", [(content,)]))
    )
    assert chunked_rows == rows_of(whole_file_df, "line_no", "header", "fields")


def test_published_archive_extraction_matches_python_reference(spark, medium_tables):
    archive_rows = brute_force.load(medium_tables, "quarter_archives")
    members_by_archive = {
        row["archive_id"]: brute_force.csv_members(row["zip_bytes"])
        for row in archive_rows
    }
    assert rows_of(archive_expand(spark, medium_tables)) == sorted(
        (
            archive_id,
            index,
            name,
            name.split("/")[-1],
            len(content),
            sha256(content).hexdigest(),
        )
        for archive_id, members in members_by_archive.items()
        for index, name, content in members or []
    )
    assert rows_of(
        archive_guard(spark, medium_tables), "archive_id", "csv_members"
    ) == sorted(
        (archive_id, None if members is None else len(members))
        for archive_id, members in members_by_archive.items()
    )
