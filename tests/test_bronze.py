import os
from urllib.parse import unquote

import pytest

from ledgerlake.sources import landing as landing_module
from ledgerlake.sources.delimited import read_folder
from ledgerlake.sources.landing import LandingWriter, land_files, get_receipts_table
from ledgerlake.sources.tables import ProtectedTableError, stream_parquet
from ledgerlake.streaming.bronze import (
    MAX_COLUMNS_PER_WRITE,
    ArchiveBronze,
    LandingBronze,
)
from tests.builders import (
    ARCHIVES_SCHEMA,
    AUGUST,
    FILES_SCHEMA,
    JULY,
    JUNE,
    MAY,
    csv_bytes,
    make_df,
    zip_bytes,
)
from tests.comparison import assert_registered_in_catalog, rows_of, collect_column


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing área +1%"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def ingest(spark, warehouse, landing):
    """Return a function that lands and ingests files, simulating a process restart on each call."""

    def land_and_ingest(*files):
        bronze = LandingBronze(warehouse, str(landing), clock=lambda: AUGUST)
        if files:
            land_files(make_df(spark, FILES_SCHEMA, files), bronze.landing_root)
        bronze.ingest()
        return bronze

    return land_and_ingest


def test_each_path_is_ingested_once_and_schema_evolves_by_column_name(ingest):
    ingest((1, "s/q/a.csv", MAY, csv_bytes("007;Operação", header="ID;NAME")))
    ingest(
        (2, "s/q/a.csv", JUNE, csv_bytes("999;rewritten", header="ID;NAME")),
        (3, "s/q/b.CSV", JUNE, csv_bytes('"x;y";008', "short", header='"Note"; id ')),
    )
    bronze = ingest()

    assert rows_of(
        bronze.table.read(),
        "id",
        "name",
        "note",
        "_source_file",
        "_line_no",
        "_ingested_at",
    ) == [
        ("007", "Operação", None, "s/q/a.csv", 1, AUGUST),
        ("008", None, "x;y", "s/q/b.CSV", 1, AUGUST),
        (None, None, "short", "s/q/b.CSV", 2, AUGUST),
    ]
    assert rows_of(bronze.column_history()) == [
        ("id", MAY, "s/q/a.csv", 2, 2, 1),
        ("name", MAY, "s/q/a.csv", 1, 1, 2),
        ("note", JUNE, "s/q/b.CSV", 1, 2, 1),
    ]
    assert_registered_in_catalog(bronze.table, "bronze")


def test_files_without_receipts_are_ingested_regardless_of_mtime(ingest, landing):
    (landing / "new.csv").write_bytes(csv_bytes("1", header="id"))
    (landing / "notes.txt").write_bytes(csv_bytes("2", header="id"))
    ingest()
    (landing / "old.csv").write_bytes(csv_bytes("3", header="id"))
    os.utime(landing / "old.csv", (1, 1))
    assert rows_of(ingest().table.read(), "id", "_source_file", "_arrived_at") == [
        ("1", "new.csv", AUGUST),
        ("3", "old.csv", AUGUST),
    ]


def test_malicious_paths_and_column_names_are_ingested_safely(ingest, landing):
    # The paths and column names are synthetic.
    paths = [
        "../outside.csv",
        "/root.csv",
        "s/_hidden.csv",
        "s/a:b.csv",
        "s/[x]*.csv",
        "s/ção.csv",
        "s/" + "n" * 300,
    ]
    column_names = [
        "_source_file",
        "batch_id",
        "a.b",
        "back`tick",
        "it's",
        "a b,c",
        "line_no",
        "header",
        "${env:user}",
        "*",
    ]
    column_names += ["${spark.app.name}", "fields", "positions"]
    content = csv_bytes(";".join(column_names), header=";".join(column_names))
    bronze = ingest(
        *((file_id, path, JULY, content) for file_id, path in enumerate(paths))
    )

    assert collect_column(bronze.table.read(), "_source_file") == sorted(paths)
    assert rows_of(bronze.column_history(), "column_name", "filled_rows") == [
        (name, len(paths)) for name in sorted(column_names)
    ]
    assert list(landing.parent.iterdir()) == [landing]
    assert_registered_in_catalog(bronze.table, "bronze")


def test_valid_paths_land_unchanged_and_reader_reports_all_original_paths(
    spark, landing, caplog
):
    # The paths are synthetic.
    readable_paths = [
        "7/1T2024/demonstrações.csv",
        "site.org/1T2024/a.csv",
        "d/" * 12 + "50% + [#1]?*.csv",
        "n" * 251 + ".csv",
    ]
    readable_paths += ["s/back\\slash.csv", "host:80/a.csv"]
    unreadable_paths = ["s/_1T2024.csv", "s/.old/a.csv", "s/a:b.csv"]
    unsafe_paths = ["s/../a.csv", "s/" + "é" * 200 + ".csv"]
    paths = readable_paths + unreadable_paths + unsafe_paths
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [
            (file_id, path, MAY, csv_bytes("1", header="id"))
            for file_id, path in enumerate(paths)
        ],
    )
    landed_df = land_files(files_df, str(landing))

    assert all(
        (landing / path).is_file()
        for path in readable_paths
        + unreadable_paths
        + collect_column(landed_df, "stored_path")
    )
    assert collect_column(
        landed_df.filter("stored_path <> file_path"), "file_path"
    ) == sorted(unreadable_paths + unsafe_paths)
    assert "5 files are read through stand-ins" in caplog.text
    assert collect_column(
        read_folder(spark, str(landing), ["id"]), "source_file"
    ) == sorted(paths)


def test_wide_schema_does_not_widen_rows_from_other_files(spark, ingest):
    wide_header = ";".join(f"c{n}" for n in range(MAX_COLUMNS_PER_WRITE + 1))
    narrow_file = (2, "good.csv", MAY, csv_bytes("1", header="id"))
    bronze = ingest(
        (1, "wide.csv", MAY, csv_bytes(wide_header, header=wide_header)), narrow_file
    )
    assert rows_of(bronze.table.read(), "id", "c7") == [("1", None), (None, "c7")]
    for file in bronze.table.read().inputFiles():
        assert not {"id", "c7"} <= set(spark.read.parquet(unquote(file)).columns)


def test_landing_writer_rejects_path_traversal(spark, landing):
    with pytest.raises(ValueError):
        LandingWriter(spark, str(landing)).write("a/../../b.csv", [])


def test_large_file_is_split_across_tasks_and_keeps_its_header(
    spark, ingest, landing, configure
):
    lines = [f"{line_no};é{'x' * (line_no % 50)}" for line_no in range(1, 1001)]
    (landing / "large.csv").write_bytes(
        b"\n" * 5000 + csv_bytes(*lines, header="id;name").replace(b"\n", b"\r\n\n")
    )
    configure("spark.sql.files.maxPartitionBytes", 4096)
    expected = [(line_no, *line.split(";")) for line_no, line in enumerate(lines, 1)]

    bronze_df = ingest().table.read()
    assert len(bronze_df.inputFiles()) > 4
    assert rows_of(bronze_df, "_line_no", "id", "name") == expected
    assert (
        rows_of(
            read_folder(spark, str(landing), ["id", "name"]), "line_no", "id", "name"
        )
        == expected
    )


def test_backlog_is_ingested_in_multiple_batches_with_one_update_id(warehouse, landing):
    for name in "abc":
        (landing / f"{name}.csv").write_bytes(csv_bytes("1", header=name))
    bronze = LandingBronze(warehouse, str(landing), files_per_batch=2)
    bronze.ingest()
    assert collect_column(bronze.table.scan(), "batch_id") == [0, 0, 1]
    assert len(set(collect_column(bronze.table.read(), "_update_id"))) == 1


def test_redelivery_writes_only_missing_files(spark, landing):
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [
            (1, "a.csv", MAY, b"first"),
            (2, "b.csv", MAY, b""),
            (3, "a.csv", JUNE, b"later"),
        ],
    )
    land_files(files_df.filter("file_id = 2"), str(landing))
    original_inode = (landing / "b.csv").stat().st_ino
    # Simulate a crash after writing the receipt but before writing the file.
    get_receipts_table(spark, str(landing)).append(
        files_df.filter("file_id = 1").selectExpr("*", "file_path AS stored_path")
    )

    assert rows_of(land_files(files_df, str(landing)), "file_id", "size_bytes") == [
        (1, 5),
        (2, 0),
    ]
    assert (landing / "a.csv").read_bytes() == b"first"
    assert (landing / "b.csv").stat().st_ino == original_inode
    assert collect_column(
        get_receipts_table(spark, str(landing)).read(), "file_id"
    ) == [1, 2]


def test_only_new_files_are_sent_to_python_workers(spark, landing, monkeypatch):
    sent_file_ids = []
    original_flat_map = landing_module.flat_map

    def flat_map_spy(df, *args):
        sent_file_ids.append(collect_column(df, "file_id"))
        return original_flat_map(df, *args)

    monkeypatch.setattr(landing_module, "flat_map", flat_map_spy)
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [(file_id, f"{file_id}.csv", MAY, b"bytes") for file_id in (1, 2, 3)],
    )
    for batch_df in (files_df.filter("file_id = 2"), files_df, files_df):
        land_files(batch_df, str(landing))
    assert sent_file_ids == [[2], [1, 3]]


def test_second_source_cannot_overwrite_bronze_table(
    spark, warehouse, ingest, tmp_path
):
    bronze = ingest((1, "a.csv", MAY, csv_bytes("1", header="id")))
    make_df(spark, ARCHIVES_SCHEMA, [(1, 1, 2024, 1, MAY, zip_bytes())]).write.parquet(
        f"{tmp_path}/archives"
    )
    with pytest.raises(ProtectedTableError):
        ArchiveBronze(warehouse, stream_parquet(spark, f"{tmp_path}/archives")).ingest()
    assert collect_column(bronze.table.read(), "id") == ["1"]
