import zipfile
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from ledgerlake import lakehouse as lakehouse_module
from ledgerlake.lakehouse import Lakehouse
from ledgerlake.ledger import BRONZE, ledger_rules
from ledgerlake.operators.quality import DROP
from ledgerlake.plans.loads import archives_to_indicators, refused_archives
from ledgerlake.sources import archives as archives_module
from ledgerlake.sources.tables import ProtectedTableError, stream_parquet
from ledgerlake.streaming.bronze import ArchiveBronze, RowBronze
from tests import brute_force
from tests.builders import (
    ARCHIVES_SCHEMA,
    JULY,
    JUNE,
    MAY,
    RAW_SCHEMA,
    csv_bytes,
    make_df,
    make_raw_row,
    zip_bytes,
    make_zip_with_bad_checksum,
)
from tests.comparison import assert_registered_in_catalog, rows_of, collect_column


@pytest.fixture
def bronze(warehouse):
    return RowBronze(warehouse)


@pytest.fixture
def receive(spark, bronze):
    return lambda *rows: bronze.table.append(make_df(spark, RAW_SCHEMA, rows))


def fail_to_refresh(gold, balances):
    raise RuntimeError("power cut")


def test_rebuild_recovers_failed_updates_and_incremental_loads_resume(
    warehouse, bronze, receive
):
    receive(
        make_raw_row(1, amount="1"),
        make_raw_row(2, day="soon"),
        make_raw_row(3, amount="20", at=JUNE),
    )
    strict_lakehouse = Lakehouse(warehouse, bronze)
    strict_lakehouse.update()
    assert collect_column(strict_lakehouse.gold.read(), "revenue") == [20]
    bronze_files = bronze.table.read().inputFiles()

    lenient_rules = ledger_rules(bad_periods=DROP)
    outcomes_df = Lakehouse(warehouse, bronze, lenient_rules).rebuild()
    assert rows_of(outcomes_df, "ingested_at", "rows_published", "rows_dropped") == [
        (MAY, 1, 1),
        (JUNE, 0, 0),
    ]
    assert sorted(bronze.table.read().inputFiles()) == sorted(bronze_files)

    receive(
        make_raw_row(4, amount="300", at=JULY),
        make_raw_row(5, account="32", amount="4000", at=JULY),
    )
    reopened = Lakehouse(warehouse, bronze)
    assert collect_column(reopened.update(), "ingested_at") == [JULY]
    assert collect_column(reopened.gold.read(), "revenue") == [4001]
    assert reopened.settings.rules == tuple(lenient_rules)
    assert reopened.quality_history().count() == 5
    assert rows_of(reopened.log.history()) == [
        (1, MAY, "failed", 2, 0, 0, 1),
        (1, JUNE, "published", 1, 1, 0, 1),
        (2, MAY, "published", 0, 1, 1, 1),
        (2, JUNE, "published", 0, 0, 0, 1),
        (3, JULY, "published", 2, 1, 0, 1),
    ]
    assert_registered_in_catalog(reopened.log.table, "log")
    assert_registered_in_catalog(reopened.gold, "gold")
    assert_registered_in_catalog(reopened.silver.table, "silver")


def test_incremental_gold_rewrites_only_changed_partitions(warehouse, bronze, receive):
    lakehouse = Lakehouse(warehouse, bronze, incremental_gold=True)
    receive(
        make_raw_row(1, amount="10"),
        make_raw_row(2, day="2020-03-31"),
        make_raw_row(3, entity="2", amount="7"),
    )
    lakehouse.update()
    [untouched_file] = [
        path for path in lakehouse.gold.read().inputFiles() if "2020-01-01" in path
    ]

    receive(make_raw_row(4, account="41", amount="4", at=JUNE))
    lakehouse.update()
    assert rows_of(lakehouse.gold.read(), "entity_id", "net_result") == [
        ("1", 1),
        ("1", 6),
        ("2", 7),
    ]
    assert untouched_file in lakehouse.gold.read().inputFiles()


def test_bronze_table_cannot_be_reset(warehouse, bronze):
    with pytest.raises(ProtectedTableError):
        Lakehouse(warehouse, bronze).reset(BRONZE.name)


def test_crash_before_gold_refresh_causes_no_data_loss(
    warehouse, bronze, receive, monkeypatch
):
    def run_with_failing_refresh(operation):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(lakehouse_module, "refresh_gold", fail_to_refresh)
            operation(Lakehouse(warehouse, bronze))

    receive(make_raw_row(1, amount="5"))
    run_with_failing_refresh(Lakehouse.update)
    Lakehouse(warehouse, bronze).update()
    run_with_failing_refresh(Lakehouse.rebuild)

    gold = Lakehouse(warehouse, bronze).gold
    assert collect_column(gold.read(), "revenue") == [5]
    assert_registered_in_catalog(gold, "gold")
    runs = rows_of(
        Lakehouse(warehouse, bronze).runs(),
        "update_id",
        "final_state",
        "bronze_rows",
        "silver_rows",
    )
    assert runs == [(1, "FAILED", 1, 1), (2, "COMPLETED", 0, 0), (3, "FAILED", 0, 1)]


def test_archive_loads_are_atomic_and_idempotent(spark, warehouse, tmp_path):
    def make_csv(account, amount, day="2024-03-31"):
        return csv_bytes(f"{day};1;{account};Receita;{amount}")

    def ingest_archives(*archives):
        rows = [
            (archive_id, 7, 2024, 1, ts, content)
            for archive_id, ts, content in archives
        ]
        make_df(spark, ARCHIVES_SCHEMA, rows).write.mode("append").parquet(
            str(tmp_path)
        )
        lakehouse = Lakehouse(
            warehouse,
            ArchiveBronze(
                warehouse, stream_parquet(spark, str(tmp_path)), piece_bytes=9
            ),
        )
        lakehouse.update()
        return lakehouse

    valid_archive = (
        5,
        JUNE,
        zip_bytes(
            ("x/a.csv", make_csv(31, 9)),
            ("b.csv", make_csv(31, 1)),
            ("y/a.csv", make_csv(31, 8)),
        ),
    )
    ingest_archives(
        (1, MAY, None),
        (2, MAY, zip_bytes()),
        (3, MAY, make_zip_with_bad_checksum(("a.csv", make_csv(31, 7)))),
        (
            4,
            MAY,
            zip_bytes(
                ("a.csv", make_csv(31, 6)), ("b.csv", make_csv(32, 6, day="1999-12-31"))
            ),
        ),
        valid_archive,
    )
    lakehouse = ingest_archives(
        valid_archive, (6, JULY, zip_bytes(("a.csv", make_csv(32, 20))))
    )

    assert collect_column(lakehouse.gold.read(), "revenue") == [21]
    assert collect_column(lakehouse.silver.table.read(), "source_file") == [
        "7/1T2024/5.zip!b.csv",
        "7/1T2024/6.zip!a.csv",
    ]
    assert collect_column(lakehouse.bronze.table.read(), "_update_id") == [
        4,
        4,
        5,
        5,
        6,
    ]
    reasons = rows_of(
        lakehouse.bronze.set_aside(lakehouse.silver.outcomes()), "archive_id", "reason"
    )
    assert [(archive_id, reason.split(":")[0]) for archive_id, reason in reasons] == [
        (1, "archive is missing"),
        (2, "no CSV file in the archive"),
        (3, "unreadable ZIP"),
        (4, "rows break competencia_plausivel"),
    ]


def test_ingest_extracts_each_member_at_most_twice_without_hashing(
    spark, warehouse, tmp_path, monkeypatch
):
    class SpyZipFile(zipfile.ZipFile):
        def open(self, entry):
            with (tmp_path / "opened").open("a") as log_file:
                print(entry.filename, file=log_file)
            return zipfile.ZipFile.open(self, entry)

    content = zip_bytes(("old/a.csv", csv_bytes("1")), ("a.csv", csv_bytes("2")))
    make_df(spark, ARCHIVES_SCHEMA, [(1, 7, 2024, 1, MAY, content)]).write.parquet(
        f"{tmp_path}/archives"
    )
    monkeypatch.setattr(archives_module, "zipfile", SimpleNamespace(ZipFile=SpyZipFile))
    monkeypatch.setattr(archives_module, "hashlib", None)
    ArchiveBronze(warehouse, stream_parquet(spark, f"{tmp_path}/archives")).ingest()
    assert (tmp_path / "opened").read_text().split() == ["old/a.csv", "a.csv", "a.csv"]


def test_archive_load_matches_python_reference(spark, medium_tables, warehouse):
    statements, rejected_ids = brute_force.load_archives(
        brute_force.load(medium_tables, "quarter_archives")
    )
    assert (
        collect_column(
            refused_archives(spark, medium_tables, warehouse=warehouse), "archive_id"
        )
        == rejected_ids
    )
    gold_df = archives_to_indicators(spark, medium_tables, warehouse=warehouse)
    assert (
        rows_of(gold_df, "entity_id", "period_date", "revenue", "expense") == statements
    )
