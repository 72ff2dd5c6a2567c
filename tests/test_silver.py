from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from ledgerlake.ledger import ledger_rules
from ledgerlake.operators.event_log import explode_rule_entries
from ledgerlake.operators.quality import FAIL, SCREEN, Rule
from ledgerlake.streaming.bronze import RowBronze
from ledgerlake.streaming.silver import SilverLoad
from tests.builders import AUGUST, JULY, JUNE, MAY, RAW_SCHEMA, make_df, make_raw_row
from tests.comparison import assert_registered_in_catalog, rows_of, collect_column


@pytest.fixture
def load(spark, warehouse):
    """Append raw rows, run a new loader to simulate a process restart, and return that run's outcomes."""

    def run(*rows, **options):
        bronze = RowBronze(warehouse)
        if rows:
            bronze.table.append(make_df(spark, RAW_SCHEMA, rows))
        return SilverLoad(warehouse).run(bronze, **options)

    return run


@pytest.fixture
def silver(warehouse):
    return SilverLoad(warehouse)


def test_keeps_first_row_per_key_across_runs_and_accepts_late_periods(load, silver):
    load(
        make_raw_row(1, account="31", amount="1"),
        make_raw_row(2, account="32", amount="n/d"),
        make_raw_row(3, entity=None),
    )
    second_run = load(
        make_raw_row(4, account="31", amount="2", at=JUNE),
        make_raw_row(5, account="32", amount="3", at=JUNE),
        make_raw_row(6, entity=None, at=JUNE),
        make_raw_row(7, account="31", amount="4", at=JUNE, day="2010-01-01"),
    )

    assert rows_of(second_run.drop("update_id")) == [
        (JUNE, "published", 4, 1, 0, None, "a.csv")
    ]
    assert load().isEmpty()
    assert collect_column(silver.table.read(), "closing_balance") == [1, 4]
    assert collect_column(silver.quarantine.read(), "broken_rules") == [
        "registro_ans_valido",
        "valor_numerico",
    ]
    assert_registered_in_catalog(silver.table, "silver")


def test_failed_update_does_not_block_later_updates_with_same_keys(load, silver):
    outcomes = load(
        make_raw_row(1, amount="1"),
        make_raw_row(2, amount="1"),
        make_raw_row(3, entity="x", day="31/03/2024"),
        make_raw_row(4, amount="2", at=JUNE),
    )

    assert rows_of(outcomes, "ingested_at", "outcome", "error") == [
        (MAY, "failed", "rows break competencia_plausivel"),
        (JUNE, "published", None),
    ]
    assert collect_column(silver.table.read(), "closing_balance") == [2]
    rule_metrics = explode_rule_entries(silver.events.read()).filter(
        "rule_action = 'fail'"
    )
    assert rows_of(rule_metrics, "event_time", "passed", "failed") == [
        (MAY, 1, 1),
        (JUNE, 1, 0),
    ]


def test_batch_replay_after_crash_is_idempotent(load, silver):
    def crash(batch_id):
        raise RuntimeError("power cut")

    load(make_raw_row(1))
    with pytest.raises(StreamingQueryException, match="power cut"):
        load(
            make_raw_row(2, at=JUNE),
            make_raw_row(3, account="32", at=JUNE),
            make_raw_row(4, entity="x", at=JUNE),
            after_rows=crash,
        )
    assert silver.table.read().count() == 2

    assert rows_of(load(), "ingested_at", "rows_published", "rows_dropped") == [
        (JUNE, 1, 1)
    ]
    assert collect_column(silver.table.read(), "account_code") == ["31", "32"]
    assert silver.quarantine.read().count() == 1
    assert collect_column(silver.events.read(), "event_time") == [MAY, MAY, JUNE, JUNE]


def test_write_task_retries_do_not_create_duplicates(spark, warehouse, tmp_path):
    def fail_once(account_code):
        if account_code == "3299" and TaskContext.get().attemptNumber() == 0:
            (tmp_path / "failed").touch()
            raise RuntimeError("executor lost")
        return True

    spark.udf.register("fail_once", fail_once, "boolean")
    bronze = RowBronze(warehouse)
    silver = SilverLoad(warehouse, [Rule("flaky", "fail_once(account_code)")])
    bronze.table.append(
        make_df(
            spark,
            RAW_SCHEMA,
            [make_raw_row(row_id, account=f"3{row_id:03}") for row_id in range(300)],
        )
    )

    assert collect_column(silver.run(bronze), "rows_published") == [300]
    assert silver.table.read().count() == 300
    assert (tmp_path / "failed").exists()


def test_change_feed_filters_by_timestamp_and_version(load, silver):
    load(
        make_raw_row(1, account="31"),
        make_raw_row(2, account="31", at=JUNE),
        make_raw_row(3, account="32", at=JULY),
    )
    load(make_raw_row(4, account="33", at=AUGUST))

    def read_changes(*bounds):
        return rows_of(silver.changes(*bounds), "commit_version", "account_code")

    assert read_changes() == [(1, "31"), (2, "32"), (3, "33")]
    assert read_changes(JUNE, AUGUST) == read_changes(2, 3) == [(2, "32")]
    assert read_changes(JUNE, JULY) == []


def test_incremental_update_reads_only_its_quarter_partition(load, silver):
    days = [f"{year}-{month:02}-28" for year in (2020, 2021) for month in (3, 6, 9, 12)]
    load(
        *(
            make_raw_row(row_id, entity=entity, day=day)
            for row_id, day in enumerate(days)
            for entity in "1x"
        )
    )
    parquet_files = list(
        Path(silver.table.location.removeprefix("file:")).parent.rglob("*.parquet")
    )
    assert len(parquet_files) == 16
    for file in parquet_files:
        if "2021-04-01" not in str(file):
            # Deliberately corrupt the other quarters so that reading any of them fails.
            file.write_bytes(b"not Parquet")

    outcomes = load(
        make_raw_row(20, day="2021-06-28", at=JUNE),
        make_raw_row(21, account="32", day="2021-06-28", at=JUNE),
    )
    assert rows_of(outcomes, "rows_read", "rows_published") == [(2, 1)]


def test_fail_rules_run_after_dedup_and_dedup_ignores_failed_updates(spark, warehouse):
    rules = [
        *ledger_rules(bad_periods=SCREEN),
        Rule("not_zero", "100 / closing_balance > 0", FAIL),
    ]
    bronze = RowBronze(warehouse)
    silver = SilverLoad(warehouse, rules)

    def load(*records):
        rows = [
            make_raw_row(row_id, "1", *record) for row_id, record in enumerate(records)
        ]
        bronze.table.append(make_df(spark, RAW_SCHEMA, rows))
        return rows_of(
            silver.run(bronze), "ingested_at", "rows_published", "rows_dropped", "error"
        )

    assert load(("31", "1", MAY), ("31", "0", MAY), ("32", "0", MAY, "soon")) == [
        (MAY, 1, 1, None)
    ]
    assert load(
        *[("32", "0", JUNE), ("33", "2", JUNE)],
        *[("33", "0", JULY), ("34", "3", JULY)],
        *[("31", "0", AUGUST), ("34", "4", AUGUST)],
    ) == [
        (JUNE, 0, 0, "rows break not_zero"),
        (JULY, 0, 0, "rows break not_zero"),
        (AUGUST, 1, 0, None),
    ]
    assert collect_column(silver.table.read(), "closing_balance") == [1, 4]
