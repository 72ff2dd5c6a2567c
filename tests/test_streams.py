"""Tests for streaming jobs across restarts. Each call starts a new run that relies only on persisted state."""

from datetime import date, datetime

import pytest

from ledgerlake.plans.loads import (
    stream_dedup,
    stream_ignored_corrections,
    stream_indicators,
)
from ledgerlake.plans.monitoring import stream_quality_alerts
from tests.builders import (
    BALANCES_SCHEMA,
    EVENTS_SCHEMA,
    JULY,
    JUNE,
    MAY,
    Q1,
    Q2,
    RAW_SCHEMA,
    make_balance_row,
    make_df,
    make_quality_event,
    make_raw_row,
)
from tests.comparison import rows_of, collect_column

TABLE_SCHEMAS = {
    "ledger_raw": RAW_SCHEMA,
    "ledger_balances": BALANCES_SCHEMA,
    "run_events": EVENTS_SCHEMA,
}


@pytest.fixture
def feeder(spark, warehouse, tmp_path):
    """Given a job and its input table, build a function that appends rows to the table and reruns the job."""

    def make_runner(job, table_name):
        def append_and_run(*rows):
            make_df(spark, TABLE_SCHEMAS[table_name], rows).write.mode(
                "append"
            ).parquet(f"{tmp_path}/{table_name}.parquet")
            return job(spark, str(tmp_path), warehouse=warehouse)

        return append_and_run

    return make_runner


def test_dedup_drops_arbitrarily_late_duplicates(feeder):
    append_and_run = feeder(stream_dedup, "ledger_raw")
    years_later = datetime(2034, 1, 1)
    append_and_run(make_raw_row(1), make_raw_row(2, entity=None, day=None))
    deduplicated_df = append_and_run(
        make_raw_row(3, at=years_later),
        make_raw_row(4, entity=None, day="unreadable", at=years_later),
        make_raw_row(5, day="2011-03-31", at=years_later),
    )
    assert collect_column(deduplicated_df, "row_id") == [1, 2, 5]


def test_corrections_are_always_compared_with_first_valid_amount(feeder):
    append_and_run = feeder(stream_ignored_corrections, "ledger_raw")
    append_and_run(
        make_raw_row(1, amount="n/d"),
        make_raw_row(2, amount="10"),
        make_raw_row(3, amount="11"),
    )
    append_and_run(
        make_raw_row(4, amount="10,00", at=JUNE), make_raw_row(5, amount="7", at=JUNE)
    )
    corrections = append_and_run(make_raw_row(6, amount="7", at=JULY))
    assert rows_of(corrections, "row_id", "first_row_id", "difference") == [
        (3, 2, 1),
        (5, 2, -3),
        (6, 2, -3),
    ]


def test_streaming_indicators_include_late_rows_without_double_counting(feeder):
    append_and_run = feeder(stream_indicators, "ledger_balances")
    old_period = date(2011, 3, 31)
    append_and_run(
        make_balance_row("31", "100"),
        make_balance_row("31", "1", entity="2"),
        make_balance_row("31", "2", day=Q2),
    )
    append_and_run(
        make_balance_row("41", "25", at=JULY),
        make_balance_row("41", "3", day=old_period, at=JULY),
        make_balance_row("11", "9", day=Q2, at=JULY),
    )
    assert rows_of(append_and_run()) == [
        ("1", old_period, 0, 3, -3, None, 1, JULY),
        ("1", Q1, 100, 25, 75, 75, 2, JULY),
        ("1", Q2, 2, 0, 2, 100, 1, MAY),
        ("2", Q1, 1, 0, 1, 100, 1, MAY),
    ]


def test_late_events_raise_and_retract_alerts(feeder):
    append_and_run = feeder(stream_quality_alerts, "run_events")
    high_failure_event = make_quality_event(1, MAY, passed=90, failed=10)
    assert (
        collect_column(
            append_and_run(
                high_failure_event,
                high_failure_event,
                make_quality_event(2, JULY, 95, 5),
            ),
            "severity",
        )
        == ["warning"] * 4
    )
    assert append_and_run(
        high_failure_event, make_quality_event(3, MAY, passed=100, failed=0)
    ).isEmpty()
    alerts = append_and_run(
        make_quality_event(4, MAY, passed=799, failed=1, action="fail")
    )
    assert (
        rows_of(alerts, "passed", "failed", "severity") == [(989, 11, "critical")] * 4
    )
