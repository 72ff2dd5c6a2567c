from datetime import date, timedelta
from decimal import Decimal

import pytest

from ledgerlake.operators.indicators import indicators_from_raw
from ledgerlake.operators.quality import FAILED_UPDATES
from ledgerlake.plans.loads import entity_indicators
from ledgerlake.plans.quality import expect_fail
from tests.builders import JULY, JUNE, MAY, Q1, RAW_SCHEMA, make_df, make_raw_row
from tests.comparison import rows_of


def collect_indicators(spark, *records):
    raw_df = make_df(
        spark,
        RAW_SCHEMA,
        [make_raw_row(row_id, *record) for row_id, record in enumerate(records)],
    )
    return rows_of(indicators_from_raw(raw_df).indicators.drop("period_date"))


def test_indicators_match_worked_example(spark):
    assert collect_indicators(
        spark,
        ("000123", "311", "1000,00"),
        ("000123", "311", "9999,00"),
        ("000123", "411", "750,50"),
        ("000123", "121", "500,00"),
        ("123", "411", "80,00"),
        ("456", "3", "200,00"),
        ("456", "31", "200,00"),
        ("789", "311", "-100,00"),
        ("789", "411", "49,995"),
        ("12A", "311", "1,00"),
        ("999", "121", "1,00"),
    ) == [
        ("000123", 1000, Decimal("750.50"), Decimal("249.50"), Decimal("24.95")),
        ("123", 0, 80, -80, None),
        ("456", 400, 0, 400, 100),
        ("789", -100, 50, -150, 150),
    ]


def test_invalid_first_row_suppresses_later_valid_duplicate(spark):
    assert (
        collect_indicators(spark, ("555", "311", "1.234,56"), ("555", "311", "1234,56"))
        == []
    )


def test_margin_uses_intermediate_rounding(spark):
    [(*_, margin)] = collect_indicators(
        spark, ("888", "311", "1000000000,00"), ("888", "411", "876550001,00")
    )
    assert margin == Decimal("12.35")


def test_update_with_invalid_date_is_excluded_and_reported(spark):
    rows = [
        make_raw_row(1, amount="1", at=MAY),
        make_raw_row(2, entity="not an id", day="2009-12-31", at=MAY),
        make_raw_row(3, amount="2", at=JUNE),
        make_raw_row(4, day="2024-04-01", at=JULY),
    ]
    result = indicators_from_raw(
        make_df(spark, RAW_SCHEMA, rows), as_of=date(2024, 3, 31)
    )
    assert rows_of(result.indicators, "period_date", "revenue") == [(Q1, 2)]
    assert rows_of(result.failed_updates, "ingested_at", "row_count", "violations") == [
        (MAY, 2, 1),
        (JULY, 1, 1),
    ]


@pytest.mark.parametrize("job", [entity_indicators, expect_fail])
def test_every_failed_update_is_stored_with_its_rule(
    spark, warehouse, tmp_path, caplog, job
):
    timestamps = [MAY + timedelta(days=offset) for offset in range(25)]
    rows = [
        make_raw_row(row_id, day="soon", at=ts) for row_id, ts in enumerate(timestamps)
    ] + [make_raw_row(99, at=JULY)]
    make_df(spark, RAW_SCHEMA, rows).write.parquet(f"{tmp_path}/ledger_raw.parquet")
    job(spark, str(tmp_path), warehouse=warehouse)
    assert rows_of(warehouse.table(FAILED_UPDATES).read()) == [
        (ts, 1, 1, "competencia_plausivel") for ts in timestamps
    ]
    assert (
        f"updates left out: 25; see {warehouse.database}.failed_updates" in caplog.text
    )
