from datetime import date

import pytest
from pyspark.errors import PySparkException

from ledgerlake.ledger import GOLD
from ledgerlake.operators import merge
from ledgerlake.operators.indicators import indicators
from tests.builders import (
    AUGUST,
    BALANCES_SCHEMA,
    JULY,
    JUNE,
    MAY,
    Q1,
    Q2,
    RAW_SCHEMA,
    make_balance_row,
    make_df,
    make_raw_row,
)
from tests.comparison import assert_registered_in_catalog, rows_of

UNTOUCHED_PERIOD = date(2020, 3, 31)


@pytest.fixture
def silver(spark, warehouse):
    rows = [make_balance_row(code, "1", at=JUNE) for code in ("31", "32", "33")]
    unrelated_rows = [
        make_balance_row("38", "8", entity="2"),
        make_balance_row("39", "9", day=UNTOUCHED_PERIOD),
    ]
    return merge.init_merge_table(
        make_df(spark, BALANCES_SCHEMA, rows + unrelated_rows), warehouse
    )


@pytest.fixture
def resubmission(spark):
    rows = [
        make_raw_row(1, account="31", amount="2", at=JULY),
        make_raw_row(2, account="31", amount="n/d", at=AUGUST),
        make_raw_row(3, account="32", amount="1", at=JULY),
        make_raw_row(4, account="33", amount="3", at=MAY),
        make_raw_row(5, account="34", amount="4", at=JULY),
        make_raw_row(6, account="34", amount="5", at=JULY),
    ]
    return make_df(spark, RAW_SCHEMA, rows)


def list_untouched_partition_files(table):
    return sorted(
        path for path in table.scan().inputFiles() if "quarter_start=2020-01-01" in path
    )


@pytest.mark.parametrize(
    "apply, expected",
    [
        (merge.insert_new_keys, {"31": 1, "32": 1, "33": 1, "34": 4}),
        (merge.upsert_restatements, {"31": 2, "32": 1, "33": 1, "34": 5}),
        (merge.replace_statements, {"31": 2, "32": 1, "34": 4}),
    ],
)
def test_merge_is_idempotent_and_leaves_other_partitions_untouched(
    silver, resubmission, apply, expected
):
    untouched_files = list_untouched_partition_files(silver)
    apply(silver, resubmission)
    merged_rows = rows_of(silver.read())
    assert dict(rows_of(silver.read(), "account_code", "closing_balance")) == {
        **expected,
        "38": 8,
        "39": 9,
    }

    apply(silver, resubmission)
    assert rows_of(silver.read()) == merged_rows
    assert list_untouched_partition_files(silver) == untouched_files != []
    assert_registered_in_catalog(silver, "silver")


def test_replacing_statements_reports_each_change_once(silver, resubmission):
    assert rows_of(
        merge.replace_statements(silver, resubmission).drop("entity_id", "period_date")
    ) == [
        ("31", "update", 1, 2),
        ("33", "delete", 1, None),
        ("34", "insert", None, 4),
    ]
    assert merge.replace_statements(silver, resubmission).isEmpty()


@pytest.mark.parametrize("rows_per_task", [3, 1_000_000])
def test_latest_submission_is_used_regardless_of_partitioning(
    silver, resubmission, configure, rows_per_task
):
    configure("spark.ledgerlake.rowsPerTask", rows_per_task)
    changes_df = merge.replace_statements(silver, resubmission)
    assert rows_of(changes_df, "account_code", "change_type") == [
        ("31", "update"),
        ("33", "delete"),
        ("34", "insert"),
    ]
    assert dict(rows_of(silver.read(), "account_code", "closing_balance")) == {
        "31": 2,
        "32": 1,
        "34": 4,
        "38": 8,
        "39": 9,
    }


def test_source_without_valid_rows_replaces_nothing(spark, silver):
    rows_before = rows_of(silver.read())
    assert merge.replace_statements(
        silver, make_df(spark, RAW_SCHEMA, [make_raw_row(1, amount="n/d")])
    ).isEmpty()
    assert rows_of(silver.read()) == rows_before


def test_full_refresh_overwrites_all_existing_gold_rows(spark, warehouse, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    gold = warehouse.table(GOLD)
    for entity, day in [("1", Q1), ("2", Q1), ("2", Q2)]:
        merge.refresh_gold(
            gold,
            make_df(spark, BALANCES_SCHEMA, [make_balance_row(entity=entity, day=day)]),
        )
        assert rows_of(gold.read(), "entity_id", "period_date") == [(entity, day)]
        assert_registered_in_catalog(gold, "gold")


def test_failed_refresh_leaves_gold_unchanged(spark, warehouse):
    gold = warehouse.table(GOLD)
    balances_df = make_df(spark, BALANCES_SCHEMA, [make_balance_row()])
    merge.refresh_gold(gold, balances_df)
    with pytest.raises(PySparkException, match="disk full"):
        merge.refresh_gold(gold, balances_df.filter("raise_error('disk full') IS NULL"))
    assert rows_of(gold.read(), "revenue") == [(1,)]


def test_incremental_refresh_matches_full_refresh_and_is_idempotent(spark, warehouse):
    initial_df = make_df(
        spark,
        BALANCES_SCHEMA,
        [
            make_balance_row("31", "10"),
            make_balance_row(entity="2"),
            make_balance_row(day=UNTOUCHED_PERIOD),
        ],
    )
    increment_df = make_df(
        spark,
        BALANCES_SCHEMA,
        [
            make_balance_row("41", "4"),
            make_balance_row(day=Q2),
            make_balance_row("11", entity="2"),
        ],
    )
    balances_df = initial_df.union(increment_df)
    gold = warehouse.table(GOLD)
    merge.refresh_gold(gold, initial_df)
    untouched_files = list_untouched_partition_files(gold)

    changes_df = merge.refresh_gold_incrementally(gold, balances_df, increment_df)
    merge.refresh_gold_incrementally(gold, balances_df, increment_df)

    assert rows_of(
        changes_df, "period_date", "change_type", "previous_net_result", "net_result"
    ) == [
        (Q1, "update", 10, 6),
        (Q2, "insert", None, 1),
    ]
    assert rows_of(gold.read()) == rows_of(indicators(balances_df))
    assert list_untouched_partition_files(gold) == untouched_files
