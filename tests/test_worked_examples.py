"""Report tests on small synthetic inputs with hand-computed results for edge cases: ties, medians, year ends and zeros."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ledgerlake.ledger import BRONZE, SILVER
from ledgerlake.plans import analytics, files, monitoring, quality, revisions
from tests.builders import (
    AUGUST,
    BALANCES_SCHEMA,
    EVENTS_SCHEMA,
    FILES_SCHEMA,
    JULY,
    JUNE,
    MAY,
    Q1,
    Q2,
    RAW_SCHEMA,
    make_balance_row,
    csv_bytes,
    make_df,
    make_quality_event,
    make_raw_row,
)
from tests.comparison import assert_same_rows

TABLE_NAME_BY_SCHEMA = {
    BALANCES_SCHEMA: "ledger_balances",
    RAW_SCHEMA: "ledger_raw",
    EVENTS_SCHEMA: "run_events",
    FILES_SCHEMA: "landing_files",
}
Q1_2023 = date(2023, 3, 31)
Q2_2023 = date(2023, 6, 30)
Q3_2023 = date(2023, 9, 30)
Q4_2023 = date(2023, 12, 31)


@pytest.fixture
def expect(spark, tmp_path):
    def assert_job_output(job, schema, rows, expected):
        make_df(spark, schema, rows).coalesce(2).write.parquet(
            f"{tmp_path}/{TABLE_NAME_BY_SCHEMA[schema]}.parquet"
        )
        assert_same_rows(job(spark, str(tmp_path)).collect(), expected)

    return assert_job_output


def statements(*entries):
    """Build balance rows from (entity, period date, revenue, expense) tuples."""
    return [
        make_balance_row(account_code, amount, entity, day)
        for entity, day, *amounts in entries
        for account_code, amount in zip("34", amounts)
    ]


def make_raw_rows(*row_overrides):
    return [
        make_raw_row(row_id, **overrides)
        for row_id, overrides in enumerate(row_overrides)
    ]


def make_state_event(event_id, event_time, state, update_id=1):
    return (
        event_id,
        event_time,
        1,
        update_id,
        None,
        json.dumps({"update_progress": {"state": state}}),
    )


def test_quarterly_flows_reset_each_year_and_require_previous_quarter(expect):
    rows = statements(
        ("1", Q4_2023, 90, 9),
        ("1", date(2024, 1, 1), 7, 7),
        ("1", Q1, 10, 4),
        ("1", Q2, 8, 9),
    )
    expected = [
        ("1", 2023, 4, None, None, None),
        ("1", 2024, 1, 10, 4, 6),
        ("1", 2024, 2, -2, 5, -7),
    ]
    expect(analytics.quarterly_flows, BALANCES_SCHEMA, rows, expected)


def test_growth_is_relative_to_absolute_prior_revenue(expect):
    rows = statements(
        ("1", Q1_2023, -10, 0), ("1", Q1, 5, 1), ("2", Q1_2023, 0, 3), ("2", Q1, 5, 0)
    )
    rows += statements(("2", date(2021, 3, 31), 1, 0))
    expected = [
        ("1", Q1_2023, -10, -10, None, None, None, None),
        ("1", Q1, 5, 4, Q1_2023, -10, 1.5, 14),
        ("2", date(2021, 3, 31), 1, 1, None, None, None, None),
        ("2", Q1_2023, 0, -3, None, None, None, None),
        ("2", Q1, 5, 5, Q1_2023, 0, None, 8),
    ]
    expect(analytics.indicator_growth, BALANCES_SCHEMA, rows, expected)


def test_loss_streak_spans_year_end_but_ends_at_zero_or_gap(expect):
    losses = {"1": [0, 1, 5, 2, None], "2": [1, 1, 0, 1, 1], "3": [1, 1, None, 1, 1]}
    days = [Q2_2023, Q3_2023, Q4_2023, Q1, Q2]
    entries = [
        (entity, day, 0, loss)
        for entity in losses
        for day, loss in zip(days, losses[entity])
    ]
    rows = statements(*(entry for entry in entries if entry[3] is not None))
    expect(analytics.loss_streaks, BALANCES_SCHEMA, rows, [("1", Q3_2023, Q1, 3, -5)])


def test_reporting_gaps_extend_to_latest_quarter_in_table(expect):
    rows = [
        make_balance_row(entity="1", day=Q3_2023),
        make_balance_row(entity="1", day=Q2),
        make_balance_row("1", entity="01", day=Q1),
    ]
    expected = [
        ("1", date(2023, 10, 1), Q1, 2, True),
        ("01", date(2024, 4, 1), Q2, 1, False),
    ]
    expect(analytics.reporting_gaps, BALANCES_SCHEMA, rows, expected)


def test_forecast_annualizes_revenue_and_skips_missing_quarters(expect):
    # The annualized revenues are 100, 120, 160 and 180, with the third quarter missing.
    rows = statements(
        ("1", Q1_2023, 25, 0),
        ("1", Q2_2023, 60, 0),
        ("1", Q4_2023, 160, 0),
        ("1", Q1, 45, 0),
    )
    rows += statements(*(("2", day, 1, 0) for day in (Q4_2023, Q1, Q2)))
    expect(
        analytics.revenue_forecast, BALANCES_SCHEMA, rows, [("1", 4, Q1, 20.0, 200.0)]
    )


def test_market_median_averages_middle_values_for_even_count(expect):
    rows = statements(
        ("1", Q1, 30, 15), ("2", Q1, 10, 10), ("3", Q1, 0, 5), ("3", Q2, -1, 0)
    )
    expected = [(Q1, 3, 1, 40, 30, 10, 0.25, 0.625), (Q2, 1, 1, -1, 0, -1, None, None)]
    expect(analytics.market_summary, BALANCES_SCHEMA, rows, expected)


def test_top_entities_break_ties_by_string_id_and_compute_share_of_total_market(expect):
    rows = statements(
        *((str(entity_id), Q1, 5, 1) for entity_id in range(1, 12)), ("0", Q1, 0, 0)
    )
    ranked_ids = ["1", "10", "11", "2", "3", "4", "5", "6", "7", "8"]
    expected = [
        (Q1, rank, entity, 5, 4, 1 / 11) for rank, entity in enumerate(ranked_ids, 1)
    ]
    expect(analytics.top_entities, BALANCES_SCHEMA, rows, expected)


def test_outliers_exceed_twenty_times_lower_median(expect):
    rows = [
        make_balance_row(amount=amount, day=Q1 + timedelta(n))
        for n, amount in enumerate([0, 1, 1, 2, 3, 40, -41])
    ]
    expect(
        analytics.balance_outliers,
        BALANCES_SCHEMA,
        rows,
        [("1", Q1 + timedelta(6), "31", -41, 2, 6, 20.5)],
    )


def test_assets_carry_forward_and_revenue_resets_at_year_end(expect):
    closing_rows = [
        dict(account=account, day=str(Q4_2023), amount="5")
        for account in ("11", "12", "31")
    ]
    opening_rows = [
        dict(account=account, opening=amount)
        for account, amount in [("11", "5"), ("12", "4"), ("31", "5")]
    ]
    rows = make_raw_rows(
        *closing_rows, *opening_rows, dict(account="11", day="2024-09-30", opening="9")
    )
    expect(
        quality.opening_balance_breaks,
        RAW_SCHEMA,
        rows,
        [("1", Q1, "12", 4, 4, 5, -1), ("1", Q1, "31", 5, 5, 0, 5)],
    )


def test_canceled_update_neither_extends_nor_ends_outage(expect):
    recovered_at = MAY + timedelta(microseconds=2999)
    states = [
        (MAY, "FAILED"),
        (MAY, "CANCELED"),
        (MAY, "FAILED"),
        (recovered_at, "COMPLETED"),
        (recovered_at, "FAILED"),
    ]
    rows = 2 * [
        make_state_event(event_id, *state) for event_id, state in enumerate(states)
    ]
    expect(
        monitoring.update_outages,
        EVENTS_SCHEMA,
        rows,
        [(1, 0, MAY, 2, recovered_at, 2), (1, 4, recovered_at, 1, None, None)],
    )


def test_run_summary_deduplicates_events_and_breaks_ties_by_event_id(expect):
    flow_details = json.dumps(
        {
            "flow_progress": {
                "metrics": {"num_output_rows": 7},
                "data_quality": {"dropped_records": 2},
            }
        }
    )
    ended_at = MAY + timedelta(seconds=1)
    rows = [
        make_state_event(1, MAY, "RUNNING"),
        make_state_event(2, MAY, "FAILED"),
        make_state_event(9, JUNE, "RUNNING", 2),
    ]
    rows += 2 * [
        (3, MAY, 1, 1, BRONZE.name, flow_details),
        (4, MAY, 1, 1, SILVER.name, flow_details),
        (5, ended_at, 1, 1, None, flow_details[:9]),
    ]
    expected = [
        (1, 1, MAY, ended_at, 1000, "FAILED", 7, 7, 2),
        (1, 2, JUNE, JUNE, 0, "RUNNING", 0, 0, 0),
    ]
    expect(monitoring.update_run_summary, EVENTS_SCHEMA, rows, expected)


def test_prior_week_window_covers_preceding_seven_days(expect):
    counts = {1: (1, 1), 8: (3, 1), 9: (0, 0)}
    rows = [
        make_quality_event(day, datetime(2024, 5, day, 23, 59), *daily_counts)
        for day, daily_counts in counts.items()
    ]
    rates = {1: (0.5, None), 8: (0.25, 0.5), 9: (None, 0.25)}
    expected = [
        (1, "a_rule", date(2024, 5, day), *counts[day], *rates[day]) for day in counts
    ]
    expect(monitoring.rule_failure_trend, EVENTS_SCHEMA, 2 * rows, expected)


def test_reverted_amount_creates_new_version_but_unchanged_amount_does_not(expect):
    submissions = [
        (MAY, "1"),
        (MAY, "9"),
        (JUNE, "1,00"),
        (JULY, "n/d"),
        (JULY, "2"),
        (AUGUST, "1"),
    ]
    versions = [(1, 1, MAY, JULY), (2, 2, JULY, AUGUST), (3, 1, AUGUST, None)]
    expected = [
        ("1", Q1, "31", version, amount, "a.csv", *validity_range)
        for version, amount, *validity_range in versions
    ]
    expect(
        revisions.balance_versions,
        RAW_SCHEMA,
        make_raw_rows(
            *(
                dict(at=ingested_at, amount=amount)
                for ingested_at, amount in submissions
            )
        ),
        expected,
    )


def test_offsetting_restatements_are_still_reported(expect):
    original = [
        dict(account="31", amount="10"),
        dict(account="32", amount="1"),
        dict(account="41", amount="4"),
    ]
    restated = [
        dict(account="31", amount="12", at=JUNE),
        dict(account="41", amount="6", at=JUNE),
    ]
    reverted = [
        dict(entity="2", amount=amount, at=ingested_at)
        for amount, ingested_at in [("1", MAY), ("2", JUNE), ("1", JULY)]
    ]
    expect(
        revisions.restatement_impact,
        RAW_SCHEMA,
        make_raw_rows(*restated, *original, *reverted),
        [("1", Q1, 2, 11, 13, 4, 6, 0)],
    )


def test_vintages_accumulate_totals_and_list_only_their_own_source_files(expect):
    rows = [
        make_balance_row("31", "5", file="b.csv"),
        make_balance_row("32", "1", file="B.csv"),
        make_balance_row("11", "9", at=JUNE),
    ]
    rows += [make_balance_row("41", "6", at=JULY)]
    expected = [
        ("1", Q1, MAY, JULY, 6, 0, 6, "B.csv|b.csv"),
        ("1", Q1, JULY, None, 6, 6, 0, "a.csv"),
    ]
    expect(revisions.indicator_vintages, BALANCES_SCHEMA, rows, expected)


def test_late_arrival_report_allows_ninety_days_and_uses_lower_median_lag(expect):
    lags = [("1", -1), ("2", 5), ("3", 90), ("4", 91), ("1", 300)]
    rows = make_raw_rows(
        *(
            dict(entity=entity, at=datetime(2024, 3, 31, 23) + timedelta(lag))
            for entity, lag in lags
        )
    )
    expect(revisions.late_arrival_report, RAW_SCHEMA, rows, [(Q1, 4, 1, 5, 91)])


def test_dedup_counts_duplicates_by_exact_key_and_amounts_by_numeric_value(expect):
    duplicates = [
        dict(amount="7,5", at=JUNE),
        dict(amount="n/d"),
        dict(amount="7,50"),
        dict(amount="8"),
    ]
    rows = make_raw_rows(
        *duplicates,
        dict(entity="01"),
        dict(entity=None, day="soon"),
        dict(entity=None, day=None, amount=""),
    )
    expected = [
        (1, "1", Q1, "31", None, 4, 2),
        (4, "01", Q1, "31", 1, 1, 1),
        (5, None, None, "31", 1, 2, 1),
    ]
    expect(quality.dedup_by_key, RAW_SCHEMA, rows, expected)


def test_reconciliation_assigns_first_matching_outcome_to_each_row(expect):
    failed_update = [dict(), dict(day="soon")]
    successful_update = [
        dict(amount="2"),
        dict(amount="n/d"),
        dict(entity="x"),
        dict(entity="x"),
    ]
    rows = make_raw_rows(
        *failed_update,
        *(row | dict(at=JUNE, file="b.csv") for row in successful_update),
    )
    expect(
        quality.file_reconciliation,
        RAW_SCHEMA,
        rows,
        [("a.csv", 2, 2, 0, 0, 0, 0), ("b.csv", 4, 0, 2, 1, 1, 2)],
    )


def test_only_earliest_valid_duplicate_of_invalid_first_row_is_shadowed(expect):
    invalid_first_group = [
        dict(amount=None),
        dict(amount="n/d"),
        dict(amount="3", at=JULY),
        dict(amount="0", at=JUNE),
    ]
    rows = make_raw_rows(
        *invalid_first_group,
        dict(account="32"),
        dict(account="32", amount="n/d"),
        dict(account="33", amount=""),
    )
    expect(
        quality.shadowed_valid_rows, RAW_SCHEMA, rows, [("1", Q1, "31", 0, None, 3, 0)]
    )


def test_normalizes_legacy_column_names_and_formats(expect):
    lines = ["007;8;31/03/2024;1.234,565", "", ";8;20240331;1.234", "TOTAL"]
    rows = [
        (
            1,
            "a.csv",
            MAY,
            csv_bytes(*lines, header=" reg_ans;CD_OPERADORA;DT_COMPETENCIA;VL_SALDO"),
        )
    ]
    expected = [
        (1, 1, "007", Q1, None, None, Decimal("1234.57")),
        (1, 2, "8", Q1, None, None, Decimal("1.23")),
        (1, 3, "TOTAL", None, None, None, None),
    ]
    expect(files.layout_normalize, FILES_SCHEMA, rows, expected)


def test_file_audit_detects_encoding_and_ignores_quoted_delimiters(expect):
    contents = [b"", 'DATA;reg_ans\n"é;";\n\n1\n;;\n'.encode(), csv_bytes(";;;é;")]
    expected = [
        (
            0,
            0,
            "ascii",
            0,
            0,
            0,
            "cd_conta_contabil,data,descricao,reg_ans,vl_saldo_final",
        ),
        (1, 26, "utf8", 3, 1, 1, "cd_conta_contabil,descricao,vl_saldo_final"),
        (2, 62, "latin1", 1, 0, 0, ""),
    ]
    rows = [
        (file_id, "a.csv", MAY, content) for file_id, content in enumerate(contents)
    ]
    expect(files.landing_file_audit, FILES_SCHEMA, rows, expected)


def test_only_non_empty_first_deliveries_are_classified_as_copies(expect):
    deliveries = [
        ("a", JUNE, b"x"),
        ("a", MAY, b"x"),
        ("a", MAY, b"y"),
        ("A", MAY, b"x"),
        ("b", JUNE, b"y"),
    ]
    rows = [
        (file_id, *row)
        for file_id, row in enumerate([*deliveries, ("c", MAY, b""), ("d", MAY, b"")])
    ]
    expected = [
        (0, "a", "same_rewrite", 1),
        (2, "a", "changed_rewrite", 1),
        (3, "A", "copy", 1),
    ]
    expect(files.redelivered_files, FILES_SCHEMA, rows, expected)
