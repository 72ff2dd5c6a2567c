"""Tests for approximate and model-based jobs, validated against exact results and held-out data."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from ledgerlake.ledger import ALL_YEARS_LAYOUT, FIELDS
from ledgerlake.models.account_classes import suggest_classes
from ledgerlake.models.loss_risk import predict_losses
from ledgerlake.models.peer_groups import find_peer_groups
from ledgerlake.operators.indicators import indicators
from ledgerlake.operators.layout_inference import infer_layouts
from ledgerlake.operators.profiling import (
    QUANTILES,
    balance_quantiles,
    estimate_key_counts,
)
from ledgerlake.plans import analytics, files, quality
from ledgerlake.plans.inputs import read
from ledgerlake.plans.shared_sql import STATEMENTS
from tests.builders import (
    BALANCES_SCHEMA,
    FILES_SCHEMA,
    JUNE,
    MAY,
    Q1,
    RAW_SCHEMA,
    make_balance_row,
    csv_bytes,
    make_df,
    make_raw_row,
)
from tests.comparison import (
    assert_same_rows,
    connect_duckdb,
    rows_of,
    fetch_single_row,
    collect_column,
)


def test_key_estimates_are_within_five_percent(spark, medium_tables):
    exact_counts_sql = """
        SELECT ingested_at, count(*), count(DISTINCT reg_ans), count(DISTINCT key),
            sum(count(DISTINCT key) FILTER (ingested_at = first_seen)) OVER (ORDER BY ingested_at)
        FROM (
            SELECT *, (reg_ans, cd_conta_contabil, data) AS key, min(ingested_at) OVER (PARTITION BY key) AS first_seen
            FROM ledger_raw)
        GROUP BY ingested_at ORDER BY ingested_at
    """
    estimates = rows_of(quality.approx_key_counts(spark, medium_tables))
    for actual, expected in zip(
        estimates,
        connect_duckdb(medium_tables).sql(exact_counts_sql).fetchall(),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_key_counts_distinguish_null_and_empty_key_columns(spark):
    keys = [(None, "1"), ("1", None), ("", "1"), (None, "1")]
    rows = [
        *(make_raw_row(row_id, *key) for row_id, key in enumerate(keys)),
        make_raw_row(9, None, "1", at=JUNE),
    ]
    assert rows_of(estimate_key_counts(make_df(spark, RAW_SCHEMA, rows))) == [
        (MAY, 4, 2, 3, 3),
        (JUNE, 1, 0, 1, 3),
    ]


def test_quantiles_are_observed_balances_within_rank_tolerance(spark, medium_tables):
    balances_sql = "SELECT (period_date, left(account_code, 1)), list_sort(list(closing_balance)) FROM ledger_balances"
    balances_by_group = dict(
        connect_duckdb(medium_tables).sql(f"{balances_sql} GROUP BY 1").fetchall()
    )
    for row in analytics.approx_balance_quantiles(spark, medium_tables).collect():
        balances = balances_by_group.pop((row.period_date, row.account_class))
        count = len(balances)
        assert (row.row_count, row.min_balance, row.max_balance) == (
            count,
            balances[0],
            balances[-1],
        )
        for name, quantile in QUANTILES.items():
            ranks = [
                rank for rank, amount in enumerate(balances, 1) if amount == row[name]
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )
    assert not balances_by_group


def test_quantiles_preserve_decimal_precision_of_large_balances(spark):
    quantiles_df = balance_quantiles(
        make_df(
            spark, BALANCES_SCHEMA, [make_balance_row(amount="9999999999999999.99")]
        )
    )
    assert collect_column(quantiles_df, "p50") == [Decimal("9999999999999999.99")]


def test_classifier_accuracy_is_comparable_to_name_lookup_baseline(
    spark, medium_tables
):
    baseline_sql = """
        WITH coded AS (
            SELECT lower(trim(descricao)) AS name, cd_conta_contabil[1] AS class, year(ingested_at) < 2024 AS taught
            FROM ledger_raw WHERE name <> '' AND class BETWEEN '0' AND '9')
        SELECT avg((class = coalesce(usual, (SELECT mode(class) FROM coded WHERE taught)))::INT)
        FROM coded LEFT JOIN (SELECT name, mode(class) AS usual FROM coded WHERE taught GROUP BY name) USING (name)
        WHERE NOT taught
    """
    predictions_df = analytics.account_class_from_name(spark, medium_tables)
    accuracy = predictions_df.agg(
        expr("avg(int(actual_class = predicted_class))")
    ).first()[0]
    assert accuracy >= fetch_single_row(baseline_sql, medium_tables)[0] - 0.01


def test_unseen_description_is_classified_by_its_tokens(spark):
    train_rows = [
        make_raw_row(1, account="31", name="Receita de planos"),
        make_raw_row(2, account="41", name="Despesa com exames"),
    ]
    unlabeled_rows = [
        make_raw_row(3, account=None, name=" DESPESA com viagens"),
        make_raw_row(4, account="x", name="  "),
    ]
    assert rows_of(
        suggest_classes(make_df(spark, RAW_SCHEMA, train_rows + unlabeled_rows), JUNE)
    ) == [(3, None, "4")]
    assert rows_of(
        suggest_classes(make_df(spark, RAW_SCHEMA, unlabeled_rows), JUNE)
    ) == [(3, None, None)]


def test_loss_risk_beats_base_rate_without_data_leakage(spark, medium_tables):
    base_rate_sql = f"""
        SELECT avg(next_is_loss::INT) FROM (
            SELECT lead(net_result < 0) OVER w AS next_is_loss FROM {STATEMENTS}
            WINDOW w AS (PARTITION BY entity_id ORDER BY period_date) QUALIFY year(lead(period_date) OVER w) < 2019)
    """
    [base_rate] = fetch_single_row(base_rate_sql, medium_tables)
    predictions = rows_of(analytics.loss_risk(spark, medium_tables))
    labels, probabilities = np.array(
        [row[2:] for row in predictions if row[2] is not None]
    ).T
    assert np.mean((probabilities - labels) ** 2) <= 0.9 * np.mean(
        (base_rate - labels) ** 2
    )

    cutoff_date = date(2019, 3, 31)
    history_df = indicators(read(spark, medium_tables, "ledger_balances")).filter(
        col("period_date") <= cutoff_date
    )
    assert rows_of(
        predict_losses(history_df, date(2019, 1, 1)).drop("next_is_loss")
    ) == [
        (entity, day, probability)
        for entity, day, _, probability in predictions
        if day <= cutoff_date
    ]


def test_loss_risk_defaults_to_fifty_percent_without_history(spark):
    statements_df = indicators(
        make_df(spark, BALANCES_SCHEMA, [make_balance_row(amount="0")])
    )
    assert rows_of(predict_losses(statements_df, Q1)) == [("1", Q1, None, 0.5)]


def test_peer_groups_are_compact_and_deterministic(spark, medium_tables):
    rows = rows_of(analytics.entity_peer_groups(spark, medium_tables))
    assert rows_of(analytics.entity_peer_groups(spark, medium_tables)) == rows
    shares_sql = ", ".join(
        f"coalesce(sum(size) FILTER (prefix = '{n}'), 0) / sum(size)"
        for n in range(41, 46)
    )
    expense_mix_sql = f"""
        SELECT entity_id, {shares_sql}
        FROM (SELECT entity_id, left(account_code, 2) AS prefix, abs(closing_balance) AS size FROM ledger_balances)
        WHERE prefix BETWEEN '41' AND '45' GROUP BY entity_id HAVING sum(size) > 0
    """
    assert_same_rows(
        (row[:-1] for row in rows),
        connect_duckdb(medium_tables).sql(expense_mix_sql).fetchall(),
    )

    points = np.array([row[1:-1] for row in rows])
    groups = np.array([row[-1] for row in rows])
    assert set(groups) == {0, 1, 2, 3}
    centroids = np.array([points[groups == group].mean(axis=0) for group in range(4)])
    centroid_distances = np.linalg.norm(points - centroids[groups], axis=1)
    assert (
        centroid_distances
        <= np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1) + 0.02
    ).all()
    assert (centroid_distances**2).sum() <= 0.75 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_peer_groups_handle_fewer_distinct_points_than_clusters(spark):
    rows = [
        make_balance_row("41", "5", "1"),
        make_balance_row("41", "-7", "2"),
        make_balance_row("42", "1", "3"),
        make_balance_row("41", "0", "4"),
    ]
    groups = dict(
        rows_of(
            find_peer_groups(make_df(spark, BALANCES_SCHEMA, rows)),
            "entity_id",
            "peer_group",
        )
    )
    assert (
        groups.keys() == {"1", "2", "3"} and groups["1"] == groups["2"] != groups["3"]
    )


def test_layout_is_inferred_from_values_alone(spark):
    lines = [
        f"1.{n}00,50;Conta {chr(65 + n)};3{n};20240331;004217;lote" for n in range(9)
    ]
    inferred_df = infer_layouts(
        make_df(
            spark,
            FILES_SCHEMA,
            [(1, "a.csv", MAY, csv_bytes(*lines, header="a;b;c;d;e;f"))],
        )
    )
    assert rows_of(inferred_df, "header_name", "ledger_field", "value_format") == [
        ("a", "closing_balance", "1.234,56"),
        ("b", "account_name", None),
        ("c", "account_code", None),
        ("d", "period_date", "yyyyMMdd"),
        ("e", "entity_id", None),
        ("f", None, None),
    ]


def test_inferred_layouts_match_known_headers(spark, medium_tables):
    field_by_header = {
        name: field for field in FIELDS for name in ALL_YEARS_LAYOUT.columns_of(field)
    }
    inferred = rows_of(
        files.layout_inference(spark, medium_tables), "header_name", "ledger_field"
    )
    assert (
        np.mean([field_by_header.get(name) == field for name, field in inferred])
        >= 0.95
    )
