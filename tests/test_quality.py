from datetime import date, timedelta

import duckdb
import pytest

from ledgerlake.ledger import period_rule
from ledgerlake.operators import raw_audit
from ledgerlake.operators.event_log import quality_history
from ledgerlake.operators.quality import (
    FAIL,
    QualityError,
    Rule,
    enforce_rules,
    compute_rule_metrics,
)
from ledgerlake.operators.repair import find_id_variants, repair_dropped_rows
from ledgerlake.operators.user_rules import RULES_PER_PASS, evaluate_rules
from ledgerlake.plans.quality import custom_rule_metrics
from ledgerlake.plans.shared_sql import TYPED_ROWS
from tests import brute_force
from tests.builders import (
    EVENTS_SCHEMA,
    JULY,
    JUNE,
    MAY,
    RAW_SCHEMA,
    make_df,
    make_quality_event,
    make_raw_row,
)
from tests.comparison import rows_of, fetch_single_row, collect_column

RULES_SCHEMA = "rule_name string, rule_action string, rule_sql string"


@pytest.fixture
def numbers(spark):
    return make_df(spark, "n int", [(0,), (1,), (2,), (None,)])


def test_rule_rejects_unknown_action():
    with pytest.raises(ValueError, match="positive"):
        Rule("positive", "n > 0", "warn")


def test_rule_metrics_cover_all_rows_and_count_null_as_failure(numbers):
    metrics = compute_rule_metrics(
        numbers, [Rule("positive", "n > 0"), Rule("small", "n < 5", FAIL)]
    )
    assert rows_of(metrics) == [("positive", "drop", 2, 2), ("small", "fail", 3, 1)]


def test_drop_rules_remove_rows(numbers):
    assert collect_column(enforce_rules(numbers, [Rule("positive", "n > 0")]), "n") == [
        1,
        2,
    ]


def test_fail_rule_counts_rows_that_would_be_dropped(numbers):
    with pytest.raises(QualityError, match="1 of 4 rows break small"):
        enforce_rules(
            numbers, [Rule("present", "n IS NOT NULL"), Rule("small", "n < 5", FAIL)]
        )


def test_period_rule_upper_bound_defaults_to_today(spark):
    days = [(date.today() + timedelta(offset),) for offset in (-2, 2)]
    assert (
        rows_of(make_df(spark, "period_date date", days).filter(period_rule().holds))
        == days[:1]
    )


def test_period_validation_writes_no_rows_from_failed_update(spark, warehouse):
    raw_df = make_df(
        spark,
        RAW_SCHEMA,
        [
            make_raw_row(1),
            make_raw_row(2, at=JUNE),
            make_raw_row(3, day="soon", at=JUNE, file="b.csv"),
        ],
    )
    validated_table = warehouse.table(raw_audit.VALIDATED_RAW)
    report = raw_audit.validate_update_periods(raw_df, validated_table)
    assert collect_column(validated_table.read(), "row_id") == [1]
    assert rows_of(report, "outcome", "failed_rules", "bad_value", "bad_file") == [
        ("failed", "competencia_plausivel", "soon", "b.csv"),
        ("passed", "", None, None),
    ]


def test_deduplicated_rows_are_split_into_valid_and_quarantined(spark, warehouse):
    raw_df = make_df(
        spark,
        RAW_SCHEMA,
        [
            make_raw_row(1),
            make_raw_row(2, amount="n/d"),
            make_raw_row(3, entity="x", amount="n/d"),
        ],
    )
    tables = raw_audit.split_by_drop_rules(raw_df, warehouse)
    assert rows_of(tables.kept.read(), "entity_id", "closing_balance") == [("1", 1)]
    assert rows_of(
        tables.others.read(), "row_id", "vl_saldo_final", "broken_rules"
    ) == [(3, "n/d", "registro_ans_valido,valor_numerico")]


def test_repaired_row_never_replaces_valid_row(spark):
    rows = [
        make_raw_row(1, " 12", "31", "1"),
        make_raw_row(2, "12", "31", "2"),
        make_raw_row(3, "1-2", "32", "(3,00)"),
        make_raw_row(4, "12", "32", "R$ 4"),
        make_raw_row(5, "12", "33", "n/d"),
    ]
    assert rows_of(
        repair_dropped_rows(make_df(spark, RAW_SCHEMA, rows)),
        "row_id",
        "entity_id",
        "closing_balance",
    ) == [(3, "12", -3)]


def test_canonical_id_is_most_frequent_valid_variant(spark):
    ids = ["012", "012", "12", " 12", " 12", " 12", "13", "12x", None]
    variants = find_id_variants(
        make_df(spark, RAW_SCHEMA, [make_raw_row(*row) for row in enumerate(ids)])
    )
    assert rows_of(variants) == [(" 12", "012", 3, 2), ("12", "012", 1, 2)]


def test_quality_history_is_sorted_newest_first(spark):
    events = [
        make_quality_event(event_id, event_time, 1, 0)
        for event_id, event_time in enumerate([JUNE, MAY, JULY, JULY])
    ]
    history = quality_history(
        make_df(
            spark,
            EVENTS_SCHEMA,
            [*events, make_quality_event(9, JULY, 1, 0, table="another")],
        )
    )
    assert [(row.event_time, row.recency_rank) for row in history.collect()] == [
        (JULY, 1),
        (JULY, 1),
        (JUNE, 3),
        (MAY, 4),
    ]


def test_invalid_rules_report_errors_without_affecting_valid_rules(
    spark, numbers, caplog
):
    # These conditions are deliberately invalid.
    invalid_conditions = [
        *(
            None,
            "",
            "n >",
            "m > 0",
            "n + 1",
            "*",
            "max(n) > 0",
            "lag(n) OVER (ORDER BY n) > 0",
        ),
        *(
            "rand() < 0.5",
            "n IN (SELECT 1)",
            "explode(array(true, false))",
            "true; SELECT 1",
        ),
        *("string(n) RLIKE '('", "raise_error('no') IS NULL", "nonsense(n)"),
        *(
            "reflect('java.lang.System', 'lineSeparator') = ''",
            r"string(n) LIKE '1\\'",
            "n > :bound",
        ),
    ]
    rules = [
        ("good", "fail", "n > 0 -- a remark"),
        *((f"bad{i}", "drop", sql) for i, sql in enumerate(invalid_conditions)),
    ]
    report = evaluate_rules(numbers.repartition(2), make_df(spark, RULES_SCHEMA, rules))
    assert rows_of(report.filter("usable")) == [("good", "fail", True, 2, 2, None)]
    assert report.filter(
        "NOT usable AND problem <> '' AND passed IS NULL"
    ).count() == len(invalid_conditions)
    assert "rule bad0 is unusable: the rule has no condition" in caplog.text


def test_row_level_evaluation_error_counts_as_rule_failure(spark, numbers):
    rules = [
        ("cast", "drop", "CAST(if(n = 1, 'x', string(n)) AS INT) >= 0"),
        ("division", "drop", "1 / n > 0"),
    ]
    report = evaluate_rules(numbers.repartition(2), make_df(spark, RULES_SCHEMA, rules))
    assert rows_of(report, "usable", "passed", "failed") == [(True, 2, 2)] * 2
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_evaluates_rules_across_multiple_passes(spark, numbers):
    rules = [
        (f"above {bound}", "drop", f"n > {bound}")
        for bound in range(-RULES_PER_PASS, 2)
    ]
    report = evaluate_rules(numbers, make_df(spark, RULES_SCHEMA, rules))
    assert collect_column(report, "passed") == [1, 2, *[3] * RULES_PER_PASS]


def test_custom_rule_metrics_match_duckdb(spark, small_tables):
    expected = []
    for name, action, sql in map(
        dict.values, brute_force.load(small_tables, "quality_rules")
    ):
        count_exprs = f"count(*) FILTER ({sql}), count(*) FILTER (({sql}) IS NOT TRUE)"
        try:
            result = True, *fetch_single_row(
                f"SELECT {count_exprs} FROM {TYPED_ROWS}", small_tables
            )
        except duckdb.Error:
            result = False, None, None
        expected.append((name, action, *result))
    assert rows_of(custom_rule_metrics(spark, small_tables)) == sorted(expected)
