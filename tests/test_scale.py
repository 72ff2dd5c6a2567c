"""Scalability tests for scan pruning, shuffle counts, broadcast size limits and data skew."""

import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from ledgerlake.ledger import filter_candidate_rows
from ledgerlake.operators.dedup import first_per_key, first_per_new_key
from ledgerlake.operators.ordering import with_exclusive_running_total
from ledgerlake.operators.staging import (
    BROADCAST_LIMIT_SETTING,
    prepare_lookup,
    prefilter_by_hash,
)
from ledgerlake.plans import (
    analytics,
    analytics_sql,
    files,
    loads,
    loads_sql,
    monitoring,
    quality,
    quality_sql,
)
from tests.builders import make_df
from tests.comparison import assert_matches_sql, get_query_plan, rows_of, collect_column


def get_plan_nodes(df):
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_indicators_prune_columns_and_push_down_account_filter(spark, small_tables):
    plan = get_query_plan(loads.entity_indicators(spark, small_tables))
    assert (
        "StringStartsWith(cd_conta_contabil,3)"
        in re.search("PushedFilters.*", plan).group()
    )
    assert "descricao" not in plan and "source_file" not in plan


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (quality.typed_projection, 0),
        (analytics.class_totals, 1),
        (loads.entity_indicators, 2),
    ],
)
def test_shuffle_counts(spark, small_tables, job, shuffles):
    assert get_plan_nodes(job(spark, small_tables)).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "job", [files.layout_normalize, files.landing_file_audit, analytics.account_rollup]
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, small_tables, job):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        " ".join(get_plan_nodes(job(spark, small_tables))),
    )


def test_event_details_json_is_parsed_once(spark, small_tables):
    assert (
        get_query_plan(monitoring.rule_failure_trend(spark, small_tables)).count(
            "parseJson"
        )
        == 1
    )


def test_dedup_uses_partial_aggregation_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", col("id") % 2)
    assert "partial_min" in get_query_plan(first_per_key(df, ["key"], ["id"]))


def test_dedup_excludes_existing_keys_with_null_safe_equality(spark):
    df = make_df(
        spark, "key string, n int", [("a", 2), ("a", 1), ("b", 3), (None, 4), ("", 5)]
    )
    existing_keys = make_df(spark, "key string", [("b",), (None,), ("c",)])
    assert rows_of(first_per_new_key(df, existing_keys, ["key"], ["n"])) == [
        ("", 5),
        ("a", 1),
    ]


@pytest.mark.parametrize("periods", [20, 600])
def test_candidate_scan_is_pruned_to_incoming_periods(spark, tmp_path, periods):
    def make_statements(count):
        return spark.range(count).selectExpr(
            "'1' AS entity_id", "date_from_unix_date(nullif(id, 0)) AS period_date"
        )

    make_statements(1000).write.mode("append").parquet(str(tmp_path))
    candidates = filter_candidate_rows(
        spark.read.parquet(str(tmp_path)), make_statements(periods)
    )
    assert "GreaterThanOrEqual(period_date" in get_query_plan(candidates)
    assert (
        set(rows_of(candidates)) >= set(rows_of(make_statements(periods)))
        and candidates.count() < periods + 5
    )


def test_hash_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_ids = set(
        collect_column(
            prefilter_by_hash(spark.range(10_000), spark.range(100), col("id")), "id"
        )
    )
    assert candidate_ids >= set(range(100)) and len(candidate_ids) < 110


@pytest.mark.parametrize(
    "limit, join", [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, configure, limit, join):
    configure(BROADCAST_LIMIT_SETTING, limit)
    assert join in get_plan_nodes(
        spark.range(1000).join(prepare_lookup(spark.range(100)), "id")
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        pytest.param(
            loads.triggered_update, loads_sql.TRIGGERED_UPDATE, id="triggered_update"
        ),
        pytest.param(quality.expect_fail, quality_sql.EXPECT_FAIL, id="expect_fail"),
        pytest.param(
            analytics.market_summary, analytics_sql.MARKET_SUMMARY, id="market_summary"
        ),
    ],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, small_tables, configure, job, sql
):
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_matches_sql(job(spark, small_tables), sql, small_tables)


def test_running_totals_carry_across_partitions_of_skewed_group(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    group_sizes = {None: 300, "hot": 1000, "small": 3}
    df = make_df(
        spark,
        "key string, n int",
        [(key, n) for key, size in group_sizes.items() for n in range(size)],
    )
    totals = with_exclusive_running_total(
        df, "before", col("n"), ["n"], partition_by=["key"]
    )
    assert set(rows_of(totals)) == {
        (key, n, total - n)
        for key, size in group_sizes.items()
        for n, total in enumerate(accumulate(range(size)))
    }
