"""Tests that larger inputs increase task count rather than task size, and that jobs avoid unnecessary shuffles."""

import pytest
from pyspark.sql.functions import lit

from ledgerlake.operators import merge
from ledgerlake.plans import (
    loads,
    loads_sql,
    quality,
    quality_sql,
    revisions,
    revisions_sql,
)
from tests.comparison import assert_matches_sql, rows_of
from tests.workload import measured

ROWS, TASK_ROWS = 30_000, 2_000


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    # Synthetic data for one quarter. One entity has 10% of the rows, and an invalid date fails the second of two updates.
    data_dir = tmp_path_factory.mktemp("ledger")
    raw_df = spark.range(ROWS, numPartitions=1).selectExpr(
        "id AS row_id",
        "string(if(id % 10 = 0, 0, id DIV 10)) AS reg_ans",
        f"if(id = {ROWS - 1}, '1900-03-31', '2024-03-31') AS data",
        "concat(3 + id % 2, id) AS cd_conta_contabil",
        "md5(string(id)) AS descricao",
        "string(-id) AS vl_saldo_inicial",
        "if(id % 97 = 0, 'n/d', string(id)) AS vl_saldo_final",
        "'a.csv' AS source_file",
        f"make_timestamp_ntz(2024, if(id < {ROWS // 2}, 6, 7), 1, 0, 0, 0) AS ingested_at",
    )
    balances_df = raw_df.filter("row_id % 3 = 0").selectExpr(
        "reg_ans AS entity_id",
        "date(data) AS period_date",
        "concat(cd_conta_contabil, if(row_id % 9 = 0, '.1', '')) AS account_code",
        "descricao AS account_name",
        "CAST(row_id + row_id % 4 AS decimal(18,2)) AS closing_balance",
        "source_file",
        "make_timestamp_ntz(2024, 5, 1, 0, 0, 0) AS ingested_at",
    )
    for name, df in {"ledger_raw": raw_df, "ledger_balances": balances_df}.items():
        df.write.option("maxRecordsPerFile", 500).parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(autouse=True)
def session_of_large_tasks(configure):
    """Configure the session so that scans and post-shuffle stages run as a single task unless the job tunes them."""
    configure("spark.sql.files.maxPartitionBytes", "1g")
    configure("spark.sql.files.minPartitionNum", 1)
    configure("spark.sql.files.openCostInBytes", 1)
    configure("spark.sql.shuffle.partitions", 1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    configure("spark.ledgerlake.rowsPerTask", TASK_ROWS)


def measure_job_workload(spark, job, sql, data_dir):
    with measured(spark) as metrics:
        assert_matches_sql(job(spark, data_dir), sql, data_dir)
    return metrics


def assert_merges_in_one_shuffle(metrics):
    # Existing rows are also shuffled once when copied. The remaining margin covers summaries and the large statement.
    assert metrics.shuffled_rows < 2.2 * ROWS
    assert metrics.largest_task < 2 * TASK_ROWS


def test_statement_replace_shuffles_each_row_once(spark, ledger, configure):
    configure("spark.ledgerlake.broadcastLimitBytes", 1000)
    metrics = measure_job_workload(
        spark, revisions.statement_replace, revisions_sql.STATEMENT_REPLACE, ledger
    )
    assert_merges_in_one_shuffle(metrics)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"


def test_rebuild_limits_task_size(spark, ledger):
    metrics = measure_job_workload(
        spark, loads.rebuild_from_raw, loads_sql.REBUILD_FROM_RAW, ledger
    )
    assert metrics.largest_task < 2 * TASK_ROWS


def test_rule_log_for_failed_update_limits_task_size(spark, ledger):
    metrics = measure_job_workload(
        spark, loads.silver_rule_log, loads_sql.SILVER_RULE_LOG, ledger
    )
    assert metrics.largest_task < 2 * TASK_ROWS


def test_silver_backlog_load_limits_task_size(spark, ledger):
    metrics = measure_job_workload(
        spark, loads.silver_update, loads_sql.SILVER_UPDATE, ledger
    )
    assert metrics.largest_task < 2 * TASK_ROWS


def test_stream_dedup_reads_small_input_splits(spark, ledger, configure):
    configure("spark.sql.shuffle.partitions", ROWS // TASK_ROWS)
    metrics = measure_job_workload(
        spark, loads.stream_dedup, loads_sql.STREAM_DEDUP, ledger
    )
    assert metrics.largest_task < 2 * TASK_ROWS


def test_quarantine_write_limits_task_size(spark, ledger):
    metrics = measure_job_workload(
        spark,
        quality.expect_drop_quarantine,
        quality_sql.EXPECT_DROP_QUARANTINE,
        ledger,
    )
    assert metrics.largest_task < 2 * TASK_ROWS


def test_lazy_job_reads_small_input_splits_when_max_partition_bytes_is_unset(
    spark, ledger, configure
):
    configure("spark.sql.shuffle.partitions", ROWS // TASK_ROWS)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    metrics = measure_job_workload(
        spark, loads.entity_indicators, loads_sql.ENTITY_INDICATORS, ledger
    )
    assert metrics.largest_task < 2 * TASK_ROWS


def test_insert_only_merge_limits_task_size(spark, ledger):
    metrics = measure_job_workload(
        spark, revisions.silver_insert_merge, revisions_sql.SILVER_INSERT_MERGE, ledger
    )
    assert metrics.largest_task < 2 * TASK_ROWS


def test_restatement_upsert_shuffles_each_row_once(spark, ledger):
    metrics = measure_job_workload(
        spark, revisions.restatement_upsert, revisions_sql.RESTATEMENT_UPSERT, ledger
    )
    assert_merges_in_one_shuffle(metrics)


def test_upsert_with_skewed_key_limits_task_size(spark, ledger, warehouse):
    duplicates_df = spark.read.parquet(f"{ledger}/ledger_raw.parquet")
    duplicates_df = duplicates_df.withColumns(
        {"reg_ans": lit("1"), "cd_conta_contabil": lit("31")}
    )
    silver = warehouse.table(merge.MERGED_SILVER)
    with measured(spark) as metrics:
        merge.upsert_restatements(silver, duplicates_df)
    assert rows_of(silver.read(), "account_code", "closing_balance") == [
        ("31", ROWS - 2)
    ]
    assert metrics.largest_task < TASK_ROWS


def test_column_profiling_limits_task_size(spark, ledger):
    metrics = measure_job_workload(
        spark, quality.raw_column_profile, quality_sql.RAW_COLUMN_PROFILE, ledger
    )
    # Each raw row contributes six profiled values.
    assert metrics.largest_task < 6 * TASK_ROWS
