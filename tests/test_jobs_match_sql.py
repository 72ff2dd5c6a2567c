"""Compare every job that has reference SQL against DuckDB, using the small tables plus edge-case rows."""

from importlib import import_module

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerlake.cli import jobs
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.comparison import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    name: sql
    for name, job in jobs().items()
    if (sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(scope="module")
def tables(small_tables, tmp_path_factory):
    """Write each table as a directory of two Parquet files: the base rows and the edge-case rows."""
    root = tmp_path_factory.mktemp("tables")
    for name, rows in EDGE_CASE_ROWS.items():
        base_table, table_dir = (
            pq.read_table(f"{small_tables}/{name}.parquet"),
            root / f"{name}.parquet",
        )
        edge_cases = pa.Table.from_pylist(
            [dict(zip(base_table.column_names, row)) for row in rows], base_table.schema
        )
        table_dir.mkdir()
        pq.write_table(base_table, table_dir / "usual.parquet")
        pq.write_table(edge_cases, table_dir / "awkward.parquet")
    return str(root)


@pytest.mark.parametrize("name", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, tables, name):
    assert_matches_sql(jobs()[name](spark, tables), REFERENCE_SQL_BY_JOB[name], tables)


@pytest.mark.parametrize(
    "name, table, arrival",
    [
        ("schema_evolution", "landing_files", "arrived_at"),
        ("triggered_update", "landing_files", "arrived_at"),
        ("silver_rule_log", "ledger_raw", "ingested_at"),
        ("stream_dedup", "ledger_raw", "ingested_at"),
        ("stream_ignored_corrections", "ledger_raw", "ingested_at"),
        ("change_feed", "ledger_balances", "ingested_at"),
        ("stream_indicators", "ledger_balances", "closing_balance"),
        ("stream_quality_alerts", "run_events", "event_id"),
    ],
)
def test_job_matches_reference_sql_after_three_incremental_runs(
    spark, tables, warehouse, tmp_path, name, table, arrival
):
    rows = pq.read_table(f"{tables}/{table}.parquet")
    table_dir = tmp_path / f"{table}.parquet"
    table_dir.mkdir()
    for run, arrival_values in enumerate(np.array_split(np.unique(rows[arrival]), 3)):
        pq.write_table(
            rows.filter(np.isin(rows[arrival], arrival_values)),
            table_dir / f"{run}.parquet",
        )
        result_df = jobs()[name](spark, str(tmp_path), warehouse=warehouse)
    assert_matches_sql(result_df, REFERENCE_SQL_BY_JOB[name], tables)


def test_jobs_can_share_a_warehouse(spark, tables, warehouse):
    for name in (
        "silver_update",
        "expect_metrics",
        "expect_drop_quarantine",
        "change_feed",
        "silver_insert_merge",
    ):
        jobs()[name](spark, tables, warehouse=warehouse)
    for name in ("silver_update", "silver_rule_log"):
        assert_matches_sql(
            jobs()[name](spark, tables, warehouse=warehouse),
            REFERENCE_SQL_BY_JOB[name],
            tables,
        )
