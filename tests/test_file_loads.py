"""End-to-end tests from landing files to gold: downloads, stored settings, the run log, and file replacement."""

from datetime import timedelta

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from ledgerlake.functions.times import utc_now
from ledgerlake.lakehouse import Lakehouse
from ledgerlake.operators.event_log import with_details
from ledgerlake.plans.files_sql import FIRST_DELIVERIES, LAYOUT_NORMALIZE
from ledgerlake.plans.loads import configured_update, download_to_indicators
from ledgerlake.plans.shared_sql import (
    PASSES_DROP_RULES,
    IS_PLAUSIBLE_PERIOD,
    SILVER_COLUMNS,
)
from ledgerlake.run_log import Run
from ledgerlake.sources.landing import land_files
from ledgerlake.streaming.bronze import LandingBronze
from tests import brute_force
from tests.builders import (
    ARCHIVES_SCHEMA,
    AUGUST,
    FILES_SCHEMA,
    CSV_HEADER,
    JULY,
    JUNE,
    MAY,
    REPLIES_SCHEMA,
    REQUESTS_SCHEMA,
    csv_bytes,
    make_df,
    zip_bytes,
)
from tests.comparison import assert_same_rows, connect_duckdb, rows_of, collect_column


def make_revenue_file(day="2024-03-31", **amounts):
    """Return CSV bytes with one revenue row per entity, each passed as ``e<id>=amount``."""
    return csv_bytes(
        *(
            f"{day};{entity[1:]};31;Receita;{amount}"
            for entity, amount in amounts.items()
        )
    )


def power_cut(*arguments):
    raise RuntimeError("power cut")


def test_download_publishes_valid_quarters_and_rejects_only_invalid_ones(
    spark, medium_tables, warehouse
):
    inputs = (
        brute_force.load(medium_tables, name)
        for name in ("period_requests", "http_replies", "quarter_archives")
    )
    statements, rejected_folders = brute_force.load_folders(
        brute_force.expected_landed_files(*inputs)
    )
    gold_df = download_to_indicators(spark, medium_tables, warehouse=warehouse)
    assert (
        rows_of(gold_df, "entity_id", "period_date", "revenue", "expense")
        == statements
        != []
    )
    failed_paths = collect_column(
        Lakehouse(warehouse).silver.outcomes().filter("outcome = 'failed'"),
        "first_file",
    )
    assert [path.rpartition("/")[0] for path in failed_paths] == rejected_folders != []


def test_zip_members_with_special_names_load_to_gold_exactly_once(
    spark, warehouse, tmp_path
):
    # The site and its archive are synthetic.
    names = [".dot.csv", "_1T2024.csv", "a:b.csv", "ação.csv"]
    body = zip_bytes(
        *(
            (name, make_revenue_file(**{f"e{entity_id}": 1}))
            for entity_id, name in enumerate(names)
        )
    )
    tables = {
        "period_requests": make_df(
            spark, REQUESTS_SCHEMA, [(1, 7, 2024, 1, "https://site.example")]
        ),
        "http_replies": make_df(
            spark,
            REPLIES_SCHEMA,
            [(1, "https://site.example/2024/1T2024.zip", 200, 1, 1)],
        ),
        "quarter_archives": make_df(
            spark, ARCHIVES_SCHEMA, [(1, 7, 2024, 1, MAY, body)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    for _ in range(2):
        assert (
            download_to_indicators(spark, str(tmp_path), warehouse=warehouse).count()
            == 4
        )
    assert collect_column(Lakehouse(warehouse).bronze.table.read(), "_source_file") == [
        f"7/1T2024/{name}" for name in names
    ]


def test_crash_between_bronze_batches_does_not_split_update_or_double_count(
    warehouse, tmp_path, monkeypatch
):
    for path, content in {
        "1T2024/a": make_revenue_file(e1=1),
        "1T2024/b": make_revenue_file("soon", e2=2),
    }.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / f"{path}.csv").write_bytes(content)
    start_time = utc_now()
    log_batch = Run.bronze_batch

    def crash_in_second_batch(run, batch_df, batch_id):
        log_batch(run, batch_df, batch_id)
        if batch_id == 1:
            power_cut()

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Run, "bronze_batch", crash_in_second_batch)
        Lakehouse(
            warehouse, LandingBronze(warehouse, str(tmp_path), files_per_batch=1)
        ).update()
    lakehouse = Lakehouse(warehouse)
    assert rows_of(lakehouse.update(), "outcome", "rows_read") == [("failed", 2)]
    assert lakehouse.gold.read().isEmpty()

    runs = lakehouse.runs().sort("update_id").collect()
    assert [(run.final_state, run.bronze_rows) for run in runs] == [
        ("FAILED", 1),
        ("COMPLETED", 1),
    ]
    assert all(
        start_time <= run.started_at < run.ended_at <= utc_now() and run.duration_ms > 0
        for run in runs
    )


def test_file_with_thousands_of_columns_loads_alongside_valid_file(spark, warehouse):
    # Synthetic input: with bare carriage returns, the whole file parses as one header with 5,101 columns.
    malformed_csv = "\r".join(f"a{n};b{n};c{n};d{n}" for n in range(1700))
    lakehouse = Lakehouse(warehouse)
    initial_files = [
        (1, "stray.csv", MAY, malformed_csv.encode()),
        (2, "good.csv", MAY, make_revenue_file(e1=1)),
    ]
    for files in (initial_files, [(3, "later.csv", JUNE, make_revenue_file(e2=2))]):
        land_files(make_df(spark, FILES_SCHEMA, files), lakehouse.settings.landing_root)
        lakehouse.update()
    assert collect_column(lakehouse.gold.read(), "revenue") == [1, 2]
    counts_by_column = {
        name: (non_nulls, nulls)
        for name, *_, non_nulls, nulls in lakehouse.bronze.column_history().collect()
    }
    assert counts_by_column == dict.fromkeys(
        malformed_csv.split(";"), (0, 2)
    ) | dict.fromkeys(CSV_HEADER.lower().split(";"), (2, 0))


def test_load_with_stored_settings_matches_sequential_updates(
    spark, medium_tables, warehouse
):
    conn = connect_duckdb(medium_tables)
    conn.sql(f"""
        CREATE TABLE lines AS SELECT *, file_path AS source_file, arrived_at AS ingested_at
        FROM ({LAYOUT_NORMALIZE}) JOIN (SELECT * EXCLUDE (file_bytes) FROM {FIRST_DELIVERIES}) USING (file_id)
        WHERE {IS_PLAUSIBLE_PERIOD}
    """)
    conditions = {"drop": [PASSES_DROP_RULES], "fail": []}
    invalid_rules = []
    for name, action, sql in conn.sql(
        "FROM quality_rules ORDER BY rule_name"
    ).fetchall():
        try:
            conn.sql(f"SELECT {sql} FROM lines").fetchall()
            conditions[action].append(f"({sql}) IS TRUE")
        except duckdb.Error:
            invalid_rules.append(name)
    passes_drop_sql, passes_fail_sql = (
        " AND ".join(predicates) for predicates in conditions.values()
    )
    rows = conn.sql(
        f"SELECT {SILVER_COLUMNS}, {passes_drop_sql}, {passes_fail_sql} FROM lines ORDER BY file_id, line_no"
    ).fetchall()
    first_row_by_key = {}
    for ingested_at in sorted({row[6] for row in rows}):
        new_rows = {
            row[:3]: row
            for row in reversed(rows)
            if row[6] == ingested_at and row[:3] not in first_row_by_key
        }
        if all(row[8] for row in new_rows.values()):
            first_row_by_key |= new_rows

    silver_df = configured_update(spark, medium_tables, warehouse=warehouse)
    assert_same_rows(
        silver_df.collect(), [row[:7] for row in first_row_by_key.values() if row[7]]
    )
    lakehouse = Lakehouse(warehouse)
    timestamps = collect_column(
        lakehouse.silver.table.read().select("bronze_ingested_at").distinct(),
        "bronze_ingested_at",
    )
    assert len(timestamps) == 2 and utc_now() - timestamps[0] < timedelta(hours=1)
    events_df = with_details(
        lakehouse.log.table.read(), problems=("unusable_rules", "map<string, string>")
    )
    assert [
        sorted(row.problems) for row in events_df.dropna(subset="problems").collect()
    ] == [invalid_rules] * 2


def test_replacing_files_retracts_their_rows_and_releases_dedup_keys(spark, warehouse):
    deliveries = [
        (1, "corrected.csv", MAY, make_revenue_file(e1=1, e2=2)),
        (2, "emptied.csv", MAY, make_revenue_file(e3=3)),
        (3, "same.csv", JUNE, make_revenue_file(e1=10, e2=20)),
        (4, "spoiled.csv", JUNE, make_revenue_file(e4=4)),
        (5, "mended.csv", JULY, make_revenue_file("soon", e5=5)),
        (6, "held back.csv", JULY, make_revenue_file(e6=6)),
        (7, "corrected.csv", JULY, make_revenue_file(e1=8)),
        (8, "corrected.csv", AUGUST, make_revenue_file(e1=9)),
        (9, "emptied.csv", AUGUST, b""),
        (10, "same.csv", AUGUST, make_revenue_file(e1=10, e2=20)),
        (11, "spoiled.csv", AUGUST, make_revenue_file("soon", e4=40)),
        (12, "mended.csv", AUGUST, make_revenue_file(e5=5)),
    ]
    files_df = make_df(spark, FILES_SCHEMA, deliveries)
    lakehouse = Lakehouse(warehouse)
    land_files(files_df, lakehouse.settings.landing_root)
    lakehouse.update()

    assert rows_of(
        lakehouse.reload(files_df),
        "entity_id",
        "change_type",
        "old_revenue",
        "new_revenue",
    ) == [
        ("1", "update", 1, 9),
        ("2", "update", 2, 20),
        ("3", "delete", 3, None),
        ("5", "insert", None, 5),
        ("6", "insert", None, 6),
    ]
    report_df = lakehouse.bronze.replacements.report().filter("outcome <> 'accepted'")
    assert rows_of(report_df, "file_id", "outcome", "reason") == [
        (10, "unchanged", None),
        (11, "refused", "1 of 1 lines break competencia_plausivel"),
    ]

    reopened = Lakehouse(warehouse)
    assert reopened.reload(files_df).isEmpty() and reopened.build == lakehouse.build
    land_files(
        make_df(
            spark,
            FILES_SCHEMA,
            [(13, "later.csv", AUGUST, make_revenue_file(e1=100, e3=300))],
        ),
        reopened.settings.landing_root,
    )
    reopened.update()
    assert collect_column(reopened.gold.read(), "revenue") == [4, 5, 6, 9, 20, 300]
    assert reopened.bronze.table.read().count() == 8 + 3 + 2


def test_next_update_completes_interrupted_reload(spark, warehouse, monkeypatch):
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [
            (1, "a.csv", MAY, make_revenue_file(e1=1)),
            (2, "a.csv", JUNE, make_revenue_file(e2=2)),
        ],
    )
    lakehouse = Lakehouse(warehouse)
    land_files(files_df, lakehouse.settings.landing_root)
    lakehouse.update()
    monkeypatch.setattr(lakehouse, "_rebuild", power_cut)
    with pytest.raises(RuntimeError, match="power cut"):
        lakehouse.reload(files_df)
    Lakehouse(warehouse).update()
    assert collect_column(Lakehouse(warehouse).gold.read(), "revenue") == [2]


def test_rejected_replacement_is_not_loaded_to_silver(spark, warehouse):
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [
            (1, "a.csv", MAY, make_revenue_file(e1=1)),
            (2, "a.csv", JUNE, make_revenue_file("soon", e2=2)),
        ],
    )
    lakehouse = Lakehouse(warehouse)
    land_files(files_df, lakehouse.settings.landing_root)
    lakehouse.update()
    assert lakehouse.reload(files_df).isEmpty() and lakehouse.update().isEmpty()


def test_malformed_rule_in_rule_table_does_not_fail_load(spark, warehouse, tmp_path):
    rules = [
        ("pattern", "fail", "entity_id RLIKE '('"),
        ("action", "warn", "false"),
        ("one", "drop", "entity_id = 1"),
    ]
    make_df(
        spark, "rule_name string, rule_action string, rule_sql string", rules
    ).write.parquet(f"{tmp_path}/rules")
    (tmp_path / "a.csv").write_bytes(make_revenue_file(e1=1, e2=2, ex=3))
    lakehouse = Lakehouse(
        warehouse, landing_root=str(tmp_path), rule_table=f"{tmp_path}/rules"
    )
    assert rows_of(lakehouse.update(), "rows_published", "rows_dropped") == [(1, 2)]
