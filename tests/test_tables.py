from dataclasses import replace
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import col, lit

from ledgerlake.ledger import QUARTER_PARTITION
from ledgerlake.session import build_session, tuned
from ledgerlake.sources.storage import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    get_shared_folder,
)
from ledgerlake.sources.tables import (
    ProtectedTableError,
    SplitTables,
    TableSpec,
    Warehouse,
)
from tests.comparison import assert_registered_in_catalog, collect_column

NUMBERS_SPEC = TableSpec(
    "numbers", layer="test", comment="It's a \\ table.", columns="id bigint"
)
BATCHED_SPEC = replace(NUMBERS_SPEC, batched=True)


def test_unwritten_table_reads_as_empty(warehouse):
    assert warehouse.table(BATCHED_SPEC).read().collect() == []


def test_replayed_batch_overwrites_previous_attempt(spark, warehouse):
    table = warehouse.table(BATCHED_SPEC)
    for batch_id, batch_df in [
        (0, spark.range(1)),
        (1, spark.range(10, 15)),
        (1, spark.range(10, 12)),
    ]:
        table.write_batch(batch_df, batch_id)
    assert collect_column(table.read(), "id") == [0, 10, 11]
    assert collect_column(table.scan_before(1), "id") == [0]
    assert_registered_in_catalog(table, "test")


def test_replayed_split_clears_stale_rows_when_one_output_is_empty(spark, warehouse):
    tables = SplitTables(warehouse, BATCHED_SPEC, replace(BATCHED_SPEC, name="others"))
    tables.write_batch(spark.range(2), col("id") > 0, batch_id=0)
    tables.write_batch(spark.range(2), lit(True), batch_id=0)
    assert collect_column(tables.kept.read(), "id") == [0, 1]
    assert tables.others.read().isEmpty()


@pytest.mark.parametrize("folder", ["plain", "it's 100% ação"])
def test_pruned_read_lists_only_files_in_matching_partitions(
    spark, warehouse, tmp_path, folder
):
    def make_periods_df(*days, first_id=0):
        df = spark.createDataFrame(enumerate(days, first_id), "id long, day string")
        return df.selectExpr("id", "date(day) AS period_date")

    spec = replace(
        BATCHED_SPEC, columns="id bigint, period_date date", partition=QUARTER_PARTITION
    )
    table = replace(warehouse, root=str(tmp_path / folder)).table(spec)
    for batch_id in (0, 1):
        table.write_batch(
            make_periods_df(
                "2024-03-31", "2024-06-30", None, "9999-12-31", first_id=10 * batch_id
            ),
            batch_id,
        )

    pruned_df = table.read_near(
        make_periods_df("2024-05-01", None, "9999-10-01", "2030-01-01")
    )
    assert (
        collect_column(pruned_df, "id") == [1, 2, 3, 11, 12, 13]
        and len(pruned_df.inputFiles()) == 6
    )
    assert collect_column(
        table.scan_before(1, table.partitions_of(make_periods_df("2024-01-01"))), "id"
    ) == [0]
    assert table.read_near(make_periods_df("2030-01-01")).isEmpty()


def test_protected_table_is_append_only(spark, warehouse):
    table = warehouse.table(replace(NUMBERS_SPEC, protected=True))
    table.append(spark.range(1))
    with pytest.raises(ProtectedTableError):
        table.replace(spark.range(5))
    assert collect_column(table.read(), "id") == [0]


def test_register_rejects_table_name_owned_by_another_warehouse(spark, warehouse):
    table = warehouse.table(NUMBERS_SPEC)
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="already names another table"):
        Warehouse(spark, create_scratch_folder(spark), warehouse.database).table(
            NUMBERS_SPEC
        ).register()
    assert_registered_in_catalog(table, "test")


def test_scratch_folders_are_created_under_shared_folder(spark):
    assert create_scratch_folder(spark).startswith(
        f"file:{spark.conf.get(CHECKPOINT_SETTING)}/"
    )


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = MagicMock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)


def test_warehouse_path_supports_special_characters(spark, warehouse, tmp_path):
    table = replace(warehouse, root=str(tmp_path / "it's 100% ação")).table(
        BATCHED_SPEC
    )
    for batch_id in (0, 1):
        table.write_batch(spark.range(1), batch_id)
    assert collect_column(table.read(), "id") == [0, 0]
    assert_registered_in_catalog(table, "test")


def test_tuning_respects_session_config_and_reverts_on_exit(spark, configure):
    configure("spark.sql.files.openCostInBytes", "1m")
    with tuned(build_session(), {"spark.sql.files.maxRecordsPerFile": "5"}):
        assert spark.conf.get("spark.sql.files.openCostInBytes") == "1m"
        assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "5"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile", None) is None
