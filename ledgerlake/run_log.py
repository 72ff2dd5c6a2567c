"""Persistent event log of all runs on a warehouse, with wall-clock timestamps and retained across rebuilds.

It uses the schema expected by the reports in :mod:`ledgerlake.operators.event_log`, with the run number
as ``update_id``. Events for a specific ingested update identify it in their details.
"""

import io
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_json, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.functions.times import time_literal, utc_now
from ledgerlake.ledger import BRONZE, GOLD, SILVER
from ledgerlake.operators.event_log import (
    COMPLETED,
    DROPPED_ROWS,
    EVENT_LOG,
    FAILED,
    OUTPUT_ROWS,
    flow_progress,
    json_object,
    with_details,
)
from ledgerlake.sources.storage import Journal, write_new_file
from ledgerlake.sources.tables import Partition, Table, TableSpec, Warehouse

# Partition by step to keep logging idempotent when a step is retried after a crash.
RUN_LOG = replace(
    EVENT_LOG,
    name="run_log",
    comment="What every run did in every layer, and when.",
    partition=Partition("step", "string", "step"),
    batched=False,
    protected=True,
)


class RunLog:
    """Event log of a warehouse's pipeline runs."""

    def __init__(self, warehouse: Warehouse, source_id: int = 0):
        self.table = warehouse.table(RUN_LOG)
        self._source_id = source_id
        self._runs = Journal(warehouse.spark, warehouse.folder("runs"))

    @contextmanager
    def run(self, kind: str) -> Iterator["Run"]:
        """Log the start and end of a run. A run that raises is marked failed; a killed run stays ``RUNNING``."""
        run = Run(self.table, self._source_id, self._runs.append({"kind": kind}))
        run.note("start", {"update_progress": {"state": "RUNNING", "kind": kind}})
        try:
            yield run
        except Exception as error:
            run.note(
                "end",
                {
                    "update_progress": {
                        "state": FAILED,
                        "error": f"{type(error).__name__}: {error}",
                    }
                },
            )
            raise
        run.note("end", {"update_progress": {"state": COMPLETED}})

    def history(self) -> DataFrame:
        """Return one row per run and processed or replayed update, with the metrics logged by each layer.

        ``outcome`` is null if the run ended before silver, and ``gold_rows`` is null if it ended before gold.
        """
        events = with_details(
            self.table.read().selectExpr(
                "int(update_id) AS run_no", "table_name", "details"
            ),
            update_id=("update.id", "long"),
            arrived_at=("update.arrived_at", "timestamp_ntz"),
            status=("flow_progress.status", "string"),
            rows=(OUTPUT_ROWS, "long"),
            dropped=(DROPPED_ROWS, "long"),
        )

        def get_table_metric(column: str, table: TableSpec) -> Column:
            return when(col("table_name") == table.name, col(column))

        status = F.max(get_table_metric("status", SILVER))
        updates = events.dropna(subset="update_id").groupBy(
            "run_no", "update_id", "arrived_at"
        )
        update_metrics = updates.agg(
            when(status == FAILED, "failed")
            .when(status == COMPLETED, "published")
            .alias("outcome"),
            F.sum(get_table_metric("rows", BRONZE)).alias("bronze_rows"),
            F.sum(get_table_metric("rows", SILVER)).alias("silver_rows"),
            F.sum(get_table_metric("dropped", SILVER)).alias("dropped_rows"),
        )
        gold_metrics = events.groupBy("run_no").agg(
            F.max(get_table_metric("rows", GOLD)).alias("gold_rows")
        )
        return update_metrics.drop("update_id").fillna(0).join(gold_metrics, "run_no")


@dataclass(frozen=True)
class Run:
    """Event logger for a single run."""

    table: Table
    source_id: int
    number: int

    def note(
        self, event_name: str, details: dict, table_name: str | None = None
    ) -> None:
        """Log a single event without a Spark job, so logging still works when jobs fail."""
        event = (
            uuid.uuid4().int % 2**63,
            utc_now(),
            self.source_id,
            self.number,
            table_name,
            json.dumps(details),
        )
        schema = to_arrow_schema(StructType.fromDDL(RUN_LOG.columns))
        buffer = io.BytesIO()
        pq.write_table(
            pa.Table.from_pylist([dict(zip(schema.names, event))], schema), buffer
        )
        partition_dir = f"step=run_{self.number}"
        write_new_file(
            self.table.spark,
            f"{self.table.location}/{partition_dir}/{event_name}.parquet",
            buffer.getvalue(),
        )
        self.table.register_written(partition_dir)

    def bronze_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Log the row count of each update in a bronze batch."""
        progress = json_object(
            status=lit(COMPLETED), metrics=json_object(num_output_rows=col("count"))
        )
        self._log_updates(
            batch_df.groupBy("update_id", "ingested_at").count(),
            BRONZE.name,
            progress,
            f"bronze_{batch_id}",
        )

    def silver_batch(self, build_id: str, updates: DataFrame, batch_id: int) -> None:
        """Log the outcome, row counts and rule metrics of each update in a batch of the given silver build."""
        self._log_updates(
            updates, SILVER.name, flow_progress(), f"silver_{build_id}_{batch_id}"
        )

    def gold_size(self, row_count: int) -> None:
        """Log the current row count of the gold table."""
        self.note(
            "gold",
            {
                "flow_progress": {
                    "status": COMPLETED,
                    "metrics": {"num_output_rows": row_count},
                }
            },
            GOLD.name,
        )

    def _log_updates(
        self, updates: DataFrame, table_name: str, progress: Column, step: str
    ) -> None:
        update = json_object(
            id=col("update_id"), arrived_at=col("ingested_at").cast("string")
        )
        events = updates.select(
            xxhash64(lit(self.source_id), lit(step), "update_id"),
            time_literal(utc_now()),
            lit(self.source_id).cast("long"),
            lit(self.number).cast("long"),
            lit(table_name),
            to_json(json_object(update=update, flow_progress=progress)),
        )
        events.toDF(*self.table.columns).write.mode("overwrite").parquet(
            f"{self.table.location}/step={step}"
        )
        self.table.register_written(f"step={step}")
