"""A gold table that is updated incrementally from a stream of clean rows."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ledgerlake.ledger import GOLD, STATEMENT_KEY
from ledgerlake.operators.indicators import indicators
from ledgerlake.operators.merge import upsert
from ledgerlake.operators.staging import checkpoint_rows
from ledgerlake.sources.tables import Table, Warehouse
from ledgerlake.streaming.runner import run_available_now

RUNNING_GOLD = replace(
    GOLD,
    name="gold_running_indicators",
    columns=f"{GOLD.columns}, account_rows bigint, last_ingested_at timestamp_ntz",
)


def maintain_indicators(balance_stream: DataFrame, warehouse: Warehouse) -> Table:
    """Add the new balances to their statements' totals and upsert the statements that changed.

    There is no watermark, since late rows for any past period must still count. The totals are kept in
    the state store and written as absolute values, so replaying a batch is idempotent.
    """
    gold = warehouse.table(RUNNING_GOLD)
    totals = indicators(
        balance_stream, account_rows=count("*"), last_ingested_at=F.max("ingested_at")
    )
    run_available_now(
        totals,
        gold.progress(),
        lambda updates, _: upsert(gold, checkpoint_rows(updates), STATEMENT_KEY),
        "update",
    )
    return gold
