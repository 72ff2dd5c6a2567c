"""Run streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerlake.session import tuned

# These loads have no watermark, so state never expires and must be kept off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_available_now(
    stream: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> list[int]:
    """Run ``process_batch`` on all available data not yet committed at ``checkpoint_path``, then stop.

    ``process_batch`` must be idempotent: after a crash it is called again with the same rows and
    batch id. Returns the ids of the batches that this run completed.
    """
    spark = stream.sparkSession
    completed_batch_ids = []

    def process_and_record(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id)
        completed_batch_ids.append(batch_id)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    with tuned(spark, STATE_SETTINGS):
        writer.trigger(availableNow=True).foreachBatch(
            process_and_record
        ).start().awaitTermination()
    return completed_batch_ids
