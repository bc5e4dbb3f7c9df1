"""Start streaming queries that commit each micro-batch to a table exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viewloom.session import default_settings
from viewloom.storage.tables import Table

# Store state off-heap in RocksDB, with changelog checkpointing so that only changes are copied.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether ``batch_id`` or a later batch has already been committed to the table."""
    return table.current().progress.get("batch", -1) >= batch_id


def start(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    ``process_batch`` must commit ``table`` with ``batch=<batch id>``. After a crash Spark replays
    the last batch, which is skipped if it was already committed. The checkpoint is stored in the
    table's folder, so the two are retained and moved together.

    If ``every`` is a trigger interval such as "1 minute", the query runs until stopped. Otherwise
    it processes the available data and terminates.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(table, batch_id):
            # Spark commits a batch's state only when the batch is consumed, so run a no-op write.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .option("checkpointLocation", (table.location / "checkpoint").uri)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    with default_settings(stream_df.sparkSession, STREAM_SETTINGS):
        return writer.start()
