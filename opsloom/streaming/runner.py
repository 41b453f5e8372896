"""Start streaming queries and process their micro-batches with `foreachBatch`."""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from opsloom.functions.clock import MINUTE, to_interval_string
from opsloom.session import settings
from opsloom.sources.files import Folder
from opsloom.sources.tables import MicroBatch

log = logging.getLogger(__name__)

POLL_EVERY = MINUTE

# RocksDB keeps state on disk, so the state can grow larger than the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    output_dir: str,
    *,
    follow: bool = False,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to `process_batch`, resuming from the checkpoint under `output_dir`.

    The query ends once all available input is processed or, with `follow`, triggers every minute until
    stopped. After a failure, the last micro-batch is replayed with the same `MicroBatch` identifier.
    """
    spark = stream.sparkSession
    # Spark disables adaptive query execution for stateful queries, but the joins in `process_batch` rely on it.
    aqe_settings = {
        "spark.sql.adaptive.enabled": spark.conf.get("spark.sql.adaptive.enabled")
    }

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with settings(batch_df.sparkSession, aqe_settings, force=True):
            process_batch(
                batch_df,
                MicroBatch(
                    spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_id,
                ),
            )

    trigger = (
        {"processingTime": to_interval_string(POLL_EVERY)}
        if follow
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .trigger(**trigger)
    )
    # Only append mode has rows to emit when the watermark advances without new input.
    no_data_batch_settings = {
        "spark.sql.streaming.noDataMicroBatches.enabled": str(
            output_mode == "append"
        ).lower()
    }
    with settings(
        spark, {**_get_state_store_settings(spark), **no_data_batch_settings}
    ):
        return writer.option("checkpointLocation", f"{output_dir}/checkpoint").start()


def resolve_stream_dir(
    spark: SparkSession, output_dir: str, lateness: timedelta | None
) -> str:
    """Return the stream's checkpoint and state directory, which depends on whether `lateness` is set.

    Omitting `lateness` for a previously watermarked output reprocesses the input from the first file.
    This is irreversible, because a watermarked stream cannot resume from the event history.
    """
    if lateness is None:
        return f"{output_dir}/history"
    if Folder(spark, output_dir).exists("history"):
        raise ValueError(
            f"{output_dir} is kept without a lateness; a lateness needs a new output folder"
        )
    return output_dir


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate, stop it if interrupted, and log the number of rows dropped by the watermark."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    state_operators = [
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    if dropped_count := sum(
        operator.numRowsDroppedByWatermark for operator in state_operators
    ):
        log.warning("Rows dropped for coming later than allowed: %d", dropped_count)


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store settings. Fixed-size clusters get one partition per core, as each commits every micro-batch."""
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return _STATE_STORE_SETTINGS
    return {
        **_STATE_STORE_SETTINGS,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
