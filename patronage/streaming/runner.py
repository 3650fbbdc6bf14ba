"""Helpers for running streaming queries and processing micro-batches with foreachBatch."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from patronage.runtime import shuffle_partitions
from patronage.sources.output import Output
from patronage.sources.readers import read_stream

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of files to read from a table per micro-batch.
        interval: Processing-time trigger interval, such as '1 minute'. If set, the query runs until
            stopped. Otherwise it processes all available data and terminates.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_feed(
    spark: SparkSession, source: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read the invoice line feed as a stream, including redelivered lines."""
    return read_stream(spark, source, "invoice_feed", trigger_config.files_per_batch)


def deduplicate_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Select ``line_id`` and ``columns``, and deduplicate on ``line_id``, the only state kept."""
    return lines.select("line_id", *columns).dropDuplicates(["line_id"])


def run_stream(
    writer: DataStreamWriter, output: Output, trigger_config: TriggerConfig
) -> None:
    """Run a streaming query until it terminates, resuming from the checkpoint in ``output``."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    checkpoint_path = output.path(f"_stream{output.generation}")
    writer = writer.option("checkpointLocation", checkpoint_path).trigger(**trigger)
    with _stream_defaults(output.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    output: Output,
    trigger_config: TriggerConfig,
    process_batch: Callable[[DataFrame, int], None],
    is_stored: Callable[[int], bool],
) -> None:
    """Run the stream, calling ``process_batch`` with each micro-batch and its batch ID.

    After a restart, the last batch may be replayed with the same rows and batch ID.
    ``is_stored`` reports whether ``process_batch`` already stored that batch and will not read it.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_stored(batch_id):
            # Force evaluation: the state store only commits when the batch's rows are consumed.
            batch_df.count()
        process_batch(batch_df, batch_id)

    run_stream(stream.writeStream.foreachBatch(handle_batch), output, trigger_config)


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    defaults = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions(spark)),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
