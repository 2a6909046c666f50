"""Streaming file sources, and sinks that apply each micro-batch to stored tables exactly once."""

from collections.abc import Callable
from os import fspath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logloom.sources.filesystem import Location, StoragePath
from logloom.sources.scratch import create_scratch_dir, scratch_scope
from logloom.sources.table_store import Snapshot, TableStore
from logloom.sources.tables import SCHEMAS

# Applies a micro-batch to one or more tables, in the same transaction that marks the batch as processed.
BatchUpdater = Callable[[Snapshot, DataFrame], object]


def read_table_stream(
    spark: SparkSession, input_dir: Location, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream a table's Parquet files from ``input_dir``, at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(fspath(input_dir), recursiveFileLookup=True)


def start_foreach_batch(
    stream_df: DataFrame,
    checkpoint_root: Location,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID, checkpointing under ``checkpoint_root``.

    After a restart, the last batch may be replayed with the same rows and ID.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(checkpointLocation=_checkpoint_path(checkpoint_root))


def start_transactional_sink(
    stream_df: DataFrame,
    store: TableStore,
    updater: BatchUpdater,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch to the store in one transaction, skipping a batch that is already committed."""
    checkpoint = StoragePath(stream_df.sparkSession, _checkpoint_path(store.root))
    if "batch_id" in store.latest().notes and not checkpoint.exists():
        raise FileNotFoundError(
            f"{checkpoint} is gone; starting anew would count deliveries twice"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.transaction() as snapshot:
            if batch_id != snapshot.notes.get("batch_id"):
                updater(snapshot, batch_df)
                snapshot.notes["batch_id"] = batch_id

    return start_foreach_batch(stream_df, store.root, commit_batch, interval)


def run_on_trigger(
    spark: SparkSession, callback: Callable[[], object], interval: str | None
) -> StreamingQuery:
    """Run a callback that tracks its own progress, once or every interval. Clean up scratch tables after each run."""

    def on_trigger(_batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            callback()

    trigger_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start_foreach_batch(
        trigger_df, create_scratch_dir(spark), on_trigger, interval
    )


def _checkpoint_path(root: Location) -> str:
    return f"{fspath(root)}/checkpoint"
