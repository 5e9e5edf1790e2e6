"""Helpers for reading file streams and writing their micro-batches to target tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from talkmart.schemas import Table
from talkmart.sources.scratch import scratch_scope
from talkmart.streaming.tables import StreamTable

# Caps the micro-batch size, which limits how much is reprocessed after a failure.
FILES_PER_BATCH = 1000

# Trigger interval, e.g. "5 minutes". When set, the stream polls for new files until stopped.
INTERVAL_SETTING = "spark.talkmart.streamInterval"

# By default Spark skips files that are a week older than the newest one, such as a copied backlog.
_MAX_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema."""
    reader = spark.readStream.schema(table.schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{table.name}}}.parquet")


def run_batches(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    table: StreamTable,
) -> DataFrame:
    """Call ``write_batch`` on each micro-batch, then return the contents of ``table``.

    Scratch tables are cleaned up after each batch.
    """

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    interval = stream_df.sparkSession.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(write_batch_with_cleanup).trigger(
        **trigger
    )
    query = writer.start(checkpointLocation=table.checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()


def upsert_stream(stream_df: DataFrame, table: StreamTable) -> DataFrame:
    """Upsert the highest-precedence row per key into ``table`` and return its contents."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add_batch(batch_id, table.winners(batch_df))

    return run_batches(stream_df, write_batch, table)


def recompute_from_history(
    events_df: DataFrame,
    history: StreamTable,
    group_keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    table: StreamTable,
) -> DataFrame:
    """Maintain ``table`` as ``transform`` over all deduplicated events and return its contents.

    Use this when a late-arriving event can only be applied by reprocessing earlier events.
    Each batch is merged into ``history``, and ``transform`` receives the full history of only
    the ``group_keys`` values present in that batch.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.add_batch(batch_id, history.winners(batch_df))
        table.add_batch(batch_id, transform(history.read_touched(batch_id, group_keys)))

    return run_batches(events_df, write_batch, table)
