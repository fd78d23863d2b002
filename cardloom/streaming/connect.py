"""Streaming sources and sinks: read from a landing folder and write to a store exactly once.

Jobs return an unstarted `DataStreamWriter`, so the caller chooses the trigger.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cardloom import filesystem
from cardloom.sources.store import Commit, Store

# The checkpoint is stored inside the output folder, so that neither is used without the other.
PROGRESS_FOLDER = "_progress"

LAST_BATCH_KEY = "last_batch"

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_parquet_stream(
    spark: SparkSession, landing_path: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files from a landing folder using a declared schema."""
    return spark.readStream.schema(schema).parquet(landing_path).select(*schema.names)


def commit_batches(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Commit], object],
) -> DataStreamWriter:
    """Write each micro-batch as one commit. Replaying a batch after a crash is idempotent."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= int(store.note(LAST_BATCH_KEY) or -1):
            # Already committed, but Spark's state store only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit() as commit:
            commit.note(LAST_BATCH_KEY, str(batch_id))
            process_batch(batch_df, commit)

    checkpoint_path = filesystem.join(store.folder, PROGRESS_FOLDER)
    return stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint_path
    )


def upsert_aggregate(
    agg_df: DataFrame, store: Store, name: str, keys: Sequence[str]
) -> DataStreamWriter:
    """Upsert a streaming aggregate by key, writing only the rows that change.

    The state may have a row per card and merchant, which is too large for the heap, so the state
    store provider defaults to RocksDB unless the session already sets one.
    """
    conf = agg_df.sparkSession.conf
    conf.set(STATE_STORE_SETTING, conf.get(STATE_STORE_SETTING, ROCKSDB_PROVIDER))
    writer = commit_batches(
        agg_df, store, lambda df, commit: commit.upsert(name, df, keys)
    )
    return writer.outputMode("update")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available input, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
