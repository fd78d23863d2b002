"""Check that a replay limits the input split size per scan task, regardless of delivery size."""

from pyspark.sql import functions as F

from cardloom.streaming import replay
from cardloom.streaming.connect import commit_batches

MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
NUM_ROWS = 20_000


def test_large_delivery_file_is_split_across_partitions(spark, store, monkeypatch):
    def record_partition_sizes(batch_df, _):
        partition_sizes.extend(
            size
            for _, size in batch_df.groupBy(F.spark_partition_id()).count().collect()
        )

    monkeypatch.setattr(replay, "_BYTES_PER_PARTITION", 30_000)
    df = spark.range(NUM_ROWS, numPartitions=1).selectExpr("xxhash64(id) AS key")
    partition_sizes = []
    original_max_bytes = spark.conf.get(MAX_PARTITION_BYTES_SETTING)
    delivery_df = replay.assign_scattered_deliveries(df, 1)
    replay.replay_table(
        delivery_df,
        lambda stream: commit_batches(stream, store, record_partition_sizes),
        1,
    )
    assert sum(partition_sizes) == NUM_ROWS
    assert max(partition_sizes) < NUM_ROWS / 3
    assert spark.conf.get(MAX_PARTITION_BYTES_SETTING) == original_max_bytes
