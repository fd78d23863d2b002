"""Replay stored data through a streaming job as a series of deliveries.

A replay backfills a new store using the same job that will keep it up to date. The job stops after
each group of deliveries lands and is processed, then restarts from its checkpoint.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cardloom import filesystem, sizing
from cardloom.operators.joins import lookup_join
from cardloom.operators.ranking import running_total
from cardloom.sources.csv_files import write_csv_files
from cardloom.sources.tables import write_partitions_concurrently
from cardloom.streaming.connect import run_available_now, read_parquet_stream
from cardloom.workspace import new_work_folder

Job = Callable[[DataFrame], DataStreamWriter]

DELIVERY = "delivery"

# Maximum input bytes per shuffle partition and per scan task during a replay.
_BYTES_PER_PARTITION = 24 * 2**20


def replay_table(rows: DataFrame, job: Job, landings: int) -> None:
    """Stream rows through `job` in order of `delivery` name, in at most `landings` runs."""
    spark = rows.sparkSession
    payload_df = rows.drop(DELIVERY)
    staging_path = new_work_folder(spark, "deliveries")
    # Keep row groups small, because a row group cannot be split across tasks.
    write_options = {"parquet.block.size": str(_BYTES_PER_PARTITION // 3)}
    write_partitions_concurrently(rows, staging_path, DELIVERY, **write_options)
    # Write one delivery even for empty input, so that the job still creates its tables.
    if not filesystem.list_names(spark, staging_path):
        payload_df.write.parquet(filesystem.join(staging_path, f"{DELIVERY}=0"))
    # Scan tasks do partial aggregation in memory, so cap their input regardless of table size.
    with sizing.max_partition_bytes(spark, _BYTES_PER_PARTITION):
        _replay_deliveries(
            spark,
            staging_path,
            landings,
            lambda path: job(read_parquet_stream(spark, path, payload_df.schema)),
        )


def replay_files(lines_df: DataFrame, job: Job, landings: int) -> None:
    """Rebuild CSV files from a table of numbered lines, and stream their text through `job`."""
    spark = lines_df.sparkSession
    staging_path = new_work_folder(spark, "deliveries")
    # Use many more hash buckets than runs, so that even a few files are spread over several runs.
    delivery = F.pmod(F.xxhash64("file_name"), F.lit(64 * landings))
    write_csv_files(
        lines_df.withColumn(DELIVERY, delivery), staging_path, [DELIVERY, "file_name"]
    )
    if not filesystem.list_names(spark, staging_path):
        placeholder_path = filesystem.join(
            staging_path, f"{DELIVERY}=0", "file_name=none", "piece=0"
        )
        lines_df.select("line_text").write.text(placeholder_path)
    schema = f"value string, {DELIVERY} bigint, file_name string, piece bigint"
    _replay_deliveries(
        spark,
        staging_path,
        landings,
        lambda path: job(spark.readStream.schema(schema).text(path)),
    )


def assign_scattered_deliveries(rows: DataFrame, num_deliveries: int) -> DataFrame:
    """Assign `delivery` by row hash rather than date, so that every delivery contains late rows."""
    return rows.withColumn(
        DELIVERY, F.pmod(F.xxhash64(*rows.columns), F.lit(num_deliveries))
    )


def assign_sequential_deliveries(scan_df: DataFrame, num_deliveries: int) -> DataFrame:
    """Assign `delivery` by splitting a Parquet scan into equal ranges, in file and row order."""
    indexed_df = scan_df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    file_offsets_df = running_total(
        indexed_df.groupBy("_file").count(), ["_file"], F.col("count")
    )
    relative_position = (F.col("weight_before") + F.col("_row")) / F.col("weight_total")
    return lookup_join(indexed_df, file_offsets_df, ["_file"]).select(
        *scan_df.columns,
        F.format_string("%06d", F.floor(relative_position * num_deliveries)).alias(
            DELIVERY
        ),
    )


def _replay_deliveries(
    spark: SparkSession,
    waiting: str,
    landings: int,
    job_on: Callable[[str], DataStreamWriter],
) -> None:
    """Move staged deliveries to a landing folder in groups, running the job after each group."""
    landing_path = new_work_folder(spark, "landing")
    deliveries = filesystem.list_names(spark, waiting)
    deliveries_per_run = max(math.ceil(len(deliveries) / landings), 1)
    # A stream's partition count is fixed at first start, so size it now to bound per-task state.
    num_partitions = math.ceil(
        filesystem.get_size_in_bytes(spark, waiting) / _BYTES_PER_PARTITION
    )
    with sizing.min_shuffle_partitions(spark, num_partitions):
        for start in range(0, len(deliveries), deliveries_per_run):
            for name in deliveries[start : start + deliveries_per_run]:
                source, target = filesystem.join(waiting, name), filesystem.join(
                    landing_path, name
                )
                filesystem.move(spark, source, target)
            run_available_now(job_on(landing_path))
