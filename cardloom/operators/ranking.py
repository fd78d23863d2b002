"""Sorting, ranking and top-k without moving a whole table or group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardloom.functions.names import column, quoted
from cardloom.operators.cleaning import drop_missing, nans_to_nulls
from cardloom.operators.joins import lookup_join
from cardloom.workspace import checkpoint

SortKeys = Sequence[Column | str]


def running_total(
    df: DataFrame, order_by: SortKeys, weight: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add each group's exclusive cumulative sum (`weight_before`) and total (`weight_total`).

    A plain window would process each group in a single task. Instead, rows are range-partitioned
    evenly, the window runs per partition, and the other partitions' totals are added as offsets.
    `order_by` must be unique within a group.
    """
    group_keys = [column(name) for name in within]
    # Range bounds are sampled, so checkpoint to give both branches the same partitioning.
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_keys, *order_by).withColumns(
            {"_range": F.spark_partition_id(), "_weight": weight}
        )
    )
    group_partition_key = F.struct(*group_keys, "_range")
    weight_col = F.col("_weight")

    # Only a partition's first and last groups can span partitions, so there are at most two
    # offset rows per partition.
    group_window = Window.partitionBy(*group_keys)
    offsets_df = (
        partitioned_df.groupBy(*group_keys, "_range")
        .agg(F.sum(weight_col).alias("_weight"))
        .select(
            group_partition_key.alias("_piece"),
            (F.sum(weight_col).over(group_window.orderBy("_range")) - weight_col).alias(
                "_earlier"
            ),
            (F.sum(weight_col).over(group_window) - weight_col).alias("_elsewhere"),
        )
        .filter(F.col("_elsewhere") != 0)
    )

    partition_window = Window.partitionBy(*group_keys, "_range").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Hash partitioning on the range ID would assign several ranges to one task and leave others idle.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        partitioned_df.repartitionById(num_partitions, "_range")
        .withColumns(
            {
                "_so_far": F.sum(weight_col).over(running_window),
                "_whole": F.sum(weight_col).over(full_window),
            }
        )
        .join(F.broadcast(offsets_df), group_partition_key == F.col("_piece"), "left")
        .select(
            *map(quoted, df.columns),
            (F.zeroifnull("_earlier") + F.col("_so_far") - weight_col).alias(
                "weight_before"
            ),
            (F.zeroifnull("_elsewhere") + F.col("_whole")).alias("weight_total"),
        )
    )


def with_row_number(
    df: DataFrame, order_by: SortKeys, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per group. `order_by` must be unique within a group.

    Rows in a sorted range partition get consecutive IDs, so one offset per group and partition
    converts them to row numbers. If the offsets can be broadcast, rows are shuffled only once.
    """
    group_keys = [column(key) for key in within]
    sort_keys = [*group_keys, *order_by]
    group_partition_key = F.struct(*group_keys, F.spark_partition_id().alias("_range"))
    partitioned_df = checkpoint(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_piece": group_partition_key, "_id": F.monotonically_increasing_id()}
        )
    )
    running_window = Window.partitionBy(
        *(F.col("_piece")[key] for key in within)
    ).orderBy("_piece._range")
    offsets_df = (
        partitioned_df.groupBy("_piece")
        .agg(F.count("*").alias("_rows"), F.max("_id").alias("_last_id"))
        .select(
            "_piece",
            (F.sum("_rows").over(running_window) - F.col("_last_id")).alias("_offset"),
        )
    )
    joined_df = lookup_join(partitioned_df, offsets_df, ["_piece"])
    return joined_df.withColumn(output_col, F.col("_id") + F.col("_offset")).drop(
        "_piece", "_id", "_offset"
    )


def with_descending_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a greater value. Null and NaN rank last.

    Rows are counted per value before sorting, so only distinct values are ranked.
    """
    cleaned_df = nans_to_nulls(df, [value_col])
    counts_df = cleaned_df.groupBy(column(value_col)).agg(F.count("*").alias("_rows"))
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct(column(value_col)).alias("_value")
    ranks_df = running_total(
        counts_df, [column(value_col).desc_nulls_last()], F.col("_rows")
    ).select(join_key, (F.col("weight_before") + 1).alias(output_col))
    return lookup_join(cleaned_df.select("*", join_key), ranks_df, ["_value"]).drop(
        "_value"
    )


def sort_by(df: DataFrame, order_by: SortKeys) -> DataFrame:
    """Sort globally, breaking ties by input partition ID to avoid skew from frequent values."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def preview(df: DataFrame, n: int, first: Sequence[str] = ()) -> DataFrame:
    """Return the top `n` rows with `sort_position`, ordered by `first`, then all other columns."""
    sort_cols = dict.fromkeys([*first, *df.columns])
    order_by = [column(name).asc_nulls_last() for name in sort_cols]
    return _top_n_with_row_number(nans_to_nulls(df), order_by, n, "sort_position")


def top_k(df: DataFrame, score_col: str, key: str, k: int, rank_col: str) -> DataFrame:
    """Return the `k` highest-scoring rows, ranked from 1, breaking ties by ascending key."""
    scored_df = drop_missing(nans_to_nulls(df, [score_col]), [score_col])
    return _top_n_with_row_number(
        scored_df, [column(score_col).desc(), column(key).asc()], k, rank_col
    )


def semi_join_top(
    df: DataFrame, scores_df: DataFrame, score_col: str, key: str, k: int, rank_col: str
) -> DataFrame:
    """Filter `df` to the top `k` keys in `scores_df`, adding each key's score and rank."""
    top_keys_df = top_k(scores_df, score_col, key, k, rank_col).select(
        key, score_col, rank_col
    )
    return lookup_join(df, top_keys_df, [key]).filter(column(rank_col).isNotNull())


def _top_n_with_row_number(
    df: DataFrame, order_by: SortKeys, n: int, output_col: str
) -> DataFrame:
    """Number the top `n` rows. Each task keeps its top `n`; only the global top reach the window."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(n).select(row_number.alias(output_col), "*")
