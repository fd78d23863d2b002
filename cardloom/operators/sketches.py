"""Bounded-memory sketches for approximate distinct counts, frequent items and percentiles."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardloom.functions.names import column
from cardloom.operators.cleaning import drop_missing, nans_to_nulls

# 2**14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14

# A frequent-items sketch with m counters has a maximum error of 3.5 / m times the row count.
_FREQUENCY_ERROR_FACTOR = 3.5


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, which is compact at low cardinality.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), REGISTER_BITS)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate a sketch's distinct count, independent of insertion order.

    An unmerged sketch's estimate depends on insertion order. A self-union leaves the registers
    unchanged and forces an estimate based only on them.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's non-null count, null flag and approximate distinct count.

    Missing values count as one extra distinct value. Runs in one scan and shuffles only sketches.
    """
    column_stats = []
    for name in df.columns:
        value = column(name)
        has_null = F.count(value) < F.count("*")
        estimate = distinct_estimate(distinct_sketch(value)) + has_null.cast("bigint")
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(value).alias("non_null_count"),
                has_null.alias("has_null"),
                estimate.alias("cardinality"),
            )
        )
    return (
        nans_to_nulls(df)
        .agg(F.array(*column_stats).alias("all"))
        .select(F.inline("all"))
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float, tolerance: float
) -> DataFrame:
    """Find values that make up at least `min_support` of their column's non-null rows, in one scan.

    All such values are returned, and none with support below `min_support - tolerance`. The count
    error is less than `tolerance` times the row count. These bounds are guaranteed for any row order.
    """
    threshold = min_support - tolerance / 2
    num_counters = math.ceil(_FREQUENCY_ERROR_FACTOR / (tolerance / 2))
    strings_df = nans_to_nulls(df, columns).select(
        *(column(c).cast("string") for c in columns)
    )
    return (
        strings_df.unpivot([], None, "column_name", "value_text")
        .filter(F.col("value_text").isNotNull())
        .groupBy("column_name")
        .agg(
            F.expr(
                f"approx_top_k(value_text, {math.ceil(2 / threshold)}, {num_counters})"
            ).alias("top"),
            F.count("*").alias("total_count"),
        )
        .select(
            "column_name",
            F.inline("top").alias("value_text", "estimated_count"),
            "total_count",
        )
        .filter(F.col("estimated_count") >= threshold * F.col("total_count"))
    )


def approx_percentiles(
    df: DataFrame, columns: Sequence[str], accuracy: int = 2_000
) -> DataFrame:
    """Estimate percentiles 1-99 per column as observed values, with rank error <= 1 / `accuracy`."""
    percents = F.sequence(F.lit(1).cast("bigint"), F.lit(99))
    probabilities = F.lit([percent / 100 for percent in range(1, 100)])
    column_stats = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(column(name)).alias("value_count"),
            F.percentile_approx(
                column(name).cast("double"), probabilities, accuracy
            ).alias("cuts"),
        )
        for name in columns
    ]
    return (
        nans_to_nulls(df, columns)
        .agg(F.array(*column_stats).alias("all"))
        .select(F.inline("all"))
        .select("feature", F.explode(percents).alias("percent"), "value_count", "cuts")
        .withColumn("cut_value", F.element_at("cuts", F.col("percent").cast("int")))
        .drop("cuts")
    )


def build_reach_sketches(
    df: DataFrame, group_col: str, period_col: str, member_col: str
) -> DataFrame:
    """Compute the `row_count` and a `sketch` of distinct members per group and period."""
    return (
        drop_missing(df, [group_col, period_col, member_col])
        .groupBy(group_col, period_col)
        .agg(
            F.count("*").alias("row_count"),
            distinct_sketch(column(member_col)).alias("sketch"),
        )
    )


def cumulative_reach(
    sketches_df: DataFrame, group_col: str, period_col: str
) -> DataFrame:
    """Estimate each group's distinct members `in_period` and `to_date`, using only its sketches."""
    running_window = Window.partitionBy(group_col).orderBy(period_col)
    return sketches_df.withColumn(
        "merged", F.hll_union_agg("sketch").over(running_window)
    ).select(
        group_col,
        period_col,
        "row_count",
        distinct_estimate(F.col("sketch")).alias("in_period"),
        distinct_estimate(F.col("merged")).alias("to_date"),
    )
