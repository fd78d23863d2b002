"""Data quality checks on the inputs before joining and modelling."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.operators import profiling
from cardloom.operators.aggregation import aggregate_by_spec
from cardloom.operators.cleaning import drop_missing
from cardloom.operators.joins import left_join
from cardloom.operators.ranking import preview
from cardloom.operators.stacking import union_with_source
from cardloom.plans.presets import CARD_ATTRIBUTES
from cardloom.plans.purchases import distinct_count_spec
from cardloom.schemas import CARD_KEY, LABEL
from cardloom.workspace import checkpoint

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 4


def card_table_report(train_df: DataFrame) -> DataFrame:
    """Profile the labelled cards, returning one `figure` per column and `measure`.

    Reports completeness and cardinality for every column, level counts for the attributes, and
    min and max for the label. Also logs a preview and whether the key is unique.
    """
    profile_df = checkpoint(profiling.column_profile(train_df))
    key_stats = profile_df.filter(F.col("column_name") == CARD_KEY).first()
    if key_stats.cardinality == key_stats.row_count and not key_stats.has_null:
        logger.info("%s is unique in all %d rows", CARD_KEY, key_stats.row_count)
    else:
        logger.warning(
            "%s is not unique: %d values in %d rows",
            CARD_KEY,
            key_stats.cardinality,
            key_stats.row_count,
        )
    for row in preview(train_df, PREVIEW_ROWS).collect():
        logger.info("preview: %s", row.asDict())

    common_metrics = ["row_count", "non_null_count", "has_null", "cardinality"]
    metric_cols = {
        **{name: name for name in common_metrics},
        "min": "min_value",
        "max": "max_value",
    }
    metrics_df = profile_df.unpivot(
        "column_name",
        [
            F.col(source).cast("double").alias(metric)
            for metric, source in metric_cols.items()
        ],
        "measure",
        "figure",
    ).filter(F.col("measure").isin(common_metrics) | (F.col("column_name") == LABEL))
    level_counts_df = profiling.level_counts(train_df, CARD_ATTRIBUTES).select(
        "column_name",
        F.concat(F.lit("count_"), F.coalesce("level_text", F.lit("null"))).alias(
            "measure"
        ),
        F.col("row_count").cast("double").alias("figure"),
    )
    return metrics_df.unionByName(level_counts_df)


def card_key_audit(
    train_df: DataFrame, test_df: DataFrame, history_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Count cards and purchases, grouped by which of the four tables contain the card ID."""
    dfs = {"train": train_df, "test": test_df, "history": history_df, "new": new_df}
    keys_df = union_with_source(
        {name: df.select(CARD_KEY) for name, df in dfs.items()}, "table"
    )
    card_counts_df = (
        drop_missing(keys_df, [CARD_KEY])
        .groupBy(CARD_KEY)
        .agg(*(F.count_if(F.col("table") == name).alias(name) for name in dfs))
    )
    return card_counts_df.groupBy(
        *((F.col(name) > 0).alias(f"in_{name}") for name in dfs)
    ).agg(
        F.count("*").alias("card_count"),
        F.sum("history").alias("history_rows"),
        F.sum("new").alias("new_rows"),
        F.max("history").alias("largest_history"),
        F.min(CARD_KEY).alias("example_card_id"),
    )


def train_test_shift(
    train_df: DataFrame, test_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Measure train/test distribution shift in card attributes and active month counts."""
    lag_counts_df = aggregate_by_spec(
        history_df, [CARD_KEY], distinct_count_spec("month_lag")
    )
    active_months_df = lag_counts_df.toDF(CARD_KEY, "active_months")
    dfs = {
        name: left_join(cards_df, active_months_df, CARD_KEY).fillna(
            {"active_months": 0}
        )
        for name, cards_df in {"train": train_df, "test": test_df}.items()
    }
    return (
        profiling.distribution_shift(dfs, [*CARD_ATTRIBUTES, "active_months"])
        .withColumn("level_text", F.col("level_text").cast("bigint"))
        .withColumnRenamed("level_text", "level_value")
    )
