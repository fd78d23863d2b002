"""Row-level transformations for purchase logs. Each also supports streaming DataFrames."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions import temporal
from cardloom.operators.cleaning import binarize, fill_defaults, nans_to_nulls
from cardloom.operators.encoding import one_hot
from cardloom.operators.stacking import union_with_source
from cardloom.operators.statistics import DistinctCount, Spec
from cardloom.plans.presets import (
    AS_OF,
    CATEGORY_LEVELS,
    FILL_DEFAULTS,
    FLAG_COLUMNS,
    COMMON_CODE_RANGES,
)
from cardloom.sources.tables import write_partitioned

LOG_NAME = "log_name"


def union_logs(history: DataFrame, new: DataFrame) -> DataFrame:
    """Union both logs with a `log_name` source column, and convert NaN to null."""
    return nans_to_nulls(union_with_source({"history": history, "new": new}, LOG_NAME))


def impute_missing(log_df: DataFrame) -> DataFrame:
    """Fill missing categories and merchant IDs with their defaults."""
    return fill_defaults(log_df, FILL_DEFAULTS)


def filter_approved(log_df: DataFrame) -> DataFrame:
    """Filter a raw log to approved purchases. The predicate is pushed down to the file scan."""
    return log_df.filter(F.col("authorized_flag") == "Y")


def clean(log_df: DataFrame, as_of: date = AS_OF, impute: bool = True) -> DataFrame:
    """Convert flags to 1/0, optionally impute categories and merchant IDs, and add `month_diff`."""
    cleaned = binarize(
        nans_to_nulls(impute_missing(log_df) if impute else log_df), FLAG_COLUMNS
    )
    month_diff = temporal.month_diff(F.col("purchase_date"), F.col("month_lag"), as_of)
    return cleaned.withColumn("month_diff", month_diff)


def encode(cleaned: DataFrame) -> DataFrame:
    """One-hot encode the categories, and add the purchase month and epoch seconds."""
    purchase_date = F.col("purchase_date")
    return one_hot(cleaned, CATEGORY_LEVELS).withColumns(
        {
            "purchase_month": F.month(purchase_date).cast("bigint"),
            "purchase_epoch": temporal.epoch_seconds(purchase_date),
        }
    )


def with_segment(history: DataFrame) -> DataFrame:
    """Prepend a `segment` column (authorized, declined or unknown) to the raw history."""
    flag = F.col("authorized_flag")
    segment = (
        F.when(flag == "Y", "authorized")
        .when(flag == "N", "declined")
        .otherwise("unknown")
    )
    return history.select(segment.alias("segment"), "*")


def segment_logs(
    history: DataFrame, new: DataFrame, as_of: date = AS_OF, impute: bool = True
) -> DataFrame:
    """Union, clean and encode both logs, setting `segment` to authorized, declined or new.

    History rows with an unknown approval status are dropped.
    """
    segmented_history = with_segment(
        history.filter(F.col("authorized_flag").isin("Y", "N"))
    )
    combined_df = segmented_history.unionByName(new.withColumn("segment", F.lit("new")))
    return encode(clean(combined_df, as_of, impute))


def write_segments(
    history: DataFrame, new: DataFrame, path: str, as_of: date = AS_OF
) -> DataFrame:
    """Write both logs to a new table partitioned by `segment`, and return the stored table."""
    return write_partitioned(segment_logs(history, new, as_of), path, "segment")


def with_month(log_df: DataFrame) -> DataFrame:
    """Add `month_start`, the first day of the purchase's calendar month."""
    return log_df.withColumn(
        "month_start", temporal.month_start(F.col("purchase_date"))
    )


def with_calendar(log_df: DataFrame) -> DataFrame:
    """Add the purchase's `year`, `month`, `weekofyear`, `dayofweek`, `hour` and `weekend`."""
    timestamp = F.col("purchase_date")
    return log_df.withColumns(
        {
            **temporal.extract_calendar_parts(timestamp),
            "weekend": temporal.is_weekend(timestamp),
        }
    )


def distinct_count_spec(*fields: str) -> Spec:
    """Build an aggregation spec that counts the distinct values of the given purchase fields."""
    return {
        field: [DistinctCount(usual=COMMON_CODE_RANGES.get(field, range(0)))]
        for field in fields
    }
