"""Row-level purchase and card transformations: cleaning, date parts, encoding and downcasting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions import parsing, temporal
from cardloom.operators import cleaning, encoding, level_means
from cardloom.operators.folds import FOLD_COLUMN
from cardloom.operators.stacking import union_with_source
from cardloom.plans import cards, encodings, prepared_logs, purchases
from cardloom.plans.cards import ACTIVATION_COLUMN, CARD_SET, OUTLIER_COLUMN
from cardloom.plans.presets import (
    AS_OF,
    CARD_ATTRIBUTES,
    CATEGORY_LEVELS,
    FILL_DEFAULTS,
    FLAG_COLUMNS,
)
from cardloom.plans.purchases import LOG_NAME
from cardloom.queries.shared import load_combined_logs
from cardloom.schemas import CARD_KEY
from cardloom.sources.tables import InputFolder
from cardloom.workspace import new_work_folder

FITTED_CATEGORIES = ["category_2", "category_3", "state_id", "subsector_id"]
ATTRIBUTE_RATES = [f"{name}_rate" for name in CARD_ATTRIBUTES]


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and encode both logs, then write the authorized, declined and new segments."""
    inputs = InputFolder(spark, data_dir)
    folder = new_work_folder(spark, "segments")
    return purchases.write_segments(inputs.history(), inputs.new(), folder)


def binarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the Y/N flags in both logs to 1/0."""
    return cleaning.binarize(load_combined_logs(spark, data_dir), FLAG_COLUMNS)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing categories and merchants in both logs with default values."""
    return cleaning.fill_defaults(load_combined_logs(spark, data_dir), FILL_DEFAULTS)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode both logs using the predefined category levels."""
    return encoding.one_hot(load_combined_logs(spark, data_dir), CATEGORY_LEVELS)


def split_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history log into authorized and declined segments."""
    history_df = cleaning.nans_to_nulls(InputFolder(spark, data_dir).history())
    flag_column = "authorized_flag"
    authorized_df, declined_df = cleaning.split_by_flag(
        cleaning.binarize(history_df, [flag_column]), flag_column
    )
    return union_with_source(
        {"authorized": authorized_df, "declined": declined_df}, "segment"
    )


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag train cards whose loyalty score is an outlier."""
    return cards.with_outliers(InputFolder(spark, data_dir).train()).select(
        CARD_KEY, OUTLIER_COLUMN
    )


def parse_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each train card's raw activation string and its parsed date."""
    activated_on = parsing.parse_date(F.col(ACTIVATION_COLUMN)).alias("activated_on")
    return (
        InputFolder(spark, data_dir)
        .train()
        .select(CARD_KEY, ACTIVATION_COLUMN, activated_on)
    )


def calendar_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the calendar fields and age of each purchase in both logs."""
    transactions_df = load_combined_logs(spark, data_dir).select(
        LOG_NAME, CARD_KEY, "purchase_date", "month_lag"
    )
    purchase_time = F.col("purchase_date")
    return purchases.with_calendar(transactions_df).withColumns(
        {
            "elapsed_days": temporal.elapsed_days(
                purchase_time, temporal.timestamp_ntz_literal(AS_OF)
            ),
            "month_diff": temporal.month_diff(purchase_time, F.col("month_lag"), AS_OF),
        }
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month, ISO week, day of week and hour of each purchase."""
    return _calendar_fields(
        spark, data_dir, "year", "month", "weekofyear", "dayofweek", "hour"
    )


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag purchases made on a weekend."""
    return _calendar_fields(spark, data_dir, "weekend")


def elapsed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of each purchase in whole days."""
    return _calendar_fields(spark, data_dir, "elapsed_days")


def month_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of each purchase in 30-day periods, offset by its month lag."""
    return _calendar_fields(spark, data_dir, "month_lag", "month_diff")


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each purchase timestamp to Unix epoch seconds."""
    purchase_epoch = temporal.epoch_seconds(F.col("purchase_date")).alias(
        "purchase_epoch"
    )
    return load_combined_logs(spark, data_dir).select(
        LOG_NAME, CARD_KEY, "purchase_date", purchase_epoch
    )


def one_hot_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode and write both logs, using category levels fitted on the history log.

    Return the number of ones in each indicator column.
    """
    logs = InputFolder(spark, data_dir).logs()
    folder = new_work_folder(spark, "encoded-logs")
    return prepared_logs.encode_logs(logs, FITTED_CATEGORIES, folder)


def prepare_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare both logs, apply the saved levels to late-arriving data and summarize all three."""
    inputs = InputFolder(spark, data_dir)
    folder = new_work_folder(spark, "prepared-logs")
    prepared_logs.prepare_logs(inputs.history(), inputs.new(), folder)
    prepared_logs.prepare_incremental_log(inputs.late(), folder, "late")
    return prepared_logs.describe_prepared(spark, folder, ["history", "new", "late"])


def group_mean_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the mean amount per category level to each purchase, computed within its log."""
    category_columns = list(CATEGORY_LEVELS)
    transactions_df = load_combined_logs(spark, data_dir).select(
        LOG_NAME, CARD_KEY, "purchase_date", *category_columns, "purchase_amount"
    )
    return level_means.group_mean_transform(
        transactions_df, category_columns, "purchase_amount", [LOG_NAME]
    )


def downcast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both logs downcast to the smallest numeric types and report the savings per column."""
    logs = InputFolder(spark, data_dir).logs()
    return prepared_logs.downcast_logs(logs, new_work_folder(spark, "narrow-logs"))


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target encode the three card attributes with their outlier rates in the training set."""
    inputs = InputFolder(spark, data_dir)
    rates_df = encodings.attribute_rates(inputs.train(), inputs.test())
    return rates_df.select(CARD_SET, CARD_KEY, *CARD_ATTRIBUTES, *ATTRIBUTE_RATES)


def out_of_fold_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target encode the card attributes, excluding each train card's own fold to avoid leakage."""
    inputs = InputFolder(spark, data_dir)
    rates_df = encodings.out_of_fold_attribute_rates(inputs.train(), inputs.test())
    return rates_df.select(
        CARD_SET,
        CARD_KEY,
        *CARD_ATTRIBUTES,
        OUTLIER_COLUMN,
        FOLD_COLUMN,
        *ATTRIBUTE_RATES,
    )


def merchant_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outlier rate among the other customers of each card's merchants."""
    inputs = InputFolder(spark, data_dir)
    return encodings.merchant_rates(inputs.train(), inputs.test(), inputs.history())


def _calendar_fields(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    transactions_df = calendar_transactions(spark, data_dir)
    return transactions_df.select(LOG_NAME, CARD_KEY, "purchase_date", *fields)
