"""Queries that aggregate the logs into card, merchant and user features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.temporal import (
    extract_calendar_parts,
    elapsed_seconds,
    is_weekend,
)
from cardloom.operators import aggregation, cleaning, joins, statistics, two_level
from cardloom.operators.stacking import union_all
from cardloom.operators.statistics import Statistic
from cardloom.plans import backfill, cards, habits, purchases, spending
from cardloom.plans.cards import CARD_SET
from cardloom.plans.presets import AS_OF, FLAG_COLUMNS, MONTHLY_MEASURES, ROW_COUNT
from cardloom.plans.purchases import LOG_NAME
from cardloom.queries.shared import load_combined_logs
from cardloom.schemas import CARD_KEY
from cardloom.sources.tables import InputFolder

LOG_CARD_KEY = [LOG_NAME, CARD_KEY]
BACKFILL_MONTHS = 12


def transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 48 card features from authorized, declined and new purchases, after imputation."""
    return spending.transaction_profile(**InputFolder(spark, data_dir).logs())


def transaction_profile_lite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 38-feature lite version of `transaction_profile`, without imputation."""
    return spending.transaction_profile_lite(**InputFolder(spark, data_dir).logs())


def period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the amounts and installments of approved purchases by card and month."""
    return spending.monthly_stats(InputFolder(spark, data_dir).history())


def period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average and variability of each card's monthly spending."""
    return two_level.period_profile(period_stats(spark, data_dir), CARD_KEY)


def successive_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how each card's mean purchase amount varies across merchants."""
    history_df = InputFolder(spark, data_dir).history()
    return two_level.successive_aggregates(
        history_df,
        CARD_KEY,
        "merchant_id",
        "purchase_amount",
        groups_as="merchant_count",
    )


def successive_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how each card's new purchases vary by category flag, installments and city."""
    return spending.new_purchase_aggregates(InputFolder(spark, data_dir).new())


def approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's approved count, declined count and approval rate in the history log."""
    history_df = cleaning.binarize(InputFolder(spark, data_dir).history(), FLAG_COLUMNS)
    declined_count = Statistic("declined", lambda flag: F.count_if(flag == 0))
    spec = {"authorized_flag": ["sum", declined_count, "mean"]}
    return aggregation.aggregate_by_spec(
        history_df, [CARD_KEY], spec, ROW_COUNT
    ).withColumnsRenamed(
        {
            "authorized_flag_sum": "approved_count",
            "authorized_flag_declined": "declined_count",
        }
    )


def feature_set_1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 187 spending features for all train and test cards."""
    inputs = InputFolder(spark, data_dir)
    tables = spending.feature_parts(inputs.history(), inputs.new())
    return joins.merge_features(_card_keys(inputs), tables.values(), CARD_KEY)


def calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-card features for when and where purchases occur in each log."""
    return habits.build_calendar_profile(**InputFolder(spark, data_dir).logs())


def recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's active span, purchase interval and recency in days from history."""
    return habits.recency_features(
        habits.aggregate_activity(InputFolder(spark, data_dir).history())
    )


def card_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's first-purchase delay, active span, purchase interval and recency.

    Metrics are computed per log and returned with the totals across both logs.
    """
    inputs = InputFolder(spark, data_dir)
    activity_by_log = {
        name: habits.aggregate_activity(log_df)
        for name, log_df in inputs.logs().items()
    }
    metrics = ["card_id_size", "first_buy"]
    metrics += [f"purchase_date_{name}" for name in ("diff", "average", "uptonow")]
    return habits.card_lifecycle(_load_cards(inputs), activity_by_log).select(
        CARD_SET,
        CARD_KEY,
        *(
            prefix + metric
            for prefix in habits.LOG_PREFIXES.values()
            for metric in metrics
        ),
        *habits.cross_source_totals(),
    )


def first_buy_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from card activation to the first purchase in each log."""
    return card_lifecycle(spark, data_dir).select(
        CARD_SET, CARD_KEY, *habits.first_buy_delay()
    )


def cross_source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum purchase counts and amounts across both logs, for cards that appear in both."""
    return card_lifecycle(spark, data_dir).select(
        CARD_SET, CARD_KEY, *habits.cross_source_totals()
    )


def feature_set_2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 83 calendar, recency and outlier-rate features for all train and test cards."""
    inputs = InputFolder(spark, data_dir)
    return habits.feature_set_2(_load_cards(inputs), inputs.train(), **inputs.logs())


def feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time card features as of the start of each of the last twelve months."""
    cutoffs = backfill.month_starts(AS_OF, BACKFILL_MONTHS)
    return backfill.feature_backfill(InputFolder(spark, data_dir).history(), cutoffs)


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's share of approved purchases by merchant category."""
    approved_df = purchases.filter_approved(InputFolder(spark, data_dir).history())
    return aggregation.category_shares(
        approved_df, CARD_KEY, "merchant_category_id", ROW_COUNT
    )


def custom_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by card with built-in statistics and three custom ones: ptp, median and mode."""
    value_range = Statistic("ptp", lambda value: F.max(value) - F.min(value))
    spec = {
        "purchase_date": statistics.TIME_SPAN,
        "purchase_amount": [
            "mean",
            value_range,
            statistics.quantile(0.5, name="median"),
        ],
        "merchant_id": [statistics.most_frequent(name="mode")],
    }
    return aggregation.aggregate_by_spec(
        InputFolder(spark, data_dir).history(), [CARD_KEY], spec
    )


def merchant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both logs into one feature row per merchant."""
    transactions_df = cleaning.binarize(
        union_all(InputFolder(spark, data_dir).logs().values()), FLAG_COLUMNS
    )
    spec = {
        **purchases.distinct_count_spec(CARD_KEY, "city_id", "merchant_category_id"),
        **dict.fromkeys(FLAG_COLUMNS, ["mean"]),
        "purchase_amount": ["sum", "mean", "max", "min", "std"],
        "installments": ["mean", "max"],
        "purchase_date": ["min", "max"],
    }
    return aggregation.aggregate_by_spec(
        transactions_df, ["merchant_id"], spec, ROW_COUNT
    )


def event_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-user features from `events`, reusing the card aggregations on another schema."""
    key, event_time = "user_id", F.col("ts")
    events_df = InputFolder(spark, data_dir).parquet("events")
    events_df = events_df.withColumns(
        {
            "hour": extract_calendar_parts(event_time)["hour"],
            "weekend": is_weekend(event_time),
            "day": F.to_date(event_time),
        }
    )
    spec = {
        "event_type": ["nunique"],
        "hour": [statistics.SMALL_NUNIQUE],
        "weekend": ["mean"],
        "value": ["sum", "mean", "max", "min", "std"],
        "ts": [Statistic("ptp", lambda ts: elapsed_seconds(F.min(ts), F.max(ts)))],
    }
    daily_counts_df = aggregation.group_size(events_df, [key, "day"], "daily_count")
    two_level_tables = [
        aggregation.aggregate_by_spec(
            daily_counts_df, [key], {"daily_count": ["mean", "std"]}
        ),
        two_level.successive_aggregates(
            events_df, key, "event_type", "value", ["mean", "std"]
        ),
    ]
    profile_df = aggregation.aggregate_by_spec(events_df, [key], spec, "events_count")
    return joins.merge_features(profile_df, two_level_tables, key)


def aggregate_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an aggregation spec to transactions grouped by a composite key: city and subsector."""
    spec = {
        CARD_KEY: ["size", "nunique"],
        "merchant_id": ["nunique"],
        "purchase_amount": ["sum", "mean", "var"],
        "installments": ["max", "ptp"],
    }
    transactions_df = load_combined_logs(spark, data_dir)
    return aggregation.aggregate_by_spec(
        transactions_df, ["city_id", "subsector_id"], spec
    )


def group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by log and card."""
    return aggregation.group_size(
        load_combined_logs(spark, data_dir), LOG_CARD_KEY, ROW_COUNT
    )


def group_nunique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct merchants, merchant categories and locations by log and card."""
    transactions_df = load_combined_logs(spark, data_dir)
    return aggregation.group_nunique(
        transactions_df, LOG_CARD_KEY, spending.MERCHANT_COLUMNS
    )


def group_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of amounts and installments by log and card."""
    transactions_df = load_combined_logs(spark, data_dir)
    return aggregation.group_moments(transactions_df, LOG_CARD_KEY, MONTHLY_MEASURES)


def flag_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approval rate by log and card."""
    transactions_df = cleaning.binarize(
        load_combined_logs(spark, data_dir), FLAG_COLUMNS
    )
    return aggregation.flag_rate(transactions_df, LOG_CARD_KEY, "authorized_flag")


def time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and range of purchase times by log and card, in epoch seconds."""
    return aggregation.time_span(
        load_combined_logs(spark, data_dir), LOG_CARD_KEY, "purchase_date"
    )


def prefix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate card activity in the new log, prefixing columns to avoid collisions with history."""
    activity_df = habits.aggregate_activity(InputFolder(spark, data_dir).new())
    return cleaning.prefix_columns(activity_df, "new_", [CARD_KEY])


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join all cards to their activity in the new log, leaving nulls for unmatched cards."""
    keys_df = _card_keys(InputFolder(spark, data_dir))
    return joins.left_join(keys_df, prefix_columns(spark, data_dir), CARD_KEY)


def merge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all cards to their approval rate, monthly profile and new-purchase features."""
    queries = (approval_rate, period_profile, successive_bundle)
    tables = [query(spark, data_dir) for query in queries]
    return joins.merge_features(
        _card_keys(InputFolder(spark, data_dir)), tables, CARD_KEY
    )


def _card_keys(inputs: InputFolder) -> DataFrame:
    return cards.union_card_sets(inputs.train(), inputs.test()).select(
        CARD_SET, CARD_KEY
    )


def _load_cards(inputs: InputFolder) -> DataFrame:
    return cards.load_entities(
        cards.union_card_sets(cards.with_outliers(inputs.train()), inputs.test())
    )
