"""Feature set 2: calendar, merchant, recency and time-since-activation features per card."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.temporal import (
    extract_calendar_parts,
    elapsed_days,
    epoch_seconds,
    timestamp_ntz_literal,
)
from cardloom.operators.aggregation import aggregate_by_spec
from cardloom.operators.cleaning import prefix_columns
from cardloom.operators.joins import RowFilter, merge_features
from cardloom.operators.level_means import group_mean_transform, target_encode
from cardloom.operators.statistics import FLAG_MEAN, SMALL_NUNIQUE
from cardloom.plans import purchases
from cardloom.plans.cards import (
    ACTIVATION_COLUMN,
    CARD_SET,
    OUTLIER_COLUMN,
    union_card_sets,
    load_entities,
    with_outliers,
)
from cardloom.plans.presets import AS_OF, CARD_ATTRIBUTES, CATEGORY_LEVELS
from cardloom.plans.purchases import LOG_NAME
from cardloom.schemas import CARD_KEY, LABEL
from cardloom.workspace import checkpoint

# Table name in the feature folder. The prefix avoids column name collisions with feature set 1.
TABLE_NAME = "habits"
TABLE_PREFIX = "set_2_"

# Unlike in feature set 1, `hist_` covers all historical purchases, regardless of approval.
LOG_PREFIXES = {"history": "hist_", "new": "new_hist_"}

# Aggregation spec for the calendar profile, in output column order.
CALENDAR_SPEC = {
    **dict.fromkeys(("month", "hour", "weekofyear", "dayofweek"), [SMALL_NUNIQUE]),
    **purchases.distinct_count_spec(
        "year", "subsector_id", "merchant_id", "merchant_category_id"
    ),
    "purchase_amount": ["sum", "max", "min", "mean", "var"],
    "installments": ["sum", "max", "min", "mean", "var"],
    "purchase_date": ["max", "min"],
    "month_lag": ["max", "min", "mean", "var"],
    "month_diff": ["mean"],
    **dict.fromkeys(("authorized_flag", "weekend", "category_1"), ["sum", FLAG_MEAN]),
    CARD_KEY: ["size"],
    "category_2_mean": ["mean"],
    "category_3_mean": ["mean"],
}

# Subset of the calendar profile required for the card lifecycle features.
ACTIVITY_SPEC = {
    "purchase_amount": ["sum"],
    "purchase_date": ["max", "min"],
    CARD_KEY: ["size"],
}

# New purchases are nearly all approved, so their approval statistics are omitted.
HISTORY_ONLY = ("authorized_flag_sum", "authorized_flag_mean")


def build_calendar_profile(
    history: DataFrame,
    new: DataFrame,
    as_of: date = AS_OF,
    sift: RowFilter | None = None,
) -> DataFrame:
    """Aggregate calendar distinct counts, moments, flag rates and category means per log and card.

    `sift` optionally filters out unneeded cards. The mean amount per category is still computed
    over all purchases.
    """
    logs = purchases.clean(purchases.union_logs(history, new), as_of)
    with_means = group_mean_transform(
        logs, list(CATEGORY_LEVELS), "purchase_amount", [LOG_NAME]
    )
    calendar_df = purchases.with_calendar(sift(with_means) if sift else with_means)
    is_history = F.col(LOG_NAME) == "history"
    return aggregate_by_spec(
        calendar_df, [LOG_NAME, CARD_KEY], CALENDAR_SPEC
    ).withColumns({name: F.when(is_history, F.col(name)) for name in HISTORY_ONLY})


def aggregate_activity(log_df: DataFrame) -> DataFrame:
    """Compute the total amount, last and first purchase dates and row count per card in one log."""
    return aggregate_by_spec(log_df, [CARD_KEY], ACTIVITY_SPEC)


def recency_features(profile: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Add the purchase date span in days, the span per purchase, and days since the last purchase."""
    first_purchase = F.col("purchase_date_min")
    last_purchase = F.col("purchase_date_max")
    span_days = elapsed_days(first_purchase, last_purchase)
    return profile.withColumns(
        {
            "purchase_date_diff": span_days,
            "purchase_date_average": span_days / F.col("card_id_size"),
            "purchase_date_uptonow": elapsed_days(
                last_purchase, timestamp_ntz_literal(as_of)
            ),
        }
    )


def first_buy_delay() -> dict[str, Column]:
    """Return per-log expressions for days from activation to first purchase, which can be negative."""
    return {
        f"{prefix}first_buy": elapsed_days(
            F.col(ACTIVATION_COLUMN), F.col(f"{prefix}purchase_date_min")
        )
        for prefix in LOG_PREFIXES.values()
    }


def cross_source_totals() -> dict[str, Column]:
    """Sum row counts and amounts across both logs. Totals are null unless the card is in both."""
    history_prefix, new_prefix = LOG_PREFIXES.values()
    source_columns = {
        "card_id_total": "card_id_size",
        "purchase_amount_total": "purchase_amount_sum",
    }
    return {
        total: F.col(history_prefix + name) + F.col(new_prefix + name)
        for total, name in source_columns.items()
    }


def card_lifecycle(
    cards: DataFrame, profiles: Mapping[str, DataFrame], as_of: date = AS_OF
) -> DataFrame:
    """Join each log's profile to the loaded cards and add recency, first-purchase delays and totals.

    Each profile must include the columns produced by `aggregate_activity`.
    """
    tables = [
        prefix_columns(recency_features(profiles[log_name], as_of), prefix, [CARD_KEY])
        for log_name, prefix in LOG_PREFIXES.items()
    ]
    merged = merge_features(cards, tables, CARD_KEY)
    return merged.withColumns({**first_buy_delay(), **cross_source_totals()})


def feature_set_2(
    cards: DataFrame,
    train: DataFrame,
    history: DataFrame,
    new: DataFrame,
    as_of: date = AS_OF,
    sift: RowFilter | None = None,
) -> DataFrame:
    """Return the loaded cards with 83 features, including card age and attributes.

    Attributes are target-encoded with their outlier rates in `train`. Each training card's own
    label contributes to its encoding, and this leakage makes cross-validation slightly optimistic.
    """
    profile = checkpoint(build_calendar_profile(history, new, as_of, sift))
    profiles = {
        log_name: profile.filter(F.col(LOG_NAME) == log_name).drop(LOG_NAME)
        for log_name in LOG_PREFIXES
    }
    profiles["new"] = profiles["new"].drop(*HISTORY_ONLY)

    encoded = target_encode(
        cards, with_outliers(train), CARD_ATTRIBUTES, OUTLIER_COLUMN, suffix=""
    )
    activation_parts = extract_calendar_parts(F.col(ACTIVATION_COLUMN))
    timestamp_columns = [
        f"{p}purchase_date_{stat}"
        for p in LOG_PREFIXES.values()
        for stat in ("max", "min")
    ]
    return card_lifecycle(encoded, profiles, as_of).withColumns(
        {
            **{
                name: activation_parts[name]
                for name in ("dayofweek", "weekofyear", "month")
            },
            **{name: epoch_seconds(F.col(name)) for name in timestamp_columns},
        }
    )


def feature_table(
    train: DataFrame,
    test: DataFrame,
    history: DataFrame,
    new: DataFrame,
    as_of: date = AS_OF,
    sift: RowFilter | None = None,
) -> DataFrame:
    """Build `feature_set_2` from raw cards for a feature folder, with prefixed columns and no label.

    The features depend on each card's own row, so the table is keyed by `card_set` and `card_id`.
    """
    cards = load_entities(union_card_sets(train, test), as_of)
    features = feature_set_2(cards, train, history, new, as_of, sift).drop(
        ACTIVATION_COLUMN, LABEL
    )
    return prefix_columns(features, TABLE_PREFIX, [CARD_SET, CARD_KEY])
