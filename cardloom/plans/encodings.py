"""Target-encoded card features based on the outlier rates of similar cards."""

from pyspark.sql import DataFrame

from cardloom.operators import level_means
from cardloom.operators.aggregation import aggregate_by_spec
from cardloom.operators.joins import left_join
from cardloom.plans.cards import (
    CARD_SET,
    OUTLIER_COLUMN,
    union_card_sets,
    with_folds,
    with_outliers,
)
from cardloom.plans.presets import CARD_ATTRIBUTES, FOLDS
from cardloom.schemas import CARD_KEY


def attribute_rates(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Target-encode the attributes of all cards using outlier rates from the train set."""
    cards_df = union_card_sets(train_df, test_df)
    return level_means.target_encode(
        cards_df, with_outliers(train_df), CARD_ATTRIBUTES, OUTLIER_COLUMN
    )


def out_of_fold_attribute_rates(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Target-encode like `attribute_rates`, excluding each train card's own fold from its rates."""
    cards_df = union_card_sets(with_folds(train_df), test_df)
    return level_means.out_of_fold_target_encode(
        cards_df, CARD_ATTRIBUTES, OUTLIER_COLUMN, FOLDS
    )


def merchant_rates(
    train_df: DataFrame, test_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Compute the mean and max leave-one-out outlier rate across each card's merchants."""
    rates_df = level_means.leave_one_out_rates(
        history_df, with_outliers(train_df), CARD_KEY, "merchant_id", OUTLIER_COLUMN
    )
    card_stats_df = aggregate_by_spec(
        rates_df,
        [CARD_KEY],
        {"rate": ["count", "mean", "max"]},
        size_as="merchant_count",
    ).withColumnRenamed("rate_count", "rated_count")
    return (
        left_join(union_card_sets(train_df, test_df), card_stats_df, CARD_KEY)
        .select(CARD_SET, *card_stats_df.columns)
        .fillna({"merchant_count": 0, "rated_count": 0})
    )
