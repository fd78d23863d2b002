"""Point-in-time card features for backtesting models without look-ahead bias."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.temporal import elapsed_days
from cardloom.operators.backfill import aggregate_as_of
from cardloom.operators.cleaning import binarize
from cardloom.plans.presets import FLAG_COLUMNS, ROW_COUNT
from cardloom.schemas import CARD_KEY

BACKFILL_SPEC = {
    CARD_KEY: ["size"],
    "authorized_flag": ["mean"],
    "purchase_amount": ["sum", "mean", "std"],
    "purchase_date": ["min", "max"],
}


def month_starts(end_date: date, num_months: int) -> list[date]:
    """Return the start dates of `num_months` consecutive months, ending with `end_date`'s month."""
    end = end_date.year * 12 + end_date.month
    return [
        date(month // 12, month % 12 + 1, 1) for month in range(end - num_months, end)
    ]


def feature_backfill(history_df: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute features per cutoff and card from prior purchases only, omitting cards with none."""
    features_df = aggregate_as_of(
        binarize(history_df, FLAG_COLUMNS),
        CARD_KEY,
        "purchase_date",
        cutoffs,
        BACKFILL_SPEC,
        ["merchant_id"],
    )
    first_purchase = F.col("purchase_date_min")
    last_purchase = F.col("purchase_date_max")
    return features_df.select(
        "as_of",
        CARD_KEY,
        F.col("card_id_size").alias(ROW_COUNT),
        "merchant_id_nunique",
        "authorized_flag_mean",
        "purchase_amount_sum",
        "purchase_amount_mean",
        "purchase_amount_std",
        elapsed_days(first_purchase, last_purchase).alias("purchase_date_diff"),
        elapsed_days(last_purchase, F.col("as_of")).alias("purchase_date_uptonow"),
    )
