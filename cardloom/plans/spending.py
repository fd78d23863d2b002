"""Feature set 1: 187 spending features per card (157 in the lite variant), across six tables."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from cardloom.operators import two_level
from cardloom.operators.aggregation import aggregate_by_spec, flag_rate
from cardloom.operators.cleaning import binarize, prefix_columns
from cardloom.operators.encoding import build_indicators
from cardloom.operators.statistics import FLAG_MEAN, FLAG_STD, TIME_SPAN, Spec
from cardloom.plans import purchases
from cardloom.plans.history_summary import (
    PROFILE_TABLES,
    HistorySummary,
    split_profiles,
)
from cardloom.plans.presets import (
    AS_OF,
    CATEGORY_LEVELS,
    FLAG_COLUMNS,
    MONTHLY_MEASURES,
    ROW_COUNT,
)
from cardloom.schemas import CARD_KEY
from cardloom.sources.feature_folder import (
    FeatureBuild,
    TableGroups,
    write_table_groups,
)
from cardloom.workspace import checkpoint

INDICATORS = [indicator.name for indicator in build_indicators(CATEGORY_LEVELS)]
MERCHANT_COLUMNS = (
    "merchant_id",
    "merchant_category_id",
    "state_id",
    "city_id",
    "subsector_id",
)

_OVERVIEW_TABLES = ("auth_mean", "final_group")
_NEW_TABLES = ("new", "additional_fields")

# Aggregation spec for the card profile, in output column order.
PROFILE_SPEC = {
    "category_1": ["sum", FLAG_MEAN, FLAG_STD],
    **dict.fromkeys(INDICATORS, [FLAG_MEAN, FLAG_STD]),
    **purchases.distinct_count_spec(*MERCHANT_COLUMNS),
    "purchase_amount": ["sum", "mean", "max", "min", "std"],
    "installments": ["sum", "mean", "max", "min", "std"],
    "purchase_month": ["mean", "max", "min", "std"],
    "purchase_date": TIME_SPAN,
    "month_lag": ["mean", "max", "min", "std"],
    "month_diff": ["mean", "std"],
}

# The lite profile omits the standard deviations of the categories and of `month_diff`.
LITE_PROFILE_SPEC = {
    **PROFILE_SPEC,
    "category_1": ["sum", FLAG_MEAN],
    **dict.fromkeys(INDICATORS, [FLAG_MEAN]),
    "month_diff": ["mean"],
}

# (grouping column, measure) pairs for the two-level aggregations of new purchases.
SUCCESSIVE_PAIRS = (
    ("category_1", "purchase_amount"),
    ("installments", "purchase_amount"),
    ("city_id", "purchase_amount"),
    ("category_1", "installments"),
)


@dataclass(frozen=True)
class FeatureConfig:
    """Feature settings: the profile's aggregation spec, whether to impute, and the reference date."""

    spec: Spec
    impute: bool
    as_of: date = AS_OF

    def prepare(self, log_df: DataFrame) -> DataFrame:
        """Clean and encode a raw log using this configuration."""
        return purchases.encode(purchases.clean(log_df, self.as_of, self.impute))


FULL_CONFIG = FeatureConfig(PROFILE_SPEC, impute=True)
LITE_CONFIG = FeatureConfig(LITE_PROFILE_SPEC, impute=False)


def transaction_profile(
    history: DataFrame, new: DataFrame, recipe: FeatureConfig = FULL_CONFIG
) -> DataFrame:
    """Compute counts, proportions, moments and time spans per `segment` and card."""
    segmented_df = purchases.segment_logs(history, new, recipe.as_of, recipe.impute)
    return aggregate_by_spec(
        segmented_df, ["segment", CARD_KEY], recipe.spec, ROW_COUNT
    )


def transaction_profile_lite(history: DataFrame, new: DataFrame) -> DataFrame:
    """Compute the lite profile, without imputing missing categories or merchant IDs."""
    return transaction_profile(history, new, LITE_CONFIG)


def monthly_stats(history: DataFrame) -> DataFrame:
    """Aggregate amounts and installments of approved purchases per card and `month_lag`."""
    approved = purchases.filter_approved(history)
    return two_level.period_stats(approved, CARD_KEY, "month_lag", MONTHLY_MEASURES)


def new_purchase_aggregates(new: DataFrame) -> DataFrame:
    """Compute the 16 two-level features for cards that have a new purchase with non-null `category_1`."""
    return two_level.multi_successive_aggregates(
        binarize(new, FLAG_COLUMNS), CARD_KEY, SUCCESSIVE_PAIRS
    )


def history_features(
    history: DataFrame, recipe: FeatureConfig = FULL_CONFIG
) -> DataFrame:
    """Compute all history features in two scans. Here the `hist_` prefix means declined purchases."""
    return HistorySummary(recipe.spec).features_of(recipe.prepare(history))


def profile_tables(
    history: DataFrame, recipe: FeatureConfig = FULL_CONFIG
) -> dict[str, DataFrame]:
    """Compute the approved and declined purchase profiles once, and split them into two tables."""
    profiles = HistorySummary(recipe.spec).profiles_of(recipe.prepare(history))
    return split_profiles(checkpoint(profiles))


def overview_tables(
    history: DataFrame, recipe: FeatureConfig = FULL_CONFIG
) -> dict[str, DataFrame]:
    """Build the approval rate and monthly feature tables. Each scans only the columns it needs."""
    prepared_df = recipe.prepare(history)
    monthly_features = HistorySummary(recipe.spec).monthly_features_of(prepared_df)
    tables = flag_rate(prepared_df, [CARD_KEY], "authorized_flag"), monthly_features
    return dict(zip(_OVERVIEW_TABLES, tables, strict=True))


def history_tables(
    history: DataFrame, recipe: FeatureConfig = FULL_CONFIG
) -> dict[str, DataFrame]:
    """Return the `history_features` columns as four tables, each limited to cards with data for it."""
    return {**profile_tables(history, recipe), **overview_tables(history, recipe)}


def new_tables(
    new: DataFrame, recipe: FeatureConfig = FULL_CONFIG
) -> dict[str, DataFrame]:
    """Build the two feature tables derived from new purchases."""
    profile = aggregate_by_spec(recipe.prepare(new), [CARD_KEY], recipe.spec, ROW_COUNT)
    tables = prefix_columns(profile, "new_", [CARD_KEY]), new_purchase_aggregates(new)
    return dict(zip(_NEW_TABLES, tables, strict=True))


def feature_parts(
    history: DataFrame, new: DataFrame, recipe: FeatureConfig = FULL_CONFIG
) -> dict[str, DataFrame]:
    """Return the `feature_set_1` features in the same order, as three tables for cheaper joins."""
    from_history = {"from_history": history_features(history, recipe)}
    return dict(sorted({**from_history, **new_tables(new, recipe)}.items()))


def feature_set_1(
    history: DataFrame, new: DataFrame, recipe: FeatureConfig = FULL_CONFIG
) -> dict[str, DataFrame]:
    """Return all six feature tables sorted by name, matching the feature folder's listing order."""
    return dict(
        sorted({**history_tables(history, recipe), **new_tables(new, recipe)}.items())
    )


def table_groups(
    history: DataFrame, new: DataFrame, recipe: FeatureConfig = FULL_CONFIG
) -> TableGroups:
    """Return lazy builders for the `feature_set_1` tables, grouped by shared computation."""
    return {
        PROFILE_TABLES: lambda: profile_tables(history, recipe),
        _OVERVIEW_TABLES: lambda: overview_tables(history, recipe),
        _NEW_TABLES: lambda: new_tables(new, recipe),
    }


def build_feature_folder(
    history: DataFrame,
    new: DataFrame,
    folder: str,
    as_of: date = AS_OF,
    file_format: str = "parquet",
    resume: bool = False,
) -> FeatureBuild:
    """Write the six tables to a feature folder. With `resume`, skip tables that are already complete."""
    spark = history.sparkSession
    groups = table_groups(history, new, replace(FULL_CONFIG, as_of=as_of))
    return write_table_groups(
        spark, groups, folder, file_format, {"as_of": str(as_of)}, resume
    )
