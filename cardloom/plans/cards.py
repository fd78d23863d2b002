"""Load card tables, flag outliers and assign cross-validation folds."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.parsing import parse_date
from cardloom.operators.cleaning import drop_missing, flag_outliers, nans_to_nulls
from cardloom.operators.folds import stratified_kfold
from cardloom.operators.joins import merge_features
from cardloom.operators.stacking import union_with_source
from cardloom.plans.presets import AS_OF, FOLD_SEED, FOLDS, OUTLIER_THRESHOLD
from cardloom.schemas import CARD_KEY, CARD_SET, LABEL
from cardloom.sources.feature_folder import find_duplicate_keys, scan_feature_dir

logger = logging.getLogger(__name__)

ACTIVATION_COLUMN = "first_active_month"
OUTLIER_COLUMN = "outliers"

# Read card IDs in CSV feature tables as strings, even when they look numeric.
KEY_TYPE = {CARD_KEY: "string"}


def load_entities(cards: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Parse the activation date and add `elapsed_time`, the card's age in days at `as_of`.

    Cards with an unparseable activation date are kept, with the date set to null.
    """
    age_days = F.datediff(
        F.lit(as_of.isoformat()).cast("date"), ACTIVATION_COLUMN
    ).cast("bigint")
    return (
        nans_to_nulls(cards)
        .withColumn(ACTIVATION_COLUMN, parse_date(F.col(ACTIVATION_COLUMN)))
        .withColumn("elapsed_time", age_days)
    )


def with_outliers(train: DataFrame) -> DataFrame:
    """Add an `outliers` flag: 1 for the rare, extremely low loyalty scores, otherwise 0."""
    return flag_outliers(train, LABEL, OUTLIER_THRESHOLD, OUTLIER_COLUMN)


def labelled(train: DataFrame) -> DataFrame:
    """Return the cards that have a loyalty score."""
    return drop_missing(nans_to_nulls(train, [LABEL]), [LABEL])


def with_folds(
    train: DataFrame, stratified: bool = True, folds: int = FOLDS, seed: int = FOLD_SEED
) -> DataFrame:
    """Add `outliers` and `fold` columns. Stratifying distributes outliers evenly across folds."""
    strata = [OUTLIER_COLUMN] if stratified else []
    return stratified_kfold(with_outliers(train), CARD_KEY, strata, folds, seed)


def union_card_sets(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test cards, adding a `card_set` column to identify the split."""
    return union_with_source({"train": train, "test": test}, CARD_SET)


def with_card_set(cards: DataFrame, name: str) -> DataFrame:
    """Add a `card_set` column containing the split name (`train` or `test`)."""
    return union_with_source({name: cards}, CARD_SET)


def filter_card_set(cards: DataFrame, name: str) -> DataFrame:
    """Filter a combined card table to the `train` or `test` split."""
    return cards.filter(F.col(CARD_SET) == name)


def find_invalid_activations(cards: DataFrame) -> DataFrame:
    """Return the raw cards whose activation date is non-null but cannot be parsed."""
    raw_date = F.col(ACTIVATION_COLUMN)
    return cards.filter(raw_date.isNotNull() & parse_date(raw_date).isNull())


def load_cards(
    train: DataFrame, test: DataFrame, as_of: date = AS_OF, strict: bool = False
) -> DataFrame:
    """Union the raw card tables, parse dates, add card ages and flag outliers in the train set.

    Unparseable activation dates log a warning, or raise `ValueError` if `strict` is set.
    """
    cards_df = union_card_sets(with_outliers(train), test)
    example_expr = F.min(F.concat_ws(": ", CARD_KEY, ACTIVATION_COLUMN))
    invalid_count, first = (
        find_invalid_activations(cards_df).agg(F.count("*"), example_expr).first()
    )
    if invalid_count:
        message = f"{invalid_count} cards have an unreadable {ACTIVATION_COLUMN}, such as {first}"
        if strict:
            raise ValueError(message)
        logger.warning(message)
    parsed_df = load_entities(cards_df, as_of)
    first = [CARD_SET, CARD_KEY, ACTIVATION_COLUMN, "elapsed_time"]
    return parsed_df.select(*first, *parsed_df.drop(*first).columns)


def merge_feature_folder(
    cards: DataFrame, folder: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Join every feature table in `folder` to the cards.

    Malformed CSV records are skipped, and duplicate card IDs produce one row per match.
    Both cases are logged.
    """
    declared_types = {**KEY_TYPE, **(column_types or {})}
    feature_dfs = scan_feature_dir(
        cards.sparkSession, folder, declared_types, skip_faulty=True
    )
    duplicates = find_duplicate_keys(feature_dfs, CARD_KEY).groupBy("feature_table")
    for table_name, count, example_id in duplicates.agg(
        F.count("*"), F.min(CARD_KEY)
    ).collect():
        logger.warning(
            "%s lists %d cards more than once, such as %s",
            table_name,
            count,
            example_id,
        )
    return merge_features(cards, feature_dfs.values(), CARD_KEY)
