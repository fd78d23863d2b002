"""Shuffled, balanced k-fold assignment that is deterministic given the keys and a seed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.names import column
from cardloom.operators.ranking import with_row_number

FOLD_COLUMN = "fold"


def kfold(df: DataFrame, key: str, num_folds: int, seed: int) -> DataFrame:
    """Add a `fold` from 1 to `num_folds`. Sizes differ by at most one, with larger folds first."""
    return stratified_kfold(df, key, [], num_folds, seed)


def stratified_kfold(
    df: DataFrame, key: str, strata_cols: Sequence[str], num_folds: int, seed: int
) -> DataFrame:
    """Add a `fold` column. Fold sizes differ by at most one, overall and within each stratum.

    Rows are sorted by stratum and a seeded hash of their unique key, then assigned round-robin.
    """
    if num_folds < 2:
        raise ValueError(f"at least 2 folds are needed, not {num_folds}")
    hashed_df = df.withColumn(
        "_draw", F.md5(F.concat(F.lit(f"{seed}:"), column(key).cast("string")))
    )
    order_by = [*map(column, strata_cols), "_draw", column(key)]
    return (
        with_row_number(hashed_df, order_by, FOLD_COLUMN)
        .withColumn(FOLD_COLUMN, (F.col(FOLD_COLUMN) - 1) % num_folds + 1)
        .drop("_draw")
    )
