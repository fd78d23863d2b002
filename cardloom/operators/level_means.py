"""Mean encoding: add to each row the mean of a value column for the row's category level.

A window function would send each level to a single task. Instead, the means for all columns are
aggregated in one scan and joined back, with a broadcast join if small and a salted join otherwise.
No smoothing is applied. A null level, or one with no non-null values, yields a null mean.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.names import column, quoted
from cardloom.operators.cleaning import drop_missing, nans_to_nulls
from cardloom.operators.folds import FOLD_COLUMN
from cardloom.operators.joins import choose_join_strategy, lookup_join
from cardloom.workspace import checkpoint

_NO_FOLD = 0


@dataclass(frozen=True)
class LevelMeans:
    """Checkpointed sums and counts per level, fitted on one DataFrame and applicable to others."""

    totals: DataFrame
    columns: Sequence[str]
    within: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        value_col: str,
        within: Sequence[str] = (),
    ) -> "LevelMeans":
        """Fit the mean of `value_col` per level, separately for each group defined by `within`."""
        return cls(
            checkpoint(_level_totals(df, columns, value_col, within)), columns, within
        )

    def attach(self, df: DataFrame, suffix: str) -> DataFrame:
        """Add `<column><suffix>` for each fitted column. An empty suffix replaces the column."""
        join_fn = choose_join_strategy(self.totals)
        encoded_df = nans_to_nulls(df, self.columns)
        for name in self.columns:
            join_keys = [*self.within, name]
            means_df = drop_missing(self.totals, [name]).select(
                *map(quoted, join_keys), F.try_divide("_sum", "_count").alias("_mean")
            )
            encoded_df = (
                join_fn(encoded_df, means_df, join_keys)
                .withColumn(name + suffix, F.col("_mean"))
                .drop("_mean")
            )
        output_cols = dict.fromkeys(
            [*df.columns, *(name + suffix for name in self.columns)]
        )
        return encoded_df.select(*map(quoted, output_cols))


def group_mean_transform(
    df: DataFrame, columns: Sequence[str], value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add `<column>_mean`, the mean of `value_col` over all rows with the same level."""
    return LevelMeans.fit(df, columns, value_col, within).attach(df, "_mean")


def target_encode(
    df: DataFrame,
    train_df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    suffix: str = "_rate",
) -> DataFrame:
    """Encode each level as its mean label in `train_df`, which includes a training row's own label."""
    return LevelMeans.fit(train_df, columns, label_col).attach(df, suffix)


def out_of_fold_target_encode(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    num_folds: int,
    suffix: str = "_rate",
) -> DataFrame:
    """Encode each level as its mean label in the other folds.

    Rows with a null `fold` do not contribute to any mean and are encoded using all folds.
    """
    fold_totals_df = _level_totals(
        drop_missing(df, [FOLD_COLUMN]), columns, label_col, [FOLD_COLUMN]
    )
    other_folds = F.array_remove(
        F.sequence(F.lit(_NO_FOLD), F.lit(num_folds)), F.col(FOLD_COLUMN).cast("int")
    )
    oof_totals_df = (
        fold_totals_df.withColumn("_viewer", F.explode(other_folds))
        .groupBy("_viewer", *map(quoted, columns))
        .agg(F.sum("_sum").alias("_sum"), F.sum("_count").alias("_count"))
    )
    keyed_df = df.withColumn(
        "_viewer", F.coalesce(FOLD_COLUMN, F.lit(_NO_FOLD)).cast("int")
    )
    means = LevelMeans(checkpoint(oof_totals_df), columns, ["_viewer"])
    return means.attach(keyed_df, suffix).drop("_viewer")


def leave_one_out_rates(
    memberships_df: DataFrame,
    labels_df: DataFrame,
    key: str,
    group_col: str,
    label_col: str,
) -> DataFrame:
    """Compute `rate`, the mean label of the group's other keys, per distinct (key, group) pair.

    `labels_df` must have one row per key. Each key's own label is subtracted from its group's
    totals, which avoids a self-join of the group's members.
    """
    pairs_df = checkpoint(
        drop_missing(memberships_df.select(key, group_col), [key, group_col]).distinct()
    )
    labelled_df = checkpoint(
        lookup_join(pairs_df, labels_df.select(key, label_col), [key])
    )
    label = column(label_col)
    totals_df = labelled_df.groupBy(group_col).agg(
        F.sum(label).alias("_sum"), F.count(label).alias("_count")
    )
    other_label_count = F.col("_count") - label.isNotNull().cast("int")
    rate = F.try_divide(F.col("_sum") - F.zeroifnull(label), other_label_count)
    return lookup_join(labelled_df, totals_df, [group_col]).select(
        key, group_col, rate.alias("rate")
    )


def _level_totals(
    df: DataFrame, columns: Sequence[str], value_col: str, within: Sequence[str]
) -> DataFrame:
    """Compute sum and count per level. Each row has a level in one of `columns`, null in the rest."""
    group_cols = list(map(quoted, within))
    level_cols = list(map(quoted, columns))
    return (
        nans_to_nulls(df, [*columns, value_col])
        .groupingSets(
            [[*group_cols, level_col] for level_col in level_cols],
            *group_cols,
            *level_cols
        )
        .agg(
            F.sum(column(value_col)).alias("_sum"),
            F.count(column(value_col)).alias("_count"),
        )
    )
