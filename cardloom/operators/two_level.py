"""Two-level aggregation: first per key and inner group, then across each key's groups.

Both levels use map-side partial aggregation, so a key can have any number of inner groups.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.names import column
from cardloom.operators.aggregation import aggregate_by_spec, filter_groupable_rows
from cardloom.operators.statistics import Spec

PER_PERIOD_STATISTICS = ("count", "sum", "mean", "min", "max", "std")
CROSS_PERIOD_STATISTICS = ("mean", "std")
CROSS_GROUP_STATISTICS = ("mean", "min", "max", "std")


def period_spec(measures: Sequence[str]) -> Spec:
    """Return the per-period aggregation spec for the given measures."""
    return dict.fromkeys(measures, PER_PERIOD_STATISTICS)


def period_stats(
    df: DataFrame, key: str, period_col: str, measures: Sequence[str]
) -> DataFrame:
    """Compute each measure's count, sum, mean, min, max and stddev per key and non-empty period."""
    return aggregate_by_spec(df, [key, period_col], period_spec(measures))


def period_profile(stats_df: DataFrame, key: str) -> DataFrame:
    """Compute each key's unweighted mean and stddev of every other column, including the period."""
    fields = [name for name in stats_df.columns if name != key]
    return aggregate_by_spec(
        stats_df, [key], dict.fromkeys(fields, CROSS_PERIOD_STATISTICS)
    )


def successive_aggregates(
    df: DataFrame,
    key: str,
    group: str,
    measure: str,
    statistics: Sequence[str] = CROSS_GROUP_STATISTICS,
    groups_as: str | None = None,
) -> DataFrame:
    """Aggregate each key's per-group means into `<group>_<measure>_<statistic>` columns.

    `groups_as` names an optional column that counts the key's groups, even those with a null mean.
    """
    mean_col = f"{group}_{measure}"
    means_df = aggregate_by_spec(df, [key, group], {measure: ["mean"]}).toDF(
        key, group, mean_col
    )
    return aggregate_by_spec(means_df, [key], {mean_col: statistics}, size_as=groups_as)


def multi_successive_aggregates(
    df: DataFrame, key: str, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute `successive_aggregates` for multiple (group, measure) pairs in one scan, without joins.

    Only keys with a non-null value in the first pair's group column are returned.
    """
    groups = list(dict.fromkeys(group for group, _ in pairs))
    measures = list(dict.fromkeys(measure for _, measure in pairs))
    # Alias the measures because a column may be one pair's group and another's measure.
    input_df = filter_groupable_rows(df, [key], groups + measures).select(
        key, *groups, *(column(measure).alias(f"_{measure}") for measure in measures)
    )
    means_df = input_df.groupingSets(
        [[key, group] for group in groups], key, *groups
    ).agg(*(F.avg(f"_{measure}").alias(f"_{measure}") for measure in measures))
    # The null check excludes both rows from other grouping sets and groups with a null value.
    pair_means = {
        f"{group}_{measure}": F.when(column(group).isNotNull(), column(f"_{measure}"))
        for group, measure in pairs
    }
    spec = {**dict.fromkeys(pair_means, CROSS_GROUP_STATISTICS), groups[0]: ["count"]}
    first_group_count_col = f"{groups[0]}_count"
    return (
        aggregate_by_spec(means_df.withColumns(pair_means), [key], spec)
        .filter(column(first_group_count_col) > 0)
        .drop(first_group_count_col)
    )
