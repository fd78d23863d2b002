"""Aggregate rows to one row per key, driven by a spec of fields and statistics.

No statistic collects a group's values in memory. Moments are partially aggregated before the
shuffle, and statistics that need distinct values first group by key *and* value. Even a heavily
skewed key is therefore distributed across the cluster.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.names import find_duplicate_names, column, quoted
from cardloom.operators.cleaning import drop_missing, nans_to_nulls
from cardloom.operators.distinct_counts import (
    count_out_of_range_values,
    count_distinct_in_range,
)
from cardloom.operators.joins import lookup_join
from cardloom.operators.ranking import running_total
from cardloom.operators.statistics import (
    FLAG_MEAN,
    FLAG_STD,
    TIME_SPAN,
    DerivedStatistic,
    DistinctCount,
    Feature,
    FrequencyStatistic,
    OrderStatistic,
    Spec,
    Statistic,
    features_of,
)
from cardloom.workspace import checkpoint

MOMENTS = ("count", "sum", "mean", "min", "max", "std", "var")

# Maps each aggregated feature to the temporary column that holds it until the final projection.
Slots = Mapping[Feature, str]


def aggregate_by_spec(
    df: DataFrame, keys: Sequence[str], spec: Spec, size_as: str | None = None
) -> DataFrame:
    """Return one row per key, with a `<field>_<statistic>` column per `spec` entry, in spec order.

    Rows with a null key are dropped, and NaN is treated as null. If set, `size_as` names a row
    count column placed before the statistics.
    """
    features = features_of(spec)
    output_names = get_output_names(keys, features, size_as)
    base_features = dict.fromkeys(
        dep for feature in features for dep in feature.ingredients()
    )
    temp_cols = {
        feature: f"_figure_{index}" for index, feature in enumerate(base_features)
    }

    # Each pass is already partitioned by the keys, so these joins need no shuffle.
    passes = _build_aggregation_passes(
        filter_groupable_rows(df, keys, list(spec)), keys, temp_cols
    )
    joined_df = reduce(lambda left, right: left.join(right, list(keys), "left"), passes)
    leading_cols = [*map(quoted, keys), *(["_size"] if size_as else [])]
    exprs = [*leading_cols, *(_finished(feature, temp_cols) for feature in features)]
    return joined_df.selectExpr(
        *(
            f"{expr} AS {quoted(name)}"
            for expr, name in zip(exprs, output_names, strict=True)
        )
    )


def get_output_names(
    keys: Sequence[str], features: Sequence[Feature], size_as: str | None
) -> list[str]:
    """Return the output column names, requiring at least one key, one statistic and no duplicates."""
    stat_names = ([size_as] if size_as else []) + [feature.name for feature in features]
    if not keys or not stat_names:
        raise ValueError("an aggregate needs at least one key and one statistic")
    if duplicates := find_duplicate_names([*keys, *stat_names]):
        raise ValueError(f"output names clash: {', '.join(duplicates)}")
    return [*keys, *stat_names]


def filter_groupable_rows(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Convert NaN to null in the keys and fields, then drop rows with a null key."""
    return drop_missing(nans_to_nulls(df, {*keys, *fields}), keys)


def build_direct_aggregates(features: Collection[Feature]) -> list[Column]:
    """Build the aggregate expressions for features whose statistic is a plain `Statistic`."""
    field_cols = {
        field: column(field) for field in {feature.field for feature in features}
    }
    return [
        feature.statistic.aggregate(field_cols[feature.field]) for feature in features
    ]


def group_size(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Count the rows per key, including rows with nulls in non-key columns."""
    return aggregate_by_spec(df, keys, {}, size_as=output_col)


def group_nunique(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Compute the exact distinct count of each field per key."""
    return aggregate_by_spec(df, keys, dict.fromkeys(fields, ["nunique"]))


def group_moments(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Compute each field's count, sum, mean, min, max, sample stddev and sample variance per key."""
    return aggregate_by_spec(df, keys, dict.fromkeys(fields, MOMENTS))


def flag_rate(df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Compute the fraction of ones among the non-null values of a 0/1 column per key."""
    return aggregate_by_spec(df, keys, {flag_col: ["mean"]})


def time_span(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Compute each key's earliest and latest time in epoch seconds, and their difference."""
    return aggregate_by_spec(df, keys, {time_col: TIME_SPAN})


def category_shares(
    df: DataFrame, key: str, category_col: str, size_as: str
) -> DataFrame:
    """Compute the mean and stddev of each level's indicator, one row per observed (key, level).

    This is the long format of one-hot shares, for categories whose cardinality is too high for
    one column per level. Rows with a null category still count towards their key's row count.
    """
    counts_df = checkpoint(
        filter_groupable_rows(df, [key], [category_col])
        .groupBy(key, category_col)
        .agg(F.count("*").alias("level_count"))
    )
    sizes_df = counts_df.groupBy(key).agg(F.sum("level_count").alias(size_as))
    formula_args = {"sum": "level_count", "count": quoted(size_as)}
    share_cols = {
        f"share_{stat.name}": F.expr(stat.formula.format(**formula_args))
        for stat in (FLAG_MEAN, FLAG_STD)
    }
    return lookup_join(
        drop_missing(counts_df, [category_col]), sizes_df, [key]
    ).withColumns(share_cols)


def _build_aggregation_passes(
    df: DataFrame, keys: Sequence[str], temp_cols: Slots
) -> list[DataFrame]:
    """Build the aggregations that populate the temporary columns. The first contains every key."""

    def filter_by_type(*stat_types: type) -> Slots:
        return {
            f: temp_col
            for f, temp_col in temp_cols.items()
            if isinstance(f.statistic, stat_types)
        }

    direct = filter_by_type(Statistic)
    distinct = filter_by_type(DistinctCount)
    passes = [
        df.groupBy(*map(quoted, keys))
        .agg(
            F.count("*"),
            *build_direct_aggregates(direct),
            *(count_distinct_in_range(df, f) for f in distinct),
        )
        .toDF(
            *keys,
            "_size",
            *direct.values(),
            *(f"{temp_col}_usual" for temp_col in distinct.values()),
        )
    ]
    if distinct:
        passes.append(count_out_of_range_values(df, keys, distinct))
    frequency_based = filter_by_type(FrequencyStatistic, OrderStatistic)
    for field in dict.fromkeys(feature.field for feature in frequency_based):
        field_temp_cols = {
            feature: temp_col
            for feature, temp_col in frequency_based.items()
            if feature.field == field
        }
        passes.append(_aggregate_from_frequencies(df, keys, field, field_temp_cols))
    return passes


def _aggregate_from_frequencies(
    df: DataFrame, keys: Sequence[str], field: str, temp_cols: Slots
) -> DataFrame:
    """Compute one field's frequency and order statistics from its counts per key and value."""
    value, count = F.col("_value"), F.col("_count")
    counts_df = (
        drop_missing(df, [field])
        .groupBy(*map(quoted, keys), column(field).alias("_value"))
        .agg(F.count("*").alias("_count"))
    )
    args_by_type = {FrequencyStatistic: (value, count)}
    if any(isinstance(feature.statistic, OrderStatistic) for feature in temp_cols):
        counts_df = running_total(counts_df, [value], count, within=keys)
        first_rank = F.col("weight_before")
        args_by_type[OrderStatistic] = (
            value,
            first_rank,
            first_rank + count - 1,
            F.col("weight_total"),
        )
    agg_exprs = (
        f.statistic.aggregate(*args_by_type[type(f.statistic)]) for f in temp_cols
    )
    return (
        counts_df.groupBy(*map(quoted, keys))
        .agg(*agg_exprs)
        .toDF(*keys, *temp_cols.values())
    )


def _finished(feature: Feature, temp_cols: Slots) -> str:
    """Build the SQL expression for a feature's final value from the temporary columns."""
    statistic = feature.statistic
    if isinstance(statistic, DerivedStatistic):
        dependencies = features_of({feature.field: statistic.placeholders})
        formula_args = {
            dep.statistic.name: f"({_finished(dep, temp_cols)})" for dep in dependencies
        }
        return statistic.formula.format(**formula_args)
    if isinstance(statistic, DistinctCount):
        return f"coalesce({temp_cols[feature]}, 0) + {temp_cols[feature]}_usual"
    return temp_cols[feature]
