"""Streaming evaluation of aggregation specs, backed by Spark's state store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.names import quoted
from cardloom.operators.aggregation import (
    build_direct_aggregates,
    filter_groupable_rows,
    get_output_names,
)
from cardloom.operators.cleaning import select_columns
from cardloom.operators.stacking import stack_rows, union_all
from cardloom.operators.statistics import (
    BUILT_IN,
    DistinctCount,
    Feature,
    Spec,
    Statistic,
    features_of,
)


def running_aggregate(
    stream: DataFrame, keys: Sequence[str], spec: Spec, size_as: str | None = None
) -> DataFrame:
    """Compute simple statistics and exact distinct counts on a stream, like `aggregate_by_spec`.

    Spark has no streaming `count_distinct`, and a set per key would grow without bound in one
    state row. Instead, each (key, value) pair is deduplicated under its own state key, and its
    first occurrence is unioned into the stream as a marker row with all value columns null.
    """
    features = features_of(spec)
    output_names = get_output_names(keys, features, size_as)
    distinct_features = [f for f in features if isinstance(f.statistic, DistinctCount)]
    direct_features = [f for f in features if f not in distinct_features]
    for feature in direct_features:
        if (
            not isinstance(feature.statistic, Statistic)
            or feature.statistic is BUILT_IN["size"]
        ):
            raise ValueError(f"{feature.name} cannot be kept over a stream")

    valid_df = filter_groupable_rows(stream, keys, list(spec))
    marked_df = valid_df.withColumn("_field", F.lit(None).cast("int"))
    if distinct_features:
        marked_df = union_all(
            [marked_df, _deduplicate_field_values(valid_df, keys, distinct_features)]
        )
    marker = F.col("_field")
    counts = {
        feature.name: F.count_if(marker == i)
        for i, feature in enumerate(distinct_features)
    }
    if size_as:
        counts[size_as] = F.count_if(marker.isNull())
    agg_df = marked_df.groupBy(*map(quoted, keys)).agg(
        *counts.values(), *build_direct_aggregates(direct_features)
    )
    return select_columns(
        agg_df.toDF(*keys, *counts, *(f.name for f in direct_features)), output_names
    )


def _deduplicate_field_values(
    df: DataFrame, keys: Sequence[str], features: list[Feature]
) -> DataFrame:
    entries = [
        {
            "_field": f"if({quoted(f.field)} IS NULL, NULL, {i})",
            f"_value_{i}": quoted(f.field),
        }
        for i, f in enumerate(features)
    ]
    return (
        df.select(*map(quoted, keys), stack_rows(entries))
        .filter(F.col("_field").isNotNull())
        .dropDuplicates()
        .select(*map(quoted, keys), "_field")
    )
