"""Exact distinct counts per key, at any cardinality.

Combining Spark's `count_distinct` with other aggregates shuffles all their buffers once per
distinct value, and `collect_set` holds a key's values in one task. Instead, each count is the sum
of two parts. Integer codes in a field's expected range are tracked in a fixed-size bitmap in the
main aggregation. Out-of-range values are counted in one column-pruned pass by key and value.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cardloom.functions.names import quoted
from cardloom.operators.stacking import stack_rows
from cardloom.operators.statistics import Feature

_WORD_BITS = 64


def bitmap_words_sql(field: str, bitmap_range: range) -> list[str]:
    """Build one SQL expression per bitmap word, setting the bit for a code in `bitmap_range`."""
    value_sql = quoted(field)
    return [
        f"if({_in_range_sql(value_sql, range(start, min(start + _WORD_BITS, bitmap_range.stop)))}, "
        f"1L << int({value_sql} & {_WORD_BITS - 1}), 0L)"
        for start in range(bitmap_range.start, bitmap_range.stop, _WORD_BITS)
    ]


def count_distinct_in_range(df: DataFrame, feature: Feature) -> Column:
    """Build an aggregate expression that counts distinct codes in the feature's bitmap range."""
    words = bitmap_words_sql(feature.field, _get_bitmap_range(df, feature))
    return F.expr(" + ".join(f"bit_count(bit_or({word}))" for word in words) or "0")


def build_out_of_range_entries(
    df: DataFrame, features: Collection[Feature]
) -> list[dict[str, str]]:
    """Build `stack_rows` entries: each feature's value and, if out of range, its index as `_field`."""
    dtypes = dict(df.dtypes)
    unique_dtypes = list(dict.fromkeys(dtypes[feature.field] for feature in features))
    entries = []
    for index, feature in enumerate(features):
        value_sql = quoted(feature.field)
        bitmap_range = _get_bitmap_range(df, feature)
        is_out_of_range = (
            f"NOT ({_in_range_sql(value_sql, bitmap_range)})"
            if bitmap_range
            else f"{value_sql} IS NOT NULL"
        )
        value_col = f"_value_{unique_dtypes.index(dtypes[feature.field])}"
        entries.append(
            {"_field": f"if({is_out_of_range}, {index}, NULL)", value_col: value_sql}
        )
    return entries


def get_out_of_range_values(
    df: DataFrame, keys: Sequence[str], features: Collection[Feature]
) -> DataFrame:
    """Return the distinct out-of-range values per key, with the feature index in `_field`."""
    stacked_df = df.select(
        *map(quoted, keys), stack_rows(build_out_of_range_entries(df, features))
    )
    return stacked_df.filter("_field IS NOT NULL").distinct()


def count_out_of_range_values(
    df: DataFrame, keys: Sequence[str], output_cols: Mapping[Feature, str]
) -> DataFrame:
    """Count each feature's distinct out-of-range values per key. Keys with none are omitted."""
    count_exprs = [
        f"count_if(_field = {index}) AS {name}"
        for index, name in enumerate(output_cols.values())
    ]
    return (
        get_out_of_range_values(df, keys, output_cols)
        .groupBy(*map(quoted, keys))
        .agg(*map(F.expr, count_exprs))
    )


def _get_bitmap_range(df: DataFrame, feature: Feature) -> range:
    is_integral = isinstance(df.schema[feature.field].dataType, IntegralType)
    return feature.statistic.usual if is_integral else range(0)


def _in_range_sql(value_sql: str, bounds: range) -> str:
    return f"{value_sql} >= {bounds.start} AND {value_sql} < {bounds.stop}"
