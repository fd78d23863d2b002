"""Exact data profiling: null counts, distinct values, frequencies and value ranges.

The input is scanned once, regardless of the number of columns profiled. NaN is treated as null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    TimestampNTZType,
)

from cardloom.functions.names import column, quoted
from cardloom.functions.temporal import epoch_seconds
from cardloom.functions.values import plain_decimal
from cardloom.operators.cleaning import drop_missing, nans_to_nulls
from cardloom.operators.ranking import with_row_number
from cardloom.operators.stacking import stack_rows, union_all, union_with_source
from cardloom.workspace import checkpoint

# Unpivoted levels are stored in columns with this prefix, one column per data type.
_LEVEL_COLUMN_PREFIX = "_level_"


def non_null_counts(df: DataFrame) -> DataFrame:
    """Return the total `row_count` and the `non_null_count` for each column."""
    return _aggregate_per_column(
        df,
        df.columns,
        lambda col: [
            F.count("*").alias("row_count"),
            F.count(col).alias("non_null_count"),
        ],
    )


def null_presence(df: DataFrame) -> DataFrame:
    """Report whether each column contains any nulls."""
    return non_null_counts(df).select("column_name", _has_null())


def value_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the minimum and maximum of each given numeric column."""
    return _aggregate_per_column(
        df,
        columns,
        lambda col: [
            F.min(col).cast("double").alias("min_value"),
            F.max(col).cast("double").alias("max_value"),
        ],
    )


def cardinality(df: DataFrame) -> DataFrame:
    """Count the distinct values in each column, counting null as a value."""
    return column_profile(df).select("column_name", "cardinality")


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column's row and non-null counts, cardinality and range (times in epoch seconds)."""
    counts_df = _count_levels(df, df.columns)
    levels_df = counts_df.select(
        "column_name",
        "row_count",
        F.when(~_is_null_level(counts_df), F.col("row_count")).alias("filled"),
        _coalesce_levels(counts_df, _level_to_double).alias("number"),
    )
    # Add a placeholder row per column so every column is profiled even when the input is empty.
    placeholders_df = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    return (
        union_all([levels_df, placeholders_df])
        .groupBy("column_name")
        .agg(
            F.zeroifnull(F.sum("row_count")).alias("row_count"),
            F.zeroifnull(F.sum("filled")).alias("non_null_count"),
            (F.count("filled") < F.count("row_count")).alias("has_null"),
            F.count("row_count").alias("cardinality"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `row_count` per column and level. Missing values have a null `level_text`."""
    counts_df = _count_levels(df, columns)
    return counts_df.select(
        "column_name",
        _coalesce_levels(counts_df, _level_to_string).alias("level_text"),
        "row_count",
    )


def frequency_tables(
    df: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Compute `level_counts` for each group defined by `within`, adding a `level_position`.

    Levels sort in ascending order, numbers by value and strings by code point, with nulls last.
    """
    counts_df = _count_levels(df, columns, within)
    order_by = [
        F.col(level_col).asc_nulls_last() for level_col in _level_columns(counts_df)
    ]
    return with_row_number(
        counts_df, order_by, "level_position", [*within, "column_name"]
    ).select(
        *within,
        "column_name",
        "level_position",
        _coalesce_levels(counts_df, _level_to_string).alias("level_text"),
        "row_count",
    )


def value_counts(df: DataFrame, col_name: str, keep_missing: bool = False) -> DataFrame:
    """Return each value's `row_count`, `row_share` and `sort_position` (most frequent first)."""
    cleaned_df = drop_missing(
        nans_to_nulls(df, [col_name]), [] if keep_missing else [col_name]
    )
    counts_df = checkpoint(
        cleaned_df.groupBy(column(col_name)).agg(F.count("*").alias("row_count"))
    )
    total = counts_df.agg(F.sum("row_count")).scalar()
    shares_df = counts_df.withColumn("row_share", F.col("row_count") / total)
    order_by = [F.desc("row_count"), column(col_name).asc_nulls_last()]
    return with_row_number(shares_df, order_by, "sort_position")


def distinct_values(
    tables: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Return each column's distinct values, including null, with an `in_<name>` flag per table."""
    counts_df = _count_levels_by_table(tables, columns)
    return counts_df.select(
        "column_name",
        _coalesce_levels(counts_df, _level_to_string).alias("value_text"),
        *((F.col(f"{name}_count") > 0).alias(f"in_{name}") for name in tables),
    )


def distribution_shift(
    tables: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Compare level counts and shares between two named tables, with a `shift` per column.

    The shift is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    left_name, right_name = tables
    counts_df = checkpoint(_count_levels_by_table(tables, columns))
    # Both broadcast DataFrames have only one row per profiled column.
    totals_df = counts_df.groupBy("column_name").agg(
        *(F.sum(f"{name}_count").alias(f"{name}_total") for name in tables)
    )
    shares_df = counts_df.join(F.broadcast(totals_df), "column_name").select(
        "column_name",
        _coalesce_levels(counts_df, _level_to_string).alias("level_text"),
        *(f"{name}_count" for name in tables),
        *(
            F.try_divide(f"{name}_count", f"{name}_total").alias(f"{name}_share")
            for name in tables
        ),
    )
    abs_diff = F.abs(F.col(f"{left_name}_share") - F.col(f"{right_name}_share"))
    shifts_df = shares_df.groupBy("column_name").agg(
        (F.sum(abs_diff) / 2).alias("shift")
    )
    return shares_df.join(F.broadcast(shifts_df), "column_name")


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], build_aggs: Callable[[Column], list[Column]]
) -> DataFrame:
    structs = [
        F.struct(F.lit(name).alias("column_name"), *build_aggs(column(name)))
        for name in columns
    ]
    return (
        nans_to_nulls(df, columns)
        .agg(F.array(*structs).alias("all"))
        .select(F.inline("all"))
    )


def _has_null() -> Column:
    return (F.col("non_null_count") < F.col("row_count")).alias("has_null")


def _count_levels(
    df: DataFrame,
    columns: Sequence[str],
    within: Sequence[str] = (),
    counters: Sequence[Column] = (),
) -> DataFrame:
    """Unpivot the columns and count rows per column and level, preserving data types."""
    dtypes = dict(df.dtypes)
    unique_dtypes = list(dict.fromkeys(dtypes[name] for name in columns))
    entries = [
        {
            "_column": str(index),
            f"{_LEVEL_COLUMN_PREFIX}{unique_dtypes.index(dtypes[name])}": quoted(name),
        }
        for index, name in enumerate(columns)
    ]
    stacked_df = nans_to_nulls(df, columns).select("*", stack_rows(entries))
    return (
        stacked_df.groupBy(*within, "_column", *_level_columns(stacked_df))
        .agg(*(counters or [F.count("*").alias("row_count")]))
        .withColumn("column_name", F.get(F.lit(list(columns)), F.col("_column")))
    )


def _count_levels_by_table(
    tables: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    projected_tables = {
        name: df.select(*map(quoted, columns)) for name, df in tables.items()
    }
    counters = [
        F.count_if(F.col("_table") == name).alias(f"{name}_count") for name in tables
    ]
    return _count_levels(
        union_with_source(projected_tables, "_table"), columns, counters=counters
    )


def _level_columns(levels_df: DataFrame) -> list[str]:
    return [name for name in levels_df.columns if name.startswith(_LEVEL_COLUMN_PREFIX)]


def _is_null_level(levels_df: DataFrame) -> Column:
    return F.expr(
        " AND ".join(f"{level_col} IS NULL" for level_col in _level_columns(levels_df))
    )


def _coalesce_levels(
    levels_df: DataFrame, convert: Callable[[Column, DataType], Column]
) -> Column:
    return F.coalesce(
        *(
            convert(F.col(level_col), levels_df.schema[level_col].dataType)
            for level_col in _level_columns(levels_df)
        )
    )


def _level_to_string(level: Column, kind: DataType) -> Column:
    is_floating = isinstance(kind, (FloatType, DoubleType))
    return plain_decimal(level) if is_floating else level.cast("string")


def _level_to_double(level: Column, kind: DataType) -> Column:
    if isinstance(kind, (DateType, TimestampNTZType)):
        return epoch_seconds(level)
    return (level if isinstance(kind, NumericType) else F.lit(None)).cast("double")
