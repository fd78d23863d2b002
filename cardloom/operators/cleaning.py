"""Row-level cleaning and column selection. None of these operators triggers a shuffle."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame

from cardloom.functions.names import column, quoted
from cardloom.functions.values import indicator, nan_to_null, yes_no


def nans_to_nulls(df: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Replace NaN with null in the given columns, or in all columns by default."""
    return df.withColumns(
        {
            name: nan_to_null(column(name))
            for name, dtype in df.dtypes
            if dtype in ("float", "double") and (columns is None or name in columns)
        }
    )


def drop_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows predicate pushdown."""
    return df.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def binarize(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert `Y`/`N` columns to 1/0. Any other value becomes null."""
    return df.withColumns({name: yes_no(column(name)) for name in columns})


def fill_defaults(df: DataFrame, defaults: Mapping[str, float | str]) -> DataFrame:
    """Fill null and NaN values in each given column with its default."""
    return df.fillna({quoted(name): default for name, default in defaults.items()})


def split_by_flag(df: DataFrame, flag_col: str) -> tuple[DataFrame, DataFrame]:
    """Split into rows where `flag_col` is 1 and rows where it is 0. Missing flags are dropped."""
    return df.filter(column(flag_col) == 1), df.filter(column(flag_col) == 0)


def flag_outliers(
    df: DataFrame, label_col: str, threshold: float, output_col: str = "outliers"
) -> DataFrame:
    """Add a column that is 1 where the label is strictly below `threshold`, and 0 otherwise."""
    return df.withColumn(output_col, indicator(column(label_col) < threshold))


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by their literal names, in the given order."""
    return df.selectExpr(*map(quoted, columns))


def select_features(df: DataFrame, excluded: Collection[str]) -> list[str]:
    """Return the feature column names, omitting the `excluded` key, label and helper columns."""
    return [name for name in df.columns if name not in excluded]


def prefix_columns(df: DataFrame, prefix: str, keys: Collection[str]) -> DataFrame:
    """Prepend `prefix` to every non-key column name."""
    return df.toDF(*(name if name in keys else prefix + name for name in df.columns))
