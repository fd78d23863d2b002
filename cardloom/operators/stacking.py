"""Helpers to union DataFrames, stack columns into rows and build DataFrames from literals."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending a column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def stack_rows(rows: Sequence[Mapping[str, str]]) -> Column:
    """Build a `stack` generator that emits one row per mapping of column names to SQL expressions.

    Columns omitted from a mapping are null, so values of different types can be stacked into
    one column per type without casting to string.
    """
    column_names = list(dict.fromkeys(name for row in rows for name in row))
    values_sql = ", ".join(
        row.get(name, "NULL") for row in rows for name in column_names
    )
    return F.expr(f"stack({len(rows)}, {values_sql})").alias(*column_names)


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of report rows via Arrow, so reading it needs no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
