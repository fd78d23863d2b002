"""One-hot encoding with category levels that are supplied or fitted once, then reused."""

import re
from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.concurrency import map_concurrently
from cardloom.functions.names import column, quoted
from cardloom.operators.cleaning import nans_to_nulls
from cardloom.operators.joins import lookup_join
from cardloom.operators.ranking import with_row_number

Level = int | float | str
Levels = Mapping[str, Sequence[Level]]

_COLUMNS_PER_BATCH = 500


@dataclass(frozen=True)
class Indicator:
    """A 0/1 indicator column, `name`, for one level of the `source` column."""

    source: str
    level: Level
    position: int
    name: str

    @property
    def text(self) -> str:
        """The level formatted as a string."""
        return format_level(self.level)


def fit_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[Level]]:
    """Collect each column's sorted distinct values in one scan, excluding null and NaN.

    These levels become part of a schema or model. For high cardinality, see `build_level_table`.
    """
    if not columns:
        return {}
    quoted_cols = [quoted(name) for name in columns]
    level_rows = (
        nans_to_nulls(df, columns)
        .groupingSets([[name] for name in quoted_cols], *quoted_cols)
        .agg(F.count("*"))
        .collect()
    )
    return {
        name: sorted(row[name] for row in level_rows if row[name] is not None)
        for name in columns
    }


def build_level_table(df: DataFrame, col_name: str) -> DataFrame:
    """Build a lookup from `level` to 1-based `level_position` for a column of any cardinality."""
    values_df = nans_to_nulls(df.select(column(col_name).alias("level")))
    return with_row_number(values_df.dropna().distinct(), ["level"], "level_position")


def sparse_one_hot(df: DataFrame, level_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Replace each column with the position of its active indicator, or 0 if there is none.

    `level_tables` holds a `build_level_table` result per column. Missing and unseen values map to 0.
    """
    for name, levels_df in level_tables.items():
        lookup_df = levels_df.select("level", "level_position").toDF(name, "_position")
        joined_df = lookup_join(df, lookup_df, [name]).withColumn(
            name, F.zeroifnull("_position")
        )
        df = joined_df.select(*map(quoted, df.columns))
    return df


def format_level(level: Level) -> str:
    """Format numbers as plain decimals, omitting a zero fractional part. Strings are unchanged."""
    if isinstance(level, float):
        return format(Decimal(repr(level)).normalize(), "f")
    return str(level)


def build_indicators(levels: Levels) -> list[Indicator]:
    """Build one indicator per level, named `<column>_<level>`.

    Special characters in a level are replaced with underscores. If two names then collide (Spark
    column names are case-insensitive), the later one is suffixed with its level's position.
    """
    indicators, used_names = [], set()
    for source, values in levels.items():
        for position, level in enumerate(values, start=1):
            name = (
                source + "_" + re.sub(r"\W", "_", format_level(level), flags=re.ASCII)
            )
            while name.lower() in used_names:
                name += f"_{position}"
            used_names.add(name.lower())
            indicators.append(Indicator(source, level, position, name))
    return indicators


def one_hot(df: DataFrame, levels: Levels) -> DataFrame:
    """Replace each column with its indicators, keeping order. Missing and unseen values give zeros."""
    source_cols = {source: column(source) for source in levels}
    indicator_cols = {source: [] for source in levels}
    for indicator in build_indicators(levels):
        is_level = source_cols[indicator.source].eqNullSafe(indicator.level)
        indicator_cols[indicator.source].append(
            is_level.cast("bigint").alias(indicator.name)
        )
    return df.select(
        *(
            expr
            for name in df.columns
            for expr in indicator_cols.get(name, [quoted(name)])
        )
    )


def count_ones(
    spark: SparkSession, path: str, indicators: Sequence[Indicator]
) -> dict[str, int]:
    """Count the rows where each indicator is 1 in a one-hot encoded Parquet table.

    Columns are read in batches to limit per-task buffer memory and generated code size. Each
    column is still read only once.
    """

    def count_batch(names: Sequence[str]) -> dict[str, int]:
        batch_df = spark.read.schema(
            ", ".join(f"{quoted(name)} bigint" for name in names)
        ).parquet(path)
        exploded_df = batch_df.selectExpr("posexplode(array(*))")
        counts = dict(exploded_df.filter("col = 1").groupBy("pos").count().collect())
        return {name: counts.get(index, 0) for index, name in enumerate(names)}

    names = [indicator.name for indicator in indicators]
    batches = [
        names[start : start + _COLUMNS_PER_BATCH]
        for start in range(0, len(names), _COLUMNS_PER_BATCH)
    ]
    return dict(ChainMap(*map_concurrently(spark, count_batch, batches)))
