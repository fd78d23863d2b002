"""Write encoded or downcast purchase logs to a caller-specified folder."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom import filesystem
from cardloom.concurrency import map_concurrently
from cardloom.functions.names import column, quoted
from cardloom.operators import encoding
from cardloom.operators.cleaning import binarize, nans_to_nulls
from cardloom.operators.narrowing import TYPE_BYTES, downcast_numeric
from cardloom.operators.stacking import literal_table, union_with_source
from cardloom.plans.presets import CATEGORY_LEVELS, FLAG_COLUMNS
from cardloom.plans.purchases import LOG_NAME, impute_missing
from cardloom.sources.tables import write_table

Logs = Mapping[str, DataFrame]

_LEVELS_FILE = "_levels.json"


def prepare_logs(history: DataFrame, new: DataFrame, folder: str) -> None:
    """Impute, one-hot encode, downcast and write the `history` and `new` tables.

    Category levels are fitted on `history` and saved with the tables for `prepare_incremental_log`.
    """
    spark = history.sparkSession
    _save_levels(
        spark,
        folder,
        encoding.fit_levels(impute_missing(history), list(CATEGORY_LEVELS)),
    )
    logs = {"history": history, "new": new}
    map_concurrently(
        spark, lambda name: prepare_incremental_log(logs[name], folder, name), logs
    )


def prepare_incremental_log(log_df: DataFrame, folder: str, table_name: str) -> None:
    """Prepare and write an additional purchase log, one-hot encoded with the folder's saved levels."""
    cleaned = binarize(nans_to_nulls(impute_missing(log_df)), FLAG_COLUMNS)
    encoded = encoding.one_hot(cleaned, load_levels(log_df.sparkSession, folder))
    downcast_df, _ = downcast_numeric(encoded, narrow_doubles=True)
    write_table(downcast_df, folder, table_name)


def describe_prepared(
    spark: SparkSession, folder: str, table_names: Sequence[str]
) -> DataFrame:
    """Report each stored column's type, counts, summary statistics and, for indicators, its level."""
    indicators = encoding.build_indicators(load_levels(spark, folder))
    indicator_sources = {
        indicator.name: (indicator.source, indicator.text) for indicator in indicators
    }

    def describe_log(log_name: str) -> list[tuple]:
        df = spark.read.parquet(filesystem.join(folder, log_name))
        stat_exprs = []
        for name, dtype in df.dtypes:
            numeric_sql = f"double({quoted(name) if dtype in TYPE_BYTES else 'NULL'})"
            stat_exprs.append(
                f"(count({quoted(name)}), min({numeric_sql}), max({numeric_sql}), avg({numeric_sql}))"
            )
        row_count, *column_stats = df.selectExpr("count(*)", *stat_exprs).first()
        return [
            (
                log_name,
                *indicator_sources.get(name, (name, None)),
                dtype,
                row_count,
                *stats,
            )
            for (name, dtype), stats in zip(df.dtypes, column_stats, strict=True)
        ]

    return literal_table(
        spark,
        [
            row
            for rows in map_concurrently(spark, describe_log, table_names)
            for row in rows
        ],
        "log_name string, column_name string, level_text string, stored_type string, "
        "row_count bigint, non_null_count bigint, min_value double, max_value double, "
        "mean_value double",
    )


def downcast_logs(logs: Logs, folder: str) -> DataFrame:
    """Write each log downcast to the smallest numeric types, and report the savings per column."""

    def downcast_and_write(log_name: str) -> DataFrame:
        downcast_df, report = downcast_numeric(logs[log_name], narrow_doubles=True)
        write_table(downcast_df, folder, log_name)
        return report

    reports = map_concurrently(logs["history"].sparkSession, downcast_and_write, logs)
    return union_with_source(dict(zip(logs, reports, strict=True)), LOG_NAME)


def encode_logs(logs: Logs, columns: Sequence[str], folder: str) -> DataFrame:
    """Write each log one-hot encoded with levels fitted on `history`, and count each indicator's 1s."""
    spark = logs["history"].sparkSession
    levels = encoding.fit_levels(logs["history"], columns)
    indicators = encoding.build_indicators(levels)
    _save_levels(spark, folder, levels)

    def write_and_count(log_name: str) -> dict[str, int]:
        path = write_table(encoding.one_hot(logs[log_name], levels), folder, log_name)
        return encoding.count_ones(spark, path, indicators)

    counts_per_log = map_concurrently(spark, write_and_count, logs)
    return literal_table(
        spark,
        [
            (
                i.source,
                i.text,
                i.position,
                i.name,
                *(counts[i.name] for counts in counts_per_log),
            )
            for i in indicators
        ],
        "column_name string, level_text string, level_position bigint, indicator_name string, "
        + ", ".join(f"{log_name}_ones bigint" for log_name in logs),
    )


def encode_logs_sparsely(logs: Logs, columns: Sequence[str], folder: str) -> DataFrame:
    """Like `encode_logs`, but for high-cardinality columns. See `encoding.sparse_one_hot`.

    Each column's levels are written to the table `levels-<column>`.
    """
    spark = logs["history"].sparkSession

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_table(df, folder, name))

    levels = {
        c: write_and_reload(
            encoding.build_level_table(logs["history"], c), f"levels-{c}"
        )
        for c in columns
    }
    encoded = {
        name: write_and_reload(encoding.sparse_one_hot(logs[name], levels), name)
        for name in logs
    }
    combined_df = union_with_source(encoded, LOG_NAME)
    count_exprs = [
        F.count_if(F.col(LOG_NAME) == log_name).alias(f"{log_name}_ones")
        for log_name in logs
    ]

    def count_by_level(name: str) -> DataFrame:
        counts = combined_df.groupBy(column(name).alias("level_position")).agg(
            *count_exprs
        )
        level_text = F.col("level").cast("string").alias("level_text")
        return (
            levels[name]
            .join(counts, "level_position")
            .select(level_text, *counts.columns)
        )

    return union_with_source(
        {name: count_by_level(name) for name in columns}, "column_name"
    )


def load_levels(spark: SparkSession, folder: str) -> encoding.Levels:
    """Load the category levels used to encode the logs in `folder`."""
    return filesystem.read_json(spark, filesystem.join(folder, _LEVELS_FILE))


def _save_levels(spark: SparkSession, folder: str, levels: encoding.Levels) -> None:
    filesystem.write_json(spark, filesystem.join(folder, _LEVELS_FILE), levels)
