"""Mergeable summaries that can be stored and updated incrementally without rescanning old rows.

A field's summary has up to five partial aggregates: count, sum, min, max and `m2`, the sum of
squared deviations from the mean. Merging `m2` rather than raw sums of squares keeps the variance
numerically stable when values are large and close together (Chan, Golub and LeVeque, 1979).
A bitmask field has the partial aggregate `bits`, the bitwise OR of its values.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardloom.functions.names import column, quoted
from cardloom.operators.aggregation import filter_groupable_rows
from cardloom.operators.statistics import BUILT_IN, Statistic

# The partial aggregates required to compute each statistic.
_PARTIAL_AGGREGATES = {
    "size": ("size",),
    "count": ("count",),
    "sum": ("sum",),
    "min": ("min",),
    "max": ("max",),
    "bits": ("bits",),
    "mean": ("count", "sum"),
    "var": ("count", "sum", "m2"),
    "std": ("count", "sum", "m2"),
}
_CUSTOM_PARTIALS = {
    "m2": Statistic(
        "m2", lambda value: F.zeroifnull(F.var_pop(value) * F.count(value))
    ),
    "bits": Statistic("bits", F.bit_or),
}
# Merge functions for partial aggregates that are not simply summed.
_MERGE_FUNCTIONS = {"min": "min", "max": "max", "bits": "bit_or"}


@dataclass(frozen=True)
class MergeableSummary:
    """Defines per-key partial aggregates that can later be finalized into the statistics in `spec`."""

    keys: Sequence[str]
    spec: Mapping[str, Sequence[str]]

    def __post_init__(self) -> None:
        unsupported = {
            name for names in self.spec.values() for name in names
        } - _PARTIAL_AGGREGATES.keys()
        if unsupported:
            raise ValueError(
                f"these statistics cannot be merged: {sorted(map(str, unsupported))}"
            )

    def of(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key, with a `<field>_<partial>` column per partial aggregate."""
        grouped = filter_groupable_rows(df, self.keys, list(self.spec)).groupBy(
            *map(quoted, self.keys)
        )
        return grouped.agg(*self.aggregates())

    def aggregates(self) -> list[Column]:
        """Return the partial aggregate expressions. Input NaNs must already be replaced with null."""
        return [
            (_CUSTOM_PARTIALS | BUILT_IN)[partial]
            .aggregate(column(field))
            .alias(f"{field}_{partial}")
            for field, partial in self._parts()
        ]

    def merge(self, stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the summary for each key in `new_df`, merged with its stored summary, if any."""
        old_df = stored_df.toDF(
            *(c if c in self.keys else f"old_{c}" for c in stored_df.columns)
        )
        merge_exprs = [
            f"{_merge_partial_sql(*partial)} AS {_partial_column(*partial)}"
            for partial in self._parts()
        ]
        return new_df.join(old_df, list(self.keys), "left").selectExpr(
            *map(quoted, self.keys), *merge_exprs
        )

    def accumulate(self, summaries_df: DataFrame, period_col: str) -> DataFrame:
        """Compute cumulative summaries ordered by `period_col`, a low-cardinality key."""
        partition_keys = [key for key in self.keys if key != period_col]
        running_window = Window.partitionBy(*partition_keys).orderBy(period_col)
        running_exprs = {}
        for field, partial in self._parts():
            name = f"{field}_{partial}"
            if partial == "m2":
                summaries_df = _with_running_m2(summaries_df, field, running_window)
            else:
                running_exprs[name] = F.expr(_combine_partial_sql(field, partial)).over(
                    running_window
                )
        return summaries_df.withColumns(running_exprs)

    def finished(self) -> list[Column]:
        """Return columns that compute the final statistics in `spec` from a summary table."""
        return [
            F.expr(f"{sql} AS {quoted(name)}") for name, sql in self.formulas().items()
        ]

    def formulas(self) -> dict[str, str]:
        """Map final statistic names to SQL, which is much faster to build for hundreds of columns."""
        return {
            f"{f}_{name}": finalize_statistic_sql(f, name)
            for f in self.spec
            for name in self.spec[f]
        }

    def _parts(self) -> list[tuple[str, str]]:
        return [
            (field, partial)
            for field, names in self.spec.items()
            for partial in dict.fromkeys(
                partial for name in names for partial in _PARTIAL_AGGREGATES[name]
            )
        ]


def _partial_column(field: str, partial: str) -> str:
    return quoted(f"{field}_{partial}")


def _combine_partial_sql(field: str, partial: str) -> str:
    return f"{_MERGE_FUNCTIONS.get(partial, 'sum')}({_partial_column(field, partial)})"


def _merge_partial_sql(field: str, partial: str) -> str:
    old_field = f"old_{field}"
    new_col = _partial_column(field, partial)
    old_col = _partial_column(old_field, partial)
    if partial in ("min", "max"):
        return f"{'least' if partial == 'min' else 'greatest'}({new_col}, {old_col})"
    total = f"{new_col} {'|' if partial == 'bits' else '+'} zeroifnull({old_col})"
    if partial != "m2":
        return total
    new_count = _partial_column(field, "count")
    old_count = _partial_column(old_field, "count")
    delta_squared = f"pow({finalize_statistic_sql(field, 'mean')} - {finalize_statistic_sql(old_field, 'mean')}, 2)"
    correction = f"try_divide({delta_squared} * {new_count} * {old_count}, {new_count} + {old_count})"
    return f"{total} + zeroifnull({correction})"


def _with_running_m2(
    summaries_df: DataFrame, field: str, window: WindowSpec
) -> DataFrame:
    """Accumulate `m2` around the first period's mean, then recenter it on the running mean."""
    count = column(f"{field}_count")
    offset = F.col("_offset")
    mean = F.expr(finalize_statistic_sql(field, "mean"))
    first_mean = F.first(mean, ignorenulls=True).over(window)
    sum_of_squares = F.sum(column(f"{field}_m2") + count * offset**2).over(window)
    correction = F.try_divide(
        F.sum(count * offset).over(window) ** 2, F.sum(count).over(window)
    )
    return (
        summaries_df.withColumn("_offset", F.zeroifnull(mean - first_mean))
        .withColumn(f"{field}_m2", F.greatest(sum_of_squares - correction, F.lit(0.0)))
        .drop("_offset")
    )


def finalize_statistic_sql(field: str, statistic: str) -> str:
    """Return SQL that computes a field's statistic from its partial aggregates."""
    count = _partial_column(field, "count")
    if statistic == "mean":
        return f"try_divide({_partial_column(field, 'sum')}, {count})"
    if statistic == "std":
        return f"sqrt({finalize_statistic_sql(field, 'var')})"
    if statistic == "var":
        return f"if({count} > 1, {_partial_column(field, 'm2')} / ({count} - 1), NULL)"
    return _partial_column(field, statistic)
