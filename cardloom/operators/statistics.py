"""Built-in statistics for aggregation specs, and types for defining custom ones.

A spec maps each field to its statistics, and the output columns are named
`<field>_<statistic name>`:

    {"amount": ["sum", "mean", Statistic("refunds", lambda x: F.count_if(x < 0))]}

Every built-in statistic skips missing values. If a group has no values, `count`, `sum` and
`nunique` are 0 and the others are null.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardloom.functions.temporal import epoch_seconds
from cardloom.operators.sketches import distinct_estimate, distinct_sketch


@dataclass(frozen=True)
class Statistic:
    """An aggregate of a field's values: `aggregate(value)`."""

    name: str
    aggregate: Callable[[Column], Column]


@dataclass(frozen=True)
class FrequencyStatistic:
    """An aggregate of a group's distinct values and their counts: `aggregate(value, count)`."""

    name: str
    aggregate: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class OrderStatistic:
    """An aggregate of a group's sorted distinct values: `aggregate(value, first, last, total)`.

    Each value spans the zero-based indices `first` to `last` of the group's `total` sorted values.
    """

    name: str
    aggregate: Callable[[Column, Column, Column, Column], Column]


@dataclass(frozen=True)
class DerivedStatistic:
    """A SQL `formula` over built-in statistics of the same field, such as `{max} - {min}`."""

    name: str
    formula: str

    @property
    def placeholders(self) -> list[str]:
        """The names of the built-in statistics referenced by the formula."""
        return [name for _, name, _, _ in Formatter().parse(self.formula) if name]


@dataclass(frozen=True)
class DistinctCount:
    """An exact distinct count.

    For integer codes, `usual` can specify a small range that covers most values. Values in that
    range are counted in a bitmap instead of shuffling a row each. The count is exact either way.
    """

    name: str = "nunique"
    usual: range = range(0)


AnyStatistic = (
    Statistic | DerivedStatistic | FrequencyStatistic | OrderStatistic | DistinctCount
)
Spec = Mapping[str, Sequence[str | AnyStatistic | Callable[[Column], Column]]]

BUILT_IN = {
    statistic.name: statistic
    for statistic in (
        Statistic("size", lambda _: F.count("*")),
        Statistic("count", F.count),
        Statistic("sum", lambda value: F.zeroifnull(F.sum(value))),
        Statistic("mean", F.avg),
        Statistic("min", F.min),
        Statistic("max", F.max),
        Statistic("std", F.stddev_samp),
        Statistic("var", F.var_samp),
        DerivedStatistic("ptp", "{max} - {min}"),
        DistinctCount(),
    )
}

# For 0/1 fields. Both derive from a sum and a count, so two values are shuffled instead of five.
FLAG_MEAN = DerivedStatistic("mean", "try_divide({sum}, {count})")
FLAG_STD = DerivedStatistic(
    "std",
    "sqrt(try_divide({sum} * (double({count}) - {sum}), {count} * ({count} - 1D)))",
)

# For timestamps, as epoch seconds. Only each group's min and max are converted, not every row.
TIME_SPAN = (
    Statistic("ptp", lambda ts: epoch_seconds(F.max(ts)) - epoch_seconds(F.min(ts))),
    Statistic("min", lambda ts: epoch_seconds(F.min(ts))),
    Statistic("max", lambda ts: epoch_seconds(F.max(ts))),
)

# Bitmap distinct count for integers known to be in 0..63, such as calendar fields.
SMALL_NUNIQUE = Statistic(
    "nunique",
    lambda code: F.zeroifnull(
        F.bit_count(
            F.bit_or(F.call_function("shiftleft", F.expr("1L"), code.cast("int")))
        )
    ).cast("bigint"),
)

APPROX_NUNIQUE = Statistic(
    "nunique", lambda value: distinct_estimate(distinct_sketch(value))
)


def quantile(probability: float, name: str) -> OrderStatistic:
    """Define an exact quantile, linearly interpolated between the two nearest values."""
    if not 0 <= probability <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, not at {probability}")

    def interpolate(
        value: Column, first_index: Column, last_index: Column, total: Column
    ) -> Column:
        target_index = (total - 1) * probability
        lower = F.max(F.when(first_index <= F.floor(target_index), value))
        upper = F.min(F.when(last_index >= F.ceil(target_index), value))
        fraction = F.max(target_index - F.floor(target_index))
        return lower * (1 - fraction) + upper * fraction

    return OrderStatistic(name, interpolate)


def most_frequent(name: str) -> FrequencyStatistic:
    """Define a mode statistic that breaks ties by the smallest value."""
    return FrequencyStatistic(
        name, lambda value, count: F.min_by(value, F.struct(-count, value))
    )


@dataclass(frozen=True)
class Feature:
    """One output column of an aggregation spec."""

    field: str
    statistic: AnyStatistic

    @property
    def name(self) -> str:
        """The output column name."""
        return f"{self.field}_{self.statistic.name}"

    def ingredients(self) -> list["Feature"]:
        """Return the base features that must be aggregated to compute this feature."""
        if not isinstance(self.statistic, DerivedStatistic):
            return [self]
        dependencies = features_of({self.field: self.statistic.placeholders})
        return [
            feature
            for dependency in dependencies
            for feature in dependency.ingredients()
        ]


def features_of(spec: Spec) -> list[Feature]:
    """Expand a spec into its output features, preserving order."""
    return [
        Feature(field, _resolve_statistic(entry))
        for field, entries in spec.items()
        for entry in entries
    ]


def _resolve_statistic(
    entry: str | AnyStatistic | Callable[[Column], Column],
) -> AnyStatistic:
    if isinstance(entry, AnyStatistic):
        return entry
    if callable(entry):
        return Statistic(entry.__name__, entry)
    if entry not in BUILT_IN:
        raise ValueError(
            f"unknown statistic {entry!r}; built in are {', '.join(BUILT_IN)}"
        )
    return BUILT_IN[entry]
