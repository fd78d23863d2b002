"""Helpers for column names derived from data, which may contain dots, spaces or backticks."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return F.expr(quoted(name))


def find_duplicate_names(names: Iterable[str]) -> list[str]:
    """Return the duplicate names, lowercased. Comparison is case-insensitive, as in Spark."""
    counts = Counter(name.lower() for name in names)
    return sorted(name for name, count in counts.items() if count > 1)
