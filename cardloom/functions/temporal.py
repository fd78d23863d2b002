"""Calendar fields and durations for timestamps without a time zone.

Durations are computed by subtracting `timestamp_ntz` values. Unlike `timestampdiff` and casts to
`timestamp`, subtraction is unaffected by the session time zone and its DST transitions.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardloom.functions.values import indicator

EPOCH = datetime(1970, 1, 1)
SATURDAY = 5
DAYS_PER_MONTH = 30


def timestamp_ntz_literal(value: date) -> Column:
    """Build a `timestamp_ntz` literal. A plain date is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def extract_calendar_parts(time: Column) -> dict[str, Column]:
    """Return the calendar year, month, ISO week, weekday (Monday is 0) and hour, keyed by name."""
    parts = {
        "year": F.year(time),
        "month": F.month(time),
        "weekofyear": F.weekofyear(time),
        "dayofweek": F.weekday(time),
        "hour": F.hour(time.cast("timestamp_ntz")),
    }
    return {name: part.cast("bigint") for name, part in parts.items()}


def is_weekend(time: Column) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days or a null timestamp."""
    return indicator(F.weekday(time) >= SATURDAY)


def month_start(time: Column) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(time.cast("date"), "month")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, including fractional seconds."""
    return _duration(start, end).cast("decimal(18,6)").cast("double")


def epoch_seconds(time: Column) -> Column:
    """Return the seconds since the Unix epoch, including fractional seconds."""
    return elapsed_seconds(timestamp_ntz_literal(EPOCH), time)


def elapsed_days(start: Column, end: Column) -> Column:
    """Count the 24-hour periods from `start` to `end`, rounded down: minus one hour gives -1."""
    duration = _duration(start, end)
    truncated_days = F.extract(F.lit("DAY"), duration)
    return truncated_days - (duration < F.make_dt_interval(truncated_days)).cast(
        "bigint"
    )


def month_diff(time: Column, month_lag: Column, as_of: date) -> Column:
    """Return a transaction's age at `as_of` in 30-day months, rounded down, plus `month_lag`."""
    return (
        F.floor(elapsed_days(time, timestamp_ntz_literal(as_of)) / DAYS_PER_MONTH)
        + month_lag
    )


def _duration(start: Column, end: Column) -> Column:
    return end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
