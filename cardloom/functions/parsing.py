"""Strict string parsers that return null unless the input exactly matches the expected format.

Spark's casts are too lenient for data validation: they trim spaces, and accept `1d` as a
number and `2017` as a timestamp. Each cast here is therefore guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

INTEGER_PATTERN = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d(?:-\d\d)?"
TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?"

# Matches a comma, then captures all text up to the next comma outside double quotes.
_CSV_FIELD_PATTERN = r',((?:"[^"]*+"?|[^,"]++)*+)'


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regex `pattern`."""
    return text.rlike(rf"\A{pattern}\z")


def parse_bigint(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, returning null on overflow."""
    return F.when(is_full_match(text, INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation."""
    number = text.try_cast("double")
    return F.when(
        (F.abs(number) < float("inf")) & is_full_match(text, DECIMAL_PATTERN), number
    )


def parse_date(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd` date, or `yyyy-MM` as the first day of the month."""
    return F.when(is_full_match(text, DATE_PATTERN), text.try_cast("date"))


def parse_datetime(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss`, with up to six fractional digits, as `timestamp_ntz`."""
    return F.when(
        is_full_match(text, TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


_PARSERS = {
    StringType(): lambda text: text,
    LongType(): parse_bigint,
    DoubleType(): parse_double,
    TimestampNTZType(): parse_datetime,
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse `text` with the strict parser for `data_type`."""
    if data_type not in _PARSERS:
        raise ValueError(f"CSV fields cannot be read as {data_type.simpleString()}")
    return _PARSERS[data_type](text)


def csv_fields(line: Column) -> Column:
    """Parse a CSV line into unquoted fields. The common case, with no quotes, is a plain split."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
