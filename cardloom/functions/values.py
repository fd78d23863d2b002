"""Expressions for handling missing values, encoding flags and formatting category levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null. Spark treats NaN as a value, so it propagates through mean and max."""
    return F.when(~F.isnan(number), number)


def yes_no(flag: Column) -> Column:
    """Map exactly `Y` to 1, exactly `N` to 0 and anything else to null."""
    return F.when(flag == "Y", 1).when(flag == "N", 0).cast("bigint")


def indicator(condition: Column) -> Column:
    """Return 1 where `condition` is true and 0 where it is false or null."""
    return condition.eqNullSafe(True).cast("bigint")


def plain_decimal(number: Column) -> Column:
    """Format a float as a string without scientific notation or a trailing `.0`."""
    text = number.cast("string")
    sign = F.when(number < 0, "-").otherwise("")
    digits = F.regexp_replace(text, r"[-.]|0*E.*", "")
    exponent = F.get(F.split(text, "E"), 1).cast("int")
    leading_zeros = F.repeat(F.lit("0"), -exponent - 1)
    integer_part = F.rpad(digits, exponent + 1, F.lit("0"))
    expanded = (
        F.when(exponent.isNull(), text)
        .when(exponent < 0, F.concat(sign, F.lit("0."), leading_zeros, digits))
        .otherwise(
            F.concat(sign, integer_part, F.lit("."), F.substr(digits, exponent + 2))
        )
    )
    return F.regexp_replace(expanded, r"\.0?$", "")
