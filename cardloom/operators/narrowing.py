"""Downcast numeric columns to the narrowest types that fit their values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.names import column
from cardloom.operators.cleaning import nans_to_nulls
from cardloom.operators.stacking import literal_table

TYPE_BYTES = {
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "bigint": 8,
    "float": 4,
    "double": 8,
}
FLOAT32_MAX = (2 - 2**-23) * 2**127

_REPORT_SCHEMA = (
    "column_name string, old_type string, new_type string, min_value double, max_value double, "
    "old_bytes bigint, new_bytes bigint"
)


def narrowest_type(
    dtype: str, min_value: float, max_value: float, narrow_doubles: bool
) -> str:
    """Return the narrowest type of the same family whose range strictly contains both bounds."""
    if dtype in ("float", "double"):
        can_downcast = (
            narrow_doubles and -FLOAT32_MAX < min_value and max_value < FLOAT32_MAX
        )
        return "float" if can_downcast else dtype
    for candidate in ("tinyint", "smallint", "int"):
        limit = 2 ** (8 * TYPE_BYTES[candidate] - 1)
        if candidate == dtype or (-limit < min_value and max_value < limit - 1):
            return candidate
    return dtype


def downcast_numeric(
    df: DataFrame, narrow_doubles: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the DataFrame with numeric columns downcast, and a report of savings per column.

    Integer downcasts are lossless. Casting double to float keeps only about seven significant
    digits, so it is opt-in via `narrow_doubles`.
    """
    dtypes = {name: dtype for name, dtype in df.dtypes if dtype in TYPE_BYTES}
    min_max_exprs = [
        F.array(F.min(column(name)), F.max(column(name))) for name in dtypes
    ]
    row_count, *ranges = nans_to_nulls(df).agg(F.count("*"), *min_max_exprs).first()

    casts, report_rows = {}, []
    for (name, old_type), (min_value, max_value) in zip(
        dtypes.items(), ranges, strict=True
    ):
        new_type = (
            old_type
            if min_value is None
            else narrowest_type(old_type, min_value, max_value, narrow_doubles)
        )
        casts[name] = column(name).cast(new_type)
        bounds = (
            (None, None) if min_value is None else (float(min_value), float(max_value))
        )
        sizes = (row_count * TYPE_BYTES[old_type], row_count * TYPE_BYTES[new_type])
        report_rows.append((name, old_type, new_type, *bounds, *sizes))
    return df.withColumns(casts), literal_table(
        df.sparkSession, report_rows, _REPORT_SCHEMA
    )
