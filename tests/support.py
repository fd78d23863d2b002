"""Helpers for building small DataFrames and inspecting results."""

import io
import re
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

from cardloom.operators.stacking import literal_table
from cardloom.schemas import LATE_TRANSACTIONS, TRANSACTIONS

# A synthetic default purchase; tests override only the fields they exercise.
PURCHASE = {
    "card_id": "C_1",
    "authorized_flag": "Y",
    "category_1": "N",
    "category_2": 1.0,
    "category_3": "A",
    "merchant_id": "M_1",
    "merchant_category_id": 10,
    "subsector_id": 2,
    "city_id": 3,
    "state_id": 4,
    "installments": 1,
    "purchase_amount": -0.5,
    "purchase_date": datetime(2017, 6, 1, 12),
    "month_lag": -2,
}


def table(spark, schema, *rows):
    """Create a DataFrame from the given schema and rows."""
    return literal_table(spark, rows, schema)


def make_transactions(spark, *changes):
    """Create a transactions DataFrame with one row per dict of overrides to `PURCHASE`."""
    schema = (
        LATE_TRANSACTIONS if any("received_at" in c for c in changes) else TRANSACTIONS
    )
    rows = [
        [{**PURCHASE, **overrides}[name] for name in schema.names]
        for overrides in changes
    ]
    return literal_table(spark, rows, schema.simpleString())


def evaluate_column_function(spark, function, data_type, values):
    """Apply a column function to `values` and return the results in input order."""
    df = table(spark, f"place int, value {data_type}", *enumerate(values))
    return [row[1] for row in sorted(df.select("place", function(df.value)).collect())]


def rows_of(result):
    """Collect the rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, result.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def collect_by_key(result, *keys):
    """Collect the rows into a dict indexed by `keys`, asserting that each key is unique."""
    rows = result.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_query_plan(result, mode="formatted"):
    """Return a DataFrame's query plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain(mode)
    return buffer.getvalue()


def count_plan_nodes(result, node_type):
    """Count the nodes of the given type in a DataFrame's query plan."""
    return len(
        re.findall(rf"^\(\d+\) {node_type}\b", get_query_plan(result), re.MULTILINE)
    )


def get_file_mtimes(directory):
    """Map every file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def list_work_folders(spark):
    """Return the top-level folders in the session's checkpoint directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())


def read_csv_headers(directory):
    """Return the distinct header lines of the CSV files in a directory."""
    return {
        path.read_text().partition("\n")[0] for path in Path(directory).glob("*.csv")
    }


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
