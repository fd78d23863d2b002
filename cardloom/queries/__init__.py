"""Predefined `(spark, data_dir) -> DataFrame` queries over a folder of input tables.

Queries write intermediate output to a new folder under `spark.checkpoint.dir`. To choose the
output location, call the underlying function in `plans` or `streaming` directly.

For queries expressible in plain SQL, `sql/` contains the equivalent DuckDB statement, and the
tests compare the two results.
"""

import re
from importlib.resources import files


def equivalent_sql(name: str) -> str:
    """Load `sql/<name>.sql` and recursively inline the statements it references."""
    return expand_sql(
        (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_sql(statement: str) -> str:
    """Replace each `${name}` placeholder with the SQL statement of that name."""
    return re.sub(r"\$\{(\w+)\}", lambda match: equivalent_sql(match[1]), statement)
