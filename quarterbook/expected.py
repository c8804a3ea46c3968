"""Reference SQL for validating query results against a second engine.

Each statement is stored under the query's name in the ``sql`` directory next to that query. Statements target
DuckDB views named after the input tables and favor clarity over performance. A ``${name}`` placeholder inlines
another statement as a subquery; files prefixed with an underscore are only used as subqueries.
"""

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("quarterbook.plans", "quarterbook.streaming")


@cache
def _load_sql_statements() -> dict[str, str]:
    sql_files = [
        sql_file
        for package in _PACKAGES
        for sql_file in (files(package) / "sql").iterdir()
    ]
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for sql_file in sql_files
    }


def list_reference_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(name for name in _load_sql_statements() if not name.startswith("_"))


def expected_sql(name: str) -> str:
    """Return the reference SQL for the named query, with all placeholders expanded."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{expected_sql(match[1])})",
        _load_sql_statements()[name],
    )
