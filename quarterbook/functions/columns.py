"""Helpers for building column expressions.

Long expressions used by most jobs are written as SQL strings. A SQL string takes one JVM call, whereas the
equivalent chain of ``Column`` methods takes hundreds, a noticeable overhead for short jobs and micro-batches.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, inline, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def to_sql_literals(*values: str) -> str:
    """Format strings as escaped, comma-separated SQL literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )


def select_column_by_name(selector: str, names: Iterable[str]) -> Column:
    """For each row, return the value of the column in ``names`` whose name equals the value of ``selector``."""
    return expr(
        f"CASE {selector} {' '.join(f'WHEN {to_sql_literals(name)} THEN {name}' for name in names)} END"
    )


def explode_rows(*rows: dict[str, Column]) -> Column:
    """Explode each input row into the given rows, each a mapping from column name to value."""
    return inline(
        array(
            *[
                struct(*[value.alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )
