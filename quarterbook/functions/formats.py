"""Formatting for keys, labels and report text. Numbers are rounded half-even to one decimal place."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, concat, lit, quarter, year

from quarterbook.functions.columns import ColumnOrName, as_column
from quarterbook.functions.ratios import to_billions

NOT_AVAILABLE = "n/a"


def surrogate_key(company_id: ColumnOrName, quarter_start: ColumnOrName) -> Column:
    """A key such as ``AAA-2022-04-01``; null if either part is."""
    return concat(company_id, lit("-"), as_column(quarter_start).cast("string"))


def quarter_label(date: ColumnOrName) -> Column:
    """Format a date as a quarter label such as ``2022 Q2``."""
    return concat(year(date).cast("string"), lit(" Q"), quarter(date).cast("string"))


def money_text(amount: ColumnOrName) -> Column:
    """Format a dollar amount as ``$1,234.5B``, or ``n/a`` if null."""
    formatted = concat(
        lit("$"), _format_number(to_billions(amount), "#,##0.0"), lit("B")
    )
    return coalesce(formatted, lit(NOT_AVAILABLE))


def percent_text(fraction: ColumnOrName) -> Column:
    """Format a fraction as ``24.1%``, or ``n/a`` if null."""
    return coalesce(
        concat(_format_number(as_column(fraction) * 100, "0.0"), lit("%")),
        lit(NOT_AVAILABLE),
    )


def signed_percent_text(fraction: ColumnOrName) -> Column:
    """Format a fractional change as ``+5.2%``. Nulls are preserved so that reports can omit the line."""
    return concat(_format_number(as_column(fraction) * 100, "+0.0;-0.0"), lit("%"))


def _format_number(number: Column, pattern: str) -> Column:
    return call_function("format_number", number, lit(pattern))
