"""Date arithmetic for reporting periods and quarters, independent of the session time zone."""

from collections.abc import Mapping

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    datediff,
    expr,
    first,
    floor,
    quarter,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

from quarterbook.domain import PERIOD_DAY_RANGES
from quarterbook.functions.columns import ColumnOrName, as_column, to_sql_literals

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def period_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from ``start`` to ``end``, or null if either is null."""
    return datediff(end, start)


def period_type(
    days: str, bands: Mapping[str, tuple[int, int]] = PERIOD_DAY_RANGES
) -> Column:
    """Classify a period length by the ranges in ``bands``: ``instant`` if null, ``other`` if no range matches."""
    cases = [
        f"WHEN {days} BETWEEN {low} AND {high} THEN {to_sql_literals(name)}"
        for name, (low, high) in bands.items()
    ]
    return expr(
        f"CASE WHEN {days} IS NULL THEN 'instant' {' '.join(cases)} ELSE 'other' END"
    )


def quarter_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its calendar quarter."""
    return trunc(date, "quarter")


def quarter_index(date: ColumnOrName = "quarter_start") -> Column:
    """Return a sequential index that increases by one per calendar quarter."""
    return F.year(date) * 4 + quarter(date)


def add_quarters(date: ColumnOrName, quarters: Column | int) -> Column:
    """Add the given number of calendar quarters to a date."""
    return add_months(date, quarters * 3)


def company_quarter_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a range window partitioned by company, with bounds in calendar quarters relative to the current row."""
    return (
        Window.partitionBy("company_id")
        .orderBy(quarter_index())
        .rangeBetween(start_offset, end_offset)
    )


def prior_year_value(column: ColumnOrName) -> Column:
    """Return the company's value for the same quarter of the prior year, or null if that row is missing."""
    return first(column).over(company_quarter_window(-4, -4))


def is_within_years(
    min_year: Column, max_year: Column, year: ColumnOrName = "year"
) -> Column:
    """Check that the year is non-null and within the inclusive range. A null bound is treated as unbounded."""
    year = as_column(year)
    return (
        year.isNotNull()
        & (min_year.isNull() | (year >= min_year))
        & (max_year.isNull() | (year <= max_year))
    )


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(
        floor(unix_seconds(instant) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )
