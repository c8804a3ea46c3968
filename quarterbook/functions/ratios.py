"""Ratios and statistics that return null when undefined, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, stddev_pop, try_divide, when

from quarterbook.domain import PLAUSIBLE_MARGIN_RANGE
from quarterbook.functions.columns import ColumnOrName, as_column


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    denominator = as_column(denominator)
    return try_divide(numerator, when(denominator > 0, denominator))


def growth_rate(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return ``value / base - 1``, or null if the base is zero. Negative bases are allowed."""
    return try_divide(value, base) - 1


def to_billions(amount: ColumnOrName) -> Column:
    """Convert an amount to billions."""
    return as_column(amount) / 1e9


def is_plausible_margin(margin: ColumnOrName) -> Column:
    """Check whether a margin is between -1 and 1, inclusive."""
    return as_column(margin).between(*PLAUSIBLE_MARGIN_RANGE)


def null_if_implausible(margin: ColumnOrName) -> Column:
    """Return the margin if it is between -1 and 1 inclusive, otherwise null."""
    return when(is_plausible_margin(margin), as_column(margin))


def clamped_mean(expr: str) -> Column:
    """Aggregate function: return the mean of a column or SQL expression, clamped to its min and max.

    Without clamping, floating-point error makes a constant series appear to vary: the mean of three 3.3s is not 3.3.
    """
    return F.expr(f"least(greatest(avg({expr}), min({expr})), max({expr}))")


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: return the Pearson correlation of two non-null columns, or null if either is constant."""
    return try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
