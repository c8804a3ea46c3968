"""Clean macro series of any frequency and resample them to quarterly means."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    expr,
    sequence,
    when,
)

from quarterbook.domain import MACRO_SERIES, PERIOD_DAY_RANGES
from quarterbook.functions.columns import to_sql_literals
from quarterbook.functions.parsing import decimal_number, iso_date
from quarterbook.functions.periods import quarter_start
from quarterbook.functions.ratios import clamped_mean

MISSING_VALUE = "."


def clean_series(raw_series: DataFrame) -> DataFrame:
    """Drop observations marked as missing and parse the rest. Malformed dates and values become null."""
    non_missing = raw_series.filter(col("obs_value") != MISSING_VALUE)
    return non_missing.select(
        "series_id",
        iso_date("obs_date").alias("obs_date"),
        decimal_number("obs_value").alias("value"),
    )


def resample_quarterly(observations: DataFrame) -> DataFrame:
    """Compute the unweighted mean per series and calendar quarter. Partial quarters are kept; gaps are not filled."""
    by_quarter = observations.groupBy(
        "series_id", quarter_start("obs_date").alias("quarter_start")
    )
    return by_quarter.agg(
        clamped_mean("value").alias("value"), count("value").alias("observations")
    )


def pivot_series(
    observations: DataFrame, series: Mapping[str, str] = MACRO_SERIES
) -> DataFrame:
    """Pivot to one row per ``quarter_start`` with the mean ``value`` of each given series, or null if it has none."""
    means = [
        clamped_mean(
            f"if(series_id = {to_sql_literals(series_id)}, value, NULL)"
        ).alias(name)
        for name, series_id in series.items()
    ]
    return observations.groupBy("quarter_start").agg(*means)


def stage_macro(
    raw_series: DataFrame, series: Mapping[str, str] = MACRO_SERIES
) -> DataFrame:
    """Build the wide macro table, with a row for every quarter in which any series has an observation.

    Aggregating during the pivot shuffles one row per quarter and task, regardless of the number of series.
    Series not listed in ``series`` only contribute their quarters, so their values are not parsed.
    """
    selected_value = when(_series_filter(series), col("value"))
    observations = clean_series(raw_series).withColumns(
        {"quarter_start": quarter_start("obs_date"), "value": selected_value}
    )
    return pivot_series(observations, series)


def build_macro_context(
    raw_series: DataFrame, series: Mapping[str, str] = MACRO_SERIES
) -> DataFrame:
    """Build the wide macro table for joins, reading only the given series via predicate pushdown."""
    return stage_macro(raw_series.filter(_series_filter(series)), series)


def average_over_periods(
    quarters: DataFrame, raw_series: DataFrame, series: Mapping[str, str] = MACRO_SERIES
) -> DataFrame:
    """Add the mean of each given series over each distinct fiscal quarter, first and last day inclusive.

    Observations are pre-aggregated by day, and each day is exploded into the two or three calendar quarters in
    which a fiscal quarter containing it can end. This turns the range join into a broadcast hash join against a
    table whose size is bounded by the date range.
    """
    observations = clean_series(raw_series.filter(_series_filter(series))).dropna()
    daily_totals = observations.groupBy("series_id", "obs_date").agg(
        F.sum("value").alias("total"), count("*").alias("n")
    )
    latest_end = date_add("obs_date", PERIOD_DAY_RANGES["quarter"][1])
    ending_quarters = sequence(
        quarter_start("obs_date"), quarter_start(latest_end), expr("INTERVAL 3 MONTHS")
    )
    binned_totals = daily_totals.withColumn("ending_quarter", explode(ending_quarters))
    join_condition = (col("quarter_start") == col("ending_quarter")) & col(
        "obs_date"
    ).between(col("period_start"), col("period_end"))
    means = []
    for name, series_id in series.items():
        in_series = col("series_id") == series_id
        means.append(
            (
                F.sum(when(in_series, col("total"))) / F.sum(when(in_series, col("n")))
            ).alias(name)
        )
    return (
        quarters.join(broadcast(binned_totals), join_condition, "left")
        .groupBy(*quarters.columns)
        .agg(*means)
    )


def _series_filter(series: Mapping[str, str]) -> Column:
    return expr(f"series_id IN ({to_sql_literals(*series.values())})")
