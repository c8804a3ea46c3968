"""Quarterly revenue forecasting, backtested on each company's latest quarter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    get,
    map_from_arrays,
    map_keys,
    percentile_approx,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)

from quarterbook.functions.periods import quarter_index
from quarterbook.operators.mart import filter_dated_rows

MIN_HISTORY_QUARTERS = 8


def backtest_revenue(mart: DataFrame) -> DataFrame:
    """Hold out each company's latest revenue and forecast it from the earlier quarters.

    The baseline is the prior-year revenue. The forecast multiplies the last known revenue by the median growth
    ratio between the same two quarters in earlier years. The median captures both seasonality and trend, and is
    robust to a quarter that was filed at the wrong scale.
    """
    revenues = (
        filter_dated_rows(mart).filter(col("revenue") > 0).repartition("company_id")
    )
    entry = struct(quarter_index().alias("place"), "quarter_start", "revenue")
    histories = revenues.groupBy("company_id").agg(
        sort_array(collect_list(entry), asc=False).alias("history")
    )
    training_history = F.slice("history", 2, size("history"))
    holdout_split = histories.filter(size("history") > MIN_HISTORY_QUARTERS).select(
        "company_id",
        get("history", 0).alias("held_out"),
        get("history", 1).alias("last_known"),
        map_from_arrays(training_history["place"], training_history["revenue"]).alias(
            "known"
        ),
    )

    known_revenue = col("known")
    target_quarter = col("held_out.place")
    horizon = target_quarter - col("last_known.place")
    same_season = F.filter(
        map_keys(known_revenue), lambda quarter: (target_quarter - quarter) % 4 == 0
    )
    growth_ratios = array_compact(
        transform(
            same_season,
            lambda quarter: known_revenue[quarter] / known_revenue[quarter - horizon],
        )
    )
    baseline = known_revenue[target_quarter - 4]
    return holdout_split.filter(baseline.isNotNull()).select(
        "company_id",
        "held_out.quarter_start",
        col("held_out.revenue").alias("actual_revenue"),
        baseline.alias("baseline_revenue"),
        coalesce(
            col("last_known.revenue") * _array_median(growth_ratios), baseline
        ).alias("forecast_revenue"),
    )


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """Return one row with the company count and the median relative errors of the forecast and the baseline."""

    def median_error(name: str) -> Column:
        error = F.abs(col(f"{name}_revenue") - col("actual_revenue")) / col(
            "actual_revenue"
        )
        return percentile_approx(error, 0.5).alias(f"{name}_error")

    return backtest.agg(
        count("*").alias("companies"),
        median_error("forecast"),
        median_error("baseline"),
    )


def _array_median(values: Column) -> Column:
    sorted_values = sort_array(values)
    return (
        get(sorted_values, shiftright(size(values) - 1, 1))
        + get(sorted_values, shiftright(size(values), 1))
    ) / 2
