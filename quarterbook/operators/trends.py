"""Per-company time series metrics: year-over-year growth, trailing twelve months (TTM) and drawdowns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from quarterbook.functions.periods import (
    add_quarters,
    company_quarter_window,
    prior_year_value,
)
from quarterbook.functions.ratios import growth_rate, safe_ratio
from quarterbook.operators.mart import (
    YOY_LAG_QUARTERS,
    filter_dated_rows,
    filter_plausible_margins,
)


def calendar_revenue_growth(mart_df: DataFrame) -> DataFrame:
    """Compute nominal and inflation-adjusted revenue growth over the same calendar quarter of the prior year.

    ``base_shifted`` flags rows where the stored ``revenue_yoy``, a row-based lag, uses a different base quarter.
    """
    real_revenue = try_divide("revenue", "cpi")
    lagged_quarter = lag("quarter_start", YOY_LAG_QUARTERS).over(
        Window.partitionBy("company_id").orderBy("quarter_start")
    )
    growth_df = filter_dated_rows(mart_df).withColumns(
        {
            "calendar_yoy": growth_rate("revenue", prior_year_value("revenue")),
            "real_yoy": growth_rate(real_revenue, prior_year_value(real_revenue)),
            "base_shifted": coalesce(
                lagged_quarter != add_quarters("quarter_start", -4), lit(False)
            ),
        }
    )
    return growth_df.filter(isnotnull("revenue")).select(
        "company_id",
        "quarter_start",
        "revenue_yoy",
        "calendar_yoy",
        "real_yoy",
        "base_shifted",
    )


def trailing_year_metrics(mart_df: DataFrame) -> DataFrame:
    """Compute rolling four-quarter (TTM) sums, which remove seasonality, and the related financial ratios."""

    def trailing_sum(col_name: str) -> Column:
        ttm_window = company_quarter_window(-3, 0)
        return when(
            count(col_name).over(ttm_window) == 4, F.sum(col_name).over(ttm_window)
        )

    ttm_cols = {
        f"ttm_{col_name}": trailing_sum(col_name)
        for col_name in ("revenue", "operating_income", "net_income")
    }
    return (
        filter_dated_rows(mart_df)
        .withColumns(ttm_cols)
        .select(
            "company_id",
            "quarter_start",
            *ttm_cols,
            safe_ratio("ttm_operating_income", "ttm_revenue").alias(
                "ttm_operating_margin"
            ),
            safe_ratio("ttm_net_income", "assets").alias("return_on_assets"),
            safe_ratio("liabilities", "assets").alias("leverage"),
        )
    )


def margin_drawdown(mart_df: DataFrame, margin: str = "gross_margin") -> DataFrame:
    """Return each company's maximum margin drawdown and the first quarter in which it recovered to the prior peak."""
    company_window = Window.partitionBy("company_id")
    running_peak = F.max(struct(col(margin).alias("level"), "quarter_start")).over(
        company_window.orderBy("quarter_start")
    )
    drawdown = struct(
        (col("peak.level") - col(margin)).alias("depth"),
        (-unix_date("quarter_start")).alias("earliest_first"),
        "quarter_start",
        "peak",
    )
    is_recovered = (col("quarter_start") > col("worst.quarter_start")) & (
        col(margin) >= col("worst.peak.level")
    )
    return (
        filter_plausible_margins(mart_df, margin)
        .withColumn("peak", running_peak)
        .withColumn("worst", F.max(drawdown).over(company_window))
        .filter(col("worst.depth") > 0)
        .groupBy(
            "company_id",
            col("worst.depth").alias("drawdown"),
            col("worst.peak.quarter_start").alias("peak_quarter"),
            col("worst.quarter_start").alias("trough_quarter"),
        )
        .agg(F.min(when(is_recovered, col("quarter_start"))).alias("recovery_quarter"))
    )
