"""Reconciliation and data quality checks that detect inconsistent amounts and likely filing errors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from quarterbook.domain import FLOW_METRICS
from quarterbook.functions.periods import add_quarters, quarter_index
from quarterbook.operators import resolution
from quarterbook.operators.mart import filter_dated_rows

# Differences below one dollar are noise.
TOLERANCE = 1.0
OUTLIER_FACTOR = 100
NON_NEGATIVE_METRICS = ("revenue", "cost_of_revenue", "assets", "liabilities")


def find_gross_profit_mismatches(staged: DataFrame) -> DataFrame:
    """Return quarters whose reported gross profit differs from revenue minus cost, flagging those that mix filings."""
    metrics = ("revenue", "cost_of_revenue", "gross_profit")
    revenue, cost, reported = (resolution.get_candidate_value(name) for name in metrics)
    filing_days = [resolution.get_candidate_filing_day(name) for name in metrics]
    compared = resolution.select_best_candidates(staged, metrics=metrics).select(
        "company_id",
        "quarter_start",
        reported.alias("reported"),
        (revenue - cost).alias("derived"),
        (reported - (revenue - cost)).alias("difference"),
        (least(*filing_days) != greatest(*filing_days)).alias("mixed_filings"),
    )
    return compared.filter(F.abs("difference") >= TOLERANCE)


def annual_reconciliation(resolved: DataFrame) -> DataFrame:
    """Reconcile each annual flow against the sum of the standalone quarters within its fiscal year.

    A company has at most one resolved quarterly and one annual fact per metric and calendar quarter, so the
    collected arrays are small enough for a single row.
    """

    def collect_periods(period_type: str) -> Column:
        period = struct("period_start", "period_end", "value")
        return sort_array(collect_list(when(col("period_type") == period_type, period)))

    def is_within_fiscal_year(quarter: Column) -> Column:
        return (quarter["period_start"] >= col("period_start")) & (
            quarter["period_end"] <= col("period_end")
        )

    flows = resolved.filter(
        col("metric").isin(*FLOW_METRICS) & col("period_type").isin("quarter", "annual")
    )
    fiscal_years = (
        flows.groupBy("company_id", "metric")
        .agg(
            collect_periods("annual").alias("years"),
            collect_periods("quarter").alias("all_quarters"),
        )
        .select("company_id", "metric", "all_quarters", inline("years"))
        .withColumn("parts", F.filter("all_quarters", is_within_fiscal_year)["value"])
    )
    quarter_sum = aggregate("parts", lit(0.0), lambda acc, x: acc + x)
    status = (
        when(isnull("difference"), "incomplete")
        .when(F.abs("difference") < TOLERANCE, "balanced")
        .otherwise("mismatch")
    )
    return (
        fiscal_years.select(
            "company_id",
            "metric",
            "period_start",
            "period_end",
            col("value").alias("annual_value"),
            size("parts").cast("long").alias("quarters"),
            when(size("parts") > 0, quarter_sum).alias("quarter_sum"),
        )
        .withColumn(
            "difference",
            when(col("quarters") == 4, col("annual_value") - col("quarter_sum")),
        )
        .withColumn("status", status)
    )


def amount_outliers(staged: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Return published amounts that look like sign or scale errors relative to the company's median for the metric."""
    amounts = resolution.claimed_amounts(
        resolution.select_best_candidates(
            filter_dated_rows(staged), metrics=NON_NEGATIVE_METRICS
        )
    )
    unpivoted = amounts.unpivot(
        ["company_id", "quarter_start"], list(NON_NEGATIVE_METRICS), "metric", "value"
    ).dropna()
    value = col("value")
    typical_value = col("typical_value")
    finding = (
        when(value < 0, "negative")
        .when(value == 0, "zero")
        .when(value > typical_value * factor, "too_large")
        .when(value * factor < typical_value, "too_small")
    )
    median = F.median(when(value > 0, value)).over(
        Window.partitionBy("company_id", "metric")
    )
    return (
        unpivoted.select(
            "company_id",
            "metric",
            "quarter_start",
            "value",
            median.alias("typical_value"),
        )
        .withColumn("finding", finding)
        .filter(isnotnull("finding"))
    )


def find_quarter_gaps(mart: DataFrame) -> DataFrame:
    """Return the ranges of consecutive calendar quarters without revenue within each company's history.

    ``absent_rows`` counts the quarters in a gap that have no row at all; these shift the base period for growth.
    """
    company_window = Window.partitionBy("company_id").orderBy("quarter_start")

    def count_skipped(index: Column) -> Column:
        return index - lag(index).over(company_window) - 1

    revenue_rows = (
        filter_dated_rows(mart)
        .withColumn("row_no", row_number().over(company_window))
        .filter(isnotnull("revenue"))
    )
    return revenue_rows.select(
        "company_id",
        add_quarters(lag("quarter_start").over(company_window), 1).alias(
            "first_missing"
        ),
        add_quarters("quarter_start", -1).alias("last_missing"),
        count_skipped(quarter_index()).alias("missing_quarters"),
        (count_skipped(quarter_index()) - count_skipped(col("row_no"))).alias(
            "absent_rows"
        ),
    ).filter(col("missing_quarters") > 0)
