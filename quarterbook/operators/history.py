"""Bitemporal history of facts by filing date: restatements, validity intervals and point-in-time KPIs.

Each job first aggregates the facts to one row per filing date or year, so window sizes are bounded by the
calendar regardless of how often a company refiles.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    make_date,
    row_number,
    struct,
    try_divide,
)

from quarterbook.domain import FLOW_METRICS, MARGINS
from quarterbook.operators import mart, resolution
from quarterbook.operators.staging import is_mart_input

_FIGURE_KEY = ("company_id", "concept", "period_start", "period_end")
_AMOUNT_KEY = ("company_id", "quarter_start", "metric")


def detect_restatements(staged: DataFrame) -> DataFrame:
    """Return a row for each filing date on which a company changed a figure's previously filed value.

    A figure is one concept for one period. If it has several values on the same date, the largest is used.
    """
    filings = staged.dropna(subset=["period_end", "filed"])
    daily = filings.groupBy(*_FIGURE_KEY, "filed").agg(F.max("value").alias("value"))
    filing_window = Window.partitionBy(*_FIGURE_KEY).orderBy("filed")
    value = col("value")
    previous = col("previous_value")
    return (
        daily.select(
            *_FIGURE_KEY,
            "filed",
            lag("filed").over(filing_window).alias("previous_filed"),
            "value",
            lag("value").over(filing_window).alias("previous_value"),
        )
        .filter(value != previous)
        .withColumn("change_ratio", try_divide(value - previous, F.abs(previous)))
    )


def build_validity_intervals(staged: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each published amount, with ``valid_from`` inclusive and ``valid_to`` exclusive."""
    filings = staged.filter(is_mart_input()).dropna(subset=["quarter_start", "filed"])
    daily = filings.groupBy(*_AMOUNT_KEY, "filed").agg(
        F.min(resolution.claim()).alias("claim")
    )
    filing_window = Window.partitionBy(*_AMOUNT_KEY).orderBy("filed")
    running_window = filing_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        daily.withColumn("claim", F.min("claim").over(running_window))
        .withColumn("value", resolution.get_candidate_value("claim"))
        .withColumn(
            "changed", ~col("value").eqNullSafe(lag("value").over(filing_window))
        )
        .filter("changed")
        .select(
            *_AMOUNT_KEY,
            row_number().over(filing_window).alias("version_no"),
            "value",
            col("filed").alias("valid_from"),
            lead("filed").over(filing_window).alias("valid_to"),
        )
    )


def compute_year_end_kpis(staged: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each company's latest revenue and margins as of the end of every year that has any filing.

    Facts are resolved once per filing year and forward-filled, which avoids rebuilding the fact table for every
    year. A quarter's revenue never reverts to null, so the latest quarter with revenue is a running maximum.
    """
    filings = staged.withColumn("filed_year", F.year("filed")).filter(
        isnotnull("filed_year")
    )
    all_years = (
        filings.select("filed_year").distinct().agg(collect_list("filed_year")).scalar()
    )

    yearly = resolution.select_best_candidates(
        mart.filter_dated_rows(filings),
        (*resolution.COMPANY_QUARTER_KEY, "filed_year"),
        FLOW_METRICS,
    )
    quarter_window = Window.partitionBy(*resolution.COMPANY_QUARTER_KEY).orderBy(
        "filed_year"
    )
    versions = (
        yearly.repartition("company_id")
        .withColumns({name: F.min(name).over(quarter_window) for name in FLOW_METRICS})
        .transform(resolution.claimed_amounts)
        .filter(isnotnull("revenue"))
        .transform(mart.with_gross_profit)
        .transform(mart.with_margins)
    )

    company_window = Window.partitionBy("company_id").orderBy("filed_year")
    snapshots = (
        versions.groupBy("company_id", "filed_year")
        .agg(
            F.max(struct("quarter_start", "filed_year", "revenue", *MARGINS)).alias(
                "latest"
            )
        )
        .withColumns(
            {
                "latest": F.max("latest").over(company_window),
                "until": lead("filed_year").over(company_window),
            }
        )
        .join(companies.select("company_id"), "company_id")
        .withColumn("years", all_years)
    )
    effective_years = F.filter(
        "years",
        lambda year: (year >= col("filed_year"))
        & (isnull("until") | (year < col("until"))),
    )
    return snapshots.withColumn("year", explode(effective_years)).select(
        make_date("year", lit(12), lit(31)).alias("as_of"),
        "company_id",
        *[f"latest.{name}" for name in ("quarter_start", "revenue", *MARGINS)],
    )
