"""Dashboard datasets built from the fact table: latest KPIs, the calendar, margin pivots and the ordered export."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from quarterbook.domain import MACROS, MARGINS
from quarterbook.functions import formats
from quarterbook.functions.periods import prior_year_value
from quarterbook.functions.ratios import to_billions
from quarterbook.operators.frames import add_global_row_number
from quarterbook.operators.mart import filter_dated_rows
from quarterbook.sources.scratch import materialize
from quarterbook.sources.tables import create_literal_table

TOP_N_COMPANIES = 5


def display_order() -> list[Column]:
    """Return the sort order for display: by company, then by quarter with nulls last."""
    return [asc("company_id"), asc_nulls_last("quarter_start")]


def format_kpis() -> list[Column]:
    """Return columns that format revenue, margins and growth as report text."""
    return [
        formats.money_text("revenue").alias("revenue_text"),
        formats.percent_text("gross_margin").alias("gross_text"),
        formats.percent_text("operating_margin").alias("operating_text"),
        formats.signed_percent_text("revenue_yoy").alias("yoy_text"),
    ]


def get_metric_series(mart: DataFrame, column: str) -> DataFrame:
    """Return one column of the fact table as a time series per company."""
    return filter_dated_rows(mart).select(
        "company_id", "company_name", "quarter_start", column
    )


def with_prior_year_flag(mart: DataFrame) -> DataFrame:
    """Return dated rows with ``has_prior``: whether the company has a row for the same quarter a year earlier."""
    return filter_dated_rows(mart).withColumn(
        "has_prior", prior_year_value("quarter_start").isNotNull()
    )


def get_latest_per_company(mart: DataFrame) -> DataFrame:
    """Return the latest dated row for each company, even if its revenue is null."""
    newest_first = Window.partitionBy("company_id").orderBy(desc("quarter_start"))
    return (
        filter_dated_rows(mart)
        .withColumn("recency", row_number().over(newest_first))
        .filter("recency = 1")
        .drop("recency")
    )


def kpi_snapshot(mart: DataFrame) -> DataFrame:
    """Return each company's latest revenue and margins. Growth is null unless a prior-year row exists."""
    return get_latest_per_company(with_prior_year_flag(mart)).select(
        "company_id",
        "company_name",
        "strategy",
        "quarter_start",
        to_billions("revenue").alias("revenue_b"),
        "gross_margin",
        "operating_margin",
        "has_prior",
        when(col("has_prior"), col("revenue_yoy")).alias("revenue_yoy"),
    )


def get_distinct_years(mart: DataFrame) -> DataFrame:
    """Return the distinct years in the fact table, in ascending order."""
    return filter_dated_rows(mart).select("year").distinct().orderBy("year")


def get_macro_by_quarter(mart: DataFrame) -> DataFrame:
    """Return one row per quarter with its macro values, its company count and the fact table's year range."""
    by_quarter = filter_dated_rows(mart).groupBy("quarter_start", "year")
    calendar = by_quarter.agg(
        count("*").alias("company_count"), *[F.max(name).alias(name) for name in MACROS]
    )
    with_year_range = calendar.agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        collect_list(struct("*")).alias("quarters"),
    )
    return with_year_range.select("first_year", "last_year", inline("quarters")).select(
        "quarter_start", "year", "first_year", "last_year", "company_count", *MACROS
    )


@dataclass(frozen=True)
class Calendar:
    """The fact table's quarters with their macro values, and its year range (``None`` if the table is empty)."""

    quarters: DataFrame
    first_year: int | None
    last_year: int | None

    @classmethod
    def of(cls, mart: DataFrame) -> "Calendar":
        """Build the calendar from the fact table in a single pass."""
        quarters = get_macro_by_quarter(mart)
        rows = quarters.collect()
        years = [row.year for row in rows]
        table = create_literal_table(mart.sparkSession, rows, quarters.schema)
        return cls(table, min(years, default=None), max(years, default=None))


def pivot_margin_by_company(
    mart: DataFrame, margin: str, companies: Mapping[str, str | None]
) -> DataFrame:
    """Pivot a margin to one row per quarter and one column per entry of ``companies`` (column name to company id).

    Quarters in which the margin is null for all of these companies are omitted.
    """
    rows = filter_dated_rows(mart).filter(
        col("company_id").isin(*companies.values()) & isnotnull(margin)
    )
    pivot_columns = [
        F.max(when(col("company_id") == company_id, col(margin))).alias(name)
        for name, company_id in companies.items()
    ]
    return rows.groupBy("quarter_start").agg(*pivot_columns)


def pivot_top_company_margins(
    mart: DataFrame, margin: str = "operating_margin", top_n: int = TOP_N_COMPANIES
) -> DataFrame:
    """Pivot a margin for the top companies by total revenue, as ``margin_1``, ``margin_2``, etc. in rank order."""
    rows = materialize(
        filter_dated_rows(mart).select("company_id", "quarter_start", "revenue", margin)
    )
    totals = rows.groupBy("company_id").agg(F.sum("revenue").alias("total")).dropna()
    top_ids = [
        row.company_id
        for row in totals.orderBy(desc("total"), "company_id").take(top_n)
    ]
    columns = {
        f"margin_{rank + 1}": top_ids[rank] if rank < len(top_ids) else None
        for rank in range(top_n)
    }
    return pivot_margin_by_company(rows, margin, columns).select(
        "quarter_start", lit(",".join(top_ids)).alias("leader_ids"), *columns
    )


def build_ordered_export(mart: DataFrame) -> DataFrame:
    """Return the fact table's chart columns, numbered and range-partitioned by company and then quarter."""
    rows = mart.select(
        "company_id", "company_name", "quarter_start", "revenue", *MARGINS
    )
    return add_global_row_number(rows, display_order()).select(
        "row_no",
        "company_id",
        "company_name",
        "quarter_start",
        formats.quarter_label("quarter_start").alias("quarter_label"),
        to_billions("revenue").alias("revenue_b"),
        *MARGINS,
    )
