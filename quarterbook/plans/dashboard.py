"""Dashboard tables for all companies and for each saved comparison."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarterbook.domain import MACROS, MARGINS
from quarterbook.operators import comparisons, dashboard
from quarterbook.plans import build, models
from quarterbook.session import run_concurrently
from quarterbook.sources.scratch import materialize
from quarterbook.sources.tables import read_table
from quarterbook.sources.warehouse import FACT_TABLE, Warehouse


def build_comparison_panels(
    warehouse: Warehouse, settings_df: DataFrame
) -> dict[str, DataFrame]:
    """Build all panels for the given comparisons from the published fact table, keyed by panel name."""
    facts_df = warehouse.table(FACT_TABLE)
    view_df, calendar = run_concurrently(
        warehouse.spark,
        [
            partial(
                materialize, comparisons.build_comparison_view(settings_df, facts_df)
            ),
            partial(dashboard.Calendar.of, facts_df),
        ],
    )
    margin_pairs_df = materialize(comparisons.pair_margins(view_df))
    gaps_df = comparisons.compute_margin_gaps(margin_pairs_df)
    return {
        "comparison_summary": comparisons.comparison_summary(
            settings_df, view_df, gaps_df, calendar
        ),
        "kpi_cards": comparisons.kpi_cards(view_df),
        "margin_gap": gaps_df,
        "widest_gap": comparisons.get_largest_gaps(gaps_df),
        "comparison_series": comparisons.comparison_series(view_df),
        "macro_overlay": comparisons.macro_overlay(
            settings_df, margin_pairs_df, calendar
        ),
    }


def write_comparison_report(
    warehouse: Warehouse, settings_df: DataFrame
) -> dict[str, DataFrame]:
    """Write each panel of the given comparisons as a report, and return the reports keyed by name."""
    panels = build_comparison_panels(warehouse, settings_df)
    reports = run_concurrently(
        warehouse.spark,
        [partial(warehouse.write_report, *panel) for panel in panels.items()],
    )
    return dict(zip(panels, reports, strict=True))


def write_ordered_export(warehouse: Warehouse) -> DataFrame:
    """Export the published fact table so that reading the files in name order yields rows in row number order."""
    return warehouse.write_report(
        "ordered_mart", dashboard.build_ordered_export(warehouse.table(FACT_TABLE))
    )


def comparison_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows for each saved comparison, filtered to its two companies and year range."""
    settings_df = read_table(spark, data_dir, "comparisons")
    return comparisons.build_comparison_view(
        settings_df, models.financial_rows(spark, data_dir)
    )


def comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full two-company dashboard for each saved comparison, and return one summary row per comparison."""
    settings_df = read_table(spark, data_dir, "comparisons")
    return write_comparison_report(
        build.create_warehouse_with_marts(spark, data_dir), settings_df
    )["comparison_summary"]


def ordered_mart_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table sorted by company and quarter, with quarter labels and revenue in billions."""
    return write_ordered_export(build.create_warehouse_with_marts(spark, data_dir))


def kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's revenue, margins and growth for its latest quarter."""
    return dashboard.kpi_snapshot(models.financial_rows(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both companies' latest KPIs within each comparison's year range, formatted for display."""
    return comparisons.kpi_cards(comparison_view(spark, data_dir))


def margin_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarterly gap in the selected margin between the two companies of each comparison."""
    return comparisons.compute_margin_gaps(
        comparisons.pair_margins(comparison_view(spark, data_dir))
    )


def widest_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter with the largest margin gap for each comparison."""
    return comparisons.get_largest_gaps(margin_gap(spark, data_dir))


def comparison_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both companies' margin and revenue time series for each comparison."""
    return comparisons.comparison_series(comparison_view(spark, data_dir))


def macro_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both companies' quarterly margins with the selected macro series for each comparison."""
    settings_df = read_table(spark, data_dir, "comparisons")
    required_cols = (
        "company_id",
        "company_name",
        "quarter_start",
        "year",
        "revenue",
        "revenue_yoy",
        *MARGINS,
        *MACROS,
    )
    facts_df = materialize(models.fact_rows(spark, data_dir).select(*required_cols))
    margin_pairs_df = comparisons.pair_margins(
        comparisons.build_comparison_view(settings_df, facts_df)
    )
    return comparisons.macro_overlay(
        settings_df, margin_pairs_df, dashboard.Calendar.of(facts_df)
    )


def macro_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the macro values for each quarter in the fact table, with the dashboard's selectable year range."""
    return dashboard.get_macro_by_quarter(models.fact_rows(spark, data_dir))


def leader_margin_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot operating margin into a quarter-by-company matrix for the five largest companies."""
    return dashboard.pivot_top_company_margins(models.financial_rows(spark, data_dir))
