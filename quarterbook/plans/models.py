"""Warehouse models computed from the input tables, from staging through to the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quarterbook.operators import (
    fourth_quarter,
    macro,
    mart,
    period_chains,
    resolution,
    staging,
)
from quarterbook.sources.tables import (
    get_raw_facts_size_bytes,
    read_table,
    scale_shuffle_partitions,
)
from quarterbook.sources.warehouse import COMPANY_DIMENSION, FACT_TABLE, Warehouse

COMPLETED_TABLE = "fct_profitability_completed"


def stage_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw fact dates, assign calendar quarters and classify each fact by period length."""
    return staging.stage_facts(read_table(spark, data_dir, "raw_facts"))


def resolve_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tags and restatements to one value per company, quarter, metric and period type."""
    resolved_df = resolution.resolve_facts(stage_facts(spark, data_dir))
    return scale_shuffle_partitions(
        resolved_df, get_raw_facts_size_bytes(spark, data_dir)
    )


def quarterly_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the resolved amounts to one row per company and quarter, without derived metrics."""
    return mart.quarterly_amounts(stage_facts(spark, data_dir))


def series_quarterly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every macro series to calendar-quarter means, regardless of its source frequency."""
    return macro.resample_quarterly(
        macro.clean_series(read_table(spark, data_dir, "raw_series"))
    )


def stage_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per quarter with a column for each headline macro series."""
    return macro.stage_macro(read_table(spark, data_dir, "raw_series"))


def macro_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline macro series by quarter without reading any other series."""
    return macro.build_macro_context(read_table(spark, data_dir, "raw_series"))


def quarterly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly amounts, margins, growth and macro context for registered and unregistered companies."""
    return mart.compute_quarterly_metrics(
        quarterly_amounts(spark, data_dir), macro_context(spark, data_dir)
    )


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table rows without writing them."""
    return mart.build_profitability_mart(
        quarterly_metrics(spark, data_dir), read_table(spark, data_dir, "companies")
    )


def financial_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table rows without macro columns, for analyses that do not need the series."""
    metrics_df = mart.compute_quarterly_metrics(quarterly_amounts(spark, data_dir))
    return mart.build_profitability_mart(
        metrics_df, read_table(spark, data_dir, "companies")
    )


def dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company dimension rows without writing them."""
    return mart.company_dimension(read_table(spark, data_dir, "companies"))


def company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the company dimension with its strategy labels."""
    return Warehouse.in_scratch(spark).publish_table(
        COMPANY_DIMENSION, dimension_rows(spark, data_dir)
    )


def profitability_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table: every registered company's amounts, margins, growth and macro context by quarter."""
    return Warehouse.in_scratch(spark).publish_table(
        FACT_TABLE, fact_rows(spark, data_dir)
    )


def fourth_quarter_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive standalone fourth fiscal quarters as the annual figure minus the first nine months."""
    return fourth_quarter.fourth_quarter_flows(resolve_facts(spark, data_dir))


def build_completed_mart(
    spark: SparkSession, data_dir: str, macro_df: DataFrame | None = None
) -> DataFrame:
    """Build the fact table rows with imputed fourth quarters, without writing them."""
    metrics_df = mart.compute_quarterly_metrics(
        fourth_quarter.impute_fourth_quarters(resolve_facts(spark, data_dir)), macro_df
    )
    mart_df = mart.build_profitability_mart(
        metrics_df, read_table(spark, data_dir, "companies")
    )
    return mart_df.select(*mart_df.drop("derived_metrics").columns, "derived_metrics")


def completed_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table with unreported fourth quarters imputed from annual filings."""
    mart_df = build_completed_mart(spark, data_dir, macro_context(spark, data_dir))
    return Warehouse.in_scratch(spark).publish_table(COMPLETED_TABLE, mart_df)


def period_chain_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive unreported quarters by adding and subtracting reported periods."""
    return period_chains.derive_chained_quarters(resolve_facts(spark, data_dir))


def fiscal_period_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the macro series over each company's fiscal quarters instead of calendar quarters."""
    revenue_df = resolve_facts(spark, data_dir).filter(
        (col("metric") == "revenue") & staging.is_quarter_flow()
    )
    quarters_df = revenue_df.select(
        "company_id", "quarter_start", "period_start", "period_end"
    )
    return macro.average_over_periods(
        quarters_df, read_table(spark, data_dir, "raw_series")
    )
