"""Data quality: checks, quarantine, coverage, lineage and reconciliations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import lineage, quality, reconciliation
from quarterbook.plans import models
from quarterbook.session import run_concurrently
from quarterbook.sources.scratch import materialize
from quarterbook.sources.tables import read_table
from quarterbook.sources.warehouse import Warehouse

CLEAN_TABLE = "fct_profitability_clean"
QUARANTINE_TABLE = "fct_profitability_quarantine"


def quarantine(warehouse: Warehouse, facts_df: DataFrame) -> DataFrame:
    """Publish valid fact rows to the clean table and invalid rows to the quarantine table, and return the latter."""
    valid_df, invalid_df = quality.split_failing_rows(
        facts_df, quality.build_fact_row_checks()
    )
    tables = {CLEAN_TABLE: valid_df, QUARANTINE_TABLE: invalid_df}
    _, quarantined_df = run_concurrently(
        warehouse.spark,
        [partial(warehouse.publish_table, *table) for table in tables.items()],
    )
    return quarantined_df


def quality_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violation counts for the ten mart checks. Use ``quality.require_passing`` to enforce them."""
    checked_cols = (
        "profitability_id",
        "company_id",
        "quarter_start",
        "gross_margin",
        "operating_margin",
    )
    facts_df = materialize(models.financial_rows(spark, data_dir).select(*checked_cols))
    return quality.check_marts(facts_df, models.dimension_rows(spark, data_dir))


def quarantine_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the fact rows that fail checks, publish the valid rows, and return the quarantined rows."""
    quarantined_df = quarantine(
        Warehouse.in_scratch(spark), materialize(models.fact_rows(spark, data_dir))
    )
    return quarantined_df.select(
        "company_id",
        "quarter_start",
        "revenue",
        "gross_margin",
        "operating_margin",
        "violations",
    )


def source_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw row counts per company and series against the registries. Enforce with ``quality.require_coverage``."""
    read_input = partial(read_table, spark, data_dir)
    return quality.source_coverage(
        *map(read_input, ("raw_facts", "raw_series", "companies", "series_registry"))
    )


def orphan_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unregistered companies that are silently dropped from the fact table, and the data lost."""
    return lineage.find_orphan_companies(
        models.quarterly_amounts(spark, data_dir),
        read_table(spark, data_dir, "companies"),
    )


def raw_fact_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many raw facts reach the fact table and how many are dropped at each stage."""
    return lineage.count_facts_by_disposition(
        read_table(spark, data_dir, "raw_facts"),
        read_table(spark, data_dir, "companies"),
    )


def mart_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage of each fact row: source filing count, fallback tags and derived gross profit."""
    return lineage.build_mart_lineage(
        models.resolve_facts(spark, data_dir), read_table(spark, data_dir, "companies")
    )


def quarter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of consecutive calendar quarters missing from each company's revenue history."""
    return reconciliation.find_quarter_gaps(models.financial_rows(spark, data_dir))


def gross_profit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the quarters where reported gross profit does not match revenue minus cost."""
    return reconciliation.find_gross_profit_mismatches(
        models.stage_facts(spark, data_dir)
    )


def annual_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each annual amount against the sum of the standalone quarters in its fiscal year."""
    return reconciliation.annual_reconciliation(models.resolve_facts(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resolved amounts with likely sign or scale errors, the usual cause of failing margin checks."""
    return reconciliation.amount_outliers(models.stage_facts(spark, data_dir))
