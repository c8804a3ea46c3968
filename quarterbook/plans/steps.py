"""Individual build and dashboard steps, each run over the full input, for tracing data lineage."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit

from quarterbook.domain import MARGINS, PLAUSIBLE_MARGIN_RANGE, STRATEGIES
from quarterbook.functions import formats, ratios
from quarterbook.operators import (
    comparisons,
    dashboard,
    documents,
    ingest,
    macro,
    mart,
    quality,
    staging,
)
from quarterbook.operators.frames import salted_join
from quarterbook.operators.resolution import COMPANY_QUARTER_KEY
from quarterbook.plans import build, ingestion, models
from quarterbook.plans.dashboard import comparison_view
from quarterbook.session import run_concurrently
from quarterbook.sources.tables import read_table, union_by_name
from quarterbook.sources.warehouse import FACT_TABLE, Warehouse

# Ingestion


def facts_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each facts document and return its readable flag and taxonomy count."""
    parsed_df = documents.parse_facts(read_table(spark, data_dir, "facts_documents"))
    return _with_content_size(parsed_df, "facts", "taxonomies")


def series_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each series document and return its readable flag and observation count."""
    parsed_df = documents.parse_series(read_table(spark, data_dir, "series_documents"))
    return _with_content_size(parsed_df, "observations", "observations")


def series_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten readable series documents to one row per observation, keeping values as strings."""
    return documents.flatten_series(
        read_table(spark, data_dir, "series_documents").drop("fetched_at")
    )


def observation_start_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter fetched observations to those on or after the start date."""
    return ingest.filter_observations_since(series_flatten(spark, data_dir))


def series_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetched observations of registered series, joining their labels before flattening."""
    documents_df = read_table(spark, data_dir, "series_documents")
    registry_df = read_table(spark, data_dir, "series_registry")
    labelled_df = salted_join(
        documents_df.select("document_id", "series_id"),
        registry_df,
        "series_id",
        spread_by="document_id",
    )
    observations_df = documents.flatten_series(
        documents.join_document_bodies(labelled_df, documents_df)
    )
    return observations_df.select(
        "series_id", "document_id", "obs_date", "obs_value", "series_label"
    )


def unit_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter fetched entries to dollar amounts in the main taxonomy."""
    return ingest.filter_by_unit(ingestion.facts_flatten(spark, data_dir))


def concept_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetched dollar entries for registered concepts, with their metric and tag priority."""
    return ingest.join_concept_registry(
        unit_filter(spark, data_dir), read_table(spark, data_dir, "concept_registry")
    )


def company_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source document for each registered company."""
    return ingest.join_company_registry(
        ingestion.current_filings(spark, data_dir),
        read_table(spark, data_dir, "companies"),
    )


def parquet_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both feeds to the landing directory as Parquet and return their row counts."""
    warehouse = Warehouse.in_scratch(spark)

    def land_feed(feed: ingestion.Feed) -> DataFrame:
        count_df = quality.count_rows(ingestion.land(warehouse, feed, feed.index()))
        return count_df.select(lit(feed.raw_table).alias("source_name"), "row_count")

    return union_by_name(
        *run_concurrently(
            spark,
            [
                partial(land_feed, feed)
                for feed in ingestion.read_feeds(spark, data_dir)
            ],
        )
    )


def stack_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union loaded and delivered facts; delivery fields are null for loaded facts."""
    return union_by_name(
        read_table(spark, data_dir, "raw_facts"),
        read_table(spark, data_dir, "fact_deliveries"),
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw facts per company."""
    return quality.count_rows(read_table(spark, data_dir, "raw_facts"), "company_id")


# Staging


def required_fields_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw facts to those with a value and an end date."""
    return read_table(spark, data_dir, "raw_facts").filter(staging.is_complete())


def typed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the date columns of complete raw facts to the date type."""
    return staging.cast_fact_dates(required_fields_filter(spark, data_dir))


def period_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts per reporting period, including the period's length in days."""
    return quality.count_rows(
        models.stage_facts(spark, data_dir), "period_start", "period_end", "period_days"
    )


def quarter_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts by period end date and assigned calendar quarter."""
    return quality.count_rows(
        models.stage_facts(spark, data_dir), "period_end", "quarter_start"
    )


def period_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts by period length and assigned period type."""
    return quality.count_rows(
        models.stage_facts(spark, data_dir), "period_days", "period_type"
    )


def series_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported macro observations with parsed dates and numeric values."""
    return macro.clean_series(read_table(spark, data_dir, "raw_series"))


# Metrics


def flow_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved flow facts that cover standalone quarters."""
    return models.resolve_facts(spark, data_dir).filter(staging.is_quarter_flow())


def balance_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved assets and liabilities."""
    return models.resolve_facts(spark, data_dir).filter(staging.is_balance())


def mart_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved flow and balance facts that feed the fact table."""
    return models.resolve_facts(spark, data_dir).filter(staging.is_mart_input())


def year_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar year and quarter number of each company-quarter."""
    return mart.with_calendar(
        models.quarterly_amounts(spark, data_dir).select(*COMPANY_QUARTER_KEY)
    )


def gross_profit_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported or derived gross profit along with revenue and cost of revenue."""
    amounts_df = models.quarterly_amounts(spark, data_dir)
    return mart.with_gross_profit(
        amounts_df.select(
            *COMPANY_QUARTER_KEY, "revenue", "cost_of_revenue", "gross_profit"
        )
    )


def margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three margins for each company-quarter."""
    amounts_df = mart.with_gross_profit(models.quarterly_amounts(spark, data_dir))
    return mart.with_margins(amounts_df).select(*COMPANY_QUARTER_KEY, *MARGINS)


def revenue_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and its year-over-year growth, using a four-row lag per company."""
    return mart.with_revenue_yoy(
        models.quarterly_amounts(spark, data_dir).select(
            *COMPANY_QUARTER_KEY, "revenue"
        )
    )


def macro_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the reported amounts to the macro values for their quarter."""
    return mart.join_macro(
        models.quarterly_amounts(spark, data_dir), models.macro_context(spark, data_dir)
    )


def dimension_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarters of registered companies with their registry attributes."""
    return models.financial_rows(spark, data_dir).select(
        *mart.COMPANY_COLUMNS, "quarter_start"
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's surrogate key and natural key columns."""
    return models.financial_rows(spark, data_dir).select(
        *COMPANY_QUARTER_KEY, "profitability_id"
    )


# Dashboard


def mart_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published fact table with quarter labels, as loaded by the dashboard."""
    facts_df = build.create_warehouse_with_marts(spark, data_dir).table(FACT_TABLE)
    return facts_df.withColumn("quarter_label", formats.quarter_label("quarter_start"))


def ordered_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table sorted by company, then by quarter."""
    return models.fact_rows(spark, data_dir).orderBy(*dashboard.display_order())


def year_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct years available for comparisons."""
    return dashboard.get_distinct_years(models.financial_rows(spark, data_dir))


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operating margin time series for each company."""
    return dashboard.get_metric_series(
        models.financial_rows(spark, data_dir), "operating_margin"
    )


def latest_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fact row for each company."""
    return dashboard.get_latest_per_company(models.fact_rows(spark, data_dir))


def prior_year_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each fact row has a matching row for the same quarter of the prior year."""
    return dashboard.with_prior_year_flag(
        models.financial_rows(spark, data_dir).select(*COMPANY_QUARTER_KEY)
    )


def year_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company-quarters within each comparison's year range, for both sides."""
    return comparison_view(spark, data_dir).select(
        "comparison_id", "side", *COMPANY_QUARTER_KEY
    )


def company_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each comparison's selected margin into one column per side."""
    return comparisons.pair_margins(comparison_view(spark, data_dir))


def quarter_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter label for each fact row."""
    label = formats.quarter_label("quarter_start").alias("quarter_label")
    return models.financial_rows(spark, data_dir).select(*COMPANY_QUARTER_KEY, label)


def revenue_billions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's revenue in billions."""
    scaled_revenue = ratios.to_billions("revenue").alias("revenue_b")
    return models.financial_rows(spark, data_dir).select(
        *COMPANY_QUARTER_KEY, scaled_revenue
    )


def report_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each fact row's KPIs as strings for reports."""
    return models.financial_rows(spark, data_dir).select(
        *COMPANY_QUARTER_KEY, *dashboard.format_kpis()
    )


# Data quality checks upstream of the marts


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for nulls in the raw columns that the build requires."""
    checks = [quality.not_null(column) for column in ("val", "end_date", "filed")]
    return quality.run_checks(
        "raw_facts", read_table(spark, data_dir, "raw_facts"), checks
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each identifier column in the company registry for uniqueness."""
    checks = [quality.unique(column) for column in ("company_id", "cik", "ticker")]
    return quality.run_checks(
        "companies", read_table(spark, data_dir, "companies"), checks
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the company registry for unknown strategy labels."""
    checks = [quality.accepted_values("strategy", STRATEGIES)]
    return quality.run_checks(
        "companies", read_table(spark, data_dir, "companies"), checks
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count company-quarters with no registered company, before they are dropped from the fact table."""
    amounts_df = models.quarterly_amounts(spark, data_dir)
    companies_df = read_table(spark, data_dir, "companies")
    return quality.check_relationship(
        build.METRICS_VIEW, amounts_df, "company_id", companies_df
    )


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all three margins are within the plausible range, for registered and unregistered companies."""
    checks = [
        quality.accepted_range(margin, *PLAUSIBLE_MARGIN_RANGE) for margin in MARGINS
    ]
    return quality.run_checks(build.METRICS_VIEW, margins(spark, data_dir), checks)


def _with_content_size(
    parsed_df: DataFrame, field_name: str, output_col: str
) -> DataFrame:
    size = greatest(F.size(col("content")[field_name]), lit(0))
    return parsed_df.withColumns(
        {"readable": isnotnull("content"), output_col: size}
    ).drop("content")
