"""Warehouse build: load the raw tables, publish the models and validate the marts.

Every step overwrites its entire output and reads only the output of earlier steps. Builds are therefore
idempotent: rerunning after a completed or interrupted build produces the same tables as a single clean run.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_distinct, lit

from quarterbook.functions.columns import explode_rows
from quarterbook.operators import macro, mart, quality, staging
from quarterbook.plans import ingestion, models
from quarterbook.session import run_concurrently
from quarterbook.sources import files
from quarterbook.sources.tables import (
    create_literal_table,
    read_table,
    union_by_name,
    table_path,
)
from quarterbook.sources.warehouse import (
    COMPANY_DIMENSION,
    FACT_TABLE,
    RAW_FACTS,
    RAW_SERIES,
    NotPublishedError,
    Warehouse,
)

log = logging.getLogger(__name__)

STAGED_FACTS_VIEW = "stg_sec_financials"
STAGED_MACRO_VIEW = "stg_fred_macro"
METRICS_VIEW = "int_quarterly_metrics"
MODEL_MATERIALIZATIONS = {
    STAGED_FACTS_VIEW: "view",
    STAGED_MACRO_VIEW: "view",
    METRICS_VIEW: "view",
    COMPANY_DIMENSION: "table",
    FACT_TABLE: "table",
}
# Maps each landed source to its target table and the key column used for distinct counts.
RAW_SOURCES = {
    "raw_facts": (RAW_FACTS, "company_id"),
    "raw_series": (RAW_SERIES, "series_id"),
}


def load_raw(warehouse: Warehouse, landed_dir: str) -> DataFrame:
    """Overwrite the raw tables with both landed sources, unchanged, and return row and distinct key counts.

    Nothing is overwritten if either source is missing.
    """
    spark = warehouse.spark
    for source in RAW_SOURCES:
        if not files.exists(spark, table_path(landed_dir, source)):
            raise FileNotFoundError(
                f"{table_path(landed_dir, source)} is missing; ingest before loading."
            )

    def load_source(source: str, table_name: str, key_col: str) -> DataFrame:
        loaded_df = warehouse.publish_table(
            table_name, read_table(spark, landed_dir, source)
        )
        counts_df = loaded_df.agg(
            count("*").alias("row_count"), count_distinct(key_col).alias("key_count")
        )
        return counts_df.select(lit(source).alias("source_name"), "*")

    return union_by_name(
        *run_concurrently(
            spark,
            [
                partial(load_source, source, *target)
                for source, target in RAW_SOURCES.items()
            ],
        )
    )


def publish_views(
    warehouse: Warehouse, raw_facts_df: DataFrame, raw_series_df: DataFrame
) -> DataFrame:
    """Publish the two staging views and the quarterly metrics view, and return the metrics view."""
    staged_df = warehouse.publish_view(
        STAGED_FACTS_VIEW, staging.stage_facts(raw_facts_df)
    )
    warehouse.publish_view(STAGED_MACRO_VIEW, macro.stage_macro(raw_series_df))
    metrics_df = mart.compute_quarterly_metrics(
        mart.quarterly_amounts(staged_df), macro.build_macro_context(raw_series_df)
    )
    return warehouse.publish_view(METRICS_VIEW, metrics_df)


def publish_marts(
    warehouse: Warehouse, metrics_df: DataFrame, companies: DataFrame
) -> None:
    """Write the company dimension and the fact table."""
    marts = {
        COMPANY_DIMENSION: mart.company_dimension(companies),
        FACT_TABLE: mart.build_profitability_mart(metrics_df, companies),
    }
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.publish_table, name, df) for name, df in marts.items()],
    )


def transform(warehouse: Warehouse, companies: DataFrame) -> None:
    """Publish all five models from the warehouse's raw tables."""
    metrics_df = publish_views(
        warehouse, warehouse.table(RAW_FACTS), warehouse.table(RAW_SERIES)
    )
    publish_marts(warehouse, metrics_df, companies)
    _get_model_log(warehouse).append(MODEL_MATERIALIZATIONS)


def attach(warehouse: Warehouse) -> dict[str, str]:
    """Register an existing warehouse's models as views, and return each model's materialization type.

    The views are session-scoped, and nothing is written or computed. They read the current version of the raw
    tables, so attach again after another process reloads them.
    """
    materializations = _get_model_log(warehouse).last()
    if materializations is None:
        raise NotPublishedError(
            f"There are no models in {warehouse.location}. Build the warehouse first."
        )
    for name in (COMPANY_DIMENSION, FACT_TABLE):
        warehouse.publish_view(name, warehouse.table(name))
    publish_views(warehouse, warehouse.table(RAW_FACTS), warehouse.table(RAW_SERIES))
    return materializations


def describe_columns(warehouse: Warehouse) -> DataFrame:
    """Open an existing warehouse in a new session, and list each model's columns with data types and null counts."""
    reopened_warehouse = warehouse.in_new_session()

    def profile_model(name: str, materialization: str) -> DataFrame:
        model_df = reopened_warehouse.spark.table(name)
        counts_df = model_df.agg(
            count("*").alias("row_count"),
            array(*map(count, model_df.columns)).alias("filled"),
        )
        column_stats = [
            {
                "column_no": lit(col_index + 1),
                "column_name": lit(col_name),
                "data_type": lit(data_type),
                "row_count": col("row_count"),
                "null_count": col("row_count") - col("filled")[col_index],
            }
            for col_index, (col_name, data_type) in enumerate(model_df.dtypes)
        ]
        return counts_df.select(
            lit(name).alias("model_name"),
            lit(materialization).alias("kind"),
            explode_rows(*column_stats),
        )

    return union_by_name(
        *[
            profile_model(name, materialization)
            for name, materialization in attach(reopened_warehouse).items()
        ]
    )


def check(warehouse: Warehouse) -> DataFrame:
    """Run all checks on the published marts, then write, log and return the report. Failures cause no rollback."""
    results_df = quality.check_marts(
        warehouse.table(FACT_TABLE), warehouse.table(COMPANY_DIMENSION)
    )
    report_df = warehouse.write_report("checks", results_df)
    for row in report_df.collect():
        level = logging.WARNING if row.failing else logging.INFO
        log.log(level, "%s %s (%d failing)", row.status, row.check_name, row.failing)
    return report_df


def refresh(
    warehouse: Warehouse, feeds: Sequence[ingestion.Feed], companies: DataFrame
) -> DataFrame:
    """Run the ingest, load, transform and check steps in order, and return the check report."""
    run_concurrently(
        warehouse.spark,
        [partial(ingestion.run_ingest, warehouse, feed) for feed in feeds],
    )
    load_raw(warehouse, ingestion.get_landing_dir(warehouse))
    transform(warehouse, companies)
    return check(warehouse)


def describe_models(warehouse: Warehouse) -> DataFrame:
    """Read each published model by name, and return its materialization type, row count and column count."""
    spark = warehouse.spark

    def describe_model(name: str, materialization: str) -> tuple[str, str, int, int]:
        model_df = (
            spark.table(name) if materialization == "view" else warehouse.table(name)
        )
        return name, materialization, model_df.count(), len(model_df.columns)

    rows = run_concurrently(
        spark,
        [partial(describe_model, *model) for model in MODEL_MATERIALIZATIONS.items()],
    )
    return create_literal_table(
        spark,
        rows,
        "model_name STRING, kind STRING, row_count BIGINT, column_count INT",
    )


def create_warehouse_with_marts(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with both marts, for queries that read published tables."""
    warehouse = Warehouse.in_scratch(spark)
    publish_marts(
        warehouse,
        models.quarterly_metrics(spark, data_dir),
        read_table(spark, data_dir, "companies"),
    )
    return warehouse


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed facts and series into raw warehouse tables, and return row and distinct key counts."""
    return load_raw(Warehouse.in_scratch(spark), data_dir)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three views and two marts from raw facts and series, run the checks, and return a model summary."""
    warehouse = Warehouse.in_scratch(spark)
    read_input = partial(read_table, spark, data_dir)
    publish_marts(
        warehouse,
        publish_views(warehouse, read_input("raw_facts"), read_input("raw_series")),
        read_input("companies"),
    )
    _, summary_df = run_concurrently(
        spark, [partial(check, warehouse), partial(describe_models, warehouse)]
    )
    return summary_df


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild everything from the fetched documents, and return the published fact table."""
    warehouse = Warehouse.in_scratch(spark)
    refresh(
        warehouse,
        ingestion.read_feeds(spark, data_dir),
        read_table(spark, data_dir, "companies"),
    )
    return warehouse.table(FACT_TABLE)


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, then list its models' columns from a new session."""
    warehouse = Warehouse.in_scratch(spark)
    load_raw(warehouse, data_dir)
    transform(warehouse, read_table(spark, data_dir, "companies"))
    return describe_columns(Warehouse(spark, warehouse.location))


def _get_model_log(warehouse: Warehouse) -> files.RecordLog:
    return files.RecordLog(warehouse.spark, warehouse.path("models"))
