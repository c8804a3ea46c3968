"""Filing history: restatements, point-in-time warehouse snapshots and concept tag usage."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import concepts, history
from quarterbook.plans import models
from quarterbook.sources.tables import (
    get_raw_facts_size_bytes,
    read_table,
    scale_shuffle_partitions,
)
from quarterbook.sources.warehouse import Warehouse

HISTORY_TABLE = "fct_amount_history"


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every restatement of a previously filed amount."""
    restatements_df = history.detect_restatements(models.stage_facts(spark, data_dir))
    return scale_shuffle_partitions(
        restatements_df, get_raw_facts_size_bytes(spark, data_dir)
    )


def fact_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 history of each amount: every value and the interval in which it was current."""
    versions_df = history.build_validity_intervals(models.stage_facts(spark, data_dir))
    return Warehouse.in_scratch(spark).publish_table(HISTORY_TABLE, versions_df)


def point_in_time_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest revenue and margins as of each year end, for backtests without look-ahead bias."""
    return history.compute_year_end_kpis(
        models.stage_facts(spark, data_dir), read_table(spark, data_dir, "companies")
    )


def concept_tag_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where a company's time series switches from one concept tag to another."""
    return concepts.find_tag_switches(models.resolve_facts(spark, data_dir))


def concept_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that depend on tag priority because a lower-priority tag reports a different amount."""
    conflicts_df = concepts.find_tag_conflicts(models.stage_facts(spark, data_dir))
    return scale_shuffle_partitions(
        conflicts_df, get_raw_facts_size_bytes(spark, data_dir)
    )


def approx_tag_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct companies using each concept tag, per filing year and overall."""
    return concepts.estimate_tag_adoption(models.stage_facts(spark, data_dir))
