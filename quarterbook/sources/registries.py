"""Concept and series registries, read from the input directory if present and otherwise built from defaults."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.domain import MACRO_SERIES, METRIC_CONCEPTS
from quarterbook.sources import files, schemas
from quarterbook.sources.tables import create_literal_table, read_table, table_path


def concept_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric with its concept tags in priority order."""
    default_rows = [
        (metric, list(concepts)) for metric, concepts in METRIC_CONCEPTS.items()
    ]
    return _read_or_default(default_rows, spark, data_dir, "concept_registry")


def series_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the macro series to ingest and their labels. Defaults to the five headline series."""
    default_rows = [(series_id, label) for label, series_id in MACRO_SERIES.items()]
    return _read_or_default(default_rows, spark, data_dir, "series_registry")


def _read_or_default(
    default_rows: list[tuple], spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    if files.exists(spark, table_path(data_dir, table_name)):
        return read_table(spark, data_dir, table_name)
    return create_literal_table(spark, default_rows, schemas.TABLES[table_name])
