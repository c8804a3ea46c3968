"""Extract raw rows from current documents using the company, concept and series registries.

The concept registry has one row per metric and is always broadcast. The other two grow with the data, so Spark
broadcasts them only if they fit under its broadcast threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, posexplode, when

from quarterbook.domain import OBSERVATION_START, TAXONOMY, UNIT
from quarterbook.functions.parsing import iso_date
from quarterbook.operators.documents import (
    get_latest_readable_documents,
    flatten_facts,
    flatten_series,
    join_document_bodies,
)
from quarterbook.operators.frames import salted_join
from quarterbook.sources.schemas import RAW_FACT_COLUMNS


def rank_concepts(concept_registry: DataFrame) -> DataFrame:
    """Explode each metric's concept list into rows, with the list position as ``concept_priority``."""
    return concept_registry.select(
        "metric", posexplode("concepts").alias("concept_priority", "concept")
    )


def filter_by_unit(
    entries: DataFrame, unit: str = UNIT, taxonomy: str = TAXONOMY
) -> DataFrame:
    """Keep the entries that exactly match the given taxonomy and unit."""
    return entries.filter((col("taxonomy") == taxonomy) & (col("unit") == unit))


def join_concept_registry(entries: DataFrame, concept_registry: DataFrame) -> DataFrame:
    """Keep the entries with a registered concept, adding their metric and tag priority."""
    return entries.join(broadcast(rank_concepts(concept_registry)), "concept")


def join_company_registry(fetches: DataFrame, companies: DataFrame) -> DataFrame:
    """Keep the rows of registered filers, emitting one row per company (share class) with the filer's CIK."""
    return fetches.join(companies.select("company_id", "company_name", "cik"), "cik")


def join_series_registry(fetches: DataFrame, series_registry: DataFrame) -> DataFrame:
    """Keep the rows of registered series, adding their label."""
    return fetches.join(series_registry, "series_id")


def filter_observations_since(
    observations: DataFrame, start: str = OBSERVATION_START
) -> DataFrame:
    """Keep the observations with a valid date on or after the ISO date ``start``."""
    return observations.filter(iso_date("obs_date") >= lit(start).cast("date"))


def filing_rows(
    current: DataFrame,
    documents: DataFrame,
    companies: DataFrame,
    concept_registry: DataFrame,
    unit: str = UNIT,
    taxonomy: str = TAXONOMY,
) -> DataFrame:
    """Extract the raw facts from the ``current`` documents, each with its source ``document_id``.

    Companies are joined before the bodies are flattened, so the entries themselves are never shuffled.
    """
    entries = flatten_facts(
        join_document_bodies(join_company_registry(current, companies), documents)
    )
    return join_concept_registry(
        filter_by_unit(entries, unit, taxonomy), concept_registry
    ).select("document_id", *RAW_FACT_COLUMNS)


def series_rows(
    current: DataFrame,
    documents: DataFrame,
    series_registry: DataFrame,
    start: str = OBSERVATION_START,
) -> DataFrame:
    """Extract the raw observations from the ``current`` documents, each with its source ``document_id``."""
    observations = flatten_series(
        join_document_bodies(join_series_registry(current, series_registry), documents)
    )
    return filter_observations_since(observations, start).select(
        "document_id", "series_id", "series_label", "obs_date", "obs_value"
    )


def classify_document_status(
    index: DataFrame, key: str, registry: DataFrame, ingested: DataFrame
) -> DataFrame:
    """Assign each document a status that explains why it did or did not contribute to the ``ingested`` rows.

    The first matching status applies, in this order: ``unreadable``, ``unregistered``, ``superseded`` (by a newer
    readable document), ``empty``, ``used``.
    """
    registered = registry.select(key, lit(True).alias("registered")).distinct()
    current = get_latest_readable_documents(index, key).select(
        "document_id", lit(True).alias("is_current")
    )
    used = ingested.select("document_id", lit(True).alias("used")).distinct()
    status = (
        when(~col("readable"), "unreadable")
        .when(col("registered").isNull(), "unregistered")
        .when(col("is_current").isNull(), "superseded")
        .when(col("used").isNull(), "empty")
        .otherwise("used")
    )
    return (
        salted_join(index, registered, key, spread_by="document_id", how="left")
        .join(current, "document_id", "left")
        .join(used, "document_id", "left")
        .select("document_id", col(key).alias("source_key"), status.alias("status"))
    )
