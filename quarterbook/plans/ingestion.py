"""Ingestion: parse fetched documents into raw files in the landing zone, and report on what was fetched."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quarterbook.domain import OBSERVATION_START
from quarterbook.operators import concepts, documents, fetch_changes, ingest, quality
from quarterbook.session import run_concurrently
from quarterbook.sources import registries
from quarterbook.sources.files import write_parquet
from quarterbook.sources.scratch import materialize
from quarterbook.sources.tables import read_table, union_by_name, table_path
from quarterbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """A source of fetched documents and the function that extracts raw rows from the latest ones.

    ``key`` is the column that documents are fetched by; ``owner`` is the company or series ID column of the raw rows.
    """

    name: str
    raw_table: str
    key: str
    owner: str
    documents: DataFrame
    registry: DataFrame
    extract: Callable[[DataFrame, DataFrame], DataFrame]

    def index(self) -> DataFrame:
        """Validate each document body once and materialize the resulting index."""
        return materialize(documents.index_documents(self.documents))

    def rows(self, index: DataFrame) -> DataFrame:
        """Extract raw rows, including ``document_id``, from the latest readable document per key in ``index``."""
        return self.extract(
            documents.get_latest_readable_documents(index, self.key), self.documents
        )


def build_filings_feed(
    facts_documents_df: DataFrame, companies: DataFrame, concept_registry: DataFrame
) -> Feed:
    """Build the feed that extracts USD facts for registered companies and concepts from company facts documents."""
    extract = partial(
        ingest.filing_rows, companies=companies, concept_registry=concept_registry
    )
    return Feed(
        "facts",
        "raw_facts",
        "cik",
        "company_id",
        facts_documents_df,
        companies,
        extract,
    )


def build_series_feed(
    series_documents_df: DataFrame,
    series_registry: DataFrame,
    start: str = OBSERVATION_START,
) -> Feed:
    """Build the feed that extracts observations of registered series dated on or after ``start``."""
    extract = partial(ingest.series_rows, series_registry=series_registry, start=start)
    return Feed(
        "series",
        "raw_series",
        "series_id",
        "series_id",
        series_documents_df,
        series_registry,
        extract,
    )


def read_filings_feed(spark: SparkSession, data_dir: str) -> Feed:
    """Read the filings feed from the input tables."""
    read_input = partial(read_table, spark, data_dir)
    return build_filings_feed(
        read_input("facts_documents"),
        read_input("companies"),
        registries.concept_registry(spark, data_dir),
    )


def read_series_feed(spark: SparkSession, data_dir: str) -> Feed:
    """Read the series feed from the input tables."""
    return build_series_feed(
        read_table(spark, data_dir, "series_documents"),
        registries.series_registry(spark, data_dir),
    )


def read_feeds(spark: SparkSession, data_dir: str) -> list[Feed]:
    """Read the filings and series feeds from the input tables."""
    return [read_filings_feed(spark, data_dir), read_series_feed(spark, data_dir)]


def get_landing_dir(warehouse: Warehouse) -> str:
    """Return the landing directory for ingested Parquet files, which has the same layout as an input directory."""
    return warehouse.path("landing")


def land(warehouse: Warehouse, feed: Feed, index: DataFrame) -> DataFrame:
    """Overwrite the feed's raw rows in the landing directory, and return the written rows."""
    return write_parquet(
        feed.rows(index).drop("document_id"),
        table_path(get_landing_dir(warehouse), feed.raw_table),
    )


def run_ingest(
    warehouse: Warehouse, feed: Feed, index: DataFrame | None = None
) -> DataFrame:
    """Land a feed, and write reports of its unreadable documents and row counts per company or series.

    Pass a precomputed ``index`` to avoid rebuilding it.
    """
    index = feed.index() if index is None else index

    def report_unreadable() -> None:
        unreadable_df = warehouse.write_report(
            f"unreadable_{feed.name}", documents.filter_unreadable_documents(index)
        )
        log.info(
            "Skipping %d unreadable %s document(s)", unreadable_df.count(), feed.name
        )

    landed_df, _ = run_concurrently(
        warehouse.spark, [partial(land, warehouse, feed, index), report_unreadable]
    )
    warehouse.write_report(
        f"{feed.raw_table}_counts", quality.count_rows(landed_df, feed.owner)
    )
    return landed_df


def validate_documents(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the status of each document in a feed, and copy unreadable documents to the quarantine directory."""
    index = feed.index()
    unreadable_df = documents.join_document_bodies(
        documents.filter_unreadable_documents(index), feed.documents
    )
    write_parquet(unreadable_df, warehouse.path("quarantine", f"{feed.name}_documents"))
    status_df = ingest.classify_document_status(
        index, feed.key, feed.registry, feed.rows(index)
    )
    return status_df.select(lit(feed.name).alias("source_name"), "*")


def ingest_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each company's current facts document into raw facts with metric and tag priority, and land them."""
    return run_ingest(Warehouse.in_scratch(spark), read_filings_feed(spark, data_dir))


def ingest_macro_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each registered series' current document into raw observations, and land them."""
    return run_ingest(Warehouse.in_scratch(spark), read_series_feed(spark, data_dir))


def document_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each fetched document was ingested, with the reason if it was skipped."""
    validate = partial(validate_documents, Warehouse.in_scratch(spark))
    return union_by_name(
        *run_concurrently(
            spark, [partial(validate, feed) for feed in read_feeds(spark, data_dir)]
        )
    )


def current_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest readable facts document for each filer, including unregistered filers."""
    return documents.get_latest_readable_documents(
        documents.index_documents(read_table(spark, data_dir, "facts_documents")), "cik"
    )


def facts_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all readable facts documents into one row per entry, across all taxonomies, concepts and units."""
    return documents.flatten_facts(
        read_table(spark, data_dir, "facts_documents").drop("fetched_at")
    )


def fetch_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries added, removed and unchanged between consecutive fetches for each filer."""
    return fetch_changes.fetch_differences(
        read_table(spark, data_dir, "facts_documents")
    )


def macro_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the macro observations that were added, revised or removed by a later fetch."""
    return fetch_changes.detect_series_revisions(
        read_table(spark, data_dir, "series_documents")
    )


def concept_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concept tags missing from the registry, each with the metric that it likely duplicates."""
    latest_df = documents.join_document_bodies(
        current_filings(spark, data_dir), read_table(spark, data_dir, "facts_documents")
    )
    return concepts.find_unregistered_tags(
        documents.flatten_facts(latest_df), registries.concept_registry(spark, data_dir)
    )
