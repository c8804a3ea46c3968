"""Streaming jobs over fetched documents. The latest readable document replaces the rows for its filer or series."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarterbook.domain import OBSERVATION_START
from quarterbook.operators import documents, ingest, macro
from quarterbook.session import run_concurrently
from quarterbook.sources import schemas
from quarterbook.sources.files import write_parquet
from quarterbook.sources.keyed_table import KeyedTable
from quarterbook.sources.scratch import materialize
from quarterbook.sources.tables import create_literal_table, read_table
from quarterbook.sources.warehouse import Warehouse
from quarterbook.streaming.landing import Landing


def upsert_latest_documents(
    landing: Landing,
    table_name: str,
    key: str,
    extract: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Upsert ``extract(latest_df, documents_df)`` for each key's latest readable document, and return the table.

    A state table tracks each key's current document, even one that produced no rows, so a late-arriving older fetch
    overwrites nothing. Replays are idempotent: the document is still the current one and replaces its own rows.
    Unreadable documents are quarantined, and both tables are rebucketed as they grow.
    """
    warehouse = landing.warehouse
    spark = landing.warehouse.spark
    empty_df = create_literal_table(spark, [], schemas.TABLES[landing.table])
    empty_fetches_df = empty_df.select(key, "fetched_at", "document_id")
    num_buckets = landing.buckets()
    target_table = warehouse.keyed_table(
        table_name, extract(empty_fetches_df, empty_df).schema, key, num_buckets
    )
    state_table = KeyedTable(
        spark,
        warehouse.path("state", f"{table_name}_documents"),
        empty_fetches_df.schema,
        key,
        num_buckets,
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        run_concurrently(spark, [target_table.arrange, state_table.arrange])
        index_df = materialize(documents.index_documents(batch_df))
        incoming_df = documents.get_latest_readable_documents(index_df, key)
        latest_df = documents.get_latest_fetches(
            incoming_df.unionByName(state_table.read(state_table.buckets_of(index_df))),
            key,
        )
        updates_df = materialize(latest_df.join(index_df, "document_id", "left_semi"))

        def quarantine_unreadable() -> None:
            unreadable_df = documents.join_document_bodies(
                documents.filter_unreadable_documents(index_df), batch_df
            )
            write_parquet(
                unreadable_df, warehouse.path("quarantine", table_name, batch_name)
            )

        run_concurrently(
            spark,
            [
                partial(
                    target_table.upsert,
                    updates_df.select(key),
                    extract(updates_df, batch_df),
                ),
                partial(state_table.upsert, updates_df.select(key), updates_df),
                quarantine_unreadable,
            ],
        )

    landing.for_each_batch(table_name, process_batch)
    return target_table.read()


def ingest_documents(
    landing: Landing, companies: DataFrame, concept_registry: DataFrame
) -> DataFrame:
    """Upsert the raw facts from each filer's latest readable document."""
    extract = partial(
        ingest.filing_rows, companies=companies, concept_registry=concept_registry
    )
    return upsert_latest_documents(landing, "current_facts", "cik", extract)


def refresh_series(
    landing: Landing, series_registry: DataFrame, start: str = OBSERVATION_START
) -> DataFrame:
    """Upsert the quarterly means from each registered series' latest readable document."""

    def extract(latest_df: DataFrame, documents_df: DataFrame) -> DataFrame:
        observations_df = ingest.series_rows(
            latest_df, documents_df, series_registry, start
        )
        return macro.resample_quarterly(macro.clean_series(observations_df))

    return upsert_latest_documents(landing, "quarterly_series", "series_id", extract)


def stream_document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all facts documents as a stream and return the stored raw facts."""
    landing = Landing.replay(Warehouse.in_scratch(spark), data_dir, "facts_documents")
    read_input = partial(read_table, spark, data_dir)
    return ingest_documents(
        landing, read_input("companies"), read_input("concept_registry")
    )


def stream_macro_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all series documents as a stream and return the stored quarterly macro means."""
    landing = Landing.replay(Warehouse.in_scratch(spark), data_dir, "series_documents")
    return refresh_series(landing, read_table(spark, data_dir, "series_registry"))
