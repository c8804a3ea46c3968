"""Incremental updates to published tables: new deliveries, refetched filings and revised series.

A table is bucketed on its first merge. The next full rebuild discards that layout.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, when, xxhash64

from quarterbook.domain import METRICS
from quarterbook.operators import documents, macro, mart, quality, resolution, staging
from quarterbook.plans import ingestion
from quarterbook.plans.build import RAW_SOURCES
from quarterbook.session import run_concurrently
from quarterbook.sources import files, schemas
from quarterbook.sources.keyed_table import (
    MIN_BUCKETS,
    SLICE_COLUMN,
    KeyedTable,
    bucket_count,
)
from quarterbook.sources.scratch import materialize
from quarterbook.sources.tables import read_table, get_table_size_bytes, table_path
from quarterbook.sources.warehouse import FACT_TABLE, Warehouse


class IncrementalMart:
    """Incrementally maintain the published fact table as facts are delivered and series are revised.

    A state table (``claims``) stores the best candidate per company, quarter and metric. Deliveries are resolved
    against this state, so a merge never rescans the raw history, and a restatement of any age costs the same as a
    new filing. Selecting the best candidate is idempotent and order-independent, so a merge can be repeated or
    retried after a failure at any point. The state and fact tables use the same buckets, whose count scales with
    the state size. A merge shuffles the candidates once per table, directly into the write tasks.
    """

    def __init__(self, warehouse: Warehouse, data_dir: str):
        spark, key = warehouse.spark, "company_id"
        self._spark = spark
        self._warehouse = warehouse
        self._data_dir = data_dir
        self._companies = read_table(spark, data_dir, "companies")
        self._delivered = warehouse.path("history", "delivered_facts")
        buckets = bucket_count(_get_raw_size_bytes(warehouse, data_dir, "raw_facts"))
        self._claims = KeyedTable(
            spark,
            warehouse.path("state", "claims"),
            resolution.CANDIDATES_SCHEMA,
            key,
            buckets,
        )
        self._table = warehouse.keyed_table(
            FACT_TABLE, schemas.PROFITABILITY, key, self._claims.buckets
        )

    def read(self) -> DataFrame:
        """Read the current fact table."""
        return self._table.read()

    def raw_history(self) -> DataFrame:
        """Return the union of the loaded raw facts and all subsequent deliveries."""
        loaded_df = read_raw_source(self._warehouse, self._data_dir, "raw_facts")
        if not files.exists(self._spark, self._delivered):
            return loaded_df
        reader = self._spark.read.schema(schemas.RAW_FACTS)
        return loaded_df.unionByName(
            reader.parquet(self._delivered, recursiveFileLookup=True)
        )

    def ensure_published(self) -> None:
        """Build the state and fact tables from the full history if the fact table does not exist."""
        if not self._table.exists():
            self._claims.create(
                resolution.select_best_candidates(
                    staging.stage_facts(self.raw_history())
                )
            )
            self._table.create(self._rows(self._claims.read()))

    def merge(self, deliveries_df: DataFrame, batch_name: str | None = None) -> None:
        """Write deliveries to the history as a named batch and rewrite the affected companies' buckets.

        ``batch_name`` defaults to a fingerprint of the rows, so merging them again does not duplicate the history.
        If the fact table is not yet published, it is built once from the history, including these deliveries.
        """

        def write_history() -> None:
            deliveries_df.write.parquet(
                files.child(self._delivered, batch_name or _fingerprint(deliveries_df)),
                mode="overwrite",
            )

        def update_table() -> None:
            updates_df = materialize(
                resolution.select_best_candidates(staging.stage_facts(deliveries_df))
            )
            buckets = self._claims.buckets_of(updates_df)
            repartition = self._claims.slicer()
            self._claims.rewrite(
                buckets,
                lambda df: resolution.merge_candidates(df, updates_df, repartition),
                keeps_keys=True,
            )
            self._table.overwrite_buckets(self._rows(self._claims.read(buckets)))

        if self._table.exists():
            self._claims.arrange()
            self._table.arrange(self._claims.buckets)
            run_concurrently(self._spark, [write_history, update_table])
        else:
            write_history()
            self.ensure_published()

    def update_macro(self, raw_series_df: DataFrame) -> None:
        """Refresh the macro columns of all stored rows and use the same values for subsequent merges."""
        self._macro = materialize(macro.build_macro_context(raw_series_df))
        self._table.rewrite(
            range(self._table.buckets), lambda df: mart.join_macro(df, self._macro)
        )

    @cached_property
    def _macro(self) -> DataFrame:
        return materialize(
            macro.build_macro_context(
                read_raw_source(self._warehouse, self._data_dir, "raw_series")
            )
        )

    def _rows(self, candidates_df: DataFrame) -> DataFrame:
        repartition = self._claims.slicer()
        metrics_df = mart.compute_quarterly_metrics(
            repartition(resolution.claimed_amounts(candidates_df)),
            self._macro,
            [SLICE_COLUMN],
        )
        return mart.build_profitability_mart(
            metrics_df, repartition(self._companies), [SLICE_COLUMN]
        )


def read_raw_source(warehouse: Warehouse, data_dir: str, source: str) -> DataFrame:
    """Read raw facts or series from the warehouse, falling back to ``data_dir`` if they are not loaded."""
    table_name, _ = RAW_SOURCES[source]
    return (
        warehouse.table(table_name)
        if _is_loaded(warehouse, source)
        else read_table(warehouse.spark, data_dir, source)
    )


def open_raw_table(warehouse: Warehouse, data_dir: str, source: str) -> KeyedTable:
    """Open the warehouse's raw facts or series table for upserts.

    An existing table keeps its rows. A missing table is initialized from the warehouse's landing directory
    or, if nothing has been ingested, from ``data_dir``.
    """
    table = _get_raw_table(warehouse, source)
    table.arrange()
    if not table.exists():
        source_dir = _resolve_source_dir(warehouse, data_dir, source)
        table.buckets = bucket_count(
            get_table_size_bytes(warehouse.spark, source_dir, source)
        )
        table.create(read_table(warehouse.spark, source_dir, source))
    return table


def upsert_refetched(raw_table: KeyedTable, feed: ingestion.Feed) -> DataFrame:
    """Replace the stored raw rows of every registered company or series that has a readable document.

    Rows that are no longer in the document are deleted. Returns the refetched keys.
    """
    index_df = feed.index()
    latest_df = documents.get_latest_readable_documents(index_df, feed.key)
    refetched_keys_df = materialize(
        feed.registry.join(latest_df, feed.key, "left_semi").select(feed.owner)
    )
    raw_table.upsert(refetched_keys_df, feed.rows(index_df).drop("document_id"))
    return refetched_keys_df


def merge_deliveries(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Merge delivered facts into the warehouse's fact table and return it with each row's change type."""
    incremental_mart = IncrementalMart(warehouse, data_dir)
    incremental_mart.ensure_published()
    before_df = materialize(
        incremental_mart.read().select(
            *resolution.COMPANY_QUARTER_KEY, *METRICS, "revenue_yoy"
        )
    )
    incremental_mart.merge(read_table(warehouse.spark, data_dir, "fact_deliveries"))
    return mart.with_change_type(incremental_mart.read(), before_df)


def merge_filings(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Upsert facts documents into the raw facts table and return per-company row counts before and after."""
    raw_table = open_raw_table(warehouse, data_dir, "raw_facts")

    def count_rows_per_company(count_col: str) -> DataFrame:
        return quality.count_rows(raw_table.read(), "company_id").withColumnRenamed(
            "row_count", count_col
        )

    before_df = materialize(count_rows_per_company("rows_before"))
    refetched_keys_df = upsert_refetched(
        raw_table, ingestion.read_filings_feed(warehouse.spark, data_dir)
    )
    outcome = (
        when(isnull("refetched"), "kept")
        .when(isnull("rows_before"), "added")
        .otherwise("replaced")
    )
    return (
        before_df.join(
            refetched_keys_df.withColumn("refetched", lit(True)), "company_id", "full"
        )
        .join(count_rows_per_company("rows_after"), "company_id", "left")
        .select("company_id", outcome.alias("outcome"), "rows_before", "rows_after")
        .fillna(0)
    )


def merge_series(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Upsert series documents into the raw series table, then refresh and return the fact table."""
    incremental_mart = IncrementalMart(warehouse, data_dir)
    incremental_mart.ensure_published()
    raw_table = open_raw_table(warehouse, data_dir, "raw_series")
    upsert_refetched(raw_table, ingestion.read_series_feed(warehouse.spark, data_dir))
    incremental_mart.update_macro(raw_table.read())
    return incremental_mart.read()


def incremental_mart_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table, merge new and restated facts into it, and flag the changed rows."""
    return merge_deliveries(Warehouse.in_scratch(spark), data_dir)


def refetch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw facts and replace the rows of refetched companies, leaving other companies unchanged."""
    return merge_filings(Warehouse.in_scratch(spark), data_dir)


def macro_update_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table and merge refetched macro series into it, leaving financial columns unchanged."""
    return merge_series(Warehouse.in_scratch(spark), data_dir)


def _get_raw_table(warehouse: Warehouse, source: str) -> KeyedTable:
    table_name, key = RAW_SOURCES[source]
    return warehouse.keyed_table(table_name, schemas.TABLES[source], key, MIN_BUCKETS)


def _is_loaded(warehouse: Warehouse, source: str) -> bool:
    """Check whether the raw table exists, first recovering it if an interrupted merge left it partially moved."""
    table_name, _ = RAW_SOURCES[source]
    if not warehouse.is_published(table_name):
        _get_raw_table(warehouse, source).arrange()
    return warehouse.is_published(table_name)


def _get_raw_size_bytes(warehouse: Warehouse, data_dir: str, source: str) -> int:
    table_name, _ = RAW_SOURCES[source]
    path = (
        warehouse.table_path(table_name)
        if _is_loaded(warehouse, source)
        else table_path(data_dir, source)
    )
    return files.size_in_bytes(warehouse.spark, path)


def _resolve_source_dir(warehouse: Warehouse, data_dir: str, source: str) -> str:
    landing_dir = ingestion.get_landing_dir(warehouse)
    return (
        landing_dir
        if files.is_write_complete(warehouse.spark, table_path(landing_dir, source))
        else data_dir
    )


def _fingerprint(df: DataFrame) -> str:
    count, checksum = df.agg(
        F.count("*"), F.sum(xxhash64(*df.columns).cast("decimal(38, 0)"))
    ).first()
    return f"rows-{count}-{int(checksum or 0) & (2**64 - 1):016x}"
