"""Streaming jobs over fact deliveries: fact table refresh, restatement alerts, deduplication and monitoring."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import deliveries, resolution, staging
from quarterbook.plans.merges import IncrementalMart
from quarterbook.sources import schemas
from quarterbook.sources.keyed_table import MIN_BUCKETS, KeyedTable
from quarterbook.sources.tables import (
    create_literal_table,
    get_raw_facts_size_bytes,
    read_table,
    scale_shuffle_partitions,
)
from quarterbook.sources.warehouse import Warehouse
from quarterbook.streaming.landing import Landing
from quarterbook.streaming.sinks import (
    MergeOnReadTable,
    append_new_rows,
    write_streaming_aggregate,
    read_or_empty,
)


def refresh_mart(landing: Landing, mart: IncrementalMart) -> DataFrame:
    """Merge each micro-batch into the fact table, record it in the raw history, and return the fact table.

    A new table is published with the first batch or, if no files have landed, from the loaded facts alone.
    """
    landing.for_each_batch("mart_refresh", mart.merge)
    mart.ensure_published()
    return mart.read()


def raise_alerts(
    landing: Landing, raw_facts: DataFrame, fact_bytes: int = 0
) -> DataFrame:
    """Append an alert for every delivered fact that would supersede an amount published from ``raw_facts``.

    The first run resolves the amounts and stores them as the baseline for all later runs. The baseline and the
    alerts are both bucketed by company, so each batch reads only the buckets of the companies it contains.
    Pass the on-disk size of the raw facts as ``fact_bytes`` to scale the first run's shuffle partitions.
    """
    warehouse = landing.warehouse
    spark = landing.warehouse.spark
    amounts_df = deliveries.get_published_amounts(
        resolution.resolve_facts(staging.stage_facts(raw_facts))
    )
    baseline = KeyedTable(
        spark,
        warehouse.path("state", "alert_baseline"),
        amounts_df.schema,
        "company_id",
        MIN_BUCKETS,
    )
    baseline.arrange()
    if not baseline.exists():
        baseline.create(scale_shuffle_partitions(amounts_df, fact_bytes))
        baseline.arrange()
    path = warehouse.table_path("restatement_alerts")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        affected_buckets = baseline.buckets_of(batch_df)
        alerts_df = deliveries.find_superseding_facts(
            staging.stage_facts(batch_df), baseline.read(affected_buckets)
        )
        append_new_rows(
            alerts_df.select("*", baseline.bucket()), path, batch_name, affected_buckets
        )

    landing.for_each_batch("restatement_alerts", process_batch)
    schema_template_df = deliveries.find_superseding_facts(
        staging.stage_facts(landing.stream()), amounts_df
    )
    return read_or_empty(spark, path, schema_template_df.schema)


def distinct_facts(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the table of deduplicated facts, each with its first arrival time and occurrence count."""
    schema = deliveries.deduplicate_with_counts(
        create_literal_table(warehouse.spark, [], schemas.TABLES["fact_deliveries"])
    ).schema
    return MergeOnReadTable(
        warehouse.spark,
        warehouse.table_path("distinct_facts"),
        schema,
        deliveries.add_copies,
    )


def deduplicate(landing: Landing) -> DataFrame:
    """Append each micro-batch's counts to the table of distinct facts, and publish that table as a view.

    A batch does not read or rewrite existing data, and the deduplication window is not limited by memory.
    """
    table = distinct_facts(landing.warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(deliveries.deduplicate_with_counts(batch_df), batch_id)

    landing.drain(
        "distinct_facts", landing.stream().writeStream.foreachBatch(process_batch)
    )
    return landing.warehouse.publish_view("distinct_facts", table.read())


def monitor(landing: Landing) -> DataFrame:
    """Maintain volume, data quality and lateness statistics for delivered facts, per day and metric."""
    return write_streaming_aggregate(
        landing,
        "delivery_monitor",
        deliveries.compute_delivery_health(landing.stream()),
    )


def stream_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all deliveries as a stream and return the fact table, including arbitrarily late restatements."""
    landing = _replay(spark, data_dir)
    return refresh_mart(landing, IncrementalMart(landing.warehouse, data_dir))


def stream_restatement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all deliveries as a stream and return alerts for facts that restate published amounts."""
    landing = _replay(spark, data_dir)
    return raise_alerts(
        landing,
        read_table(spark, data_dir, "raw_facts"),
        get_raw_facts_size_bytes(spark, data_dir),
    )


def stream_fact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all deliveries as a stream and deduplicate facts across repeated filings and deliveries."""
    return deduplicate(_replay(spark, data_dir))


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all deliveries as a stream and return volume, data quality and lateness per day and metric."""
    return monitor(_replay(spark, data_dir))


def _replay(spark: SparkSession, data_dir: str) -> Landing:
    return Landing.replay(Warehouse.in_scratch(spark), data_dir, "fact_deliveries")
