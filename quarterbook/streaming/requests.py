"""Streaming audit of the generated SQL request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp

from quarterbook.functions.periods import utc_hour
from quarterbook.operators.sql_log import with_validation_result
from quarterbook.sources.scratch import materialize
from quarterbook.sources.warehouse import Warehouse
from quarterbook.streaming.landing import Landing

_HOURLY_VERDICT_KEYS = ["hour_start", "reason", "ok"]
_COUNTS_SCHEMA = "hour_start TIMESTAMP, reason STRING, ok BOOLEAN, requests BIGINT"


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates map-side, so a heavily repeated row does not skew
    one state partition. In a streaming query, ``current_timestamp`` identifies the batch and is stable on replay.
    """
    grouped = stream_df.withColumn("batch", current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg((F.min("batch") == F.max("batch")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def audit(landing: Landing) -> DataFrame:
    """Validate logged requests and maintain hourly counts per validation result, counting each request once."""
    table = landing.warehouse.keyed_table(
        "hourly_verdicts", _COUNTS_SCHEMA, "hour_start", buckets=1
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        # Materialize even if the table skips this batch as a replay: streaming state only advances when a batch is read.
        counts_df = materialize(
            batch_df.groupBy(*_HOURLY_VERDICT_KEYS).agg(count("*").alias("requests"))
        )

        def merge_counts(existing_df: DataFrame) -> DataFrame:
            return (
                existing_df.unionByName(counts_df)
                .groupBy(*_HOURLY_VERDICT_KEYS)
                .agg(F.sum("requests").alias("requests"))
            )

        table.rewrite(range(table.buckets), merge_counts, change=batch_name)

    validated_df = with_validation_result(landing.stream()).withColumn(
        "hour_start", utc_hour("asked_at")
    )
    landing.for_each_batch(
        "hourly_verdicts",
        process_batch,
        deduplicate_stream(validated_df.select("query_id", *_HOURLY_VERDICT_KEYS)),
    )
    return table.read()


def stream_sql_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full request log as a stream and return hourly counts per validation result."""
    return audit(Landing.replay(Warehouse.in_scratch(spark), data_dir, "sql_requests"))
