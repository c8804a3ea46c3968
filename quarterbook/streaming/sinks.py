"""Streaming sinks for warehouse tables, other than upserts. All are idempotent when a batch is replayed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from quarterbook.sources import files
from quarterbook.sources.keyed_table import BUCKET_COLUMN
from quarterbook.sources.scratch import materialize
from quarterbook.sources.tables import create_literal_table
from quarterbook.streaming.landing import Landing

PARTS_PER_COMPACTION = 64


class MergeOnReadTable:
    """An append-only table of partial aggregates, in which each micro-batch writes its own part directory.

    Parts are merged on read. Whenever ``fan_in`` parts of the same tier are complete, they are compacted into one,
    so each row is rewritten only a logarithmic number of times. Superseded parts are no longer read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        fan_in: int = PARTS_PER_COMPACTION,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._fan_in = fan_in

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch and compact if due. Batch IDs must be sequential from 0; a replay overwrites its own part."""
        end, tier_size = batch_id + 1, self._fan_in
        files.write_parquet(df, self._folder(batch_id, end))
        while end % tier_size == 0:
            start, step = end - tier_size, tier_size // self._fan_in
            input_paths = [
                self._folder(part_start, part_start + step)
                for part_start in range(start, end, step)
            ]
            files.write_parquet(self._merged(input_paths), self._folder(start, end))
            tier_size *= self._fan_in

    def read(self) -> DataFrame:
        """Return the merged rows of all completed batches."""
        return self._merged(self.current_parts())

    def current_parts(self) -> list[str]:
        """Return the fewest complete part directories that cover each batch once. All others are safe to delete."""
        dir_names = files.list_matching_names(self._spark, self._path, "batches=*")
        batch_ranges = [
            tuple(map(int, name.removeprefix("batches=").split("-")))
            for name in dir_names
        ]
        paths, next_batch_id = [], 0
        for start, end in sorted(
            batch_ranges, key=lambda batch_range: (batch_range[0], -batch_range[1])
        ):
            if start == next_batch_id and files.is_write_complete(
                self._spark, self._folder(start, end)
            ):
                paths.append(self._folder(start, end))
                next_batch_id = end
        return paths

    def _merged(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_literal_table(self._spark, [], self._schema)
        return self._merge(self._spark.read.schema(self._schema).parquet(*paths))

    def _folder(self, start: int, end: int) -> str:
        return files.child(self._path, f"batches={start}-{end}")


def append_new_rows(
    df: DataFrame, path: str, batch_name: str, buckets: Sequence[int]
) -> None:
    """Append the rows that no other batch has written. Each batch has its own partitions, which a replay overwrites.

    ``df`` must include the bucket column, with values in ``buckets``. Only those buckets are scanned for duplicates.
    """
    existing_df = read_or_empty(
        df.sparkSession, path, StructType(list(df.schema)).add("batch", "string")
    )
    other_batches_df = existing_df.filter(
        col(BUCKET_COLUMN).isin(list(buckets)) & (col("batch") != batch_name)
    )
    new_df = materialize(df.join(other_batches_df, df.columns, "left_anti")).withColumn(
        "batch", lit(batch_name)
    )
    writer = new_df.hint("rebalance", col(BUCKET_COLUMN)).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=[BUCKET_COLUMN, "batch"])


def write_streaming_aggregate(
    landing: Landing, table_name: str, aggregated_df: DataFrame
) -> DataFrame:
    """Overwrite a table with a streaming aggregation after every micro-batch, and return the table.

    The aggregation state is the source of truth and is written in full, so it must be small, such as one row per day.
    """
    path = landing.warehouse.table_path(table_name)

    def overwrite_table(batch_df: DataFrame, _: int) -> None:
        batch_df.write.parquet(path, mode="overwrite")

    landing.drain(
        table_name,
        aggregated_df.writeStream.outputMode("complete").foreachBatch(overwrite_table),
    )
    return read_or_empty(landing.warehouse.spark, path, aggregated_df.schema)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stream's output table, or return an empty DataFrame if nothing has been written yet."""
    if not files.exists(spark, path):
        return create_literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
