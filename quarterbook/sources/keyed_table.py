"""Upserts into a plain Parquet table using dynamic partition overwrite."""

import math
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from quarterbook.operators.frames import salted_join
from quarterbook.sources import files
from quarterbook.sources.tables import create_literal_table, with_sql_defaults

BUCKET_COLUMN = "key_bucket"
SLICE_COLUMN = "key_slice"
BYTES_PER_BUCKET = 128 * 2**20
BYTES_PER_SLICE = 16 * 2**20
MIN_BUCKETS = 8
MAX_OPEN_FILES = 16


def bucket_count(expected_bytes: int) -> int:
    """Return the number of buckets needed to keep each one small enough to rewrite cheaply."""
    return max(MIN_BUCKETS, math.ceil(expected_bytes / BYTES_PER_BUCKET))


class KeyedTable:
    """A Parquet table hash-partitioned by key, so that a change rewrites only the affected buckets.

    Partition overwrites are not atomic, and the new data depends on the old. Each change is therefore written
    to a staging directory and recorded in a journal before the table is modified. After an interruption, the next
    change first completes the pending one. Only a single writer is supported; any Parquet reader can read the table.

    ``buckets`` is the initial bucket count. After creation, ``arrange`` scales it with the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str,
        buckets: int,
        after_change: Callable[[StructType], None] = lambda schema: None,
    ):
        self._spark = spark
        self._path = path
        self._staging = f"{path.rstrip('/')}_staging"
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._key = key
        self._after_change = after_change
        self._journal = files.RecordLog(spark, files.child(path, "_journal"))
        # The rebucketing log lives outside the table directory, because a full overwrite deletes the journal inside it.
        self._moves = files.RecordLog(spark, f"{path.rstrip('/')}_moves")
        self.buckets = (self._journal.last() or {}).get("buckets", buckets)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._journal.last() is not None

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the given buckets, or the whole table by default. The result is valid until the next change."""
        if not self.exists():
            return create_literal_table(self._spark, [], self._schema)
        df = self._spark.read.schema(
            StructType(list(self._schema)).add(BUCKET_COLUMN, "integer")
        ).parquet(self._path)
        if buckets is not None and len(buckets) < self.buckets:
            df = df.filter(col(BUCKET_COLUMN).isin(list(buckets)))
        return df.drop(BUCKET_COLUMN)

    def bucket(self) -> Column:
        """Return the expression that computes a row's bucket ID from its key column."""
        return (
            pmod(xxhash64(self._key), lit(self.buckets))
            .cast("int")
            .alias(BUCKET_COLUMN)
        )

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """Return the sorted IDs of the buckets that the given keys hash to."""
        return sorted(row[0] for row in keys.select(self.bucket()).distinct().collect())

    def slicer(self) -> Callable[[DataFrame], DataFrame]:
        """Return a function that repartitions by key so that each partition holds rows from a single bucket.

        The partition ID is added as ``SLICE_COLUMN``. Aggregations, windows and joins that use it alongside the key
        need no further shuffle, nor do writes of DataFrames that still have it. A key is never split across
        partitions, so this is only suitable for tables with few rows per key.
        """
        table_bytes = (
            files.size_in_bytes(self._spark, self._path) if self.exists() else 0
        )
        min_tasks = max(
            table_bytes / BYTES_PER_SLICE, self._spark.sparkContext.defaultParallelism
        )
        num_slices = self.buckets * math.ceil(min_tasks / self.buckets)
        slice_id = pmod(xxhash64(self._key), lit(num_slices)).cast("int")
        return lambda df: df.withColumn(SLICE_COLUMN, slice_id).repartitionById(
            num_slices, SLICE_COLUMN
        )

    def create(self, df: DataFrame, change: str | None = None) -> None:
        """Write the full table, overwriting any existing data."""
        self._write(df, "static")
        self._note("applied", change)

    def arrange(self, buckets: int | None = None) -> None:
        """Rebucket the data at the table path if it is unbucketed or needs at least twice the current bucket count.

        Doubling keeps the total cost of rebucketing proportional to the table size. The data is staged first.
        An interrupted run resumes from the staged data, unless the table has been fully overwritten since.
        To co-partition with another table, pass that table's count as ``buckets``, which overrides size-based scaling.
        """
        migration = self._moves.last()
        if not (
            migration
            and migration["pending"]
            and self._written_at() in (None, migration["written_at"])
        ):
            self._finish_pending()
            if self._written_at() is None:
                return
            target_buckets = buckets or bucket_count(
                files.size_in_bytes(self._spark, self._path)
            )
            is_bucket_count_ok = (
                target_buckets == self.buckets
                if buckets
                else target_buckets < 2 * self.buckets
            )
            if self.exists() and is_bucket_count_ok:
                return
            files.write_parquet(
                self._spark.read.schema(self._schema)
                .parquet(self._path)
                .drop(BUCKET_COLUMN),
                self._staging,
            )
            migration = {
                "pending": True,
                "buckets": target_buckets,
                "written_at": self._written_at(),
            }
            self._moves.append(migration)
        self.buckets = migration["buckets"]
        self.create(self._staged())
        self._moves.append({"pending": False})

    def upsert(self, keys: DataFrame, updates_df: DataFrame) -> None:
        """Replace all rows for the given keys with ``updates_df``. Keys with no rows in ``updates_df`` are deleted."""
        self.rewrite(
            self.buckets_of(keys),
            lambda df: exclude_keys(df, keys, self._key).unionByName(updates_df),
        )

    def rewrite(
        self,
        buckets: Sequence[int],
        transform: Callable[[DataFrame], DataFrame],
        change: str | None = None,
        keeps_keys: bool = False,
    ) -> None:
        """Overwrite the given buckets with the result of applying ``transform`` to their rows.

        Pass ``change`` as an idempotency key: repeating the latest change is then a no-op.
        Set ``keeps_keys`` if the transform preserves every key, which skips the scan for emptied buckets.
        """
        last_entry = self._finish_pending()
        if last_entry is None:
            self.create(transform(self.read()), change)
        elif buckets and (change is None or change != last_entry["change"]):
            staged_df = files.write_parquet(
                self._unsorted(transform(self.read(buckets))), self._staging
            )
            empty_buckets = (
                []
                if keeps_keys
                else sorted(set(buckets) - set(self.buckets_of(staged_df)))
            )
            self._note(
                "staged",
                change,
                emptied=(
                    self.buckets_of(self.read(empty_buckets)) if empty_buckets else []
                ),
            )
            self._finish_pending(staged_df)

    def overwrite_buckets(self, df: DataFrame) -> None:
        """Overwrite the buckets that ``df`` hashes to, without staging. Use only for data that a rerun can recompute."""
        self._finish_pending()
        self._write(df, "dynamic")

    def _finish_pending(self, staged_df: DataFrame | None = None) -> dict | None:
        last_entry = self._journal.last()
        if last_entry is not None and last_entry["state"] == "staged":
            # Dynamic overwrite skips partitions with no new rows, so truncate emptied buckets explicitly.
            for bucket in last_entry["emptied"]:
                empty_df = create_literal_table(self._spark, [], self._schema)
                files.write_parquet(
                    empty_df, files.child(self._path, f"{BUCKET_COLUMN}={bucket}")
                )
            self._write(self._staged() if staged_df is None else staged_df, "dynamic")
            self._note("applied", last_entry["change"])
        return last_entry

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        bucketed_df = df.select(*self._schema.names, self.bucket())
        if SLICE_COLUMN not in df.columns:
            # Rebalancing produces few files per bucket while still splitting a skewed bucket across tasks.
            bucketed_df = bucketed_df.hint("rebalance", col(BUCKET_COLUMN))
        writer = self._unsorted(bucketed_df).write.option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(self._path, mode="overwrite", partitionBy=BUCKET_COLUMN)
        self._after_change(self._schema)

    @cached_property
    def _unsorted(self) -> Callable[[DataFrame], DataFrame]:
        """A function that applies SQL settings to avoid sorts, so write tasks stream rows instead of buffering them.

        Each task keeps a concurrent file writer open for each of its few buckets. Joins become shuffled hash joins
        built on the smaller side, such as the keys of an upsert, once AQE confirms that none of its partitions is
        oversized. If either limit is exceeded, Spark falls back to sorting.
        """
        partition_size = self._spark.conf.get(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        )
        defaults = {
            "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES),
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": partition_size,
        }
        return with_sql_defaults(self._spark, defaults)

    def _staged(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._staging)

    def _written_at(self) -> int | None:
        return files.get_completion_time(self._spark, self._path)

    def _note(self, state: str, change: str | None, **details: list[int]) -> None:
        self._journal.append(
            {"state": state, "change": change, "buckets": self.buckets, **details}
        )


def exclude_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``keys``, using a salted anti join to spread hot keys across tasks."""
    return salted_join(
        df, keys.select(key), key, spread_by=struct(*df.columns), how="left_anti"
    )
