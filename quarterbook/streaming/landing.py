"""Landing directories of Parquet files, read as streaming sources."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quarterbook.session import sql_settings, get_unset_defaults
from quarterbook.sources import files, schemas
from quarterbook.sources.keyed_table import bucket_count
from quarterbook.sources.tables import read_table, get_table_size_bytes, table_path
from quarterbook.sources.warehouse import Warehouse

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3
REPLAY_FILE_BYTES = 64 * 2**20

# Without a watermark, state is never evicted, so use RocksDB to let it grow beyond the JVM heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Landing:
    """A landing directory for one input table, and the warehouse that its streaming jobs write to."""

    warehouse: Warehouse
    table: str
    folder: str
    files_per_batch: int = FILES_PER_BATCH

    @classmethod
    def replay(
        cls,
        warehouse: Warehouse,
        data_dir: str,
        table: str,
        batches: int = REPLAY_BATCHES,
    ) -> "Landing":
        """Create a source that backfills from a stored table in at least ``batches`` micro-batches.

        A directory with enough files is read in place. A stream cannot split a file across batches, so any other
        table is first copied to a landing directory as evenly sized files, with its rows unchanged.
        """
        spark = warehouse.spark
        source_path = table_path(data_dir, table)
        num_files = len(files.list_matching_names(spark, source_path, "[!_.]*.parquet"))
        if num_files >= max(batches, 2):
            return cls(
                warehouse,
                table,
                source_path,
                min(num_files // batches, FILES_PER_BATCH),
            )
        batch_bytes = get_table_size_bytes(spark, data_dir, table) / batches
        files_per_batch = max(
            math.ceil(batch_bytes / REPLAY_FILE_BYTES),
            spark.sparkContext.defaultParallelism,
        )
        landing_dir = warehouse.path("landing", table)
        read_table(spark, data_dir, table).repartition(
            files_per_batch * batches
        ).write.parquet(landing_dir)
        return cls(warehouse, table, landing_dir, files_per_batch)

    def stream(self) -> DataFrame:
        """Read the landing directory as a stream with the table's declared schema."""
        reader = self.warehouse.spark.readStream.schema(schemas.TABLES[self.table])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )

    def buckets(self) -> int:
        """Return a bucket count for a table about the size of the landing directory."""
        return bucket_count(files.size_in_bytes(self.warehouse.spark, self.folder))

    def drain(self, job_name: str, writer: DataStreamWriter) -> None:
        """Process all files that have landed since the job's last checkpoint in micro-batches, then stop."""
        spark = self.warehouse.spark
        writer = writer.option(
            "checkpointLocation", self.warehouse.path("checkpoints", job_name)
        )
        # Unless the session overrides it, use one state partition per core, or more for a large input.
        num_partitions = max(spark.sparkContext.defaultParallelism, self.buckets())
        defaults = {
            **_ROCKSDB_STATE_CONF,
            "spark.sql.shuffle.partitions": str(num_partitions),
        }
        with sql_settings(spark, get_unset_defaults(spark, defaults)):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()

    def for_each_batch(
        self,
        job_name: str,
        func: Callable[[DataFrame, str], None],
        df: DataFrame | None = None,
    ) -> None:
        """Call ``func(batch_df, batch_name)`` on each available micro-batch of this source or the derived stream ``df``.

        A batch that is replayed after a restart keeps the same name.
        """
        writer = (self.stream() if df is None else df).writeStream.outputMode("update")
        self.drain(
            job_name,
            writer.foreachBatch(
                lambda batch_df, batch_id: func(batch_df, f"batch-{batch_id}")
            ),
        )
