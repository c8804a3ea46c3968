"""Helpers for reading input tables and creating small DataFrames from literal values."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.session import clone_session, get_unset_defaults
from quarterbook.sources import files, schemas
from quarterbook.sources.scratch import spill

# A map task sorts or hashes all the facts it reads before shuffling the top-ranked ones, and they take 30x their
# on-disk size in memory. Spark's default split size of 128 MB would need gigabytes per task.
FACT_BYTES_PER_TASK = 8 * 2**20
# A reduce task holds its entire shuffle partition, so cap the on-disk input bytes that each partition represents.
MAX_FACT_BYTES_PER_REDUCER = 24 * 2**20

_MIN_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's Parquet file or directory."""
    return files.child(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. For raw facts, add scan partitions as needed to bound task size."""
    path = table_path(data_dir, name)
    schema = schemas.TABLES[name]
    if name == "raw_facts":
        tasks = math.ceil(
            get_raw_facts_size_bytes(spark, data_dir) / FACT_BYTES_PER_TASK
        )
        if tasks > int(
            spark.conf.get(_MIN_SCAN_PARTITIONS_CONF, None)
            or spark.sparkContext.defaultParallelism
        ):
            return _read_with_partitions(spark, path, schema, tasks)
    return spark.read.schema(schema).parquet(path)


def get_table_size_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the on-disk size of an input table."""
    return files.size_in_bytes(spark, table_path(data_dir, name))


def get_raw_facts_size_bytes(spark: SparkSession, data_dir: str) -> int:
    """Return the on-disk size of the raw facts, or 0 if no file or directory exists at that exact path."""
    path = table_path(data_dir, "raw_facts")
    return files.size_in_bytes(spark, path) if files.exists(spark, path) else 0


def scale_shuffle_partitions(aggregated_df: DataFrame, fact_bytes: int) -> DataFrame:
    """Compute an aggregation over ``fact_bytes`` of raw facts with enough shuffle partitions to bound task size.

    If the session already has enough, return ``aggregated_df`` unchanged. Otherwise run the same plan eagerly with as
    many partitions as the input needs and write it to a scratch table. ``repartition`` is not an alternative: it
    shuffles the facts before partial aggregation, which sends all rows of a hot key to one task.
    """
    spark = aggregated_df.sparkSession
    if fact_bytes <= MAX_FACT_BYTES_PER_REDUCER * int(
        spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
    ):
        return aggregated_df
    scaled_session = clone_session(spark)
    scaled_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for conf_key in (_SHUFFLE_PARTITIONS_CONF, _MIN_SCAN_PARTITIONS_CONF):
        scaled_session.conf.set(
            conf_key, str(math.ceil(fact_bytes / FACT_BYTES_PER_TASK))
        )
    return _rebind_to_session(
        spark, spill(_rebind_to_session(scaled_session, aggregated_df))
    )


def with_sql_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that applies default SQL settings to a DataFrame, unless this session already sets them.

    The DataFrame is rebound to a cloned session, so concurrent actions in this session are unaffected.
    """
    session = clone_session(spark)
    for key, value in get_unset_defaults(spark, defaults).items():
        session.conf.set(key, value)
    return partial(_rebind_to_session, session)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows. The data is embedded in the plan, so the optimizer knows its size."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _read_with_partitions(
    spark: SparkSession, path: str, schema: str, tasks: int
) -> DataFrame:
    """Read Parquet data into approximately ``tasks`` partitions, as far as its row groups allow.

    A scan is split using the settings of the session that created it. Creating it in a cloned session leaves the
    caller's settings and other scans unaffected.
    """
    scan_session = clone_session(spark)
    scan_session.conf.set(_MIN_SCAN_PARTITIONS_CONF, str(tasks))
    return _rebind_to_session(spark, scan_session.read.schema(schema).parquet(path))


def _rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind another session's DataFrame to ``spark`` via a union with an empty one, which the optimizer removes."""
    return create_literal_table(spark, [], rows.schema).unionByName(rows)
