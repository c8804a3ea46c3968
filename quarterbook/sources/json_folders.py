"""Read folders of downloaded JSON files into the document table schemas.

The key comes from the file name, ``fetched_at`` from its modification time and ``document_id`` from a hash of its path.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    replace,
    url_decode,
    xxhash64,
)


def read_facts_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``CIK<cik>.json`` files, returning one facts document per file."""
    return _read_folder(spark, folder, key="cik", prefix="CIK")


def read_series_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``<series_id>.json`` files, returning one series document per file."""
    return _read_folder(spark, folder, key="series_id", prefix="")


def _read_folder(spark: SparkSession, folder: str, key: str, prefix: str) -> DataFrame:
    files_df = spark.read.text(
        folder,
        wholetext=True,
        pathGlobFilter=f"{prefix}*.json",
        recursiveFileLookup=True,
    )
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return files_df.select(
        xxhash64("_metadata.file_path").alias("document_id"),
        regexp_extract(file_name, rf"^{prefix}(.*)\.json$", 1).alias(key),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
    )
