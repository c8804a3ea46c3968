"""Corpus table schemas, the table reader and the train/holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from quarterbook.sources.tables import table_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using its schema from ``TABLES``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def held_out(num_folds: int, fold: int = 2) -> Column:
    """Flag documents in the holdout fold, assigned by the CRC-32 of ``doc_id``. Null IDs are never held out."""
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )
