"""Set up the executors' Python workers for the corpus operators."""

import io
import threading
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

import quarterbook
from quarterbook.session import get_unset_defaults
from quarterbook.sources import files
from quarterbook.sources.scratch import new_scratch_path

# Tuning only. Spark's default batch size assumes narrow rows, and a worker holds several copies of each text batch.
ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

_upload_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application and limit the Arrow batch size.

    Call this before defining a UDF, because a UDF only captures the Python files added before its creation.
    """
    for key, value in get_unset_defaults(spark, ARROW_DEFAULTS).items():
        spark.conf.set(key, value)
    with _upload_lock:
        _upload_library(spark.sparkContext)


@cache
def _upload_library(context: SparkContext) -> None:
    package_dir = Path(quarterbook.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive that spark-submit has already distributed.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    spark = SparkSession.active()
    zip_path = files.child(
        new_scratch_path(spark, "library"), "quarterbook-workers.zip"
    )
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    context.addPyFile(zip_path)
