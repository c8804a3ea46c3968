"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from quarterbook.session import sql_settings
from quarterbook.sources.files import (
    child,
    qualify_path,
    short_lived_child,
    create_temp_path,
    write_parquet,
)

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_scratch_root_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It then gets a temporary folder, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    with _scratch_root_lock:
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir
            and not current_dir.startswith(qualify_path(spark, configured_dir))
        ):
            sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a new scratch directory."""
    return child(get_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame that is used more than once."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def spill(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table that lasts for the application's lifetime, and read it back.

    Use this instead of ``materialize`` in loops: a checkpoint inherits the optimizer's size estimate, which
    compounds with every join in every iteration, whereas a table is planned using its actual size.
    """
    spark = rows.sparkSession
    return write_parquet(
        rows, create_temp_path(spark, get_scratch_root(spark), "spill")
    )


@contextmanager
def spilled(rows: DataFrame) -> Iterator[DataFrame]:
    """Context manager version of ``spill`` that deletes the scratch table on exit."""
    spark = rows.sparkSession
    with short_lived_child(spark, get_scratch_root(spark), "spill") as path:
        yield write_parquet(rows, path)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files after each action instead of on garbage collection."""
    return sql_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _create_temp_dir(master: str) -> str:
    if master != "local" and not master.startswith(("local[", "local-cluster[")):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="quarterbook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
