"""The warehouse: a directory of Parquet tables registered in the Spark catalog."""

import logging
import threading
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarterbook.functions.columns import to_sql_literals
from quarterbook.session import clone_session
from quarterbook.sources import files, schemas, scratch
from quarterbook.sources.keyed_table import BUCKET_COLUMN, KeyedTable

log = logging.getLogger(__name__)

RAW_FACTS = "raw.sec_financials"
RAW_SERIES = "raw.fred_macro"
COMPANY_DIMENSION = "dim_company"
FACT_TABLE = "fct_profitability"
SCHEMAS = {
    RAW_FACTS: schemas.RAW_FACTS,
    RAW_SERIES: schemas.RAW_SERIES,
    COMPANY_DIMENSION: schemas.COMPANIES,
    FACT_TABLE: schemas.PROFITABILITY,
}

_SANDBOX_SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    # Otherwise ${env:NAME} and ${system:name} in a query would leak the application's environment.
    "spark.sql.variable.substitute": "false",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}
_SCRATCH_TABLE_COMMENT = "Published by a single run; the next one may replace it."
_catalog_lock = threading.Lock()


class NotPublishedError(FileNotFoundError):
    """Raised when a required table is missing or only partially written."""


class Warehouse:
    """All job output, stored under one location on shared storage.

    The files are the source of truth and the catalog only points to them, so a new session can read the
    warehouse with or without a metastore.
    """

    def __init__(self, spark: SparkSession, location: str, lasting: bool = True):
        self.spark = spark
        self.lasting = lasting
        self.location = files.qualify_path(spark, location)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse for a single run under the shared checkpoint directory."""
        return cls(spark, scratch.new_scratch_path(spark, "warehouse"), lasting=False)

    def path(self, *parts: str) -> str:
        """Return a path inside the warehouse."""
        return files.child(self.location, *parts)

    def table_path(self, name: str) -> str:
        """Return a table's directory. A qualified name such as ``raw.fred_macro`` is nested under its schema."""
        return self.path("tables", *name.split("."))

    def is_published(self, name: str) -> bool:
        """Return whether a table has been completely written."""
        return files.is_write_complete(self.spark, self.table_path(name))

    def table(self, name: str) -> DataFrame:
        """Read the current contents of a published table."""
        if not self.is_published(name):
            raise NotPublishedError(
                f"{name} has not been published in {self.location}. Build the warehouse first."
            )
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.table_path(name)).drop(BUCKET_COLUMN)

    def publish_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, register it in the catalog and read it back."""
        written_df = files.write_parquet(df, self.table_path(name))
        self.register(name, written_df.schema)
        return written_df

    def publish_view(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a temporary view in this session."""
        df.createOrReplaceTempView(name)
        return df

    def keyed_table(
        self, name: str, schema: StructType | str, key: str, buckets: int
    ) -> KeyedTable:
        """Return a table that supports upserts and refreshes its catalog entry after every change."""
        return KeyedTable(
            self.spark,
            self.table_path(name),
            schema,
            key,
            buckets,
            partial(self.register, name),
        )

    def register(self, name: str, schema: StructType) -> None:
        """Register the table's files in the catalog under ``name``, creating the namespace if needed.

        A scratch warehouse only replaces entries registered by a scratch warehouse. Managed tables are never
        replaced, because dropping one would delete its files.
        """
        catalog, (namespace, _, _) = self.spark.catalog, name.rpartition(".")
        with _catalog_lock:
            if catalog.tableExists(name):
                existing = catalog.getTable(name)
                if existing.tableType == "MANAGED" or not (
                    self.lasting or existing.description == _SCRATCH_TABLE_COMMENT
                ):
                    log.warning(
                        "The name %s is taken, so %s stays unnamed",
                        name,
                        self.table_path(name),
                    )
                    return
                self.spark.sql(f"DROP TABLE {name}")
            elif namespace:
                location = to_sql_literals(self.table_path(namespace))
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {location}"
                )
            description = None if self.lasting else _SCRATCH_TABLE_COMMENT
            catalog.createTable(
                name,
                self.table_path(name),
                "parquet",
                schema,
                description,
                recursiveFileLookup="true",
            )

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report directory and read it back."""
        return files.write_parquet(df, self.path("reports", name))

    def in_new_session(self) -> "Warehouse":
        """Return this warehouse in a new session with the same settings but no temporary views."""
        return Warehouse(clone_session(self.spark), self.location, self.lasting)

    def sandbox(self) -> SparkSession:
        """Return an isolated session whose only views are the two marts.

        SQL on files and variable substitution are disabled. Double quotes delimit identifiers, as in ANSI SQL.
        """
        isolated = self.in_new_session()
        for key, value in _SANDBOX_SETTINGS.items():
            isolated.spark.conf.set(key, value)
        for name in (FACT_TABLE, COMPANY_DIMENSION):
            isolated.publish_view(name, isolated.table(name))
        return isolated.spark
