"""Validate fetched JSON documents, select the latest versions and flatten them into rows.

Documents are selected using a narrow index that excludes the bodies. Each body is then looked up by its unique
id and parsed by one task, so a frequently fetched filer does not cause partition skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline, posexplode, struct

from quarterbook.functions.parsing import parse_json_object
from quarterbook.operators.frames import with_computed_once
from quarterbook.sources import schemas
from quarterbook.sources.scratch import spill


def index_documents(documents: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``readable`` flag: whether it is a single complete, well-formed JSON object.

    The schema is empty, so the parser checks the syntax without building any values. A document in which a
    known field has the wrong type still counts as readable, but produces no rows.
    """
    return with_computed_once(
        documents, readable=parse_json_object("body", "").isNotNull()
    ).drop("body")


def get_latest_fetches(fetches: DataFrame, key: str) -> DataFrame:
    """Return the ``fetched_at`` and ``document_id`` of the latest fetch per key. The larger id breaks ties."""
    return (
        fetches.groupBy(key)
        .agg(F.max(struct("fetched_at", "document_id")).alias("last"))
        .select(key, "last.*")
    )


def get_latest_readable_documents(index: DataFrame, key: str) -> DataFrame:
    """Return the latest readable document per key, which supersedes all earlier ones."""
    return get_latest_fetches(index.filter("readable"), key)


def filter_unreadable_documents(index: DataFrame) -> DataFrame:
    """Return the fetches whose body is not a valid JSON object."""
    return index.filter(~col("readable")).drop("readable")


def join_document_bodies(selected: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each selected row to its document body on ``document_id``.

    The selected rows are written to storage first so that Spark has accurate size statistics. If they fit under
    the broadcast threshold, they are broadcast and the bodies are not shuffled. Bodies compress so well that Spark
    could underestimate their size, but it never broadcasts the left side of a left semi or left outer join.
    """
    selected = spill(selected)
    bodies = documents.select("document_id", "body").join(
        selected, "document_id", "left_semi"
    )
    return bodies.join(selected, "document_id", "left")


def parse_facts(documents: DataFrame) -> DataFrame:
    """Replace ``body`` with parsed ``content``, nested by taxonomy, concept and unit (null if unreadable)."""
    return with_computed_once(
        documents, content=parse_json_object("body", schemas.FACTS_BODY)
    ).drop("body")


def parse_series(documents: DataFrame) -> DataFrame:
    """Replace ``body`` with parsed ``content``, which holds a list of observations (null if unreadable)."""
    return with_computed_once(
        documents, content=parse_json_object("body", schemas.SERIES_BODY)
    ).drop("body")


def flatten_facts(documents: DataFrame) -> DataFrame:
    """Flatten facts documents into one raw row per entry, with the document's metadata columns first.

    A downstream filter on taxonomy, concept or unit is pushed down and applied before the next level is exploded.
    """
    metadata_columns = [name for name in documents.columns if name != "body"]
    parent_columns = [*metadata_columns, "taxonomy", "concept", "unit"]
    return (
        parse_facts(documents)
        .select(
            *metadata_columns, explode("content.facts").alias("taxonomy", "concepts")
        )
        .select(
            *metadata_columns, "taxonomy", explode("concepts").alias("concept", "node")
        )
        .select(
            *metadata_columns,
            "taxonomy",
            "concept",
            explode("node.units").alias("unit", "entries")
        )
        .select(*parent_columns, posexplode("entries").alias("entry_no", "entry"))
        .select(*parent_columns, "entry_no", "entry.*")
        .withColumnsRenamed({"start": "start_date", "end": "end_date"})
    )


def flatten_series(documents: DataFrame) -> DataFrame:
    """Flatten series documents into one row per observation, leaving the date and value as strings."""
    metadata_columns = [name for name in documents.columns if name != "body"]
    return parse_series(documents).select(
        *metadata_columns, inline("content.observations").alias("obs_date", "obs_value")
    )
