"""Change detection between consecutive fetches of a document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
)

from quarterbook.functions.columns import explode_rows
from quarterbook.functions.parsing import decimal_number, iso_date
from quarterbook.operators.documents import (
    flatten_facts,
    flatten_series,
    index_documents,
    join_document_bodies,
)
from quarterbook.operators.frames import add_global_row_number, with_computed_once
from quarterbook.sources.scratch import materialize

_FACT_ENTRY_COLUMNS = (
    "taxonomy",
    "concept",
    "unit",
    "start_date",
    "end_date",
    "val",
    "fy",
    "fp",
    "form",
    "filed",
    "frame",
)


def pair_consecutive_fetches(documents: DataFrame, key: str) -> DataFrame:
    """Pair each readable document with the previous readable one for its key, if any, as ``previous_document_id``.

    Consecutive fetches are matched by a self-join on a global row number. Unlike a window partitioned by the key,
    this distributes a hot key across tasks.
    """
    readable = materialize(index_documents(documents).filter("readable"))
    numbered = add_global_row_number(readable, [key, "fetched_at", "document_id"])
    previous = numbered.select(
        key,
        (col("row_no") + 1).alias("row_no"),
        col("document_id").alias("previous_document_id"),
    )
    return numbered.join(previous, [key, "row_no"]).select(
        "document_id", "previous_document_id", key
    )


def fetch_differences(facts_documents: DataFrame) -> DataFrame:
    """Count the entries each fetch of a filer added, withdrew and kept, comparing consecutive fetches as multisets."""
    pairs = pair_consecutive_fetches(facts_documents, "cik")
    entries = _explode_by_pair(flatten_facts(_join_pair_bodies(pairs, facts_documents)))
    entry_counts = entries.groupBy("document_id", *_FACT_ENTRY_COLUMNS).agg(
        count_if("is_newer").alias("now"), count_if(~col("is_newer")).alias("before")
    )
    unchanged_count = least("now", "before")
    totals = entry_counts.groupBy("document_id").agg(
        F.sum(col("now") - unchanged_count).alias("added"),
        F.sum(col("before") - unchanged_count).alias("withdrawn"),
        F.sum(unchanged_count).alias("kept"),
    )
    return pairs.join(totals, "document_id", "left").fillna(
        0, ["added", "withdrawn", "kept"]
    )


def detect_series_revisions(series_documents: DataFrame) -> DataFrame:
    """Return the observations that each fetch of a series added, revised or withdrew.

    Values are compared as numbers, not as strings. If a document has duplicate dates, the largest value is used.
    """
    pairs = pair_consecutive_fetches(series_documents, "series_id")
    observations = with_computed_once(
        flatten_series(_join_pair_bodies(pairs, series_documents, "series_id")),
        obs_date=iso_date("obs_date"),
        number=decimal_number("obs_value"),
    ).dropna(subset=["obs_date", "number"])
    paired_values = (
        _explode_by_pair(observations)
        .groupBy("document_id", "series_id", "obs_date")
        .agg(
            F.max(when(~col("is_newer"), col("number"))).alias("previous_value"),
            F.max(when(col("is_newer"), col("number"))).alias("value"),
        )
    )
    change_type = (
        when(isnull("previous_value"), "added")
        .when(isnull("value"), "withdrawn")
        .otherwise("revised")
    )
    return paired_values.filter(
        ~col("value").eqNullSafe(col("previous_value"))
    ).withColumn("change_type", change_type)


def _join_pair_bodies(
    pairs: DataFrame, documents: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return one row per paired document with its body and one or two ``roles``, so each body is parsed once."""
    roles = pairs.select(
        *passthrough_columns,
        col("document_id").alias("newer_id"),
        explode_rows(
            {"member_id": col("document_id"), "is_newer": lit(True)},
            {"member_id": col("previous_document_id"), "is_newer": lit(False)},
        ),
    )
    by_document = roles.groupBy(
        col("member_id").alias("document_id"), *passthrough_columns
    )
    return join_document_bodies(
        by_document.agg(collect_list(struct("newer_id", "is_newer")).alias("roles")),
        documents,
    )


def _explode_by_pair(rows: DataFrame) -> DataFrame:
    """Emit each row once per pair that its document belongs to, keyed by the pair's newer ``document_id``."""
    other_columns = [
        name for name in rows.columns if name not in ("document_id", "roles")
    ]
    return rows.select(inline("roles").alias("document_id", "is_newer"), *other_columns)
