"""Run ad-hoc SQL against a fixed set of tables, with read-only validation.

The read-only guard runs first, but its check is purely lexical. Accepted SQL must also parse as a single query
under Spark's own grammar, read only from the session's views and literals, and call no host code.
This protects against mistakes; it does not replace storage permissions.
"""

import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from quarterbook.functions.sql_text import ACCEPTED
from quarterbook.operators.sql_log import with_validation_result
from quarterbook.session import run_concurrently
from quarterbook.sources.scratch import materialize
from quarterbook.sources.tables import create_literal_table

PREVIEW_ROWS = 20
NO_ROWS_MESSAGE = "No rows matched."

# Analyzed plan nodes that call a JVM method, a script or a UDF, or expose details of the environment.
_UNSAFE_NODE_PATTERN = re.compile(
    "Reflect|ScriptTransformation|UD[AT]?F|^InputFile|^CurrentUser$|^SQLKeywords$|^Collations$"
)
# Allowed data sources: the files behind a view, a common table expression, or literals.
_ALLOWED_LEAF_NODES = {
    "LogicalRelation",
    "CTERelationRef",
    "UnionLoopRef",
    "OneRowRelation",
    "LocalRelation",
}
# SQLSTATE classes for errors caused by the query: an unsupported feature, a subquery with too many rows, bad data
# (casts, arithmetic), invalid syntax or identifiers, an exceeded limit, and an error the query raises explicitly.
_QUERY_ERROR_SQLSTATE_CLASSES = ("0A", "21", "22", "23", "42", "54", "P0")


class UnsafeQueryError(ValueError):
    """Raised when an accepted query calls host code or reads from outside the allowed tables."""


@dataclass(frozen=True)
class QueryOutcome:
    """The outcome of a query: ``rejected`` by the guard, ``failed`` with an error, or ``answered`` with a result."""

    status: str
    reason: str
    result: DataFrame | None = None
    error: str | None = None


def run_saved_queries(
    sandbox: SparkSession, saved_queries: DataFrame
) -> dict[int, QueryOutcome]:
    """Validate all saved queries and run the accepted ones concurrently. A failing query does not affect the others.

    Errors not caused by the query, such as a corrupt file or a cluster failure, are re-raised.
    """
    validated = (
        with_validation_result(saved_queries)
        .select("saved_id", "unfenced", "reason")
        .collect()
    )
    outcomes = run_concurrently(
        sandbox, [partial(_run, sandbox, row.unfenced, row.reason) for row in validated]
    )
    return {
        row.saved_id: outcome for row, outcome in zip(validated, outcomes, strict=True)
    }


def describe_outcomes(
    spark: SparkSession, outcomes: Mapping[int, QueryOutcome]
) -> DataFrame:
    """Return one row per query with its status and reason, plus the row count and column names of any result."""

    def describe(saved_id: int, outcome: QueryOutcome) -> tuple:
        row_count = column_names = None
        if outcome.result is not None:
            row_count = outcome.result.count()
            column_names = ",".join(outcome.result.columns)
        return (
            saved_id,
            outcome.status,
            outcome.reason,
            row_count,
            column_names,
            NO_ROWS_MESSAGE if row_count == 0 else None,
        )

    rows = run_concurrently(
        spark, [partial(describe, *item) for item in outcomes.items()]
    )
    schema = "saved_id BIGINT, status STRING, reason STRING, row_count BIGINT, column_names STRING, note STRING"
    return create_literal_table(spark, rows, schema)


def preview_outcomes(
    spark: SparkSession, outcomes: Mapping[int, QueryOutcome], limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows of each result in order, with the first column as a string and the last as a double."""

    def preview(saved_id: int, result: DataFrame) -> list[tuple]:
        column_names = [f"column_{index}" for index in range(len(result.columns))]
        amount = (
            col(column_names[-1])
            if isinstance(result.schema[-1].dataType, NumericType)
            else lit(None)
        )
        head = (
            result.toDF(*column_names)
            .select(col(column_names[0]).cast("string"), amount.cast("double"))
            .take(limit)
        )
        return [(saved_id, row_no, *row) for row_no, row in enumerate(head, start=1)]

    results = {
        saved_id: outcome.result
        for saved_id, outcome in outcomes.items()
        if outcome.result is not None
    }
    previews = run_concurrently(
        spark, [partial(preview, *item) for item in results.items()]
    )
    rows = [row for preview_rows in previews for row in preview_rows]
    return create_literal_table(
        spark, rows, "saved_id BIGINT, row_no INT, item STRING, amount DOUBLE"
    )


def _run(sandbox: SparkSession, text: str | None, reason: str) -> QueryOutcome:
    if reason != ACCEPTED:
        return QueryOutcome("rejected", reason)
    try:
        # Materialize the full result to surface errors that a count or a preview would not trigger.
        return QueryOutcome(
            "answered", reason, materialize(_build_validated_query(sandbox, text))
        )
    except (PySparkException, Py4JJavaError, UnsafeQueryError) as error:
        if not _is_query_error(error):
            raise
        return QueryOutcome("failed", reason, error=str(error).strip())


def _is_query_error(error: Exception) -> bool:
    if isinstance(error, UnsafeQueryError | AnalysisException):
        return True
    # Use the outermost SQLSTATE: a file read failure may have a data error as its nested cause.
    sqlstate_match = re.search(r"SQLSTATE: (\w{5})", str(error))
    return sqlstate_match is not None and sqlstate_match[1].startswith(
        _QUERY_ERROR_SQLSTATE_CLASSES
    )


def _build_validated_query(sandbox: SparkSession, text: str) -> DataFrame:
    """Return a lazy DataFrame for the SQL text. Raise unless it is a single query over the session's own views."""
    # Spark executes commands eagerly. DESCRIBE QUERY accepts only queries and does not execute them.
    sandbox.sql(f"DESCRIBE QUERY {text}")
    result = sandbox.sql(text)
    for node in _walk_plan_nodes(
        json.loads(result._jdf.queryExecution().analyzed().toJSON())
    ):
        node_type = node.get("class", "").rpartition(".")[2]
        if _UNSAFE_NODE_PATTERN.search(node_type):
            raise UnsafeQueryError("Host code cannot be called.")
        if (
            node.get("num-children") == 0
            and ".expressions." not in node["class"]
            and node_type not in _ALLOWED_LEAF_NODES
        ):
            raise UnsafeQueryError("Table functions cannot be read.")
        if node_type == "SubqueryAlias" and node["identifier"]["qualifier"]:
            raise UnsafeQueryError(
                f"The catalog table {node['identifier']['name']} cannot be read."
            )
    return result


def _walk_plan_nodes(tree: Any) -> Iterator[dict]:
    if isinstance(tree, dict):
        yield tree
        tree = list(tree.values())
    if isinstance(tree, list):
        for child in tree:
            yield from _walk_plan_nodes(child)
