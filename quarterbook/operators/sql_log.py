"""Auditing of a log of generated SQL. Each text is validated in full with native expressions and never executed.

The log can contain duplicate requests. Validation runs before deduplication, so only its results are shuffled
rather than the SQL text.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from quarterbook.functions import sql_text
from quarterbook.operators.frames import with_computed_once


def with_clean_text(queries: DataFrame) -> DataFrame:
    """Add ``unfenced`` (``sql_text`` without its code fence) and ``uncommented`` (``unfenced`` without comments)."""
    unfenced = with_computed_once(
        queries, unfenced=sql_text.strip_code_fence("sql_text")
    )
    return unfenced.withColumn("uncommented", sql_text.strip_comments("unfenced"))


def with_validation_result(queries: DataFrame) -> DataFrame:
    """Add the cleaned text columns, ``ok`` (whether ``sql_text`` is a single read-only query) and ``reason``."""
    validated = with_computed_once(
        with_clean_text(queries),
        reason=sql_text.validate_query("unfenced", "uncommented"),
    )
    return validated.withColumn("ok", col("reason") == sql_text.ACCEPTED)


def clean_requests(requests: DataFrame) -> DataFrame:
    """Return each distinct request's SQL with the code fence and comments stripped."""
    return with_clean_text(requests.select("query_id", "sql_text").distinct()).drop(
        "sql_text"
    )


def audit_requests(requests: DataFrame) -> DataFrame:
    """Return the deduplicated validation result for each request."""
    return (
        with_validation_result(requests).select("query_id", "ok", "reason").distinct()
    )


def find_quoting_misclassifications(requests: DataFrame) -> DataFrame:
    """Return the requests that a quote-aware SQL guard would classify differently."""
    quoted = requests.filter(
        col("sql_text").contains("'") | col("sql_text").contains('"')
    )
    unquoted = with_validation_result(quoted).withColumn(
        "unquoted", sql_text.strip_comments_and_quotes("unfenced")
    )
    finding = when(col("ok"), "wrongly_accepted").otherwise("wrongly_rejected")
    return (
        with_computed_once(
            unquoted, strict_reason=sql_text.validate_query("unfenced", "unquoted")
        )
        .filter(col("ok") != (col("strict_reason") == sql_text.ACCEPTED))
        .select("query_id", finding.alias("finding"), "reason", "strict_reason")
        .distinct()
    )
