"""Analysis of delivered facts: superseded values, duplicate counts, data quality and timeliness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnotnull, isnull

from quarterbook.functions.parsing import iso_date
from quarterbook.functions.periods import utc_date
from quarterbook.operators.mart import filter_dated_rows
from quarterbook.operators.resolution import standing
from quarterbook.operators.staging import is_mart_input, is_complete
from quarterbook.sources.schemas import RAW_FACT_COLUMNS

ON_TIME_DAYS = 1

_AMOUNT_KEY = ["company_id", "quarter_start", "metric"]


def get_published_amounts(resolved: DataFrame) -> DataFrame:
    """Return the fact table's amounts for dated quarters, with the precedence a new fact must outrank."""
    published = filter_dated_rows(resolved.filter(is_mart_input()))
    return published.select(
        *_AMOUNT_KEY,
        col("value").alias("published_value"),
        standing().alias("published_standing")
    )


def find_superseding_facts(
    staged_deliveries: DataFrame, published: DataFrame
) -> DataFrame:
    """Return each delivery's distinct new values that supersede a published one by tag priority or a later filing."""
    candidates = staged_deliveries.filter(is_mart_input()).groupBy(
        "delivery_id", *_AMOUNT_KEY, col("value").alias("new_value")
    )
    return (
        candidates.agg(F.min(standing()).alias("standing"))
        .join(published, _AMOUNT_KEY)
        .filter("standing < published_standing AND new_value != published_value")
        .select("delivery_id", *_AMOUNT_KEY, "new_value", "published_value")
    )


def deduplicate_with_counts(delivered: DataFrame) -> DataFrame:
    """Deduplicate facts on their raw columns, recording the earliest landing time and the number of copies."""
    by_fact = delivered.groupBy(*RAW_FACT_COLUMNS)
    return by_fact.agg(
        F.min("landed_at").alias("first_landed_at"), count("*").alias("copies")
    )


def add_copies(counted: DataFrame) -> DataFrame:
    """Merge unioned results of ``deduplicate_with_counts`` into one row per fact."""
    by_fact = counted.groupBy(*RAW_FACT_COLUMNS)
    return by_fact.agg(
        F.min("first_landed_at").alias("first_landed_at"),
        F.sum("copies").alias("copies"),
    )


def compute_delivery_health(delivered: DataFrame) -> DataFrame:
    """Count total, incomplete, invalid-date and late rows per UTC landing date and metric, with the maximum delay."""
    invalid_start, invalid_end, invalid_filed = (
        isnotnull(name) & isnull(iso_date(name))
        for name in ("start_date", "end_date", "filed")
    )
    flagged = delivered.select(
        utc_date("landed_at").alias("landed_date"),
        "metric",
        (~is_complete()).alias("incomplete"),
        (invalid_start | invalid_end | invalid_filed).alias("bad_date"),
        datediff(utc_date("landed_at"), iso_date("filed")).alias("delay"),
    )
    return flagged.groupBy("landed_date", "metric").agg(
        count("*").alias("row_count"),
        count_if("incomplete").alias("incomplete_rows"),
        count_if("bad_date").alias("bad_date_rows"),
        count_if(col("delay") > ON_TIME_DAYS).alias("late_rows"),
        F.max("delay").alias("max_delay_days"),
    )
