"""Analyse concept tag usage: switches, conflicts, adoption and unregistered tags."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    struct,
    when,
    year,
)

from quarterbook.operators import ingest, resolution
from quarterbook.operators.mart import filter_dated_rows
from quarterbook.operators.staging import is_mart_input

ADOPTION_RELATIVE_ERROR = 0.015


def find_tag_switches(resolved_facts: DataFrame) -> DataFrame:
    """Find quarters in which a company's published series changes tag, which may indicate a series break."""
    series_window = Window.partitionBy("company_id", "metric").orderBy("quarter_start")
    with_previous = filter_dated_rows(resolved_facts.filter(is_mart_input())).select(
        "company_id",
        "metric",
        "quarter_start",
        lag("quarter_start").over(series_window).alias("previous_quarter"),
        "concept",
        lag("concept").over(series_window).alias("previous_concept"),
        "value",
        lag("value").over(series_window).alias("previous_value"),
    )
    return with_previous.filter(col("concept") != col("previous_concept"))


def find_tag_conflicts(staged_facts: DataFrame) -> DataFrame:
    """Find lower-precedence tags whose best value differs from the resolved one, so precedence affects the amount."""
    resolved_per_tag = resolution.resolve_facts(
        filter_dated_rows(staged_facts), (*resolution.FACT_GROUP_KEY, "concept")
    )
    preferred_fact = min_by(
        struct("concept", "value", "filed"), resolution.precedence_key()
    )
    return (
        resolved_per_tag.withColumn(
            "winner",
            preferred_fact.over(Window.partitionBy(*resolution.FACT_GROUP_KEY)),
        )
        .filter(col("value") != col("winner.value"))
        .select(
            *resolution.FACT_GROUP_KEY,
            col("concept").alias("rival_concept"),
            "winner.concept",
            "winner.value",
            col("value").alias("rival_value"),
            coalesce(col("filed") > col("winner.filed"), lit(False)).alias(
                "rival_is_newer"
            ),
        )
    )


def estimate_tag_adoption(
    staged_facts: DataFrame, relative_error: float = ADOPTION_RELATIVE_ERROR
) -> DataFrame:
    """Estimate the number of distinct companies using each tag, per filing year and overall (null year).

    HyperLogLog sketches are fixed-size and insensitive to duplicates and order, so only the sketches are shuffled.
    """
    filings = staged_facts.select(
        "concept", "company_id", year("filed").alias("filed_year")
    ).dropna()
    return filings.groupingSets(
        [["concept", "filed_year"], ["concept"]], "concept", "filed_year"
    ).agg(
        count("*").alias("row_count"),
        approx_count_distinct("company_id", relative_error).alias("company_estimate"),
    )


def find_unregistered_tags(
    entries: DataFrame, concept_registry: DataFrame
) -> DataFrame:
    """Find tags missing from the registry, along with the metric whose values each tag matches most often.

    ``entries`` holds the flattened current documents. ``agreement`` is the fraction of the tag's distinct facts
    that the same filer also reports, with the same period and amount, under a tag mapped to ``best_metric``.
    """
    match_keys = ["cik", "start_date", "end_date", "val"]
    metrics_by_concept = (
        ingest.rank_concepts(concept_registry)
        .groupBy("concept")
        .agg(collect_set("metric").alias("own"))
    )
    valid_entries = ingest.filter_by_unit(entries).filter(
        isnotnull("end_date") & (col("val") != 0)
    )
    # Tags with the same match keys all come from one document, which bounds the window partition size.
    matching_metrics = array_distinct(
        flatten(collect_list("own").over(Window.partitionBy(*match_keys)))
    )
    unregistered_facts = (
        valid_entries.select("concept", *match_keys)
        .distinct()
        .join(metrics_by_concept, "concept", "left")
        .withColumn("matches", matching_metrics)
        .filter(isnull("own"))
    )
    # Count each fact once per matching metric, and once under a null metric to get the totals.
    match_counts = (
        unregistered_facts.withColumn(
            "metric", explode(array_append("matches", lit(None).cast("string")))
        )
        .groupBy("concept", "metric")
        .agg(count("*").alias("figures"), count_distinct("cik").alias("filers"))
    )
    is_matched = isnotnull("metric")
    return match_counts.groupBy("concept").agg(
        F.max("filers").alias("filers"),
        F.max("figures").alias("figures"),
        min_by("metric", when(is_matched, struct(-col("figures"), "metric"))).alias(
            "best_metric"
        ),
        (F.max(when(is_matched, col("figures")).otherwise(0)) / F.max("figures")).alias(
            "agreement"
        ),
    )
