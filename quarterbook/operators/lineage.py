"""Lineage reports: the disposition of raw facts and the sources of each fact table row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    size,
    when,
)

from quarterbook.functions.columns import explode_rows
from quarterbook.operators import staging


def count_facts_by_disposition(raw_facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Count raw facts by metric, period type and disposition (published, or the reason they were dropped).

    Deduplication keeps exactly one fact per group of candidates, so the groups only need to be counted, not resolved.
    """
    facts = staging.classify_periods(
        staging.cast_fact_dates(raw_facts.withColumn("complete", staging.is_complete()))
    )
    drop_reason = when(~col("complete"), "incomplete").when(
        ~staging.is_mart_input(), "unused_period"
    )
    is_candidate = isnull("lost_early")
    group_counts = (
        facts.withColumn("lost_early", drop_reason)
        .groupBy(
            "metric",
            when(col("complete"), col("period_type")).alias("period_type"),
            "lost_early",
            when(is_candidate, col("company_id")).alias("company_id"),
            when(is_candidate, col("quarter_start")).alias("quarter_start"),
        )
        .count()
        .join(
            companies.select("company_id", lit("published").alias("fate")),
            "company_id",
            "left",
        )
    )
    selected_count = is_candidate.cast("long")
    dispositions = explode_rows(
        {
            "disposition": coalesce("lost_early", lit("superseded")),
            "facts": col("count") - selected_count,
        },
        {"disposition": coalesce("fate", lit("unregistered")), "facts": selected_count},
    )
    disposition_counts = group_counts.select(
        "metric", "period_type", dispositions
    ).filter(col("facts") > 0)
    return disposition_counts.groupBy("metric", "period_type", "disposition").agg(
        F.sum("facts").alias("row_count")
    )


def find_orphan_companies(amounts: DataFrame, companies: DataFrame) -> DataFrame:
    """Return unregistered companies that have quarterly amounts, with the rows and revenue the fact table omits."""
    totals = amounts.groupBy("company_id").agg(
        count("*").alias("lost_rows"),
        F.min("quarter_start").alias("first_quarter"),
        F.max("quarter_start").alias("last_quarter"),
        F.sum("revenue").alias("lost_revenue"),
    )
    return totals.join(companies, "company_id", "left_anti")


def build_mart_lineage(resolved_facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Summarize the source facts, filing dates and gross profit origin of each fact table row."""
    has_metric = {
        name: bool_or(col("metric") == name)
        for name in ("gross_profit", "revenue", "cost_of_revenue")
    }
    gross_profit_origin = (
        when(has_metric["gross_profit"], "reported")
        .when(has_metric["revenue"] & has_metric["cost_of_revenue"], "derived")
        .otherwise("missing")
    )
    return (
        resolved_facts.filter(staging.is_mart_input())
        .groupBy("company_id", "quarter_start")
        .agg(
            count("*").alias("source_facts"),
            count_if(col("concept_priority") > 0).alias("fallback_tags"),
            size(collect_set("filed")).cast("long").alias("filing_days"),
            F.min("filed").alias("first_filed"),
            F.max("filed").alias("last_filed"),
            gross_profit_origin.alias("gross_profit_origin"),
        )
        .join(companies, "company_id", "left_semi")
    )
