"""Derive the fourth fiscal quarter, which companies often report only as part of the annual figure."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    max_by,
    when,
)

from quarterbook.domain import FLOW_METRICS, METRICS
from quarterbook.operators.staging import is_mart_input, is_quarter_flow


def fourth_quarter_flows(resolved: DataFrame) -> DataFrame:
    """Derive Q4 as the annual flow minus the nine-month YTD with the same start date, alongside any reported Q4."""
    quarter_window = Window.partitionBy("company_id", "metric", "quarter_start")
    reported_value = F.max(when(col("period_type") == "quarter", col("value"))).over(
        quarter_window
    )
    return (
        _derive_fourth_quarter_values(resolved, is_quarter_flow())
        .withColumn("reported_value", reported_value)
        .filter(isnotnull("derived_value"))
        .select(
            "company_id",
            "metric",
            "quarter_start",
            col("value").alias("annual_value"),
            "ytd9_value",
            "derived_value",
            "reported_value",
        )
    )


def impute_fourth_quarters(resolved: DataFrame) -> DataFrame:
    """Return quarterly amounts with unreported Q4 values imputed and counted in ``derived_metrics``."""
    metric_values = (
        _derive_fourth_quarter_values(resolved, is_mart_input())
        .groupBy("company_id", "quarter_start", "metric")
        .agg(
            F.max(when(is_mart_input(), col("value"))).alias("reported"),
            F.max("derived_value").alias("derived"),
        )
    )
    amount = coalesce("reported", "derived")
    return metric_values.groupBy("company_id", "quarter_start").agg(
        *[F.max(when(col("metric") == name, amount)).alias(name) for name in METRICS],
        count_if(isnull("reported")).cast("int").alias("derived_metrics"),
    )


def _derive_fourth_quarter_values(
    resolved: DataFrame, keep_condition: Column
) -> DataFrame:
    """Return annual flows with a derived Q4 value, plus rows matching ``keep_condition``, partitioned by company.

    A single shuffle then serves this window and every downstream window or aggregation by company.
    """
    is_cumulative = col("metric").isin(*FLOW_METRICS) & col("period_type").isin(
        "ytd9", "annual"
    )
    period_start_window = Window.partitionBy("company_id", "metric", "period_start")
    ytd9_value = max_by(
        "value", when(col("period_type") == "ytd9", col("period_end"))
    ).over(period_start_window)
    return (
        resolved.filter(is_cumulative | keep_condition)
        .repartition("company_id")
        .withColumn("ytd9_value", ytd9_value)
        .withColumn(
            "derived_value",
            when(col("period_type") == "annual", col("value") - col("ytd9_value")),
        )
        .filter(isnotnull("derived_value") | keep_condition)
    )
