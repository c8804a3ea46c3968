"""Staging of raw facts: type casting and assignment to calendar quarters. No step here triggers a shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from quarterbook.domain import BALANCE_METRICS, FLOW_METRICS, PERIOD_DAY_RANGES
from quarterbook.functions import periods
from quarterbook.functions.columns import to_sql_literals
from quarterbook.functions.parsing import iso_date
from quarterbook.operators.frames import with_computed_once
from quarterbook.sources.schemas import RAW_FACT_COLUMNS


def is_complete() -> Column:
    """Check whether a raw fact has a non-null value and end date, before any casting."""
    return expr("val IS NOT NULL AND end_date IS NOT NULL")


def is_quarter_flow() -> Column:
    """Check whether a staged fact is a flow over one standalone quarter."""
    return expr(
        f"period_type = 'quarter' AND metric IN ({to_sql_literals(*FLOW_METRICS)})"
    )


def is_balance() -> Column:
    """Check whether a staged fact is a point-in-time balance."""
    return expr(
        f"period_type = 'instant' AND metric IN ({to_sql_literals(*BALANCE_METRICS)})"
    )


def is_mart_input() -> Column:
    """Check whether a staged fact feeds the fact table, as either a quarterly flow or a balance."""
    return is_quarter_flow() | is_balance()


def cast_fact_dates(raw_facts: DataFrame) -> DataFrame:
    """Cast the dates and value of raw facts. Columns outside the raw fact schema, such as a delivery id, are kept."""
    with_dates = with_computed_once(
        raw_facts, period_start=iso_date("start_date"), period_end=iso_date("end_date")
    )
    return with_dates.select(
        *[name for name in raw_facts.columns if name not in RAW_FACT_COLUMNS],
        "company_id",
        "company_name",
        "cik",
        "metric",
        "concept",
        "concept_priority",
        col("val").cast("double").alias("value"),
        "period_start",
        "period_end",
        "fy",
        "fp",
        "form",
        iso_date("filed").alias("filed"),
    )


def classify_periods(
    typed_facts: DataFrame,
    day_ranges: Mapping[str, tuple[int, int]] = PERIOD_DAY_RANGES,
) -> DataFrame:
    """Add each fact's period length, period type, and the calendar quarter in which it ends.

    The fiscal labels ``fy`` and ``fp`` are ignored because they describe the filing, not the fact.
    """
    with_periods = typed_facts.withColumns(
        {
            "period_days": periods.period_days("period_start", "period_end"),
            "quarter_start": periods.quarter_start("period_end"),
        }
    )
    return with_periods.withColumn(
        "period_type", periods.period_type("period_days", day_ranges)
    )


def stage_facts(
    raw_facts: DataFrame, day_ranges: Mapping[str, tuple[int, int]] = PERIOD_DAY_RANGES
) -> DataFrame:
    """Drop incomplete raw facts, then cast and classify the rest. Duplicate rows are kept."""
    return classify_periods(
        cast_fact_dates(raw_facts.filter(is_complete())), day_ranges
    )
