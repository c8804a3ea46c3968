"""Data quality checks. A check passes with zero violations; quality gates raise only after all checks have run."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from quarterbook.domain import PLAUSIBLE_MARGIN_RANGE, STRATEGIES
from quarterbook.functions.columns import explode_rows
from quarterbook.sources.tables import union_by_name
from quarterbook.sources.warehouse import COMPANY_DIMENSION, FACT_TABLE

PASS = "PASS"
FAIL = "FAIL"


class QualityError(RuntimeError):
    """Raised by a quality gate when data fails its checks."""


@dataclass(frozen=True)
class Check:
    """A column constraint and the aggregate expression that counts its violations.

    For row-level checks, ``broken`` is a predicate that is true for violating rows.
    """

    name: str
    failing: Column
    broken: Column | None = None


def not_null(column: str) -> Check:
    """Check that the column has no nulls."""
    return _build_row_check(f"{column} not_null", isnull(column))


def unique(column: str) -> Check:
    """Check that the column is a unique key. Every null and every duplicate after the first is a violation."""
    return Check(f"{column} unique", count("*") - count_distinct(column))


def accepted_values(column: str, values: Iterable) -> Check:
    """Check that the column is null or exactly matches one of ``values``."""
    return _build_row_check(f"{column} accepted_values", ~col(column).isin(*values))


def accepted_range(column: str, min_value: float, max_value: float) -> Check:
    """Check that the column is null or within the inclusive range."""
    return _build_row_check(
        f"{column} accepted_range", ~col(column).between(min_value, max_value)
    )


def run_checks(table_name: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate all checks in one pass over a table and return ``check_name``, ``failing`` and ``status`` for each."""
    violation_counts = df.agg(
        *[check.failing.alias(f"failing_{i}") for i, check in enumerate(checks)]
    )
    report_rows = [
        {
            "check_name": lit(f"{table_name}.{check.name}"),
            "failing": col(f"failing_{i}"),
        }
        for i, check in enumerate(checks)
    ]
    return violation_counts.select(explode_rows(*report_rows)).withColumn(
        "status", when(col("failing") == 0, PASS).otherwise(FAIL)
    )


def check_relationship(
    table_name: str, df: DataFrame, column: str, parent: DataFrame
) -> DataFrame:
    """Count rows whose foreign key is null or missing from the parent table. Keys are aggregated before the join."""
    orphans = count_rows(df, column).join(parent, column, "left_anti")
    return run_checks(
        table_name,
        orphans,
        [Check(f"{column} relationships", coalesce(F.sum("row_count"), lit(0)))],
    )


def build_fact_row_checks() -> list[Check]:
    """Return the row-level checks for the fact table. Net margin is intentionally unbounded."""
    return [
        not_null("quarter_start"),
        accepted_range("gross_margin", *PLAUSIBLE_MARGIN_RANGE),
        accepted_range("operating_margin", *PLAUSIBLE_MARGIN_RANGE),
    ]


def check_marts(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Run the ten checks on the fact table and the company dimension."""
    dimension_checks = [
        not_null("company_id"),
        unique("company_id"),
        accepted_values("strategy", STRATEGIES),
    ]
    key_checks = [
        not_null("profitability_id"),
        unique("profitability_id"),
        not_null("company_id"),
    ]
    return union_by_name(
        run_checks(COMPANY_DIMENSION, dimension, dimension_checks),
        run_checks(FACT_TABLE, facts, key_checks + build_fact_row_checks()),
        check_relationship(FACT_TABLE, facts, "company_id", dimension),
    )


def require_passing(report: DataFrame) -> None:
    """Raise a ``QualityError`` listing all failed checks, if the report has any."""
    failed_checks = report.filter(col("status") == FAIL).orderBy("check_name").collect()
    if failed_checks:
        raise QualityError(
            "Failed checks: "
            + ", ".join(f"{row.check_name} ({row.failing})" for row in failed_checks)
        )


def split_failing_rows(
    df: DataFrame, checks: Sequence[Check]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows that pass all row-level checks and failing rows with a ``violations`` column."""
    violations = concat_ws(", ", *[when(check.broken, check.name) for check in checks])
    return df.filter(violations == ""), df.withColumn("violations", violations).filter(
        col("violations") != ""
    )


def count_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Count rows per key, or for the whole table if no keys are given."""
    return df.groupBy(*keys).agg(count("*").alias("row_count"))


def coverage(
    source_name: str, df: DataFrame, key: str, registry: DataFrame
) -> DataFrame:
    """Count a source's rows per key and label each key ``covered``, ``missing`` or ``unregistered``."""
    key_counts = count_rows(df, key).join(
        registry.select(key, lit(True).alias("registered")), key, "full"
    )
    status = (
        when(isnull("row_count"), "missing")
        .when(isnull("registered"), "unregistered")
        .otherwise("covered")
    )
    return key_counts.select(
        lit(source_name).alias("source_name"),
        col(key).alias("source_key"),
        coalesce("row_count", lit(0)).alias("row_count"),
        status.alias("status"),
    )


def source_coverage(
    raw_facts: DataFrame,
    raw_series: DataFrame,
    companies: DataFrame,
    series_registry: DataFrame,
) -> DataFrame:
    """Report the coverage of both raw sources against their registries."""
    return union_by_name(
        coverage("raw_facts", raw_facts, "company_id", companies),
        coverage("raw_series", raw_series, "series_id", series_registry),
    )


def require_coverage(
    report: DataFrame, source_names: Iterable[str] = ("raw_facts", "raw_series")
) -> None:
    """Raise a ``QualityError`` if any of the sources is empty or is missing a registered key."""
    missing_key = when(col("status") == "missing", col("source_key"))
    totals = report.groupBy("source_name").agg(
        F.sum("row_count"), count(missing_key), F.min(missing_key)
    )
    stats_by_source = {name: stats for name, *stats in totals.collect()}
    errors = []
    for name in source_names:
        row_count, missing_count, example_key = stats_by_source.get(name, (0, 0, None))
        if not row_count:
            errors.append(f"{name} is empty")
        elif missing_count:
            errors.append(
                f"{name} lacks {missing_count} registered key(s), such as {example_key}"
            )
    if errors:
        raise QualityError("; ".join(errors))


def _build_row_check(name: str, is_violation: Column) -> Check:
    return Check(name, count_if(is_violation), is_violation)
