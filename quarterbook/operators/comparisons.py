"""Two-company comparisons, computed in bulk from a table of saved settings.

``build_comparison_view`` performs the only join with the fact table. The panels are derived from its output,
some via ``pair_margins``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from quarterbook.domain import MACROS, MARGINS
from quarterbook.functions import formats
from quarterbook.functions.columns import select_column_by_name, explode_rows
from quarterbook.functions.periods import is_within_years
from quarterbook.functions.ratios import to_billions
from quarterbook.operators import dashboard
from quarterbook.operators.frames import salted_join


def build_comparison_view(comparisons: DataFrame, mart: DataFrame) -> DataFrame:
    """Return one row per comparison, ``side`` (``a`` or ``b``) and fact row within the comparison's year range.

    ``margin`` is the comparison's selected margin. ``has_prior`` is true if the prior-year row exists and is also
    in range. The join is salted to avoid skew from companies that appear in many comparisons.
    """
    sides = comparisons.select(
        "comparison_id",
        "margin_name",
        "year_from",
        "year_to",
        (col("company_a") == col("company_b")).alias("against_itself"),
        explode_rows(
            *[
                {"side": lit(side), "company_id": col(f"company_{side}")}
                for side in "ab"
            ]
        ),
    )
    year_from = col("year_from")
    year_to = col("year_to")
    return (
        salted_join(
            sides,
            dashboard.with_prior_year_flag(mart),
            "company_id",
            spread_by="comparison_id",
        )
        .filter(is_within_years(year_from, year_to))
        .select(
            "comparison_id",
            "side",
            "against_itself",
            "company_id",
            "company_name",
            "quarter_start",
            "revenue",
            "gross_margin",
            "operating_margin",
            "revenue_yoy",
            select_column_by_name("margin_name", MARGINS).alias("margin"),
            (
                col("has_prior") & is_within_years(year_from, year_to, col("year") - 1)
            ).alias("has_prior"),
        )
    )


def kpi_cards(view: DataFrame) -> DataFrame:
    """Format each side's latest KPIs for the report. YoY growth is omitted if the prior year is out of range."""
    visible_yoy = when(col("has_prior"), col("revenue_yoy")).alias("revenue_yoy")
    kpis = struct(
        "quarter_start", "revenue", "gross_margin", "operating_margin", visible_yoy
    )
    group_keys = ["comparison_id", "side", "company_id"]
    latest = (
        view.groupBy(*group_keys)
        .agg(F.max(kpis).alias("latest"))
        .select(*group_keys, "latest.*")
    )
    return latest.select(*group_keys, "quarter_start", *dashboard.format_kpis())


def comparison_series(view: DataFrame) -> DataFrame:
    """Return the margin and revenue time series of both companies. A company compared with itself appears once."""
    return view.filter((col("side") == "a") | ~col("against_itself")).select(
        "comparison_id",
        "company_id",
        "company_name",
        "quarter_start",
        "margin",
        to_billions("revenue").alias("revenue_b"),
    )


def pair_margins(view: DataFrame) -> DataFrame:
    """Pivot margins into ``margin_a`` and ``margin_b`` for quarters in which at least one is non-null."""
    # Partition by comparison_id alone so that downstream per-comparison steps can reuse the partitioning.
    by_quarter = (
        view.filter(isnotnull("margin"))
        .repartition("comparison_id")
        .groupBy("comparison_id", "quarter_start")
    )
    return by_quarter.agg(
        *[
            F.max(_value_for_side(side, "margin")).alias(f"margin_{side}")
            for side in "ab"
        ]
    )


def compute_margin_gaps(paired_margins: DataFrame) -> DataFrame:
    """Compute ``margin_a - margin_b`` for quarters in which both are non-null."""
    return paired_margins.dropna().withColumn(
        "margin_gap", col("margin_a") - col("margin_b")
    )


def get_largest_gaps(gaps: DataFrame) -> DataFrame:
    """Return each comparison's largest gap by absolute value, keeping its sign. Ties go to the earliest quarter."""
    largest_gap = F.min(
        struct(-F.abs("margin_gap"), "quarter_start", "margin_gap")
    ).alias("widest")
    return (
        gaps.groupBy("comparison_id")
        .agg(largest_gap)
        .select(
            "comparison_id",
            "widest.quarter_start",
            formats.quarter_label("widest.quarter_start").alias("quarter_label"),
            "widest.margin_gap",
        )
    )


def macro_overlay(
    comparisons: DataFrame, paired_margins: DataFrame, calendar: dashboard.Calendar
) -> DataFrame:
    """Return both margins and the selected macro series for every fact table quarter in the year range.

    Each comparison's margins are joined as a single map before expanding to quarters, so the expanded rows are
    never shuffled.
    """
    start_year = greatest("year_from", lit(calendar.first_year))
    end_year = least("year_to", lit(calendar.last_year))
    years = when(
        lit(calendar.first_year is not None) & (start_year <= end_year),
        sequence(start_year, end_year),
    )
    entry = struct("quarter_start", struct("margin_a", "margin_b"))
    margin_maps = paired_margins.groupBy("comparison_id").agg(
        map_from_entries(collect_list(entry)).alias("line")
    )
    macro_value = select_column_by_name("macro_name", MACROS).alias("macro_value")
    return (
        comparisons.join(margin_maps.hint("merge"), "comparison_id", "left")
        .withColumn("year", explode(years))
        .join(broadcast(calendar.quarters), "year")
        .withColumn("margins", col("line")[col("quarter_start")])
        .select("comparison_id", "quarter_start", "margins.*", macro_value)
    )


def comparison_summary(
    comparisons: DataFrame,
    view: DataFrame,
    gaps: DataFrame,
    calendar: dashboard.Calendar,
) -> DataFrame:
    """Return one row per comparison with its year range, coverage and largest gap, even if it has no data."""
    coverage = view.groupBy("comparison_id").agg(
        *[
            count(_value_for_side(side, "quarter_start")).alias(f"rows_{side}")
            for side in "ab"
        ],
        *[
            F.max(_value_for_side(side, "quarter_start")).alias(f"latest_{side}")
            for side in "ab"
        ],
    )
    largest_gaps = get_largest_gaps(gaps).select(
        "comparison_id",
        col("quarter_start").alias("widest_quarter"),
        col("margin_gap").alias("widest_margin_gap"),
    )
    return (
        comparisons.select(
            "comparison_id",
            coalesce("year_from", lit(calendar.first_year)).alias("first_year"),
            coalesce("year_to", lit(calendar.last_year)).alias("last_year"),
        )
        .join(coverage, "comparison_id", "left")
        .join(
            gaps.groupBy("comparison_id").agg(count("*").alias("gap_quarters")),
            "comparison_id",
            "left",
        )
        .join(largest_gaps, "comparison_id", "left")
        .fillna(0, ["rows_a", "rows_b", "gap_quarters"])
    )


def _value_for_side(side: str, column: str) -> Column:
    return when(col("side") == side, col(column))
