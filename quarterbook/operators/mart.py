"""Build the fact table from resolved amounts, adding margins, growth, macro context and company attributes.

From this stage on, the grain is one row per company and calendar quarter, regardless of the number of filings.
Per-company windows and groups are therefore bounded by the number of quarters, as is the broadcast macro table.

If the input is already partitioned by a column derived from the company, pass it in ``dealt_by`` to avoid a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    isnull,
    quarter,
    struct,
    when,
    year,
)

from quarterbook.domain import MARGIN_NUMERATORS, MARGINS, METRICS, STRATEGIES
from quarterbook.functions.formats import surrogate_key
from quarterbook.functions.ratios import growth_rate, is_plausible_margin, safe_ratio
from quarterbook.operators import resolution

DIMENSION_COLUMNS = ("company_id", "company_name", "cik", "ticker", "strategy")
COMPANY_COLUMNS = ("company_id", "company_name", "ticker", "strategy")
METRIC_COLUMNS = (
    "company_id",
    "quarter_start",
    "year",
    "quarter",
    *METRICS,
    *MARGINS,
    "revenue_yoy",
)
YOY_LAG_QUARTERS = 4


def company_dimension(companies: DataFrame) -> DataFrame:
    """Build the company dimension from the registry. Invalid strategy labels are kept so quality checks report them."""
    return companies.select(*DIMENSION_COLUMNS)


def quarterly_amounts(staged: DataFrame) -> DataFrame:
    """Return one row per company and quarter with the seven amounts as reported."""
    return resolution.claimed_amounts(resolution.select_best_candidates(staged))


def with_calendar(amounts: DataFrame) -> DataFrame:
    """Add the calendar year and the quarter number."""
    return amounts.withColumns(
        {"year": year("quarter_start"), "quarter": quarter("quarter_start")}
    )


def with_gross_profit(amounts: DataFrame) -> DataFrame:
    """Fill missing gross profit with revenue minus cost of revenue."""
    return amounts.withColumn(
        "gross_profit",
        coalesce("gross_profit", col("revenue") - col("cost_of_revenue")),
    )


def with_margins(amounts: DataFrame) -> DataFrame:
    """Add the three margins, which are null unless revenue is positive."""
    return amounts.withColumns(
        {
            margin: safe_ratio(numerator, "revenue")
            for margin, numerator in MARGIN_NUMERATORS.items()
        }
    )


def with_revenue_yoy(
    amounts: DataFrame, lag: int = YOY_LAG_QUARTERS, dealt_by: Sequence[str] = ()
) -> DataFrame:
    """Add revenue growth versus ``lag`` rows earlier. The lag is row-based, so a missing quarter shifts the baseline."""
    company_window = Window.partitionBy(*dealt_by, "company_id").orderBy(
        asc_nulls_last("quarter_start")
    )
    return amounts.withColumn(
        "revenue_yoy",
        growth_rate("revenue", F.lag("revenue", lag).over(company_window)),
    )


def join_macro(df: DataFrame, macro: DataFrame) -> DataFrame:
    """Append the macro columns for each row's quarter, replacing any existing columns of the same name."""
    macro_columns = [name for name in macro.columns if name != "quarter_start"]
    base_df = df.drop(*macro_columns)
    return base_df.join(broadcast(macro), "quarter_start", "left").select(
        *base_df.columns, *macro_columns
    )


def compute_quarterly_metrics(
    amounts: DataFrame, macro: DataFrame | None = None, dealt_by: Sequence[str] = ()
) -> DataFrame:
    """Derive margins and growth from quarterly amounts, and add macro context if provided."""
    metrics = (
        amounts.transform(with_calendar)
        .transform(with_gross_profit)
        .transform(with_margins)
        .transform(with_revenue_yoy, dealt_by=dealt_by)
        .select(
            *METRIC_COLUMNS,
            *[name for name in amounts.columns if name not in METRIC_COLUMNS],
        )
    )
    return metrics if macro is None else join_macro(metrics, macro)


def build_profitability_mart(
    metrics: DataFrame, companies: DataFrame, dealt_by: Sequence[str] = ()
) -> DataFrame:
    """Build the fact table from the metrics of registered companies, adding their attributes and a surrogate key.

    The registry grows with the data, so Spark broadcasts it only while it is small. Otherwise the join
    reuses the company partitioning produced by the revenue growth window.
    """
    return metrics.join(
        companies.select(*dealt_by, *COMPANY_COLUMNS), [*dealt_by, "company_id"]
    ).select(
        surrogate_key("company_id", "quarter_start").alias("profitability_id"),
        *COMPANY_COLUMNS,
        *[name for name in metrics.columns if name != "company_id"],
    )


def with_change_type(new: DataFrame, old: DataFrame) -> DataFrame:
    """Label each fact row as ``inserted``, ``updated`` (an amount or revenue growth differs) or ``unchanged``."""
    tracked_values = struct(*METRICS, "revenue_yoy")
    previous = old.select(
        col("company_id").alias("old_company"),
        col("quarter_start").alias("old_quarter"),
        tracked_values.alias("old"),
    )
    join_condition = (col("company_id") == col("old_company")) & col(
        "quarter_start"
    ).eqNullSafe(col("old_quarter"))
    change_type = (
        when(isnull("old"), "inserted")
        .when(tracked_values == col("old"), "unchanged")
        .otherwise("updated")
    )
    return new.join(previous, join_condition, "left").select(
        *new.columns, change_type.alias("change_type")
    )


def filter_dated_rows(mart: DataFrame) -> DataFrame:
    """Drop rows with a null ``quarter_start``, which come from balances with an invalid end date."""
    return mart.filter(col("quarter_start").isNotNull())


def filter_plausible_margins(mart: DataFrame, margin: str) -> DataFrame:
    """Keep dated rows where the given margin is within the plausible range."""
    return filter_dated_rows(mart).filter(is_plausible_margin(margin))


def filter_known_strategies(df: DataFrame) -> DataFrame:
    """Keep rows whose strategy exactly matches one of the two known strategies."""
    return df.filter(col("strategy").isin(*STRATEGIES))
