"""Comparison of margin levels and stability between cost leaders and differentiators.

Each strategy covers about half of all rows, so to avoid skew it is only used as a key in aggregations that support
partial (map-side) aggregation.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    grouping_id,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    min_by,
    percentile_approx,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from quarterbook.domain import COST_LEADERSHIP, DIFFERENTIATION, MARGINS
from quarterbook.functions.columns import explode_rows
from quarterbook.functions.periods import add_quarters
from quarterbook.functions.ratios import is_plausible_margin, clamped_mean
from quarterbook.operators.frames import compute_group_medians, add_global_row_number
from quarterbook.operators.mart import (
    filter_dated_rows,
    filter_known_strategies,
    filter_plausible_margins,
)
from quarterbook.sources.scratch import materialize

MIN_QUARTERS = 8
INFLATION_SHOCK_THRESHOLD = 1.04
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
QUANTILE_ACCURACY = 1000
NUM_RESAMPLES = 10_000

_STRATEGY_MARGIN_KEY = ["strategy", "margin_name"]


def margin_steadiness(mart: DataFrame) -> DataFrame:
    """Compute summary statistics for each company's three margins, using plausible values only."""
    margins = _unpivot_margins(mart, "company_id", "strategy").filter(
        is_plausible_margin("margin")
    )
    return margins.groupBy("company_id", "margin_name", "strategy").agg(
        count("*").alias("quarters"),
        clamped_mean("margin").alias("mean_margin"),
        stddev_samp("margin").alias("stddev_margin"),
        F.min("margin").alias("min_margin"),
        F.max("margin").alias("max_margin"),
    )


def strategy_durability(
    margin_stats: DataFrame, min_quarters: int = MIN_QUARTERS
) -> DataFrame:
    """Compare margin stability between strategies, using the exact median of company standard deviations."""
    companies = _rank_by_volatility(margin_stats, min_quarters)
    medians = compute_group_medians(companies, _STRATEGY_MARGIN_KEY, "stddev_margin")
    margin_window = Window.partitionBy("margin_name").orderBy("strategy")
    other_median = coalesce(
        lag("median").over(margin_window), lead("median").over(margin_window)
    )
    return medians.join(
        companies.groupBy(*_STRATEGY_MARGIN_KEY).agg(
            avg("mean_margin").alias("mean_margin")
        ),
        _STRATEGY_MARGIN_KEY,
    ).select(
        *_STRATEGY_MARGIN_KEY,
        col("size").alias("company_count"),
        "mean_margin",
        col("median").alias("median_stddev"),
        ((other_median - col("median")) * 100).alias("steadier_by_points"),
    )


def bootstrap_durability_confidence(
    margin_stats: DataFrame,
    min_quarters: int = MIN_QUARTERS,
    num_resamples: int = NUM_RESAMPLES,
) -> DataFrame:
    """Bootstrap the cost leaders' stability advantage: its 95% confidence interval and share of resamples above zero.

    Resamples are never materialized. A resample's median depends only on its two middle order statistics, whose
    ranks can be sampled directly, so apart from one sort the cost does not grow with the number of companies.
    """
    companies = _rank_by_volatility(margin_stats, min_quarters)
    groups = (
        compute_group_medians(companies, _STRATEGY_MARGIN_KEY, "stddev_margin")
        .orderBy(*_STRATEGY_MARGIN_KEY)
        .collect()
    )
    rng = np.random.default_rng(0)
    sampled_row_numbers = [
        group.first_row + _sample_median_ranks(group.size, num_resamples, rng)
        for group in groups
    ]
    sample_data = {
        "row_no": np.array(sampled_row_numbers, np.int64).ravel(),
        "resample": np.tile(np.arange(num_resamples), 2 * len(groups)),
        "size": np.repeat(
            np.array([group.size for group in groups], np.int64), 2 * num_resamples
        ),
        "median": np.repeat(
            np.array([group.median for group in groups], float), 2 * num_resamples
        ),
    }
    median_rows = companies.join(
        broadcast(margin_stats.sparkSession.createDataFrame(pa.table(sample_data))),
        "row_no",
    )

    def strategy_avg(strategy: str, column: str) -> Column:
        return avg(when(col("strategy") == strategy, col(column)))

    resample_stats = median_rows.groupBy("margin_name", "resample").agg(
        strategy_avg(COST_LEADERSHIP, "size").cast("long").alias("cost_leaders"),
        strategy_avg(DIFFERENTIATION, "size").cast("long").alias("differentiators"),
        (
            (
                strategy_avg(DIFFERENTIATION, "median")
                - strategy_avg(COST_LEADERSHIP, "median")
            )
            * 100
        ).alias("steadier_by_points"),
        (
            (
                strategy_avg(DIFFERENTIATION, "stddev_margin")
                - strategy_avg(COST_LEADERSHIP, "stddev_margin")
            )
            * 100
        ).alias("points"),
    )
    return (
        resample_stats.dropna()
        .groupBy("margin_name", "cost_leaders", "differentiators", "steadier_by_points")
        .agg(
            expr("percentile_disc(0.025) WITHIN GROUP (ORDER BY points) AS low_points"),
            expr(
                "percentile_disc(0.975) WITHIN GROUP (ORDER BY points) AS high_points"
            ),
            avg((F.round("points", 10) > 0).cast("double")).alias("share_steadier"),
        )
    )


def compute_strategy_margin_gap(mart: DataFrame) -> DataFrame:
    """Compute the revenue-weighted operating margin of cost leaders minus that of differentiators, per quarter."""
    is_cost_leader = col("strategy") == COST_LEADERSHIP
    is_differentiator = col("strategy") == DIFFERENTIATION
    return (
        filter_known_strategies(filter_plausible_margins(mart, "operating_margin"))
        .groupBy("quarter_start")
        .agg(
            count_if(is_cost_leader).alias("cost_leaders"),
            count_if(is_differentiator).alias("differentiators"),
            _pooled_margin(is_cost_leader).alias("cost_leader_margin"),
            _pooled_margin(is_differentiator).alias("differentiator_margin"),
        )
        .dropna()
        .withColumn(
            "margin_gap", col("cost_leader_margin") - col("differentiator_margin")
        )
    )


def flag_macro_shocks(macro: DataFrame) -> DataFrame:
    """Flag ``demand`` and ``inflation`` shocks for the quarters that have a year-over-year comparison."""
    current = macro.select("quarter_start", "cpi", "retail_sales").dropna()
    prior_year = current.select(
        add_quarters("quarter_start", 4).alias("quarter_start"),
        col("cpi").alias("earlier_cpi"),
        col("retail_sales").alias("earlier_sales"),
    )
    return current.join(broadcast(prior_year), "quarter_start").select(
        "quarter_start",
        (col("retail_sales") < col("earlier_sales")).alias("demand"),
        (col("cpi") > col("earlier_cpi") * INFLATION_SHOCK_THRESHOLD).alias(
            "inflation"
        ),
    )


def margins_under_shocks(
    mart: DataFrame, macro: DataFrame, margin: str = "gross_margin"
) -> DataFrame:
    """Compute each strategy's margin change from calm to shock quarters, over companies with data for both."""
    demand = col("demand")
    inflation = col("inflation")
    regimes = {"calm": ~demand & ~inflation, "demand": demand, "inflation": inflation}
    company_margins = (
        filter_known_strategies(filter_plausible_margins(mart, margin))
        .join(broadcast(flag_macro_shocks(macro)), "quarter_start")
        .groupBy("company_id", "strategy")
        .agg(
            *[
                avg(when(condition, col(margin))).alias(regime)
                for regime, condition in regimes.items()
            ]
        )
    )
    return (
        company_margins.unpivot(
            ["strategy", "calm"], ["demand", "inflation"], "shock", "shocked"
        )
        .dropna()
        .groupBy("strategy", "shock")
        .agg(
            count("*").alias("company_count"),
            avg("calm").alias("calm_margin"),
            avg("shocked").alias("shock_margin"),
        )
        .withColumn("margin_shift", col("shock_margin") - col("calm_margin"))
    )


def find_widest_rival_gap(
    mart: DataFrame, margin: str = "operating_margin"
) -> DataFrame:
    """Return each company's widest same-quarter margin gap to any company of the other strategy.

    The widest gap is always to the rival with the quarter's lowest or highest margin, so joining those two avoids
    an all-pairs comparison.
    """
    margins = materialize(
        filter_known_strategies(filter_plausible_margins(mart, margin)).select(
            "company_id", "strategy", "quarter_start", margin
        )
    )
    other_strategy = when(
        col("strategy") == COST_LEADERSHIP, DIFFERENTIATION
    ).otherwise(COST_LEADERSHIP)
    rival = struct(
        col("company_id").alias("rival_id"), col(margin).alias("rival_margin")
    )
    min_max_rivals = [
        min_by(rival, struct(col(margin) * sign, "company_id")) for sign in (1, -1)
    ]
    extremes = margins.groupBy("quarter_start", other_strategy.alias("strategy")).agg(
        array(*min_max_rivals).alias("rivals")
    )
    sort_key = struct(-F.abs("margin_gap"), "quarter_start", "rival_id", "margin_gap")
    return (
        margins.join(broadcast(extremes), ["quarter_start", "strategy"])
        .select(*margins.columns, inline("rivals"))
        .withColumn("margin_gap", col(margin) - col("rival_margin"))
        .groupBy("company_id", "strategy")
        .agg(F.min(sort_key).alias("widest"))
        .select(
            "company_id",
            "strategy",
            "widest.rival_id",
            "widest.quarter_start",
            "widest.margin_gap",
        )
    )


def rollup_by_strategy_year(mart: DataFrame) -> DataFrame:
    """Aggregate revenue and pooled operating margin by strategy and year, with subtotals for each and a grand total."""
    level_names = array(
        *[lit(name) for name in ("strategy_year", "strategy", "year", "total")]
    )
    totals = (
        filter_dated_rows(mart)
        .filter(col("revenue") > 0)
        .cube("strategy", "year")
        .agg(
            get(level_names, grouping_id().cast("int")).alias("level_name"),
            count_distinct("company_id").alias("company_count"),
            count("*").alias("row_count"),
            F.sum("revenue").alias("revenue"),
            _pooled_margin(is_plausible_margin("operating_margin")).alias(
                "operating_margin"
            ),
        )
    )
    return totals.select(
        "level_name", *[name for name in totals.columns if name != "level_name"]
    )


def estimate_margin_quantiles(
    mart: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute approximate quantiles of each margin per strategy and year, with a rank error of 1/accuracy."""
    group_cols = ["strategy", "year", "margin_name"]
    quantiles = percentile_approx("margin", list(QUANTILES.values()), accuracy)
    return (
        _unpivot_margins(filter_known_strategies(mart), "strategy", "year")
        .groupBy(*group_cols)
        .agg(count("*").alias("value_count"), quantiles.alias("bands"))
        .select(
            *group_cols,
            "value_count",
            *[col("bands")[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def _unpivot_margins(mart: DataFrame, *keys: str) -> DataFrame:
    """Unpivot the margins of dated rows into ``margin_name`` and ``margin``, dropping null margins."""
    exploded_margins = explode_rows(
        *[{"margin_name": lit(name), "margin": col(name)} for name in MARGINS]
    )
    return (
        filter_dated_rows(mart)
        .select(*keys, exploded_margins)
        .filter(isnotnull("margin"))
    )


def _pooled_margin(condition: Column) -> Column:
    return try_divide(
        F.sum(when(condition, col("operating_income"))),
        F.sum(when(condition, col("revenue"))),
    )


def _rank_by_volatility(margin_stats: DataFrame, min_quarters: int) -> DataFrame:
    """Filter to eligible companies and add a global row number ordered by strategy, margin and standard deviation."""
    companies = materialize(
        filter_known_strategies(margin_stats).filter(col("quarters") >= min_quarters)
    )
    return add_global_row_number(
        companies, [*_STRATEGY_MARGIN_KEY, "stddev_margin", "company_id"]
    )


def _sample_median_ranks(
    size: int, num_resamples: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the zero-based ranks of the two middle values in each resample of ``size`` sorted values.

    The k-th smallest of n uniform draws follows Beta(k, n - k + 1), and the next is the minimum of the remaining draws.
    """
    middle = (size + 1) // 2
    lower = rng.beta(middle, size - middle + 1, num_resamples)
    upper = (
        lower
        if size % 2
        else lower + (1 - lower) * rng.beta(1, size - middle, num_resamples)
    )
    return np.minimum(np.array([lower, upper]) * size, size - 1).astype(np.int64)
