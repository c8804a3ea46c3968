"""Sensitivity of margins to macroeconomic series: correlations and least-squares fits from aggregated moments."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from quarterbook.domain import MACROS
from quarterbook.functions.periods import add_quarters
from quarterbook.functions.ratios import correlation
from quarterbook.operators.frames import add_global_row_number
from quarterbook.operators.mart import filter_known_strategies, filter_plausible_margins
from quarterbook.sources.scratch import materialize
from quarterbook.sources.tables import create_literal_table

MAX_LAG = 4
MIN_PAIRS = 8
MIN_FIT_QUARTERS = 12

# Predictors count as collinear when their correlation matrix is this close to singular.
_SINGULARITY_TOLERANCE = 1e-12
# Correlations equal to this many decimals are ties; further digits depend on floating-point summation order.
_TIE_DECIMALS = 12


def margin_macro_correlation(
    mart: DataFrame,
    macro: DataFrame,
    margin: str = "operating_margin",
    max_lag: int = MAX_LAG,
) -> DataFrame:
    """Correlate each company's margin with each macro series at lags of 0 to ``max_lag`` quarters.

    Lags are exploded on the small macro table, and the mart is repartitioned by company before the join fans out
    its rows.
    """
    lagged_macro = (
        macro.unpivot("quarter_start", None, "macro_name", "macro_value")
        .dropna()
        .withColumn("lag_quarters", _explode_range(max_lag))
        .withColumn("quarter_start", add_quarters("quarter_start", col("lag_quarters")))
    )
    return (
        filter_plausible_margins(mart, margin)
        .select("company_id", "quarter_start", margin)
        .repartition("company_id")
        .join(broadcast(lagged_macro), "quarter_start")
        .groupBy("company_id", "macro_name", "lag_quarters")
        .agg(
            count("*").alias("pairs"),
            correlation(margin, "macro_value").alias("correlation"),
        )
        .filter(col("pairs") >= MIN_PAIRS)
    )


def rank_leading_series(
    quarterly_series: DataFrame,
    target: DataFrame,
    target_col: str,
    max_lead: int = MAX_LAG,
) -> DataFrame:
    """Rank all series by absolute correlation with a column of ``target``, which has one row per quarter.

    Each series is reported at its best lead, from 0 to ``max_lead`` quarters. Ties go to the shortest lead.
    """
    shifted_target = (
        target.select("quarter_start", target_col)
        .withColumn("lead_quarters", _explode_range(max_lead))
        .withColumn(
            "quarter_start", add_quarters("quarter_start", -col("lead_quarters"))
        )
    )
    sort_key = -F.round(F.abs("correlation"), _TIE_DECIMALS)
    best_leads = (
        quarterly_series.filter(isnotnull("value"))
        .repartition("series_id")
        .join(broadcast(shifted_target), "quarter_start")
        .groupBy("series_id", "lead_quarters")
        .agg(
            count("*").alias("pairs"),
            correlation(target_col, "value").alias("correlation"),
        )
        .filter(col("pairs") >= MIN_PAIRS)
        .dropna()
        .groupBy("series_id")
        .agg(
            F.min(struct(sort_key, "lead_quarters", "pairs", "correlation")).alias(
                "best"
            )
        )
        .select("series_id", "best.lead_quarters", "best.pairs", "best.correlation")
    )
    return add_global_row_number(
        materialize(best_leads), [sort_key, "series_id"], "series_rank"
    )


def fit_company_macro_sensitivity(
    mart: DataFrame,
    margin: str = "gross_margin",
    predictor_a: str = "unemployment",
    predictor_b: str = "fed_funds",
) -> DataFrame:
    """Regress each company's margin on two macro columns. All coefficients are null if the fit is not unique."""
    moments = (
        filter_plausible_margins(mart, margin)
        .dropna(subset=[predictor_a, predictor_b])
        .select(
            "company_id",
            col(predictor_a).alias("a"),
            col(predictor_b).alias("b"),
            col(margin).alias("y"),
        )
        .groupBy("company_id")
        .agg(
            count("*").alias("quarters"),
            *[avg(name).alias(f"mean_{name}") for name in "aby"],
            *[
                covar_pop(left, right).alias(left + right)
                for left, right in combinations_with_replacement("aby", 2)
            ],
        )
        .filter(col("quarters") >= MIN_FIT_QUARTERS)
    )
    aa, ab, ay, bb, by, yy = (
        col(name) for name in ("aa", "ab", "ay", "bb", "by", "yy")
    )
    determinant = when(
        aa * bb - ab * ab > aa * bb * _SINGULARITY_TOLERANCE, aa * bb - ab * ab
    )
    slope_a = (ay * bb - by * ab) / determinant
    slope_b = (by * aa - ay * ab) / determinant
    return moments.select(
        "company_id",
        "quarters",
        (col("mean_y") - slope_a * col("mean_a") - slope_b * col("mean_b")).alias(
            "intercept"
        ),
        slope_a.alias(f"{predictor_a}_slope"),
        slope_b.alias(f"{predictor_b}_slope"),
        try_divide(slope_a * ay + slope_b * by, yy).alias("r_squared"),
    )


def fit_strategy_macro_model(
    mart: DataFrame, margin: str = "operating_margin"
) -> DataFrame:
    """Regress each strategy's margins on all macro columns jointly, with company fixed effects.

    Centering the moments on each company's means removes the per-company intercepts. Spark sums them into one
    small matrix per strategy, and only those two matrices are collected and solved on the driver.
    """
    variables = [*MACROS, margin]
    pairs = list(combinations_with_replacement(variables, 2))
    company_moments = (
        filter_known_strategies(filter_plausible_margins(mart, margin))
        .dropna(subset=variables)
        .groupBy("company_id", "strategy")
        .agg(
            count("*").alias("n"),
            array(*[covar_pop(*pair) for pair in pairs]).alias("moments"),
        )
    )
    strategy_moments = company_moments.groupBy("strategy").agg(
        array(*[F.sum(col("moments")[i] * col("n")) for i in range(len(pairs))]),
        F.sum("n"),
        count("*"),
    )
    rows = [
        (strategy, name, slope, row_count, company_count)
        for strategy, moments, row_count, company_count in strategy_moments.collect()
        for name, slope in zip(
            MACROS, _solve_normal_equations(moments, len(MACROS)), strict=True
        )
    ]
    schema = "strategy STRING, macro_name STRING, slope DOUBLE, row_count BIGINT, company_count BIGINT"
    return create_literal_table(mart.sparkSession, rows, schema)


def _solve_normal_equations(
    upper_triangle: list[float], num_predictors: int
) -> list[float | None]:
    """Solve the normal equations from the upper triangle of the moment matrix, whose last column is the response."""
    moments = np.zeros((num_predictors + 1, num_predictors + 1))
    moments[np.triu_indices(num_predictors + 1)] = upper_triangle
    moments += np.triu(moments, 1).T
    scale = np.sqrt(np.diag(moments)[:-1])
    if scale.all():
        correlations = moments[:-1, :-1] / np.outer(scale, scale)
        if np.linalg.eigvalsh(correlations)[0] > _SINGULARITY_TOLERANCE:
            return (
                np.linalg.solve(correlations, moments[:-1, -1] / scale) / scale
            ).tolist()
    return [None] * num_predictors


def _explode_range(max_value: int) -> Column:
    return explode(sequence(lit(0), lit(max_value)))
