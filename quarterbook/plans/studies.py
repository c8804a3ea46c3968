"""Analytical queries on the fact table: margin levels, stability and drivers."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import (
    cycle_index,
    sensitivity,
    standings,
    strategies,
    trends,
)
from quarterbook.plans import models


def margin_steadiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the level and stability of each company's three margins over its full history."""
    return strategies.margin_steadiness(models.financial_rows(spark, data_dir))


def strategy_durability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main result: which strategy has more stable margins, and by how many percentage points."""
    return strategies.strategy_durability(margin_steadiness(spark, data_dir))


def durability_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the margin stability advantage of cost leaders."""
    return strategies.bootstrap_durability_confidence(
        margin_steadiness(spark, data_dir)
    )


def strategy_margin_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarterly operating margin gap between all cost leaders and all differentiators."""
    return strategies.compute_strategy_margin_gap(
        models.financial_rows(spark, data_dir)
    )


def margins_under_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in each strategy's gross margins during demand and inflation shocks."""
    macro_df = models.macro_context(spark, data_dir)
    return strategies.margins_under_shocks(
        models.financial_rows(spark, data_dir), macro_df
    )


def widest_rival_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's largest operating margin gap to any company with the opposite strategy."""
    return strategies.find_widest_rival_gap(models.financial_rows(spark, data_dir))


def strategy_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and operating margin by strategy and year, with subtotals and a grand total."""
    return strategies.rollup_by_strategy_year(models.financial_rows(spark, data_dir))


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each margin by strategy and year, for use as benchmark bands."""
    return strategies.estimate_margin_quantiles(models.financial_rows(spark, data_dir))


def cycle_margin_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's gross margin index over the business cycle, controlling for company entry and exit."""
    return cycle_index.compute_cycle_margin_index(
        models.financial_rows(spark, data_dir)
    )


def peer_margin_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by operating margin within each strategy and quarter."""
    return standings.rank_peer_margins(models.financial_rows(spark, data_dir))


def margin_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the year-over-year persistence of companies' peer rankings, by strategy."""
    return standings.compute_margin_persistence(peer_margin_rank(spark, data_dir))


def margin_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's maximum gross margin drawdown and when it recovered."""
    return trends.margin_drawdown(models.financial_rows(spark, data_dir))


def calendar_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nominal and real calendar year-over-year growth alongside the stored row-lag growth."""
    return trends.calendar_revenue_growth(models.fact_rows(spark, data_dir))


def trailing_year_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing-year revenue, operating margin and return on assets, with fourth quarters imputed."""
    return trends.trailing_year_metrics(models.build_completed_mart(spark, data_dir))


def margin_macro_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each company's operating margin with each headline series, at lags of up to a year."""
    macro_df = models.macro_context(spark, data_dir)
    return sensitivity.margin_macro_correlation(
        models.financial_rows(spark, data_dir), macro_df
    )


def leading_series_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all macro series by how well they track or lead the margin gap between the strategies."""
    series_df = models.series_quarterly_resample(spark, data_dir)
    return sensitivity.rank_leading_series(
        series_df, strategy_margin_gap(spark, data_dir), "margin_gap"
    )


def company_macro_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sensitivity of each company's gross margin to unemployment and interest rates."""
    return sensitivity.fit_company_macro_sensitivity(models.fact_rows(spark, data_dir))


def strategy_macro_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each strategy's operating margins on all headline series, controlling for company effects."""
    return sensitivity.fit_strategy_macro_model(models.fact_rows(spark, data_dir))
