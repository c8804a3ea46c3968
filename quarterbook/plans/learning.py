"""Peer discovery and machine learning models trained on the fact table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import classifier, clusters, forecast, graph, neighbours
from quarterbook.plans import models, studies
from quarterbook.sources.scratch import materialize
from quarterbook.sources.tables import read_table
from quarterbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into the connected components of the graph formed by users' saved comparisons."""
    return graph.assign_peer_groups(
        read_table(spark, data_dir, "comparisons"),
        read_table(spark, data_dir, "companies"),
    )


def approx_nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's five approximate nearest neighbours by recent margin history, as comparison candidates."""
    return neighbours.find_nearest_peers(
        neighbours.build_margin_profiles(models.financial_rows(spark, data_dir))
    )


def classify_strategies(
    warehouse: Warehouse, facts_df: DataFrame, companies: DataFrame
) -> DataFrame:
    """Predict every company's strategy, and write the accuracy on held-out companies as a report."""
    predictions_df = classifier.classify_strategies(facts_df, companies)
    _write_and_log_report(
        warehouse,
        "classifier_accuracy",
        classifier.compute_test_accuracy(predictions_df, companies),
    )
    return predictions_df


def forecast_revenue(warehouse: Warehouse, facts_df: DataFrame) -> DataFrame:
    """Forecast each company's latest revenue, and write the median forecast and baseline errors as a report."""
    backtest_df = materialize(forecast.backtest_revenue(facts_df))
    _write_and_log_report(
        warehouse, "forecast_errors", forecast.forecast_errors(backtest_df)
    )
    return backtest_df


def strategy_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's strategy with a classifier trained on financial history."""
    facts_df = models.financial_rows(spark, data_dir)
    companies = read_table(spark, data_dir, "companies")
    return classify_strategies(Warehouse.in_scratch(spark), facts_df, companies)


def margin_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies by margin level and volatility, to test whether the strategies emerge without labels."""
    return clusters.cluster_margin_profiles(studies.margin_steadiness(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the revenue forecast by predicting each company's latest revenue from its earlier quarters."""
    return forecast_revenue(
        Warehouse.in_scratch(spark), models.financial_rows(spark, data_dir)
    )


def _write_and_log_report(
    warehouse: Warehouse, name: str, metrics_df: DataFrame
) -> None:
    log.info("%s: %s", name, warehouse.write_report(name, metrics_df).first().asDict())
