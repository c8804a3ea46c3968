"""Compute a margin index over the business cycle, adjusted for companies entering and leaving the panel.

This is a two-way fixed effects model: ``margin = level[quarter] + offset[company]``. Eliminating the offsets
leaves one linear equation per quarter, whose coefficients are sums over companies. Spark aggregates those sums,
and each strategy's system, whose size is bounded by the number of quarters, is solved directly. This takes two
passes over the data and no iterative solver.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count

from quarterbook.functions.periods import quarter_index
from quarterbook.operators.mart import filter_known_strategies, filter_plausible_margins
from quarterbook.sources.scratch import materialize

# Pickle this module's helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INDEX_SCHEMA = "strategy STRING, quarter_start DATE, company_count BIGINT, mean_margin DOUBLE, adjusted_margin DOUBLE"


def compute_cycle_margin_index(
    mart: DataFrame, margin_col: str = "gross_margin"
) -> DataFrame:
    """Compute the unadjusted mean margin and the least-squares level ``adjusted_margin`` per strategy and quarter.

    To make the levels identifiable, the offsets are constrained to average zero within each connected component
    of quarters linked by shared companies.
    """
    observations = materialize(
        filter_known_strategies(filter_plausible_margins(mart, margin_col)).select(
            "strategy",
            "company_id",
            "quarter_start",
            margin_col,
            (
                col(margin_col) - avg(margin_col).over(Window.partitionBy("company_id"))
            ).alias("deviation"),
        )
    )
    quarters = observations.groupBy(
        "strategy", "quarter_start", quarter_index().alias("quarter_no")
    ).agg(
        count("*").alias("company_count"),
        avg(margin_col).alias("mean_margin"),
        F.sum("deviation").alias("deviation"),
    )
    overlaps = (
        observations.groupBy("company_id", "strategy")
        .agg(collect_list(quarter_index()).alias("quarters"))
        .select("strategy", "quarters")
        .mapInPandas(
            _compute_quarter_overlaps,
            "strategy STRING, one INT, other INT, weight DOUBLE",
        )
        .groupBy("strategy", "one", "other")
        .agg(F.sum("weight").alias("weight"))
    )
    return (
        quarters.groupBy("strategy")
        .cogroup(overlaps.groupBy("strategy"))
        .applyInPandas(_levels, _INDEX_SCHEMA)
    )


def _compute_quarter_overlaps(
    batches: Iterable[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """For each pair of quarters, count the batch's companies present in both, weighted by inverse history length."""
    for batch in batches:
        for strategy, histories in batch.groupby("strategy")["quarters"]:
            lengths = histories.map(len).to_numpy()
            quarters, quarter_positions = np.unique(
                np.concatenate(histories.to_list()), return_inverse=True
            )
            incidence = np.zeros((len(lengths), len(quarters)))
            incidence[
                np.repeat(np.arange(len(lengths)), lengths), quarter_positions
            ] = 1
            weights = incidence.T @ (incidence / lengths[:, None])
            rows, cols = weights.nonzero()
            yield pd.DataFrame(
                {
                    "strategy": strategy,
                    "one": quarters[rows],
                    "other": quarters[cols],
                    "weight": weights[rows, cols],
                }
            )


def _levels(quarters: pd.DataFrame, overlaps: pd.DataFrame) -> pd.DataFrame:
    quarter_idx = pd.Index(quarters["quarter_no"])
    counts = quarters["company_count"].to_numpy(float)
    weights = np.zeros((len(quarter_idx), len(quarter_idx)))
    weights[
        quarter_idx.get_indexer(overlaps["one"]),
        quarter_idx.get_indexer(overlaps["other"]),
    ] = overlaps["weight"]

    reachable = weights > 0
    while not np.array_equal(next_reachable := reachable @ reachable, reachable):
        reachable = next_reachable
    # Each connected component has one free constant; constrain its mean level to equal its mean margin.
    constraint = reachable * np.outer(counts / (reachable @ counts), counts)
    levels = np.linalg.solve(
        np.diag(counts) - weights + constraint,
        quarters["deviation"] + constraint @ quarters["mean_margin"].to_numpy(),
    )
    return quarters.drop(columns=["quarter_no", "deviation"]).assign(
        adjusted_margin=levels
    )
