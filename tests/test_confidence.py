"""Tests for bootstrap intervals against the exact distribution, and cluster convergence from a poor initialization."""

from itertools import product

import numpy as np
import pytest

from quarterbook.operators import clusters, strategies
from quarterbook.sources.tables import create_literal_table
from tests.compare import rows

MARGIN_VOLATILITY_SCHEMA = "company_id STRING, margin_name STRING, strategy STRING, quarters BIGINT, stddev_margin DOUBLE"
MARGIN_STDDEVS = {
    "gross_margin": (
        [0.011, 0.023, 0.037, 0.041, 0.059, 0.083],
        [0.019, 0.043, 0.047, 0.071, 0.097],
    ),
    "operating_margin": ([0.02], [0.05]),
    "net_margin": ([0.01, 0.02], []),
}


def exact_bootstrap_medians(values):
    return np.median(list(product(values, repeat=len(values))), axis=1)


def test_confidence_interval_matches_exact_bootstrap(spark):
    companies = [
        (f"{strategy} {i}", margin, strategy, 8, stddev)
        for margin, stddev_groups in MARGIN_STDDEVS.items()
        for strategy, stddevs in zip(
            ("cost leadership", "differentiation"), stddev_groups, strict=True
        )
        for i, stddev in enumerate(stddevs)
    ]
    volatility_df = create_literal_table(
        spark,
        [*companies, ("short", "net_margin", "differentiation", 7, 0.5)],
        MARGIN_VOLATILITY_SCHEMA,
    )
    actual = sorted(rows(strategies.bootstrap_durability_confidence(volatility_df)))
    assert actual == sorted(
        rows(strategies.bootstrap_durability_confidence(volatility_df.repartition(5)))
    )
    (_, *gross_stats, ci_lower, ci_upper, positive_share), operating_row = actual
    assert gross_stats == pytest.approx([6, 5, 0.8])
    assert operating_row == ("operating_margin", 1, 1, *[pytest.approx(3)] * 3, 1.0)
    assert operating_row[3] == operating_row[4] == operating_row[5]

    (cost_leader_medians, cost_leader_counts), (
        differentiator_medians,
        differentiator_counts,
    ) = (
        np.unique(exact_bootstrap_medians(stddevs), return_counts=True)
        for stddevs in MARGIN_STDDEVS["gross_margin"]
    )
    gaps_pp = 100 * np.subtract.outer(differentiator_medians, cost_leader_medians)
    weights = np.outer(differentiator_counts, cost_leader_counts)
    quantiles = np.quantile(
        gaps_pp, [0.01, 0.04, 0.96, 0.99], weights=weights, method="inverted_cdf"
    )
    assert (
        quantiles[0] - 1e-9 <= ci_lower <= quantiles[1] + 1e-9
        and quantiles[2] - 1e-9 <= ci_upper <= quantiles[3] + 1e-9
    )
    assert positive_share == pytest.approx(
        np.average(gaps_pp > 1e-9, weights=weights), abs=0.02
    )


def test_refine_assignments_converges_from_poor_initialization(spark):
    points = [
        (f"C{n}", [n + 100.0 * (n >= 20), 0.0, 0.0, 0.0], int(n >= 5))
        for n in range(40)
    ]
    initial_df = create_literal_table(
        spark, points, "company_id STRING, profile ARRAY<DOUBLE>, cluster_no INT"
    )
    assignments = dict(
        rows(
            clusters.refine_assignments(initial_df, 2).select(
                "company_id", "cluster_no"
            )
        )
    )
    assert assignments == {f"C{n}": int(n >= 20) for n in range(40)}
