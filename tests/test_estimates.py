"""Test regressions against dense least squares, approximate aggregates against exact results, and ML models on held-out data."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit

from quarterbook.domain import (
    COST_LEADERSHIP,
    DIFFERENTIATION,
    MACROS,
    MARGINS,
    STRATEGIES,
)
from quarterbook.operators import (
    classifier,
    clusters,
    cycle_index,
    forecast,
    sensitivity,
    strategies,
)
from quarterbook.plans import filings, learning, models, studies
from quarterbook.sources import schemas
from quarterbook.sources.scratch import materialize
from quarterbook.sources.tables import read_table
from tests.awkward import write_edge_case_inputs
from tests.builders import company, frame, make_mart_df, quarter
from tests.compare import assert_same_rows, compute_expected_table, rows


@pytest.fixture(scope="module", params=["sample", "awkward"])
def inputs(request, spark, sample_data, tmp_path_factory):
    return (
        sample_data
        if request.param == "sample"
        else write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))
    )


@pytest.fixture(scope="module")
def mart(inputs):
    return (
        compute_expected_table("profitability_mart", inputs)
        .to_pandas()
        .dropna(subset="quarter_start")
    )


@pytest.fixture(scope="module")
def sample_mart(spark, sample_data):
    return materialize(models.financial_rows(spark, sample_data))


def filter_valid_rows(mart, margin_col, *required_cols):
    return mart[mart[margin_col].abs() <= 1].dropna(subset=list(required_cols))


def fit_least_squares(design, response):
    return np.linalg.lstsq(np.column_stack(design).astype(float), response, rcond=None)[
        0
    ]


def test_company_sensitivity_matches_least_squares(spark, inputs, mart):
    expected = []
    for company_id, group in filter_valid_rows(
        mart, "gross_margin", "unemployment", "fed_funds"
    ).groupby("company_id"):
        if len(group) >= 12:
            design = [np.ones(len(group)), group.unemployment, group.fed_funds]
            coefs = fit_least_squares(design, group.gross_margin)
            residuals = group.gross_margin - np.column_stack(design) @ coefs
            expected.append(
                (
                    company_id,
                    len(group),
                    *coefs.tolist(),
                    float(1 - residuals.var() / group.gross_margin.var()),
                )
            )
    assert expected
    assert_same_rows(studies.company_macro_sensitivity(spark, inputs), expected)


def test_degenerate_fits_return_nulls(spark):
    cases = {
        "collinear": lambda n: (n / 100, n / 10, n * 0.3 + 1),
        "flat rates": lambda n: (n / 100, n / 10, 0.1),
        "flat margin": lambda n: (0.1, n / 10, float(n * n)),
    }
    records = [
        {
            "company_id": name,
            "strategy": COST_LEADERSHIP,
            "number": n,
            **dict.fromkeys(MACROS, n * 0.7),
        }
        | dict(
            zip(
                ("gross_margin", "unemployment", "fed_funds"),
                make_values(n),
                strict=True,
            )
        )
        for name, make_values in cases.items()
        for n in range(12)
    ]
    assert_same_rows(
        sensitivity.fit_company_macro_sensitivity(make_mart_df(spark, records)),
        [
            ("collinear", 12, *[None] * 4),
            ("flat rates", 12, *[None] * 4),
            ("flat margin", 12, 0.1, 0.0, 0.0, None),
        ],
    )
    pooled_df = sensitivity.fit_strategy_macro_model(
        make_mart_df(spark, records), "gross_margin"
    )
    assert rows(pooled_df) == [(COST_LEADERSHIP, name, None, 36, 3) for name in MACROS]


def test_strategy_model_matches_fixed_effects_regression(spark, inputs, mart):
    expected = []
    for strategy in STRATEGIES:
        group = filter_valid_rows(
            mart[mart.strategy == strategy], "operating_margin", *MACROS
        )
        coefs = fit_least_squares(
            [group[list(MACROS)], pd.get_dummies(group.company_id)],
            group.operating_margin,
        )
        counts = len(group), group.company_id.nunique()
        expected += [
            (strategy, name, slope, *counts)
            for name, slope in zip(MACROS, coefs.tolist(), strict=False)
        ]
    assert_same_rows(studies.strategy_macro_model(spark, inputs), expected)


def test_cycle_index_matches_two_way_fixed_effects(spark, inputs, mart):
    expected = []
    for strategy in STRATEGIES:
        group = filter_valid_rows(mart[mart.strategy == strategy], "gross_margin")
        quarter_dummies = pd.get_dummies(group.quarter_start)
        levels = fit_least_squares(
            [quarter_dummies, pd.get_dummies(group.company_id)], group.gross_margin
        )[: quarter_dummies.shape[1]]
        levels += (
            group.gross_margin.mean()
            - (quarter_dummies.to_numpy(float) @ levels).mean()
        )
        for (start, margins), level in zip(
            group.groupby("quarter_start").gross_margin, levels.tolist(), strict=True
        ):
            expected.append(
                (strategy, start, len(margins), float(margins.mean()), level)
            )
    assert_same_rows(studies.cycle_margin_index(spark, inputs), expected)


def test_cycle_index_controls_for_new_entrants_and_centers_disconnected_quarters_separately(
    spark,
):
    margins = {("old", 0): 0.2, ("old", 1): 0.2, ("entrant", 1): 0.5, ("alone", 7): 0.9}
    records = [
        {
            "company_id": company_id,
            "strategy": DIFFERENTIATION,
            "number": quarter_index,
            "gross_margin": margin,
        }
        for (company_id, quarter_index), margin in margins.items()
    ]
    assert_same_rows(
        cycle_index.compute_cycle_margin_index(make_mart_df(spark, records)).drop(
            "strategy"
        ),
        [
            (quarter(0), 1, 0.2, 0.3),
            (quarter(1), 2, 0.35, 0.3),
            (quarter(7), 1, 0.9, 0.9),
        ],
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, inputs, mart):
    labelled = (
        mart[mart.strategy.isin(STRATEGIES)]
        .melt(["strategy", "year"], list(MARGINS))
        .dropna()
    )
    groups = {
        key: sorted(values)
        for key, values in labelled.groupby(["strategy", "year", "variable"]).value
    }
    for strategy, year, margin, row_count, *estimates in rows(
        studies.approx_margin_quantiles(spark, inputs)
    ):
        values = groups.pop((strategy, year, margin))
        assert row_count == len(values) and estimates == sorted(estimates)
        for probability, estimate in zip(
            strategies.QUANTILES.values(), estimates, strict=True
        ):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - probability * row_count) <= 0.01 * row_count + 1
                for rank in ranks
            )
    assert not groups


def test_approx_tag_adoption_is_close_to_exact_distinct_count(spark, inputs):
    facts = (
        compute_expected_table("stage_facts", inputs).to_pandas().dropna(subset="filed")
    )
    groups = dict(
        list(
            facts.groupby(["concept", facts.filed.map(lambda day: day.year)]).company_id
        )
    )
    groups |= {
        (concept, None): company_ids
        for concept, company_ids in facts.groupby("concept").company_id
    }
    for concept, year, row_count, estimate in rows(
        filings.approx_tag_adoption(spark, inputs)
    ):
        company_ids = groups.pop((concept, year))
        assert row_count == len(company_ids)
        assert abs(estimate - company_ids.nunique()) <= max(
            2, 0.05 * company_ids.nunique()
        )
    assert not groups


def test_classifier_predicts_held_out_companies(spark, sample_data):
    predictions_df = learning.strategy_classifier(spark, sample_data)
    volatility = compute_expected_table("margin_steadiness", sample_data).to_pandas()
    eligible_ids = volatility.query(
        "margin_name == 'gross_margin' and quarters >= 4"
    ).company_id
    assert_same_rows(
        predictions_df.select("company_id"),
        [(company_id,) for company_id in eligible_ids],
    )
    assert predictions_df.where("probability BETWEEN 0 AND 1").count() == len(
        eligible_ids
    )
    test_count, accuracy = classifier.compute_test_accuracy(
        predictions_df, read_table(spark, sample_data, "companies")
    ).first()
    assert test_count >= 30 and accuracy >= 0.7


def test_classifier_does_not_leak_held_out_labels(spark, sample_data, sample_mart):
    companies_df = read_table(spark, sample_data, "companies")
    is_held_out = col("cik").rlike("[05]$")
    swapped_df = companies_df.where(is_held_out).replace(
        list(STRATEGIES), list(reversed(STRATEGIES)), "strategy"
    )
    assert_same_rows(
        classifier.classify_strategies(
            sample_mart, companies_df.where(~is_held_out).union(swapped_df)
        ),
        classifier.classify_strategies(sample_mart, companies_df),
    )


@pytest.mark.parametrize(
    ("strategy", "expected"),
    [
        (COST_LEADERSHIP, ("train", COST_LEADERSHIP, 0.0)),
        (None, ("unlabelled", DIFFERENTIATION, 0.5)),
    ],
)
def test_classifier_falls_back_to_prior_with_fewer_than_two_classes(
    spark, strategy, expected
):
    mart_df = make_mart_df(
        spark, [{"company_id": "A", "number": n, "gross_margin": 0.2} for n in range(4)]
    )
    predictions_df = classifier.classify_strategies(
        mart_df, frame(spark, schemas.COMPANIES, [company("A", strategy)])
    )
    assert rows(predictions_df) == [("A", *expected)]


def min_cost_over_restarts(points, num_restarts=200):
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(30):
            sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = np.array(
                [
                    points[sq_dists.argmin(axis=1) == n].mean(axis=0)
                    for n in set(sq_dists.argmin(axis=1))
                ]
            )
        costs.append(sq_dists.min(axis=1).sum())
    return min(costs)


def test_clusters_are_converged_and_nearly_optimal(spark, inputs):
    volatility = compute_expected_table("margin_steadiness", inputs).to_pandas()
    eligible = volatility.query("quarters >= 8 and margin_name != 'net_margin'")
    features = eligible.pivot(index="company_id", columns="margin_name")[
        ["mean_margin", "stddev_margin"]
    ].dropna()
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    actual = (
        learning.margin_profile_clusters(spark, inputs)
        .toPandas()
        .set_index("company_id")
        .sort_index()
    )
    assert list(actual.index) == list(features.index) and set(actual.cluster_no) == {
        0,
        1,
        2,
        3,
    }

    centroids = np.array(
        [points[actual.cluster_no == n].mean(axis=0) for n in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(
        actual.distance, distances[range(len(points)), actual.cluster_no]
    )
    assert (distances.argmin(axis=1) == actual.cluster_no).mean() >= 0.95
    assert (actual.distance**2).sum() <= 1.5 * min_cost_over_restarts(points)


@pytest.mark.parametrize(
    "levels", [[0.1], [0.1] * 3 + [0.2] * 3, [0.1] * 50 + [0.2, 0.3, 0.30001]]
)
def test_cluster_count_equals_distinct_profiles_up_to_four(spark, levels):
    records = [
        {
            "company_id": f"C{i}",
            "number": n,
            "gross_margin": level,
            "operating_margin": 0.05,
        }
        for i, level in enumerate(levels)
        for n in range(8)
    ]
    clusters_df = clusters.cluster_margin_profiles(
        strategies.margin_steadiness(make_mart_df(spark, records))
    )
    assert rows(clusters_df.agg(count_distinct("cluster_no"), F.max("distance"))) == [
        (len(set(levels)), 0.0)
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, sample_data):
    sales = (
        compute_expected_table("profitability_mart", sample_data)
        .to_pandas()
        .query("revenue > 0")
    )
    expected = []
    for company_id, group in sales.groupby("company_id"):
        revenues = dict(zip(group.quarter_start, group.revenue, strict=True))
        latest = max(revenues)
        if len(revenues) > 8 and latest.replace(year=latest.year - 1) in revenues:
            expected.append(
                (
                    company_id,
                    latest,
                    revenues[latest],
                    revenues[latest.replace(year=latest.year - 1)],
                )
            )
    backtest_df = learning.revenue_forecast(spark, sample_data)
    assert_same_rows(backtest_df.drop("forecast_revenue"), expected)
    assert all(
        0 < value < math.inf
        for (value,) in rows(backtest_df.select("forecast_revenue"))
    )
    errors = forecast.forecast_errors(backtest_df).first()
    assert errors.companies >= 100 and errors.forecast_error < errors.baseline_error


def test_forecast_does_not_leak_held_out_revenue(sample_mart):
    backtest_df = materialize(forecast.backtest_revenue(sample_mart))
    overrides_df = backtest_df.select(
        "company_id", "quarter_start", lit(7.0).alias("other")
    )
    joined_df = sample_mart.join(overrides_df, ["company_id", "quarter_start"], "left")
    rerun_df = forecast.backtest_revenue(
        joined_df.withColumn("revenue", coalesce("other", "revenue"))
    )
    assert_same_rows(
        rerun_df.drop("actual_revenue"), backtest_df.drop("actual_revenue")
    )
