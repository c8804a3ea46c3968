"""Tests that compare graph and nearest-neighbour searches with brute-force reference implementations."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from quarterbook.domain import FLOW_METRICS, PERIOD_DAY_RANGES
from quarterbook.operators import graph, neighbours
from quarterbook.plans import learning, models
from quarterbook.sources.tables import create_literal_table, read_table
from tests.awkward import write_edge_case_inputs
from tests.builders import make_fact, quarter_date_range, write_inputs
from tests.compare import assert_same_rows, compute_expected_table, rows

DAY = timedelta(days=1)


def reference_connected_components(edges, vertices):
    components = {vertex: {vertex} for vertex in vertices}
    for src, dst in edges:
        if src in components and dst in components:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return [
        (vertex, min(component), len(component))
        for vertex, component in components.items()
    ]


def test_peer_groups_handle_long_chains_and_hubs_and_ignore_unregistered_companies(
    spark,
):
    company_ids = [f"C{i:03d}" for i in range(400)]
    random.Random(4).shuffle(company_ids)
    edges = (
        list(zip(company_ids[:199], company_ids[1:200], strict=True))
        + [(company_id, company_ids[200]) for company_id in company_ids[200:350]] * 2
    )
    edges += [
        (company_ids[0], "stranger"),
        ("stranger", company_ids[200]),
        (company_ids[399], company_ids[399]),
    ]
    groups_df = graph.assign_peer_groups(
        create_literal_table(spark, edges, "company_a STRING, company_b STRING"),
        create_literal_table(
            spark, [(company_id,) for company_id in company_ids], "company_id STRING"
        ),
    )
    assert_same_rows(groups_df, reference_connected_components(edges, company_ids))


def test_peer_groups_match_reference_on_sample_data(spark, sample_data):
    edges = rows(
        read_table(spark, sample_data, "comparisons").select("company_a", "company_b")
    )
    company_ids = [
        company_id
        for (company_id,) in rows(
            read_table(spark, sample_data, "companies").select("company_id")
        )
    ]
    assert_same_rows(
        learning.peer_groups(spark, sample_data),
        reference_connected_components(edges, company_ids),
    )


def reference_derived_quarters(resolved_facts):
    graphs = defaultdict(dict)
    for row in resolved_facts:
        if row["metric"] in FLOW_METRICS and row["period_type"] in PERIOD_DAY_RANGES:
            shortest_paths = graphs[row["company_id"], row["metric"]]
            shortest_paths[row["period_start"], row["period_end"] + DAY] = (
                1,
                row["value"],
            )
            shortest_paths[row["period_end"] + DAY, row["period_start"]] = (
                1,
                -row["value"],
            )
    for key, shortest_paths in graphs.items():
        boundaries = {start for start, _ in shortest_paths}
        for via in boundaries:
            reachable = [
                boundary for boundary in boundaries if (via, boundary) in shortest_paths
            ]
            for start in reachable:
                for end in reachable:
                    if start != end:
                        candidate = tuple(
                            a + b
                            for a, b in zip(
                                shortest_paths[start, via],
                                shortest_paths[via, end],
                                strict=True,
                            )
                        )
                        shortest_paths[start, end] = min(
                            candidate, shortest_paths.get((start, end), candidate)
                        )
        for (start, end), (hops, value) in shortest_paths.items():
            if hops > 1 and 81 <= (end - start).days <= 101:
                yield *key, start, end - DAY, hops, value


def test_derives_quarter_from_full_year_half_year_and_another_quarter(spark, tmp_path):
    revenue_by_period = {(0, 4): 100.0, (0, 2): 45.0, (3, 1): 30.0}
    facts = [
        make_fact("A", "revenue", *quarter_date_range(*period), value)
        for period, value in revenue_by_period.items()
    ]
    derived_df = models.period_chain_quarters(
        spark, write_inputs(tmp_path, raw_facts=facts)
    )
    assert rows(derived_df) == [
        ("A", "revenue", date(2015, 7, 1), date(2015, 9, 30), 3, 25.0)
    ]


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_period_chaining_finds_all_derivable_quarters(spark, tiny_data, tmp_path, data):
    inputs = tiny_data if data == "sample" else write_edge_case_inputs(tmp_path)
    expected = list(
        reference_derived_quarters(
            compute_expected_table("resolve_facts", inputs).to_pylist()
        )
    )
    assert max(hops for *_, hops, _ in expected) > 2
    assert_same_rows(models.period_chain_quarters(spark, inputs), expected)


def reference_nearest_peers(points):
    for company_id, point in points.items():
        ranked_peers = sorted(
            (math.dist(point, peer_point), peer_id)
            for peer_id, peer_point in points.items()
            if peer_id != company_id
        )
        for rank, (distance, peer_id) in enumerate(ranked_peers[:5], start=1):
            yield company_id, rank, peer_id, distance


def make_profiles_df(spark, points):
    records = [(company_id, *point) for company_id, point in points.items()]
    return create_literal_table(spark, records, "company_id STRING, x DOUBLE, y DOUBLE")


def test_nearest_peers_are_exact_with_clusters_ties_and_two_cell_levels(spark):
    rng = random.Random(5)
    coords = [(rng.gauss(0, 1), rng.gauss(0, 3)) for _ in range(900)]
    coords += (
        [(0.5, 0.5)] * 300
        + [(float(x), float(y)) for x in range(20, 30) for y in range(10)]
        + [(1e3, 1e3)]
    )
    rng.shuffle(coords)
    points = {f"C{i}": point for i, point in enumerate(coords)}
    assert_same_rows(
        neighbours.find_nearest_peers(make_profiles_df(spark, points), cell_size=6),
        list(reference_nearest_peers(points)),
    )


@pytest.mark.parametrize("count", [1, 3])
def test_nearest_peers_with_fewer_than_k_companies(spark, count):
    points = {f"C{i}": (float(i), 0.0) for i in range(count)}
    assert_same_rows(
        neighbours.find_nearest_peers(make_profiles_df(spark, points)),
        list(reference_nearest_peers(points)),
    )


def test_slack_bounds_approximation_error(spark):
    rng = random.Random(6)
    points = {f"C{i}": (rng.random(), rng.random()) for i in range(300)}
    exact_distances = {
        (company_id, rank): distance
        for company_id, rank, _, distance in reference_nearest_peers(points)
    }
    approx_peers = rows(
        neighbours.find_nearest_peers(
            make_profiles_df(spark, points), slack=1.0, cell_size=8
        )
    )
    assert len(approx_peers) == len(exact_distances)
    assert all(
        distance <= 2 * exact_distances[company_id, rank]
        for company_id, rank, _, distance in approx_peers
    )
