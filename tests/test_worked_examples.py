"""Test queries against hand-calculated results. All companies and filings are synthetic."""

import json
from datetime import date

import pytest

from quarterbook.queries import all_queries
from tests.builders import (
    company,
    make_fact,
    facts_document,
    instant,
    make_observation,
    quarter,
    quarter_date_range,
    write_inputs,
)
from tests.compare import assert_same_rows


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name, **tables):
        data_dir = write_inputs(
            tmp_path / name, **{"companies": [company("AAA"), company("BBB")], **tables}
        )
        return all_queries()[name](spark, data_dir)

    return run_query


def make_quarterly_facts(company_id, metric, values):
    """Build quarterly facts from a list of values or a dict keyed by quarter index."""
    indexed_values = values.items() if isinstance(values, dict) else enumerate(values)
    return [
        make_fact(company_id, metric, *quarter_date_range(index), float(value))
        for index, value in indexed_values
    ]


def make_gross_margin_facts(company_id, margin_pcts):
    return make_quarterly_facts(
        company_id, "revenue", [100] * len(margin_pcts)
    ) + make_quarterly_facts(company_id, "gross_profit", margin_pcts)


# 2015 Q1 revenue: filed twice on one day, refiled unchanged, restated, filed under a lower-priority tag, then reverted.
RESTATED_FACTS = [
    make_fact("AAA", "revenue", *quarter_date_range(0), value, filed, priority)
    for value, filed, priority in [
        (90.0, "2015-05-01", 0),
        (100.0, "2015-05-01", 0),
        (100.0, "2015-08-01", 0),
        (80.0, "2016-05-01", 0),
        (5.0, "2016-08-01", 1),
        (100.0, "2017-05-01", 0),
    ]
]

# Q4 can be derived for both revenue and net income. Only net income also has a reported Q4, with a different value.
FISCAL_YEAR_FACTS = [
    *make_quarterly_facts("AAA", "revenue", [10, 20, 30]),
    *make_quarterly_facts("AAA", "net_income", [1, 2, 3, 5]),
    make_fact("AAA", "revenue", *quarter_date_range(0, 3), 60.0),
    make_fact("AAA", "revenue", *quarter_date_range(0, 4), 100.0),
    make_fact("AAA", "net_income", *quarter_date_range(0, 3), 6.0),
    make_fact("AAA", "net_income", *quarter_date_range(0, 4), 4.0),
    make_fact("AAA", "assets", None, "2015-12-31", 220.0),
    make_fact("AAA", "liabilities", None, "2015-12-31", 55.0),
    make_fact("BBB", "revenue", *quarter_date_range(0, 4), 7.0),
]


def test_kpi_snapshot_growth_is_null_without_prior_year_quarter(query):
    raw_facts = make_quarterly_facts(
        "AAA", "revenue", [2e9, 1, 1, 1, 3e9]
    ) + make_quarterly_facts("AAA", "gross_profit", {4: 6e8})
    raw_facts += make_quarterly_facts(
        "BBB", "revenue", {0: 1e9, 2: 1, 3: 1, 4: 1, 5: 4e9}
    )
    assert_same_rows(
        query("kpi_snapshot", raw_facts=raw_facts).drop("company_name", "strategy"),
        [
            ("AAA", quarter(4), 3.0, 0.2, None, True, 0.5),
            ("BBB", quarter(5), 4.0, None, None, False, None),
        ],
    )


def test_macro_overlay_includes_quarters_where_neither_company_reports(query):
    comparison = {
        "comparison_id": 1,
        "company_a": "AAA",
        "company_b": "ZZZ",
        "year_to": 2015,
    }
    overlay_df = query(
        "macro_overlay",
        raw_facts=make_gross_margin_facts("AAA", [25])
        + make_quarterly_facts("BBB", "revenue", {2: 1, 4: 1}),
        raw_series=[
            make_observation("CPIAUCSL", "2015-07-01", "100"),
            make_observation("CPIAUCSL", "2015-08-01", "103"),
        ],
        comparisons=[
            {**comparison, "margin_name": "gross_margin", "macro_name": "cpi"}
        ],
    )
    assert_same_rows(
        overlay_df,
        [(1, quarter(0), 0.25, None, None), (1, quarter(2), None, None, 101.5)],
    )


def test_strategy_durability_compares_median_stddevs(query):
    # One margin at the mean plus four each at mean - d and mean + d gives a sample standard deviation of exactly d.
    margin_stats = {
        "A": (20, 1),
        "B": (40, 3),
        "C": (50, 4),
        "D": (60, 5),
        "E": (70, 20),
    }
    margins_by_company = {
        company_id: [mean] + [mean - d, mean + d] * 4
        for company_id, (mean, d) in margin_stats.items()
    } | {"F": [0, 90]}
    durability_df = query(
        "strategy_durability",
        companies=[
            company(
                company_id,
                "cost leadership" if company_id in "ABF" else "differentiation",
            )
            for company_id in margins_by_company
        ],
        raw_facts=[
            row
            for company_id, margin_pcts in margins_by_company.items()
            for row in make_gross_margin_facts(company_id, margin_pcts)
        ],
    )
    assert_same_rows(
        durability_df,
        [
            ("cost leadership", "gross_margin", 2, 0.3, 0.02, 3.0),
            ("differentiation", "gross_margin", 3, 0.6, 0.05, -3.0),
        ],
    )


def test_fourth_quarter_flows_equal_annual_minus_nine_months(query):
    assert_same_rows(
        query("fourth_quarter_flows", raw_facts=FISCAL_YEAR_FACTS),
        [
            ("AAA", "revenue", quarter(3), 100.0, 60.0, 40.0, None),
            ("AAA", "net_income", quarter(3), 4.0, 6.0, -2.0, 5.0),
        ],
    )


def test_completed_mart_fills_gaps_without_overwriting_reported_values(query):
    completed_df = query("completed_mart", raw_facts=FISCAL_YEAR_FACTS)
    assert_same_rows(
        completed_df.select(
            "quarter", "revenue", "net_income", "net_margin", "derived_metrics"
        ),
        [
            (1, 10.0, 1.0, 0.1, 0),
            (2, 20.0, 2.0, 0.1, 0),
            (3, 30.0, 3.0, 0.1, 0),
            (4, 40.0, 5.0, 0.125, 1),
        ],
    )


def test_trailing_year_metrics_require_all_four_quarters(query):
    incomplete_rows = [("AAA", quarter(index), *[None] * 6) for index in range(3)]
    assert_same_rows(
        query("trailing_year_metrics", raw_facts=FISCAL_YEAR_FACTS),
        [*incomplete_rows, ("AAA", quarter(3), 100.0, None, 11.0, None, 0.05, 0.25)],
    )


def test_restatement_history_lists_changes_within_a_tag(query):
    assert_same_rows(
        query("restatement_history", raw_facts=RESTATED_FACTS).drop(
            "company_id", "concept", "period_start", "period_end"
        ),
        [
            (date(2016, 5, 1), date(2015, 8, 1), 80.0, 100.0, -0.2),
            (date(2017, 5, 1), date(2016, 5, 1), 100.0, 80.0, 0.25),
        ],
    )


def test_fact_validity_intervals_ignore_unchanged_values_and_lower_priority_tags(query):
    assert_same_rows(
        query("fact_validity_intervals", raw_facts=RESTATED_FACTS).drop(
            "company_id", "quarter_start", "metric"
        ),
        [
            (1, 100.0, date(2015, 5, 1), date(2016, 5, 1)),
            (2, 80.0, date(2016, 5, 1), date(2017, 5, 1)),
            (3, 100.0, date(2017, 5, 1), None),
        ],
    )


def test_point_in_time_kpis_use_only_facts_filed_by_as_of_date(query):
    late_facts = [
        make_fact("AAA", "gross_profit", *quarter_date_range(0), 20.0, "2016-12-31")
    ]
    undated_facts = [make_fact("AAA", "revenue", *quarter_date_range(1), 1.0, "n/a")]
    assert_same_rows(
        query(
            "point_in_time_kpis", raw_facts=RESTATED_FACTS + late_facts + undated_facts
        ).select("as_of", "revenue", "gross_margin"),
        [
            (date(2015, 12, 31), 100.0, None),
            (date(2016, 12, 31), 80.0, 0.25),
            (date(2017, 12, 31), 100.0, 0.2),
        ],
    )


def test_margin_drawdown_uses_last_peak_and_first_trough(query):
    raw_facts = make_gross_margin_facts(
        "AAA", [50, 50, 25, -300, 25, 50, 40]
    ) + make_gross_margin_facts("BBB", [10, 20])
    assert_same_rows(
        query("margin_drawdown", raw_facts=raw_facts),
        [("AAA", 0.25, quarter(1), quarter(2), quarter(5))],
    )


def make_filing(document_id, cik, **values_by_concept):
    facts = {
        concept: {
            "units": {"USD": [{"end": "2015-03-31", "val": value} for value in values]}
        }
        for concept, values in values_by_concept.items()
    }
    body = json.dumps({"facts": {"us-gaap": facts}})
    return {**facts_document(document_id, cik, instant(document_id), []), "body": body}


def test_fetch_differences_compare_multisets_and_skip_malformed_documents(query):
    documents = [
        make_filing(1, "1", Assets=[7, 7, 7, 8]),
        {**make_filing(2, "1"), "body": "{"},
        make_filing(3, "1", Assets=[9, 8, 7]),
    ]
    assert_same_rows(
        query("fetch_differences", facts_documents=[*documents, make_filing(4, "2")]),
        [(3, 1, "1", 1, 2, 2)],
    )


def test_concept_discovery_matches_values_within_a_filer(query):
    documents = [
        make_filing(1, "1", Superseded=[1]),
        make_filing(
            2, "1", Revenues=[10, 20], Assets=[30], Turnover=[10, 20, 20, 30, 0]
        ),
        make_filing(3, "2", Turnover=[10], Stores=[4]),
    ]
    assert_same_rows(
        query("concept_discovery", facts_documents=documents),
        [("Turnover", 2, 4, "revenue", 0.5), ("Stores", 1, 1, None, 0.0)],
    )
