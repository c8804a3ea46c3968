"""Tests for the fact table and its dashboard outputs, using a panel with hand-computed expected values."""

from datetime import date

import pytest
from pyspark.sql.functions import rand
from pyspark.sql.types import StructType

from quarterbook.operators import mart, resolution, staging
from quarterbook.plans import audits, dashboard, models
from quarterbook.sources import schemas
from quarterbook.sources.tables import read_table
from tests.builders import company, make_fact, frame, make_observation, write_inputs
from tests.compare import assert_same_rows, rows

PANEL_FACTS = [
    make_fact("AAA", "revenue", "2022-02-01", "2022-04-30", 990.0, "2022-06-01"),
    make_fact("AAA", "revenue", "2022-02-01", "2022-04-30", 1000.0, "2023-06-01"),
    make_fact(
        "AAA", "revenue", "2022-02-01", "2022-04-30", 1010.0, "2023-09-01", priority=1
    ),
    make_fact("AAA", "cost_of_revenue", "2022-02-01", "2022-04-30", 750.0),
    make_fact("AAA", "operating_income", "2022-02-01", "2022-04-30", 50.0),
    make_fact("AAA", "revenue", "2022-02-01", "2022-07-31", 2100.0),
    make_fact("AAA", "revenue", "2022-05-01", "2022-07-31", 1100.0, priority=1),
    make_fact("AAA", "cost_of_revenue", "2022-05-01", "2022-07-31", 800.0),
    make_fact("AAA", "gross_profit", "2022-05-01", "2022-07-31", 330.0),
    make_fact("AAA", "revenue", "2022-08-01", "2022-10-31", 0.0),
    make_fact("AAA", "operating_income", "2022-08-01", "2022-10-31", -5.0),
    make_fact("AAA", "assets", None, "2023-01-31", 5000.0),
    make_fact("AAA", "revenue", "2023-02-01", "2023-04-30", 1250.0),
    make_fact("AAA", "operating_income", "2023-02-01", "2023-04-30", 100.0),
    make_fact("BBB", "revenue", "2022-01-30", "2022-04-30", 400.0),
    make_fact("BBB", "operating_income", "2022-01-30", "2022-04-30", 40.0),
    make_fact("BBB", "revenue", "2023-01-29", "2023-04-29", 500.0),
    make_fact("BBB", "operating_income", "2023-01-29", "2023-04-29", 25.0),
    make_fact("ZZZ", "revenue", "2022-02-01", "2022-04-30", 1.0),
]


@pytest.fixture(scope="module")
def panel(spark, tmp_path_factory):
    comparison = {
        "company_a": "AAA",
        "company_b": "BBB",
        "margin_name": "operating_margin",
        "macro_name": "cpi",
    }
    return write_inputs(
        tmp_path_factory.mktemp("panel"),
        companies=[company("AAA"), company("BBB", "differentiation")],
        raw_facts=PANEL_FACTS,
        raw_series=[
            make_observation("CPIAUCSL", "2022-04-01", "100"),
            make_observation("CPIAUCSL", "2022-05-01", "."),
            make_observation("CPIAUCSL", "2022-06-01", "104"),
            make_observation("UNRATE", "2022-04-01", "n/a"),
        ],
        comparisons=[
            {"comparison_id": 1, **comparison},
            {"comparison_id": 2, "year_from": 2023, **comparison},
        ],
    )


def test_fact_table_schema_and_values(spark, panel):
    mart_df = models.profitability_mart(spark, panel)
    assert mart_df.schema == StructType.fromDDL(schemas.PROFITABILITY)
    columns = [
        "revenue",
        "gross_profit",
        "assets",
        "gross_margin",
        "operating_margin",
        "revenue_yoy",
        "cpi",
    ]
    assert_same_rows(
        mart_df.select("profitability_id", *columns),
        [
            ("AAA-2022-04-01", 1000.0, 250.0, None, 0.25, 0.05, None, 102.0),
            ("AAA-2022-07-01", 1100.0, 330.0, None, 0.30, None, None, None),
            ("AAA-2022-10-01", 0.0, None, None, None, None, None, None),
            ("AAA-2023-01-01", None, None, 5000.0, None, None, None, None),
            ("AAA-2023-04-01", 1250.0, None, None, None, 0.08, 0.25, None),
            ("BBB-2022-04-01", 400.0, None, None, None, 0.10, None, 102.0),
            ("BBB-2023-04-01", 500.0, None, None, None, 0.05, None, None),
        ],
    )


def test_widest_gap_preserves_sign(spark, panel):
    expected = [
        (1, date(2022, 4, 1), "2022 Q2", -0.05),
        (2, date(2023, 4, 1), "2023 Q2", 0.03),
    ]
    assert_same_rows(dashboard.widest_gap(spark, panel), expected)


def test_kpi_cards_omit_yoy_growth_for_single_year_range(spark, panel):
    cards_df = dashboard.kpi_cards(spark, panel)
    assert_same_rows(
        cards_df.select(
            "comparison_id", "side", "gross_text", "operating_text", "yoy_text"
        ),
        [(1, "a", "n/a", "8.0%", "+25.0%"), (1, "b", "n/a", "5.0%", None)]
        + [(2, "a", "n/a", "8.0%", None), (2, "b", "n/a", "5.0%", None)],
    )


def test_quality_checks_pass_when_orphan_company_is_dropped(spark, panel):
    assert (
        rows(audits.quality_check_suite(spark, panel).select("status"))
        == [("PASS",)] * 10
    )
    assert rows(audits.orphan_companies(spark, panel)) == [
        ("ZZZ", 1, date(2022, 4, 1), date(2022, 4, 1), 1.0)
    ]


def test_resolve_facts_applies_precedence_rules_in_order(spark):
    defaults = {
        "start": "2020-01-01",
        "end": "2020-03-30",
        "val": 5.0,
        "filed": "2021-01-01",
    }
    overrides_by_rule = {
        "priority": ({}, {"priority": 1, "filed": "2022-01-01"}),
        "filed": ({"filed": "2022-01-01"}, {"end": "2020-03-31"}),
        "unfiled": ({}, {"filed": "n/a", "val": 9.0}),
        "end": ({"end": "2020-03-31"}, {"val": 9.0}),
        "value": ({"val": 9.0}, {"start": "2020-01-02"}),
        "start": ({"start": "2020-01-02", "concept": "Z"}, {}),
        "concept": ({"concept": "A"}, {}),
    }
    facts = [
        make_fact(rule, "revenue", **{**defaults, **overrides}, form=outcome)
        for rule, override_pair in overrides_by_rule.items()
        for outcome, overrides in zip(("winner", "loser"), override_pair, strict=True)
    ]
    resolved_df = resolution.resolve_facts(
        staging.stage_facts(frame(spark, schemas.RAW_FACTS, facts))
    )
    assert dict(rows(resolved_df.select("company_id", "form"))) == dict.fromkeys(
        overrides_by_rule, "winner"
    )


def test_invalid_date_drops_flow_fact_but_keeps_balance_fact_with_null_quarter(spark):
    facts = [
        make_fact("AAA", "revenue", "n/a", "2020-03-31", 1.0),
        make_fact("AAA", "assets", None, "n/a", 2.0),
    ]
    amounts_df = mart.quarterly_amounts(
        staging.stage_facts(frame(spark, schemas.RAW_FACTS, facts))
    )
    mart_df = mart.build_profitability_mart(
        mart.compute_quarterly_metrics(amounts_df),
        frame(spark, schemas.COMPANIES, [company("AAA")]),
    )
    assert rows(
        mart_df.select("profitability_id", "quarter_start", "revenue", "assets")
    ) == [(None, None, None, 2.0)]


def test_results_are_unaffected_by_duplicates_and_row_order(spark, tiny_data):
    raw_df = read_table(spark, tiny_data, "raw_facts")
    shuffled_df = raw_df.union(raw_df).repartition(7).sortWithinPartitions(rand(1))
    for transform in (resolution.resolve_facts, mart.quarterly_amounts):
        assert_same_rows(
            transform(staging.stage_facts(shuffled_df)),
            transform(staging.stage_facts(raw_df)),
        )
