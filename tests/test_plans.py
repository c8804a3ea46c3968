"""Tests that the physical plans have the properties needed to run at scale."""

import re
from dataclasses import replace
from datetime import date

import pytest

from quarterbook.operators import documents
from quarterbook.plans import daily, ingestion
from quarterbook.queries import all_queries
from quarterbook.session import sql_settings

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, tiny_data, capsys):
    def explain(query_name):
        """Return the query's physical plan with automatic broadcast joins disabled."""
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
        with sql_settings(spark, settings):
            QUERIES[query_name](spark, tiny_data).explain()
        return capsys.readouterr().out

    return explain


def test_fact_table_pushes_down_filters_prunes_columns_and_aggregates_before_shuffle(
    plan_of,
):
    plan = plan_of("fact_rows")
    (scan,) = [line for line in plan.splitlines() if "raw_facts.parquet" in line]
    assert (
        "IsNotNull(val)" in scan
        and "In(metric" in scan
        and "frame" not in scan
        and "company_name" not in scan
    )
    assert "In(series_id" in plan
    assert re.search(
        r"Exchange hashpartitioning\(company_id#\d+, quarter_start.*\n.*partial_min",
        plan,
    )
    assert plan.count("BroadcastExchange") == 1
    assert plan.count("Exchange hashpartitioning") == 4


def test_dates_and_documents_are_parsed_once(plan_of):
    assert plan_of("financial_rows").count("try_cast(end_date") == 1
    assert plan_of("concept_tag").count("from_json") == 1


def get_plan_above_body_scan(df):
    """Execute the DataFrame and return the plan lines from the document body scan up to the root."""
    df.collect()
    lines = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
        .splitlines()
    )
    (scan_index,) = [
        i for i, line in enumerate(lines) if "FileScan" in line and "body#" in line
    ]
    path_to_root = [lines[scan_index]]
    for line in reversed(lines[:scan_index]):
        if (
            re.match("[ :+-]*", line).end()
            < re.match("[ :+-]*", path_to_root[-1]).end()
        ):
            path_to_root.append(line)
    return "\n".join(path_to_root)


def test_document_bodies_are_not_shuffled_or_broadcast(spark, tiny_data):
    feed = ingestion.read_filings_feed(spark, tiny_data)
    index_df = feed.index()
    assert "Exchange" not in get_plan_above_body_scan(feed.rows(index_df))
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        large_ids_df = spark.range(300_000).toDF("document_id")
        assert "Broadcast" not in get_plan_above_body_scan(
            documents.join_document_bodies(large_ids_df, feed.documents)
        )


def test_daily_run_pushes_date_filter_down_to_body_scan(spark, warehouse, tiny_data):
    filings_feed, series_feed = ingestion.read_feeds(spark, tiny_data)
    captured_plans = []

    def extract_spy(current_df, fetched_df):
        captured_plans.append(
            get_plan_above_body_scan(filings_feed.extract(current_df, fetched_df))
        )
        return filings_feed.extract(current_df, fetched_df)

    job = daily.DailyRefresh(
        warehouse,
        [replace(filings_feed, extract=extract_spy), series_feed],
        filings_feed.registry,
    )
    with sql_settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        job.run_day(date(2025, 12, 31))
    assert re.search(r"PushedFilters: \[[^]]*LessThan\(fetched_at", captured_plans[0])


@pytest.mark.parametrize(
    "name",
    [
        "amount_outliers",
        "annual_reconciliation",
        "calendar_revenue_growth",
        "concept_conflicts",
        "fiscal_period_macro",
        "kpi_cards",
        "kpi_snapshot",
        "margin_drawdown",
        "margin_macro_correlation",
        "margins_under_shocks",
        "raw_fact_disposition",
        "restatement_history",
        "trailing_year_metrics",
        "widest_gap",
    ],
)
def test_analyses_scan_facts_once_without_python_udfs_cross_joins_or_single_partition(
    plan_of, name
):
    plan = plan_of(name)
    assert plan.count("raw_facts.parquet") == 1
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )
