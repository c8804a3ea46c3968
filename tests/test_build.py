"""Tests for building and rebuilding a warehouse through the CLI and the daily refresh job."""

import dataclasses
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from quarterbook import cli
from quarterbook.expected import expected_sql
from quarterbook.plans import build, daily, dashboard, ingestion
from quarterbook.session import sql_settings
from quarterbook.sources.tables import read_table
from quarterbook.sources.warehouse import (
    COMPANY_DIMENSION,
    FACT_TABLE,
    RAW_FACTS,
    NotPublishedError,
    Warehouse,
)
from tests.builders import (
    company,
    facts_document,
    instant,
    make_series_document,
    write_inputs,
)
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb, rows

CIK = "0000000001"
FETCHED_DOCUMENTS = [
    facts_document(1, CIK, instant(1, 23), [10.0, 20.0]),
    facts_document(2, CIK, instant(3, 0), [30.0]),
]


@pytest.fixture
def inputs(spark, tmp_path):
    return write_inputs(
        tmp_path / "inputs",
        companies=[company("AAA")],
        facts_documents=[
            *FETCHED_DOCUMENTS,
            {**FETCHED_DOCUMENTS[1], "document_id": 3, "body": None},
        ],
        series_documents=[
            make_series_document(
                1, "CPIAUCSL", instant(2), {"2012-01-01": "90", "2015-01-01": "100"}
            )
        ],
    )


def run(warehouse, *args):
    return cli.main([*args, "--warehouse", warehouse.location])


def published(warehouse):
    return rows(
        warehouse.table(FACT_TABLE).orderBy("quarter_start").select("revenue", "cpi")
    )


def make_daily_job(warehouse, input_dir, feeds=None):
    feeds = feeds or ingestion.read_feeds(warehouse.spark, input_dir)
    return daily.DailyRefresh(
        warehouse,
        feeds,
        read_table(warehouse.spark, input_dir, "companies"),
        retry_pause=0,
    )


def test_refresh_overwrites_previous_output(spark, warehouse, inputs, tmp_path):
    old_inputs = write_inputs(
        tmp_path / "earlier",
        companies=[company("AAA")],
        facts_documents=FETCHED_DOCUMENTS[:1],
    )
    assert run(warehouse, "refresh", "--data", old_inputs) == 0
    assert published(warehouse) == [(10.0, None), (20.0, None)]
    assert run(warehouse, "refresh", "--data", inputs) == 0
    assert published(warehouse) == [(30.0, 100.0)]
    assert rows(spark.table(RAW_FACTS).select("val")) == [(30.0,)]
    assert rows(
        spark.read.parquet(warehouse.path("reports", "unreadable_facts")).select(
            "document_id"
        )
    ) == [(3,)]
    assert rows(spark.read.parquet(warehouse.path("reports", "raw_facts_counts"))) == [
        ("AAA", 1)
    ]


def test_steps_run_individually_and_failed_checks_keep_tables(
    warehouse, inputs, tmp_path, caplog, capsys
):
    assert run(warehouse, "ingest-filings", "--data", inputs) == 0
    assert run(warehouse, "load") == 1
    assert "raw_series.parquet is missing" in caplog.text
    assert not warehouse.is_published(RAW_FACTS)

    assert (
        run(warehouse, "ingest-series", "--data", inputs, "--start", "2016-01-01") == 0
    )
    assert run(warehouse, "load") == 0
    invalid_inputs = write_inputs(
        tmp_path / "mislabelled", companies=[company("AAA", "focus")]
    )
    assert run(warehouse, "build", "--data", invalid_inputs) == 1
    assert "Failed checks: dim_company.strategy accepted_values (1)" in caplog.text
    assert published(warehouse) == [(30.0, None)]
    assert run(warehouse, "coverage", "--data", inputs) == 1
    assert "raw_series is empty" in caplog.text

    assert (
        run(warehouse, "sql", "SELECT revenue * 3 AS tripled FROM fct_profitability")
        == 0
    )
    assert "90.0" in capsys.readouterr().out
    assert run(warehouse, "sql", "DROP TABLE fct_profitability") == 1
    assert run(warehouse, "ask", "Largest revenue") == 0
    assert "from $30 to $30" in capsys.readouterr().out
    assert run(warehouse, "compare", "AAA", "BBB", "--year-to", "2015") == 0
    assert "$0.0B" in capsys.readouterr().out


def test_new_session_attaches_to_existing_warehouse(spark, warehouse, inputs):
    run(warehouse, "refresh", "--data", inputs)
    new_session = spark.newSession()
    new_session.sql(f"DROP TABLE {FACT_TABLE}")
    build.attach(Warehouse(new_session, warehouse.location))
    assert [
        new_session.table(model).count() for model in build.MODEL_MATERIALIZATIONS
    ] == [1] * 5


def test_publish_replaces_catalog_entries_only_when_safe(spark, warehouse):
    def publish_and_count(target_warehouse, table_name, row_count):
        assert (
            target_warehouse.publish_table(table_name, spark.range(row_count)).count()
            == row_count
        )
        return spark.table(table_name).count()

    assert [
        publish_and_count(Warehouse.in_scratch(spark), "contested", row_count)
        for row_count in (1, 2)
    ] == [1, 2]
    assert publish_and_count(warehouse, "contested", 3) == 3
    assert publish_and_count(Warehouse.in_scratch(spark), "contested", 4) == 3
    spark.range(5).write.saveAsTable("managed")
    assert publish_and_count(warehouse, "managed", 6) == 5


def test_daily_report_matches_full_refresh_as_of_each_day(spark, tiny_data):
    report = rows(daily.scheduled_refresh(spark, tiny_data))
    expected = []
    with connect_duckdb(tiny_data) as connection:
        connection.sql("SET TimeZone = 'UTC'")
        fetch_times_sql = "(SELECT fetched_at FROM facts_documents UNION SELECT fetched_at FROM series_documents)"
        for (day,) in connection.sql(
            f"SELECT DISTINCT fetched_at::DATE FROM {fetch_times_sql}"
        ).fetchall():
            for table in ("facts_documents", "series_documents"):
                snapshot = connection.read_parquet(
                    f"{tiny_data}/{table}.parquet"
                ).filter(f"fetched_at::DATE <= '{day}'")
                snapshot.create_view(table)
            aggregates_by_query = {
                "ingest_filings": "count(*)",
                "ingest_macro_series": "count(*)",
                "full_refresh": "count(*), count(DISTINCT company_id), sum(revenue)",
            }
            metrics = []
            for name, aggregates in aggregates_by_query.items():
                metrics += connection.sql(
                    f"SELECT {aggregates} FROM ({expected_sql(name)})"
                ).fetchall()[0]
            ingest_sql, checks_sql = expected_sql("ingest_filings"), expected_sql(
                "quality_check_suite"
            )
            failed_checks = connection.sql(
                f"WITH raw_facts AS ({ingest_sql}) FROM ({checks_sql}) WHERE failing > 0"
            ).fetchall()
            expected.append((day, *metrics, len(failed_checks)))
    assert_same_rows(report, expected)


def test_ingestion_retries_twice_and_restart_skips_completed_days(
    spark, warehouse, inputs
):
    filings_feed, series_feed = ingestion.read_feeds(spark, inputs)
    should_fail = iter([True, True, False, True, True, True])

    def flaky_extract(current_df, fetched_df):
        if next(should_fail):
            raise OSError("storage is away")
        return series_feed.extract(current_df, fetched_df)

    with pytest.raises(OSError, match="storage is away"):
        make_daily_job(
            warehouse,
            inputs,
            [filings_feed, dataclasses.replace(series_feed, extract=flaky_extract)],
        ).run_outstanding()
    job = make_daily_job(warehouse, inputs)
    attempts_df = (
        job.step_log()
        .filter("step IN ('ingest_series', 'load')")
        .selectExpr("day(run_date)", "step", "status")
    )
    assert rows(attempts_df) == [
        *[(1, "ingest_series", "failed")] * 2,
        (1, "ingest_series", "succeeded"),
        (1, "load", "succeeded"),
        *[(2, "ingest_series", "failed")] * 3,
    ]

    job.run_outstanding()
    assert rows(job.step_log().filter("step = 'load'").selectExpr("day(run_date)")) == [
        (1,),
        (2,),
        (3,),
    ]
    assert rows(job.report().drop("run_date")) == [
        (2, 0, 2, 1, 30.0, 0),
        (2, 1, 2, 1, 30.0, 0),
        (1, 1, 1, 1, 30.0, 0),
    ]

    job.run_day(date(2025, 1, 1))
    assert published(warehouse) == [(10.0, None), (20.0, None)]
    job.run_outstanding()
    assert published(warehouse) == [(30.0, 100.0)]
    assert job.report().count() == 3


def test_day_is_reprocessed_only_when_its_documents_change(spark, warehouse, tmp_path):
    initial_docs = [
        facts_document(1, CIK, instant(1), [5.0]),
        facts_document(2, CIK, instant(2, 5), [10.0]),
    ]
    late_doc = facts_document(3, CIK, instant(2, 9), [99.0])
    for documents in (
        initial_docs,
        [*initial_docs, late_doc],
        [*initial_docs, late_doc],
    ):
        job = make_daily_job(
            warehouse,
            write_inputs(
                tmp_path / "in", companies=[company("AAA")], facts_documents=documents
            ),
        )
        job.run_outstanding()
    assert published(warehouse) == [(99.0, None)]
    assert rows(job.report().select("total_revenue")) == [(5.0,), (99.0,)]
    assert rows(job.step_log().filter("step = 'load'").selectExpr("day(run_date)")) == [
        (1,),
        (2,),
        (2,),
    ]
    assert rows(spark.read.parquet(warehouse.path("reports", "raw_facts_counts"))) == [
        ("AAA", 1)
    ]


def test_raw_reload_updates_views_but_not_marts(warehouse, inputs, tmp_path):
    run(warehouse, "refresh", "--data", inputs)
    build.load_raw(warehouse, write_inputs(tmp_path / "nothing"))
    row_counts_df = (
        build.describe_columns(warehouse).select("kind", "row_count").distinct()
    )
    assert_same_rows(row_counts_df, [("view", 0), ("table", 1)])


def test_daily_job_recovers_from_failed_rerun_of_completed_day(
    spark, warehouse, tmp_path
):
    inputs = write_inputs(
        tmp_path / "inputs",
        companies=[company("AAA")],
        facts_documents=FETCHED_DOCUMENTS[1:],
    )
    assert run(warehouse, "daily", "--data", inputs) == 0
    failing_df = read_table(spark, inputs, "companies").withColumn(
        "ticker", raise_error("stopped").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        daily.DailyRefresh(
            warehouse, ingestion.read_feeds(spark, inputs), failing_df
        ).run_day(date(2025, 1, 3))
    assert not warehouse.is_published(COMPANY_DIMENSION)
    assert run(warehouse, "daily", "--data", inputs) == 0
    assert warehouse.table(COMPANY_DIMENSION).count() == 1
    assert published(warehouse) == [(30.0, None)]


def test_comparison_report_requires_built_warehouse_and_writes_all_panels(
    spark, warehouse, tiny_data
):
    comparisons_df = read_table(spark, tiny_data, "comparisons")
    with pytest.raises(NotPublishedError, match="Build the warehouse first"):
        dashboard.write_comparison_report(warehouse, comparisons_df)
    built_warehouse = build.create_warehouse_with_marts(spark, tiny_data)
    dashboard.write_comparison_report(built_warehouse, comparisons_df)
    for panel in (
        "kpi_cards",
        "margin_gap",
        "widest_gap",
        "comparison_series",
        "macro_overlay",
    ):
        assert_matches_sql(
            spark.read.parquet(built_warehouse.path("reports", panel)), panel, tiny_data
        )


def test_export_is_sorted_by_row_number_across_part_files(spark, tiny_data):
    built_warehouse = build.create_warehouse_with_marts(spark, tiny_data)
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        row_count = dashboard.write_ordered_export(built_warehouse).count()
    part_files = sorted(
        Path(
            built_warehouse.path("reports", "ordered_mart").removeprefix("file:")
        ).glob("part-*")
    )
    assert len(part_files) > 1
    row_numbers = [
        row_no
        for part_file in part_files
        for row_no in pq.read_table(part_file)["row_no"].to_pylist()
    ]
    assert row_numbers == list(range(1, row_count + 1))
