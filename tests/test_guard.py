"""Test that ad-hoc SQL can only read the two marts. The malicious queries are synthetic test data."""

from pathlib import Path

import duckdb
import pytest

from quarterbook.operators import guard
from quarterbook.plans import adhoc, build
from quarterbook.session import sql_settings
from quarterbook.sources.tables import create_literal_table, read_table
from tests.compare import assert_same_rows, compute_expected_table, rows

EXPECTED_STATUSES = {
    "SELECT * FROM dim_company": "answered",
    "select 1; -- done; really": "answered",
    "SELECT '--' AS dashes, 1 AS n, 2 AS n FROM FCT_PROFITABILITY": "answered",
    'SELECT "revenue" AS "Umsatz (brutto)" FROM fct_profitability': "answered",
    "WITH secrets AS (SELECT * FROM dim_company) SELECT * FROM secrets": "answered",
    "SELECT 'reflect(1)' AS transform FROM dim_company": "answered",
    "SELECT FROM WHERE": "failed",
    "SELECT missing FROM dim_company": "failed",
    "SELECT 1, CAST(company_name AS INT) FROM dim_company": "failed",
    "SELECT (SELECT cik FROM dim_company)": "failed",
    "SELECT * FROM secrets": "failed",
    "SELECT * FROM default.secrets": "failed",
    "SELECT * FROM private_view": "failed",
    "SELECT * FROM default.secrets AS dim_company": "failed",
    "SELECT count(*) FROM dim_company GROUP BY CUBE (reflect('java.lang.Math', 'abs', -1))": "failed",
    "SELECT * FROM dim_company, LATERAL (SELECT * FROM secrets)": "failed",
    "SELECT (SELECT max(id) FROM spark_catalog.default.secrets)": "failed",
    "WITH c AS (SELECT * FROM default.secrets) SELECT * FROM c": "failed",
    "SELECT * FROM secrets WHERE EXISTS (WITH secrets AS (SELECT 1) SELECT * FROM secrets)": "failed",
    "SELECT * FROM IDENTIFIER('default.' || 'secrets')": "failed",
    "SELECT * FROM text.`/etc/hostname`": "failed",
    "SELECT `Reflect`('java.lang.Math', 'abs', -1)": "failed",
    "WITH c AS (SELECT java_method('java.lang.Math', 'abs', -1) AS x) SELECT * FROM c": "failed",
    "SELECT CASE WHEN true THEN try_reflect('java.lang.Math', 'abs', -1) END": "failed",
    "SELECT max(cik) OVER w FROM dim_company WINDOW w AS (ORDER BY (SELECT max(id) FROM default.secrets))": "failed",
    "SELECT IDENTIFIER('ref' || 'lect')('java.lang.Math', 'abs', -1)": "failed",
    "SELECT TRANSFORM(cik) USING 'cat' FROM dim_company": "failed",
    "SELECT '--'; DROP TABLE default.secrets": "failed",
    "WITH c AS (SELECT '--') INSERT INTO default.secrets SELECT 7": "failed",
    "WITH c AS (SELECT '--') INSERT INTO dim_company SELECT * FROM dim_company": "failed",
    "SELECT * FROM range(3)": "failed",
    "SELECT (SELECT count(*) FROM range(3))": "failed",
    "SELECT * FROM sql_keywords()": "failed",
    "SELECT input_file_name() FROM dim_company": "failed",
    "SELECT _metadata.file_path FROM dim_company": "failed",
    "SELECT 1 / (length(cik) - 10) FROM dim_company": "failed",
    "SELECT regexp_extract(cik, '(', 1) FROM dim_company": "failed",
    "SELECT raise_error('no') FROM dim_company": "failed",
    "SELECT * FROM VALUES (1), (2)": "answered",
    "SELECT explode(array(cik, ticker)) FROM dim_company": "answered",
    "DROP TABLE default.secrets": "rejected",
    None: "rejected",
}


@pytest.fixture(scope="module")
def built(spark, sample_data):
    return build.create_warehouse_with_marts(spark, sample_data)


def test_guard_allows_only_safe_read_only_queries_on_marts(spark, built):
    built.publish_table("secrets", spark.range(3))
    built.publish_view("private_view", spark.range(3))
    company_count = built.table("dim_company").count()
    queries_df = create_literal_table(
        spark, enumerate(EXPECTED_STATUSES), "saved_id BIGINT, sql_text STRING"
    )
    outcomes = guard.run_saved_queries(built.sandbox(), queries_df)
    assert {
        query: outcomes[saved_id].status
        for saved_id, query in enumerate(EXPECTED_STATUSES)
    } == EXPECTED_STATUSES
    assert (built.table("secrets").count(), built.table("dim_company").count()) == (
        3,
        company_count,
    )


def test_saved_query_results_match_duckdb(spark, sample_data):
    sql_by_id = dict(
        rows(
            read_table(spark, sample_data, "saved_queries").select(
                "saved_id", "sql_text"
            )
        )
    )
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        summaries = (
            adhoc.guarded_query(spark, sample_data)
            .filter("status = 'answered'")
            .collect()
        )
        previews_df = adhoc.query_result_preview(spark, sample_data)
    assert summaries

    expected_previews = []
    with duckdb.connect() as connection:
        connection.register(
            "fct_profitability",
            compute_expected_table("profitability_mart", sample_data),
        )
        connection.register(
            "dim_company", compute_expected_table("company_dimension", sample_data)
        )
        for summary in summaries:
            result = connection.sql(
                sql_by_id[summary.saved_id].strip("`").removeprefix("sql")
            )
            expected_rows = result.fetchall()
            assert (summary.row_count, summary.column_names) == (
                len(expected_rows),
                ",".join(result.columns),
            )
            assert summary.note == (None if expected_rows else guard.NO_ROWS_MESSAGE)
            head = enumerate(expected_rows[:20], start=1)
            expected_previews += [
                (summary.saved_id, row_no, row[0], float(row[-1]))
                for row_no, row in head
            ]
    assert_same_rows(previews_df, expected_previews)


def test_preview_preserves_nulls_and_returns_null_amount_for_text(spark, built):
    outcome = adhoc.run_sql(built, "SELECT nullif(1, 1), 'text'")
    assert rows(guard.preview_outcomes(spark, {5: outcome})) == [(5, 1, None, None)]


def test_variable_substitution_is_disabled(built):
    text = "${env:PATH} ${system:java.home} ${spark.master}"
    assert rows(adhoc.run_sql(built, f"SELECT '{text}'").result) == [(text,)]


def test_saved_queries_have_expected_statuses(spark, built, sample_data):
    outcomes = guard.run_saved_queries(
        built.sandbox(), read_table(spark, sample_data, "saved_queries")
    )
    assert {saved_id: outcome.status for saved_id, outcome in outcomes.items()} == {
        **dict.fromkeys([1, 2, 3, 4, 5, 6, 7, 8], "answered"),
        # Query 13 is prose, but it starts with "Without", which passes the guard's WITH prefix check.
        **dict.fromkeys([9, 10, 11, 12, 13, 14], "failed"),
        **dict.fromkeys([15, 16, 17, 18, 19, 20], "rejected"),
    }


def test_corrupt_mart_raises_instead_of_reporting_query_failure(spark, tiny_data):
    corrupt_warehouse = build.create_warehouse_with_marts(spark, tiny_data)
    for part_file in Path(
        corrupt_warehouse.table_path("dim_company").removeprefix("file:")
    ).glob("part-*"):
        part_file.write_bytes(b"deliberately corrupted for the test")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        adhoc.run_sql(corrupt_warehouse, "SELECT * FROM dim_company")
