"""Tests for post-build CLI commands, using a warehouse ingested from directories of JSON files."""

import pytest

from quarterbook import cli
from quarterbook.sources.warehouse import FACT_TABLE, Warehouse
from tests.builders import (
    company,
    make_fact,
    facts_document,
    instant,
    quarter_date_range,
    make_series_document,
    write_inputs,
    write_rows,
)
from tests.compare import rows

FILING = facts_document(1, "0000000001", instant(1), [10.0])
SERIES = make_series_document(1, "UNRATE", instant(1), {"2015-01-01": "5"})
DELIVERY = make_fact(
    "AAA", "revenue", *quarter_date_range(0), 11.0, delivery_id=1, landed_at=instant(2)
)
REQUEST = {"query_id": 1, "asked_at": instant(1), "sql_text": "SELECT 1"}
COMPARISON = {
    "comparison_id": 1,
    "company_a": "AAA",
    "company_b": "AAA",
    "margin_name": "net_margin",
    "macro_name": "cpi",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return a directory of inputs (no registries or raw tables) and the warehouse built from them."""
    root = tmp_path_factory.mktemp("commands")
    write_rows(root / "companies.parquet", "companies", [company("AAA")])
    write_rows(root / "comparisons.parquet", "comparisons", [COMPARISON])
    for relative_path, document in {
        "facts/CIK0000000001.json": FILING,
        "series/UNRATE.json": SERIES,
    }.items():
        (root / relative_path).parent.mkdir()
        (root / relative_path).write_text(document["body"])
    assert run(
        root,
        "refresh",
        "--data",
        root,
        "--facts-folder",
        root / "facts",
        "--series-folder",
        root / "series",
    )
    return root


def run(root, *args):
    return cli.main([*map(str, args), "--warehouse", str(root / "warehouse")]) == 0


def test_reports_are_written(spark, folder):
    assert (
        run(folder, "report", "--data", folder)
        and run(folder, "export")
        and run(folder, "quarantine")
    )
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    assert rows(warehouse.table("fct_profitability_clean").select("unemployment")) == [
        (5.0,)
    ]
    row_counts = [
        spark.read.parquet(warehouse.path("reports", name)).count()
        for name in ("kpi_cards", "ordered_mart")
    ]
    assert row_counts == [2, 1]


@pytest.mark.parametrize(
    ("job", "source", "record", "table", "column", "expected"),
    [
        (
            "alerts",
            "fact_deliveries",
            DELIVERY,
            "restatement_alerts",
            "published_value",
            10.0,
        ),
        ("mart", "fact_deliveries", DELIVERY, FACT_TABLE, "revenue", 11.0),
        ("dedup", "fact_deliveries", DELIVERY, "distinct_facts", "copies", 1),
        ("monitor", "fact_deliveries", DELIVERY, "delivery_monitor", "late_rows", 1),
        ("filings", "facts_documents", FILING, "current_facts", "val", 10.0),
        ("series", "series_documents", SERIES, "quarterly_series", "value", 5.0),
        ("audit", "sql_requests", REQUEST, "hourly_verdicts", "reason", "ok"),
    ],
)
def test_streaming_job_writes_target_table(
    spark, folder, tmp_path, job, source, record, table, column, expected
):
    write_rows(tmp_path / "0.parquet", source, [record])
    assert run(folder, "stream", job, "--data", folder, "--landing", tmp_path)
    assert rows(
        spark.read.parquet(str(folder / "warehouse" / "tables" / table)).select(column)
    ) == [(expected,)]


def test_named_query_does_not_overwrite_existing_output(spark, folder, tmp_path):
    command = [
        "query",
        "dimension_rows",
        "--data",
        str(folder),
        "--output",
        str(tmp_path / "result"),
    ]
    assert [cli.main(command), cli.main(command)] == [0, 1]
    assert rows(spark.read.parquet(str(tmp_path / "result")).select("company_id")) == [
        ("AAA",)
    ]
    assert cli.main(["query", "stage_facts", "--data", str(folder)]) == 1


def test_compare_merge_and_ask_write_all_rows(spark, tmp_path):
    facts = [
        make_fact("AAA", "revenue", *quarter_date_range(quarter_index), 10.0)
        for quarter_index in range(30)
    ]
    inputs = write_inputs(
        tmp_path / "in",
        companies=[company("AAA")],
        raw_facts=facts,
        fact_deliveries=[DELIVERY],
    )
    assert run(tmp_path, "load", "--landed", inputs) and run(
        tmp_path, "build", "--data", inputs
    )
    assert run(tmp_path, "compare", "AAA", "BBB", "--output", tmp_path / "compared")
    assert run(
        tmp_path,
        "ask",
        "How did the revenue of AAA move since 2015?",
        "--output",
        tmp_path / "asked",
    )
    assert not run(
        tmp_path,
        "merge",
        "deliveries",
        "--data",
        inputs,
        "--output",
        tmp_path / "asked",
    )
    assert run(tmp_path, "merge", "deliveries", "--data", inputs)
    (changes_path,) = (tmp_path / "warehouse" / "results").iterdir()
    output_paths = [
        tmp_path / "compared" / "macro_overlay",
        tmp_path / "asked",
        changes_path,
    ]
    assert [spark.read.parquet(str(path)).count() for path in output_paths] == [
        30,
        30,
        30,
    ]
    assert (
        spark.read.parquet(str(changes_path)).filter("change_type = 'updated'").count()
        == 2
    )


def test_catalog_requires_built_warehouse_and_is_read_only(folder, tmp_path, capsys):
    assert not run(tmp_path, "catalog")
    mtimes_before = {path: path.stat().st_mtime_ns for path in folder.rglob("*")}
    assert run(folder, "catalog")
    assert capsys.readouterr().out.count("|int_quarterly_metrics") == 20
    assert {
        path: path.stat().st_mtime_ns for path in folder.rglob("*")
    } == mtimes_before


def test_learn_writes_model_evaluation_reports(spark, folder):
    assert run(folder, "learn")
    report_paths = [
        folder / "warehouse" / "reports" / name
        for name in ("classifier_accuracy", "forecast_errors")
    ]
    assert [spark.read.parquet(str(path)).count() for path in report_paths] == [1, 1]
