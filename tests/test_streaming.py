"""Test that streaming results match batch results across out-of-order arrival, restarts and batch replays."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quarterbook.plans.merges import IncrementalMart
from quarterbook.sources.tables import create_literal_table, read_table
from quarterbook.streaming import deliveries, fetches, requests
from quarterbook.streaming.landing import Landing
from quarterbook.streaming.sinks import MergeOnReadTable
from tests.awkward import write_edge_case_inputs
from tests.builders import (
    company,
    make_fact,
    facts_document,
    instant,
    quarter_date_range,
    write_inputs,
    write_rows,
)
from tests.compare import assert_matches_sql, assert_same_rows, rows


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


def make_stream_runners(warehouse, inputs):
    read_input = partial(read_table, warehouse.spark, inputs)
    return {
        "stream_mart_refresh": lambda landing: deliveries.refresh_mart(
            landing, IncrementalMart(warehouse, inputs)
        ),
        "stream_restatement_alerts": lambda landing: deliveries.raise_alerts(
            landing, read_input("raw_facts")
        ),
        "stream_fact_dedup": deliveries.deduplicate,
        "stream_delivery_monitor": deliveries.monitor,
        "stream_document_ingest": lambda landing: fetches.ingest_documents(
            landing, read_input("companies"), read_input("concept_registry")
        ),
        "stream_macro_refresh": lambda landing: fetches.refresh_series(
            landing, read_input("series_registry")
        ),
        "stream_sql_audit": requests.audit,
    }


def get_commit_log_dir(warehouse):
    (commit_log_dir,) = Path(warehouse.path("checkpoints").removeprefix("file:")).glob(
        "*/commits"
    )
    return commit_log_dir


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_mart_refresh", "fact_deliveries"),
        ("stream_restatement_alerts", "fact_deliveries"),
        ("stream_fact_dedup", "fact_deliveries"),
        ("stream_delivery_monitor", "fact_deliveries"),
        ("stream_document_ingest", "facts_documents"),
        ("stream_macro_refresh", "series_documents"),
        ("stream_sql_audit", "sql_requests"),
    ],
)
def test_order_restart_and_replay_do_not_change_the_result(
    warehouse, inputs, tmp_path, name, table
):
    records = pq.read_table(f"{inputs}/{table}.parquet").to_pylist()
    random.Random(3).shuffle(records)
    landing = Landing(warehouse, table, str(tmp_path / "landing"), files_per_batch=1)
    run_stream = make_stream_runners(warehouse, inputs)[name]

    for file_index in (0, 1):
        write_rows(
            tmp_path / "landing" / f"{file_index}.parquet",
            table,
            records[file_index::3],
        )
    run_stream(landing)
    # Delete the second batch's commit to simulate a crash after the batch was applied but before it was committed.
    for commit_file in ("1", ".1.crc"):
        (get_commit_log_dir(warehouse) / commit_file).unlink(missing_ok=True)
    write_rows(tmp_path / "landing" / "2.parquet", table, records[2::3])

    assert_matches_sql(run_stream(landing), name, inputs)
    assert sorted(
        path.name for path in get_commit_log_dir(warehouse).glob("[0-9]")
    ) == ["0", "1", "2"]


def test_empty_document_deletes_filer_and_stale_document_does_not_restore_it(
    warehouse, tmp_path
):
    run_stream = make_stream_runners(
        warehouse, write_inputs(tmp_path / "inputs", companies=[company("AAA")])
    )["stream_document_ingest"]
    landing = Landing(warehouse, "facts_documents", str(tmp_path / "landing"))

    def ingest(document):
        write_rows(
            tmp_path / "landing" / f"{document['document_id']}.parquet",
            "facts_documents",
            [document],
        )
        return rows(run_stream(landing).select("val"))

    make_document = partial(facts_document, cik="0000000001")
    assert ingest(make_document(1, fetched_at=instant(1), revenues=[1.0])) == [(1.0,)]
    # The error page is synthetic test data.
    assert ingest(
        {
            **make_document(2, fetched_at=instant(9), revenues=[]),
            "body": "<html>busy</html>",
        }
    ) == [(1.0,)]
    assert ingest(make_document(3, fetched_at=instant(3), revenues=[])) == []
    assert ingest(make_document(4, fetched_at=instant(2), revenues=[2.0])) == []
    quarantined_df = warehouse.spark.read.parquet(
        warehouse.path("quarantine"), recursiveFileLookup=True
    )
    assert rows(quarantined_df.select("document_id", "body")) == [
        (2, "<html>busy</html>")
    ]


def test_replay_runs_multiple_batches_and_preserves_session_conf(
    spark, warehouse, tiny_data
):
    original_conf = spark.conf.getAll
    deliveries.monitor(Landing.replay(warehouse, tiny_data, "fact_deliveries"))
    assert len(list(get_commit_log_dir(warehouse).glob("[0-9]"))) == 3
    assert spark.conf.getAll == original_conf


def write_delivery(landing_dir, delivery_id, companies, value=2.0):
    delivery_fields = {
        "filed": "2025-01-01",
        "delivery_id": delivery_id,
        "landed_at": instant(delivery_id),
    }
    facts = [
        make_fact(
            company_id, "revenue", *quarter_date_range(0), value, **delivery_fields
        )
        for company_id in companies
    ]
    write_rows(Path(landing_dir) / f"{delivery_id}.parquet", "fact_deliveries", facts)


def get_file_mtimes(warehouse):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(warehouse.location.removeprefix("file:")).rglob("part-*")
    }


def test_multi_file_table_is_replayed_in_place(warehouse, tmp_path):
    for delivery_id in range(1, 8):
        write_delivery(tmp_path / "fact_deliveries.parquet", delivery_id, ["AAA"])
    landing = Landing.replay(warehouse, str(tmp_path), "fact_deliveries")
    assert (landing.folder, landing.files_per_batch) == (
        str(tmp_path / "fact_deliveries.parquet"),
        2,
    )
    assert rows(deliveries.deduplicate(landing).select("copies")) == [(7,)]


def test_deduplicating_small_delivery_does_not_rewrite_existing_files(
    warehouse, tmp_path
):
    landing = Landing(warehouse, "fact_deliveries", str(tmp_path / "landing"))
    write_delivery(landing.folder, 1, [f"C{i}" for i in range(200)])
    deliveries.deduplicate(landing)
    mtimes_before = get_file_mtimes(warehouse)
    write_delivery(landing.folder, 2, ["C1", "new"])
    assert_same_rows(
        deliveries.deduplicate(landing).groupBy("copies").count(), [(1, 200), (2, 1)]
    )
    mtimes_after = get_file_mtimes(warehouse)
    assert mtimes_before.items() < mtimes_after.items()
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in mtimes_after.keys() - mtimes_before.keys()
        )
        == 2
    )


def test_compaction_merges_parts_and_counts_each_batch_exactly_once(spark, tmp_path):
    batch_df = create_literal_table(spark, [(1,)], "n BIGINT")
    table = MergeOnReadTable(
        spark,
        str(tmp_path),
        batch_df.schema,
        lambda df: df.selectExpr("sum(n) AS n"),
        fan_in=2,
    )
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        table.add(batch_df, batch_id)
    (tmp_path / "batches=0-8").mkdir()
    assert [Path(part).name for part in table.current_parts()] == [
        "batches=0-4",
        "batches=4-6",
        "batches=6-7",
    ]
    assert rows(table.read()) == [(7,)]


def test_alerts_read_only_buckets_affected_by_batch(spark, warehouse, tmp_path):
    company_ids = [f"C{i}" for i in range(60)]
    raw_facts = [
        make_fact(company_id, "revenue", *quarter_date_range(0), 1.0)
        for company_id in company_ids
    ]
    run_stream = make_stream_runners(
        warehouse, write_inputs(tmp_path / "inputs", raw_facts=raw_facts)
    )["stream_restatement_alerts"]
    landing = Landing(warehouse, "fact_deliveries", str(tmp_path / "landing"))
    write_delivery(landing.folder, 1, company_ids)
    run_stream(landing)

    company_ids_by_file = {
        path: pq.read_table(path)["company_id"].to_pylist()
        for path in get_file_mtimes(warehouse)
    }
    unaffected_files = {
        path: path.read_bytes()
        for path, ids in company_ids_by_file.items()
        if "C7" not in ids
    }
    assert len(unaffected_files) > 10
    for path in unaffected_files:
        path.write_bytes(b"deliberately corrupted, so that reading it would fail")
    write_delivery(landing.folder, 2, ["C7"], value=3.0)
    run_stream(landing)
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert_same_rows(
        run_stream(landing).groupBy("new_value").count(), [(2.0, 60), (3.0, 1)]
    )
