"""Tests for the memory and scan costs of merges, based on Spark's own metrics. All facts are synthetic."""

import uuid

import pytest

from quarterbook.plans import merges, models
from quarterbook.session import sql_settings
from quarterbook.sources.tables import create_literal_table
from quarterbook.streaming.deliveries import refresh_mart
from quarterbook.streaming.landing import Landing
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
from tests.test_merges import interrupt_rebucketing

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def capture_executed_plans(spark, action):
    """Run the action and return the node names of each plan it executed."""
    sc = spark.sparkContext
    description = uuid.uuid4().hex
    sc.setJobDescription(description)
    try:
        action()
    finally:
        sc.setJobDescription(None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()
    converters = spark._jvm.scala.jdk.javaapi.CollectionConverters
    execution_ids = [
        run.executionId()
        for run in converters.asJava(store.executionsList())
        if run.description() == description
    ]
    return [
        [
            node.name()
            for node in converters.asJava(store.planGraph(execution_id).allNodes())
        ]
        for execution_id in execution_ids
    ]


def count_rows_read(spark, action):
    """Run the action and return the number of input rows it read, including reads on streaming query threads."""
    jvm_sc = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_sc.dagScheduler().nextStageId()
    action()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, jvm_sc.dagScheduler().nextStageId())
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def test_merge_filings_writes_facts_without_sorting(spark, warehouse, tmp_path):
    inputs = write_inputs(
        tmp_path / "inputs",
        companies=[company("AAA", cik="0000000001"), company("BBB", cik="0000000002")],
        raw_facts=[
            make_fact(company_id, "revenue", *quarter_date_range(0), 1.0)
            for company_id in ("AAA", "BBB", "BBB")
        ],
        facts_documents=[facts_document(1, "0000000001", instant(1), [1.0, 2.0, 3.0])],
    )

    def run_merge():
        assert_same_rows(
            merges.merge_filings(warehouse, inputs),
            [("AAA", "replaced", 1, 3), ("BBB", "kept", 2, 2)],
        )

    with sql_settings(spark, NO_BROADCAST_CONF):
        conf_before = spark.conf.getAll
        write_plans = [
            nodes
            for nodes in capture_executed_plans(spark, run_merge)
            if "WriteFiles" in nodes
        ]
        assert spark.conf.getAll == conf_before
    # Exclude the write that selects the latest documents: it has one row per company, not per fact.
    fact_write_plans = [nodes for nodes in write_plans if "SortAggregate" not in nodes]
    assert [nodes.count("Sort") for nodes in fact_write_plans] == [0, 0, 0]


def test_upsert_preserves_null_keys_and_duplicates_when_buckets_exceed_writer_limit(
    spark, warehouse
):
    schema = "key STRING, amount INT"
    unchanged_rows = [
        (None, 1),
        (None, 1),
        ("", None),
        *[(f"key {i}", i) for i in range(200)] * 2,
    ]
    with sql_settings(spark, NO_BROADCAST_CONF):
        table = warehouse.keyed_table("odd_pairs", schema, "key", buckets=40)
        table.create(
            create_literal_table(
                spark, [*unchanged_rows, ("a", 1), ("a", 1), ("b", 2)], schema
            )
        )
        keys_df = create_literal_table(
            spark, [("a",), ("a",), ("b",), (None,)], "key STRING"
        )
        table.upsert(keys_df, create_literal_table(spark, [("a", 3), ("a", 3)], schema))
        table.upsert(keys_df.limit(0), create_literal_table(spark, [], schema))
    assert_same_rows(table.read(), [*unchanged_rows, ("a", 3), ("a", 3)])


def test_stream_scans_claims_once_to_publish_and_three_times_per_later_batch(
    spark, warehouse, tmp_path
):
    facts = [
        make_fact("AAA", "revenue", *quarter_date_range(i), 1.0) for i in range(400)
    ]
    inputs = write_inputs(
        tmp_path / "inputs", companies=[company("AAA")], raw_facts=facts
    )
    for i in (0, 1):
        restated_fact = facts[i] | {
            "val": 2.0,
            "filed": "2025-01-01",
            "delivery_id": i,
            "landed_at": instant(1),
        }
        write_rows(
            tmp_path / "landing" / f"{i}.parquet", "fact_deliveries", [restated_fact]
        )
    landing = Landing(
        warehouse, "fact_deliveries", str(tmp_path / "landing"), files_per_batch=1
    )
    incremental_mart = merges.IncrementalMart(warehouse, inputs)

    # The first scan reads the raw facts, which have the same row count as the claims table.
    assert (
        count_rows_read(spark, lambda: refresh_mart(landing, incremental_mart))
        // len(facts)
        == 1 + 1 + 3
    )
    assert_same_rows(
        incremental_mart.read().groupBy("revenue").count(), [(1.0, 398), (2.0, 2)]
    )
    assert incremental_mart.raw_history().count() == 402


@pytest.mark.parametrize("stopped_table", [1, 2])
def test_stream_resumes_interrupted_first_batch_of_edge_case_facts(
    warehouse, tmp_path, monkeypatch, stopped_table
):
    inputs = write_edge_case_inputs(tmp_path / "inputs")
    landing = Landing.replay(warehouse, inputs, "fact_deliveries", batches=1)

    def run_stream():
        return refresh_mart(landing, merges.IncrementalMart(warehouse, inputs))

    interrupt_rebucketing(monkeypatch, run_stream, stopped_table)
    assert_matches_sql(run_stream(), "stream_mart_refresh", inputs)


def test_stream_publishes_initial_load_when_landing_directory_is_empty(
    spark, warehouse, tmp_path
):
    inputs = write_edge_case_inputs(tmp_path / "inputs")
    (tmp_path / "landing").mkdir()
    landing = Landing(warehouse, "fact_deliveries", str(tmp_path / "landing"))
    published_df = refresh_mart(landing, merges.IncrementalMart(warehouse, inputs))
    assert_same_rows(published_df, rows(models.fact_rows(spark, inputs)))
