"""Test that the task count scales with the size of the facts table, so that per-task memory stays bounded."""

import uuid

import pytest

from quarterbook.queries import all_queries
from quarterbook.sources import tables
from tests.awkward import write_edge_case_inputs
from tests.builders import make_fact, quarter_date_range, write_rows
from tests.compare import assert_matches_sql, assert_same_rows, rows


def write_filings(data_dir, companies):
    """Write one file per synthetic company, with restated revenue and a conflicting value under another tag."""
    for i in range(companies):
        versions = [
            (1.0, "2016-01-01", 0),
            (2.0, "2017-01-01", 0),
            (3.0, "2017-01-01", 1),
        ]
        facts = [
            make_fact(f"C{i:04}", "revenue", *quarter_date_range(0), *version)
            for version in versions
        ]
        write_rows(data_dir / "raw_facts.parquet" / f"{i}.parquet", "raw_facts", facts)


def collect_with_max_task_count(df):
    sc = df.sparkSession.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        collected_rows = rows(df)
        tracker = sc.statusTracker()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return collected_rows, max(
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )


@pytest.mark.parametrize(
    "name", ["concept_conflicts", "resolve_facts", "restatement_history"]
)
def test_fact_bytes_per_task_are_bounded(spark, tmp_path, monkeypatch, name):
    query = all_queries()[name]
    data_dir = str(tmp_path)
    num_companies = 4 * spark.sparkContext.defaultParallelism + 8
    write_filings(tmp_path, num_companies)
    baseline_df = query(spark, data_dir)
    original_conf = spark.conf.getAll
    bytes_per_file = (
        tables.get_table_size_bytes(spark, data_dir, "raw_facts") // num_companies
    )
    monkeypatch.setattr(tables, "FACT_BYTES_PER_TASK", bytes_per_file, raising=False)

    result_df = query(spark, data_dir)
    actual_rows, max_task_count = collect_with_max_task_count(result_df)
    assert max_task_count == len(actual_rows) == num_companies
    assert_same_rows(baseline_df, actual_rows)
    assert result_df.sparkSession is spark and spark.conf.getAll == original_conf


def get_post_shuffle_task_counts(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return {
        stage.numTasks()
        for stage in map(status_store.lastStageAttempt, stage_ids)
        if stage.shuffleReadRecords()
    }


@pytest.mark.parametrize(
    "name", ["concept_conflicts", "resolve_facts", "restatement_history"]
)
def test_reducer_count_increases_when_shuffle_partitions_exceed_size_limit(
    spark, tmp_path, monkeypatch, name
):
    query = all_queries()[name]
    data_dir = str(tmp_path)
    num_companies = 12
    write_filings(tmp_path, num_companies)
    expected_rows = rows(query(spark, data_dir))
    original_conf = spark.conf.getAll
    bytes_per_file = (
        tables.get_table_size_bytes(spark, data_dir, "raw_facts") // num_companies
    )
    monkeypatch.setattr(tables, "FACT_BYTES_PER_TASK", bytes_per_file)
    monkeypatch.setattr(
        tables, "MAX_FACT_BYTES_PER_REDUCER", bytes_per_file, raising=False
    )

    def run_and_verify():
        result_df = query(spark, data_dir)
        assert_same_rows(result_df, expected_rows)
        assert result_df.sparkSession is spark and spark.conf.getAll == original_conf

    assert get_post_shuffle_task_counts(spark, run_and_verify) == {num_companies}


@pytest.mark.parametrize(
    "name",
    [
        "resolve_facts",
        "fourth_quarter_flows",
        "stream_restatement_alerts",
        "restatement_history",
    ],
)
def test_higher_reducer_count_does_not_change_edge_case_results(
    spark, tmp_path, monkeypatch, name
):
    data_dir = write_edge_case_inputs(tmp_path)
    monkeypatch.setattr(tables, "MAX_FACT_BYTES_PER_REDUCER", 1)
    assert_matches_sql(
        all_queries()[name](spark.newSession(), data_dir), name, data_dir
    )
