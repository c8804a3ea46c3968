"""Tests that merges are idempotent, can be retried after a failure, and can be interleaved."""

import itertools
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from quarterbook.plans import build, merges
from quarterbook.session import sql_settings
from quarterbook.sources import keyed_table
from quarterbook.sources.keyed_table import BUCKET_COLUMN, KeyedTable
from quarterbook.sources.warehouse import FACT_TABLE, RAW_FACTS, RAW_SERIES
from tests.builders import (
    company,
    make_fact,
    facts_document,
    instant,
    make_observation,
    quarter_date_range,
    make_series_document,
    write_inputs,
)
from tests.compare import assert_same_rows, rows


@pytest.fixture
def inputs(spark, tmp_path):
    delivery_metadata = {"delivery_id": 1, "landed_at": instant(1)}
    return write_inputs(
        tmp_path / "inputs",
        companies=[
            company(company_id, cik=f"000000000{i}")
            for i, company_id in enumerate(["AAA", "BBB", "CCC"])
        ],
        raw_facts=[
            make_fact("AAA", "revenue", *quarter_date_range(i), 100.0)
            for i in (0, 1, 3, 4)
        ]
        + [make_fact("BBB", "revenue", *quarter_date_range(0), 7.0)],
        fact_deliveries=[
            make_fact(
                "AAA", "revenue", *quarter_date_range(2), 50.0, **delivery_metadata
            )
        ],
        raw_series=[
            make_observation("CPIAUCSL", "2015-01-01", "100"),
            make_observation("UNRATE", "2015-01-01", "5"),
        ],
        facts_documents=[
            facts_document(1, "0000000001", instant(1), []),
            facts_document(2, "0000000002", instant(1), [1.0]),
        ],
        series_documents=[
            make_series_document(1, "CPIAUCSL", instant(1), {"2015-04-01": "101"})
        ],
    )


def history(df, *columns):
    return rows(
        df.filter("company_id = 'AAA'").orderBy("quarter_start").select(*columns)
    )


def fail_nth_overwrite(monkeypatch, n):
    """Patch KeyedTable so that the nth dynamic partition overwrite from now fails."""
    original_write = KeyedTable._write
    overwrite_counter = itertools.count(1)

    def failing_write(table, df, mode):
        if mode == "dynamic" and next(overwrite_counter) == n:
            raise OSError("stopped")
        original_write(table, df, mode)

    monkeypatch.setattr(KeyedTable, "_write", failing_write)


def test_late_arriving_quarter_updates_later_growth_and_merge_is_idempotent(
    warehouse, inputs
):
    merged_df = merges.merge_deliveries(warehouse, inputs)
    assert history(merged_df, "change_type", "revenue_yoy") == [
        *[("unchanged", None)] * 2,
        ("inserted", None),
        ("unchanged", None),
        ("updated", 0.0),
    ]
    assert (
        rows(merges.merge_deliveries(warehouse, inputs).select("change_type"))
        == [("unchanged",)] * 6
    )
    assert merges.IncrementalMart(warehouse, inputs).raw_history().count() == 6


def test_merge_shuffles_stored_claims_once_per_table(
    spark, warehouse, inputs, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    shuffle_counts = {}

    def parquet_spy(writer, path, **options):
        shuffle_counts[path] = (
            writer._df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("- Exchange ")
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged_df = merges.merge_deliveries(warehouse, inputs)
    assert history(merged_df, "revenue") == [
        (100.0,),
        (100.0,),
        (50.0,),
        (100.0,),
        (100.0,),
    ]
    claims_path = warehouse.path("state", "claims")
    assert (shuffle_counts[f"{claims_path}_staging"], shuffle_counts[claims_path]) == (
        1,
        0,
    )
    # One shuffle for the claims and one for the company registry.
    assert shuffle_counts[warehouse.table_path(FACT_TABLE)] == 2


@pytest.mark.parametrize("overwrite", [1, 2])
def test_interrupted_merge_can_be_retried(warehouse, inputs, monkeypatch, overwrite):
    fail_nth_overwrite(monkeypatch, overwrite)
    with pytest.raises(OSError, match="stopped"):
        merges.merge_deliveries(warehouse, inputs)
    merged_df = merges.merge_deliveries(warehouse, inputs)
    assert history(merged_df, "revenue") == [
        (100.0,),
        (100.0,),
        (50.0,),
        (100.0,),
        (100.0,),
    ]


def test_merge_filings_deletes_withdrawn_facts_on_retry(warehouse, inputs, monkeypatch):
    fail_nth_overwrite(monkeypatch, 1)
    with pytest.raises(OSError, match="stopped"):
        merges.merge_filings(warehouse, inputs)
    for _ in range(2):
        report_df = merges.merge_filings(warehouse, inputs)
        assert_same_rows(
            report_df.select("company_id", "rows_after"),
            [("AAA", 4), ("BBB", 0), ("CCC", 1)],
        )
        assert warehouse.table(RAW_FACTS).count() == 5


def test_series_revisions_persist_after_retry_and_later_delivery(
    spark, warehouse, inputs, monkeypatch
):
    fail_nth_overwrite(monkeypatch, 2)
    with pytest.raises(OSError, match="stopped"):
        merges.merge_series(warehouse, inputs)
    revised_rows = [(None, 5.0), (101.0, None)]
    assert (
        history(merges.merge_series(warehouse, inputs), "cpi", "unemployment")[:2]
        == revised_rows
    )
    merges.merge_deliveries(warehouse, inputs)
    assert history(spark.table(FACT_TABLE), "cpi", "unemployment") == [
        *revised_rows,
        *[(None, None)] * 3,
    ]


def load_unrelated_raw_tables(warehouse, input_dir, companies=("BBB", "ZZZ")):
    """Load raw tables containing a company and a series that are absent from the merge inputs."""
    raw_facts = [
        make_fact(company_id, "revenue", *quarter_date_range(0), 9.0)
        for company_id in companies
    ]
    raw_series = [
        make_observation(series_id, "2015-01-01", "1")
        for series_id in ("CPIAUCSL", "FEDFUNDS")
    ]
    build.load_raw(
        warehouse, write_inputs(input_dir, raw_facts=raw_facts, raw_series=raw_series)
    )


def interrupt_rebucketing(monkeypatch, run_merge, n=1):
    """Run a merge and make it fail after its nth table has been cleared for rebucketing."""
    original_write = KeyedTable._write
    write_counter = itertools.count(1)

    def failing_write(table, df, mode):
        failing_df = df.filter("assert_true(rand() < 0, 'stopped') IS NULL")
        original_write(table, failing_df if next(write_counter) == n else df, mode)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(KeyedTable, "_write", failing_write)
        run_merge()


@pytest.mark.parametrize("stopped", [False, True])
def test_merges_preserve_existing_rows_for_keys_not_refetched(
    warehouse, inputs, tmp_path, monkeypatch, stopped
):
    load_unrelated_raw_tables(warehouse, tmp_path / "elsewhere")
    for source in build.RAW_SOURCES if stopped else ():
        interrupt_rebucketing(
            monkeypatch, partial(merges.open_raw_table, warehouse, inputs, source)
        )
    report_df = merges.merge_filings(warehouse, inputs)
    assert_same_rows(
        report_df,
        [("BBB", "replaced", 1, 0), ("CCC", "added", 0, 1), ("ZZZ", "kept", 1, 1)],
    )
    merges.merge_series(warehouse, inputs)
    series_df = warehouse.table(RAW_SERIES).select("series_id", "obs_value")
    assert_same_rows(series_df, [("CPIAUCSL", "101"), ("FEDFUNDS", "1")])


def test_reload_after_interrupted_merge_is_not_reverted(
    warehouse, inputs, tmp_path, monkeypatch
):
    load_unrelated_raw_tables(warehouse, tmp_path / "first")
    interrupt_rebucketing(monkeypatch, partial(merges.merge_filings, warehouse, inputs))
    load_unrelated_raw_tables(warehouse, tmp_path / "second", companies=["YYY"])
    merges.merge_filings(warehouse, inputs)
    assert_same_rows(
        warehouse.table(RAW_FACTS).select("company_id"), [("CCC",), ("YYY",)]
    )


@pytest.mark.parametrize("stopped_table", [None, 1, 2])
def test_fact_table_is_rebucketed_when_it_grows(
    spark, warehouse, inputs, monkeypatch, stopped_table
):
    merges.IncrementalMart(warehouse, inputs).ensure_published()
    monkeypatch.setattr(keyed_table, "bucket_count", lambda size: 37)
    if stopped_table:
        interrupt_rebucketing(
            monkeypatch,
            partial(merges.merge_deliveries, warehouse, inputs),
            stopped_table,
        )
    merges.merge_deliveries(warehouse, inputs)
    revenue_df = spark.table(FACT_TABLE).select("company_id", "revenue")
    assert_same_rows(revenue_df, [*[("AAA", 100.0)] * 4, ("AAA", 50.0), ("BBB", 7.0)])
    for path in (warehouse.table_path(FACT_TABLE), warehouse.path("state", "claims")):
        assert (
            spark.read.parquet(path)
            .filter(f"{BUCKET_COLUMN} = pmod(xxhash64(company_id), 37)")
            .count()
            == 6
        )
