"""Tests for JSON folder readers, default registries, scratch space and keyed tables with upserts."""

import os
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, input_file_name

from quarterbook.operators import documents
from quarterbook.sources import json_folders, registries, scratch
from quarterbook.sources.files import RecordLog
from quarterbook.sources.keyed_table import MIN_BUCKETS, KeyedTable
from quarterbook.sources.tables import create_literal_table, read_table
from tests.builders import facts_document, make_series_document
from tests.compare import assert_same_rows, rows

KEY_AMOUNT_SCHEMA = "key STRING, amount INT"


def test_facts_folder_parses_cik_from_filename_and_uses_latest_readable_file(
    spark, tmp_path
):
    # The truncated JSON body and the notes file are synthetic test data.
    file_contents = {
        "monday/CIK0000000007.json": facts_document(0, "", None, [1.0])["body"],
        "tuesday/CIK0000000007.json": facts_document(0, "", None, [2.0])[
            "body"
        ].replace(",", ",\n"),
        "friday/CIK0000000007.json": '{"facts": {"us-',
        "friday/notes.txt": "not a document",
    }
    for i, (relative_path, body) in enumerate(file_contents.items()):
        (tmp_path / relative_path).parent.mkdir(exist_ok=True)
        (tmp_path / relative_path).write_text(body)
        os.utime(tmp_path / relative_path, (i * 60, i * 60))
    documents_df = json_folders.read_facts_folder(spark, str(tmp_path))
    index_df = documents.index_documents(documents_df)
    latest_df = documents.join_document_bodies(
        documents.get_latest_readable_documents(index_df, "cik"), documents_df
    )
    assert rows(documents.flatten_facts(latest_df).select("cik", "val")) == [
        ("0000000007", 2.0)
    ]
    assert documents.filter_unreadable_documents(index_df).count() == 1


def test_series_folder_parses_series_id_from_filename(spark, tmp_path):
    series_ids = ["UNRATE", "A+B 10%.v2"]
    for series_id in series_ids:
        (tmp_path / f"{series_id}.json").write_text(
            make_series_document(0, "", None, {"2020-01-01": "."})["body"]
        )
    observations_df = documents.flatten_series(
        json_folders.read_series_folder(spark, str(tmp_path))
    )
    assert_same_rows(
        observations_df.select("series_id", "obs_value"),
        [(series_id, ".") for series_id in series_ids],
    )


def test_registries_fall_back_to_defaults_when_not_stored(spark, tmp_path, tiny_data):
    stored_df = read_table(spark, tiny_data, "concept_registry")
    assert_same_rows(registries.concept_registry(spark, str(tmp_path)), stored_df)
    assert ("CPIAUCSL", "cpi") in rows(registries.series_registry(spark, str(tmp_path)))


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_path(
        spark, "test"
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(cluster_session)


def test_record_log_ignores_partially_written_record(spark, tmp_path):
    log = RecordLog(spark, str(tmp_path))
    log.append({"n": 0})
    (tmp_path / "_000000001.json").write_text('{"n"')
    assert log.last() == {"n": 0}
    log.append({"n": 1})
    assert RecordLog(spark, str(tmp_path)).records() == [{"n": 0}, {"n": 1}]


@pytest.fixture
def keyed(spark, warehouse):
    table = warehouse.keyed_table("pairs", KEY_AMOUNT_SCHEMA, "key", buckets=64)
    table.create(
        create_literal_table(
            spark, [("a", 1), ("a", 2), ("b", 3), ("c", 4)], KEY_AMOUNT_SCHEMA
        )
    )
    return table


def test_upsert_updates_inserts_and_deletes_keys_without_rewriting_other_buckets(
    spark, keyed
):
    keys_df = create_literal_table(spark, [("a",), ("b",), ("d",)], "key STRING")
    unaffected_files = rows(keyed.read().filter("key = 'c'").select(input_file_name()))
    keyed.upsert(
        keys_df, create_literal_table(spark, [("a", 5), ("d", 6)], KEY_AMOUNT_SCHEMA)
    )
    for df in (keyed.read(), spark.table("pairs")):
        assert_same_rows(df, [("a", 5), ("c", 4), ("d", 6)])
    assert (
        rows(keyed.read().filter("key = 'c'").select(input_file_name()))
        == unaffected_files
    )


@pytest.mark.parametrize("stop_after_writing", [False, True])
def test_named_change_is_applied_exactly_once_after_interruption(
    warehouse, keyed, monkeypatch, stop_after_writing
):
    def add_ten(table):
        table.rewrite(
            range(64),
            lambda df: df.withColumn("amount", col("amount") + 10),
            change="ten",
        )

    original_write = KeyedTable._write

    def failing_write(table, staged_df, mode):
        # Dropping one of a bucket's rows simulates a failure partway through overwriting it.
        original_write(
            table,
            staged_df if stop_after_writing else staged_df.filter("amount = 11"),
            mode,
        )
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(KeyedTable, "_write", failing_write)
        add_ten(keyed)
    reopened_table = warehouse.keyed_table("pairs", KEY_AMOUNT_SCHEMA, "key", buckets=3)
    add_ten(reopened_table)
    assert reopened_table.buckets == 64
    assert_same_rows(
        reopened_table.read(), [("a", 11), ("a", 12), ("b", 13), ("c", 14)]
    )


def test_table_is_rebucketed_only_when_it_outgrows_its_buckets(
    spark, warehouse, monkeypatch
):
    records = [(f"key {i}", i) for i in range(500)]
    table = warehouse.keyed_table("growing", KEY_AMOUNT_SCHEMA, "key", MIN_BUCKETS)
    table.create(create_literal_table(spark, records, KEY_AMOUNT_SCHEMA))
    files_before = set(table.read().inputFiles())
    table.arrange()
    assert set(table.read().inputFiles()) == files_before

    monkeypatch.setattr("quarterbook.sources.keyed_table.BYTES_PER_BUCKET", 500)
    table.arrange()
    reopened_table = warehouse.keyed_table(
        "growing", KEY_AMOUNT_SCHEMA, "key", MIN_BUCKETS
    )
    assert reopened_table.buckets >= 2 * MIN_BUCKETS
    reopened_table.upsert(
        create_literal_table(spark, [("key 0",)], "key STRING"),
        create_literal_table(spark, [], KEY_AMOUNT_SCHEMA),
    )
    assert_same_rows(reopened_table.read(), records[1:])
