"""Test that joins avoid partition skew when one key holds a third of the rows and AQE and auto-broadcast are disabled."""

import pytest
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    spark_partition_id,
    upper,
)

from quarterbook.operators import graph
from quarterbook.plans import steps
from quarterbook.session import sql_settings
from quarterbook.sources.keyed_table import exclude_keys
from quarterbook.sources.tables import create_literal_table
from tests.compare import assert_same_rows

NUM_ROWS = 360_000
NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    with sql_settings(spark, NO_BROADCAST_OR_AQE_CONF):
        yield spark.range(NUM_ROWS).selectExpr(
            "IF(id % 3 = 0, 'hot', concat('key', id % 3000)) AS key", "id"
        )


def assert_no_skew(joined_df, expected_count):
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == expected_count
    assert max(partition_sizes) < NUM_ROWS / 5


def test_exclude_keys_avoids_skew(spark, skewed):
    excluded_keys_df = create_literal_table(spark, [("key1",), ("key2",)], "key STRING")
    assert_no_skew(
        exclude_keys(skewed, excluded_keys_df, "key"), NUM_ROWS - 2 * NUM_ROWS // 3000
    )


@pytest.mark.parametrize("ends", [("one", "other"), ("other", "one")])
def test_relabel_edges_avoids_skew_on_high_degree_vertex(skewed, ends):
    edges_df = skewed.select("key", col("id").cast("string")).toDF(*ends)
    mapping_df = (
        edges_df.select(explode(array(*ends)).alias("old"))
        .distinct()
        .withColumn("new", upper("old"))
    )
    assert_no_skew(graph.relabel_edges(edges_df, mapping_df), NUM_ROWS)


def test_series_label_avoids_skew_on_frequently_fetched_series(spark, skewed, tmp_path):
    body_col = lit('{"observations": [{"date": "2015-01-01", "value": "1"}]}').alias(
        "body"
    )
    documents_df = skewed.toDF("series_id", "document_id").select("*", body_col)
    documents_df.write.parquet(str(tmp_path / "series_documents.parquet"))
    registry_df = documents_df.select(
        "series_id", expr("left(series_id, 3) AS series_label")
    ).distinct()
    registry_df.write.parquet(str(tmp_path / "series_registry.parquet"))
    labelled_df = steps.series_label(spark, str(tmp_path))
    assert_no_skew(labelled_df, NUM_ROWS)
    assert_same_rows(
        labelled_df.groupBy("series_label").count(),
        [("hot", NUM_ROWS // 3), ("key", 2 * NUM_ROWS // 3)],
    )
