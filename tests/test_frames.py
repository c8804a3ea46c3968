"""Test that distributed and skew-resistant operators match their naive equivalents."""

import random
import statistics

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from quarterbook.operators import frames, standings
from quarterbook.session import sql_settings
from quarterbook.sources.tables import create_literal_table
from tests.builders import make_mart_df
from tests.compare import assert_same_rows, rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable partition coalescing and auto-broadcast joins so the small test data spans multiple partitions."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with sql_settings(spark, settings):
        yield


def test_global_row_number_is_consecutive_across_partitions(spark):
    numbered_df = frames.add_global_row_number(
        spark.range(1000).repartition(5), [desc("id")]
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert rows(numbered_df) == [(1000 - row_no, row_no) for row_no in range(1, 1001)]


def test_group_medians_are_exact(spark):
    groups = {
        size: [random.Random(size * 1000 + n).random() for n in range(size)]
        for size in (1, 2, 3, 500, 501)
    }
    df = create_literal_table(
        spark, [(key, x) for key, xs in groups.items() for x in xs], "key INT, x DOUBLE"
    )
    medians_df = frames.compute_group_medians(
        frames.add_global_row_number(df, ["key", "x"]), ["key"], "x"
    )
    expected = [(key, key, statistics.median(xs)) for key, xs in groups.items()]
    assert_same_rows(medians_df.select("key", "size", "median"), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, how):
    skewed_df = spark.range(3000).withColumn(
        "key", when(col("id") < 2000, 0).otherwise(col("id"))
    )
    lookup_df = create_literal_table(
        spark,
        [(0, "x"), (0, "y"), (2500, "z"), (-1, "unmatched")],
        "key BIGINT, label STRING",
    )
    joined_df = frames.salted_join(
        skewed_df, lookup_df, "key", spread_by="id", how=how, rows_per_slice=100
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert (
        len(
            {
                partition_id
                for key, partition_id in rows(
                    joined_df.select("key", spark_partition_id())
                )
                if key == 0
            }
        )
        > 4
    )


def test_ties_share_a_rank_across_partitions_and_salt_buckets(spark):
    margins = [0.5] * 3 + [0.0] * 100 + [-0.0] * 100 + [-0.25]
    records = [
        {
            "company_id": f"C{i}",
            "strategy": "differentiation",
            "number": 0,
            "operating_margin": margin,
        }
        for i, margin in enumerate(margins)
    ]
    ranks_df = standings.rank_peer_margins(
        make_mart_df(spark, records), rows_per_slice=16
    )
    expected = [
        (1 + sum(other > margin for other in margins), len(margins), 0.0)
        for margin in margins
    ]
    assert_same_rows(
        ranks_df.select("margin_rank", "peer_count", "peer_median"), expected
    )
