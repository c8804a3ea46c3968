"""Tests that queries with shuffles return the same rows after executor loss."""

from collections import Counter

import pytest

from quarterbook.llm import queries
from tests.llm.awkward import write_edge_case_corpus

SHUFFLE_QUERIES = [
    queries.nearest_vectors,
    queries.archive_round_trip,
    queries.packed_pieces,
    queries.language_model_scores,
    queries.personal_data,
    queries.near_duplicate_groups,
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    return write_edge_case_corpus(spark, tmp_path_factory.mktemp("awkward"))


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as Spark does when their executors are lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in java_context.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize("query", SHUFFLE_QUERIES)
def test_recomputed_stages_return_same_rows(spark, corpus, query):
    result_df = query(spark, corpus)
    expected = Counter(result_df.collect())
    simulate_executor_loss(spark)
    assert expected and Counter(result_df.collect()) == expected
