"""Tests comparing MaxScore search with brute-force scoring."""

import math
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from quarterbook.llm import search
from quarterbook.sources.tables import create_literal_table

SPARSE_VECTOR_SCHEMA = "vec_id long, terms array<long>, weights array<long>"
WEIGHTS = st.integers(-4, 4) | st.sampled_from([-(2**63), 2**40, 2**63 - 1])
VECTORS = st.dictionaries(st.integers(0, 11), WEIGHTS)


def reference_top_k(query, corpus, k, skip=None):
    def score(vector):
        return min(
            max(
                sum(weight * vector.get(term, 0) for term, weight in query.items()),
                -(2**63),
            ),
            2**63 - 1,
        )

    scored = [
        (vec_id, score(vector)) for vec_id, vector in corpus.items() if vec_id != skip
    ]
    return sorted(scored, key=lambda hit: (-hit[1], hit[0]))[:k]


def build_shard(corpus):
    list_type = pa.list_(pa.int64())
    terms = [list(v) for v in corpus.values()]
    weights = [list(v.values()) for v in corpus.values()]
    columns = {
        "vec_id": list(corpus),
        "terms": pa.array(terms, list_type),
        "weights": pa.array(weights, list_type),
    }
    return search.InvertedIndexShard(pa.table(columns))


def ask(shard, query, k):
    ids, scores = shard.search(
        np.array(list(query), np.int64), np.array(list(query.values()), np.int64), k
    )
    return list(zip(ids.tolist(), scores.tolist(), strict=True))


@settings(max_examples=400, deadline=None)
@given(
    VECTORS,
    st.dictionaries(st.integers(-20, 20), VECTORS, min_size=1),
    st.integers(1, 6),
)
def test_shard_search_is_exact_with_ties_and_negative_or_extreme_weights(
    query, corpus, k
):
    assert ask(build_shard(corpus), query, k) == reference_top_k(query, corpus, k)


def test_non_essential_posting_lists_are_not_fully_scanned():
    rng = random.Random(0)
    corpus = {
        vec_id: {term: rng.randint(1, 3) for term in range(10)}
        for vec_id in range(2000)
    }
    for vec_id in range(0, 2000, 100):
        corpus[vec_id] |= {term: 200 + vec_id for term in range(10, 14)}
    shard = build_shard(corpus)
    query = dict.fromkeys(range(14), 1)
    assert ask(shard, query, 5) == reference_top_k(query, corpus, 5)
    assert shard.postings_read < 0.02 * sum(map(len, corpus.values()))


def test_results_merged_across_shards_and_blocks_match_reference(spark):
    rng = random.Random(1)
    corpus = {
        n: {
            term: rng.randint(-5, 5)
            for term in rng.sample(range(30), rng.randint(0, 9))
        }
        for n in range(200)
    }
    corpus |= dict.fromkeys(range(200, 300), corpus[10])
    rows = [
        (vec_id, list(vector), list(vector.values()))
        for vec_id, vector in corpus.items()
    ]
    vectors_df = create_literal_table(
        spark,
        [*rows, *rows[:20], (None, [1], [1]), (900, [1, 2], [1]), (901, None, None)],
        SPARSE_VECTOR_SCHEMA,
    )
    hits_df = search.search_top_k(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        4,
        exclude_own=True,
        shard_rows=50,
        block_rows=8,
    )
    assert sorted(hits_df.collect()) == [
        (query_id, rank, *hit)
        for query_id in range(0, 300, 10)
        for rank, hit in enumerate(
            reference_top_k(corpus[query_id], corpus, 4, skip=query_id), 1
        )
    ]


def test_invalid_embeddings_are_excluded(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (5, []),
        (6, [3e38]),
    ]
    embeddings_df = create_literal_table(
        spark, rows, "vec_id long, embedding array<float>"
    ).withColumn("terms", lit(1))
    vectors_df = search.quantize(embeddings_df)
    assert sorted(vectors_df.collect()) == [
        (0, [0, 1], [128, -1]),
        (5, [], []),
        (6, [0], [2**63 - 1]),
    ]
    hits_df = search.search_top_k(vectors_df.filter("vec_id = 0"), vectors_df, 5)
    assert sorted(hits_df.collect()) == [
        (0, 1, 6, 2**63 - 1),
        (0, 2, 0, 16385),
        (0, 3, 5, 0),
    ]
    assert (
        search.search_top_k(vectors_df, vectors_df.filter("false"), 5).collect() == []
    )
