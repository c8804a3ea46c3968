"""Exact top-k inner product search using MaxScore (Turtle and Flood, 1995).

The corpus is hash-partitioned into shards and the queries into blocks, both of bounded size. Each task builds an
inverted index for one shard and searches it with one query block; a window function then merges the per-shard
results. Vectors are sparse with signed integer weights, so scores and ties are exact.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from quarterbook.llm.arrays import locate, find_run_offsets, take
from quarterbook.llm.workers import prepare_workers
from quarterbook.sources.scratch import spill

_INT64_INFO = np.iinfo(np.int64)
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert dense ``embedding`` vectors to ``vec_id``, ``terms`` (positions) and ``weights`` (floor(scale * x)).

    Null vectors and vectors with a null or non-finite component are dropped. Weights saturate at 64 bits.
    """
    values = col("embedding").cast("array<double>")
    finite_df = embeddings.filter(forall(values, lambda x: F.abs(x) < math.inf))
    return finite_df.select(
        "vec_id",
        transform(values, lambda _, position: position).alias("terms"),
        transform(values, lambda x: floor(x * scale)).alias("weights"),
    )


def search_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_own: bool = False,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id``, distinct integer ``terms`` and ``weights`` of the same length; rows with a null in
    any of these are ignored. Vectors with no term in common score 0, and ties are broken by the smaller id. Rows are
    deduplicated by id, keeping the maximum vector. ``exclude_own`` excludes matches with the query's own id.
    Scores saturate at 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    prepare_workers(corpus.sparkSession)
    queries = _deduplicate_vectors(queries)
    corpus = _deduplicate_vectors(corpus)
    n_blocks = math.ceil(queries.count() / block_rows) or 1
    n_shards = math.ceil(corpus.count() / shard_rows) or 1
    query_blocks = queries.withColumn("block", _hash_partition_id(n_blocks)).withColumn(
        "shard", _explode_partition_ids(n_shards)
    )
    corpus_shards = corpus.withColumn(
        "block", _explode_partition_ids(n_blocks)
    ).withColumn("shard", _hash_partition_id(n_shards))

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = (
            _search_block(block, InvertedIndexShard(shard), k, exclude_own)
            if len(block) and len(shard)
            else []
        )
        return pa.Table.from_batches(hits, _HITS_SCHEMA)

    cogrouped = query_blocks.groupBy("block", "shard").cogroup(
        corpus_shards.groupBy("block", "shard")
    )
    hits = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class InvertedIndexShard:
    """An inverted index over one shard. Posting lists reference vectors by position in the sorted ``ids`` array."""

    def __init__(self, vectors: pa.Table):
        vectors = vectors.sort_by("vec_id").combine_chunks()
        self.ids = vectors["vec_id"].to_numpy()
        self.postings_read = 0
        terms = pc.list_flatten(vectors["terms"]).to_numpy()
        term_order = np.argsort(terms, kind="stable")
        positions = pc.list_parent_indices(vectors["terms"]).to_numpy()[term_order]
        weights = pc.list_flatten(vectors["weights"]).to_numpy()[term_order]
        starts = find_run_offsets(terms[term_order])[:-1]
        self._terms = terms[term_order][starts]
        self._lists = list(
            zip(
                np.split(positions, starts[1:]),
                np.split(weights, starts[1:]),
                strict=True,
            )
        )
        self._extremes = np.stack(
            [np.minimum.reduceat(weights, starts), np.maximum.reduceat(weights, starts)]
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors for one query, in descending score order."""
        list_ids, query_weights, upper_bounds = self._by_falling_bound(terms, weights)
        # max_remaining[i] is an upper bound on what terms i and later can add to any score.
        max_remaining = np.append(np.cumsum(upper_bounds[::-1])[::-1], 0)
        scores = np.zeros(len(self.ids), query_weights.dtype)

        # A term is essential if a vector that matches none of the earlier terms could still reach the top k.
        n_processed, threshold = 0, _INT64_INFO.min
        while n_processed < (
            n_essential := np.count_nonzero(max_remaining[:-1] >= threshold)
        ):
            end = min(4 * n_processed + 4, n_essential)
            for list_id, query_weight in zip(
                list_ids[n_processed:end], query_weights[n_processed:end], strict=True
            ):
                self._traverse(list_id, query_weight, scores)
            n_processed = end
            threshold = max(
                threshold,
                self._threshold(
                    scores, list_ids[n_processed:], query_weights[n_processed:], k
                ),
            )

        candidates = np.arange(len(self.ids))
        for term_idx in range(n_processed, len(list_ids) + 1):
            if threshold > _INT64_INFO.min:
                competitive = np.flatnonzero(
                    scores >= threshold - max_remaining[term_idx]
                )
                candidates = candidates[competitive]
                scores = scores[competitive]
            if term_idx < len(list_ids):
                scores = scores + self._probe(
                    list_ids[term_idx],
                    query_weights[term_idx],
                    candidates,
                    scores.dtype,
                )
        scores = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        top_k = np.argsort(~scores, kind="stable")[:k]
        return self.ids[candidates[top_k]], scores[top_k]

    def _by_falling_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query's posting list ids, weights and score upper bounds, sorted by descending bound.

        Weights and bounds fall back to Python integers if int64 could overflow.
        """
        list_ids = locate(self._terms, terms)
        contributes = (list_ids >= 0) & (weights != 0)
        list_ids, query_weights, weight_ranges = (
            list_ids[contributes],
            weights[contributes],
            self._extremes[:, list_ids[contributes]],
        )
        if np.abs(weight_ranges * query_weights.astype(float)).sum() >= 2.0**61:
            query_weights = query_weights.astype(object)
            weight_ranges = weight_ranges.astype(object)
        upper_bounds = (weight_ranges * query_weights).max(axis=0, initial=0)
        order = np.argsort(-upper_bounds, kind="stable")
        return list_ids[order], query_weights[order], upper_bounds[order]

    def _threshold(
        self,
        scores: np.ndarray,
        list_ids: np.ndarray,
        query_weights: np.ndarray,
        k: int,
    ) -> int:
        """Return a lower bound on the k-th best score: the minimum full score among the current top ``k`` vectors."""
        if len(scores) < k:
            return _INT64_INFO.min
        top_k = np.argpartition(scores, -k)[-k:]
        remaining_scores = (
            self._probe(*term, top_k, scores.dtype)
            for term in zip(list_ids, query_weights, strict=True)
        )
        return min(int(sum(remaining_scores, scores[top_k]).min()), _INT64_INFO.max)

    def _traverse(self, list_id: int, query_weight: int, scores: np.ndarray) -> None:
        positions, weights = self._lists[list_id]
        self.postings_read += len(positions)
        indexer = slice(None) if len(positions) == len(scores) else positions
        scores[indexer] += weights.astype(scores.dtype, copy=False) * query_weight

    def _probe(
        self, list_id: int, query_weight: int, candidates: np.ndarray, dtype: np.dtype
    ) -> np.ndarray:
        positions, weights = self._lists[list_id]
        self.postings_read += len(candidates)
        candidate_weights = (
            weights[candidates]
            if len(positions) == len(self.ids)
            else take(weights, locate(positions, candidates))
        )
        return candidate_weights.astype(dtype, copy=False) * query_weight


def _search_block(
    block: pa.Table, shard: InvertedIndexShard, k: int, exclude_own: bool
) -> Iterator[pa.RecordBatch]:
    for query_id, terms, weights in zip(
        block["vec_id"].to_pylist(), block["terms"], block["weights"], strict=True
    ):
        ids, scores = shard.search(
            terms.values.to_numpy(), weights.values.to_numpy(), k + exclude_own
        )
        top_k = np.flatnonzero((ids != query_id) | (not exclude_own))[:k]
        yield pa.record_batch(
            [np.full(len(top_k), query_id), ids[top_k], scores[top_k]], _HITS_SCHEMA
        )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    is_well_formed = "vec_id IS NOT NULL AND array_size(terms) = array_size(weights)"
    has_no_nulls = "NOT exists(terms, term -> term IS NULL) AND NOT exists(weights, weight -> weight IS NULL)"
    vector = struct(
        *[col(name).cast("array<long>").alias(name) for name in ("terms", "weights")]
    )
    grouped = (
        vectors.filter(is_well_formed)
        .filter(has_no_nulls)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
    )
    return spill(
        grouped.agg(F.max(vector).alias("vector")).select("vec_id", "vector.*")
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))
