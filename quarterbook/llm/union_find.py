"""Distributed union-find for graphs whose edges do not fit on one machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from quarterbook.llm.texts import Columns, map_batches
from quarterbook.operators.frames import salted_join
from quarterbook.sources.scratch import spill

LINKS_PER_TASK = 2**20


def find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union each ``src[i]`` with ``dst[i]`` and return the root of every node: the smallest member of its set."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        unmerged = parents[src] != parents[dst]
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
    return parents


def find_connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edges (``one``, ``other``) with ``group``, a representative node of its component.

    In each iteration, every task runs union-find on its local edges and emits a root for each of its nodes. A node
    is assigned to its lowest-ranked root, and only the edges between its roots go on to the next iteration. Ranks
    come from a hash that is reseeded every iteration, so that long chains also shrink by a constant factor. Edges
    are partitioned by both endpoints, which avoids skew from high-degree nodes.
    """
    assignments = []
    while True:
        forests_df = _run_local_union_find(edges, len(assignments), links_per_task)
        roots_df = spill(
            forests_df.groupBy("node").agg(
                sort_array(collect_set("root"))["node"].alias("roots")
            )
        )
        assignments.append(roots_df.select("node", col("roots")[0].alias("group")))
        edges = roots_df.selectExpr(
            "roots[0] AS one", "explode(roots) AS other"
        ).filter("one != other")
        num_edges = edges.count()
        if not num_edges:
            break
        edges = edges.distinct().repartition(math.ceil(num_edges / links_per_task))

    labels_df = assignments.pop()
    for previous_df in reversed(assignments):
        joined_df = salted_join(
            previous_df,
            labels_df.toDF("group", "later"),
            "group",
            spread_by="node",
            how="left",
        )
        labels_df = joined_df.select("node", coalesce("later", "group").alias("group"))
    return labels_df


def _run_local_union_find(
    edges: DataFrame, seed: int, links_per_task: int
) -> DataFrame:
    def build_forest(batches: list[pa.RecordBatch]) -> Columns:
        src, dst, src_hash, dst_hash = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        nodes, first_indices, inverse = np.unique(
            np.append(src, dst), return_index=True, return_inverse=True
        )
        hash_order = np.argsort(
            np.append(src_hash, dst_hash)[first_indices], kind="stable"
        )
        roots = find_roots(len(nodes), *np.split(np.argsort(hash_order)[inverse], 2))
        return {"node": nodes[hash_order], "root": nodes[hash_order][roots]}

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield build_forest(buffer)
                buffer = []
        if buffer:
            yield build_forest(buffer)

    # Sort so that a retried task builds the same forests regardless of the order in which its edges arrive.
    sorted_df = edges.select(
        col("one").cast("long"), col("other").cast("long")
    ).sortWithinPartitions("one", "other")
    hashed_df = sorted_df.select(
        "*",
        *[xxhash64(lit(seed), end).alias(f"{end}_draw") for end in sorted_df.columns],
    )
    ranked_root = struct(
        xxhash64(lit(seed), "root").alias("draw"), col("root").alias("node")
    )
    return map_batches(hashed_df, process_partition, "node long, root long").withColumn(
        "root", ranked_root
    )
