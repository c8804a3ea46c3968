"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact verification and union-find.

Candidate pairs are never materialized. Documents with identical shingle sets collapse into one node. Overlapping
buckets are assigned to the same logical partition (``home``), so each text is shuffled about once instead of once
per band, and large partitions are split into tiles. Tasks verify links within tiles against the full shingle sets
and emit only a spanning forest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from quarterbook.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    records,
)
from quarterbook.llm.minhash import ShingleSets, compute_band_keys
from quarterbook.llm.near_links import find_verified_links
from quarterbook.llm.texts import (
    Columns,
    Texts,
    clean_text,
    map_batches,
    row_key,
    iter_text_slices,
    with_text_fields,
)
from quarterbook.llm.union_find import find_connected_components
from quarterbook.operators.frames import salted_join
from quarterbook.sources.scratch import spill

# Fixed load each member adds to a tile on top of its shingle count; this bounds the number of members per tile.
_MEMBER_LOAD = 256

# In a ring of at most this many tiles, every pair of tiles is adjacent.
_CLOSED_RING_MIN_TILES = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity s shares no bucket with a probability of about (1 - s ** band_rows) ** bands. With the
    defaults, that is five in a million at the threshold and under one in ten million at 80% or above.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4
    tile_load: int = 2**19


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Documents are linked if the Jaccard similarity of their full-text shingle sets reaches the threshold.
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if it equals the row's id.
    A text with no words is never linked. Rows with duplicate ids are each evaluated on their own text.
    ``component_id`` is null only if every id in the component is null.
    """
    components = _with_component_keys(docs, similarity)
    doc_id = col("row_key.doc_id")
    component_id = col("leader.doc_id")
    return components.select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per component, with all its columns, chosen from those with the smallest ``doc_id``."""
    leader_keys = (
        _with_component_keys(docs, similarity)
        .filter("row_key = leader")
        .select("row_key")
        .distinct()
    )
    keyed_docs = docs.select(row_key().alias("row_key"), struct("*").alias("document"))
    return (
        keyed_docs.dropDuplicates(["row_key"])
        .join(leader_keys, "row_key")
        .select("document.*")
    )


def _with_component_keys(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``row_key``, ``n_shingles`` and ``leader``, the smallest ``row_key`` in its component."""
    texts = docs.select(row_key().alias("row_key"), clean_text().alias("text"))
    sketches = spill(_compute_sketches(texts, similarity))
    by_fingerprint = sketches.filter("n_shingles > 0").groupBy(
        "fingerprint", "n_shingles"
    )
    distinct_sets = by_fingerprint.agg(
        _min_row_key("row_key").alias("row_key"), any_value("buckets").alias("buckets")
    )
    nodes = spill(distinct_sets.withColumn("node", monotonically_increasing_id()))

    groups = _find_linked_groups(_partition_buckets(nodes), texts, similarity)
    linked_nodes = spill(
        groups.join(nodes.select("node", "fingerprint", "row_key"), "node")
    )
    group_leaders = linked_nodes.groupBy("group").agg(
        _min_row_key("row_key").alias("leader")
    )
    linked_leaders = salted_join(
        linked_nodes, group_leaders, "group", spread_by="node"
    ).select("fingerprint", "leader")
    leader_or_self = coalesce("leader", "row_key").alias("leader")
    leaders = nodes.join(linked_leaders, "fingerprint", "left").select(
        "fingerprint", leader_or_self
    )
    rows = salted_join(
        sketches.drop("buckets"),
        leaders,
        "fingerprint",
        spread_by="row_key",
        how="left",
    )
    return rows.select("row_key", "n_shingles", leader_or_self)


def _min_row_key(key: str) -> Column:
    """Aggregate to the smallest row key, ordering null ids last."""
    return F.min(struct(col(key)["doc_id"].isNull(), key))[key]


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: Texts) -> Columns:
        shingle_sets = ShingleSets.of(batch, similarity.shingle_words)
        band_keys = compute_band_keys(
            shingle_sets.signatures(similarity.bands * similarity.band_rows),
            similarity.band_rows,
        )
        return {
            "n_shingles": shingle_sets.sizes,
            "fingerprint": to_binary_array(
                shingle_sets.fingerprints().ravel(), 2 * np.arange(len(batch) + 1)
            ),
            "buckets": to_list_array(
                band_keys[shingle_sets.sizes > 0].ravel(),
                sizes_to_offsets((shingle_sets.sizes > 0) * similarity.bands),
            ),
        }

    schema = "n_shingles long, fingerprint binary, buckets array<long>"
    return with_text_fields(texts, sketch_batch, schema).drop("text")


def _partition_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per partition (``home``) and ``node``, with the node's shared ``buckets`` in that partition.

    A bucket's partition key is the lowest node that any of its members shares a bucket with. Any key would be
    correct because buckets are never split; this one co-locates the buckets of a group of near duplicates.
    """
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("node").alias("lowest"), count("*").alias("count")
    )
    shared_buckets = spill(bucket_stats.filter("count > 1"))
    shared_entries = salted_join(
        entries, shared_buckets, "bucket", spread_by="node", sizes=shared_buckets
    )
    node_stats = shared_entries.groupBy("node").agg(
        F.min("lowest").alias("lowest"),
        F.sum("count").alias("neighbours"),
        collect_list("bucket").alias("buckets"),
    )
    entries = spill(node_stats).select(
        "node", "lowest", "neighbours", explode("buckets").alias("bucket")
    )

    bucket_partitions = entries.groupBy("bucket").agg(F.min("lowest").alias("home"))
    assigned_entries = salted_join(
        entries.drop("lowest"),
        bucket_partitions,
        "bucket",
        spread_by="node",
        sizes=shared_buckets,
    )
    members = assigned_entries.groupBy("node", "home", "neighbours").agg(
        collect_list("bucket").alias("buckets")
    )
    return members.join(nodes.select("node", "row_key", "n_shingles"), "node")


def _find_linked_groups(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected component (``group``) of every ``node`` that has a link.

    The first pass compares each tile with the next one in a ring and with the member that has the most neighbours,
    which is likely the original. This fully resolves small partitions and, at linear cost, merges most of a large
    group of near duplicates. In large partitions, a second pass compares all tiles with the members that could
    still have a link but are outside the largest group. No required pair is skipped, because two members of the
    largest group are already connected.
    """
    with_load = members.withColumn(
        "load", least(col("n_shingles") + _MEMBER_LOAD, lit(similarity.tile_load))
    )
    members = spill(
        with_load.join(texts, "row_key")
        .dropDuplicates(["home", "node"])
        .drop("row_key")
    )
    partition_stats = spill(_compute_partition_stats(members, similarity))
    groups = spill(
        find_connected_components(
            spill(
                _confirm(
                    _build_ring_comparisons(_assign_tiles(members, partition_stats)),
                    similarity,
                )
            )
        )
    )

    large_partitions = partition_stats.filter(col("tiles") > _CLOSED_RING_MIN_TILES)
    if large_partitions.isEmpty():
        return groups
    candidates = _prune_unmatchable_members(
        _assign_tiles(members, large_partitions).drop("tile", "tiles"), similarity
    )
    grouped_candidates = spill(
        candidates.join(groups, "node", "left").withColumn(
            "group", coalesce("group", "node")
        )
    )
    residual_links = spill(
        _confirm(
            _build_residual_comparisons(grouped_candidates, similarity), similarity
        )
    )
    return find_connected_components(groups.toDF("one", "other").union(residual_links))


def _build_ring_comparisons(tiled_members: DataFrame) -> DataFrame:
    """Assign each member to the comparison blocks of its own tile and the next, and the ``centre`` node to all.

    A partition with at most two tiles needs only one block.
    """
    block_ids = expr("""CASE WHEN tiles <= 2 THEN array(0)
                WHEN node = centre THEN sequence(0, tiles - 1)
                ELSE array(tile, (tile + 1) % tiles) END""")
    probes = tiled_members.withColumns(
        {"visit": lit(0), "seeks": lit(True), "group": col("node")}
    )
    return probes.withColumn("tile", explode(block_ids))


def _build_residual_comparisons(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair every tile of a partition with every batch (``visit``) of the members outside its largest group."""
    group_loads = members.groupBy("home", "group").agg(F.sum("load").alias("load"))
    partition_stats = group_loads.groupBy("home").agg(
        F.max(struct("load", "group"))["group"].alias("largest"),
        ceil(F.sum("load") / similarity.tile_load).alias("tiles"),
        ceil((F.sum("load") - F.max("load")) / similarity.tile_load).alias("visits"),
    )
    tiled_members = spill(_assign_tiles(members, partition_stats.filter("visits > 0")))
    probes = tiled_members.filter("group != largest").withColumns(
        {"visit": _hash_partition_id("visits"), "seeks": lit(True)}
    )
    targets = tiled_members.withColumn("seeks", lit(False)).withColumn(
        "visit", _explode_partition_ids("visits")
    )
    return probes.withColumn("tile", _explode_partition_ids("tiles")).unionByName(
        targets
    )


def _prune_unmatchable_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that cannot reach the threshold because too many of their shingles are unique to them.

    This avoids pairwise comparison of millions of documents that only share a passage.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                shingle_sets = ShingleSets.of(texts, similarity.shingle_words)
                key_columns = {
                    name: np.repeat(
                        batch[name][row_slice].to_numpy(), shingle_sets.sizes
                    )
                    for name in ("home", "node")
                }
                yield {**key_columns, "shingle": shingle_sets.hashes.view(np.int64)}

    members = spill(members)
    shingles = map_batches(
        members.select("home", "node", "text"),
        explode_shingles,
        "home long, node long, shingle long",
    )
    node_ranges = shingles.groupBy("home", "shingle").agg(
        F.min("node").alias("node"), F.max("node").alias("last_node")
    )
    unique_counts = (
        node_ranges.filter("node = last_node")
        .groupBy("home", "node")
        .agg(count("*").alias("private"))
    )
    with_counts = members.join(unique_counts, ["home", "node"], "left").fillna(
        {"private": 0}
    )
    return with_counts.filter(
        100 * col("private") <= (100 - similarity.percent) * col("n_shingles")
    ).drop("private")


def _compute_partition_stats(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    return members.groupBy("home").agg(
        ceil(F.sum("load") / similarity.tile_load).alias("tiles"),
        F.max(struct("neighbours", "node"))["node"].alias("centre"),
    )


def _assign_tiles(members: DataFrame, partition_stats: DataFrame) -> DataFrame:
    return salted_join(members, partition_stats, "home", spread_by="node").withColumn(
        "tile", _hash_partition_id("tiles")
    )


def _hash_partition_id(count_col: str) -> Column:
    return pmod(xxhash64("node", lit(count_col)), col(count_col))


def _explode_partition_ids(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _confirm(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the verified links (``one``, ``other``) of the probe members (``seeks``) in each comparison block."""
    block_keys = ["home", "tile", "visit"]

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, rows in groupby(records(batches), itemgetter(*block_keys)):
            fields = map(itemgetter("node", "group", "seeks", "buckets", "text"), rows)
            nodes, groups, is_probe, buckets, texts = map(
                list, zip(*fields, strict=True)
            )
            shingle_sets = ShingleSets.of(Texts.of(texts), similarity.shingle_words)
            if links := list(
                find_verified_links(
                    shingle_sets,
                    buckets,
                    np.array(groups),
                    sum(is_probe),
                    similarity.percent,
                )
            ):
                yield {
                    "one": [nodes[src] for src, _ in links],
                    "other": [nodes[dst] for _, dst in links],
                }

    repartitioned = members.select(
        *block_keys, "node", "group", "seeks", "buckets", "text"
    ).repartition(*block_keys)
    return map_batches(
        repartitioned.sortWithinPartitions(*block_keys, desc("seeks"), "node"),
        find_links,
        "one long, other long",
    )
