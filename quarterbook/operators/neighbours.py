"""Distributed k-nearest-neighbour search over margin profiles, avoiding an all-pairs comparison.

1. Partition the profile space into k-d tree cells of a few hundred companies, using sampled median splits.
2. Within each cell, compute each company's search radius: an upper bound on the distance to its k-th neighbour.
3. Route each company's query down the bounding box hierarchy to the cells within that radius.
4. Score each cell's members against its queries, in slices of bounded size, and keep the top k per company.

Candidate lists are never truncated, so results are exact unless the caller sets an approximation ``slack``.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    avg,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    sqrt,
    when,
    xxhash64,
)

from quarterbook.domain import MARGINS
from quarterbook.functions.ratios import null_if_implausible
from quarterbook.operators.frames import salted_join
from quarterbook.sources.scratch import materialize, spill

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_PEERS = 5
PROFILE_YEARS = 3
CELL_SIZE = 256
SEARCHES_PER_MEMBER = 16

# Each pass splits a cell into at most 2**_LEVELS_PER_PASS child cells, based on about _SAMPLE_SIZE sampled profiles.
_LEVELS_PER_PASS = 6
_SAMPLE_SIZE = 8192
# Allows for floating-point error between the distance to a bounding box and to a point on its surface.
_RADIUS_SAFETY_FACTOR = 1 + 1e-9
# Number of queries scored at a time, small enough for their distance matrix to fit in the CPU cache.
_BLOCK_SIZE = 32

_SPLITS_SCHEMA = "cell BIGINT, axes ARRAY<INT>, cuts ARRAY<DOUBLE>"
_SEARCHES_SCHEMA = (
    "cell BIGINT, company_id STRING, profile ARRAY<DOUBLE>, home BIGINT, reach DOUBLE"
)
_CANDIDATES_SCHEMA = "company_id STRING, peer_id STRING, distance DOUBLE"


def build_margin_profiles(mart: DataFrame, years: int = PROFILE_YEARS) -> DataFrame:
    """Compute each company's yearly mean margins for the ``years`` before the latest, dropping incomplete profiles."""
    # Decimal sums are order-independent, so companies with identical inputs get exactly identical profiles.
    means = [
        avg(null_if_implausible(name).cast("decimal(20, 18)"))
        .cast("double")
        .alias(name)
        for name in MARGINS
    ]
    yearly_means = materialize(mart.groupBy("company_id", "year").agg(*means))
    years_ago = lit(yearly_means.agg(F.max("year")).first()[0]) - col("year")
    features = [
        F.max(when(years_ago == lag, col(name))).alias(f"{name}_{lag}")
        for lag in range(1, years + 1)
        for name in MARGINS
    ]
    return (
        yearly_means.where(years_ago.between(1, years))
        .groupBy("company_id")
        .agg(*features)
        .dropna()
    )


def find_nearest_peers(
    profiles: DataFrame,
    k: int = NUM_PEERS,
    slack: float = 0.0,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Find each company's ``k`` nearest peers by Euclidean distance over all columns except ``company_id``.

    A positive ``slack`` searches fewer cells, and a peer may be up to ``1 + slack`` times as far as the exact one.
    """
    features = [name for name in profiles.columns if name != "company_id"]
    all_points = materialize(
        profiles.select("company_id", array(*features).alias("profile"))
    )
    # Duplicate profiles cannot be split across cells. Only the first k + 1 duplicates can be selected as peers,
    # and the remaining ones all get the first k as their peers.
    duplicate_rank = row_number().over(
        Window.partitionBy("profile").orderBy("company_id")
    )
    eligible_points = all_points.withColumn("copy_no", duplicate_rank).where(
        col("copy_no") <= k + 1
    )
    points, num_passes = _assign_cells(eligible_points, max(cell_size, k + 1))
    duplicate_peers = points.where(col("copy_no") <= k).select(
        "profile", col("company_id").alias("peer_id")
    )
    duplicate_pairs = salted_join(
        all_points.join(points, "company_id", "left_anti"),
        duplicate_peers,
        "profile",
        "company_id",
    )

    def build_queries(members: pd.DataFrame) -> pd.DataFrame:
        queries = members[["cell", "company_id", "profile"]]
        return queries.assign(
            home=members["cell"],
            reach=_kth_neighbour_distance(members, k) * _RADIUS_SAFETY_FACTOR,
        )

    def score_queries(queries: pd.DataFrame) -> pd.DataFrame:
        return _find_nearest_in_cell(queries, k)

    routed_queries = _route_searches(
        _group_by_cell(points).applyInPandas(build_queries, _SEARCHES_SCHEMA),
        points,
        num_passes,
        len(features),
        slack,
    )
    scored_pairs = _group_by_cell(
        _salt_cells(routed_queries, SEARCHES_PER_MEMBER * cell_size), "slice_no"
    ).applyInPandas(score_queries, _CANDIDATES_SCHEMA)
    candidates = scored_pairs.unionByName(
        duplicate_pairs.select("company_id", "peer_id", lit(0.0).alias("distance"))
    )
    peer_rank = row_number().over(
        Window.partitionBy("company_id").orderBy("distance", "peer_id")
    )
    return candidates.select(
        "company_id", peer_rank.alias("peer_no"), "peer_id", "distance"
    ).where(col("peer_no") <= k)


def _group_by_cell(df: DataFrame, *extra_keys: str) -> GroupedData:
    """Group by cell with a fixed partition count, so AQE does not coalesce the small but CPU-heavy partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, "cell", *extra_keys).groupBy(
        "cell", *extra_keys
    )


def _salt_cells(queries: DataFrame, slice_size: int) -> DataFrame:
    """Salt each cell's queries into slices. Members are replicated to every slice, with ``searches`` true in only one."""
    queries = spill(queries)
    query_counts = queries.groupBy("cell").count()
    with_counts = salted_join(
        queries, query_counts, "cell", spread_by="company_id", sizes=query_counts
    )
    num_slices = ceil(col("count") / slice_size)
    salt = pmod(xxhash64("company_id"), num_slices)
    target_slices = when(
        col("home") == col("cell"), sequence(lit(0), num_slices - 1)
    ).otherwise(array(salt))
    salted = with_counts.withColumn("slice_no", explode(target_slices))
    return salted.withColumn("searches", col("slice_no") == salt).drop("count")


def _assign_cells(points: DataFrame, cell_size: int) -> tuple[DataFrame, int]:
    """Split cells until none exceeds twice ``cell_size``. Each pass appends ``_LEVELS_PER_PASS`` bits to the cell IDs."""

    def compute_splits(sample: pd.DataFrame) -> pd.DataFrame:
        depth = min(
            _LEVELS_PER_PASS, int(np.ceil(np.log2(sample["count"].iloc[0] / cell_size)))
        )
        axes, thresholds = _compute_median_splits(np.stack(sample["profile"]), depth)
        return pd.DataFrame(
            {"cell": [sample["cell"].iloc[0]], "axes": [axes], "cuts": [thresholds]}
        )

    def select_child(node: Column, _: Column) -> Column:
        above_threshold = get("profile", get("axes", node)) > get("cuts", node)
        return node * 2 + coalesce(above_threshold.cast("int"), lit(0))

    leaf_index = (
        aggregate(array_repeat(lit(0), _LEVELS_PER_PASS), lit(1), select_child)
        - 2**_LEVELS_PER_PASS
    )
    points = spill(points.withColumn("cell", lit(0).cast("long")))
    num_passes = 0
    while True:
        oversized_cells = (
            points.groupBy("cell").count().where(col("count") > 2 * cell_size)
        )
        if oversized_cells.isEmpty():
            return points, num_passes
        # The sample is only used to choose the splits, which are then applied to every company.
        is_sampled = (
            pmod(xxhash64("company_id", lit(num_passes)), "count") < _SAMPLE_SIZE
        )
        sample = points.join(spill(oversized_cells), "cell").where(is_sampled)
        splits = spill(
            sample.groupBy("cell").applyInPandas(compute_splits, _SPLITS_SCHEMA)
        )
        reassigned = points.join(splits, "cell", "left").withColumn(
            "cell", col("cell") * 2**_LEVELS_PER_PASS + leaf_index
        )
        points = spill(reassigned.drop("axes", "cuts"))
        num_passes += 1


def _route_searches(
    queries: DataFrame,
    points: DataFrame,
    num_passes: int,
    num_dimensions: int,
    slack: float,
) -> DataFrame:
    """Return one row per query and cell whose bounding box is within the search radius, pruning level by level."""
    coordinates = {f"x{axis}": col("profile")[axis] for axis in range(num_dimensions)}
    bounds = [
        expr(f"{agg}({x}) AS {agg}_{x}") for x in coordinates for agg in ("min", "max")
    ]
    squared_distance_sql = " + ".join(
        f"pow(greatest(min_{x} - {x}, {x} - max_{x}, 0D), 2)" for x in coordinates
    )
    within_radius = sqrt(expr(squared_distance_sql)) * (1 + slack) <= col("reach")
    routed = queries.withColumns(
        {**coordinates, "cell": shiftright("cell", _LEVELS_PER_PASS * num_passes)}
    )
    for remaining_passes in reversed(range(num_passes)):
        child_cells = points.withColumns(coordinates).groupBy(
            shiftright("cell", _LEVELS_PER_PASS * remaining_passes).alias("child")
        )
        bounding_boxes = spill(
            child_cells.agg(*bounds).withColumn(
                "cell", shiftright("child", _LEVELS_PER_PASS)
            )
        )
        matched = routed.join(bounding_boxes, "cell").where(within_radius)
        routed = matched.withColumn("cell", col("child")).select(*routed.columns)
    return routed.drop(*coordinates)


def _compute_median_splits(
    sample: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split axis and threshold of each k-d tree node in heap order. Unused nodes route all points left."""
    axes = np.zeros(2**_LEVELS_PER_PASS, np.int32)
    thresholds = np.full(2**_LEVELS_PER_PASS, np.inf)
    points_by_node = {1: sample}
    for node in range(1, 2**depth):
        points = points_by_node.pop(node)
        if len(points) and np.ptp(points, axis=0).any():
            axes[node] = np.where(
                np.ptp(points, axis=0) > 0, points.var(axis=0), -1
            ).argmax()
            values = points[:, axes[node]]
            thresholds[node] = min(
                np.median(values), values[values < values.max()].max()
            )
        above_threshold = points[:, axes[node]] > thresholds[node]
        points_by_node[2 * node], points_by_node[2 * node + 1] = (
            points[~above_threshold],
            points[above_threshold],
        )
    return axes, thresholds


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(np.subtract.outer(x, y) ** 2 for x, y in zip(left.T, right.T, strict=True))
    )


def _kth_neighbour_distance(members: pd.DataFrame, k: int) -> np.ndarray:
    if len(members) <= k:
        return np.full(len(members), np.inf)
    points = np.stack(members["profile"])
    return np.partition(_pairwise_distances(points, points), k, axis=1)[:, k]


def _find_nearest_in_cell(queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Find each query's ``k`` nearest cell members (rows whose ``home`` is this cell) within its search radius."""
    queries = queries.sort_values("company_id")
    ids = queries["company_id"].to_numpy()
    radii = np.where(queries["searches"], queries["reach"], -1)
    points = np.stack(queries["profile"])
    member_indices = np.flatnonzero(queries["home"] == queries["cell"])
    member_points = np.asfortranarray(points[member_indices])
    matches = []
    for start in range(0, len(ids), _BLOCK_SIZE):
        distances = _pairwise_distances(
            points[start : start + _BLOCK_SIZE], member_points
        )
        row, column = (distances <= radii[start : start + _BLOCK_SIZE, None]).nonzero()
        matches.append((row + start, member_indices[column], distances[row, column]))
    query_idx, peer_idx, distance = map(np.concatenate, zip(*matches, strict=True))
    pairs = pd.DataFrame(
        {"visitor": query_idx, "member": peer_idx, "distance": distance}
    )[query_idx != peer_idx]
    top_k = pairs.sort_values("distance", kind="stable").groupby("visitor").head(k)
    return top_k[["distance"]].assign(
        company_id=ids[top_k["visitor"]], peer_id=ids[top_k["member"]]
    )
