"""Peer groups: the connected components of the graph formed by users' company comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from quarterbook.operators.frames import salted_join
from quarterbook.sources.scratch import materialize, spill

_EDGE_COLUMNS = ("one", "other")


def assign_peer_groups(comparisons: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each registered company with its peer group's id (the smallest member id) and size.

    Comparisons that involve an unregistered company are ignored.
    """
    registered = companies.select("company_id")
    edges = spill(
        _normalize_edges(
            comparisons.select("company_a", "company_b").toDF(*_EDGE_COLUMNS)
        )
    )
    edges = relabel_edges(edges, registered.select("company_id", "company_id"))
    components = connected_components(edges).toDF("company_id", "component")
    members = materialize(
        registered.join(components, "company_id", "left").withColumn(
            "component", coalesce("component", "company_id")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("company_id").alias("group_id"), count("*").alias("group_size")
    )
    return salted_join(members, groups, "component", spread_by="company_id").drop(
        "component"
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` that has an edge (``one``, ``other``) to another with its ``component``'s representative.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration relabels every vertex with its
    lowest-hash neighbour, which shrinks any graph, including long chains, by a constant factor. The number of
    iterations is therefore logarithmic, and each is cheaper than the last. High-degree vertices do not cause skew:
    their neighbours are only aggregated with a minimum, and every join is salted.
    """
    merge_mappings = []
    edges = spill(_normalize_edges(input_edges))
    while not edges.isEmpty():
        mapping = spill(_select_merge_targets(edges, seed=len(merge_mappings)))
        merge_mappings.append(mapping)
        edges = spill(_normalize_edges(relabel_edges(edges, mapping)))

    labels = (merge_mappings.pop() if merge_mappings else edges).toDF(
        "vertex", "component"
    )
    for mapping in reversed(merge_mappings):
        propagated = salted_join(
            mapping,
            labels.toDF("target", "component"),
            "target",
            spread_by="vertex",
            how="left",
        )
        labels = propagated.select(
            "vertex", coalesce("component", "target").alias("component")
        )
    return labels


def relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints using the (old, new) pairs in ``mapping``, dropping edges with an unmapped endpoint."""
    degrees = (
        edges.select(explode(array(*_EDGE_COLUMNS)).alias("vertex"))
        .groupBy("vertex")
        .count()
    )
    for endpoint, other_endpoint in (_EDGE_COLUMNS, _EDGE_COLUMNS[::-1]):
        edges = salted_join(
            edges,
            mapping.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            other_endpoint,
            sizes=degrees.toDF(endpoint, "count"),
        )
    return edges.select(
        *[col(f"new_{endpoint}").alias(endpoint) for endpoint in _EDGE_COLUMNS]
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("one") != col("other"))
    return (
        without_self_loops.select(least(*_EDGE_COLUMNS), greatest(*_EDGE_COLUMNS))
        .toDF(*_EDGE_COLUMNS)
        .distinct()
    )


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(
            xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("target")
        )
        for endpoint in _EDGE_COLUMNS
    ]
    candidates = edges.select(
        least(*hashed_endpoints).alias("offer"),
        explode(array(*_EDGE_COLUMNS)).alias("vertex"),
    )
    return candidates.groupBy("vertex").agg(F.min("offer")["target"].alias("target"))
