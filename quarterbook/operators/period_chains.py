"""Derive unreported quarters by adding and subtracting reported periods.

Each reported period is a graph edge between two boundaries: its first day and the day after its last. Traversing
an edge forwards adds its value and traversing it backwards subtracts it, so any path gives the flow between its
endpoints.
"""

import sys
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, date_from_unix_date, expr

from quarterbook.domain import FLOW_METRICS, PERIOD_DAY_RANGES

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SHORTEST, _LONGEST = (days + 1 for days in PERIOD_DAY_RANGES["quarter"])
_IMPLIED_QUARTERS_SCHEMA = (
    "company_id STRING, metric STRING, opens INT, closes INT, links INT, value DOUBLE"
)
_IMPLIED_QUARTERS_ARROW_TYPES = (pa.int32(), pa.int32(), pa.int32(), pa.float64())


def derive_chained_quarters(resolved_facts: DataFrame) -> DataFrame:
    """Return every quarter-length period that is not reported directly but can be derived from reported periods.

    ``links`` is the length of the shortest path and ``value`` is its total, or the minimum if several disagree.
    Spark collects the edges for each company and metric, at most four per calendar quarter. A path can span the
    whole history, so the search runs inside the task rather than as one join per edge.
    """
    edge = expr(
        "struct(unix_date(period_start) AS opens, unix_date(period_end) + 1 AS closes, value)"
    )
    flows = resolved_facts.filter(
        col("metric").isin(*FLOW_METRICS) & col("period_type").isin(*PERIOD_DAY_RANGES)
    )
    histories = flows.groupBy("company_id", "metric").agg(
        collect_list(edge).alias("links")
    )
    edge_arrays = histories.select(
        "company_id", "metric", "links.opens", "links.closes", "links.value"
    )
    return edge_arrays.mapInArrow(
        _search_history_batches, _IMPLIED_QUARTERS_SCHEMA
    ).select(
        "company_id",
        "metric",
        date_from_unix_date("opens").alias("period_start"),
        date_from_unix_date(col("closes") - 1).alias("period_end"),
        "links",
        "value",
    )


def _search_history_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        histories = zip(
            *(
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("opens", "closes", "value")
            )
        )
        implied_quarters = [
            (row_index, *quarter)
            for row_index, columns in enumerate(histories)
            for quarter in _find_implied_quarters(
                zip(*(column.tolist() for column in columns))
            )
        ]
        if implied_quarters:
            row_indices, *fields = zip(*implied_quarters)
            keys = batch.select(["company_id", "metric"]).take(pa.array(row_indices))
            arrays = [
                pa.array(field, arrow_type)
                for field, arrow_type in zip(fields, _IMPLIED_QUARTERS_ARROW_TYPES)
            ]
            yield pa.record_batch(
                [*keys.columns, *arrays],
                [*keys.column_names, "opens", "closes", "links", "value"],
            )


def _find_implied_quarters(
    edges: Iterable[tuple[int, int, float]],
) -> Iterator[tuple[int, int, int, float]]:
    """Run a breadth-first search from each boundary to every reachable, non-adjacent boundary a quarter later."""
    graph = defaultdict(dict)
    for start, end, value in edges:
        graph[start][end] = value
        graph[end][start] = -value
    boundaries = sorted(graph)
    for origin in boundaries:
        candidate_ends = boundaries[
            bisect_left(boundaries, origin + _SHORTEST) : bisect_right(
                boundaries, origin + _LONGEST
            )
        ]
        targets = set(candidate_ends).difference(graph[origin])
        visited = {origin}
        frontier = {origin: 0.0}
        path_length = 0
        while targets and frontier:
            next_frontier = {}
            for boundary, total in frontier.items():
                for neighbour, value in graph[boundary].items():
                    if neighbour not in visited:
                        next_frontier[neighbour] = min(
                            total + value, next_frontier.get(neighbour, float("inf"))
                        )
            path_length += 1
            for end in targets.intersection(next_frontier):
                yield origin, end, path_length, next_frontier[end]
            targets.difference_update(next_frontier)
            visited.update(next_frontier)
            frontier = next_frontier
