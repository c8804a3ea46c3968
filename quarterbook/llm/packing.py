"""Bin packing of documents into training sequences using large-item matching and best fit.

Pieces of equal length are interchangeable, so the packing is planned on the histogram of lengths, which has at
most ``capacity`` entries regardless of corpus size. The plan run-length encodes sequences with the same layout.
Spark then assigns row numbers ordered by length and joins each piece to the plan to find its position. The result
is the same as packing all pieces on one machine, with no wasted space at partition boundaries.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from quarterbook.llm.texts import quoted, with_struct_fields
from quarterbook.llm.tokenization import ID_TYPE
from quarterbook.operators.frames import add_global_row_number
from quarterbook.sources.scratch import spill
from quarterbook.sources.tables import create_literal_table

CAPACITY = 2048


class Placement(NamedTuple):
    """Equal-length pieces assigned to consecutive sequences, ``per_sequence`` each, starting at ``first_offset``."""

    piece_length: int
    first_sequence: int
    sequences: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity (``room``)."""

    room: int
    first_sequence: int
    sequences: int


def split_into_pieces(
    encoded_docs: DataFrame, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Append ``end_id`` to each document's ``ids`` and split only those longer than ``capacity``.

    Returns one row per ``piece`` with its ``start``, ``length`` and slice of ``ids``. The first piece holds the
    remainder and all others are full. Null or empty ids produce one piece of length 1.
    """
    bytes_per_id = ID_TYPE.itemsize
    terminated_ids = concat(
        coalesce("ids", lit(b"")), lit(end_id.to_bytes(bytes_per_id, "little"))
    )
    documents = with_struct_fields(
        encoded_docs.drop("piece", "start", "length"),
        struct(terminated_ids.alias("ids")),
    )
    n_tokens = expr(f"length(ids) DIV {bytes_per_id}")
    pieces = documents.withColumn(
        "piece", explode(sequence(lit(0), ((n_tokens - 1) / capacity).cast("int")))
    )
    end = (n_tokens - 1) % capacity + 1 + col("piece") * capacity
    length = least(end, lit(capacity))
    with_ranges = pieces.withColumns({"start": end - length, "length": length})
    return with_ranges.withColumn(
        "ids",
        expr(f"substring(ids, start * {bytes_per_id} + 1, length * {bytes_per_id})"),
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add a zero-based ``sequence_id`` and a gapless ``offset`` to every row, based on its ``length``.

    Duplicate rows are packed separately, and pieces of equal length are placed in order of ``doc_id`` and
    ``piece``. Rows whose length is null or outside 1 to ``capacity`` are kept, with null in both columns.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = spill(
        pieces.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("tie_breaker")
        )
    )
    valid_length = when(col("row.length").between(1, capacity), col("row.length"))
    histogram = dict(
        rows.filter(valid_length.isNotNull()).groupBy(valid_length).count().collect()
    )
    sort_keys = [
        valid_length.desc_nulls_last(),
        col("row.doc_id"),
        col("row.piece"),
        "tie_breaker",
    ]
    numbered = add_global_row_number(rows, sort_keys).withColumn(
        "piece_length", valid_length
    )

    schema = ", ".join(
        f"{name} long" for name in (*Placement._fields, "first_row", "last_row")
    )
    plan = create_literal_table(
        pieces.sparkSession, _with_row_ranges(plan_packing(histogram, capacity)), schema
    )
    join_condition = (numbered["piece_length"] == plan["piece_length"]) & expr(
        "row_no BETWEEN first_row AND last_row"
    )
    packed = numbered.join(broadcast(plan), join_condition, "left").select(
        "row.*",
        expr("first_sequence + (row_no - first_row) DIV per_sequence AS sequence_id"),
        expr(
            "first_offset + (row_no - first_row) % per_sequence * row.length AS offset"
        ),
    )
    return packed.select(*map(quoted, pieces.columns), "sequence_id", "offset")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    grouped = (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
    )
    return grouped.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram of piece lengths.

    Each length splits a bounded number of runs, and filling a run at least halves its remaining capacity, so the
    plan has O(capacity * log(capacity)) placements regardless of the counts.
    """
    plan = _PackingPlan(capacity)
    plan.match_large(
        {length: count for length, count in histogram.items() if 3 * length > capacity}
    )
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        plan.best_fit(length, histogram[length])
    return plan.placements


class _PackingPlan:
    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._runs: list[_SequenceRun] = []
        self._opened = 0

    def match_large(self, remaining_counts: dict[int, int]) -> None:
        """Pair the longest remaining piece with the longest other one that fits; three large pieces never fit."""
        lengths = sorted(remaining_counts)

        def consume_pieces(length: int, count: int) -> None:
            remaining_counts[length] -= count
            if not remaining_counts[length]:
                lengths.remove(length)

        while lengths:
            longest = lengths[-1]
            n_fitting = bisect_right(
                lengths,
                self._capacity - longest,
                hi=len(lengths) - (remaining_counts[longest] == 1),
            )
            pair = [longest, lengths[n_fitting - 1]] if n_fitting else [longest]
            run = self._open(
                min(remaining_counts[length] // pair.count(length) for length in pair)
            )
            for length in pair:
                consume_pieces(length, run.sequences)
                run = self._fill(run, length, 1)
            insort(self._runs, run)

    def best_fit(self, length: int, count: int) -> None:
        """Place each piece where it leaves the least free space; that sequence stays the best fit until it is full."""
        while count:
            best_index = bisect_left(self._runs, (length,))
            if best_index < len(self._runs):
                run = self._runs.pop(best_index)
            else:
                run = self._open(max(count // (self._capacity // length), 1))
            per_sequence = min(run.room // length, count)
            n_used = min(run.sequences, count // per_sequence)
            insort(
                self._runs,
                self._fill(run._replace(sequences=n_used), length, per_sequence),
            )
            if n_used < run.sequences:
                insort(
                    self._runs,
                    _SequenceRun(
                        run.room, run.first_sequence + n_used, run.sequences - n_used
                    ),
                )
            count -= n_used * per_sequence

    def _open(self, n_sequences: int) -> _SequenceRun:
        self._opened += n_sequences
        return _SequenceRun(self._capacity, self._opened - n_sequences, n_sequences)

    def _fill(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        offset = self._capacity - run.room
        self.placements.append(
            Placement(length, run.first_sequence, run.sequences, per_sequence, offset)
        )
        return run._replace(room=run.room - length * per_sequence)


def _with_row_ranges(placements: list[Placement]) -> Iterator[tuple[int, ...]]:
    """Yield each placement with the first and last row number of its pieces, numbered by descending length."""
    last_row = 0
    for placement in sorted(placements, key=lambda placement: -placement.piece_length):
        first_row = last_row + 1
        last_row = last_row + placement.sequences * placement.per_sequence
        yield *placement, first_row, last_row
