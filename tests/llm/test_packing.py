"""Tests for splitting documents into pieces and packing them into sequences."""

import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from quarterbook.llm import packing
from quarterbook.sources.tables import create_literal_table


def reference_packing_loads(lengths, capacity):
    """Return the sorted sequence loads from a reference implementation that packs one piece at a time."""
    large = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large:
        loads.append(large.pop())
        if candidates := [length for length in large if length <= capacity - loads[-1]]:
            loads[-1] += large.pop(len(candidates) - 1)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_contiguous_loads(placements):
    """Return sorted sequence loads from (sequence, offset, length) tuples, asserting contiguity from offset 0."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    return sorted(loads.values())


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 30).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=80)
        )
    )
)
def test_histogram_plan_matches_reference_packing(case):
    capacity, lengths = case
    placements = [
        (
            entry.first_sequence + sequence,
            entry.first_offset + slot * entry.piece_length,
            entry.piece_length,
        )
        for entry in packing.plan_packing(Counter(lengths), capacity)
        for sequence in range(entry.sequences)
        for slot in range(entry.per_sequence)
    ]
    assert sorted(length for _, _, length in placements) == sorted(lengths)
    assert get_contiguous_loads(placements) == reference_packing_loads(
        lengths, capacity
    )


def test_plan_size_is_bounded_for_trillions_of_pieces():
    rng = random.Random(0)
    assert (
        len(
            packing.plan_packing(
                {length: rng.randint(1, 10**10) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


def test_splits_only_long_documents_with_remainder_in_first_piece(spark):
    sizes = {0: 0, 1: 3, 2: 4, 3: 7}
    rows = [
        (doc_id, np.arange(1, size + 1, dtype="<u4").tobytes(), "x")
        for doc_id, size in sizes.items()
    ]
    encoded_df = create_literal_table(
        spark, [*rows, (4, None, "x")], "doc_id long, ids binary, piece string"
    )
    pieces = packing.split_into_pieces(encoded_df, capacity=4).collect()
    assert sorted(
        (p.doc_id, p.piece, p.start, p.length, np.frombuffer(p.ids, "<u4").tolist())
        for p in pieces
    ) == [
        (0, 0, 0, 1, [0]),
        (1, 0, 0, 4, [1, 2, 3, 0]),
        (2, 0, 0, 1, [1]),
        (2, 1, 1, 4, [2, 3, 4, 0]),
        (3, 0, 0, 4, [1, 2, 3, 4]),
        (3, 1, 4, 4, [5, 6, 7, 0]),
        (4, 0, 0, 1, [0]),
    ]


def test_distributed_packing_matches_reference_and_preserves_token_ids(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, np.full(rng.randint(0, 70), doc_id + 1, "<u4").tobytes())
        for doc_id in range(200)
    ]
    rows += [rows[5]] * 100 + [(None, rows[6][1])]
    encoded_df = (
        create_literal_table(spark, rows, "doc_id long, ids binary")
        .repartition(5)
        .withColumn("offset", lit("x"))
    )
    packed_df = packing.pack(packing.split_into_pieces(encoded_df, 32), 32)
    placements = packed_df.select("sequence_id", "offset", "length").collect()
    assert get_contiguous_loads(placements) == reference_packing_loads(
        [placement.length for placement in placements], 32
    )

    sequences = packing.build_sequences(packed_df).collect()
    token_counts = Counter(
        np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    )
    assert token_counts == Counter(
        np.frombuffer(b"".join(ids + bytes(4) for _, ids in rows), "<u4").tolist()
    )
    assert all(len(row.ids) == 4 * sum(row.lengths) for row in sequences)


def test_pack_leaves_invalid_lengths_unassigned_and_handles_empty_input(spark):
    schema = "doc_id long, piece int, length long, row_no string"
    packed_df = packing.pack(
        create_literal_table(
            spark, [(1, 0, None, "a"), (2, 0, 9, "b"), (3, 0, 8, "c")], schema
        ),
        8,
    )
    assert sorted(packed_df.select("row_no", "sequence_id", "offset").collect()) == [
        ("a", None, None),
        ("b", None, None),
        ("c", 0, 0),
    ]
    assert packing.pack(create_literal_table(spark, [], schema)).collect() == []
