"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from quarterbook.llm import near_duplicates
from quarterbook.llm.arrays import GOLDEN_RATIO, mix64
from quarterbook.llm.minhash import ShingleSets
from quarterbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from quarterbook.llm.union_find import find_connected_components
from quarterbook.sources.tables import create_literal_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    generate_text,
    generate_texts,
)


def get_shingles(text):
    words = split_lowercase_words(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_duplicate_groups(texts_by_id):
    """Return the expected rows by comparing the Jaccard similarity of every pair of texts."""
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts_by_id.items()}
    labels = {doc_id: doc_id for doc_id in texts_by_id}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def reference_signature(seeds, length):
    """Compute a SuperMinHash signature using a full Fisher-Yates shuffle per shingle, without early stopping."""
    signature = [2**64 - 1] * length
    for seed in seeds:
        positions = list(range(length))
        for rank in range(length):
            random_bits = int(
                mix64(
                    np.array(
                        [(seed + (rank + 1) * int(GOLDEN_RATIO)) % 2**64], np.uint64
                    )
                )[0]
            )
            swap_index = rank + ((random_bits >> 32) * (length - rank) >> 32)
            positions[rank], positions[swap_index] = (
                positions[swap_index],
                positions[rank],
            )
            signature[positions[rank]] = min(
                signature[positions[rank]], rank << 32 | random_bits % 2**32
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    sizes = np.array([1, 0, 2, 7, 150])
    hashes = mix64(np.arange(sizes.sum()))
    expected = [
        reference_signature(seeds.tolist(), 16)
        for seeds in np.split(hashes, np.cumsum(sizes)[:-1])
    ]
    assert ShingleSets(hashes, sizes).signatures(16).tolist() == expected


def test_signatures_are_unbiased_with_less_variance_than_independent_hashes():
    hashes = mix64(np.arange(1000 * 40)).reshape(1000, 40)
    left_signatures, right_signatures = (
        ShingleSets(subset.ravel(), np.full(1000, 30)).signatures(128)
        for subset in (hashes[:, :30], hashes[:, 10:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


@pytest.mark.parametrize("tile_load", [2**19, 25_000, 3_000])
def test_groups_match_brute_force_for_any_tile_size(spark, tile_load):
    rng = random.Random(7)
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    variants = [
        apply_random_edits(rng, base_text, rng.randint(0, 7)) for _ in range(150)
    ]
    near_copies = [apply_random_edits(rng, text, 1) for text in variants[:30]]
    shared_prefix_texts = [
        f"{passage} {generate_text(rng, rng.randint(5, 40))}" for _ in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *variants,
        *near_copies,
        *shared_prefix_texts,
        *generate_texts(40),
        *[edit_chain[3].upper()] * 50,
    ]
    rng.shuffle(texts)
    groups_df = group_near_duplicates(
        documents(spark, texts), SimilarityConfig(tile_load=tile_load)
    )
    assert sorted(groups_df.collect()) == reference_duplicate_groups(
        dict(enumerate(texts))
    )


@pytest.mark.parametrize("resemblance", ["shared passage", "edits of one original"])
def test_large_candidate_groups_need_only_one_verification_round(
    spark, monkeypatch, resemblance
):
    rng = random.Random(2)
    original_confirm = near_duplicates._confirm
    member_counts = []

    def confirm_spy(members, similarity):
        member_counts.append(members.count())
        return original_confirm(members, similarity)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    base_text = generate_text(rng, 80)
    texts, expected_kept_count = {
        "shared passage": (
            [f"{base_text} {generate_text(rng, 30)}" for _ in range(600)],
            600,
        ),
        "edits of one original": (
            [base_text] + [f"{base_text} {generate_text(rng, 20)}" for _ in range(599)],
            1,
        ),
    }[resemblance]
    assert (
        group_near_duplicates(
            documents(spark, texts), SimilarityConfig(tile_load=5_000)
        )
        .filter("kept")
        .count()
        == expected_kept_count
    )
    assert 600 < member_counts[0] <= 3 * 600 and member_counts[1] == 0


def test_threshold_is_inclusive_and_allows_duplicate_or_null_ids(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
    ]
    rows += [
        (None, rows[0][1]),
        (None, "only here"),
        rows[0],
        (4, "other words"),
        (5, None),
        (5, None),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"kept": lit("x"), "row_key": lit("y")}
    )
    expected = [
        (1, 3, 1, True),
        (2, 4, 1, False),
        (3, 2, 3, True),
        (4, 3, 4, True),
        (None, 3, 1, False),
    ]
    expected += [
        (None, 1, None, True),
        (1, 3, 1, True),
        (4, 1, 4, True),
        (5, 0, 5, True),
        (5, 0, 5, True),
    ]
    assert Counter(group_near_duplicates(docs_df).collect()) == Counter(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        rows[i] for i in (0, 2, 3, 5, 7, 8)
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_finds_connected_components_of_path_and_star_graphs_across_tasks(spark):
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(1000, node) for node in range(1001, 1200)]
        + [(-1, -2)]
    )
    labels_df = find_connected_components(
        create_literal_table(spark, edges, "one long, other long").repartition(7),
        links_per_task=120,
    )
    components_df = (
        labels_df.groupBy("group")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("group")
    )
    assert sorted(components_df.collect()) == [
        (-2, -1, 2),
        (0, 300, 301),
        (1000, 1199, 200),
    ]
