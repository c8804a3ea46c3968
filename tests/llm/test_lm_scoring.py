"""Tests for the probabilistic suffix tree against a dictionary-based reference implementation."""

import math
import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from quarterbook.llm import lm_scoring, sieve, suffix_tree
from quarterbook.llm.arrays import factorize_hashes, mix64, argsort_pairs, unpack_arrays
from quarterbook.llm.hash_tables import HashIndex, factorize_keys, occurrences
from quarterbook.llm.suffix_branches import Branches, Paths
from quarterbook.llm.suffix_tree import Counts, Lexicon, Tokens
from quarterbook.llm.texts import Texts
from quarterbook.sources import files, scratch
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    split_lowercase_words,
    generate_text,
)

DISCOUNT = 0.9


class ReferenceContextTree:
    """Non-vectorized reference implementation of the model. ``None`` is both the start and the end token."""

    def __init__(self, texts, depth=3, min_count=4, min_divergence=4.0):
        self.depth = depth
        self.following = defaultdict(Counter)
        for text in texts:
            for token, history in self.steps(text):
                for start in range(len(history) + 1):
                    self.following[history[start:]][token] += 1
        frequent_contexts = [
            context
            for context, counts in self.following.items()
            if context and counts.total() >= min_count
        ]
        divergent_contexts = [
            context
            for context in frequent_contexts
            if self.divergence(context) >= min_divergence
        ]
        self.retained = {()} | {
            context[start:]
            for context in divergent_contexts
            for start in range(len(context))
        }

    def steps(self, text):
        tokens = (None, *split_lowercase_words(text), None)
        return [
            (tokens[i], tokens[max(i - self.depth, 0) : i])
            for i in range(1, len(tokens))
        ]

    def probability(self, token, context, leave_out=0):
        counts = self.following[context]
        count = counts[token] - leave_out
        total = counts.total() - leave_out
        num_distinct = len(counts) - (leave_out and not count)
        if not context:
            return (count + 1) / (total + num_distinct + 1)
        return (
            max(count - DISCOUNT, 0)
            + DISCOUNT * num_distinct * self.probability(token, context[1:], leave_out)
        ) / total

    def divergence(self, context):
        return sum(
            count
            * math.log(
                self.probability(token, context, 1)
                / self.probability(token, context[1:], 1)
            )
            for token, count in self.following[context].items()
        )

    def scores(self, text):
        steps = self.steps(text)
        unigram_counts = self.following[()]
        contexts = [
            next(h[start:] for start in range(len(h) + 1) if h[start:] in self.retained)
            for _, h in steps
        ]
        return (
            len(steps),
            sum(token in unigram_counts for token, _ in steps),
            unigram_counts.total(),
            sum(math.log10(self.probability(token, ())) for token, _ in steps),
            sum(
                math.log10(self.probability(token, context))
                for (token, _), context in zip(steps, contexts, strict=True)
            ),
        )


def generate_patterned_texts(count, seed):
    """Generate texts that mix random words with phrases whose last word depends on the word two or three positions earlier."""
    rng = random.Random(seed)
    phrases = ["red and hot", "blue and cold", "UP at the top", "down at the foot"]
    return [
        " ".join(f"{rng.choice(phrases)} {generate_text(rng, 2)}" for _ in range(8))
        for _ in range(count)
    ]


def count_retained_contexts(model):
    return (
        model.tree.retained.sum() + model.branches.select(explode("contexts")).count()
    )


@pytest.mark.parametrize("trunk_share", [1e-5, 0.01])
def test_scores_match_reference_model(spark, trunk_share):
    training_texts = [*generate_patterned_texts(80, 1), *EDGE_CASE_TEXTS[:-1]]
    texts = [*training_texts, *generate_patterned_texts(20, 2), EDGE_CASE_TEXTS[-1]]
    model = lm_scoring.train_suffix_tree(
        documents(spark, training_texts), trunk_share=trunk_share, shard_tokens=500
    )
    reference = ReferenceContextTree(training_texts)
    assert (
        count_retained_contexts(model)
        == len(reference.retained)
        < len(model.tree.retained)
    )
    assert ("up", "at", "the") in reference.retained

    rows = index_by_id(
        lm_scoring.score_texts(documents(spark, texts, partitions=4), model)
    )
    for doc_id, text in enumerate(texts):
        assert rows[doc_id][1:] == pytest.approx(reference.scores(text), rel=1e-6)
    held_out_rows = [
        rows[doc_id] for doc_id in range(len(training_texts), len(texts) - 1)
    ]
    assert sum(row.score for row in held_out_rows) > 0.8 * sum(
        row.base_score for row in held_out_rows
    )


def test_rare_informative_context_is_retained_in_large_corpus(spark):
    training_texts = [*["tick tock " * 5000] * 60, *["open sesame now"] * 4]
    model = lm_scoring.train_suffix_tree(documents(spark, training_texts))
    reference = ReferenceContextTree(training_texts)
    assert ("open",) in reference.retained
    [row] = lm_scoring.score_texts(
        documents(spark, training_texts[-1:]), model
    ).collect()
    assert row[1:] == pytest.approx(reference.scores(training_texts[-1]), rel=1e-6)


@pytest.mark.parametrize(
    "trunk_share, depth, sieve_words", [(0.1, 3, sieve.MAX_WORDS), (1.0, 5, 1)]
)
def test_sharded_branch_scores_match_reference_even_with_saturated_filter(
    spark, monkeypatch, trunk_share, depth, sieve_words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", sieve_words)
    training_texts = [*generate_patterned_texts(80, 1), *EDGE_CASE_TEXTS[:-1]]
    texts = [*training_texts, *generate_patterned_texts(20, 2)]
    reference = ReferenceContextTree(training_texts, depth)
    model = lm_scoring.train_suffix_tree(
        documents(spark, training_texts), depth, trunk_share, shard_tokens=500
    )
    assert (
        model.tree.retained.sum()
        < count_retained_contexts(model)
        == len(reference.retained)
    )
    rows = index_by_id(
        lm_scoring.score_texts(documents(spark, texts, partitions=4), model)
    )
    for doc_id, text in enumerate(texts):
        assert rows[doc_id][1:] == pytest.approx(reference.scores(text), rel=1e-6)


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        name
        for local_dir in local_dirs
        for _, _, names in os.walk(local_dir)
        for name in names
        if name.startswith("shuffle_")
    }


def test_multi_pass_scoring_matches_reference_and_cleans_up_temp_files(
    spark, monkeypatch
):
    training_texts = [*generate_patterned_texts(80, 1), *EDGE_CASE_TEXTS[:-1]]
    texts = [*training_texts, *generate_patterned_texts(20, 2)]
    reference = ReferenceContextTree(training_texts)
    monkeypatch.setattr(lm_scoring, "WAVE_TOKENS", 100)
    monkeypatch.setattr(lm_scoring, "MAX_WAVES", 2)
    scratch_root = scratch.get_scratch_root(spark)
    existing_tables = set(files.list_matching_names(spark, scratch_root, "spill-*"))
    model = lm_scoring.train_suffix_tree(
        documents(spark, training_texts), trunk_share=0.1
    )
    assert (
        model.tree.retained.sum()
        < count_retained_contexts(model)
        == len(reference.retained)
    )

    existing_shuffle_files = list_shuffle_files(spark)
    scores_df = lm_scoring.score_texts(documents(spark, texts, partitions=4), model)
    rows = sorted(scores_df.collect())
    assert [row.doc_id for row in rows] == list(range(len(texts)))
    for row, text in zip(rows, texts, strict=True):
        assert row[1:] == pytest.approx(reference.scores(text), rel=1e-6)

    referenced_tables = {
        path.split("/")[-2]
        for df in (model.counts, model.branches, scores_df)
        for path in df.inputFiles()
    }
    assert (
        set(files.list_matching_names(spark, scratch_root, "spill-*")) - existing_tables
        == referenced_tables
    )
    deadline = time.monotonic() + 10
    while (
        list_shuffle_files(spark) - existing_shuffle_files
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - existing_shuffle_files


@pytest.mark.parametrize("words", [[], [7, 0, 7 + 2**40]])
def test_lexicon_round_trips_unknown_and_colliding_words(words):
    lexicon = Lexicon(np.array(words, np.uint64))
    hashes = np.array([0, 7, 7 + 2**40, 2**64 - 1, 7], np.uint64)
    codes, unencoded_hashes = lexicon.encode(hashes)
    assert len(unencoded_hashes) == (2 if words else 5)
    assert lexicon.decode(codes, unencoded_hashes).tolist() == hashes.tolist()


def test_words_too_rare_for_trunk_are_dictionary_encoded_with_bounded_lexicon(
    spark, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "LEXICON_WORDS", 1500, raising=False)
    repeated_text = " ".join(f"word{i}" for i in range(500))
    texts = [
        repeated_text,
        repeated_text,
        " ".join(f"once{i}" for i in range(5000)),
        None,
        "",
    ]
    model = lm_scoring.train_suffix_tree(documents(spark, texts))
    reference = ReferenceContextTree(texts)
    _, unencoded_hashes = model.tree.lexicon.encode(
        Tokens.of(Texts.of([repeated_text])).hashes
    )
    assert len(unencoded_hashes) < 50 and len(model.tree.lexicon.words) <= 1500
    rows = index_by_id(lm_scoring.score_texts(documents(spark, texts), model))
    for doc_id, text in enumerate(texts):
        assert rows[doc_id][1:] == pytest.approx(reference.scores(text), rel=1e-6)


def test_factorize_hashes_distinguishes_low_bit_differences():
    values = np.random.default_rng(3).integers(0, 200, 1000).astype(np.uint64)
    for hashes in (
        np.concatenate([values, mix64(values), mix64(values) ^ 1]),
        values[:0],
    ):
        distinct, inverse = factorize_hashes(hashes)
        assert (
            distinct.tolist() == sorted(set(hashes.tolist()))
            and distinct[inverse].tolist() == hashes.tolist()
        )


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_hash_tables_resolve_collisions(size):
    values = np.random.default_rng(5).integers(0, 3000, size).astype(np.uint64)
    keys = np.concatenate([values, values << 32, values << 52, mix64(values)])
    (distinct, inverse), counts = factorize_keys(keys), Counter(keys.tolist())
    assert (
        sorted(distinct.tolist()) == sorted(counts)
        and distinct[inverse].tolist() == keys.tolist()
    )
    assert occurrences(keys).tolist() == [counts[key] for key in keys.tolist()]
    lookup_keys = np.append(keys, mix64(np.arange(9000)))
    index_by_key = {key: i for i, key in enumerate(distinct.tolist())}
    assert HashIndex(distinct).locate(lookup_keys).tolist() == [
        index_by_key.get(key, -1) for key in lookup_keys.tolist()
    ]


@pytest.mark.parametrize("step", [1, 2**28])
def test_argsort_pairs_sorts_whether_or_not_indices_fit_in_packed_key(step):
    major, minor = np.random.default_rng(6).integers(0, 8, (2, 300)) * step
    (order, bounds), pairs = argsort_pairs(major, minor), list(
        zip(major, minor, strict=True)
    )
    assert order.tolist() == sorted(range(len(pairs)), key=pairs.__getitem__)
    assert np.diff(bounds).tolist() == [
        count for _, count in sorted(Counter(pairs).items())
    ]


def test_token_hashes_depend_on_every_byte_for_any_word_length():
    # Synthetic words, some containing control characters.
    words = [
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(20)
        for suffix_len in range(20)
        for char in "aAb\0\x1c\xa0"
    ]
    texts = [
        "",
        " \t",
        *[f"{padding}{word}{padding}" for word in words for padding in ("", "\r\n")],
        "\v\f".join(words),
        "",
    ]
    tokens = Tokens.unpack(Tokens.of(Texts.of(texts)).pack())
    expected_words = [
        word for text in texts for word in (*split_lowercase_words(text), None)
    ]
    word_hash_pairs = set(zip(expected_words, tokens.hashes.tolist(), strict=True))
    assert (
        len(word_hash_pairs) == len(set(expected_words)) == len(tokens.vocabulary)
        and (None, suffix_tree.END) in word_hash_pairs
    )
    assert tokens.counts.tolist() == [
        len(split_lowercase_words(text)) + 1 for text in texts
    ]


def test_scoring_avoids_per_token_trunk_hashing_and_branch_search(spark, monkeypatch):
    texts = generate_patterned_texts(200, 1)
    op_counts = Counter()
    model = lm_scoring.train_suffix_tree(documents(spark, texts), trunk_share=0.5)
    tokens = Tokens.of(Texts.of(texts))
    branches_by_shard = {row.shard: row for row in model.branches.collect()}

    def track_element_count(module, name):
        original_fn = getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda first_arg, values: op_counts.update({name: len(values)})
            or original_fn(first_arg, values),
        )

    track_element_count(np, "searchsorted")
    track_element_count(suffix_tree, "chain_hash")
    requests = lm_scoring._build_lookup_requests(
        0, list(range(len(texts))), tokens, model.tree, model.shards
    )
    for shard, paths in zip(requests["shard"], requests["paths"], strict=True):
        if paths and (row := branches_by_shard.get(shard)):
            branches = Branches(
                np.array(row.contexts).view(np.uint64), Counts.unpack(row.entries)
            )
            branch_weights, _ = branches.weights(
                Paths.unpack(model.tree, paths), model.tree, DISCOUNT
            )
            op_counts["predicted"] += np.count_nonzero(branch_weights)
    assert op_counts["predicted"] > len(tokens.hashes) / 4
    assert (
        max(op_counts["searchsorted"], op_counts["chain_hash"]) < len(tokens.hashes) / 2
    )


def test_probabilities_sum_to_one():
    reference = ReferenceContextTree(generate_patterned_texts(30, 1))
    for context in reference.retained:
        tokens = [*reference.following[()], "never seen"]
        assert sum(
            reference.probability(token, context) for token in tokens
        ) == pytest.approx(1)


def test_hot_key_does_not_skew_shards(spark):
    rng = random.Random(4)
    num_shards = 16
    tokens_per_shard = Counter()
    vocabulary = ["the"] * 50 + [f"word{i}" for i in range(100)]
    texts = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(500)]
    tree = lm_scoring.train_suffix_tree(documents(spark, texts)).tree
    tokens = Tokens.of(Texts.of(texts))
    for task_id in range(400):
        requests = lm_scoring._build_lookup_requests(
            task_id << 32, list(range(len(texts))), tokens, tree, num_shards
        )
        for shard, owners in zip(requests["shard"], requests["owners"], strict=True):
            tokens_per_shard[shard] += len(unpack_arrays(owners)[0]) if owners else 0
    assert tokens_per_shard.total() == 400 * len(tokens.hashes)
    assert max(tokens_per_shard.values()) < 2 * tokens_per_shard.total() / num_shards


def test_preserves_rows_with_duplicate_or_null_ids(spark):
    docs_df = documents(
        spark, [(1, "a b"), (1, "a b"), (1, "c"), (None, None)]
    ).withColumn("score", lit("x"))
    rows = lm_scoring.score_texts(
        docs_df, lm_scoring.train_suffix_tree(docs_df)
    ).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        [(1, 3, 3, 9), (1, 3, 3, 9), (1, 2, 2, 9), (None, 1, 1, 9)]
    )
    assert max(row.base_score for row in rows) == pytest.approx(math.log10(5 / 14))


def test_handles_empty_training_and_scoring_inputs(spark):
    model = lm_scoring.train_suffix_tree(documents(spark, []))
    assert lm_scoring.score_texts(documents(spark, ["a b"]), model).collect() == [
        (0, 3, 0, 0, 0.0, 0.0)
    ]
    assert lm_scoring.score_texts(documents(spark, []), model).collect() == []
