"""Tests for language identification against a byte-level reference PPM coder."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from quarterbook.llm import language
from quarterbook.llm.texts import Texts
from tests.llm.samples import EDGE_CASE_TEXTS, index_by_id, documents, generate_text

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne"),
    "bb": ("ka", "sch", "ü", "ne"),
    "cc": ("ño", "la", "mi", "語"),
}


def generate_labelled_texts(texts_per_language, seed):
    rng = random.Random(seed)
    return [
        (doc_id, generate_text(rng, rng.randint(8, 30), SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * texts_per_language)
    ]


def steps(text, order):
    padded = b"\xff" * order + text.encode()
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def reference_ppm_code_length(training_texts, text, order):
    """Return the code length of ``text`` in bits, using PPM with escape method C and exclusion."""
    counts_by_context = defaultdict(Counter)
    bits = 0.0
    for history, byte in (
        step for training_text in training_texts for step in steps(training_text, order)
    ):
        for start in range(order + 1):
            counts_by_context[history[start:]][byte] += 1
    for history, byte in steps(text, order):
        excluded = set()
        for counts in filter(
            None, (counts_by_context[history[start:]] for start in range(order + 1))
        ):
            denominator = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / denominator)
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_across_window_boundaries(
    spark, order, monkeypatch
):
    training_rows = generate_labelled_texts(10, 1)
    models = language.train_language_models(
        documents(spark, [*training_rows, (99, "unlabelled", None)]), order
    )
    texts = [text for _, text, _ in generate_labelled_texts(2, 2)] + EDGE_CASE_TEXTS[
        1:-2
    ]
    texts_by_language = [
        [text for _, text, label in training_rows if label == lang]
        for lang in SYLLABLES
    ]
    expected = [
        [
            reference_ppm_code_length(training_texts, text, order)
            for training_texts in texts_by_language
        ]
        for text in texts
    ]
    assert models.code_lengths(Texts.of(texts)) == pytest.approx(np.array(expected))
    monkeypatch.setattr(language, "WINDOW_BYTES", 5)
    assert models.code_lengths(Texts.of(texts)) == pytest.approx(np.array(expected))


def test_next_byte_probabilities_sum_to_one(spark):
    docs_df = documents(spark, generate_labelled_texts(30, 1))
    tree = language.train_language_models(docs_df).trees["bb"]
    for context in (b"sch", b"ka ", b"zzz", b"\xff\xff\xff"):
        ngrams = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_singleton_byte_count_is_preserved_in_large_corpus(spark):
    models = language.train_language_models(
        documents(spark, [(1, "a" * 2_000_000 + "q", "aa")]), order=0
    )
    assert models.code_lengths(Texts.of(["q"]))[0, 0] == pytest.approx(
        math.log2(2_000_001 + 2)
    )


@pytest.mark.parametrize("order, max_entries", [(0, 10), (3, 300)])
def test_models_too_large_to_broadcast_are_sharded_without_pruning(
    spark, order, max_entries
):
    training_rows = generate_labelled_texts(10, 1)
    models = language.train_language_models(
        documents(spark, training_rows), order, max_entries=max_entries
    )
    assert models.shards > 1
    texts = [
        text for _, text, _ in generate_labelled_texts(2, 2)
    ] * 2 + EDGE_CASE_TEXTS[:-2]
    rows = index_by_id(
        language.identify_languages(
            documents(spark, texts).withColumn("score", lit("x")), models
        )
    )
    texts_by_language = {
        lang: [text for _, text, label in training_rows if label == lang]
        for lang in SYLLABLES
    }
    for doc_id, text in enumerate(texts):
        bits = {
            lang: reference_ppm_code_length(texts_by_language[lang], text or "", order)
            for lang in SYLLABLES
        }
        best_lang = min(bits, key=bits.get)
        expected = (
            best_lang,
            1 / sum(2 ** (bits[best_lang] - lang_bits) for lang_bits in bits.values()),
            bits[best_lang],
        )
        assert rows[doc_id][-3:] == pytest.approx(
            expected if any(map(str.isalpha, text or "")) else ("und", 0, None)
        )


def test_identifies_language_of_held_out_texts(spark):
    models = language.train_language_models(
        documents(spark, generate_labelled_texts(30, 1))
    )
    rows = language.identify_languages(
        documents(spark, generate_labelled_texts(30, 2)), models
    ).collect()
    assert all(row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in rows)


def test_handles_ties_non_alphabetic_texts_and_empty_inputs(spark):
    tied_models = language.train_language_models(
        documents(spark, [(1, "same", "zz"), (1, "same", "yy"), (None, None, "xx")])
    )
    docs_df = documents(spark, EDGE_CASE_TEXTS).withColumn("score", lit("x"))
    rows = index_by_id(language.identify_languages(docs_df, tied_models))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        has_letter = any(map(str.isalpha, text or ""))
        assert (rows[doc_id].lang_pred, rows[doc_id].score) == (
            ("yy", 0.5) if has_letter else ("und", 0)
        )
    empty_models = language.train_language_models(documents(spark, []))
    assert {
        row.lang_pred
        for row in language.identify_languages(docs_df, empty_models).collect()
    } == {"und"}
    assert (
        language.identify_languages(documents(spark, []), tied_models).collect() == []
    )
