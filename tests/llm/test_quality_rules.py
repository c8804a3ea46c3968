"""Tests for document quality metrics, rules and filtering policies."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from quarterbook.llm import quality
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_texts,
    split_words,
)

CLEAN_TEXT = generate_texts(1)[0]
LOW_QUALITY_TEXTS = {
    "too_short": "just a few words",
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "many_symbols": CLEAN_TEXT.replace(" ", "## "),
    "repeated_lines": "\n".join([CLEAN_TEXT, *["menu"] * 6]),
    "odd_word_length": " ".join(word * 12 for word in CLEAN_TEXT.split()),
    "few_letters": " ".join(map(str, range(100, 160))),
    "shouting": CLEAN_TEXT.upper(),
    "one_word_dominates": CLEAN_TEXT.replace(" ", " buy "),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
}


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
        "n_upper_words": sum(map(str.isupper, words)),
        "top_word_count": max(Counter(words).values(), default=0),
        "n_echo_words": sum(previous == word for previous, word in pairwise(words)),
    }


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "a ", "É#\n", "<1> "], k=rng.randint(0, 90)))
        for _ in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        CLEAN_TEXT,
        CLEAN_TEXT,
        *random_texts,
    ]
    rows = index_by_id(quality.build_ledger(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert {
            name: rows[doc_id][name] for name in quality.MEASUREMENTS
        } == reference_quality_metrics(text)


def test_each_rule_sets_distinct_bit_and_policies_filter_differently(spark):
    ledger_df = quality.build_ledger(
        documents(
            spark,
            [
                *[LOW_QUALITY_TEXTS[rule.name] for rule in quality.RULES],
                CLEAN_TEXT,
                None,
            ],
        )
    )
    failure_bits = [row.failure_bits for row in ledger_df.orderBy("doc_id").collect()]
    assert failure_bits == [1, 2, 4, 8, 16, 32, 64, 128, 256, 0, 1]
    assert set(index_by_id(quality.apply_policy(ledger_df).filter("kept"))) == {9}
    assert set(
        index_by_id(quality.apply_policy(ledger_df, quality.BASE_POLICY).filter("kept"))
    ) == set(range(2, 10))


def test_ablation_matches_hand_computed_values(spark):
    repeated_upper_text = LOW_QUALITY_TEXTS["repeated_passages"].upper()
    ledger_df = quality.build_ledger(
        documents(
            spark,
            [CLEAN_TEXT, CLEAN_TEXT.upper(), repeated_upper_text, repeated_upper_text],
        )
    ).drop("text")
    rows = {
        tuple(row[:2]): tuple(row[2:])
        for row in quality.ablate_rules(ledger_df).collect()
    }
    word_count = len(CLEAN_TEXT.split())
    assert rows[2, "shouting"] == (3, 1, 1, word_count, 0)
    assert rows[2, "repeated_passages"] == (2, 1, 0, 0, 64)
    assert rows[1, "repeated_passages"] == (2, 2, 2, 4 * word_count, 0)
    assert rows[2, "too_short"] == (0, 1, 0, 0, None)


def test_unevaluated_rule_makes_kept_null_unless_another_rule_fails(spark):
    ledger_df = quality.build_ledger(
        documents(spark, [CLEAN_TEXT, "short"]), quality.BASE_POLICY.rules
    )
    assert {
        row.doc_id: row.kept for row in quality.apply_policy(ledger_df).collect()
    } == {0: None, 1: False}


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = documents(spark, [(None, CLEAN_TEXT)] * 2).withColumns(
        {"n_words": lit("x"), "kept": lit("x")}
    )
    result_df = quality.apply_policy(quality.build_ledger(docs_df)).select(
        "n_words", "kept"
    )
    assert result_df.collect() == [(len(CLEAN_TEXT.split()), True)] * 2
    assert (
        quality.ablate_rules(quality.build_ledger(documents(spark, []))).collect() == []
    )


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        quality.build_ledger(
            documents(spark, []), [quality.TOO_SHORT, quality.Rule(0, "other", "false")]
        )
