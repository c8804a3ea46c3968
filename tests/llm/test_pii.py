"""Tests for PII detection and redaction. All addresses, numbers and identifiers are synthetic."""

import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size

from quarterbook.llm import pii, pii_words, queries
from quarterbook.llm.pii_mentions import (
    Mention,
    find_all_mentions,
    extract_patterns,
    find_rule_mentions,
)
from quarterbook.llm.pii_words import TOKEN_PATTERN, key_hashes, find_word_mentions
from quarterbook.llm.sieve import Sieve
from quarterbook.llm.texts import Texts
from quarterbook.sources.tables import create_literal_table
from tests.llm.samples import EDGE_CASE_TEXTS, index_by_id, documents

TEXT_FRAGMENTS = [*"a@._- +(01é٣", "b.c", "@d.e", "25", "256", "1.2.", "4111", "1111 "]


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_detected_values(df):
    return {
        row.text[span.start : span.end]: span.kind
        for row in df.collect()
        for span in row.spans
    }


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "4111111111111111", "+1 (202) 555-0100"]),
        max_size=25,
    ).map("".join)
)
def test_rule_mentions_match_reference_regexes(text):
    assert find_rule_mentions(text) == reference_pii_spans(text)


def test_adversarial_inputs_run_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "a@", "@a", "+1", "+1(", "a-", "1 "):
        find_all_mentions(fragment * 100_000 + " x@y.z")
    assert time.process_time() - start_time < 20


def test_bootstrapping_discovers_new_identifiers_on_each_pass(spark):
    seed_texts = [
        f"x{n} please call me on +1 202 555 01{n:02} y{chr(97 + n)}" for n in range(20)
    ]
    first_pass_texts = [
        f"you can call me on 030/44{n:02}19 z{chr(97 + n)}" for n in range(10)
    ]
    new_context_texts = [f"w{chr(97 + n)} fax 030/44{n:02}19 soon" for n in range(10)]
    other_texts = [
        "our fax KX-77-Q913 soon",
        "order 030/990019 shipped",
        "built in 1999 with version 4.0.1-beta2",
    ]
    docs_df = documents(
        spark, [*seed_texts, *first_pass_texts, *new_context_texts, *other_texts]
    )

    detected_df = pii.detect_pii(docs_df)
    detected = collect_detected_values(detected_df)
    assert (
        detected["+1 202 555 0100"],
        detected["030/440019"],
        detected["KX-77-Q913"],
    ) == ("phone", "phone_like", "phone_like")
    assert len(detected) == 31
    first_pass_confidence = 20 / (20 + 0.25 * 10 + 1)
    confidences = sorted(
        {span.confidence for row in detected_df.collect() for span in row.spans}
    )
    assert confidences == pytest.approx(
        [10 * first_pass_confidence / (10 + 0.25 + 1), first_pass_confidence, 1]
    )
    assert "KX-77-Q913" not in collect_detected_values(
        pii.detect_pii(docs_df, bootstrap=pii.BootstrapConfig(passes=1))
    )


def test_confidence_increases_with_user_seeds_but_not_duplicates(spark):
    duplicate_texts = ["mail goes to a@b.example now"] * 50 + [
        "mail goes to BOX-12345 now"
    ]
    badge_texts = [
        f"staff badge E{number}Z expired" for number in range(10_000, 10_006)
    ]
    seeds_df = create_literal_table(
        spark,
        [("badge", f"E{n}Z") for n in range(10_000, 10_005)],
        "kind string, value string",
    )
    detected = collect_detected_values(
        pii.detect_pii(documents(spark, duplicate_texts + badge_texts), seeds_df)
    )
    assert "BOX-12345" not in detected
    assert (detected["E10000Z"], detected["E10005Z"]) == ("badge", "badge_like")


def test_detects_arbitrary_tokens_by_seed_or_high_confidence_context(spark):
    training_texts = [
        f"{prefix} +1 202 555 01{n:02}"
        for prefix in ("call me on", "and then")
        for n in range(20)
    ]
    non_pii_texts = [f"and then {'o' * n}h" for n in range(40)]
    cases = {
        "call me on quillfox": "call me on [PHONE_LIKE]",
        "🙂 Call me on 48213.": "🙂 Call me on [PHONE_LIKE].",
        f"call me on {'k7' * 100}": "call me on [PHONE_LIKE]",
        "call me on monday, not next monday": "call me on [PHONE_LIKE], not next monday",
        "ask (wrenlow) about 771, not 7710": "ask ([HANDLE]) about [ROOM], not 7710",
    } | dict(zip(non_pii_texts, non_pii_texts, strict=True))
    seeds_df = create_literal_table(
        spark, [("handle", "wrenlow"), ("room", "771")], "kind string, value string"
    )
    rows = index_by_id(
        pii.redact(
            pii.detect_pii(documents(spark, [*cases, *training_texts]), seeds_df)
        )
    )
    assert [rows[n].text for n in range(len(cases))] == list(cases.values())


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*TEXT_FRAGMENTS, *"  Σ,\n\xa0", " Ab ", "z" * 77]),
            max_size=12,
        ).map("".join)
    )
)
def test_every_token_is_found_by_each_of_its_keys(texts):
    for row_index, text in enumerate(texts):
        for match in TOKEN_PATTERN.finditer(text):
            if all(
                end <= match.start() or start >= match.end()
                for start, end, _ in find_all_mentions(text)
            ):
                mention = Mention(*match.span(), None)
                for key_hash in key_hashes(
                    [match[0], *extract_patterns(text, mention)]
                ).tolist():
                    bitset = np.zeros(1001, np.uint64)
                    bitset[(key_hash >> 6) % len(bitset)] = 1 << key_hash % 64
                    assert (row_index, mention) in [
                        hit[:2]
                        for hit in find_word_mentions(Texts.of(texts), Sieve(bitset))
                    ]


def test_scan_clears_worker_caches_on_completion(spark, monkeypatch):
    monkeypatch.setattr(pii, "_scan_texts", lambda docs, scan, fields: scan)
    scan = pii._extract_word_mentions(
        documents(spark, []), create_literal_table(spark, [("wrenlow",)], "key string")
    )
    [batch] = scan(
        iter([pa.record_batch({"row_key": [1], "text": ["ask wrenlow about it"]})])
    )
    assert "wrenlow" in batch["value"]
    assert (
        pii_words._compute_word_features.cache_info().currsize
        == pii_words._hash_key.cache_info().currsize
        == 0
    )


def test_known_value_missed_by_rules_gets_span_but_is_excluded_from_rule_counts(
    spark, tmp_path
):
    texts = ["card 4111111111111111", "seat a5 4111111111111111"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = index_by_id(queries.personal_data(spark, str(tmp_path)))
    assert reference_pii_spans(texts[1]) == []
    assert [(rows[n].n_card, rows[n].spans) for n in (0, 1)] == [
        (1, "card:5:21"),
        (0, "card_like:8:24"),
    ]


def test_redaction_handles_overlapping_spans_and_edge_case_rows(spark):
    text = "🙂 ann@10.0.0.1, card 4111 1111 1111 1111."
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, text), (None, text), (0, text)]
    docs_df = documents(spark, rows).withColumns(
        {"spans": lit(1), "row_key": lit(2), "document": lit(3)}
    )
    redacted_df = pii.redact(pii.detect_pii(docs_df))
    pii_rows = redacted_df.filter(size("spans") > 0).collect()
    assert [(row.text, row.row_key, row.document) for row in pii_rows] == [
        ("🙂 [EMAIL], card [CARD].", 2, 3)
    ] * 3
    assert [span[:3] for span in pii_rows[0].spans] == [
        ("email", 2, 14),
        ("ip", 6, 14),
        ("card", 21, 40),
    ]
    assert {
        n: row.text
        for n, row in index_by_id(redacted_df.filter(size("spans") == 0)).items()
    } == dict(enumerate(EDGE_CASE_TEXTS))
    assert pii.redact(pii.detect_pii(documents(spark, []))).collect() == []
