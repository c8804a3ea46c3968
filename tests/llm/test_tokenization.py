"""Tests comparing byte-pair encoding with Hugging Face ``tokenizers`` and a naive merge implementation."""

import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from quarterbook.llm import tokenization
from quarterbook.llm.bpe import BytePairModel, build_byte_alphabet
from quarterbook.llm.texts import Texts
from tests.llm.samples import EDGE_CASE_TEXTS, index_by_id, documents, generate_texts

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "'s",
    "'ll",
    "'",
    "  ",
    "\r\n",
    "the",
    "Été",
    "42",
    "...",
]
EDGE_CASE_FRAGMENTS += list(" \n\t.,aZ×÷ßİΣ̸́क़\u0085     　\x1c\x00\x7f語🙂=")


@cache
def both_tokenizers(name):
    path = tokenization.resolve_tokenizer_path(name)
    return tokenization.Tokenizer(
        Path(path).read_text(encoding="utf-8")
    ), tokenizers.Tokenizer.from_file(path)


def apply_bpe_merges(symbols, merges):
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in merges
    ]:
        _, index = min(candidates)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return symbols


@pytest.mark.parametrize("seed", range(20))
def test_dynamic_programming_matches_naive_bpe_on_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 30:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    vocab = build_byte_alphabet() + tokens[3:]
    model = BytePairModel(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )
    for _ in range(200):
        word = "".join(rng.choices(tokens, k=rng.randint(1, 6)))
        assert [
            vocab[token_id] for token_id in model.encode(word.encode())
        ] == apply_bpe_merges(list(word), merges)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_encode_and_decode_match_hf_tokenizer(name, texts):
    tokenizer, hf_tokenizer = both_tokenizers(name)
    ids, offsets = tokenizer.encode(Texts.of(texts))
    expected = [
        hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected
    assert tokenizer.decode(ids, offsets).to_pylist() == [
        hf_tokenizer.decode(token_ids, skip_special_tokens=False)
        for token_ids in expected
    ]


@pytest.mark.parametrize("capacity", [1, 10, 100])
def test_full_caches_do_not_affect_encoding(monkeypatch, capacity):
    monkeypatch.setattr(tokenization, "CACHED_FRAGMENTS", capacity)
    monkeypatch.setattr("quarterbook.llm.bpe.PAIR_CACHE_SIZE", 500)
    tokenizer, hf_tokenizer = both_tokenizers.__wrapped__(TOKENIZER_FILES[1])
    for text in [
        *generate_texts(10),
        *["語" * 7, " ".join("x" * length for length in range(20, 28))] * 2,
    ]:
        assert (
            tokenizer.encode(Texts.of([text]))[0].tolist()
            == hf_tokenizer.encode(text).ids
        )


def test_corpus_encode_decode_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *generate_texts(20)]
    path = tokenization.resolve_tokenizer_path(TOKENIZER_FILES[1])
    docs_df = documents(spark, texts).withColumns({"ids": lit(1), "decoded": lit(2)})
    rows = index_by_id(tokenization.decode(tokenization.encode(docs_df, path), path))
    for doc_id, text in enumerate(texts):
        expected = both_tokenizers(TOKENIZER_FILES[1])[1].encode(text or "").ids
        assert np.frombuffer(rows[doc_id].ids, "<u4").tolist() == expected
        assert (rows[doc_id].n_tokens, rows[doc_id].decoded) == (
            len(expected),
            text or "",
        )
    assert tokenization.encode(documents(spark, []), path).collect() == []


def test_decoding_unknown_ids_and_partial_characters_matches_hf_tokenizer():
    tokenizer, hf_tokenizer = both_tokenizers(TOKENIZER_FILES[1])
    ids = [*hf_tokenizer.encode("語").ids[:1], 9_999_999, 50256, 64]
    assert tokenizer.decode(np.array(ids), np.array([0, 4]))[
        0
    ].as_py() == hf_tokenizer.decode(ids, skip_special_tokens=False)


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(
        Path(tokenization.resolve_tokenizer_path(TOKENIZER_FILES[1])).read_text(
            encoding="utf-8"
        )
    )
    with pytest.raises(ValueError, match="Only plain byte-level BPE"):
        tokenization.Tokenizer(json.dumps({**spec, "normalizer": {"type": "NFKC"}}))
