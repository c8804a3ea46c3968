"""Search tokens that do not look like identifiers for target values and context patterns.

A "key" is either a value or a pattern. A pattern's hash is a weighted sum of the hashes of its parts, so nearly all
words in a text can be filtered out without building their pattern strings.
"""

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from quarterbook.llm.arrays import sizes_to_offsets, find_run_offsets
from quarterbook.llm.pii_mentions import (
    CONTEXT_CHARS,
    Mention,
    find_all_mentions,
    normalize_context,
    extract_patterns,
    get_value_shape,
)
from quarterbook.llm.sieve import Sieve
from quarterbook.llm.texts import Texts

TOKEN_PATTERN = re.compile(r"@?\w++(?:[.@/+-]\w++)*+")


def key_hashes(keys: list[str]) -> np.ndarray:
    """Return the 64-bit hash of each value or pattern."""
    return np.fromiter(map(_hash_key, keys), np.uint64, len(keys))


def find_word_mentions(
    texts: Texts, key_filter: Sieve
) -> Iterator[tuple[int, Mention, str, list[str], list[str]]]:
    """Yield the row, span, value, patterns and matched keys of each token with a key that passes ``key_filter``.

    Tokens that overlap a mention from ``find_all_mentions`` are skipped.
    """
    strings, (rows, starts, ends) = texts.arrow(), _find_candidate_words(
        texts, key_filter
    )
    has_identifiers = pc.match_substring_regex(strings, "[0-9@]").to_pylist()
    for run_start, run_end in pairwise(find_run_offsets(rows)):
        row, candidates = int(rows[run_start]), []
        text = strings[row].as_py()
        mention_mask = bytearray(len(text))
        for start, end, _ in find_all_mentions(text) if has_identifiers[row] else ():
            mention_mask[start:end] = b"\1" * (end - start)
        for start, end in zip(
            starts[run_start:run_end].tolist(),
            ends[run_start:run_end].tolist(),
            strict=True,
        ):
            for match in TOKEN_PATTERN.finditer(text, start, end):
                mention = Mention(*match.span(), None)
                if 1 not in mention_mask[mention.start : mention.end]:
                    candidates.append(
                        (mention, [match[0], *extract_patterns(text, mention)])
                    )
        match_flags = iter(
            key_filter.passes(
                key_hashes([key for _, keys in candidates for key in keys])
            ).tolist()
        )
        for mention, keys in candidates:
            if matched_keys := [key for key in keys if next(match_flags)]:
                yield row, mention, keys[0], keys[1:], matched_keys


def clear_word_cache() -> None:
    """Clear this worker's word caches. Spark reuses workers, so they would otherwise hold memory during later jobs."""
    _compute_word_features.cache_clear()
    _hash_key.cache_clear()


def _find_candidate_words(
    texts: Texts, key_filter: Sieve
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and end (in code points) of each candidate word.

    A word is a candidate if one of its keys passes the filter or cannot be hashed from the precomputed parts.
    """
    words = texts.words()
    packed_features = b"".join(
        map(_compute_word_features, words.vocabulary.to_numpy(zero_copy_only=False))
    )
    (
        word_hash,
        prefix_hash,
        value_hash,
        shape_hash,
        suffix_hash,
        n_tokens,
        has_whitespace,
    ) = (
        column[words.codes]
        for column in np.frombuffer(packed_features, np.uint64).reshape(-1, 7).T.copy()
    )
    lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    starts = np.flatnonzero(
        (texts.data != 32) & ((texts.data < 9) | (texts.data > 13))
    )[sizes_to_offsets(lengths)[:-1]]
    ends = starts + lengths
    positions = np.arange(len(starts))
    prev2_idx, prev_idx, next_idx = (
        np.clip(positions + shift, 0, len(positions) - 1) for shift in (-2, -1, 1)
    )

    left = np.where(prefix_hash, prefix_hash, word_hash[prev_idx])
    right = np.where(suffix_hash, suffix_hash, word_hash[next_idx])
    left2 = np.where(prefix_hash, word_hash[prev_idx], word_hash[prev2_idx])
    wildcard = key_hashes(["<*>"])
    is_candidate = (n_tokens > 1) | (ends[next_idx] - starts[prev2_idx] > CONTEXT_CHARS)
    is_candidate |= (
        has_whitespace[prev2_idx]
        | has_whitespace[prev_idx]
        | has_whitespace
        | has_whitespace[next_idx]
    ) > 0
    for parts in (
        [value_hash],
        [left, shape_hash],
        [shape_hash, right],
        [left, wildcard, right],
        [left2, left, wildcard],
    ):
        is_candidate |= key_filter.passes(
            sum((2 * i + 1) * part for i, part in enumerate(parts))
        )

    candidates = np.flatnonzero(is_candidate & (n_tokens > 0))
    rows = words.owners[candidates]
    continuation_bytes = np.flatnonzero(texts.data >> 6 == 2)
    byte_offsets = (texts.bounds[rows], starts[candidates], ends[candidates])
    text_starts, starts, ends = (
        offsets - np.searchsorted(continuation_bytes, offsets)
        for offsets in byte_offsets
    )
    return rows, starts - text_starts, ends - text_starts


@lru_cache(2**19)
def _compute_word_features(spelled: bytes) -> bytes:
    """Pack a word's features as seven 64-bit integers.

    These are the hashes of the normalized word and of its first token's prefix, value, shape and suffix, followed by
    the token count and whether the word contains whitespace.
    """
    word = spelled.decode()
    tokens = TOKEN_PATTERN.findall(word)
    prefix, value, suffix = word.partition(tokens[0] if tokens else word)
    parts = (
        normalize_context(word),
        prefix and normalize_context(prefix),
        value,
        f"<{get_value_shape(value)}>",
        suffix and normalize_context(suffix),
    )
    hashes = [xxh3_64_intdigest(part.encode()) if part else 0 for part in parts]
    return struct.pack("7Q", *hashes, len(tokens), word.split() != [word])


@lru_cache(2**16)
def _hash_key(key: str) -> int:
    parts = enumerate(key.encode().split(b" "))
    return sum([(2 * i + 1) * xxh3_64_intdigest(part) for i, part in parts]) % 2**64
