"""Byte-pair encoding (BPE) of a single word using dynamic programming over its prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is, so each prefix of a word has
exactly one possible last token. An Aho-Corasick automaton finds the tokens that end at each position, a
compatibility check selects the one that can follow the last token of the preceding prefix, and backtracking
from the end of the word recovers the encoding. Merges are never replayed, and the running time is linear in
the length of the word.
"""

from collections.abc import Mapping, Sequence
from itertools import count

import ahocorasick

PAIR_CACHE_SIZE = 2**19

# Words use one character per byte. If the vocabulary has an end-of-word suffix, this offset is added to the last byte.
_WORD_END = 256


def build_byte_alphabet() -> list[str]:
    """Map each byte to its byte-level vocabulary character: itself if visible, else the next code point above 255."""
    unused_code_points = count(256)
    return [
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(unused_code_points)
        )
        for byte in range(256)
    ]


class BytePairModel:
    """BPE encoder built from a byte-level vocabulary and its ranked merges.

    Internal token indices are assigned in merge order, so comparing indices compares merge ranks.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_suffix: str = "",
    ):
        self._marks_word_ends = bool(word_suffix)
        alphabet = build_byte_alphabet()
        token_strings = alphabet + [
            symbol + word_suffix for symbol in alphabet if word_suffix
        ]
        if not all(token_string in vocabulary for token_string in token_strings):
            raise ValueError("The vocabulary must hold a token for every byte.")
        patterns = [chr(token) for token in range(len(token_strings))]
        self._parts: list[tuple[int, int] | None] = [None] * len(token_strings)
        self._merged: dict[tuple[int, int], int] = {}

        token_indices = {
            token_string: token for token, token_string in enumerate(token_strings)
        }
        seen_tokens = set(token_strings)
        for left, right in merges:
            if left not in seen_tokens or right not in seen_tokens:
                raise ValueError(
                    f"The merge of {left!r} and {right!r} comes before the merge that makes one of them."
                )
            seen_tokens.add(left + right)
            # Skip merges that are always preempted by an earlier merge, since their tokens are unreachable.
            if (
                left in token_indices
                and right in token_indices
                and self._stay_apart(token_indices[left], token_indices[right])
            ):
                pair = token_indices[left], token_indices[right]
                token_indices[left + right] = self._merged[pair] = len(token_strings)
                token_strings.append(left + right)
                patterns.append(patterns[pair[0]] + patterns[pair[1]])
                self._parts.append(pair)

        self._ids = [vocabulary[token_string] for token_string in token_strings]
        self._lengths = [len(pattern) for pattern in patterns]
        # Per-token cache of compatibility results, keyed by the preceding token.
        self._may_follow: list[dict[int, bool]] = [{} for _ in token_strings]
        self._tests_made = 0
        self._automaton = ahocorasick.Automaton()
        for token, pattern in enumerate(patterns):
            self._automaton.add_word(
                pattern, (token, len(pattern), self._may_follow[token])
            )
        self._automaton.make_automaton()

    def encode(self, word: bytes) -> list[int]:
        """Encode a non-empty word as token IDs."""
        text = word.decode("latin-1")
        if self._marks_word_ends:
            text = text[:-1] + chr(word[-1] + _WORD_END)
        last_tokens: list[int | None] = [None] * len(word)
        for end, match in self._automaton.iter(text):
            if last_tokens[end] is None:
                token, length, pair_cache = match
                is_compatible = length > end or pair_cache.get(
                    last_tokens[end - length]
                )
                if is_compatible or (
                    is_compatible is None
                    and self._test_pair(last_tokens[end - length], token)
                ):
                    last_tokens[end] = token

        ids, end = [], len(word) - 1
        while end >= 0:
            token = last_tokens[end]
            ids.append(self._ids[token])
            end -= self._lengths[token]
        return ids[::-1]

    def _test_pair(self, left: int, right: int) -> bool:
        self._tests_made += 1
        if self._tests_made % PAIR_CACHE_SIZE == 0:
            for pair_cache in self._may_follow:
                pair_cache.clear()
        return self._may_follow[right].setdefault(left, self._stay_apart(left, right))

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether the concatenated text of two tokens encodes back to the same two tokens.

        Undoes their merges in reverse order, checking at each step whether the two tokens at the boundary
        would have been merged first. Ties between equal-rank merges go to the leftmost one.
        """
        rank_limit = len(self._parts)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            parts = self._parts[max(left, right)]
            if parts is None:
                return True
            if left > right:
                rank_limit, left = left, parts[1]
            else:
                rank_limit, right = right + 1, parts[0]
        return False
