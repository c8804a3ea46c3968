"""Per-task data structures for a probabilistic suffix tree: the trunk and one shard of its counts."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quarterbook.llm.arrays import (
    from_binary_array,
    sizes_to_offsets,
    chain_hash,
    factorize_hashes,
    locate,
    mix64,
    sizes_to_segment_ids,
    pack_arrays,
    find_run_offsets,
    take,
    unpack_arrays,
)
from quarterbook.llm.hash_tables import HashIndex, factorize_keys
from quarterbook.llm.sieve import Sieve
from quarterbook.llm.texts import Texts

ROOT = 0
END = np.uint64(0)
EMPTY_CONTEXT = np.uint64(1)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded word tokens for a batch of texts.

    ``codes`` index into ``vocabulary``, the sorted word hashes, and ``counts`` holds the token count per text.
    Each text is terminated by ``END``, so ``END`` also precedes the first word of every text.
    """

    vocabulary: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Tokens":
        """Lowercase ASCII letters and tokenize the texts on whitespace."""
        # With trailing whitespace and no leading whitespace, a text splits into its words plus one empty word.
        empty, space = pa.array(["", " "], pa.large_string())
        padded = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(pc.ascii_lower(texts.arrow()), empty, space)
        )
        word_lists = pc.ascii_split_whitespace(padded)
        keys, codes = factorize_keys(_compute_word_keys(word_lists.flatten()))
        vocabulary, vocab_indices = factorize_hashes(mix64(keys))
        return cls(
            vocabulary,
            vocab_indices.take(codes),
            np.diff(word_lists.offsets).astype(np.int64),
        )

    @classmethod
    def unpack(cls, packed: bytes) -> "Tokens":
        """Deserialize the output of ``pack``."""
        deltas, codes, counts = unpack_arrays(packed)
        return cls(np.cumsum(deltas.view(np.uint64)), codes, counts)

    def pack(self) -> bytes:
        """Serialize to compressed bytes."""
        return pack_arrays(
            np.diff(self.vocabulary, prepend=END), self.codes, self.counts
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of every token."""
        return self.vocabulary.take(self.codes)

    def reach(self, max_depth: int) -> np.ndarray:
        """Return each token's maximum context length: ``max_depth``, or less near the start of its text."""
        lengths = np.full(len(self.codes), max_depth, np.min_scalar_type(max_depth))
        starts = sizes_to_offsets(self.counts)[:-1]
        for depth in range(1, max_depth):
            lengths[starts[self.counts >= depth] + depth - 1] = depth
        return lengths

    def frequent_contexts(
        self, max_depth: int, min_count: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the contexts that occur at least ``min_count`` times, one depth at a time, starting with the root.

        Each item is a tuple of arrays: context hashes, parent hashes, oldest words and counts.
        """
        hashes = np.array([EMPTY_CONTEXT])
        yield hashes, hashes, np.array([END]), np.array([len(self.codes)])
        positions = np.arange(len(self.codes))
        keys = np.arange(len(self.vocabulary))
        ctx_ids = np.roll(self.codes, 1)
        for depth in range(1, max_depth + 1):
            counts = np.bincount(ctx_ids)
            words = self.vocabulary.take(keys & 0xFFFFFFFF)
            frequent = counts >= min_count
            parents = hashes[keys[frequent] >> 32]
            hashes = np.zeros(len(keys), np.uint64)
            hashes[frequent] = chain_hash(parents, words[frequent])
            yield hashes[frequent], parents, words[frequent], counts[frequent]
            if depth < max_depth:
                # Apriori pruning: a longer context can be frequent only if the previous token's context is too.
                prev_frequent = frequent.take(ctx_ids[:-1]) & (np.diff(positions) == 1)
                candidates = (
                    np.flatnonzero(
                        prev_frequent & (frequent & (words != END)).take(ctx_ids[1:])
                    )
                    + 1
                )
                positions = positions[candidates]
                keys, ctx_ids = factorize_keys(
                    pack_pair_keys(
                        ctx_ids[candidates], self.codes[positions - depth - 1]
                    )
                )


@dataclass(frozen=True)
class Lexicon:
    """Dictionary encoding for the hashes of frequent ``words``, which keeps them compact even in small payloads."""

    words: np.ndarray

    def encode(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the code of each hash (0 if it has none) and the hashes that could not be encoded."""
        codes = self._slots.take((hashes & (len(self._slots) - 1)).view(np.int64))
        codes *= self._by_code.take(codes) == hashes
        return codes, hashes.compress(codes == 0)

    def decode(self, codes: np.ndarray, unencoded_hashes: np.ndarray) -> np.ndarray:
        """Restore the original hashes from the output of ``encode``."""
        hashes = self._by_code.take(codes)
        hashes[np.flatnonzero(codes == 0)] = unencoded_hashes.view(np.uint64)
        return hashes

    @cached_property
    def _by_code(self) -> np.ndarray:
        return np.append(END, self.words)

    @cached_property
    def _slots(self) -> np.ndarray:
        slots = np.zeros(8 << len(self.words).bit_length(), np.int32)
        occupied, first_indices = np.unique(
            self.words & (len(slots) - 1), return_index=True
        )
        slots[occupied] = first_indices + 1
        return slots


@dataclass(frozen=True)
class ContextTree:
    """The trunk of the suffix tree, as arrays indexed by context ID with ``ROOT`` first.

    A context's parent is its suffix: the context without its oldest token. ``totals`` and ``kinds`` hold the total
    and distinct number of tokens that followed each context in training. Rarer contexts of up to ``max_depth``
    tokens are stored in branches; once the branches are trained, all of them pass the ``branch_sieve`` filter.
    ``lexicon`` holds a bounded number of training words in descending order of frequency.
    """

    hashes: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    retained: np.ndarray
    max_depth: int
    lexicon: Lexicon
    branch_sieve: Sieve | None = None

    def states(self, tokens: Tokens, places: np.ndarray | None = None) -> np.ndarray:
        """Return the longest retained context preceding each token, or only the tokens at the indices in ``places``."""
        retained_ids, index, has_children = self._retained_index
        state_by_word = take(
            retained_ids,
            index.locate(chain_hash(self.hashes[[ROOT]], tokens.vocabulary)),
            ROOT,
        )
        states = state_by_word.take(
            np.roll(tokens.codes, 1) if places is None else tokens.codes[places - 1]
        )
        rows = np.flatnonzero(has_children.take(states))
        for depth in range(2, self.max_depth + 1):
            words = tokens.vocabulary.take(
                tokens.codes[(rows if places is None else places[rows]) - depth]
            )
            matches = index.locate(chain_hash(self.hashes.take(states[rows]), words))
            hits = np.flatnonzero(matches >= 0)
            rows = rows[hits]
            child_ids = retained_ids.take(matches[hits])
            states[rows] = child_ids
            rows = rows.compress(has_children.take(child_ids))
        return states

    def with_suffixes(self, mask: np.ndarray) -> np.ndarray:
        """Expand a context mask to include the root and all suffixes of the selected contexts."""
        mask = mask | (self.depths == 0)
        for _ in range(self.depths.max()):
            mask[self.parents[mask]] = True
        return mask

    @cached_property
    def _retained_index(self) -> tuple[np.ndarray, HashIndex, np.ndarray]:
        """The retained context IDs, an index of their hashes, and a mask of their parents excluding the root."""
        retained_ids = np.flatnonzero(self.retained)
        has_children = np.zeros(len(self.hashes), bool)
        has_children[self.parents[self.retained & (self.depths > 1)]] = True
        return retained_ids, HashIndex(self.hashes[retained_ids]), has_children


@dataclass(frozen=True)
class Counts:
    """Sparse table of how often each token follows each context, sorted by index into ``tokens``, then by context."""

    tokens: np.ndarray
    token_of: np.ndarray
    contexts: np.ndarray
    counts: np.ndarray

    @classmethod
    def merged(cls, parts: "list[Counts]") -> "Counts":
        """Merge several tables by summing their counts. The input entries do not need to be sorted."""
        tokens, indices = factorize_hashes(
            np.concatenate([part.tokens for part in parts])
        )
        starts = sizes_to_offsets(np.array([len(part.tokens) for part in parts]))[:-1]
        token_ids = indices[
            np.concatenate(
                [
                    part.token_of + start
                    for part, start in zip(parts, starts, strict=True)
                ]
            )
        ]
        keys = pack_pair_keys(
            token_ids, np.concatenate([part.contexts for part in parts])
        )
        return cls._summed(
            tokens, keys, np.concatenate([part.counts for part in parts])
        )

    @classmethod
    def _summed(
        cls, tokens: np.ndarray, keys: np.ndarray, counts: np.ndarray
    ) -> "Counts":
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        run_offsets = find_run_offsets(keys)
        keys = keys[run_offsets[:-1]]
        return cls(
            tokens,
            keys >> 32,
            keys & 0xFFFFFFFF,
            np.diff(sizes_to_offsets(counts[order])[run_offsets]),
        )

    @classmethod
    def unpack(cls, packed: bytes) -> "Counts":
        """Deserialize the output of ``pack``."""
        deltas, sizes, contexts, counts = unpack_arrays(packed)
        return cls(
            np.cumsum(deltas.view(np.uint64)),
            sizes_to_segment_ids(sizes),
            contexts,
            counts,
        )

    def pack(self) -> bytes:
        """Serialize to compressed bytes."""
        deltas = np.diff(self.tokens, prepend=np.uint64(0))
        return pack_arrays(
            deltas,
            np.bincount(self.token_of, minlength=len(deltas)),
            self.contexts,
            self.counts,
        )

    def between(self, start_token: int, end_token: int) -> "Counts":
        """Return the entries whose token index is in ``[start_token, end_token)``."""
        rows = slice(*np.searchsorted(self.token_of, [start_token, end_token]))
        tokens = self.tokens[start_token:end_token]
        return Counts(
            tokens,
            self.token_of[rows] - start_token,
            self.contexts[rows],
            self.counts[rows],
        )

    def with_suffixes(self, tree: ContextTree) -> "Counts":
        """Roll up counts recorded only for the longest context into all of its suffixes."""
        token_ids = self.token_of
        contexts = self.contexts
        counts = [self.counts]
        keys = [pack_pair_keys(token_ids, contexts)]
        while len(non_root := np.flatnonzero(contexts != ROOT)):
            token_ids = token_ids[non_root]
            contexts = tree.parents[contexts[non_root]]
            keys.append(pack_pair_keys(token_ids, contexts))
            counts.append(counts[-1][non_root])
        keys = np.concatenate(keys)
        counts = np.concatenate(counts)
        return self._summed(self.tokens, keys, counts)

    def count(self, token_ids: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Look up the count of each (token, context) pair. A token ID of -1 denotes an unknown token."""
        return take(
            self.counts, locate(self._entry_keys, pack_pair_keys(token_ids, contexts))
        )

    def root_count(self, token_ids: np.ndarray) -> np.ndarray:
        """Look up the count of each token in the empty (root) context."""
        return self._root_counts.take(token_ids)

    def probability(
        self,
        tree: ContextTree,
        token_ids: np.ndarray,
        contexts: np.ndarray,
        discount: float,
        leave_out: int = 0,
    ) -> np.ndarray:
        """Return smoothed next-token probabilities. Set ``leave_out`` to 1 for leave-one-out estimates.

        Uses interpolated absolute discounting: ``discount`` is subtracted from each count, and the freed mass is
        redistributed according to the parent context. The root uses add-one smoothing, with one extra pseudocount
        for the unknown token.
        """
        counts = self.root_count(token_ids) - leave_out
        probabilities = (counts + 1) / (
            tree.totals[ROOT] + tree.kinds[ROOT] + 1 - leave_out * (1 + (counts == 0))
        )
        rows, levels = np.arange(len(contexts)), []
        while len(non_root := np.flatnonzero(contexts != ROOT)):
            rows = rows[non_root]
            contexts = contexts[non_root]
            levels.append((rows, contexts))
            contexts = tree.parents[contexts]
        for rows, contexts in reversed(levels):
            counts = self.count(token_ids[rows], contexts) - leave_out
            totals = tree.totals[contexts] - leave_out
            distinct_counts = tree.kinds[contexts] - leave_out * (counts == 0)
            probabilities[rows] = smooth_probabilities(
                counts, totals, distinct_counts, probabilities[rows], discount
            )
        return probabilities

    @cached_property
    def _entry_keys(self) -> np.ndarray:
        return pack_pair_keys(self.token_of, self.contexts)

    @cached_property
    def _root_counts(self) -> np.ndarray:
        counts = np.zeros(len(self.tokens) + 1, np.int64)
        rows = np.flatnonzero(self.contexts == ROOT)
        counts[self.token_of[rows]] = self.counts[rows]
        return counts


EMPTY_COUNTS = Counts(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)


def smooth_probabilities(
    counts: np.ndarray,
    totals: np.ndarray,
    kinds: np.ndarray,
    backoff_probs: np.ndarray,
    discount: float,
) -> np.ndarray:
    """Apply absolute discounting and redistribute the freed probability mass according to ``backoff_probs``."""
    mass = np.maximum(counts - discount, 0) + discount * kinds * backoff_probs
    return np.divide(mass, totals, out=backoff_probs.copy(), where=totals > 0)


def pack_pair_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack pairs of 32-bit integers into 64-bit keys that preserve the sort order of the pairs."""
    keys = np.left_shift(high, 32, dtype=np.int64)
    keys |= low
    return keys


def _compute_word_keys(words: pa.Array) -> np.ndarray:
    """Return a 64-bit key per word: its length and bytes if they fit, else a hash. The empty word maps to ``END``."""
    data, offsets = from_binary_array(words)
    sizes = np.diff(offsets)
    padded = np.append(data, np.zeros(8, np.uint8))
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    prefixes = windows[offsets[:-1]]
    long = np.flatnonzero(sizes >= 8)
    keys = prefixes << (64 - 8 * sizes).view(np.uint64)
    keys |= sizes.view(np.uint64)
    keys[long] = chain_hash(
        mix64(prefixes[long]) ^ sizes[long].view(np.uint64),
        mix64(windows[offsets[long + 1] - 8]),
    )
    very_long = long[sizes[long] > 16]
    word_bytes = (
        words.take(very_long).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    keys[very_long] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    return keys
