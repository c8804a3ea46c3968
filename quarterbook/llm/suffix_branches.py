"""Sharded storage for the rare contexts of a probabilistic suffix tree, which are too numerous to broadcast.

A branch is a subtree: a context whose parent is in the broadcast trunk, plus all longer contexts that have it as a
suffix. Each branch is stored entirely in one shard, and because its contexts are rare it cannot cause skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np

from quarterbook.llm.arrays import (
    chain_hash,
    factorize_hashes,
    locate,
    sizes_to_segment_ids,
    pack_arrays,
    find_run_offsets,
    argsort_pairs,
    take,
    count_pairs,
    unpack_arrays,
)
from quarterbook.llm.hash_tables import HashIndex, factorize_keys, occurrences
from quarterbook.llm.suffix_tree import (
    ContextTree,
    Counts,
    Tokens,
    pack_pair_keys,
    smooth_probabilities,
)


@dataclass(frozen=True)
class Paths:
    """Occurrences of ``tokens``, each with its trunk context and at least one word preceding that context.

    ``words`` holds one array per depth below the trunk, with one word for each path that reaches that depth.
    """

    tokens: np.ndarray
    states: np.ndarray
    lengths: np.ndarray
    words: list[np.ndarray]

    @classmethod
    def by_shard(
        cls,
        tokens: Tokens,
        positions: np.ndarray,
        states: np.ndarray,
        tree: ContextTree,
        n_shards: int,
    ) -> tuple[dict[int, bytes], np.ndarray]:
        """Build the paths from ``positions`` that may match a branch, and partition them by that branch's shard.

        Returns the serialized paths per shard and their positions in the same order. A path extends backwards until
        it hits the tree's maximum depth, the start of the text, or a context rejected by the Bloom filter.
        """
        hashes = tokens.hashes
        max_lengths = tokens.reach(tree.max_depth)
        bloom_filter = tree.branch_sieve
        depths = tree.depths.astype(max_lengths.dtype).take(states)
        lengths, path_starts = (
            max_lengths.take(positions) - depths,
            positions - depths - 1,
        )
        branch_hashes = chain_hash(
            tree.hashes.take(states), hashes.take(path_starts, mode="wrap")
        )
        rows = np.flatnonzero(
            lengths > 0
            if bloom_filter is None
            else (lengths > 0) & bloom_filter.passes(branch_hashes)
        )
        if bloom_filter is not None:
            active_rows, contexts = rows, branch_hashes[rows]
            for step in range(1, tree.max_depth):
                extendable = np.flatnonzero(lengths[active_rows] > step)
                active_rows = active_rows[extendable]
                contexts = chain_hash(
                    contexts[extendable], hashes[path_starts[active_rows] - step]
                )
                lengths[active_rows.compress(~bloom_filter.passes(contexts))] = step
        shard_ids = ((branch_hashes[rows] >> 32) * n_shards >> 32).astype(
            np.min_scalar_type(n_shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        rows, shard_ids, payloads = rows[order], shard_ids[order], {}
        positions, states, lengths, path_starts = (
            values.take(rows) for values in (positions, states, lengths, path_starts)
        )
        for start, end in pairwise(find_run_offsets(shard_ids)):
            shard_slice = slice(start, end)
            words = [
                hashes.take(
                    path_starts[shard_slice].compress(lengths[shard_slice] > step)
                    - step
                )
                for step in range(tree.max_depth)
            ]
            payloads[int(shard_ids[start])] = cls(
                hashes.take(positions[shard_slice]),
                states[shard_slice],
                lengths[shard_slice],
                words,
            ).pack(tree)
        return payloads, positions

    @classmethod
    def unpack(cls, tree: ContextTree, *payloads: bytes) -> "Paths":
        """Deserialize and concatenate one or more payloads produced by ``pack``."""
        parts = []
        for codes, unencoded, states, lengths in map(unpack_arrays, payloads):
            lengths = lengths.astype(np.min_scalar_type(tree.max_depth))
            split_offsets = np.cumsum(
                [
                    np.count_nonzero(lengths >= length)
                    for length in range(tree.max_depth)
                ]
            )
            parts.append(
                (
                    states.astype(np.int32),
                    lengths,
                    *np.split(tree.lexicon.decode(codes, unencoded), split_offsets),
                )
            )
        states, lengths, tokens, *words = (
            map(np.concatenate, zip(*parts, strict=True)) if parts[1:] else parts[0]
        )
        return cls(tokens, states, lengths, words)

    def pack(self, tree: ContextTree) -> bytes:
        """Serialize the paths to a single compressed payload."""
        return pack_arrays(
            *tree.lexicon.encode(np.concatenate([self.tokens, *self.words])),
            self.states,
            self.lengths
        )

    def shortened(self, lengths: np.ndarray) -> "Paths":
        """Truncate each path to its entry in ``lengths``, dropping paths that become empty."""
        words = [
            step_words.compress(lengths.compress(self.lengths > step) > step)
            for step, step_words in enumerate(self.words)
        ]
        rows = np.flatnonzero(lengths > 0)
        return Paths(self.tokens[rows], self.states[rows], lengths[rows], words)

    def steps(
        self,
        tree: ContextTree,
        predicate: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth below the trunk, yield the indices of the paths that reach it and their context hashes.

        A path ends before the first context that ``predicate`` rejects.
        """
        rows = np.arange(len(self.states))
        contexts = tree.hashes.take(self.states)
        for step, words in enumerate(self.words[: self.lengths.max(initial=0)]):
            if step:
                extendable = np.flatnonzero(self.lengths[rows] > step)
                rows = rows[extendable]
                contexts = contexts[extendable]
            if len(rows) < len(words):
                words = words[np.cumsum(self.lengths > step)[rows] - 1]
            contexts = chain_hash(contexts, words)
            if predicate:
                accepted = np.flatnonzero(predicate(contexts))
                rows = rows[accepted]
                contexts = contexts[accepted]
            yield rows, contexts

    def trunk_counts(self, tree: ContextTree) -> tuple[Counts, np.ndarray]:
        """Count (token, trunk context) pairs over the paths whose token occurs more than once in their branch.

        Also returns each path's 1-based entry id in those counts, or 0 for the other paths.

        Only the counted paths need a trunk probability. Under leave-one-out, any other token is unseen throughout its
        branch, so each context scales its probability by a factor that does not depend on that probability.
        """
        branch_hashes = chain_hash(tree.hashes.take(self.states), self.words[0])
        rows = np.flatnonzero(occurrences(chain_hash(branch_hashes, self.tokens)) > 1)
        entry_ids = np.zeros_like(self.states)
        (tokens, token_ids), states = (
            _factorize_sorted(self.tokens[rows]),
            self.states[rows],
        )
        order, offsets = argsort_pairs(token_ids, states)
        first_indices = order[offsets[:-1]]
        counts = np.diff(offsets)
        entry_ids[rows[order]] = sizes_to_segment_ids(counts) + 1
        return (
            Counts(tokens, token_ids[first_indices], states[first_indices], counts),
            entry_ids,
        )

    def tested(self, tree: ContextTree, min_count: int) -> "Paths":
        """Truncate the paths to contexts that occur at least ``min_count`` times.

        This instance must contain every path of the branches it covers.
        """
        lengths = np.zeros_like(self.lengths)
        for length, (rows, _) in enumerate(
            self.steps(tree, lambda contexts: occurrences(contexts) >= min_count), 1
        ):
            lengths[rows] = length
        return self.shortened(lengths)

    def retained(
        self,
        tree: ContextTree,
        entry_ids: np.ndarray,
        trunk_probs: np.ndarray,
        discount: float,
        min_divergence: float,
    ) -> "Paths":
        """Prune the paths to contexts whose divergence is at least ``min_divergence``, plus their suffixes.

        This instance must contain every path of the branches it covers. ``entry_ids`` comes from ``trunk_counts``, and
        ``trunk_probs`` holds the leave-one-out probability of each entry.
        """
        probs = np.append(1.0, trunk_probs).take(entry_ids)
        levels = []
        for rows, contexts in self.steps(tree):
            (hashes, context_ids), recurring = factorize_keys(contexts), np.flatnonzero(
                entry_ids[rows] > 0
            )
            pair_keys, pair_ids = factorize_keys(
                pack_pair_keys(context_ids[recurring], entry_ids[rows[recurring]])
            )
            counts = np.zeros(len(rows))
            repeats = np.bincount(pair_ids) - 1
            totals = np.bincount(context_ids)
            counts[recurring] = repeats[pair_ids]
            distinct_counts = totals - np.bincount(
                pair_keys >> 32, repeats, len(hashes)
            )
            n_distinct = distinct_counts.take(context_ids) - (counts == 0)
            parent_probs = probs[rows]
            probs[rows] = context_probs = smooth_probabilities(
                counts,
                (totals - 1.0).take(context_ids),
                n_distinct,
                parent_probs,
                discount,
            )
            levels.append(
                (
                    rows,
                    context_ids,
                    np.bincount(context_ids, np.log(context_probs / parent_probs))
                    >= min_divergence,
                )
            )
        lengths = np.zeros_like(self.lengths)
        for rows, context_ids, is_retained in reversed(levels):
            is_retained[context_ids.compress(lengths[rows] > 0)] = True
            lengths[rows] += is_retained.take(context_ids)
        return self.shortened(lengths)


@dataclass(frozen=True)
class Branches:
    """One shard's context hashes in ascending order, with the ``counts`` of the tokens that follow each context."""

    hashes: np.ndarray
    counts: Counts

    @classmethod
    def of(cls, paths: Paths, tree: ContextTree) -> "Branches":
        """Build branches from ``paths``, which must be non-empty and contain every occurrence of their contexts."""
        rows, contexts = map(np.concatenate, zip(*paths.steps(tree), strict=True))
        (hashes, context_ids), (tokens, token_ids) = _factorize_sorted(
            contexts
        ), _factorize_sorted(paths.tokens)
        return cls(hashes, Counts(tokens, *count_pairs(token_ids[rows], context_ids)))

    @classmethod
    def merged(cls, parts: "list[Branches]") -> "Branches":
        """Merge several sets of branches into one."""
        hashes = np.sort(np.concatenate([part.hashes for part in parts]))
        counts = [
            replace(
                part.counts, contexts=locate(hashes, part.hashes)[part.counts.contexts]
            )
            for part in parts
        ]
        return cls(hashes, Counts.merged(counts))

    def weights(
        self, paths: Paths, tree: ContextTree, discount: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's interpolation terms: its probability is ``branch_prob + backoff_weight * trunk_prob``."""
        branch_probs = np.zeros(len(paths.tokens))
        backoff_weights = np.ones(len(paths.tokens))
        (context_index, token_index, entry_index), (totals, distinct_counts) = (
            self._indexes,
            self._sizes,
        )
        token_ids = token_index.locate(paths.tokens)
        for rows, hashes in paths.steps(tree):
            context_ids = context_index.locate(hashes)
            rows = rows[context_ids >= 0]
            context_ids = context_ids[context_ids >= 0]
            counts = take(
                self.counts.counts,
                entry_index.locate(pack_pair_keys(token_ids[rows], context_ids)),
            )
            total = totals.take(context_ids)
            n_distinct = distinct_counts.take(context_ids)
            branch_probs[rows] = smooth_probabilities(
                counts, total, n_distinct, branch_probs[rows], discount
            )
            backoff_weights[rows] *= discount * n_distinct / total
        return branch_probs, backoff_weights

    @cached_property
    def _indexes(self) -> list[HashIndex]:
        entry_keys = pack_pair_keys(self.counts.token_of, self.counts.contexts)
        return [
            HashIndex(keys) for keys in (self.hashes, self.counts.tokens, entry_keys)
        ]

    @cached_property
    def _sizes(self) -> tuple[np.ndarray, np.ndarray]:
        return np.bincount(self.counts.contexts, self.counts.counts), np.bincount(
            self.counts.contexts
        )


def _factorize_sorted(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize like ``factorize_hashes``, but deduplicate first so that only distinct hashes are sorted."""
    distinct, group_ids = factorize_keys(hashes)
    distinct, sorted_positions = factorize_hashes(distinct)
    return distinct, sorted_positions.take(group_ids)
