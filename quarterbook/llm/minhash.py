"""Vectorized shingle sets and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from dataclasses import dataclass

import numpy as np

from quarterbook.llm.arrays import (
    GOLDEN_RATIO,
    sizes_to_offsets,
    chain_hash,
    mix64,
    sizes_to_segment_ids,
    find_run_offsets,
    segment_sums,
)
from quarterbook.llm.texts import Texts

_FRACTION_BITS = np.uint64(32)
_FRACTION_MASK = np.uint64(2**32 - 1)
_UNSET = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle hashes of each text in a batch, concatenated into one array."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle_words: int) -> "ShingleSets":
        """Build shingle sets from texts, lowercasing ASCII letters.

        A text with fewer than ``shingle_words`` words yields one shingle; a text with no words yields none.
        """
        words = texts.lower().words()
        word_hashes = np.append(words.hashes(), np.zeros(shingle_words, np.uint64))
        n_words = len(words.codes)
        words_left = words.bounds[words.owners + 1] - np.arange(n_words)
        hashes = np.zeros(n_words, np.uint64)
        for shift in range(shingle_words):
            hashes = chain_hash(
                hashes, word_hashes[shift : shift + n_words] * (words_left > shift)
            )
        is_shingle_start = (
            words_left >= np.minimum(words.counts, shingle_words)[words.owners]
        )
        hashes = hashes[is_shingle_start]
        text_ids = words.owners[is_shingle_start]
        for text_hashes in np.split(hashes, find_run_offsets(text_ids)[1:-1]):
            text_hashes.sort()
        distinct_indices = find_run_offsets(text_ids, hashes)[:-1]
        return cls(
            hashes[distinct_indices],
            np.bincount(text_ids[distinct_indices], minlength=len(texts)),
        )

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint (two columns) per set. Equal sets have equal fingerprints."""
        offsets = sizes_to_offsets(self.sizes)
        return np.column_stack(
            [
                segment_sums(values, offsets, np.uint64)
                for values in (self.hashes, mix64(self.hashes))
            ]
        )

    def signatures(self, length: int) -> np.ndarray:
        """Return one signature (row) per set.

        Two signatures match at any given position with probability equal to the Jaccard similarity of their sets.

        Each shingle permutes the positions and assigns j plus a random fraction to the position it ranks j-th;
        each position keeps its minimum value. No shingle can rank two positions first, which spreads the minima
        across shingles more evenly than independent hashes would and so lowers the variance. The Fisher-Yates
        shuffles advance together, one rank at a time. A set exits early once all its positions have a value,
        because later ranks can only produce larger ones.
        """
        signatures = np.full((len(self.sizes), length), _UNSET)
        seeds = self.hashes
        set_ids = sizes_to_segment_ids(self.sizes)
        permutations = rows = None
        for rank in range(length):
            random_bits = mix64(
                seeds + np.uint64((rank + 1) * int(GOLDEN_RATIO) % 2**64)
            )
            swap_indices = rank + (
                (random_bits >> _FRACTION_BITS) * np.uint64(length - rank)
                >> _FRACTION_BITS
            ).astype(np.int64)
            if rank == 0:
                positions = swap_indices
            else:
                positions = permutations[rows, swap_indices]
                permutations[rows, swap_indices] = permutations[rows, rank]
            hash_values = (
                np.uint64(rank) << _FRACTION_BITS | random_bits & _FRACTION_MASK
            )
            np.minimum.at(
                signatures.reshape(-1), set_ids * length + positions, hash_values
            )

            active_indices = np.flatnonzero((signatures.max(axis=1) == _UNSET)[set_ids])
            if not len(active_indices):
                break
            seeds = seeds[active_indices]
            set_ids = set_ids[active_indices]
            if rank == 0:
                # Large sets are complete after the first rank, so only shingles of small sets need a stored permutation.
                rows = np.arange(len(seeds))
                permutations = np.tile(
                    np.arange(length, dtype=np.min_scalar_type(length - 1)),
                    (len(seeds), 1),
                )
                permutations[rows, swap_indices[active_indices]] = 0
            else:
                rows = rows[active_indices]
        return signatures


def compute_band_keys(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Return a 64-bit LSH key for each band of ``band_rows`` positions, seeded per band to keep bands separate."""
    keys = mix64(np.arange(1, signatures.shape[1] // band_rows + 1))
    for row in range(band_rows):
        keys = chain_hash(keys, signatures[:, row::band_rows])
    return keys.view(np.int64)
