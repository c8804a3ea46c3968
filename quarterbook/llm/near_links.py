"""Exact verification of near-duplicate candidates within one tile, run inside a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quarterbook.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from quarterbook.llm.minhash import ShingleSets


class _IncidenceIndex:
    """Index of each member's values, restricted to values that occur in at least two members."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        codes = pa.array(values).dictionary_encode().indices.to_numpy()
        value_counts = np.bincount(codes)
        is_shared = value_counts[codes] > 1
        self.sizes = np.bincount(
            sizes_to_segment_ids(sizes)[is_shared], minlength=len(sizes)
        )
        self._codes, self._starts = codes[is_shared], sizes_to_offsets(self.sizes)
        self._marks = np.zeros(len(value_counts), bool)

    def common(self, member: int, candidates: np.ndarray) -> np.ndarray:
        """Count the values that ``member`` shares with each of the ``candidates``."""
        member_codes = self._codes[self._starts[member] : self._starts[member + 1]]
        self._marks[member_codes] = True
        hits = self._marks[
            self._codes[concat_ranges(self._starts[candidates], self.sizes[candidates])]
        ]
        self._marks[member_codes] = False
        return segment_sums(hits, sizes_to_offsets(self.sizes[candidates]))


def find_verified_links(
    shingle_sets: ShingleSets,
    buckets: list[list[int]],
    groups: np.ndarray,
    n_probes: int,
    threshold_percent: int,
) -> Iterator[tuple[int, int]]:
    """Yield enough links to connect all members that share a bucket and meet the Jaccard similarity threshold.

    Each of the first ``n_probes`` members is compared with all later members. Pairs already in the same group,
    whether from ``groups`` or from earlier merges, are skipped, so a tile yields fewer links than it has members.
    """
    shingle_index = _IncidenceIndex(shingle_sets.hashes, shingle_sets.sizes)
    bucket_index = _IncidenceIndex(
        np.concatenate(buckets), np.array([len(keys) for keys in buckets])
    )
    groups = groups.copy()

    def meets_threshold(
        overlap: np.ndarray, member: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= threshold_percent * (
            shingle_sets.sizes[member] + shingle_sets.sizes[candidates] - overlap
        )

    # Only shingles that occur in another member can be in an intersection, which gives an upper bound on similarity.
    eligible = np.flatnonzero(
        100 * shingle_index.sizes >= threshold_percent * shingle_sets.sizes
    )
    for next_index, member in enumerate(eligible[eligible < n_probes], 1):
        candidates = eligible[next_index:]
        candidates = candidates[groups[candidates] != groups[member]]
        candidates = candidates[
            meets_threshold(
                np.minimum(
                    shingle_index.sizes[member], shingle_index.sizes[candidates]
                ),
                member,
                candidates,
            )
        ]
        if not len(candidates):
            continue
        candidates = candidates[bucket_index.common(member, candidates) > 0]
        matches = candidates[
            meets_threshold(
                shingle_index.common(member, candidates), member, candidates
            )
        ]
        matched_groups, first_indices = np.unique(groups[matches], return_index=True)
        groups[np.isin(groups, matched_groups)] = groups[member]
        yield from ((member, other) for other in matches[first_indices])
