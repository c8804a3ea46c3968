"""Vectorized grouping and lookup of 64-bit keys, at a cost per key that is independent of the array size.

Each key is hashed to a slot, and each slot stores one key. The few keys that collide are rehashed into another table
with a different hash function. Keys are always compared in full, so the results are exact.
"""

import numpy as np

from quarterbook.llm.arrays import GOLDEN_RATIO


class HashIndex:
    """Hash-based alternative to ``locate`` for repeated lookups in distinct, unsorted keys."""

    def __init__(self, keys: np.ndarray):
        self._keys, self._tables = keys, []
        rows = np.arange(len(keys), dtype=np.int32)
        while len(rows):
            table = np.full(
                (8 if self._tables else 2) << len(rows).bit_length(), -1, np.int32
            )
            slots = _slots(keys, table, len(self._tables))
            table[slots] = rows
            self._tables.append(table)
            collisions = np.flatnonzero(table.take(slots) != rows)
            rows, keys = rows[collisions], keys[collisions]

    def locate(self, query_keys: np.ndarray, attempt: int = 0) -> np.ndarray:
        """Return the index of each query key, or -1 if it is not found."""
        if attempt == len(self._tables) or not len(query_keys):
            return np.full(len(query_keys), -1)
        table = self._tables[attempt]
        indices = table.take(_slots(query_keys, table, attempt)).astype(np.int64)
        collisions = np.flatnonzero(
            (self._keys.take(indices) != query_keys) & (indices >= 0)
        )
        indices[collisions] = self.locate(query_keys[collisions], attempt + 1)
        return indices


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in arbitrary order, and the index of each input key among them."""
    representatives = _find_representatives(keys, 0)
    unique_rows = np.flatnonzero(representatives == np.arange(len(keys)))
    codes = np.empty(len(keys), np.int32)
    codes[unique_rows] = np.arange(len(unique_rows), dtype=np.int32)
    return keys[unique_rows], codes.take(representatives).astype(np.int64)


def occurrences(keys: np.ndarray) -> np.ndarray:
    """Return, for each key, the number of times it occurs in ``keys``."""
    representatives = _find_representatives(keys, 0)
    return np.bincount(representatives).take(representatives)


def _find_representatives(keys: np.ndarray, attempt: int) -> np.ndarray:
    """Return, for each key, the index of the one occurrence that represents all equal keys."""
    table = np.empty(1 << max(len(keys).bit_length(), 8), np.int32)
    slots = _slots(keys, table, attempt)
    table[slots] = np.arange(len(keys), dtype=np.int32)
    representatives = table.take(slots).astype(np.int64)
    collisions = np.flatnonzero(keys.take(representatives) != keys)
    if len(collisions):
        representatives[collisions] = collisions[
            _find_representatives(keys[collisions], attempt + 1)
        ]
    return representatives


def _slots(keys: np.ndarray, table: np.ndarray, attempt: int) -> np.ndarray:
    slots = keys.view(np.uint64) * np.uint64(pow(int(GOLDEN_RATIO), attempt + 1, 2**64))
    slots >>= np.uint64(65 - len(table).bit_length())
    return slots.view(np.int64)
