"""Per-worker cache of encoded text fragments that uses a third of the memory of a dict."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from quarterbook.llm.arrays import to_binary_array, from_binary_array, chain_hash, mix64

# The key is the fragment padded with at least one 0xFF byte, which is invalid UTF-8. Longer fragments are not cached.
KEY_BYTES = 24
VALUE_BYTES_PER_ENTRY = 32

_PADDING_MASKS = np.triu(np.full((KEY_BYTES + 1, KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)


class FragmentCache:
    """Vectorized linear-probing hash table from short UTF-8 strings to bytes. Evicts all entries when full."""

    def __init__(self, capacity: int):
        self._slots = np.full(3 * capacity, -1, np.int32)
        self._keys = np.zeros((capacity, KEY_BYTES // 8), np.uint64)
        self._bounds = np.zeros(capacity + 1, np.int64)
        self._values = np.zeros(capacity * VALUE_BYTES_PER_ENTRY, np.uint8)
        self._size = 0

    def get(self, fragments: pa.Array) -> pa.Array:
        """Return the cached value for each fragment, or null on a cache miss."""
        keys = _build_cache_keys(fragments)
        indices = np.full(len(fragments), -1)
        pending = np.arange(len(keys))
        slots = self._first_slots(keys)
        while len(pending):
            indices[pending] = entries = self._slots[slots]
            collided = (entries >= 0) & (
                self._keys.take(entries, axis=0) != keys.take(pending, axis=0)
            ).any(axis=1)
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._slots)
        return to_binary_array(self._values, self._bounds[: self._size + 1]).take(
            pa.array(indices, mask=indices < 0)
        )

    def put(self, fragments: pa.Array, values: pa.Array) -> None:
        """Insert as many fragments as fit. They must be distinct and not already cached."""
        cacheable = np.diff(from_binary_array(fragments)[1]) < KEY_BYTES
        data, offsets = from_binary_array(values.filter(cacheable))
        if self._size + cacheable.sum() > len(self._keys) or self._bounds[
            self._size
        ] + len(data) > len(self._values):
            self._slots[:], self._size = -1, 0
        count = min(
            len(self._keys), np.searchsorted(offsets, len(self._values), "right") - 1
        )
        pending = np.arange(self._size, self._size + count)
        used_bytes = self._bounds[self._size]
        self._keys[pending] = _build_cache_keys(fragments.filter(cacheable)[:count])
        self._bounds[pending + 1] = used_bytes + offsets[1 : count + 1]
        self._values[used_bytes : used_bytes + offsets[count]] = data[: offsets[count]]
        self._size += count

        slots = self._first_slots(self._keys[pending])
        while len(pending):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        first, second, third = keys.T
        return (
            chain_hash(chain_hash(mix64(first), second), third)
            % np.uint64(len(self._slots))
        ).astype(np.int64)


def _build_cache_keys(fragments: pa.Array) -> np.ndarray:
    data, offsets = from_binary_array(fragments)
    windows = sliding_window_view(
        np.append(data, np.zeros(KEY_BYTES, np.uint8)), KEY_BYTES
    )
    return windows[offsets[:-1]].view(np.uint64) | _PADDING_MASKS.take(
        np.minimum(np.diff(offsets), KEY_BYTES), axis=0
    )
