"""NumPy and Arrow helpers shared by the executor-side code of several operators."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_DTYPE_BY_WIDTH = ("<u1", "<u1", "<u2", "<u4", "<u4", "<u8", "<u8", "<u8", "<u8")


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def chain_hash(prefix_hash: np.ndarray, suffix_hash: np.ndarray) -> np.ndarray:
    """Combine the hashes of a sequence's prefix and suffix into one order-sensitive hash."""
    return mix64(prefix_hash * GOLDEN_RATIO + suffix_hash)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive equal values across all key arrays."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to zero."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    offsets = find_run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``count_values`` for pairs of integers from 0 to 2**31. Returns the majors, minors and counts."""
    pairs, counts = count_values(major.astype(np.int64) << 32 | minor)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def argsort_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices for pairs of integers from 0 to 2**31, and the run offsets of equal pairs."""
    keys = major.astype(np.int64)
    index_bits = len(major).bit_length()
    keys <<= int(minor.max(initial=0)).bit_length()
    keys |= minor
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return order, find_run_offsets(keys[order])
    # Packing the index into each key's low bits and sorting is several times faster than argsort.
    keys <<= index_bits
    keys |= np.arange(len(keys))
    keys.sort()
    return keys & (2**index_bits - 1), find_run_offsets(keys >> index_bits)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input's index into them. Fast for low-cardinality input."""
    encoded = pa.array(values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    return distinct[order], ranks[encoded.indices.to_numpy()]


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``factorize`` for 64-bit hashes. Presorting on the high bits keeps it fast even at high cardinality."""
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    coarse_order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    presorted = hashes[coarse_order]
    fine_order = np.argsort(presorted, kind="stable")
    offsets = find_run_offsets(presorted[fine_order])
    codes = np.empty(len(hashes), np.int32)
    codes[coarse_order[fine_order]] = sizes_to_segment_ids(np.diff(offsets))
    return presorted[fine_order[offsets[:-1]]], codes


def locate(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Binary-search ascending ``sorted_values`` for each target and return its index, or -1 if not found."""
    if not len(sorted_values):
        return np.full(np.shape(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def take(values: np.ndarray, indices: np.ndarray, fill_value: float = 0) -> np.ndarray:
    """Gather values at the indices returned by ``locate``, using ``fill_value`` where there was no match."""
    return (
        np.where(indices >= 0, values[indices], fill_value)
        if len(values)
        else np.full(indices.shape, fill_value)
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array with one value per segment of ``data``."""
    byte_offsets = np.ascontiguousarray(
        offsets if data.itemsize == 1 else offsets * data.itemsize, np.int64
    )
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def from_binary_array(
    values: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array to a flat ``dtype`` array and offsets. Inverse of ``to_binary_array``."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    items = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return items, (byte_offsets - byte_offsets[0]) // items.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize unsigned integer arrays into one compressed blob, so they can be shuffled as blocks instead of rows.

    Each array is split into byte planes, and all-zero high-order planes are dropped. Arrays that need all eight
    bytes are assumed to hold incompressible data such as hashes and are stored uncompressed.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    header = [len(arrays)]
    chunks = []
    for values in arrays:
        width = (int(values.max(initial=0)).bit_length() + 7) // 8
        downcast = np.ascontiguousarray(values, _DTYPE_BY_WIDTH[width])
        if width == 8:
            array_chunks = [downcast.tobytes()]
        else:
            byte_matrix = downcast.view(np.uint8).reshape(-1, downcast.itemsize)
            array_chunks = [
                compressor.compress(byte_matrix[:, plane].copy())
                for plane in range(width)
            ]
        header += [
            len(values),
            width,
            *map(len, array_chunks),
            *[0] * (7 - len(array_chunks)),
        ]
        chunks += array_chunks
    return b"".join([np.array(header, "<u4").tobytes(), *chunks])


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of ``pack_arrays`` into int64 arrays, preserving the bit patterns."""
    header = np.frombuffer(
        packed, "<u4", 9 * int.from_bytes(packed[:4], "little"), offset=4
    ).reshape(-1, 9)
    decompressor = zstandard.ZstdDecompressor()
    remaining = memoryview(packed)[4 + header.nbytes :]
    arrays = []
    for length, width, *sizes in header.tolist():
        if width == 8:
            values = np.frombuffer(remaining, "<u8", length)
            remaining = remaining[sizes[0] :]
        else:
            values = np.zeros(length, _DTYPE_BY_WIDTH[width])
            byte_matrix = values.view(np.uint8).reshape(-1, values.itemsize)
            for plane, size in enumerate(sizes[:width]):
                byte_matrix[:, plane], remaining = (
                    np.frombuffer(decompressor.decompress(remaining[:size]), np.uint8),
                    remaining[size:],
                )
        arrays.append(values.astype(np.int64))
    return arrays


def records(batches: Iterable[pa.RecordBatch], step: int = 64) -> Iterator[dict]:
    """Yield the rows of Arrow record batches as dicts, converting ``step`` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), step):
            yield from batch.slice(start, step).to_pylist()
