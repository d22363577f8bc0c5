"""NumPy helpers for ragged arrays: variable-length sequences stored in one flat array."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard


def offsets(lengths) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def changes(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever a key differs from its previous value."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def balanced_slices(weights: np.ndarray, limit: int) -> list[slice]:
    """Split items into the fewest balanced slices exceeding ``limit`` by at most the last item."""
    bounds = offsets(weights)
    num_slices = max(1, -(-int(bounds[-1]) // limit))
    starts = np.searchsorted(
        bounds[:-1], np.arange(num_slices) * bounds[-1] // num_slices
    )
    return [slice(a, b) for a, b in pairwise([*starts.tolist(), len(weights)]) if a < b]


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals per group and return them sorted."""
    if not len(starts):
        return groups, starts, ends
    order = np.lexsort((starts, groups))
    groups = groups[order]
    starts = starts[order]
    ends = ends[order]
    group_offset = np.cumsum(changes(groups)) * (int(ends.max()) + 1)
    max_end = np.maximum.accumulate(ends + group_offset)
    first_idx = np.flatnonzero(
        np.concatenate([[True], (starts + group_offset)[1:] > max_end[:-1]])
    )
    return groups[first_idx], starts[first_idx], np.maximum.reduceat(ends, first_idx)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read the zero-padded 8 bytes at each offset as a big-endian uint64, preserving sort order."""
    return np.ndarray(len(data), ">u8", data + bytes(8), strides=1)


def binary_array(data, lengths: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from concatenated bytes and value lengths."""
    buffers = [None, pa.py_buffer(offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def binary_parts(strings: pa.LargeBinaryArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and value lengths. Inverse of ``binary_array``."""
    if not len(strings):
        return b"", np.zeros(0, np.int64)
    _, bounds, data = strings.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(strings) + 1, 8 * strings.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), np.diff(bounds)


def list_array(values, lengths) -> pa.ListArray:
    """Build an Arrow list array from flattened values and list lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def replace_rows(values: pa.Array, row_indices, replacements: pa.Array) -> pa.Array:
    """Return a copy of ``values`` with row ``row_indices[i]`` replaced by ``replacements[i]``."""
    take_indices = np.arange(len(values))
    take_indices[row_indices] = len(values) + np.arange(len(replacements))
    return pa.concat_arrays([values, replacements]).take(take_indices)


def pack_integers(values: np.ndarray) -> bytes:
    """Compress 64-bit integers with zstd, byte-shuffling first so small values compress well."""
    byte_planes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack_integers`` into a flat array."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return byte_planes.T.copy().view("<i8").ravel()
