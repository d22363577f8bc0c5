"""Partition a corpus's fixed-width byte windows so that identical windows share a bucket.

A window's bucket is derived from its anchor: the minimum hash of its 12-byte substrings. Adjacent
windows usually share an anchor and are shuffled as one text fragment, so the shuffle is about
three times the corpus size instead of ``width`` times. To avoid skew, windows with a hot anchor
are partitioned individually by a hash of the full window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from airgrade.llm import arrays

ANCHOR_BYTES = 12
BLOCK_SCHEMA = "route long, places binary, text binary"


@dataclass(frozen=True)
class Fragments:
    """Runs of ``windows`` consecutive windows at byte offset ``start`` of document ``doc_id``.

    ``text`` is empty for a fragment already known to duplicate text in an earlier document.
    """

    key: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    text: pa.LargeBinaryArray

    def take(self, indices: np.ndarray) -> Fragments:
        metadata = (self.key, self.doc_id, self.start, self.windows)
        return Fragments(
            *(column[indices] for column in metadata), self.text.take(indices)
        )


def _hash_substrings(
    uint64_view: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the ``length`` bytes at each start offset."""
    hashes = np.uint64(length)
    for offset in range(0, length, 8):
        chunks = uint64_view[offset:][starts] >> 8 * max(offset + 8 - length, 0)
        hashes = (hashes ^ hashes >> 32 ^ chunks) * np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _compute_anchors(data: bytes, width: int) -> np.ndarray:
    """Compute each window's anchor, doubling the sliding minimum's span to reduce passes."""
    length = min(ANCHOR_BYTES, width)
    min_hashes = _hash_substrings(
        arrays.sliding_uint64(data), slice(len(data) - length + 1), length
    )
    span = length
    while span < width:
        step = min(span - length + 1, width - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span += step
    return min_hashes


def _find_anchor_runs(data: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's start offset and anchor, processing chunks that fit in the CPU cache."""
    chunk_size = 1 << 15
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for offset in range(0, len(data) - width + 1, chunk_size):
        chunk_anchors = _compute_anchors(
            data[offset : offset + chunk_size + width - 1], width
        )
        changed = np.flatnonzero(arrays.changes(chunk_anchors))
        starts.append(offset + changed)
        anchors.append(chunk_anchors[changed])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    changed = arrays.changes(anchors)
    return starts[changed], anchors[changed]


def _hashes_to_keys(hashes: np.ndarray) -> np.ndarray:
    return (arrays.mix64(hashes) >> 1).astype(np.int64)


def split_into_fragments(
    doc_ids: np.ndarray,
    texts: Sequence[bytes],
    width: int,
    hot_keys: np.ndarray,
    shard: int = 0,
    num_shards: int = 1,
) -> Fragments:
    """Split texts of at least ``width`` bytes into fragments. Identical windows get the same key.

    Only fragments whose key maps to ``shard`` out of ``num_shards`` are returned.
    """
    data = b"".join(texts)
    bounds = arrays.offsets([len(text) for text in texts])
    run_starts, anchors = _find_anchor_runs(data, width)

    # Also split runs after each text's last window, and drop windows that cross text boundaries.
    window_ends = bounds[1:] - width + 1
    split_points = np.sort(np.concatenate([run_starts, bounds[:-1], window_ends]))
    starts = split_points[:-1]
    windows = np.diff(split_points)
    doc_idx = np.searchsorted(bounds, starts, "right") - 1
    is_valid = (windows > 0) & (starts < window_ends[doc_idx])
    starts = starts[is_valid]
    windows = windows[is_valid]
    doc_idx = doc_idx[is_valid]
    keys = _hashes_to_keys(anchors[np.searchsorted(run_starts, starts, "right") - 1])

    # Cap run length, which is unbounded for periodic text. Split hot-key runs into single windows.
    is_hot = pc.is_in(pa.array(keys), pa.array(hot_keys)).to_numpy(zero_copy_only=False)
    max_windows = np.where(is_hot, 1, width)
    fragment_counts = -(-windows // max_windows)
    run_idx = arrays.parent_indices(fragment_counts)
    offsets = arrays.concat_ranges(0, fragment_counts) * max_windows[run_idx]
    starts = starts[run_idx] + offsets
    windows = np.minimum(windows[run_idx] - offsets, max_windows[run_idx])
    keys = keys[run_idx]
    doc_idx = doc_idx[run_idx]
    is_hot = is_hot[run_idx]
    keys[is_hot] = _hashes_to_keys(
        _hash_substrings(arrays.sliding_uint64(data), starts[is_hot], width)
    )

    in_shard = (keys >> 48) % num_shards == shard
    keys = keys[in_shard]
    doc_idx = doc_idx[in_shard]
    starts = starts[in_shard]
    windows = windows[in_shard]
    text = _extract_substrings(data, starts, windows + width - 1)
    return Fragments(keys, doc_ids[doc_idx], starts - bounds[doc_idx], windows, text)


def _extract_substrings(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> pa.LargeBinaryArray:
    max_length = int(lengths.max(initial=1))
    windows = sliding_window_view(
        np.frombuffer(data + bytes(max_length), np.uint8), max_length
    )
    masks = np.arange(max_length) < np.arange(max_length + 1)[:, None]
    chunks = arrays.balanced_slices(lengths, 1 << 18)
    parts = [windows[starts[chunk]][masks[lengths[chunk]]] for chunk in chunks]
    return arrays.binary_array(b"".join(parts), lengths)


def combine(fragments: Fragments, buckets: int) -> Fragments:
    """Key fragments by bucket and mark exact duplicates of an earlier document's fragments.

    Duplicates have their text cleared and are bucketed by document ID, so a passage shared by
    many documents is sent to its own bucket only once per batch.
    """
    encoded = fragments.text.dictionary_encode()
    text_codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_codes, fragments.doc_id)
    is_duplicate = fragments.doc_id > min_doc_ids[text_codes]
    keys = (
        np.where(
            is_duplicate,
            _hashes_to_keys(fragments.doc_id.view(np.uint64)),
            fragments.key,
        )
        % buckets
    )
    text = pc.if_else(is_duplicate, pa.scalar(b"", pa.large_binary()), fragments.text)
    return Fragments(keys, fragments.doc_id, fragments.start, fragments.windows, text)


def pack_fragments(fragments: Fragments, buckets_per_route: int) -> Sequence:
    """Serialize fragments to ``BLOCK_SCHEMA`` columns, one compressed block per bucket range.

    The serialized bytes do not depend on the input order.
    """
    routes = fragments.key // buckets_per_route
    order = np.lexsort((fragments.start, fragments.doc_id, routes))
    fragments = fragments.take(order)
    routes = routes[order]
    route_starts = np.flatnonzero(arrays.changes(routes))
    compressor = zstandard.ZstdCompressor(level=1)
    metadata_blocks, text_blocks = [], []
    for start, end in pairwise([*route_starts.tolist(), len(routes)]):
        rows = slice(start, end)
        data, lengths = arrays.binary_parts(fragments.text[rows])
        doc_id_deltas = np.diff(fragments.doc_id[rows], prepend=0)
        columns = [
            fragments.key[rows],
            doc_id_deltas,
            fragments.start[rows],
            fragments.windows[rows],
        ]
        metadata_blocks.append(
            arrays.pack_integers(np.concatenate([*columns, lengths > 0]))
        )
        text_blocks.append(compressor.compress(data))
    return [routes[route_starts], metadata_blocks, text_blocks]


def unpack_fragments(blocks: pa.Table, width: int) -> Fragments:
    """Deserialize blocks produced by ``pack_fragments``."""
    metadata = [
        arrays.unpack_integers(block.as_py()).reshape(5, -1)
        for block in blocks["places"]
    ]
    for block in metadata:
        np.cumsum(block[1], out=block[1])
    keys, doc_ids, starts, windows, has_text = np.concatenate(metadata, axis=1)
    data = b"".join(
        map(zstandard.ZstdDecompressor().decompress, blocks["text"].to_pylist())
    )
    text = arrays.binary_array(data, has_text * (windows + width - 1))
    return Fragments(keys, doc_ids, starts, windows, text)
