"""A most-significant-digit radix sort of suffixes that stops at a given depth."""

from __future__ import annotations

import numpy as np

from airgrade.llm.arrays import changes, sliding_uint64

DIGIT_BYTES = 8


def find_duplicate_prefixes(
    data: bytes, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the suffixes of ``data`` that share their first ``depth`` bytes with another suffix.

    ``suffixes`` holds start offsets, each followed by at least ``depth`` bytes. Each pass sorts
    every group by its next eight bytes and splits it where they differ. Singleton groups are
    dropped after each pass, so only duplicated text is sorted to the full depth.

    Returns the remaining suffixes in sorted order and a mask marking the start of each group.
    """
    digit_at = sliding_uint64(data)
    is_group_start = np.arange(len(suffixes)) == 0
    for offset in range(0, depth, DIGIT_BYTES):
        excess_bits = 8 * max(offset + DIGIT_BYTES - depth, 0)
        digits = digit_at[suffixes + offset] >> excess_bits
        if (changes(digits) & ~is_group_start).any():
            order = _order_within_groups(digits, is_group_start)
            suffixes = suffixes[order]
            is_group_start |= changes(digits[order])
        duplicate_idx = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        suffixes = suffixes[duplicate_idx]
        is_group_start = is_group_start[duplicate_idx]
    return suffixes, is_group_start


def _order_within_groups(digits: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    order = np.argsort(digits)
    if not is_group_start[1:].any():
        return order
    # Sorting packed (group, rank) integers is much faster than a stable sort by group.
    group_and_rank = np.cumsum(is_group_start)[order] << 32 | np.arange(len(order))
    return order[np.sort(group_and_rank) & 0xFFFFFFFF]
