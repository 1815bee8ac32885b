"""Suffix array and LCP array construction for a shard of words within a single task."""

from __future__ import annotations

import numpy as np

from millrace.llm.arrays import is_run_start


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of non-negative ``symbols``, sorted by at least the first ``depth`` symbols.

    Uses prefix doubling, packing as many ranks into each sort key as fit in 63 bits. Only tied suffixes are re-sorted,
    so typical text takes two or three passes and a duplicate substring of length n takes log n.
    """
    size = len(symbols)
    rank = np.append(symbols.astype(np.int64) + 1, 0)
    suffix_array = np.arange(size)
    tied_idx = np.arange(size)
    prefix_length = 1
    while len(tied_idx):
        bits = int(rank.max()).bit_length()
        starts = suffix_array[tied_idx]
        keys = rank[starts]
        for step in range(1, 63 // bits):
            keys = keys << bits | rank[np.minimum(starts + step * prefix_length, size)]
        order = np.argsort(keys)
        suffix_array[tied_idx] = starts = starts[order]
        is_group_start = is_run_start(keys[order])
        rank[starts] = np.maximum.accumulate(np.where(is_group_start, tied_idx, 0)) + 1
        tied_idx = tied_idx[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 63 // bits
        if prefix_length >= depth:
            break
    return suffix_array


def build_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each sorted suffix's LCP length with its predecessor, capped at ``depth``, plus a trailing zero."""
    padded = np.append(symbols, np.full(depth, -1, symbols.dtype))
    lcp = np.zeros(len(suffix_array) + 1, np.min_scalar_type(depth))
    rows = np.arange(1, len(suffix_array))
    for offset in range(depth):
        rows = rows[
            padded[suffix_array[rows] + offset]
            == padded[suffix_array[rows - 1] + offset]
        ]
        lcp[rows] = offset + 1
    return lcp
