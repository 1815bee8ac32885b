"""Signature trees for Jaccard similarity joins on the sets within a single task."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from millrace.llm.arrays import offsets_to_group_ids

FAN_OUT = 4
_CHILDREN = np.indices((FAN_OUT, FAN_OUT)).reshape(2, -1)
_BLOCKS_AT_ONCE = 1 << 18


class TreeLevel(NamedTuple):
    """One level of the tree. Each node stores the OR of its subtree's bitmaps and its minimum and maximum set size."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> TreeLevel:
        child_starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, child_starts),
            np.minimum.reduceat(self.smallest, child_starts),
            np.maximum.reduceat(self.largest, child_starts),
        )


def build_signatures(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, with a dedicated bit for each token that appears in at least two sets.

    Other tokens can't contribute to an overlap, so the AND of two signatures is exactly the intersection of their sets.
    """
    _, token_ids, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts[token_ids] > 1
    bit = (np.cumsum(counts > 1) - 1)[token_ids[is_shared]]
    bitmaps = np.zeros((len(offsets) - 1, bit.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (offsets_to_group_ids(offsets)[is_shared], bit >> 6),
        np.uint64(1) << (bit & 63).astype(np.uint64),
    )
    return bitmaps


def shared_bits(
    left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Count the bits set in both ``left[a]`` and ``right[b]`` for each pair of rows."""
    counts = np.empty(len(a), np.int64)
    chunk_size = max(1, _BLOCKS_AT_ONCE // left.shape[1])
    for start in range(0, len(a), chunk_size):
        chunk = slice(start, start + chunk_size)
        counts[chunk] = np.bitwise_count(left[a[chunk]] & right[b[chunk]]).sum(axis=1)
    return counts


def find_similar_pairs(
    bitmaps: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
    left: np.ndarray,
    right: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of ``left`` and ``right`` sets that meet the threshold. Omit ``right`` for a self-join.

    Both trees are traversed together, level by level. A node pair is pruned as soon as the upper bound on its overlap,
    derived from the bitmaps and set sizes, is too small. At the leaves this bound is exact.
    """
    is_self_join = right is None
    left = _order_by_similarity(bitmaps, sizes, left)
    right = left if is_self_join else _order_by_similarity(bitmaps, sizes, right)
    levels = [
        tuple(
            TreeLevel(bitmaps[side], sizes[side], sizes[side]) for side in (left, right)
        )
    ]
    while max(len(level.bitmaps) for level in levels[-1]) > 1:
        levels.append(tuple(level.parents() for level in levels[-1]))

    a = b = np.zeros(1, np.int64)
    for left_level, right_level in reversed(levels):
        a = (FAN_OUT * a[:, None] + _CHILDREN[0]).ravel()
        b = (FAN_OUT * b[:, None] + _CHILDREN[1]).ravel()
        is_valid = (
            (a < len(left_level.bitmaps))
            & (b < len(right_level.bitmaps))
            & ((a <= b) | (not is_self_join))
        )
        a, b = a[is_valid], b[is_valid]
        overlap = np.minimum(
            shared_bits(left_level.bitmaps, right_level.bitmaps, a, b),
            left_level.largest[a],
        )
        overlap = np.minimum(overlap, right_level.largest[b])
        union = (
            np.maximum(left_level.smallest[a], overlap)
            + np.maximum(right_level.smallest[b], overlap)
            - overlap
        )
        is_candidate = overlap * threshold.denominator >= union * threshold.numerator
        a, b = a[is_candidate], b[is_candidate]
    is_distinct = left[a] != right[b]
    return left[a[is_distinct]], right[b[is_distinct]]


def _order_by_similarity(
    bitmaps: np.ndarray, sizes: np.ndarray, set_idx: np.ndarray
) -> np.ndarray:
    """Sort set indices so that similar sets tend to be adjacent, which keeps the parent bitmaps sparse."""
    first_block = (bitmaps[set_idx] != 0).argmax(axis=1)
    return set_idx[
        np.lexsort((sizes[set_idx], bitmaps[set_idx, first_block], first_block))
    ]
