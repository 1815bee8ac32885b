"""An FM-index over word IDs, used to compute matching statistics for query text.

The text and its suffix array are discarded after construction. The index stores the Burrows-Wheeler transform in a
bit-packed wavelet tree, and the topology of the suffix tree's top levels as bit vectors. The topology lets the search
shorten a match that can't be extended instead of restarting it (Ohlebusch, Gog and Kügel, 2010).
"""

from __future__ import annotations

import numpy as np

from millrace.llm.arrays import sizes_to_offsets
from millrace.llm.suffixes import build_lcp_array, build_suffix_array

SEPARATOR = 0

_ONE = np.uint64(1)
_LOW_BIT_MASKS = (_ONE << np.arange(64, dtype=np.uint64)) - _ONE
_LANES = 2048


class BitVector:
    """A bit vector packed into 64-bit blocks, with a precomputed rank at the start of each block."""

    def __init__(self, bits: np.ndarray):
        self._blocks = np.packbits(
            np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little"
        ).view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._blocks)).astype(np.int32)
        self.n_zeros = len(bits) - int(self._before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block = positions >> 6
        return self._before[block] + np.bitwise_count(
            self._blocks[block] & _LOW_BIT_MASKS[positions & 63]
        )

    def next_one(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the first set bit at or after each position. Such a bit must exist."""
        block = positions >> 6
        bits = self._blocks[block] & ~_LOW_BIT_MASKS[positions & 63]
        misses = np.flatnonzero(bits == 0)
        block[misses] = (
            np.searchsorted(self._before, self._before[block[misses] + 1], "right") - 1
        )
        bits[misses] = self._blocks[block[misses]]
        return (block << 6) + np.bitwise_count(~bits & (bits - _ONE))

    def previous_one(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the last set bit at or before each position. Such a bit must exist."""
        block = positions >> 6
        bits = self._blocks[block] & (_LOW_BIT_MASKS[positions & 63] << _ONE | _ONE)
        misses = np.flatnonzero(bits == 0)
        block[misses] = np.searchsorted(self._before, self._before[block[misses]]) - 1
        bits[misses] = self._blocks[block[misses]]
        for shift in (1, 2, 4, 8, 16, 32):
            bits |= bits >> np.uint64(shift)
        return (block << 6) + np.bitwise_count(bits) - 1


class WaveletTree:
    """A pointerless wavelet tree in wavelet matrix layout, with one bit vector per level.

    Levels run from the least to the most significant bit, as in an LSD radix sort, so the leaves are in symbol order.
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self._levels = []
        for level in range((n_symbols - 1).bit_length()):
            is_set = (symbols >> level & 1).astype(bool)
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Apply one backward search step (LF mapping): count all smaller symbols plus equal ones before the position."""
        for level, bits in enumerate(self._levels):
            ranks = bits.rank(positions)
            positions = np.where(
                symbols >> level & 1, bits.n_zeros + ranks, positions - ranks
            )
        return positions


class FMIndex:
    """An FM-index of ``text`` that supports matches of up to ``depth`` symbols.

    All symbols must be less than ``n_symbols``, and each passage must end with ``SEPARATOR``.
    """

    def __init__(self, text: np.ndarray, n_symbols: int, depth: int):
        suffix_array = build_suffix_array(text, depth + 1)
        self._size, self._depth = len(text), depth
        self._preceding = WaveletTree(text[suffix_array - 1], n_symbols)
        self._shared = build_lcp_array(text, suffix_array, depth)
        # For each prefix length, mark the interval boundaries: rows where adjacent suffixes have a shorter LCP.
        boundaries = (
            self._shared < np.arange(depth + 1, dtype=self._shared.dtype)[:, None]
        )
        boundaries[:, [0, -1]] = True
        self._borders = BitVector(boundaries.ravel())

    def matching_statistics(self, query: np.ndarray) -> np.ndarray:
        """Return the length of the longest match starting at each position of ``query``, capped at the index depth.

        Matches never include a separator. The query is split into chunks (lanes) for a vectorized backward search.
        Lanes overlap on the right so that matches aren't truncated at lane boundaries.
        """
        statistics = np.zeros(len(query), self._shared.dtype)
        lane_width = max(self._depth, len(query) // _LANES)
        lane_start = np.arange(0, len(query), lane_width)
        pos = np.minimum(lane_start + lane_width + self._depth - 1, len(query)) - 1
        rows = np.tile([[0], [self._size]], len(pos))
        length = np.zeros_like(pos)
        while len(pos):
            symbols = query[pos]
            extended = self._preceding.sorted_place(symbols, rows)
            is_word = symbols != SEPARATOR
            matched = (extended[0] < extended[1]) & is_word
            should_advance = matched | ~is_word | (length == 0)
            shortened = np.flatnonzero(~matched | (length == self._depth))
            length = np.where(
                matched,
                np.minimum(length + 1, self._depth),
                self._shared[rows].max(axis=0) * is_word,
            )
            rows = np.where(matched, extended, rows)
            rows[:, shortened] = self._widen(rows[:, shortened], length[shortened])
            matched_in_lane = matched & (pos < lane_start + lane_width)
            statistics[pos[matched_in_lane]] = length[matched_in_lane]
            pos -= should_advance
            if not (active := pos >= lane_start).all():
                lane_start = lane_start[active]
                pos = pos[active]
                rows = rows[:, active]
                length = length[active]
        return statistics

    def _widen(self, rows: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Expand each suffix array interval in ``rows`` to all suffixes that share its first ``length`` symbols."""
        base = length * (self._size + 1)
        return (
            np.stack(
                [
                    self._borders.previous_one(base + rows[0]),
                    self._borders.next_one(base + rows[1]),
                ]
            )
            - base
        )
