"""Valid transitions between the pieces of a BPE vocabulary.

BPE repeatedly merges the adjacent pair that forms the highest-scoring piece, taking the leftmost on ties. The first
merge across a boundary would also happen if the two pieces beside it were encoded in isolation. So a segmentation
matches the BPE output if and only if every adjacent pair, encoded in isolation, yields the same two pieces. This turns
the global merge order into a local constraint on lattice transitions, which a search can apply incrementally.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import partial
from itertools import pairwise

_NEVER = -math.inf
_MOST_PAIRS = 1 << 19

# One stage of merging a piece's characters into a single symbol: (first symbol, last symbol, next merge score).
_Stage = tuple[str, str, float]


class _LazyCache(dict):
    """A dict that computes and memoizes each value on first lookup."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable[[str], object]):
        self._compute = compute

    def __missing__(self, key: str) -> object:
        self[key] = result = self._compute(key)
        return result


class Transitions(_LazyCache):
    """Lookup table where ``transitions[right][left]`` is true if ``right`` may follow ``left``.

    ``left`` is empty at the start of a text. Entries are computed lazily and kept in a bounded cache.
    """

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(lambda right: _LazyCache(partial(self._may_follow, right)))
        self._scores, self._stages, self._n_pairs = (
            scores,
            _LazyCache(self._stages_of),
            0,
        )

    def __reduce__(self) -> tuple:
        return Transitions, (self._scores,)

    def _may_follow(self, right: str, left: str) -> bool:
        self._n_pairs += 1
        if self._n_pairs % _MOST_PAIRS == 0:
            for cache in (self._stages, *self.values()):
                cache.clear()
        is_reachable = self._stages[right][-1][0] == right
        return is_reachable and (not left or self._stay_apart(left, right))

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both pieces' merges in order and return True if no merge across the boundary ever takes priority."""
        left_stages = iter(self._stages[left])
        right_stages = iter(self._stages[right])
        (_, last_symbol, left_score), (first_symbol, _, right_score) = next(
            left_stages
        ), next(right_stages)
        while True:
            boundary_score = self._scores.get(last_symbol + first_symbol, _NEVER)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NEVER:
                return True
            if left_score >= right_score:
                _, last_symbol, left_score = next(left_stages)
            else:
                first_symbol, _, right_score = next(right_stages)

    def _stages_of(self, piece: str) -> list[_Stage]:
        symbols, stages = list(piece), []
        while True:
            merge_scores = [
                self._scores.get(left + right, _NEVER)
                for left, right in pairwise(symbols)
            ]
            stages.append(
                (
                    symbols[0],
                    symbols[-1],
                    best_score := max(merge_scores, default=_NEVER),
                )
            )
            if best_score == _NEVER:
                return stages
            index = merge_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
