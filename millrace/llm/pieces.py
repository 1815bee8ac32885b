"""SentencePiece tokenization with streaming Viterbi, and detokenization.

The ``sentencepiece`` package is only used to read the model file, but the token ids match its output. For a unigram
model, they are the highest-scoring path. A BPE model's scores define a merge order, which restricts transitions between
pieces (see ``merge_order``) and leaves exactly one path to each boundary.

Unlike the package, this module never normalises text, treats a literal "▁" as a space, or special-cases
user-defined symbols. With byte fallback, every text therefore round-trips losslessly.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.llm.arrays import (
    sizes_to_offsets,
    from_bytes,
    to_list_array,
    null_where,
    to_bytes,
)
from millrace.llm.merge_order import Transitions
from millrace.llm.runtime import Columns, batch_columns

_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_FALLBACK_PENALTY = 10.0
_SLICE_BYTES = 2 << 20
_MOST_CACHED_BYTES = 128 << 20
_BYTES_PER_CACHE_ENTRY = 130

# One piece on a path: (negated length in characters, score, ids in reverse order, text).
_Step = tuple[int, float, tuple[int, ...], str]
_START: _Step = (0, 0.0, (), "")


class _AutomatonState(dict):
    """State for the longest suffix of the input that is a prefix of a piece. Maps a character to the next state.

    ``steps`` lists the pieces that end here, longest first. ``open_since`` holds the lengths of the partial matches
    that may still be extended. For BPE models, ``rules`` holds (start offset, allowed predecessors, step) for each step.
    """

    __slots__ = ("follow", "open_since", "rules", "steps", "text")

    def __missing__(self, character: str) -> _AutomatonState:
        self[character] = state = self.follow(self.text + character)
        return state


class PieceModel:
    """A vocabulary of scored pieces, with a word's leading space stored as a plain space.

    ``surfaces`` maps each id to its bytes. An out-of-vocabulary character is encoded with ``byte_ids`` if available,
    otherwise as ``unknown_id``. With ``by_merges``, scores are BPE merge priorities: the highest is merged first.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        surfaces: Sequence[bytes],
        unknown_id: int,
        byte_ids: Sequence[int] = (),
        end_id: int | None = None,
        leading_space: bool = True,
        by_merges: bool = False,
    ):
        self.unknown_id = unknown_id
        self.byte_ids = byte_ids
        self.end_id = end_id
        self.leading_space = leading_space
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.id_type = np.dtype("<u2" if len(surfaces) <= 1 << 16 else "<u4")
        self.window = max(map(len, pieces), default=1)
        self.fallback_score = (
            min((score for _, score in pieces.values()), default=0.0)
            - _FALLBACK_PENALTY
        )
        self._steps = {
            piece: (-len(piece), score, (token_id,), piece)
            for piece, (token_id, score) in pieces.items()
        }
        self._transitions = (
            Transitions({piece: score for piece, (_, score) in pieces.items()})
            if by_merges
            else None
        )
        self._advance = _advance_by_merges if by_merges else _advance_by_scores
        self._beginnings = {
            piece[:end] for piece in pieces for end in range(1, len(piece) + 1)
        }
        # True for byte pairs that no piece or character spans. All paths converge there, regardless of context.
        self._meet = np.ones((256, 256), bool)
        self._meet[:, 0x80:0xC0] = False
        for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
            self._meet[pair] = False
        self._forget()

    def __getstate__(self) -> dict:
        return vars(self) | dict.fromkeys(("_root", "_states", "_cache"))

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        self._forget()

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a ``.model`` file on the driver. Executors receive the vocabulary by broadcast."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        pieces, surfaces, byte_ids = {}, [], {}
        for token_id in range(len(model)):
            piece = model.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            if model.is_byte(token_id):
                byte_ids[value := int(piece[1:-1], 16)] = token_id
                surfaces.append(bytes([value]))
            elif model.is_unknown(token_id) or model.is_control(token_id):
                surfaces.append(
                    _UNKNOWN_SURFACE.encode() if model.is_unknown(token_id) else b""
                )
            else:
                surfaces.append(piece.encode())
                if not model.is_unused(token_id):
                    pieces[piece] = token_id, model.get_score(token_id)
        return cls(
            pieces,
            surfaces,
            model.unk_id(),
            [byte_ids[value] for value in sorted(byte_ids)],
            model.eos_id() if model.eos_id() >= 0 else None,
            model.encode("a", out_type=str)[0].startswith(_SPACE_MARK),
            # BPE merge ranks are integers, whereas unigram log probabilities are not.
            by_merges=all(score.is_integer() for _, score in pieces.values()),
        )

    def stream_ids(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield the token ids of the best segmentation as they become final.

        Only boundaries that start a partial match stay active, and none is further back than the longest piece. Once
        a full window of text is pending, their paths are backtracked; the ids up to the convergence point are emitted
        and dropped from the buffer. Ties go to the path with the longer last piece.
        """
        # The best score and its backpointer for each boundary since the last commit.
        scores, pointers = [0.0], [_START]
        state = self._root
        next_check = self.window
        characters = iter(characters)
        while True:
            state = self._advance(
                state,
                islice(characters, next_check + 1 - len(pointers)),
                scores,
                pointers,
            )
            if len(pointers) <= next_check:
                break
            convergence_point = _find_convergence_point(pointers, state.open_since)
            yield from _backtrack(pointers, convergence_point)
            del scores[:convergence_point], pointers[:convergence_point]
            # Double the check interval to avoid quadratic time on text where the paths don't converge.
            next_check = max(self.window, 2 * len(pointers))
        yield from _backtrack(pointers, len(pointers) - 1)

    def encode_batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text.

        Texts are first split wherever all paths must converge, roughly at every word, so that repeated segments are
        served from the cache instead of being encoded again.
        """
        data, offsets = to_bytes(texts)
        data = np.frombuffer(data, np.uint8)
        if self.leading_space:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], ord(" "))
            offsets = offsets + sizes_to_offsets(non_empty)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._meet.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        segments = from_bytes(data, split_points).dictionary_encode()
        if self._cached_bytes > _MOST_CACHED_BYTES:
            self._forget()
        # Sort for locality: consecutive searches reuse automaton states that are still in the CPU cache.
        get_cached = self._cache.get
        order = pc.sort_indices(segments.dictionary)
        distinct = (
            segments.dictionary.take(order).to_numpy(zero_copy_only=False).tolist()
        )
        packed = pa.array(
            [get_cached(segment) or self._search(segment) for segment in distinct],
            pa.large_binary(),
        )
        ids, id_offsets = to_bytes(
            packed.take(pc.sort_indices(order)).take(segments.indices)
        )
        return (
            np.frombuffer(ids, self.id_type),
            id_offsets[np.searchsorted(split_points, offsets)] // self.id_type.itemsize,
        )

    def decode_batch(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the ids between consecutive offsets into texts. Invalid UTF-8 is replaced with U+FFFD."""
        data, byte_offsets = to_bytes(self.surfaces.take(ids))
        prefix = b" " if self.leading_space else b""
        texts = (
            data[start:end].removeprefix(prefix)
            for start, end in pairwise(byte_offsets[offsets].tolist())
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _search(self, segment: bytes) -> bytes:
        text = segment.decode("utf-8", "surrogateescape")
        if len(text) > self.window:
            ids = self.stream_ids(text)
        else:
            # Fast path: most segments fit in one window, so they need no incremental commits.
            self._advance(self._root, text, [0.0], pointers := [_START])
            ids = _backtrack(pointers, len(text))
        packed = array(self.id_type.char, ids).tobytes()
        self._cached_bytes += len(segment) + len(packed) + _BYTES_PER_CACHE_ENTRY
        self._cache[segment] = packed
        return packed

    def _follow(self, text: str) -> _AutomatonState:
        """Return the state after reading ``text``. States are built lazily, so a task only pays for those it uses."""
        while len(text) > 1 and text not in self._beginnings:
            text = text[1:]
        self._cached_bytes += _BYTES_PER_CACHE_ENTRY * bool(text)
        if text not in self._states:
            self._states[text] = state = _AutomatonState()
            suffixes = [text[start:] for start in range(len(text))]
            state.text, state.follow = text, self._follow
            state.open_since = [
                len(suffix) for suffix in suffixes if suffix in self._beginnings
            ]
            state.steps = [
                self._steps[suffix] for suffix in suffixes if suffix in self._steps
            ]
            if text and text[-1] not in self._steps:
                char_bytes = text[-1].encode("utf-8", "surrogateescape")
                ids = (
                    tuple(self.byte_ids[byte] for byte in char_bytes[::-1])
                    if self.byte_ids
                    else (self.unknown_id,)
                )
                state.steps.append((-1, self.fallback_score, ids, text[-1]))
            if self._transitions is not None:
                state.rules = [
                    (step[0], self._transitions[step[3]], step) for step in state.steps
                ]
        return self._states[text]

    def _forget(self) -> None:
        self._states, self._cache, self._cached_bytes = {}, {}, 0
        self._root = self._follow("")


def encode(docs: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` and ``n_tokens`` columns.

    With ``verify``, also add ``round_trip``: whether the ids decode back to the text. Empty text yields no ids; null
    text yields null ids and 0 tokens, and decodes to null. Texts are never truncated. Rows are encoded independently,
    so duplicate rows get the same ids.
    """
    spark = docs.sparkSession
    schema = "token_ids array<int>, n_tokens long" + ", round_trip boolean" * verify
    encode_fn = partial(_encode_slice, spark.sparkContext.broadcast(model), verify)
    return docs.withColumns(
        batch_columns(spark, encode_fn, schema, col("text"), slice_bytes=_SLICE_BYTES)
    )


def encode_packed(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``tokens``: the ids from ``encode`` packed as ``model.id_type`` bytes, to reduce shuffle and storage size."""
    spark = docs.sparkSession
    pack_fn = partial(_pack_slice, spark.sparkContext.broadcast(model))
    return docs.withColumns(
        batch_columns(
            spark, pack_fn, "tokens binary", col("text"), slice_bytes=_SLICE_BYTES
        )
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column. A null array yields null and an empty array yields an empty string.

    Control ids produce no text. Null and out-of-vocabulary ids decode as the unknown piece.
    """
    spark = df.sparkSession
    decode_fn = partial(_decode_slice, spark.sparkContext.broadcast(model))
    return df.withColumns(
        batch_columns(
            spark, decode_fn, "text string", col("token_ids").cast("array<long>")
        )
    )


def _encode_slice(broadcast: Broadcast, verify: bool, texts: pa.Array) -> Columns:
    ids, offsets = broadcast.value.encode_batch(texts)
    columns = {
        "token_ids": null_where(texts.is_null(), to_list_array(ids, offsets)),
        "n_tokens": np.diff(offsets),
    }
    if verify:
        columns["round_trip"] = pc.equal(
            broadcast.value.decode_batch(ids, offsets), texts
        ).fill_null(True)
    return columns


def _pack_slice(broadcast: Broadcast, texts: pa.Array) -> Columns:
    ids, offsets = broadcast.value.encode_batch(texts)
    return {
        "tokens": null_where(texts.is_null(), from_bytes(ids, offsets * ids.itemsize))
    }


def _decode_slice(broadcast: Broadcast, id_lists: pa.Array) -> Columns:
    model = broadcast.value
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    offsets = sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    return {"text": null_where(id_lists.is_null(), model.decode_batch(ids, offsets))}


def _advance_by_scores(
    state: _AutomatonState,
    characters: Iterable[str],
    scores: list[float],
    pointers: list[_Step],
) -> _AutomatonState:
    """Run the Viterbi forward pass, appending the best score and its backpointer for each character."""
    for character in characters:
        state, best_score = state[character], -math.inf
        for step in state.steps:
            if (path_score := scores[step[0]] + step[1]) > best_score:
                best_score, pointer = path_score, step
        scores.append(best_score)
        pointers.append(pointer)
    return state


def _advance_by_merges(
    state: _AutomatonState,
    characters: Iterable[str],
    scores: list[float],
    pointers: list[_Step],
) -> _AutomatonState:
    """Append a backpointer for each character. The merge order allows exactly one transition, so scores are unused."""
    for character in characters:
        state = state[character]
        for start, may_follow, step in state.rules:
            if may_follow[pointers[start][3]]:
                pointers.append(step)
                break
    return state


def _find_convergence_point(
    pointers: Sequence[_Step], prefix_lengths: Sequence[int]
) -> int:
    """Return the last boundary shared by the best paths to the current position and to each partial match's start."""
    ends = {len(pointers) - 1 - distance for distance in (0, *prefix_lengths)}
    while len(ends) > 1:
        ends.remove(last := max(ends))
        ends.add(last + pointers[last][0])
    return ends.pop()


def _backtrack(pointers: Sequence[_Step], end: int) -> list[int]:
    """Return the token ids on the best path from the last commit to ``end``."""
    ids = []
    while end:
        offset, _, step_ids, _ = pointers[end]
        ids += step_ids
        end += offset
    return ids[::-1]
