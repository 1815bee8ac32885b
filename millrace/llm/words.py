"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import (
    from_bytes,
    mix64,
    offsets_to_group_ids,
    concat_ranges,
    to_bytes,
)

# Lookup tables for the two tokenization modes. Each maps a byte to 1 if it can be part of a word.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_FIRST_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """A tokenized batch. Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans words ``bounds[t]:bounds[t + 1]``."""

    data: bytes
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_byte_table: bytes = NOT_SPACE, lower: bool = False
    ) -> Words:
        """Split texts into words. Null texts have no words, and ``lower`` lowercases ASCII letters only."""
        data, byte_bounds = to_bytes(texts)
        data = data.lower() if lower else data
        in_word = np.frombuffer(b"\0" + data.translate(word_byte_table) + b"\0", bool)
        word_before = in_word[:-1]
        word_after = in_word[1:]
        is_boundary = word_before != word_after
        is_boundary[byte_bounds] = True
        starts = np.flatnonzero(is_boundary & word_after)
        ends = np.flatnonzero(is_boundary & word_before)
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        words_and_separators = from_bytes(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_separators.take(np.arange(0, 2 * len(self), 2))

    def excerpts(self, start_indices: np.ndarray, word_counts: np.ndarray) -> pa.Array:
        """Return spans of consecutive words verbatim, including the whitespace between them."""
        spans = zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + word_counts - 1].tolist(),
        )
        return pa.array([self.data[start:end] for start, end in spans], pa.binary())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            (uint64_view[self.starts] & _FIRST_BYTES[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), n_extra_chunks)
        chunks = (
            uint64_view[self.starts[word_indices] + offsets]
            & _FIRST_BYTES[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(mix64(chunks) + offsets.view(np.uint64) * _HASH_MULTIPLIER),
        )
        return hashes

    def places(self, padding: int = 1) -> np.ndarray:
        """Return each word's index in an array with ``padding`` extra positions after every text."""
        return np.arange(len(self)) + padding * offsets_to_group_ids(self.bounds)

    def separated(self, values: np.ndarray, padding: int = 1) -> np.ndarray:
        """Return the per-word ``values`` with ``padding`` zeros inserted after every text."""
        padded = np.zeros(len(self) + padding * len(self.counts), values.dtype)
        padded[self.places(padding)] = values
        return padded

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words starting at each word. N-grams are truncated at the end of a text."""
        padded = self.separated(self.hashes(), size - 1)
        ngrams = padded.copy()
        for offset in range(1, size):
            ngrams *= _HASH_MULTIPLIER
            ngrams[:-offset] += padded[offset:]
        return mix64(ngrams[self.places(size - 1)])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``size`` words within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )
