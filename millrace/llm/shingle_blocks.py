"""Build shingle sets and block them by prefix filtering, so that similar sets always share a block.

A set of n shingles that meets the similarity threshold t with another has at most n - ceil(t n) shingles that the other
lacks. With shingles sorted by ascending frequency, their first shared shingle is therefore among the first
n - ceil(t n) + 1 of each set: its *prefix*. Most prefixes contain only unique shingles and need no comparison.

Each shared shingle maps to a *block*, identified by one of the documents that contain it, and a set is assigned to the
blocks of its prefix. Shingles of near-duplicates mostly map to the same document, so each set has few blocks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, octet_length, struct

from millrace.llm.arrays import (
    sizes_to_offsets,
    is_run_start,
    from_bytes,
    to_list_array,
    null_where,
    offsets_to_group_ids,
    concat_ranges,
    runs,
    sorted_unique_by_group,
)
from millrace.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    collect_most_frequent,
    rebatch,
    store,
)
from millrace.llm.words import Words
from millrace.session import get_shuffle_partitions

_POSTINGS_PER_BUCKET = 1 << 20
_BYTES_PER_WORD = 6
_CHUNK_BYTES = 8 << 20
_MIN_COUNT_PER_CHUNK = 3
_MAX_COMMON_SHINGLES = 1 << 20
_SETS_SCHEMA = "doc_id long, version long, set_id binary, n_shingles long, blocks array<long>, text string"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching. Only ``shingle_words`` and ``threshold`` affect the result.

    Shingles found in at least ``common_from`` documents are broadcast instead of shuffled, up to a million of them.
    Each block is split into parts of about ``part_shingles`` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    common_from: int = 500
    part_shingles: int = 200_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.common_from, self.part_shingles) < 1
        ):
            raise ValueError(
                f"{self} needs a threshold above 0 and up to 1, and positive sizes."
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles as a flat array, plus per-text offsets."""
    hashes, sizes = [], []
    for batch in rebatch([pa.record_batch({"text": texts})]):
        words = Words.of(batch["text"], lower=True)
        counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        shingles = words.gram_hashes(shingle_words)[
            concat_ranges(words.bounds[:-1], counts)
        ]
        shingles, offsets = sorted_unique_by_group(shingles, sizes_to_offsets(counts))
        hashes.append(shingles)
        sizes.append(np.diff(offsets))
    return np.concatenate(hashes), sizes_to_offsets(np.concatenate(sizes))


def assign_blocks(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize ``set_id``, ``n_shingles`` and ``blocks`` for each row of ``doc_id``, ``version`` and ``text``.

    ``version`` is a hash that identifies the row. Equal sets get the same ID and blocks; an empty set gets a null ID.
    The text is kept only for sets assigned to at least one block.
    """
    versioned_df = texts.select("version", "text")
    broadcast = texts.sparkSession.sparkContext.broadcast(
        _TokenTable.of(versioned_df, similarity)
    )
    postings = map_batches(
        versioned_df,
        partial(_emit_postings, broadcast),
        "bucket int, versions binary, sizes binary, tokens binary",
    )
    # Buckets are few and similar in size, so assigning them round-robin balances tasks better than hash partitioning.
    shared_counts = (
        postings.repartitionById(get_shuffle_partitions(texts.sparkSession), "bucket")
        .groupBy("bucket")
        .applyInArrow(
            _count_shared_tokens,
            "version long, frequency long, block long, n_tokens long",
        )
        .groupBy("version", "frequency", "block")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .groupBy("version")
        .agg(collect_list(struct("frequency", "block", "n_tokens")).alias("shares"))
    )
    joined_df = texts.join(store(shared_counts, "shared-shingles"), "version", "left")
    return store(
        map_batches(joined_df, partial(_choose_blocks, broadcast), _SETS_SCHEMA),
        "shingle-sets",
    )


@dataclass(frozen=True)
class _TokenTable:
    """Maps shingles to tokens for counting. A token is a shingle hash truncated to its bucket bits plus 32 more.

    Colliding shingles count as one token, which can add a set to a block but never excludes it from one.
    Common tokens would skew their bucket, so their frequency and block come from a lookup table. Any token order
    produces the same matches as long as all sets use it, so that table can be approximate.
    """

    similarity: SimilarityConfig
    shift: np.uint64
    common: np.ndarray
    frequencies: np.ndarray
    blocks: np.ndarray

    @classmethod
    def of(cls, versioned_df: DataFrame, similarity: SimilarityConfig) -> _TokenTable:
        n_words = (
            versioned_df.agg(F.sum(octet_length("text"))).first()[0] or 0
        ) / _BYTES_PER_WORD
        n_buckets = max(
            n_words / _POSTINGS_PER_BUCKET,
            versioned_df.sparkSession.sparkContext.defaultParallelism,
        )
        shift = np.uint64(32 - round(math.log2(n_buckets)))
        partial_counts = map_batches(
            versioned_df,
            partial(_count_frequent_shingles, similarity),
            "shingle long, n long, block long",
        )
        totals = partial_counts.groupBy("shingle").agg(
            F.sum("n").alias("n"), F.min("block").alias("block")
        )
        totals = store(
            totals.where(col("n") >= similarity.common_from), "common-shingles"
        )
        table = collect_most_frequent(totals, col("n"), _MAX_COMMON_SHINGLES).sort_by(
            "shingle"
        )
        common_tokens, row = np.unique(
            table["shingle"].to_numpy().view(np.uint64) >> shift, return_index=True
        )
        return cls(
            similarity,
            shift,
            common_tokens,
            table["n"].to_numpy()[row],
            table["block"].to_numpy()[row],
        )

    def of_sets(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each set's distinct tokens, their set indices, and their indices in ``common`` (-1 if absent)."""
        tokens = shingles >> self.shift
        row = offsets_to_group_ids(offsets)
        is_first = is_run_start(tokens, row)
        tokens, row = tokens[is_first], row[is_first]
        common_idx = np.searchsorted(self.common, tokens)
        return (
            tokens,
            row,
            np.where(
                np.append(self.common, ~np.uint64(0))[common_idx] == tokens,
                common_idx,
                -1,
            ),
        )


def _count_frequent_shingles(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[Columns]:
    for chunk in rebatch(batches, size=_CHUNK_BYTES):
        shingles, offsets = shingle_sets(chunk["text"], similarity.shingle_words)
        order = np.argsort(shingles)
        run_starts, counts = runs(shingles[order])
        blocks = np.minimum.reduceat(
            np.repeat(chunk["version"].to_numpy(), np.diff(offsets))[order], run_starts
        )
        is_frequent = counts >= _MIN_COUNT_PER_CHUNK
        yield {
            "shingle": shingles[order[run_starts[is_frequent]]].view(np.int64),
            "n": counts[is_frequent],
            "block": blocks[is_frequent],
        }


def _emit_postings(broadcast: Broadcast, batches: Batches) -> Iterator[Columns]:
    """Yield one row per chunk and bucket, with the document versions, their token counts and the tokens."""
    table = broadcast.value
    for chunk in rebatch(batches, size=_CHUNK_BYTES):
        tokens, row, common_idx = table.of_sets(
            *shingle_sets(chunk["text"], table.similarity.shingle_words)
        )
        tokens = tokens[common_idx < 0]
        row = row[common_idx < 0]
        bucket = tokens >> np.uint64(32)
        order = np.argsort(
            bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
        )
        tokens = tokens[order]
        row = row[order]
        bucket = bucket[order]
        run_starts, sizes = runs(bucket, row)
        first_run, n_runs = runs(bucket[run_starts])
        run_offsets = sizes_to_offsets(n_runs)
        yield {
            "bucket": bucket[run_starts[first_run]],
            "versions": from_bytes(
                chunk["version"].to_numpy()[row[run_starts]], 8 * run_offsets
            ),
            "sizes": from_bytes(sizes.astype(np.int32), 4 * run_offsets),
            "tokens": from_bytes(
                tokens.astype(np.uint32), 4 * sizes_to_offsets(sizes)[run_offsets]
            ),
        }


def _count_shared_tokens(bucket: pa.Table) -> pa.Table:
    """Count the tokens each document shares with others in this bucket, grouped by frequency and block."""
    versions, sizes, tokens = (
        np.frombuffer(b"".join(bucket[name].to_pylist()), dtype)
        for name, dtype in (
            ("versions", np.int64),
            ("sizes", np.int32),
            ("tokens", np.uint32),
        )
    )
    versions, doc_idx = np.unique(versions, return_inverse=True)
    postings = np.sort(tokens.astype(np.int64) << 31 | np.repeat(doc_idx, sizes))
    postings = postings[is_run_start(postings)]
    run_starts, frequency = runs(postings >> 31)
    run_starts = run_starts[frequency > 1]
    frequency = frequency[frequency > 1]
    doc_idx = postings & ((1 << 31) - 1)
    shared_tokens = {
        "version": versions[doc_idx[concat_ranges(run_starts, frequency)]],
        "frequency": np.repeat(frequency, frequency),
        "block": np.repeat(versions[doc_idx[run_starts]], frequency),
    }
    counts = (
        pa.table(shared_tokens)
        .group_by(list(shared_tokens), use_threads=False)
        .aggregate([([], "count_all")])
    )
    return counts.rename_columns({"count_all": "n_tokens"})


def _choose_blocks(broadcast: Broadcast, batches: Batches) -> Iterator[Columns]:
    table = broadcast.value
    threshold = table.similarity.fraction
    for docs in rebatch(batches):
        shingles, offsets = shingle_sets(docs["text"], table.similarity.shingle_words)
        _, token_row, common_idx = table.of_sets(shingles, offsets)
        shared_row = np.repeat(
            np.arange(len(docs)),
            pc.list_value_length(docs["shares"]).fill_null(0).to_numpy(),
        )
        posting_counts = [
            shared_row,
            *(field.to_numpy() for field in docs["shares"].flatten().flatten()),
        ]
        lookup_idx = common_idx[common_idx >= 0]
        shared_counts = np.hstack(
            [
                posting_counts,
                [
                    token_row[common_idx >= 0],
                    table.frequencies[lookup_idx],
                    table.blocks[lookup_idx],
                    np.ones_like(lookup_idx),
                ],
            ]
        )
        row, _, block, n_tokens = shared_counts[:, np.lexsort(shared_counts[2::-1])]

        # Tokens unique to a set sort first, so the positions of shared tokens are computed from the end of the set.
        token_offsets = sizes_to_offsets(n_tokens)
        n_remaining = (
            token_offsets[np.searchsorted(row, row, "right")] - token_offsets[:-1]
        )
        sizes = np.diff(offsets)
        max_missing = (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        in_prefix = (
            np.bincount(token_row, minlength=len(docs))[row] - n_remaining
            <= max_missing[row]
        )
        blocks, block_offsets = sorted_unique_by_group(
            block[in_prefix], np.searchsorted(row[in_prefix], np.arange(len(docs) + 1))
        )
        sets = np.split(shingles, offsets[1:-1])
        yield {
            "doc_id": docs["doc_id"],
            "version": docs["version"],
            "set_id": [
                (
                    hashlib.blake2b(hashes, digest_size=16).digest()
                    if len(hashes)
                    else None
                )
                for hashes in sets
            ],
            "n_shingles": sizes,
            "blocks": to_list_array(blocks, block_offsets),
            "text": null_where(np.diff(block_offsets) == 0, docs["text"]),
        }
