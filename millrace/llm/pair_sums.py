"""Per-text sums of bigram terms from an arbitrarily large lookup table.

Exploding to one row per bigram per text would use more disk than the texts themselves. Instead, the table is bucketed,
and each chunk of texts sends one compressed block of bigrams to each bucket. Chunks are salted (the ``lane`` column),
and the table is replicated for each salt value. The number of salts grows with the corpus, so neither the whole corpus
nor a hot bigram that occurs in every text ends up in a single group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, size

from millrace.llm.arrays import runs
from millrace.llm.runtime import Batches, Columns, map_batches, rebatch

_CHUNK_PAIRS = 1 << 19


def sum_pair_terms(
    texts: DataFrame,
    terms: DataFrame,
    bucket_size: int = 1 << 16,
    group_size: int = 1 << 21,
) -> DataFrame:
    """Return partial sums (``row``, ``total``) that add up to the sum of ``uses * term`` over each row's bigrams.

    ``texts`` has ``row`` and ``pairs``, an array of (``previous``, ``word``, ``uses``) structs. ``terms`` has one
    ``term`` per (``previous``, ``word``) key; unmatched bigrams contribute zero. All values are longs, and word ids
    must be non-negative. Both inputs are scanned twice. Each group holds about ``bucket_size`` terms and, on average,
    at most ``group_size`` bigrams from ``texts``.
    """
    n_buckets = terms.count() // bucket_size + 1
    n_salts = (texts.agg(F.sum(size("pairs"))).first()[0] or 0) // (
        n_buckets * group_size
    ) + 1
    partition_fn = partial(_partition_pairs, n_buckets)
    blocks = map_batches(
        texts.select("row", "pairs"),
        partition_fn,
        "chunk long, bucket long, block binary",
    )
    blocks = blocks.withColumn("lane", pmod(F.hash("chunk"), lit(n_salts)))
    salt = explode(sequence(lit(0), lit(n_salts - 1))).alias("lane")
    bucket = _bucket(col("previous"), col("word"), n_buckets).alias("bucket")
    terms = terms.select("previous", "word", "term", bucket, salt)
    cogrouped = blocks.groupBy("bucket", "lane").cogroup(
        terms.groupBy("bucket", "lane")
    )
    partial_sums = cogrouped.applyInArrow(_look_up_terms, "chunk long, block binary")
    return partial_sums.groupBy("chunk").applyInArrow(
        _merge_partial_sums, "row long, total long"
    )


def encode_pair_keys(previous: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Encode each pair of vocabulary indices as one integer key, or -1 if either index is negative."""
    return np.where((previous | word) < 0, -1, previous << 32 | word)


def _bucket(
    previous: Column | np.ndarray, word: Column | np.ndarray, n_buckets: int
) -> Column | np.ndarray:
    return (previous + word) % n_buckets


def _partition_pairs(n_buckets: int, batches: Batches) -> Iterator[Columns]:
    """Split each chunk's bigrams into one compressed block per bucket. A chunk's id is its first row id."""
    for chunk in rebatch(batches, "pairs", _CHUNK_PAIRS):
        row_ids = np.repeat(
            chunk["row"].to_numpy(), chunk["pairs"].value_lengths().to_numpy()
        )
        pairs = chunk["pairs"].flatten()
        previous, word, counts = (
            pairs.field(name).to_numpy() for name in ("previous", "word", "uses")
        )
        buckets = _bucket(previous, word, n_buckets)
        order = np.argsort(buckets, kind="stable")
        run_starts, _ = runs(buckets[order])
        blocks = [
            _pack(row_ids[indices], previous[indices], word[indices], counts[indices])
            for indices in np.split(order, run_starts)[1:]
        ]
        yield {
            "chunk": row_ids[:1].repeat(len(blocks)),
            "bucket": buckets[order[run_starts]],
            "block": blocks,
        }


def _look_up_terms(blocks: pa.Table, terms: pa.Table) -> pa.Table:
    """Look up each block's bigrams in this bucket's terms and return a block of per-row partial sums for each."""
    key_columns = terms["previous"].to_numpy(), terms["word"].to_numpy()
    vocabulary = pd.Index(np.concatenate(key_columns)).unique()
    keys = pd.Index(encode_pair_keys(*map(vocabulary.get_indexer, key_columns)))
    values = np.append(terms["term"].to_numpy(), 0)
    partial_sums = []
    for block in blocks["block"]:
        row_ids, *key_columns, counts = _unpack(block, 4)
        indices = keys.get_indexer(
            encode_pair_keys(*map(vocabulary.get_indexer, key_columns))
        )
        partial_sums.append(_pack(*_sum_by_row(row_ids, counts * values[indices])))
    return pa.table(
        {"chunk": blocks["chunk"], "block": pa.array(partial_sums, pa.binary())}
    )


def _merge_partial_sums(blocks: pa.Table) -> pa.Table:
    row_ids, totals = _sum_by_row(
        *np.hstack([_unpack(block, 2) for block in blocks["block"]])
    )
    return pa.table({"row": row_ids, "total": totals})


def _sum_by_row(
    row_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(row_ids, kind="stable")
    run_starts, _ = runs(row_ids[order])
    return row_ids[order[run_starts]], np.add.reduceat(values[order], run_starts)


def _pack(*columns: np.ndarray) -> bytes:
    """Split the columns into byte planes and compress them. High-order bytes rarely vary, so they compress well."""
    return zlib.compress(np.column_stack(columns).view(np.uint8).T.tobytes(), 1)


def _unpack(block: pa.BinaryScalar, n_columns: int) -> np.ndarray:
    byte_planes = np.frombuffer(zlib.decompress(block.as_buffer()), np.uint8).reshape(
        8 * n_columns, -1
    )
    return byte_planes.T.copy().view(np.int64).T
