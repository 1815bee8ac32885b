"""Tests for sharding by extendible hashing, against a reference that splits buckets recursively."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql.functions import xxhash64

from millrace.llm.sharding import assign_shards, read_shards, write_shards
from tests.llm.support import (
    collect_by_id,
    create_df,
    uses_python_udf,
    with_conflicting_columns,
)

LIMIT = 1000


def compute_expected_shards(
    rows: list[tuple[int, str, int]], prefix: str = ""
) -> dict[int, str]:
    """Return the expected shard for each document ID, given (doc_id, hash bits, size) rows."""
    if len(rows) < 2 or sum(size for _, _, size in rows) <= LIMIT:
        return {doc_id: f"h{prefix}" for doc_id, _, _ in rows}
    zero_bucket, one_bucket = (
        [row for row in rows if row[1][len(prefix)] == bit] for bit in "01"
    )
    return compute_expected_shards(zero_bucket, prefix + "0") | compute_expected_shards(
        one_bucket, prefix + "1"
    )


def texts(count: int) -> list[tuple[int, str | None]]:
    rng = random.Random(8)
    sizes = [rng.choice([5, 20, 50, 400]) for _ in range(count)]
    return list(enumerate([None, "", "x" * 50_000, *("é" * size for size in sizes)]))


def test_splits_only_oversized_buckets(spark):
    sharded_df = assign_shards(create_df(spark, texts(400)), LIMIT)
    rows = sharded_df.withColumn("hash", xxhash64("doc_id")).collect()
    expected = compute_expected_shards(
        [
            (row.doc_id, f"{row.hash % 2**64:064b}", len((row.text or "").encode()))
            for row in rows
        ]
    )
    assert {row.doc_id: row.shard for row in rows} == expected and len(rows) == 403
    assert all(row.depth == len(row.shard) - 1 for row in rows) and not uses_python_udf(
        sharded_df
    )


def test_adding_rows_moves_existing_rows_only_to_descendant_shards(spark):
    before, after = (
        collect_by_id(assign_shards(create_df(spark, texts(count)), 20 * LIMIT))
        for count in (300, 600)
    )
    assert all(
        after[doc_id].shard.startswith(row.shard) for doc_id, row in before.items()
    )


def test_duplicate_keys_overflow_into_shards_within_size_limit(spark, tmp_path):
    rows = (
        [(1, "same " * 9)] * 200
        + [(None, "x" * size) for size in range(0, 300, 7)]
        + [(2, "y" * 5000)] * 2
    )
    sharded_df = assign_shards(
        with_conflicting_columns(
            create_df(spark, rows), "shard", "page0", "part", "slot"
        ),
        LIMIT,
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_rows = read_shards(
        spark, str(tmp_path / "shards"), sharded_df.schema
    ).collect()
    sizes_by_shard = defaultdict(list)
    for row in stored_rows:
        sizes_by_shard[row.shard].append(row.n_bytes)
    assert sorted((row[:2] for row in stored_rows), key=str) == sorted(rows, key=str)
    assert all(
        sum(sizes) <= LIMIT or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert {(row.page0, row.part, row.slot) for row in stored_rows} == {("theirs",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_df(spark, [])).collect() == []
