"""Tests for token files: the shuffle permutation, write/read round trips and resuming from an offset."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pytest

from millrace.llm.training_order import (
    FeistelPermutation,
    TokenFileLayout,
    PackingConfig,
    read_sequences,
    write_training_order,
)
from tests.llm.support import create_df, with_conflicting_columns

PACKING = PackingConfig(end_id=2, sequence_tokens=16, shard_sequences=40)
TOKENS_SCHEMA = "doc_id long, tokens binary"


def documents() -> list[list[int]]:
    rng = random.Random(7)
    lengths = [rng.randint(1, 60) for _ in range(100)] + [15, 16, 5000]
    return [
        [rng.randrange(3, 1 << 16) for _ in range(length)] for length in lengths
    ] + [[9, 9]] * 2


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_invertible(size):
    slots = FeistelPermutation(size, "key")(np.arange(size))
    assert sorted(slots) == list(range(size))
    assert FeistelPermutation(size, "key")(slots, inverse=True).tolist() == list(
        range(size)
    )


def test_permutation_shuffles_and_depends_on_key():
    indices = np.arange(50_000)
    first, second = (FeistelPermutation(len(indices), key)(indices) for key in "ab")
    assert (
        np.abs(
            np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.02
    )


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_documents_round_trip_through_token_files(spark, tmp_path, id_bytes):
    config = replace(PACKING, id_bytes=id_bytes)
    dtype = f"<u{id_bytes}"
    rows = [
        (doc_id if doc_id < 103 else None, np.array(ids, dtype).tobytes())
        for doc_id, ids in enumerate(documents())
    ]
    docs = with_conflicting_columns(
        create_df(spark, [*rows, (200, None), (201, b"")], TOKENS_SCHEMA),
        "bucket",
        "size",
        "start",
    )
    layout = write_training_order(docs, str(tmp_path), config)
    assert layout == TokenFileLayout.open(str(tmp_path)) and layout.n_tokens == sum(
        len(ids) + 1 for ids in documents()
    )
    file_sizes = [file.stat().st_size for file in sorted(tmp_path.glob("*.bin"))]
    assert (
        set(file_sizes[:-1]) == {40 * config.stride}
        and sum(file_sizes) == layout.n_sequences * config.stride
    )

    stored_sequences = np.concatenate(list(layout.read()))
    token_stream = stored_sequences[
        layout.slot_of(np.arange(layout.n_sequences))
    ].ravel()
    restored = [
        ids[:-1].tolist()
        for ids in np.split(token_stream, np.flatnonzero(token_stream == 2) + 1)
        if len(ids) > 1
    ]
    assert sorted(restored) == sorted(documents())
    assert np.array_equal(
        np.concatenate(list(layout.read(start=57))), stored_sequences[57:]
    )
    sequence_rows = read_sequences(spark, str(tmp_path)).orderBy("slot").collect()
    assert b"".join(row.tokens for row in sequence_rows) == stored_sequences.tobytes()
    assert sum(row.n_tokens for row in sequence_rows) == layout.n_tokens


def test_output_is_independent_of_partitioning(spark, tmp_path):
    docs = create_df(
        spark,
        [
            (doc_id, np.array(ids, "<u2").tobytes())
            for doc_id, ids in enumerate(documents())
        ],
        TOKENS_SCHEMA,
    )
    first = write_training_order(
        docs.coalesce(1), str(tmp_path / "first"), PACKING, waves=1
    )
    second = write_training_order(
        docs.repartition(7), (tmp_path / "second").as_uri(), PACKING, waves=3
    )
    assert np.array_equal(
        np.concatenate(list(first.read())), np.concatenate(list(second.read()))
    )


def test_empty_input_writes_only_index_and_overwrite_is_rejected(spark, tmp_path):
    assert (
        write_training_order(
            create_df(spark, [], TOKENS_SCHEMA), str(tmp_path), PACKING
        ).n_shards
        == 0
    )
    assert read_sequences(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_training_order(
            create_df(spark, [], TOKENS_SCHEMA), str(tmp_path), PACKING
        )
