"""Write and read sharded token files in training order.

Documents are terminated with an end-of-document token, concatenated and split into fixed-length sequences. A keyed
permutation assigns each sequence a *slot*, its position in the training order. Each shard stores a contiguous range of
slots at a fixed stride, so a trainer gets a global shuffle from sequential reads and can resume from a single index.

    tokens/shard-000000.bin    consecutive sequences of little-endian token ids
    tokens/index.json          the ``TokenFileLayout``; written last, so it marks the directory as complete
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    length,
    lit,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from millrace.llm.arrays import from_bytes, mix64, concat_ranges, runs, to_bytes
from millrace.llm.runtime import (
    Batches,
    Columns,
    freeing_shuffles,
    map_batches,
    rebatch,
    store,
)
from millrace.session import get_shuffle_partitions, create_small_dataframe
from millrace.sources.storage import HadoopDirectory

_INDEX_FILE = "index.json"
_ROUNDS = 6
_BUCKETS_PER_TASK = 16
_SEQUENCES_PER_READ = 1024


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of ``range(size)`` with no lookup table. Suitable for shuffling, but not cryptographically secure.

    A Feistel network permutes integers of an even bit width. Out-of-range results are permuted again until they are in
    range (cycle-walking), which takes fewer than four passes on average.
    """

    size: int
    key: str

    def __call__(self, indices: np.ndarray, inverse: bool = False) -> np.ndarray:
        values = np.array(indices, np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers below {self.size} can be permuted.")
        half_bits = np.uint64(max(1, ((self.size - 1).bit_length() + 1) // 2))
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        round_keys = np.frombuffer(
            hashlib.blake2b(self.key.encode(), digest_size=8 * _ROUNDS).digest(), "<u8"
        )
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys[::-1] if inverse else round_keys:
                left, right = right, left ^ (mix64(right ^ round_key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing and sharding settings. Change ``key`` for a different shuffle order, e.g. for each epoch."""

    end_id: int
    id_bytes: int = 2
    sequence_tokens: int = 2048
    shard_sequences: int = 8192
    key: str = "epoch-0"

    def __post_init__(self) -> None:
        if (
            self.id_bytes not in (2, 4)
            or min(self.sequence_tokens, self.shard_sequences) < 1
        ):
            raise ValueError(f"{self} needs ids of 2 or 4 bytes, and positive sizes.")

    @property
    def stride(self) -> int:
        return self.sequence_tokens * self.id_bytes

    @property
    def end_mark(self) -> bytes:
        return self.end_id.to_bytes(self.id_bytes, "little")


@dataclass(frozen=True)
class TokenFileLayout:
    """A directory of token files. The last sequence is padded with ``end_id``; ``n_tokens`` excludes the padding."""

    path: str
    packing: PackingConfig
    n_tokens: int

    @classmethod
    def open(cls, path: str) -> TokenFileLayout:
        fs, index_path = FileSystem.from_uri(f"{path}/{_INDEX_FILE}")
        with fs.open_input_stream(index_path) as file:
            metadata = json.loads(file.read())
        return cls(path, PackingConfig(**metadata["packing"]), metadata["n_tokens"])

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.packing.sequence_tokens)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.packing.shard_sequences)

    @property
    def slot_of(self) -> FeistelPermutation:
        return FeistelPermutation(self.n_sequences, self.packing.key)

    def shard_path(self, shard: int) -> str:
        return f"{self.path}/shard-{shard:06d}.bin"

    def read(self, start: int = 0, stop: int | None = None) -> Iterator[np.ndarray]:
        """Yield sequences starting at slot ``start``, as 2D arrays with one sequence per row. Doesn't require Spark."""
        packing = self.packing
        stop = self.n_sequences if stop is None else min(stop, self.n_sequences)
        while start < stop:
            shard, row = divmod(start, packing.shard_sequences)
            count = min(
                stop - start, packing.shard_sequences - row, _SEQUENCES_PER_READ
            )
            fs, path = FileSystem.from_uri(self.shard_path(shard))
            with fs.open_input_file(path) as file:
                content = file.read_at(count * packing.stride, row * packing.stride)
            yield np.frombuffer(content, f"<u{packing.id_bytes}").reshape(
                count, packing.sequence_tokens
            )
            start += count


def write_training_order(
    docs: DataFrame, path: str, packing: PackingConfig, waves: int = 2
) -> TokenFileLayout:
    """Write every document's ``tokens``, in the ``pieces.encode_packed`` format, to the new directory ``path``.

    The path must be accessible to both Spark and PyArrow on every executor. The output depends only on the rows and
    ``packing``, not on partitioning. Shards are written in ``waves`` passes, each shuffling only its own shards' data.

    Documents with null or empty tokens are skipped, and empty input produces an index with no shards. Long documents
    span as many sequences as needed. Rows with null ids and duplicate rows are written like any others.
    """
    spark = docs.sparkSession
    output_dir = HadoopDirectory(spark, path)
    if output_dir.names():
        raise FileExistsError(f"{path} isn't empty.")
    docs_with_offsets, n_bytes = _assign_document_offsets(docs, packing)
    layout = TokenFileLayout(output_dir.path, packing, n_bytes // packing.id_bytes)

    shards_per_wave = max(1, -(-layout.n_shards // waves))
    for first_shard in range(0, layout.n_shards, shards_per_wave):
        shards = range(first_shard, min(first_shard + shards_per_wave, layout.n_shards))
        schema = "shard int, byte_offset long, tokens binary"
        fragments = map_batches(
            docs_with_offsets, partial(_split_into_fragments, layout, shards), schema
        )
        partitioned = fragments.repartitionById(len(shards), col("shard") - first_shard)
        ordered = partitioned.sortWithinPartitions("shard", "byte_offset")
        with freeing_shuffles(spark):
            map_batches(ordered, partial(_write_files, layout), "shard int").count()
    output_dir.write_json(
        _INDEX_FILE, {"packing": asdict(packing), "n_tokens": layout.n_tokens}
    )
    return layout


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Read token files as one row per ``slot``, with its ``shard``, ``byte_offset``, ``sequence`` number and ``tokens``.

    ``n_tokens`` is the sequence's token count, excluding padding.
    """
    layout = TokenFileLayout.open(path)
    schema = "slot long, shard long, byte_offset long, sequence long, n_tokens long, tokens binary"
    shards = spark.range(layout.n_shards, numPartitions=max(1, layout.n_shards))
    return map_batches(shards, partial(_read_files, layout), schema)


def _assign_document_offsets(
    docs: DataFrame, packing: PackingConfig
) -> tuple[DataFrame, int]:
    """Return each document's ``tokens`` and ``start`` byte offset in the concatenated stream, and the total byte size.

    Documents are ordered by a keyed hash. Running totals are computed per hash bucket, and only the bucket totals (a
    few per task) are collected to the driver.
    """
    spark = docs.sparkSession
    bucket_bits = (get_shuffle_partitions(spark) * _BUCKETS_PER_TASK).bit_length()
    terminated = when(
        length("tokens") > 0, concat("tokens", lit(packing.end_mark))
    ).otherwise(lit(b""))
    df = docs.select(
        xxhash64(lit(packing.key), "doc_id", "tokens").alias("draw"),
        terminated.alias("tokens"),
    )
    df = df.withColumns(
        {"bucket": shiftright("draw", 64 - bucket_bits), "size": length("tokens")}
    )
    running_window = (
        Window.partitionBy("bucket")
        .orderBy("draw", "tokens")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    df = store(
        df.withColumn("end", F.sum("size").over(running_window)).drop("draw"), "tokens"
    )

    bucket_sizes = sorted(df.groupBy("bucket").agg(F.sum("size")).collect())
    offsets = list(accumulate((size for _, size in bucket_sizes), initial=0))
    bases = [
        {"bucket": bucket, "base": base}
        for (bucket, _), base in zip(bucket_sizes, offsets)
    ]
    joined = df.join(
        broadcast(
            create_small_dataframe(
                spark, bases, StructType.fromDDL("bucket long, base long")
            )
        ),
        "bucket",
    )
    return (
        joined.where("size > 0").selectExpr("base + end - size AS start", "tokens"),
        offsets[-1],
    )


def _split_into_fragments(
    layout: TokenFileLayout, shards: range, batches: Batches
) -> Iterator[Columns]:
    """Split documents at sequence boundaries and yield the fragments in ``shards``, with their shard and byte offset."""
    packing = layout.packing
    n_bytes = layout.n_tokens * packing.id_bytes
    for batch in rebatch(batches, "tokens"):
        doc_starts = batch["start"].to_numpy()
        tokens = batch["tokens"]
        if (
            doc_starts + np.diff(to_bytes(tokens)[1])
        ).max() == n_bytes and n_bytes % packing.stride:
            padding = packing.end_mark * (-layout.n_tokens % packing.sequence_tokens)
            doc_starts = np.append(doc_starts, n_bytes)
            tokens = pa.concat_arrays([tokens, pa.array([padding], tokens.type)])
        data, offsets = to_bytes(tokens)
        first_sequence = doc_starts // packing.stride
        n_fragments = (
            (doc_starts + np.diff(offsets) - 1) // packing.stride - first_sequence + 1
        )
        sequence_ids = concat_ranges(first_sequence, n_fragments)
        rows = np.repeat(np.arange(len(doc_starts)), n_fragments)
        fragment_starts = np.maximum(doc_starts[rows], sequence_ids * packing.stride)
        shard, slot_in_shard = np.divmod(
            layout.slot_of(sequence_ids), packing.shard_sequences
        )
        in_range = (shard >= shards.start) & (shard < shards.stop)
        yield {
            "shard": shard[in_range],
            "byte_offset": (
                slot_in_shard * packing.stride + fragment_starts % packing.stride
            )[in_range],
            "tokens": from_bytes(
                data,
                np.append(
                    offsets[rows] + fragment_starts - doc_starts[rows], len(data)
                ),
            ).filter(in_range),
        }


def _write_files(layout: TokenFileLayout, batches: Batches) -> Iterator[Columns]:
    """Stream sorted fragments to shard files. Each is renamed into place once complete, so failed or repeated tasks are safe."""
    shard_chunks = (
        (
            batch["shard"][run_start].as_py(),
            batch["tokens"][run_start : run_start + run_length],
        )
        for batch in batches
        for run_start, run_length in zip(*runs(batch["shard"].to_numpy()))
    )
    for shard, chunks in groupby(shard_chunks, lambda chunk: chunk[0]):
        fs, final_path = FileSystem.from_uri(layout.shard_path(shard))
        output_dir = final_path.rpartition("/")[0]
        fs.create_dir(output_dir)
        with fs.open_output_stream(
            temp_path := f"{output_dir}/_draft-{uuid.uuid4().hex}"
        ) as file:
            for _, tokens in chunks:
                file.write(to_bytes(tokens)[0])
        fs.move(temp_path, final_path)
        yield {"shard": [shard]}


def _read_files(layout: TokenFileLayout, batches: Batches) -> Iterator[Columns]:
    packing = layout.packing
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        start = shard * packing.shard_sequences
        for sequences in layout.read(start, start + packing.shard_sequences):
            slots = start + np.arange(len(sequences))
            start = start + len(sequences)
            sequence_ids = layout.slot_of(slots, inverse=True)
            yield {
                "slot": slots,
                "shard": slots // packing.shard_sequences,
                "byte_offset": slots % packing.shard_sequences * packing.stride,
                "sequence": sequence_ids,
                "n_tokens": np.minimum(
                    packing.sequence_tokens,
                    layout.n_tokens - sequence_ids * packing.sequence_tokens,
                ),
                "tokens": from_bytes(
                    sequences.ravel(), np.arange(len(sequences) + 1) * packing.stride
                ),
            }
