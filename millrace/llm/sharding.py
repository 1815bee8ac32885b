"""Split a corpus into size-limited shards using extendible hashing. No Python code runs on the executors.

A shard contains the rows whose key hashes start with its bit prefix. All rows begin in one bucket, and only oversized
buckets are split on the next bit. As the corpus grows, only rows in shards that exceed the limit are reassigned.

The directory is divided into *pages*. Each page is indexed by a longer hash prefix and covers only the buckets that
were still oversized after the previous page, so one deep split doesn't double the whole directory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    length,
    lit,
    min_by,
    octet_length,
    row_number,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from millrace.llm.runtime import unique_column_name, store

SHARD_BYTES = 16 << 20

# A bucket ID is its hash prefix with a leading 1 bit, so the ID also encodes the prefix length.
_HASH_BITS = 62
# Extra bits per page, beyond the depth at which buckets would fit if rows were uniformly distributed.
_SPARE_BITS = 3
_MAX_BROADCAST_SLOTS = 1 << 20


class _DirectoryPage(NamedTuple):
    """Maps each ``depth``-bit ``slot`` to a ``bucket`` (null if deferred to a later page) and an ``overflows`` flag."""

    depth: int
    slots: DataFrame
    overflows: bool


def assign_shards(
    docs: DataFrame, shard_bytes: int = SHARD_BYTES, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add the columns ``n_bytes`` (UTF-8 size of ``text``), ``shard`` and ``depth`` (prefix length in bits).

    A shard's name is ``h`` followed by its bit prefix. It holds at most ``shard_bytes``, unless it consists of a single
    oversized text. Null texts count as zero bytes, and null is a valid key. Rows with equal keys share a shard. If they
    exceed the limit, hashing can't separate them, so they go to overflow shards named with a hyphenated suffix.
    """
    if shard_bytes < 1:
        raise ValueError("shard_bytes must be positive.")
    key_hash = shiftrightunsigned(xxhash64(*key), 64 - _HASH_BITS).bitwiseOR(
        1 << _HASH_BITS
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    entries = store(
        docs.select(key_hash.alias("hash"), n_bytes.alias("n_bytes")), "shard-entries"
    )
    pages = _build_directory(entries, shard_bytes)

    page_cols = [
        unique_column_name(docs, f"page{number}") for number in range(len(pages))
    ]
    for name, page in zip(page_cols, pages):
        slots = page.slots.select(struct("*").alias(name))
        docs = docs.join(
            slots, _prefix(key_hash, page.depth) == col(name)["slot"], "left"
        )
    slot = coalesce(
        *(when(col(name)["bucket"].isNotNull(), col(name)) for name in page_cols)
    )
    bits = substring(F.bin(slot["bucket"]), 2, _HASH_BITS)
    sharded_df = docs.withColumns(
        {"n_bytes": n_bytes, "shard": concat(lit("h"), bits), "depth": length(bits)}
    )
    if any(page.overflows for page in pages):
        sharded_df = sharded_df.where(~slot["overflows"]).union(
            _assign_overflow_shards(sharded_df.where(slot["overflows"]), shard_bytes)
        )
    return sharded_df.drop(*page_cols)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by ``shard``."""
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_shards``. Filters on ``shard`` benefit from partition pruning."""
    return spark.read.schema(schema).parquet(path)


def _prefix(key_hash: Column, depth: int) -> Column:
    return shiftright(key_hash, _HASH_BITS - depth)


def _build_directory(entries: DataFrame, max_bytes: int) -> list[_DirectoryPage]:
    pages = []
    depth = 0
    largest_bytes = entries.agg(F.sum("n_bytes")).first()[0] or 0
    while largest_bytes is not None:
        prev_depth = depth
        depth = min(
            _HASH_BITS,
            depth
            + math.ceil(math.log2(max(largest_bytes / max_bytes, 1)))
            + _SPARE_BITS,
        )
        slots = store(_split(entries, prev_depth, depth, max_bytes), "shard-directory")
        is_unassigned = col("bucket").isNull()
        largest_unassigned = F.max(when(is_unassigned, col("n_bytes")))
        n_slots, has_overflow, largest_bytes = slots.agg(
            count("*"), bool_or("overflows"), largest_unassigned
        ).first()
        slots = broadcast(slots) if n_slots <= _MAX_BROADCAST_SLOTS else slots
        pages.append(_DirectoryPage(depth, slots, bool(has_overflow)))
        entries = entries.join(
            slots.where(is_unassigned),
            _prefix(col("hash"), depth) == col("slot"),
            "semi",
        )
    return pages


def _split(entries: DataFrame, min_depth: int, depth: int, max_bytes: int) -> DataFrame:
    """Map each ``depth``-bit slot to its shortest prefix of at least ``min_depth`` bits that needs no further split."""
    slots = entries.groupBy(_prefix(col("hash"), depth).alias("slot")).agg(
        F.sum("n_bytes").alias("n_bytes"),
        count("*").alias("n"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    prefixes = array(
        *(shiftright("slot", bits) for bits in range(depth - min_depth + 1))
    )
    slot_prefixes = slots.withColumn("bucket", explode(prefixes))
    too_large = F.sum("n_bytes") > max_bytes
    buckets = slot_prefixes.groupBy("bucket").agg(
        (too_large & (F.min("low") < F.max("high"))).alias("splits"),
        (too_large & (F.sum("n") > 1)).alias("overflows"),
    )
    candidate_bucket = when(~col("splits"), col("bucket"))
    return (
        slot_prefixes.join(buckets, "bucket")
        .groupBy("slot")
        .agg(
            F.min(candidate_bucket).alias("bucket"),
            min_by("overflows", candidate_bucket).alias("overflows"),
            F.max("n_bytes").alias("n_bytes"),
        )
    )


def _assign_overflow_shards(df: DataFrame, max_bytes: int) -> DataFrame:
    """Distribute rows that share a key across overflow shards within the size limit.

    Rows are numbered per input partition, to avoid skew, and per size class, to determine how many fit in a shard.
    """
    partition_col = unique_column_name(df, "part")
    size_class = length(F.bin(greatest(col("n_bytes") - 1, lit(0))))
    rows_per_shard = greatest(floor(max_bytes / F.pow(2, size_class)), lit(1))
    row_idx = (
        row_number().over(
            Window.partitionBy("shard", partition_col, size_class).orderBy("text")
        )
        - 1
    )
    shard_name = concat_ws(
        "-", "shard", partition_col, size_class, floor(row_idx / rows_per_shard)
    )
    return (
        df.withColumn(partition_col, spark_partition_id())
        .withColumn("shard", shard_name)
        .drop(partition_col)
    )
