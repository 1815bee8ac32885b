"""Near-duplicate detection with a Jaccard similarity join on word shingles, using signature trees.

1. ``shingle_blocks`` assigns each set to a few blocks, such that similar sets are guaranteed to share a block.
2. Documents with identical sets form one equivalence *class*, so exact duplicates are joined only once.
3. Large blocks are split into *partitions* (``part``) of bounded size. Each task processes *tiles* of one or two
   partitions by traversing their signature trees. It emits each class's smallest linked class and link count, never
   the matching pairs.
4. Connected components merge the per-tile results.

Nothing is sampled or capped. Shingles are compared by 64-bit hashes; otherwise the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from millrace.llm.arrays import sizes_to_offsets, runs
from millrace.llm.components import connected_components, find_local_roots
from millrace.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    rebatch,
    unique_column_name,
    store,
)
from millrace.llm.shingle_blocks import SimilarityConfig, assign_blocks, shingle_sets
from millrace.llm.signature_tree import (
    shared_bits,
    build_signatures,
    find_similar_pairs,
)

# Minimum weight of a set in a partition. This bounds the number of sets per tile as well as the number of shingles.
_MIN_WEIGHT = 256
# In a ring of up to this many partitions, comparing adjacent partitions already covers every pair.
_WHOLE_RING = 3
_TILE_KEYS = ("block", "low", "high")


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest connected ``doc_id``) and ``n_links`` (links to other rows).

    Each document is represented by its distinct word shingles, after splitting on ASCII whitespace and lowercasing A to
    Z. A text shorter than the shingle size has one shingle. Counting links compares every pair of partitions in a
    block. Without ``count_links``, partitions that are already connected aren't compared, so the cost of a very large
    cluster of near duplicates is linear in its size.

    Null and empty texts have an empty set and no links, and form their own component. Texts are never truncated. Rows
    with a null id have no links and a null component. Repeated rows count as duplicates. Components are identified by
    id, so different texts that share an id may have their components merged.
    """
    struct_name = unique_column_name(docs, "group")
    output_columns = ["n_shingles", "component_id", *["n_links"] * count_links]
    labelled_docs = _with_components(docs, similarity, count_links, struct_name)
    return labelled_docs.withColumns(
        {column: col(struct_name)[column] for column in output_columns}
    ).drop(struct_name)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep rows whose id is null or the smallest in their component, unchanged.

    Repeated rows with a non-null id are deduplicated.
    """
    struct_name = unique_column_name(docs, "group")
    row_alias = unique_column_name(docs, "row")
    group = col(struct_name)
    canonical_docs = _with_components(docs, similarity, False, struct_name).where(
        group["doc_id"].eqNullSafe(group["component_id"])
    )
    row_struct = struct(
        *(col("`" + column.replace("`", "``") + "`") for column in docs.columns)
    )
    deduplicated = (
        canonical_docs.where(group["repeated"])
        .groupBy(group["doc_id"], group["version"])
        .agg(first(row_struct).alias(row_alias))
    )
    return (
        canonical_docs.where(~group["repeated"])
        .drop(struct_name)
        .union(deduplicated.select(f"{row_alias}.*"))
    )


def _with_components(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool, struct_name: str
) -> DataFrame:
    """Add a struct column named ``struct_name`` with each row's similarity join results."""
    doc_id = col("doc_id").cast("long")
    version = xxhash64("doc_id", "text")
    sets = assign_blocks(
        docs.select(doc_id.alias("doc_id"), version.alias("version"), "text"),
        similarity,
    )
    sets = sets.withColumn("set_id", when(col("doc_id").isNotNull(), col("set_id")))
    first_aggs = [
        first(column).alias(column) for column in ("n_shingles", "blocks", "text")
    ]
    classes = sets.where("set_id IS NOT NULL").groupBy("set_id")
    classes = store(
        classes.agg(
            F.min("doc_id").alias("node"), count("*").alias("copies"), *first_aggs
        ),
        "classes",
    )
    tile_results, components = _link_classes(classes, similarity, count_links)

    link_counts = tile_results.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    labels = (
        classes.select("set_id", "node", "copies")
        .join(link_counts, "set_id", "left")
        .join(components, "node", "left")
    )
    # Materialize the labels to get a plain shuffle, so adaptive execution can split a join skewed by many duplicates.
    labels = store(labels, "class-labels")
    row_counts = sets.groupBy("doc_id", "version", "set_id", "n_shingles").agg(
        count("doc_id").alias("n_rows")
    )
    groups = row_counts.join(labels, "set_id", "left").select(
        "doc_id",
        "version",
        "n_shingles",
        coalesce("root", "node", "doc_id").alias("component_id"),
        (coalesce("n_links", lit(0)) + coalesce(col("copies") - 1, lit(0))).alias(
            "n_links"
        ),
        (col("n_rows") > 1).alias("repeated"),
    )
    groups = store(groups, "groups").select(struct("*").alias(struct_name))
    return docs.join(
        groups,
        doc_id.eqNullSafe(col(struct_name)["doc_id"])
        & (version == col(struct_name)["version"]),
    )


def _link_classes(
    classes: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Run the similarity join on the classes and return the per-tile results and the connected components."""
    weight = greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight")
    members = classes.select("set_id", "node", weight, explode("blocks").alias("block"))
    blocks = members.groupBy("block").agg(
        count("*").alias("size"), _count_partitions(similarity).alias("n_parts")
    )
    blocks = store(blocks.where("size > 1").drop("size"), "blocks")
    members = members.join(blocks, "block")

    part, n_parts = col("part"), col("n_parts")
    adjacent_parts = array_distinct(
        array(pmod(part - 1, n_parts), part, pmod(part + 1, n_parts))
    )
    partitioned = members.withColumn("part", pmod(xxhash64("set_id"), n_parts))
    tile_results = _join_tiles(
        partitioned,
        sequence(lit(0), n_parts - 1) if count_links else adjacent_parts,
        classes,
        similarity,
    )
    components = connected_components(tile_results)
    if not count_links and not blocks.where(n_parts > _WHOLE_RING).isEmpty():
        remaining_results = _join_remaining_pairs(
            members.where(n_parts > _WHOLE_RING).drop("n_parts"),
            components,
            classes,
            similarity,
        )
        components = connected_components(
            components.union(remaining_results.select("node", "root"))
        )
    return tile_results, components


def _count_partitions(
    similarity: SimilarityConfig, condition: Column | None = None
) -> Column:
    """Return the number of partitions needed for a block's members, optionally filtered by ``condition``."""
    weight = col("weight") if condition is None else when(condition, col("weight"))
    return least(count(weight), ceil(F.sum(weight) / similarity.part_shingles))


def _join_remaining_pairs(
    members: DataFrame,
    components: DataFrame,
    classes: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compare all pairs in each block, except those with both members in the block's current largest component."""
    members = members.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_sizes = members.groupBy("block", "root").count()
    largest = store(
        component_sizes.groupBy("block").agg(
            F.max(struct("count", "root"))["root"].alias("largest")
        ),
        "largest",
    )
    members = members.join(largest, "block")
    is_outside = col("root") != col("largest")
    part_counts = [
        _count_partitions(similarity, is_outside).alias("n_outer"),
        _count_partitions(similarity, ~is_outside).alias("n_inner"),
    ]
    members = members.join(
        store(
            members.groupBy("block").agg(*part_counts).where("n_outer > 0"), "blocks"
        ),
        "block",
    )

    n_outer = col("n_outer")
    n_inner = col("n_inner")
    set_hash = xxhash64("set_id")
    part = when(is_outside, pmod(set_hash, n_outer)).otherwise(
        n_outer + pmod(set_hash, n_inner)
    )
    target_parts = sequence(
        lit(0), n_outer - 1 + when(is_outside, n_inner).otherwise(0)
    )
    return _join_tiles(
        members.withColumn("part", part), target_parts, classes, similarity
    )


def _join_tiles(
    members: DataFrame,
    target_parts: Column,
    classes: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Replicate each member to the tiles pairing its partition with ``target_parts``, then join within each tile."""
    assignments = members.select(
        "set_id", "block", "part", explode(target_parts).alias("other")
    ).select(
        "set_id",
        "block",
        "part",
        least("part", "other").alias("low"),
        greatest("part", "other").alias("high"),
    )
    earlier_blocks = F.filter("blocks", lambda block: block < col("block"))
    tiles = (
        assignments.join(classes, "set_id")
        .withColumn("blocks", earlier_blocks)
        .repartition(*_TILE_KEYS)
    )
    compare_fn = partial(_compare_tiles, similarity)
    schema = "set_id binary, node long, root long, n_links long"
    return store(
        map_batches(
            tiles.sortWithinPartitions(*_TILE_KEYS, "node"), compare_fn, schema
        ),
        "tiles",
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield batches aligned to tile boundaries, so no tile is split across batches."""
    pending = []
    for batch in rebatch(batches):
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = runs(*(rows[name].to_numpy() for name in _TILE_KEYS))[0][-1]
        pending = [rows[last_tile_start:]]
        if last_tile_start:
            yield rows[:last_tile_start]
    yield from pending


def _compare_tiles(similarity: SimilarityConfig, batches: Batches) -> Iterator[Columns]:
    threshold = similarity.fraction
    for batch in _rebatch_by_tile(batches):
        shingles = shingle_sets(batch["text"], similarity.shingle_words)
        earlier_blocks = batch["blocks"].flatten().to_numpy(), sizes_to_offsets(
            pc.list_value_length(batch["blocks"]).to_numpy()
        )
        block, low, high, part, node, copies = (
            batch[name].to_numpy() for name in (*_TILE_KEYS, "part", "node", "copies")
        )
        root, n_links = node.copy(), np.zeros_like(node)
        for start, size in zip(*runs(block, low, high)):
            tile = slice(start, start + size)
            src, dst = _links(
                *_slice_groups(*shingles, tile),
                part[tile] == low[tile],
                low[start] == high[start],
                threshold,
            )
            if not len(src):
                continue
            root[tile] = node[tile][find_local_roots(size, src, dst)]
            # Two sets may share several blocks. Count their link only in the first to avoid double counting.
            block_signatures = build_signatures(*_slice_groups(*earlier_blocks, tile))
            is_new = shared_bits(block_signatures, block_signatures, src, dst) == 0
            endpoints = np.stack([src[is_new], dst[is_new]])
            n_links[tile] = np.bincount(
                endpoints.ravel(), copies[tile][endpoints[::-1].ravel()], size
            )
        yield {
            "set_id": batch["set_id"],
            "node": node,
            "root": root,
            "n_links": n_links,
        }


def _slice_groups(
    values: np.ndarray, offsets: np.ndarray, groups: slice
) -> tuple[np.ndarray, np.ndarray]:
    offsets = offsets[groups.start : groups.stop + 1]
    return values[offsets[0] : offsets[-1]], offsets - offsets[0]


def _links(
    shingles: np.ndarray,
    offsets: np.ndarray,
    is_left: np.ndarray,
    is_self_join: bool,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    right_indices = None if is_self_join else np.flatnonzero(~is_left)
    return find_similar_pairs(
        build_signatures(shingles, offsets),
        np.diff(offsets),
        threshold,
        np.flatnonzero(is_left),
        right_indices,
    )
