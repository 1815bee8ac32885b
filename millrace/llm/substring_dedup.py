"""Exact substring deduplication: remove passages that duplicate earlier text, using an FM-index per shard.

Querying every shard with every document would take quadratic time, so text is sharded by content instead: all
occurrences of a window go to the same shard, and only that shard's index is queried for them.

1. Each window has an *anchor* (minimizer), its word n-gram with the lowest hash. Equal windows have equal anchors, so
   a window whose anchor occurs only once in the corpus can't be a duplicate and is skipped.
2. Every other anchor gets a *route*, a partition key derived from one of its occurrences. The anchors of a duplicated
   passage get the same route, so the passage is shuffled as a unit.
3. Each shard indexes the earlier passages of its routes, streams the later ones through the index, and emits the
   spans whose matching statistics reach the window length.
4. Anchors of boilerplate and heavily duplicated text are hot keys (``_CROWDED``). Their passages are first deduplicated
   map-side with the same algorithm, and the remaining windows are shuffled individually by window hash.

Hashes are used only for partitioning. The index compares the actual words, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from millrace.llm.arrays import (
    to_string_array,
    sizes_to_offsets,
    is_run_start,
    from_bytes,
    to_list_array,
    null_where,
    concat_ranges,
    to_struct_list_array,
    runs,
)
from millrace.llm.fm_index import SEPARATOR, FMIndex
from millrace.llm.runtime import (
    Batches,
    Columns,
    batch_columns,
    map_batches,
    rebatch,
    unique_column_name,
    store,
)
from millrace.llm.words import Words

# Sentinel values. Actual anchor routes are non-negative.
_UNIQUE, _CROWDED = -1, -2
_ANCHORS_PER_ROUTE = 128
_MAX_ID = (1 << 63) - 1
# Words ``start:end`` of a document. ``text`` is set for unchecked candidates and null for confirmed duplicates.
_PASSAGE_SCHEMA = (
    "route long, doc_order long, version long, start long, end long, text binary"
)


@dataclass(frozen=True)
class DedupConfig:
    """Settings for substring deduplication. Only ``window`` affects the result; the others tune performance."""

    window: int = 20
    anchor_words: int = 8
    crowd: int = 256
    shard_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if min(self.window, self.anchor_words, self.crowd, self.shard_bytes) < 1:
            raise ValueError(f"All of {self} must be positive.")


def remove_repeats(docs: DataFrame, repeats: DedupConfig = DedupConfig()) -> DataFrame:
    """Remove from ``text`` every word covered by a window that duplicates one starting earlier in the corpus.

    Corpus order is by ``doc_id``, then by position in the document. Words are split on ASCII whitespace and compared
    without normalization. A word is removed along with its trailing whitespace; all other text is preserved.
    Adds ``n_words``, ``n_removed`` and ``removed``, the removed spans as ``start`` and ``end`` input word offsets.

    Null texts stay null and have no words. Texts are never truncated. Null IDs sort last. Rows with the same ID and
    text count as one document and get the same result; rows that share only an ID are ordered by hash.
    """
    doc_order = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    version = xxhash64("doc_id", "text")
    texts = docs.select(doc_order.alias("doc_order"), version.alias("version"), "text")
    routed_df = texts.withColumn("key", _join_key()).join(
        _routes_by_document(texts, repeats), "key"
    )
    # A retried task must see the same batches, because hot-key passages are deduplicated within each batch.
    passages = map_batches(
        routed_df.sortWithinPartitions("key", "version"),
        partial(_extract_passages, repeats),
        _PASSAGE_SCHEMA,
    )
    shards = passages.repartition("route").sortWithinPartitions("route")
    duplicates = map_batches(shards, partial(_search_shards, repeats), _PASSAGE_SCHEMA)
    spans = duplicates.groupBy("doc_order", "version").agg(
        collect_set(struct("start", "end")).alias("spans")
    )

    temp_col = unique_column_name(docs, "repeats")
    doc_spans = col(temp_col)
    spans = store(spans, "repeated-spans").select(struct("*").alias(temp_col))
    joined_df = docs.join(
        spans,
        (doc_order == doc_spans["doc_order"]) & (version == doc_spans["version"]),
        "left",
    )
    schema = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
    return joined_df.withColumns(
        batch_columns(
            docs.sparkSession, _remove_spans, schema, col("text"), doc_spans["spans"]
        )
    ).drop(temp_col)


def _join_key() -> Column:
    """Return the join key: the document ID, which is cheap to shuffle, or ``version`` for rows without an ID."""
    return when(col("doc_order") == _MAX_ID, col("version")).otherwise(col("doc_order"))


def _routes_by_document(texts: DataFrame, repeats: DedupConfig) -> DataFrame:
    """Return, for each ``key``, the ``routes`` of its anchors that occur more than once in the corpus."""
    keyed_df = texts.select(_join_key().alias("key"), "text")
    anchors = map_batches(
        keyed_df, partial(_list_anchors, repeats), "key long, anchors array<long>"
    )
    candidate_route = shiftrightunsigned(
        xxhash64("key", floor(col("number") / _ANCHORS_PER_ROUTE)), 1
    )
    anchor_counts = (
        anchors.select("key", posexplode("anchors").alias("number", "anchor"))
        .groupBy("anchor")
        .agg(count("*").alias("n"), F.min(candidate_route).alias("route"))
    )
    route = when(col("n") > repeats.crowd, _CROWDED).otherwise(col("route"))
    # Materialize this side of the join so it gets a plain shuffle, which lets AQE split skewed anchor partitions.
    repeated_anchors = store(
        anchor_counts.where("n > 1").select("anchor", route.alias("route")), "anchors"
    )
    doc_routes = anchors.select(
        "key", explode(array_distinct("anchors")).alias("anchor")
    ).join(repeated_anchors, "anchor")
    return store(
        doc_routes.groupBy("key").agg(
            collect_set(struct("anchor", "route")).alias("routes")
        ),
        "routes",
    )


@dataclass(frozen=True)
class _Windows:
    """All sliding windows in a batch. ``place`` and ``anchor_place`` are word offsets from the start of the batch."""

    batch: pa.RecordBatch
    words: Words
    size: int
    row: np.ndarray
    place: np.ndarray
    anchor_place: np.ndarray
    anchor: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, repeats: DedupConfig) -> _Windows:
        words = Words.of(batch["text"])
        anchor_words = min(repeats.anchor_words, repeats.window)
        ngram_hashes = words.gram_hashes(anchor_words).view(np.int64)
        # Pack the position into the low 32 bits so a sliding minimum finds the lowest hash, leftmost on ties.
        min_keys = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes))
        n_covered = 1
        n_candidates = repeats.window - anchor_words + 1
        while step := min(n_covered, n_candidates - n_covered):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            n_covered = n_covered + step
        row, positions = words.windows(repeats.window)
        anchor_positions = min_keys[positions] & 0xFFFFFFFF
        return cls(
            batch,
            words,
            repeats.window,
            row,
            positions,
            anchor_positions,
            ngram_hashes[anchor_positions],
        )

    def column(self, name: str, window_idx: np.ndarray) -> np.ndarray:
        return self.batch[name].to_numpy()[self.row[window_idx]]

    def in_document(self, positions: np.ndarray, window_idx: np.ndarray) -> np.ndarray:
        """Convert the selected windows' positions from batch offsets to document offsets."""
        return (
            positions[window_idx]
            - self.words.bounds[self.row[window_idx]]
            + self.column("start", window_idx)
        )

    def stretches(
        self, window_idx: np.ndarray, *labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first window and the word count of each run of consecutive windows with equal labels."""
        run_starts, sizes = runs(
            window_idx - np.arange(len(window_idx)), self.row[window_idx], *labels
        )
        return window_idx[run_starts], sizes + self.size - 1

    def passages(
        self,
        first_windows: np.ndarray,
        sizes: np.ndarray,
        routes: np.ndarray | None = None,
    ) -> Columns:
        """Build passage rows: candidates with text if ``routes`` is given, otherwise confirmed duplicates."""
        start = self.in_document(self.place, first_windows)
        version = self.column("version", first_windows)
        return {
            "route": version if routes is None else routes,
            "doc_order": self.column("doc_order", first_windows),
            "version": version,
            "start": start,
            "end": start + sizes,
            "text": (
                pa.nulls(len(first_windows))
                if routes is None
                else self.words.excerpts(self.place[first_windows], sizes)
            ),
        }


def _list_anchors(repeats: DedupConfig, batches: Batches) -> Iterator[Columns]:
    for batch in rebatch(batches):
        windows = _Windows.of(batch, repeats)
        is_new_anchor = is_run_start(windows.anchor_place)
        offsets = np.searchsorted(windows.row[is_new_anchor], np.arange(len(batch) + 1))
        yield {
            "key": batch["key"],
            "anchors": to_list_array(windows.anchor[is_new_anchor], offsets),
        }


def _extract_passages(repeats: DedupConfig, batches: Batches) -> Iterator[Columns]:
    """Yield candidate passages to shuffle to the shards, and the duplicates that can be confirmed map-side."""
    routed_batches = (
        pa.record_batch(_route_passages(batch, repeats)) for batch in rebatch(batches)
    )
    for passages in rebatch(routed_batches, size=repeats.shard_bytes):
        is_hot_key = passages["route"].to_numpy() == _CROWDED
        yield dict(zip(passages.column_names, passages.filter(~is_hot_key).columns))
        windows = _Windows.of(passages.filter(is_hot_key), repeats)
        is_duplicate = _find_duplicate_windows(windows)
        yield windows.passages(*windows.stretches(np.flatnonzero(is_duplicate)))
        remaining_idx = np.flatnonzero(~is_duplicate)
        window_hashes = windows.words.gram_hashes(repeats.window)[
            windows.place[remaining_idx]
        ].view(np.int64)
        yield windows.passages(
            remaining_idx, np.full(len(remaining_idx), repeats.window), window_hashes
        )


def _route_passages(docs: pa.RecordBatch, repeats: DedupConfig) -> Columns:
    windows = _Windows.of(
        docs.append_column("start", pa.array(np.zeros(len(docs), np.int64))), repeats
    )
    anchors, routes = docs["routes"].flatten().flatten()
    first_windows, sizes = runs(windows.anchor_place)
    route = np.repeat(
        routes.take(pc.index_in(windows.anchor[first_windows], anchors))
        .fill_null(_UNIQUE)
        .to_numpy(),
        sizes,
    )
    candidate_idx = np.flatnonzero(route != _UNIQUE)
    first_windows, sizes = windows.stretches(candidate_idx, route[candidate_idx])
    return windows.passages(first_windows, sizes, route[first_windows])


def _search_shards(repeats: DedupConfig, batches: Batches) -> Iterator[Columns]:
    """Yield the duplicate spans in passages that are already sorted by route.

    If a route crosses a shard boundary, its passages that contain a first occurrence carry over to the next shard.
    """
    carryover = []
    for batch in rebatch(batches, size=repeats.shard_bytes):
        yield dict(
            zip(batch.column_names, batch.filter(batch["text"].is_null()).columns)
        )
        shard = pa.concat_batches([*carryover, batch])
        windows = _Windows.of(shard, repeats)
        is_duplicate = _find_duplicate_windows(windows)
        yield windows.passages(*windows.stretches(np.flatnonzero(is_duplicate)))
        routes = shard["route"].to_numpy()
        has_first_occurrence = (
            np.bincount(windows.row[~is_duplicate], minlength=len(shard)) > 0
        )
        carryover = [shard.filter(has_first_occurrence & (routes == routes[-1]))]


def _find_duplicate_windows(windows: _Windows) -> np.ndarray:
    """Return a boolean mask of the windows that duplicate an earlier window in the shard.

    Each anchor's occurrences are ranked in corpus order and split in half on each bit of the rank, most significant
    first. The earlier halves are indexed and queried with the later ones. Duplicates are excluded immediately, so any
    remaining equal windows agree on all higher bits, and a window can only match an earlier one.
    """
    is_duplicate = np.zeros(len(windows.row), bool)
    if not len(is_duplicate):
        return is_duplicate
    vocabulary = windows.words.strings().dictionary_encode()
    symbols = np.append(vocabulary.indices.to_numpy() + 1, np.int32(SEPARATOR))
    rank, max_rank = _rank_anchor_occurrences(windows)

    def concat_passages(window_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows' symbols as separator-delimited passages, and each window's offset in the result."""
        first_windows, sizes = windows.stretches(window_idx)
        text = symbols[concat_ranges(windows.place[first_windows], sizes + 1)]
        offsets = sizes_to_offsets(sizes + 1)
        text[offsets[1:] - 1] = SEPARATOR
        return text, concat_ranges(offsets[:-1], sizes - windows.size + 1)

    for bit in reversed(range(int(rank.max()).bit_length())):
        is_later = (rank >> bit & 1).astype(bool)
        later_idx = np.flatnonzero(~is_duplicate & is_later)
        earlier_idx = np.flatnonzero(
            ~is_duplicate & ~is_later & (rank >> bit < max_rank >> bit)
        )
        if len(later_idx) and len(earlier_idx):
            index = FMIndex(
                concat_passages(earlier_idx)[0],
                len(vocabulary.dictionary) + 1,
                windows.size,
            )
            query, positions = concat_passages(later_idx)
            is_duplicate[later_idx] = (
                index.matching_statistics(query)[positions] >= windows.size
            )
    return is_duplicate


def _rank_anchor_occurrences(windows: _Windows) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's zero-based anchor occurrence rank in its (route, anchor) group, and the group's max rank."""
    first_windows, sizes = runs(windows.anchor_place)
    group_keys = [windows.column("route", first_windows), windows.anchor[first_windows]]
    order_keys = [
        windows.column(name, first_windows) for name in ("doc_order", "version")
    ]
    keys = np.stack(
        [
            *group_keys,
            *order_keys,
            windows.in_document(windows.anchor_place, first_windows),
        ]
    )
    order = np.lexsort(keys[::-1])
    keys = keys[:, order]
    global_rank = np.cumsum(is_run_start(*keys))
    starts, counts = runs(*keys[: len(group_keys)])
    rank, max_rank = np.empty((2, len(order)), np.int32)
    rank[order] = global_rank - np.repeat(global_rank[starts], counts)
    max_rank[order] = np.repeat(
        global_rank[starts + counts - 1] - global_rank[starts], counts
    )
    return np.repeat(rank, sizes), np.repeat(max_rank, sizes)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    words = Words.of(texts)
    row = np.repeat(
        np.arange(len(texts)), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, ends = (
        words.bounds[row] + field.to_numpy() for field in spans.flatten().flatten()
    )
    coverage_delta = np.bincount(starts, minlength=len(words) + 1) - np.bincount(
        ends, minlength=len(words) + 1
    )
    removed_idx = np.flatnonzero(np.cumsum(coverage_delta))
    n_removed = np.diff(np.searchsorted(removed_idx, words.bounds))
    row = np.repeat(np.arange(len(texts)), n_removed)
    run_starts, sizes = runs(removed_idx - np.arange(len(removed_idx)), row)
    row, start, end = (
        row[run_starts],
        removed_idx[run_starts],
        removed_idx[run_starts] + sizes,
    )

    next_word_start = np.append(words.starts, len(words.data))[end]
    n_bytes = (
        np.minimum(next_word_start, words.byte_bounds[row + 1]) - words.starts[start]
    )
    removed_byte_idx = concat_ranges(words.starts[start], n_bytes)
    output_bytes = np.delete(np.frombuffer(words.data, np.uint8), removed_byte_idx)
    output_offsets = words.byte_bounds - np.searchsorted(
        removed_byte_idx, words.byte_bounds
    )
    return {
        "text": null_where(
            texts.is_null(), to_string_array(from_bytes(output_bytes, output_offsets))
        ),
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": to_struct_list_array(
            row,
            len(texts),
            start=start - words.bounds[row],
            end=end - words.bounds[row],
        ),
    }
