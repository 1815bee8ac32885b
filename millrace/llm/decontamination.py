"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards of a few megabytes, builds a suffix array per shard, and binary-searches it
for every suffix of every benchmark item. Documents never span shards, so no shuffle is needed and large groups of
duplicates can't cause skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from millrace.llm.arrays import (
    offsets_to_group_ids,
    concat_ranges,
    to_struct_list_array,
)
from millrace.llm.runtime import Columns, batch_columns, unique_column_name, store
from millrace.llm.suffixes import build_suffix_array
from millrace.llm.words import ALPHANUMERIC, Words

_MATCHES_SCHEMA = (
    "n_words long, matches array<struct<start: long, length: long, item_id: string>>"
)
_MAX_PENDING_EDGES = 1 << 20


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for contamination detection. Only ``window`` affects the result.

    The benchmark is broadcast in blocks of about ``block_bytes``; each block requires one pass over the corpus.
    """

    window: int = 10
    shard_bytes: int = 2 << 20
    block_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if min(self.window, self.shard_bytes, self.block_bytes) < 1:
            raise ValueError(f"All of {self} must be positive.")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Annotate each document with exact matches between its ``text`` and the ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. A match spans at least
    ``config.window`` words, or all words of a shorter item, and can't be extended at either end. Adds ``matches``
    (``start`` and ``length`` in document words, and ``item_id`` as a string), ``longest_match``, sorted ``item_ids``,
    ``n_words``, ``n_hit`` (the number of words covered by a match) and ``contaminated``.

    Null and empty texts in either input have no words and never match. Long texts are not truncated. Each document row
    is evaluated independently, regardless of its ID. Items that share an ID appear once in ``item_ids``. Items with a
    null ID still count as contamination, but are omitted from ``item_ids``.
    """
    annotated_docs = _with_matches(docs, benchmark, config, "matches", "n_words")
    matches = col("matches")
    return annotated_docs.withColumns(
        {
            "n_hit": _count_covered_words(matches),
            "longest_match": coalesce(array_max(matches["length"]), lit(0)),
            "item_ids": sort_array(array_distinct(array_compact(matches["item_id"]))),
            "contaminated": size(matches) > 0,
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the rest unchanged."""
    matches_col = unique_column_name(docs, "matches")
    n_words_col = unique_column_name(docs, "n_words")
    return (
        _with_matches(docs, benchmark, config, matches_col, n_words_col)
        .where(size(matches_col) == 0)
        .drop(matches_col, n_words_col)
    )


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig,
    matches_col: str,
    n_words_col: str,
) -> DataFrame:
    spark = docs.sparkSession
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    n_blocks = max(
        1,
        math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 0)
            / config.block_bytes
        ),
    )
    for block_idx in range(n_blocks):
        block = items.where(col("text") != "").where(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_idx
        )
        search = partial(
            _search_shard,
            spark.sparkContext.broadcast(
                _BenchmarkBlock.of(block.toArrow(), config.window)
            ),
        )
        result = batch_columns(
            spark, search, _MATCHES_SCHEMA, col("text"), slice_bytes=config.shard_bytes
        )
        all_matches = (
            concat(matches_col, result["matches"]) if block_idx else result["matches"]
        )
        docs = store(docs, "contamination") if block_idx else docs
        docs = docs.withColumns(
            {n_words_col: result["n_words"], matches_col: sort_array(all_matches)}
        )
    return docs


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        n_covered = acc["words"] + end - greatest(acc["end"], match["start"])
        return struct(n_covered.alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("words"), zero.alias("end")), merge_match
    )["words"]


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items encoded as 1-based word IDs, with a 0 separator after each item."""

    ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    suffix_starts: np.ndarray
    suffix_items: np.ndarray
    least_match: np.ndarray
    longest: int

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkBlock:
        words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC, lower=True)
        encoded = words.strings().dictionary_encode()
        return cls(
            items["item_id"].combine_chunks(),
            encoded.dictionary,
            words.separated(encoded.indices.to_numpy() + 1),
            words.places(),
            offsets_to_group_ids(words.bounds),
            np.minimum(words.counts, window),
            int(words.counts.max(initial=1)),
        )


def _search_shard(block: Broadcast, texts: pa.Array) -> Columns:
    items = block.value
    words = Words.of(texts, ALPHANUMERIC, lower=True)
    # Out-of-vocabulary words and document boundaries both terminate a match, so both are encoded as 0.
    corpus = words.separated(
        pc.index_in(words.strings(), items.vocabulary).fill_null(-1).to_numpy() + 1
    )
    suffix_array = build_suffix_array(corpus, items.longest)
    item, row, length = _find_longest_matches(corpus, suffix_array, items)

    # Keep only maximal matches, dropping those contained in an earlier match of the same item.
    pos = suffix_array[row]
    by_item = np.lexsort((pos, item))
    max_end = np.maximum.accumulate((item * len(corpus) + pos + length)[by_item])
    maximal = by_item[np.diff(max_end, prepend=-1) > 0]
    maximal = maximal[np.argsort(pos[maximal])]
    item = item[maximal]
    pos = pos[maximal]
    length = length[maximal]

    doc_starts = words.bounds + np.arange(len(words.bounds))
    doc_idx = np.searchsorted(doc_starts, pos, "right") - 1
    matches = to_struct_list_array(
        doc_idx,
        len(texts),
        start=pos - doc_starts[doc_idx],
        length=length,
        item_id=items.ids.take(item),
    )
    return {"n_words": words.counts, "matches": matches}


def _find_longest_matches(
    corpus: np.ndarray, suffix_array: np.ndarray, items: _BenchmarkBlock
) -> tuple[np.ndarray, ...]:
    """Return the item, suffix array row and longest match length for each pair that meets the minimum match length.

    The suffix array intervals of all benchmark suffixes are narrowed together, one word at a time. An item's intervals
    are nested, so a row's longest match can be derived from the number of depths at which an interval contains it.
    """
    stride = len(corpus) + 1
    start = items.suffix_starts
    item = items.suffix_items
    low = np.zeros_like(start)
    high = np.full_like(start, len(corpus))
    depth, coverage = 0, _RangeCounter()
    while len(start):
        target = items.symbols[start + depth]
        prev_size = high - low
        low = _bisect(corpus, suffix_array, depth, target, low, high)
        high = _bisect(corpus, suffix_array, depth, target + 1, low, high)
        depth += 1
        active = (low < high) & (target > 0)
        long_enough = items.least_match[item] <= depth
        coverage.add(
            (item * stride + low)[active & long_enough],
            (item * stride + high)[active & long_enough],
        )
        # Prune a suffix if the one starting a word earlier accounts for all its rows, as its matches can't be maximal.
        active[1:] &= ~(
            long_enough[1:]
            & (np.diff(start) == 1)
            & (prev_size[1:] == (high - low)[:-1])
            & active[:-1]
        )
        start = start[active]
        item = item[active]
        low = low[active]
        high = high[active]
    keys, counts = coverage.counts()
    item, row = np.divmod(keys, stride)
    return item, row, items.least_match[item] - 1 + counts


def _bisect(
    corpus: np.ndarray,
    suffix_array: np.ndarray,
    depth: int,
    target: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Binary-search each interval for the first row whose suffix has a symbol >= ``target`` at offset ``depth``."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) >> 1
        is_less = corpus[suffix_array[mid] + depth] < target[active]
        low[active[is_less]], high[active[~is_less]] = mid[is_less] + 1, mid[~is_less]
        active = active[low[active] < high[active]]
    return low


class _RangeCounter:
    """Counts how many ``add`` calls covered each integer. Ranges within a call must be identical or disjoint."""

    def __init__(self) -> None:
        self._edges = [np.zeros(0, np.int64)]
        self._steps = [np.zeros(0, np.int64)]
        self._pending = 0

    def add(self, starts: np.ndarray, ends: np.ndarray) -> None:
        endpoints = np.concatenate([np.unique(starts), np.unique(ends)])
        self._edges.append(endpoints)
        self._steps.append(np.repeat([1, -1], len(endpoints) // 2))
        self._pending += len(endpoints)
        if self._pending > _MAX_PENDING_EDGES:
            self._fold()

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the covered integers and their coverage counts."""
        self._fold()
        endpoints = self._edges[0]
        coverage = np.cumsum(self._steps[0])
        covered = np.flatnonzero(coverage)
        sizes = endpoints[covered + 1] - endpoints[covered]
        return concat_ranges(endpoints[covered], sizes), np.repeat(
            coverage[covered], sizes
        )

    def _fold(self) -> None:
        endpoints, inverse = np.unique(np.concatenate(self._edges), return_inverse=True)
        deltas = np.bincount(inverse, np.concatenate(self._steps)).astype(np.int64)
        self._edges, self._steps, self._pending = [endpoints], [deltas], 0
