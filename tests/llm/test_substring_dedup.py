"""Tests for substring deduplication, the suffix array and the FM-index, against brute-force references."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.fm_index import FMIndex
from millrace.llm.substring_dedup import DedupConfig, remove_repeats
from millrace.llm.suffixes import build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    create_df,
    generate_words,
    split,
    with_conflicting_columns,
)

SYMBOLS = st.lists(st.sampled_from([0, 1, 1, 1, 2, 2, 5]), max_size=300)


def compute_expected_words(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen, remaining_words = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = split(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        remaining_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
    return remaining_words


def generate_corpus() -> dict[int, str | None]:
    rng = random.Random(1)
    passage = generate_words(rng, 60)
    line = generate_words(rng, 12)
    source = generate_words(rng, 150)
    word_lists = [
        generate_words(rng, rng.randint(0, 40))
        + passage[rng.randint(0, 45) :]
        + generate_words(rng, 5)
        for _ in range(40)
    ]
    word_lists += [
        generate_words(rng, 15) + line + generate_words(rng, 15) for _ in range(40)
    ]
    word_lists += [
        apply_random_edits(rng, source, rng.randint(0, 5)) for _ in range(60)
    ]
    word_lists += [generate_words(rng, 400, vocabulary=2) for _ in range(10)]
    word_lists += [
        line * 9,
        source[:19],
        source[:20],
        generate_words(rng, 25) * 2,
        generate_words(rng, 30_000) + passage,
    ]
    texts = [
        rng.choice([" ", "\n", " \t "]).join(words) for words in word_lists
    ] + EDGE_CASE_TEXTS
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@settings(deadline=None)
@given(SYMBOLS)
def test_suffix_array_is_sorted(symbols):
    suffix_array = build_suffix_array(np.array(symbols, int), len(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@settings(deadline=None)
@given(
    SYMBOLS,
    st.lists(st.sampled_from([0, 1, 1, 1, 2, 2, 3]), max_size=100),
    st.integers(1, 25),
)
def test_matching_statistics_returns_longest_match_lengths(text, query, depth):
    def find_longest_match_length(start: int) -> int:
        pattern = bytes(query[start : start + depth]).partition(b"\0")[0]
        return max(
            size for size in range(len(pattern) + 1) if pattern[:size] in bytes(text)
        )

    actual = FMIndex(np.array([*text, 0]), 6, depth).matching_statistics(
        np.array(query, int)
    )
    assert actual.tolist() == [
        find_longest_match_length(start) for start in range(len(query))
    ]


@pytest.mark.parametrize(
    "repeats",
    [
        DedupConfig(),
        DedupConfig(crowd=8, shard_bytes=3000),
        DedupConfig(window=3, anchor_words=2, crowd=50, shard_bytes=20_000),
    ],
    ids=["production", "crowded anchors and tiny shards", "short windows"],
)
def test_deduplication_matches_brute_force(spark, repeats):
    texts = generate_corpus()
    actual = collect_by_id(remove_repeats(create_df(spark, texts.items()), repeats))
    assert {
        doc_id: split(row.text) for doc_id, row in actual.items()
    } == compute_expected_words(texts, repeats.window)
    for doc_id, row in actual.items():
        assert (
            row.n_words
            == len(split(texts[doc_id]))
            == row.n_removed + len(split(row.text))
        )
        assert row.n_removed == sum(span.end - span.start for span in row.removed)
        assert row.n_removed or row.text == texts[doc_id]


def test_handles_whitespace_null_and_duplicate_ids_and_extra_columns(spark):
    rows = [
        (None, "x a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "top\n\na  b c\nend "),
        (3, "p q r"),
        (3, "p q r s"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows), "repeats", "version", "key", "n_words"
    )
    actual = remove_repeats(docs, DedupConfig(window=3)).collect()
    texts = {
        doc_id: sorted(row.text for row in actual if row.doc_id == doc_id)
        for doc_id in (None, 1, 2, 3)
    }
    assert (texts[None], texts[1], texts[2]) == (
        ["x "],
        ["a b c", "a b c"],
        ["top\n\nend "],
    )
    assert texts[3] in (["", "p q r s"], ["p q r", "s"])
    assert {(row.repeats, row.version, row.key, row["odd.name"]) for row in actual} == {
        ("theirs",) * 4
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_df(spark, [])).collect() == []
