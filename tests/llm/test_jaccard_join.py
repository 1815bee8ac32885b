"""Tests for the Jaccard join (against a brute-force reference), signature trees and connected components."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from millrace.llm import signature_tree
from millrace.llm.arrays import sizes_to_offsets
from millrace.llm.components import connected_components
from millrace.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from millrace.llm.shingle_blocks import SimilarityConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    lowercase_ascii,
    create_df,
    generate_words,
    split,
    with_conflicting_columns,
)


def compute_brute_force_components(
    texts: dict[int, str | None],
) -> dict[int, tuple[int, int, int]]:
    """Return each document's shingle count, component ID and number of neighbors by comparing all pairs."""
    shingles = {}
    for doc_id, text in texts.items():
        words = split(lowercase_ascii(text))
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    neighbors = {doc_id: set() for doc_id in texts}
    for a, b in combinations(texts, 2):
        if (overlap := len(shingles[a] & shingles[b])) and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            neighbors[a].add(b)
            neighbors[b].add(a)
    component_ids = {}
    for root in sorted(texts):
        queue = [root]
        for doc_id in queue:
            if doc_id not in component_ids:
                component_ids[doc_id] = root
                queue += neighbors[doc_id]
    return {
        doc_id: (len(shingles[doc_id]), component_ids[doc_id], len(neighbors[doc_id]))
        for doc_id in texts
    }


def generate_corpus() -> dict[int, str | None]:
    rng = random.Random(2)
    base_doc = generate_words(rng, 100)
    prefix = generate_words(rng, 30)
    window_source = generate_words(rng, 500)
    long_doc = generate_words(rng, 20_000)
    word_lists = [
        apply_random_edits(rng, base_doc, rng.randint(0, 7)) for _ in range(150)
    ]
    word_lists += [prefix + generate_words(rng, rng.randint(0, 30)) for _ in range(60)]
    word_lists += [window_source[start : start + 100] for start in range(0, 400, 10)]
    word_lists += [
        generate_words(rng, rng.randint(1, 40), vocabulary=2) for _ in range(60)
    ]
    for n_shingles in (4, 8, 40):
        words = generate_words(rng, n_shingles + 4)
        # Add pairs exactly at the similarity threshold and just below it.
        word_lists += [
            words,
            words[: n_shingles * 3 // 4 + 4],
            words[n_shingles // 4 + 1 :],
        ]
    texts = [
        " ".join(words)
        for words in (*word_lists, long_doc, apply_random_edits(rng, long_doc, 300))
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "Two Words", "two\nwords", "É", "é"]
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("similarity", "count_links"),
    [
        (SimilarityConfig(), True),
        (SimilarityConfig(common_from=10, part_shingles=3000), True),
        (SimilarityConfig(common_from=10, part_shingles=600), False),
    ],
    ids=["production", "split blocks", "split blocks, components only"],
)
def test_components_match_brute_force(spark, similarity, count_links):
    texts = generate_corpus()
    columns = ["n_shingles", "component_id", *["n_links"] * count_links]
    actual = collect_by_id(
        find_near_duplicates(
            create_df(spark, texts.items()), similarity, count_links
        ).select(*columns, "doc_id")
    )
    assert {doc_id: row[:-1] for doc_id, row in actual.items()} == {
        doc_id: expected[: len(columns)]
        for doc_id, expected in compute_brute_force_components(texts).items()
    }


def test_deduplication_keeps_one_unchanged_row_per_component(spark):
    rows = [
        (5, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (None, "a b"),
        (7, None),
        (8, None),
        (9, "other"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows), "group", "row", "component_id", "version"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, "A  b"), (7, None), (8, None), (9, "other"), (None, "a b")]
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == [
        (*row, *["theirs"] * 5) for row in expected
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_df(spark, [])).collect() == []


def test_signature_trees_prune_dissimilar_pairs(monkeypatch):
    sets = [np.arange(20) + 100 * (i // 2) for i in range(512)]
    sizes = np.full(len(sets), 20)
    comparison_counts = []
    original_shared_bits = signature_tree.shared_bits

    def shared_bits_spy(*args):
        comparison_counts.append(len(args[2]))
        return original_shared_bits(*args)

    monkeypatch.setattr(signature_tree, "shared_bits", shared_bits_spy)
    bitmaps = signature_tree.build_signatures(
        np.concatenate(sets), sizes_to_offsets(sizes)
    )
    pairs = signature_tree.find_similar_pairs(
        bitmaps, sizes, Fraction(3, 4), np.arange(len(sets))
    )
    assert sorted(map(sorted, zip(*pairs))) == [[i, i + 1] for i in range(0, 512, 2)]
    assert sum(comparison_counts) < 0.02 * 512 * 511 / 2


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)] + [
        (999, leaf) for leaf in range(500, 600)
    ]
    roots = dict(
        connected_components(create_df(spark, edges, "node long, root long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
