"""Tests for summing lookup table terms over the bigrams of each text."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from millrace.llm.pair_sums import sum_pair_terms
from tests.llm.support import create_df

TEXTS_SCHEMA = "row long, pairs array<struct<previous: long, word: long, uses: long>>"
TERMS_SCHEMA = "previous long, word long, term long"


def compute_totals(
    spark, texts: list[tuple], terms: list[tuple], **sizes: int
) -> Counter:
    totals = Counter()
    for row_id, total in sum_pair_terms(
        create_df(spark, texts, TEXTS_SCHEMA),
        create_df(spark, terms, TERMS_SCHEMA),
        **sizes,
    ).collect():
        totals[row_id] += total
    return totals


@pytest.mark.parametrize("sizes", [{}, {"bucket_size": 40, "group_size": 100}])
def test_sums_are_exact_regardless_of_partitioning(spark, sizes):
    rng = random.Random(21)
    words = [*range(12), *(2**33 + word for word in range(12))]
    terms = {
        (rng.choice(words), rng.choice(words)): rng.randrange(-(2**50), 2**50)
        for _ in range(250)
    }
    texts, expected = [], Counter()
    for _ in range(200):
        row_id = rng.randrange(150) << 30
        pairs = [
            (rng.choice(words), rng.choice(words), rng.randint(1, 99))
            for _ in range(rng.randrange(30))
        ]
        texts.append((row_id, pairs))
        expected[row_id] += sum(
            count * terms.get((previous, word), 0) for previous, word, count in pairs
        )
    assert (
        compute_totals(
            spark, texts, [(*pair, term) for pair, term in terms.items()], **sizes
        )
        == expected
    )


@pytest.mark.parametrize(
    "texts, terms",
    [([], [(1, 2, 3)]), ([(7, [])], [(1, 2, 3)]), ([(7, [(1, 2, 3)])], [])],
)
def test_totals_are_zero_without_pairs_or_terms(spark, texts, terms):
    assert compute_totals(spark, texts, terms) == Counter()
