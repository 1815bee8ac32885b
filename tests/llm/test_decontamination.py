"""Tests for benchmark decontamination against a brute-force reference implementation."""

from __future__ import annotations

import random
import re

import pytest

from millrace.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    lowercase_ascii,
    create_df,
    get_physical_plan,
    generate_words,
    with_conflicting_columns,
)

ITEM = "item_id long, text string"


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def find_maximal_matches(
    text: str | None, items: list[tuple[int, str | None]]
) -> list[tuple[int, int, str]]:
    words, matches = tokenize_words(text), []
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        prev_end = 0
        padded_item = f" {' '.join(item_words)} "
        for start in range(len(words) if item_words else 0):
            end = max(start, prev_end)
            while (
                end < len(words)
                and f" {' '.join(words[start : end + 1])} " in padded_item
            ):
                end += 1
            if end > prev_end and end - start >= min(10, len(item_words)):
                matches.append((start, end - start, str(item_id)))
            prev_end = end
    return sorted(matches)


@pytest.mark.parametrize(
    "overlap",
    [ContaminationConfig(), ContaminationConfig(shard_bytes=500, block_bytes=1200)],
    ids=["production", "tiny"],
)
def test_finds_all_maximal_matches(spark, overlap):
    rng = random.Random(4)
    passages = [generate_words(rng, rng.randint(10, 60)) for _ in range(12)]
    passages += [
        passages[0][5:] + passages[1],
        generate_words(rng, 80, vocabulary=2),
        ["a"] * 30,
        ["Short", "ITEM"],
        ["one"],
    ]
    items = [*enumerate(map(" ".join, passages)), (90, None), (91, ""), (92, "?!")]
    leaked_passages = [
        apply_random_edits(rng, rng.choice(passages), rng.randint(0, 3))
        for _ in range(80)
    ]
    texts = [
        generate_words(rng, 9) + passage + generate_words(rng, 2)
        for passage in leaked_passages
    ]
    texts += [generate_words(rng, 200, vocabulary=2) for _ in range(5)]
    texts += [
        passages[2][:9],
        passages[2][9:],
        passages[3] * 2,
        generate_words(rng, 20_000) + passages[4][:10],
    ]
    texts = dict(
        enumerate(
            [rng.choice([" ", ", ", "_\n"]).join(words).upper() for words in texts]
            + EDGE_CASE_TEXTS
        )
    )

    actual = collect_by_id(
        find_contamination(
            create_df(spark, texts.items()), create_df(spark, items, ITEM), overlap
        )
    )
    assert len(actual) == len(texts)
    for doc_id, row in actual.items():
        expected = find_maximal_matches(texts[doc_id], items)
        assert list(map(tuple, row.matches)) == expected
        assert row.n_hit == len(
            {
                pos
                for start, length, _ in expected
                for pos in range(start, start + length)
            }
        )
        assert row.item_ids == sorted({item_id for _, _, item_id in expected})
        assert row.longest_match == max(
            (length for _, length, _ in expected), default=0
        )
        assert (row.n_words, row.contaminated) == (
            len(tokenize_words(texts[doc_id])),
            bool(expected),
        )


def test_matches_long_item_in_full(spark):
    text = " ".join(generate_words(random.Random(5), 10_000))
    [row] = find_contamination(
        create_df(spark, [(1, f"before {text}")]), create_df(spark, [(7, text)], ITEM)
    ).collect()
    assert row.matches == [(1, 10_000, "7")]


def test_handles_null_or_duplicate_ids_and_conflicting_columns(spark):
    items_df = create_df(
        spark, [(None, "alpha beta"), (1, "gamma"), (1, "gamma"), (1, "delta")], ITEM
    )
    rows = [
        (1, "alpha beta"),
        (None, "gamma delta"),
        (2, "clean"),
        (2, "clean"),
        (3, None),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows), "matches", "n_words", "contaminated"
    )
    actual = collect_by_id(find_contamination(docs_df, items_df))
    assert (
        actual[1].n_hit,
        actual[1].item_ids,
        actual[None].n_hit,
        actual[None].item_ids,
    ) == (2, [], 2, ["1"])
    clean_df = drop_contaminated(docs_df, items_df)
    assert list(map(tuple, clean_df.collect())) == [
        (*row, *["theirs"] * 4) for row in rows[2:]
    ]
    assert "Exchange" not in get_physical_plan(clean_df)


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            create_df(spark, []), create_df(spark, [(1, "a")], ITEM)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            create_df(spark, [(1, "a")]), create_df(spark, [], ITEM)
        ).count()
        == 1
    )
