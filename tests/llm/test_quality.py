"""Tests for the quality rules: counts and distances against a pure-Python reference, and filtering decisions."""

from __future__ import annotations

import math
import random
import string
from collections import Counter

import pytest

from millrace.llm.quality import (
    FitConfig,
    LanguageReference,
    drop_low_quality,
    fit_references,
    evaluate_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df,
    get_physical_plan,
    generate_words,
    uses_python_udf,
    split,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
FUNCTION_WORDS = {"en": ["the", "of", "and", "to"], "de": ["der", "die", "und", "für"]}


def generate_sentence(rng: random.Random, lang: str, n_words: int = 300) -> list[str]:
    def generate_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))

    return [
        rng.choice(FUNCTION_WORDS[lang]) if rng.random() < 0.4 else generate_word()
        for _ in range(n_words)
    ]


def compute_base_counts(text: str | None) -> tuple[int, ...]:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def jensen_shannon_distance(dist_a: list[float], dist_b: list[float]) -> float:
    prob_pairs = [
        (p, q) for pair in zip(dist_a, dist_b) for p, q in (pair, pair[::-1]) if p
    ]
    return math.sqrt(sum(p * math.log2(2 * p / (p + q)) for p, q in prob_pairs) / 2)


def test_base_counts_match_python_reference(spark):
    rng = random.Random(9)
    repetitive_docs = [
        generate_words(rng, rng.randint(3, 80), rng.choice([2, 3, 9]))
        for _ in range(60)
    ]
    texts = [rng.choice([" ", "\n", "\r\n"]).join(words) for words in repetitive_docs]
    repeated_ngram = generate_words(rng, 5)
    texts += [
        " ".join(repeated_ngram + generate_words(rng, gap) + repeated_ngram)
        for gap in (39, 40, 50_000)
    ]
    texts += [*EDGE_CASE_TEXTS, "a#*\n\n \n$%& |<>\na#*\n \na#* \n"]
    actual = collect_by_id(
        evaluate_quality(
            create_df(
                spark,
                [(doc_id, text, None) for doc_id, text in enumerate(texts)],
                DOCUMENTS_SCHEMA,
            ),
            [],
        )
    )
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert (
            counts == compute_base_counts(text)
            and row.kept == (not row.base_failed)
            and row.char_distance is None
        )


def test_distances_are_jensen_shannon(spark):
    reference = LanguageReference(
        "en", [0.7, 0.2, 0, 0.05, 0, 0.05, 0, 0, 0], ["the", "of"], [0.2, 0.1, 0.7]
    )
    [row] = evaluate_quality(
        create_df(spark, [(1, "the é A1. the #!~", "en")], DOCUMENTS_SCHEMA),
        [reference],
    ).collect()
    char_counts = [6, 4, 1, 1, 1, 1, 1, 1, 1]
    assert row.char_distance == pytest.approx(
        jensen_shannon_distance(
            [count / 17 for count in char_counts], reference.char_shares
        )
    )
    assert row.word_distance == pytest.approx(
        jensen_shannon_distance([0.4, 0, 0.6], reference.word_shares)
    )


def test_drops_low_quality_text_and_keeps_clean_text(spark):
    rng = random.Random(10)
    clean_docs = [
        (" ".join(generate_sentence(rng, lang, rng.randint(12, 400))), lang)
        for lang in FUNCTION_WORDS
        for _ in range(30)
    ]
    clean_docs += [
        (" ".join(generate_sentence(rng, "de")), lang) for lang in (None, "rare", "en")
    ]
    # Deliberately corrupted synthetic texts.
    low_quality_texts = [
        "$$$ ".join(generate_sentence(rng, "en")),
        "!! ".join(generate_sentence(rng, "en")).upper(),
    ]
    low_quality_texts += [
        " ".join(word for word in generate_sentence(rng, "en", 900) if len(word) > 3),
        "spam " * 500,
        None,
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            clean_docs + [(text, "en") for text in low_quality_texts]
        )
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA),
        "quality",
        "kept",
        "row",
        "words",
    )

    references = fit_references(docs_df)
    assert {ref.lang: sorted(ref.words[:4]) for ref in references} == {
        k: sorted(v) for k, v in FUNCTION_WORDS.items()
    }
    filtered_df = drop_low_quality(docs_df, references)
    assert sorted(map(tuple, filtered_df.collect())) == [
        (*row, *["theirs"] * 5) for row in [rows[0], *rows[: len(clean_docs)]]
    ]
    assert (
        not uses_python_udf(filtered_df)
        and "Exchange" not in get_physical_plan(filtered_df)
        and "from_json" not in get_physical_plan(filtered_df)
    )
    assert sorted(drop_low_quality(docs_df).collect()) == sorted(filtered_df.collect())


def test_long_or_repetitive_outliers_do_not_skew_reference_words(spark):
    rng = random.Random(17)
    clean_texts = [" ".join(generate_sentence(rng, "en", 100)) for _ in range(20)]
    # Synthetic outliers: a repeated phrase, many duplicates of two short texts, and one very long text.
    outliers = [
        "buy cheap gold now " * 2000,
        *["win big " * 10, "click"] * 30,
        " ".join(generate_sentence(rng, "de", 10_000)),
    ]
    docs_df = create_df(
        spark,
        [(doc_id, text, "en") for doc_id, text in enumerate(clean_texts + outliers)],
        DOCUMENTS_SCHEMA,
    )
    [reference] = fit_references(docs_df, fitting=FitConfig(n_words=4))
    assert (
        sorted(reference.words) == sorted(FUNCTION_WORDS["en"])
        and min(reference.word_shares) > 0.05
    )


def test_rarest_of_many_languages_uses_its_own_reference(spark):
    rng = random.Random(18)
    n_other_languages = FitConfig().most_languages
    texts = [(" ".join(generate_sentence(rng, "de")), "de") for _ in range(5)]
    texts += [
        (" ".join(generate_sentence(rng, "en", 40)), f"en-{i}")
        for i in range(n_other_languages)
        for _ in range(6)
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), "reference"
    )
    actual = collect_by_id(evaluate_quality(docs_df))
    german_only = collect_by_id(evaluate_quality(docs_df.where("lang = 'de'")))
    assert len(actual) == len(rows) and all(
        actual[doc_id].kept and actual[doc_id] == german_only[doc_id]
        for doc_id in range(5)
    )
    assert len(fit_references(docs_df)) == n_other_languages + 1


def test_empty_input_produces_no_references(spark):
    docs_df = create_df(spark, [], DOCUMENTS_SCHEMA)
    assert (
        fit_references(docs_df) == [] and evaluate_quality(docs_df, []).collect() == []
    )
