"""Tests for toxicity scoring. The toxic texts are synthetic test data."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from millrace.llm import toxicity
from millrace.session import materialize
from millrace.sources.storage import HadoopDirectory
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df,
    get_physical_plan,
    generate_words,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def examples(seed: int, count: int) -> list[tuple[int, str, int]]:
    """Generate (doc_id, text, label) rows. Toxic texts contain an insult or a bigram of individually benign words."""
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        is_toxic = doc_id % 5 == 0
        words = generate_words(rng, 100, vocabulary=300)
        for phrase in (
            ["get", "lost"] * 4
            if not is_toxic
            else [["Dimwit!"], ["get lost"]][doc_id % 2] * 4
        ):
            words.insert(rng.randrange(0, len(words), 2), phrase)
        text = " ".join(words)
        rows.append(
            (
                doc_id,
                text if is_toxic else text.replace("get lost", "lost w1 get"),
                int(is_toxic),
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    rows = examples(11, 600)
    docs = create_df(
        spark,
        [row[:2] for row in rows]
        + [(1000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)],
    )
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 0),
        (5000, 1),
        (1000, 0),
        (1001, 0),
        (1006, 0),
    ]
    labels = create_df(
        spark,
        [(doc_id, label) for doc_id, _, label in rows] + edge_case_labels,
        LABELS_SCHEMA,
    )
    return toxicity.train(with_conflicting_columns(docs, "toxic", "label"), labels)


def test_detects_toxic_words_and_phrases_in_unseen_texts(spark, model):
    rows = examples(12, 200)
    predictions = collect_by_id(
        toxicity.score(create_df(spark, [row[:2] for row in rows]), model)
    )
    assert (
        sum(predictions[doc_id].predicted == label for doc_id, _, label in rows) >= 198
    )


def test_rare_words_fall_back_to_their_stem(spark):
    rng = random.Random(16)

    def generate_text(stem: str) -> str:
        return " ".join(
            [
                *generate_words(rng, 100, vocabulary=300),
                *(f"{stem}{rng.randrange(10**9)}" for _ in range(3)),
            ]
        )

    rows = [
        (
            doc_id,
            generate_text("dimwit" if doc_id % 5 == 0 else "garden"),
            int(doc_id % 5 == 0),
        )
        for doc_id in range(200)
    ]
    docs = create_df(spark, [row[:2] for row in rows])
    labels = create_df(spark, [row[::2] for row in rows[:100]], LABELS_SCHEMA)
    predictions = collect_by_id(toxicity.score(docs, toxicity.train(docs, labels)))
    assert all(
        predictions[doc_id].predicted == label for doc_id, _, label in rows[100:]
    )


def test_bigram_probabilities_sum_to_one_for_both_classes(model):
    words = model.classes.words.toPandas().set_index("word")
    bigrams = model.classes.pairs.toPandas()
    indices = tuple(
        words.index.get_indexer(bigrams[column]) for column in ("previous", "word")
    )
    for class_name in ("ordinary", "toxic"):
        probabilities = np.outer(
            words[f"backoff_{class_name}"], words[f"unigram_{class_name}"]
        )
        assert probabilities[indices] == pytest.approx(
            bigrams[f"lower_{class_name}"].to_numpy()
        )
        probabilities[indices] += bigrams[f"mass_{class_name}"].to_numpy()
        assert (probabilities > 0).all() and probabilities.sum(axis=1) == pytest.approx(
            np.ones(len(words))
        )


def test_scores_edge_case_texts_without_truncation(spark, model):
    long_text = " ".join(generate_words(random.Random(13), 30_000, vocabulary=300))
    texts = [*EDGE_CASE_TEXTS, "one", long_text, long_text + " dimwit" * 2000]
    docs = with_conflicting_columns(
        create_df(spark, [(None, text) for text in texts]), "score"
    )
    rows = toxicity.score(docs, model).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert (
        rows[0].score == rows[1].score == pytest.approx(0.2, abs=0.01)
        and rows[3].score == rows[-3].score
    )
    assert [row.predicted for row in rows[-2:]] == [0, 1]


@pytest.mark.parametrize("head_size", [0, 100])
def test_head_size_limit_is_enforced_without_changing_scores(spark, head_size):
    rng = random.Random(15)

    def generate_rare_words() -> str:
        return " ".join(
            f"{rng.choice(['dimwit', 'garden', 'x'])}{rng.randrange(900)} get"
            for _ in range(8)
        )

    rows = [
        (doc_id, f"{text} {generate_rare_words()}", label)
        for doc_id, text, label in examples(14, 100)
    ]
    docs = create_df(
        spark,
        [row[:2] for row in rows + rows[:20]]
        + [(None, text) for text in EDGE_CASE_TEXTS],
    )
    docs = with_conflicting_columns(docs, "toxicity", "row")
    labels = create_df(spark, [row[::2] for row in rows], LABELS_SCHEMA)
    full_model = toxicity.train(
        docs, labels, toxicity.TrainingConfig(most_documents=50)
    )
    capped_model = toxicity.train(
        docs, labels, toxicity.TrainingConfig(most_documents=50, head_size=head_size)
    )
    assert (
        len(capped_model.head.vocabulary.head)
        <= head_size
        < capped_model.classes.words.count()
        == full_model.classes.words.count()
    )
    assert (
        len(capped_model.head.pairs)
        <= head_size
        < capped_model.classes.pairs.count()
        == len(full_model.head.pairs)
    )
    assert (
        bool(len(capped_model.head.vocabulary.head))
        == bool(len(capped_model.head.pairs))
        == bool(head_size)
    )
    assert Counter(toxicity.score(docs, capped_model).collect()) == Counter(
        toxicity.score(docs, full_model).collect()
    )


@pytest.fixture(scope="module")
def run_with_tail(spark) -> tuple:
    """Return scores from a model with a capped head, and (name, plan, steps still on disk) for each step written."""
    rows = examples(17, 50)
    step_names_by_path = {}
    steps = []
    original_write = DataFrameWriter.parquet
    docs = materialize(create_df(spark, [row[:2] for row in rows]))

    def spy_on_write(writer: DataFrameWriter, path: str, **options: str) -> None:
        on_disk = {
            name
            for step_path, name in step_names_by_path.items()
            if HadoopDirectory(spark, step_path).exists()
        }
        step_names_by_path[path] = path.rpartition("/")[2].rpartition("-")[0]
        steps.append((step_names_by_path[path], get_physical_plan(writer._df), on_disk))
        original_write(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", spy_on_write)
        capped_model = toxicity.train(
            docs,
            create_df(spark, [row[::2] for row in rows], LABELS_SCHEMA),
            toxicity.TrainingConfig(head_size=100),
        )
        return toxicity.score(docs, capped_model), steps


def test_text_column_is_pruned_before_score_join(run_with_tail, capsys):
    scores, _ = run_with_tail
    scores.select("doc_id", "score").explain("formatted")
    plan_after_join = capsys.readouterr().out.partition("Join type: LeftOuter")[2]
    assert "doc_id#" in plan_after_join and "text#" not in plan_after_join


def test_only_pending_bigrams_are_exploded_and_only_once(run_with_tail):
    _, steps = run_with_tail
    assert [
        column
        for _, plan, _ in steps
        for column in re.findall(r"Generate inline\((\w+)", plan)
    ] == ["pending"]


def test_bigram_counts_are_deleted_before_model_is_written(run_with_tail):
    _, steps = run_with_tail
    on_disk = next(on_disk for name, _, on_disk in steps if name == "bigram-pairs")
    assert on_disk == {
        "toxicity-labels",
        "bigram-unigrams",
        "bigram-shared",
        "bigram-words",
    }


def test_model_trained_without_labels_predicts_non_toxic(spark):
    empty_model = toxicity.train(
        create_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        toxicity.score(create_df(spark, [(1, "any text")]), empty_model)
        .first()
        .predicted
        == 0
    )
    assert toxicity.score(create_df(spark, []), empty_model).collect() == []
