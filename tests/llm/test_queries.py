"""Tests for the corpus queries and pipeline on the sample dataset."""

from __future__ import annotations

import html
import re

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if

import corpus_pipeline
from millrace.llm import queries
from millrace.llm.corpus import read_table
from millrace.llm.runtime import store
from millrace.plans.registry import equivalent_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df,
    split,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_reference_sql(query, data_dir: str, documents=None) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    connection.register(
        "documents",
        documents or connection.read_parquet(f"{data_dir}/documents.parquet"),
    )
    connection.register(
        "benchmark", connection.read_parquet(f"{data_dir}/benchmark.parquet")
    )
    return connection.sql(equivalent_sql(query))


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.near_duplicate_groups,
        queries.benchmark_overlaps,
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_reference_sql(query, data_dir)
    assert sorted(query(spark, data_dir).select(*expected.columns).collect()) == sorted(
        expected.fetchall()
    )


def test_toxicity_accuracy_on_held_out_labels(spark, data_dir):
    scores = queries.toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    counts = {
        row[:2]: row[2]
        for row in scores.where("held_out")
        .groupBy("toxic", "predicted")
        .count()
        .collect()
    }
    assert (counts[0, 0] + counts[1, 1]) / sum(counts.values()) > 0.93


def test_quality_filter_matches_labels(spark, data_dir):
    quality_df = queries.document_quality(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        quality_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_extracts_article_text_from_every_page(spark, data_dir):
    actual = collect_by_id(queries.page_main_texts(spark, data_dir), "page_id")
    for page in read_table(spark, data_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        assert actual[page.page_id].text == " ".join(
            split(html.unescape(re.sub("<[^>]*>", " ", article)))
        )


def test_encoding_shard_sequence_and_url_counts_match_inputs(spark, data_dir):
    n_docs, n_pages = (
        read_table(spark, data_dir, name).count() for name in ("documents", "pages")
    )
    encodings = queries.piece_encodings(spark, data_dir)
    n_tokens, n_round_trips = encodings.agg(
        F.sum("n_tokens"), count_if("round_trip")
    ).first()
    assert (
        n_round_trips
        == n_docs
        == queries.document_shards(spark, data_dir).select("doc_id").distinct().count()
    )
    assert (
        queries.training_sequences(spark, data_dir).agg(F.sum("n_tokens")).first()[0]
        == n_tokens + n_docs
    )
    assert (
        queries.url_verdicts(spark, data_dir)
        .where("verdict IN ('allow', 'block')")
        .count()
        == n_pages
    )


def test_each_pipeline_stage_produces_expected_output(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    tables = [docs.toArrow()]
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, data_dir), name)
        tables.append(docs.toArrow())
    ids = [set(table["doc_id"].to_pylist()) for table in tables]
    assert (
        all(table.schema == tables[0].schema for table in tables[:-1])
        and ids[0] > ids[1]
        and ids[4] == ids[5]
    )

    groups = run_reference_sql(
        queries.near_duplicate_groups, data_dir, tables[1]
    ).fetchall()
    assert ids[2] == {component for _, _, component, _ in groups} < ids[1]
    dedup_stats = run_reference_sql(
        queries.repeated_passages, data_dir, tables[2]
    ).fetchall()
    expected_word_counts = {
        doc_id: n_words - n_removed
        for doc_id, n_words, n_removed, _ in dedup_stats
        if n_removed < n_words
    }
    assert {
        row["doc_id"]: len(split(row["text"])) for row in tables[3].to_pylist()
    } == expected_word_counts
    assert all(row["n_chars"] == len(row["text"]) for row in tables[3].to_pylist())
    overlaps = run_reference_sql(
        queries.benchmark_overlaps, data_dir, tables[3]
    ).fetchall()
    assert ids[4] == {row[0] for row in overlaps if not row[-1]} < ids[3]
    assert all(tables[5]["round_trip"].to_pylist())


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stages_handle_edge_cases_and_preserve_extra_columns(
    spark, data_dir, name, stage
):
    rows = [
        (doc_id, text, "en", "web", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None,) * 5]
    docs = with_conflicting_columns(
        create_df(spark, [*rows, rows[3]], DOCUMENTS_SCHEMA),
        "rest",
        "n_removed",
        "kept",
        "matches",
    )
    result = stage(spark, docs, data_dir)
    assert result.columns[: len(docs.columns)] == docs.columns
    actual = result.collect()
    assert len(actual) == {"quality_rules": 0, "jaccard_join": 8}.get(name, 9)
    assert all(row[5:10] == ("theirs",) * 5 for row in actual)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    create_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, [], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
