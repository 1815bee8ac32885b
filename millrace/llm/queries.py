"""Queries that run each corpus operator over a full dataset table with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
)

from millrace.llm import pieces, quality, sharding, toxicity, training_order
from millrace.llm.corpus import load_tokenizer, read_spread, read_table
from millrace.llm.decontamination import find_contamination
from millrace.llm.html import extraction
from millrace.llm.jaccard_join import find_near_duplicates
from millrace.llm.substring_dedup import remove_repeats
from millrace.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls, seed_labels
from millrace.session import new_scratch_dir

N_FOLDS = 5
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels in the ``held_out`` fold are excluded from training for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % N_FOLDS == 0
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "log_ratio"
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    encoded_df = pieces.encode(
        _read_documents(spark, data_dir), load_tokenizer(model_path), verify=True
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trip")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate earlier text, and hash the remaining words joined by single spaces."""
    normalized_text = btrim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256")
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", digest, "removed"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of directly linked documents."""
    return find_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to size-bounded shards and read back each document's shard assignment."""
    assigned_df = sharding.assign_shards(read_table(spark, data_dir, "documents"))
    path = new_scratch_dir(spark, "shards")
    sharding.write_shards(assigned_df, path)
    return sharding.read_shards(spark, path, assigned_df.schema).select(
        "doc_id", "shard", "depth", "n_bytes"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, removing boilerplate."""
    labeller = extraction.train(read_table(spark, data_dir, "pages"))
    extracted_df = extraction.extract_text(
        read_spread(spark, data_dir, "pages", "page_id", "url", "html"), labeller
    )
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: the overlapping words and the items they match."""
    contamination_df = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        digest,
        "contaminated",
        "longest_match",
        "matches",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, its distances from its language reference, and whether it is kept."""
    return quality.evaluate_quality(
        _read_documents(spark, data_dir, "lang"), keep_text=False
    ).drop("lang")


def training_sequences(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Write the documents as shuffled token files and read back all training sequences."""
    model = load_tokenizer(model_path)
    path = new_scratch_dir(spark, "training-order")
    packing = training_order.PackingConfig(model.end_id, model.id_type.itemsize)
    training_order.write_training_order(
        pieces.encode_packed(_read_documents(spark, data_dir), model), path, packing
    )
    return training_order.read_sequences(spark, path)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether each page's URL is allowed using ``URL_RULES``, falling back to its path template's purity."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts_df = filter_urls(pages, URL_RULES, seed_labels(URL_RULES))
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_spread(spark, data_dir, "documents", "doc_id", "text", *extra_cols)
