"""Training corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage consumes the previous stage's output, and all but the last preserve the input columns. See each operator's
docstring for how it handles nulls, empty or very long texts, duplicate rows, empty tables and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from millrace.llm import pieces, quality
from millrace.llm.corpus import load_tokenizer, read_table
from millrace.llm.decontamination import drop_contaminated
from millrace.llm.jaccard_join import drop_near_duplicates
from millrace.llm.runtime import store
from millrace.llm.substring_dedup import remove_repeats


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language, including null and empty ones."""
    return quality.drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that duplicate earlier text and recompute ``n_chars``. Drop documents that lose all their words."""
    deduped_df = remove_repeats(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))
    )
    metadata = col("rest")
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed") > 0, length("text")).otherwise(
            metadata["n_chars"]
        )
        metadata = metadata.withField("n_chars", n_chars)
    filtered_df = deduped_df.where("n_removed = 0 OR n_removed < n_words").withColumn(
        "rest", metadata
    )
    return filtered_df.select("rest.*", "text").to(docs.schema.toNullable())


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the dataset's benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding ``token_ids``, the token count and a round-trip verification flag."""
    return pieces.encode(docs, load_tokenizer(), verify=True)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
