"""Loaders for a dataset's corpus tables and tokenizer."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.pieces import PieceModel
from millrace.sources.datasets import Dataset
from millrace.sources.formats import repartition_if_small

MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table without enforcing a schema."""
    return spark.read.parquet(Dataset(spark, data_dir).path(name))


def read_spread(
    spark: SparkSession, data_dir: str, name: str, partition_key: str, *columns: str
) -> DataFrame:
    """Read the key and selected columns of a table, repartitioning small tables to use all cores."""
    df = read_table(spark, data_dir, name).select(partition_key, *columns)
    return repartition_if_small(df, Dataset(spark, data_dir).path(name), partition_key)


def load_tokenizer(model_path: str | None = None) -> PieceModel:
    """Load the tokenizer model from ``model_path``, defaulting to ``MODEL_FILE`` under ``$TOKENIZER_DIR``."""
    return PieceModel.load(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )
