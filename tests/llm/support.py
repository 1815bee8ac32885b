"""Synthetic data and helpers for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ÀB cÉ\u00a0d\u2003e \0 🙂\x1c",
    "x" * 70_000,
    "a " * 3000,
]


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns, plus one whose name needs quoting."""
    return df.withColumns({name: lit("theirs") for name in (*names, "odd.name")})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    return {row[key]: row for row in df.collect()}


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1), 10**6
        )
    return words


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return re.search("EvalPython|InPandas|InArrow", get_physical_plan(df)) is not None
