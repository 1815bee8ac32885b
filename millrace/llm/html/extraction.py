"""Main content extraction from web pages with a recurrent block classifier.

A bidirectional LSTM reads the tag-path and hashed-word vectors of a page's blocks, so each block is classified in the
context of the whole page. The model is trained once on a bounded sample and broadcast; extraction needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, octet_length

from millrace.llm.html.blocks import N_FEATURES, features, parse
from millrace.llm.html.lstm import BiLSTM
from millrace.llm.html.teaching import SyntheticPageGenerator, infer_labels_from_markup
from millrace.llm.runtime import Columns, batch_columns, bounded_sample


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Uses at most ``sample_pages`` pages, each within ``page_bytes`` and ``page_blocks``."""

    sample_pages: int = 200
    page_bytes: int = 200_000
    page_blocks: int = 500
    random_layouts: int = 2500
    updates: int = 600
    width: int = 24
    seed: int = 0


def train(pages: DataFrame, config: TrainingConfig = TrainingConfig()) -> BiLSTM:
    """Train a block classifier on a sample of the ``html`` column (see ``teaching``). The input may be empty."""
    html_df = pages.select(make_valid_utf8("html").alias("html"))
    eligible_df = html_df.where(octet_length("html") <= config.page_bytes)
    sample = [
        parse(row.html)
        for row in bounded_sample(eligible_df, config.sample_pages, "html").collect()
    ]
    generator = SyntheticPageGenerator(
        [word for page in sample for block in page for word in block.text.split()],
        config.seed,
    )
    short_pages = [page for page in sample if len(page) <= config.page_blocks]
    labelled_pages = [
        (page, labels)
        for page in short_pages
        if (labels := infer_labels_from_markup(page))
    ]
    labelled_pages += [generator.page() for _ in range(config.random_layouts)]

    rng = np.random.default_rng(config.seed)
    labeller = BiLSTM(N_FEATURES, config.width, rng)
    examples = [
        (features([page]), np.array(labels, np.float32))
        for page, labels in labelled_pages
    ]
    labeller.fit(examples, config.updates, rng)
    return labeller


def extract_text(pages: DataFrame, labeller: BiLSTM) -> DataFrame:
    """Add the main ``text`` of each page's ``html`` and its total (``n_blocks``) and kept (``n_kept``) block counts.

    Character references are decoded, ASCII whitespace is collapsed to single spaces, and the kept blocks are joined by
    a space in page order. Null or empty HTML yields an empty string. There is no length or depth limit, and malformed
    pages are parsed on a best-effort basis. Rows are processed independently, so duplicate rows yield the same text.
    """
    spark = pages.sparkSession
    extract_fn = partial(_extract_slice, spark.sparkContext.broadcast(labeller))
    schema = "text string, n_blocks long, n_kept long"
    return pages.withColumns(
        batch_columns(spark, extract_fn, schema, make_valid_utf8("html"))
    )


def _extract_slice(labeller: Broadcast, markups: pa.Array) -> Columns:
    pages = [parse(markup) for markup in markups.to_pylist()]
    lengths = np.array([len(page) for page in pages])
    is_main = np.split(
        labeller.value.predict(features(pages), lengths) >= 0.5, np.cumsum(lengths)[:-1]
    )
    main_texts = [
        [block.text for block in compress(page, mask)]
        for page, mask in zip(pages, is_main)
    ]
    return {
        "text": [" ".join(texts) for texts in main_texts],
        "n_blocks": lengths,
        "n_kept": [len(texts) for texts in main_texts],
    }
