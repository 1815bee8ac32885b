"""Toxicity scoring based on the per-word log-likelihood ratio between a toxic and an ordinary language model.

Spark counts the words and word pairs (bigrams) in the labelled documents, and ``kneser_ney`` estimates both models from
those counts. The models are stored as tables, so they can be of any size. A text's log ratio is a sum of word and pair
terms. Terms for frequent words and pairs (the *head*) are broadcast. The rest (the *tail*) are counted per text and
passed to ``sum_pair_terms``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    ln,
    lower,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    rint,
    sha2,
    struct,
    tanh,
    unhex,
    when,
    xxhash64,
)

from millrace.llm.arrays import (
    sizes_to_offsets,
    offsets_to_group_ids,
    to_struct_list_array,
    runs,
    sorted_unique_by_group,
)
from millrace.llm.bloom import BloomFilter
from millrace.llm.kneser_ney import CLASSES, ClassModels
from millrace.llm.pair_sums import encode_pair_keys, sum_pair_terms
from millrace.llm.runtime import (
    Batches,
    Columns,
    Store,
    batch_columns,
    bounded_sample,
    map_batches,
    collect_most_frequent,
    rebatch,
    unique_column_name,
    store,
    temporary_store,
)
from millrace.llm.words import ALPHANUMERIC, Words

_WORD_COUNTS_SCHEMA = "key long, ordinary long, toxic long"
_PAIR_COUNTS_SCHEMA = "row long, previous long, word long, ordinary long, toxic long"
_PAIR_OCCURRENCES_SCHEMA = "array<struct<previous: long, word: long, uses: long>>"
_HEAD_SUMS_SCHEMA = f"n_words long, total long, tail {_PAIR_OCCURRENCES_SCHEMA}, pending {_PAIR_OCCURRENCES_SCHEMA}"
_PAIR_KEYS = ["previous", "word"]
_CHUNK_BYTES = 4 << 20
# A stem is a fixed-length byte prefix. A word key holds the stem hash in its high bits and the full-word hash in its low bits.
_STEM_BYTES = 6
_FORM_BITS = (1 << 26) - 1
# Terms are fixed-point integers, so sums don't depend on aggregation order.
_SCALE = 1 << 28
# Aggregate pairs in several passes to limit how much shuffle data is on disk at once.
_TURNS = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Labelled documents are sampled down to ``most_documents`` by a hash of their id.

    The models keep every word, stem and pair that occurs in at least two documents. At most ``head_size`` words and
    ``head_size`` pairs are broadcast; this trades memory for speed and doesn't affect scores. A text's mean
    log-likelihood ratio is weighted by ``evidence_words``, regardless of the text's length.
    """

    most_documents: int = 1_000_000
    head_size: int = 500_000
    evidence_words: float = 200.0


@dataclass(frozen=True)
class Vocabulary:
    """``head`` holds the keys of frequent words and stems, with ids starting at 1. Tail entries have higher ids."""

    head: pd.Index
    tail: BloomFilter


@dataclass(frozen=True)
class HeadTerms:
    """Lookup data broadcast to every task. ``pair_terms`` ends with a zero sentinel for pairs missing from ``pairs``."""

    vocabulary: Vocabulary
    previous_terms: np.ndarray
    word_terms: np.ndarray
    pairs: pd.Index
    pair_terms: np.ndarray
    tail_pairs: BloomFilter


@dataclass(frozen=True)
class ToxicityModel:
    """Both class models and their log-ratio terms: the in-memory head, and the full word and pair tables."""

    classes: ClassModels
    head: HeadTerms
    words: DataFrame
    pairs: DataFrame
    prior_log_odds: float
    evidence_words: float


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the text of documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Each n-gram counts once per document, so a repetitive text can't dominate the counts. Null labels and ids are
    ignored, and conflicting labels resolve to 1. With no labels, the model gives every text the same low score.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    sampled_labels = store(
        bounded_sample(valid_labels, config.most_documents, "doc_id"), "toxicity-labels"
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = labelled.select(_lowercase_text().alias("text"), "label")
    n_toxic, n_examples = examples.agg(count_if(col("label") == 1), count("*")).first()

    n_documents = {"ordinary": n_examples - n_toxic, "toxic": n_toxic}
    with temporary_store(docs.sparkSession) as store_temp:
        vocabulary, words = _build_word_counts(examples, config.head_size, store_temp)
        classes = ClassModels.estimate(
            n_documents,
            words,
            _build_pair_counts(examples, vocabulary, words, store_temp),
            store_temp,
        )
    prior = math.log((n_toxic + 1) / (n_examples - n_toxic + 2))
    return ToxicityModel(
        classes,
        *_split(classes, vocabulary, config.head_size),
        prior,
        config.evidence_words,
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``log_ratio`` (the mean toxic-to-ordinary log-likelihood ratio of ``text``), ``score`` and ``predicted``.

    ``score`` is between 0 and 1, and ``predicted`` is 1 when it is at least 0.5. Words are lowercased runs of letters,
    digits and non-ASCII characters. Null and empty texts have a log ratio of 0, so they score the toxic class prior.
    Texts are never truncated. A score depends only on the row's text, so duplicate rows get the same score.
    """
    spark = docs.sparkSession
    sum_batch = partial(_sum_head_terms, spark.sparkContext.broadcast(model.head))
    head_sums = batch_columns(spark, sum_batch, _HEAD_SUMS_SCHEMA, _lowercase_text())
    digest_col = unique_column_name(docs, "digest")
    result_col = unique_column_name(docs, "toxicity")
    if model.head.vocabulary.tail.n_keys or model.head.tail_pairs.n_keys:
        digest = unhex(sha2(coalesce("text", lit("")), 256))
        columns = {"digest": digest, "row": monotonically_increasing_id(), **head_sums}
        with temporary_store(spark) as store_temp:
            texts = store_temp(
                docs.select(*(expr.alias(name) for name, expr in columns.items())),
                "toxicity-texts",
            )
            ratios = _compute_log_ratios(texts, model, store_temp).select(
                struct("*").alias(result_col)
            )
        # Join on a separate digest column, so the text is only shuffled if the caller selects it.
        docs = docs.withColumn(digest_col, digest).join(
            ratios, col(digest_col) == col(result_col)["digest"], "left"
        )
        log_ratio = col(result_col)["log_ratio"]
    else:
        log_ratio = _mean_per_word(head_sums["total"], head_sums["n_words"])
    scores = 0.5 + 0.5 * tanh(
        0.5 * (model.prior_log_odds + model.evidence_words * log_ratio)
    )
    output_columns = {
        "score": scores,
        "predicted": (scores >= 0.5).cast("int"),
        "log_ratio": log_ratio,
    }
    return docs.withColumns(output_columns).drop(digest_col, result_col)


def _lowercase_text() -> Column:
    return lower("text")


def _sum_class_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in CLASSES))


def _build_word_counts(
    examples: DataFrame, head_size: int, store_temp: Store
) -> tuple[Vocabulary, DataFrame]:
    """Return the vocabulary and a table of word ids, keys, stems and document counts. Id 0 (unknown) has key -1."""
    spark = examples.sparkSession
    doc_count = col("ordinary") + col("toxic")
    words = store_temp(
        _sum_class_counts(
            map_batches(examples, _count_words, _WORD_COUNTS_SCHEMA), "key"
        ).where(doc_count > 1),
        "toxicity-words",
    )
    head = pd.Index(
        np.sort(collect_most_frequent(words, doc_count, head_size)["key"].to_numpy())
    )
    words = map_batches(
        words,
        partial(_assign_head_ids, spark.sparkContext.broadcast(head)),
        f"{_WORD_COUNTS_SCHEMA}, word long",
    )
    word_id = when(col("word") > 0, col("word")).otherwise(
        monotonically_increasing_id() + len(head) + 1
    )
    words = words.withColumns(
        {"word": word_id, "stem": col("key").bitwiseAND(~_FORM_BITS)}
    )
    unknown = spark.range(1).selectExpr(
        "id AS word", "-1 AS key", "-1 AS stem", "0 AS ordinary", "0 AS toxic"
    )
    words = store_temp(words.unionByName(unknown), "toxicity-vocabulary")
    return (
        Vocabulary(
            head, BloomFilter.of(words.where(col("word") > len(head)).select("key"))
        ),
        words,
    )


def _build_pair_counts(
    examples: DataFrame, vocabulary: Vocabulary, words: DataFrame, store_temp: Store
) -> DataFrame:
    """Count the documents in each class that contain each (``previous``, ``word``) pair."""
    count_pairs = partial(
        _count_pairs, examples.sparkSession.sparkContext.broadcast(vocabulary)
    )
    pairs = map_batches(
        examples.withColumn("row", monotonically_increasing_id()),
        count_pairs,
        _PAIR_COUNTS_SCHEMA,
    )
    with temporary_store(examples.sparkSession) as store_scratch:
        pairs = store_scratch(pairs, "toxicity-counts")
        if vocabulary.tail.n_keys:
            resolved = _resolve_pending_words(
                pairs.where("row IS NOT NULL"),
                words.select("key", "word"),
                store_scratch,
            )
            # Deduplicate pairs that resolve to the same ids, so each counts once per text.
            resolved = store_scratch(
                resolved.select(*pairs.columns).distinct(), "toxicity-settled"
            )
            pairs = pairs.where("row IS NULL").union(resolved)
        bucket = pmod(xxhash64(*_PAIR_KEYS), lit(_TURNS))
        bucket_counts = [
            store_temp(
                _sum_class_counts(pairs.where(bucket == i), *_PAIR_KEYS),
                "toxicity-pairs",
            )
            for i in range(_TURNS)
        ]
    return reduce(lambda acc, df: acc.union(df), bucket_counts)


def _resolve_pending_words(
    pairs: DataFrame, words: DataFrame, store_temp: Store
) -> DataFrame:
    """Resolve each pending word to its id, falling back to its stem's id and then 0, and attach its ``words`` row."""
    pairs = store_temp(pairs, "toxicity-unsettled")
    entries = words.select("key", struct("*").alias("entry"))
    pending = (
        pairs.select(explode(array(*_PAIR_KEYS)).alias("pending"))
        .where("pending < 0")
        .distinct()
    )
    word_key = bitwise_not("pending")
    candidates = pending.select(
        "pending",
        posexplode(array(word_key, word_key.bitwiseAND(~_FORM_BITS))).alias(
            "rank", "key"
        ),
    )
    unknown = pending.crossJoin(F.broadcast(entries.where("key = -1"))).withColumn(
        "rank", lit(2)
    )
    candidates = candidates.join(entries, "key").unionByName(unknown)
    resolved = store_temp(
        candidates.groupBy("pending").agg(min_by("entry", "rank").alias("entry")),
        "toxicity-pending",
    )
    for side in _PAIR_KEYS:
        # Join only pending words, to avoid skew from the many pairs of a frequent word.
        joined = pairs.where(col(side) < 0).join(
            resolved.toDF(side, f"{side}_entry"), side
        )
        joined = joined.withColumn(side, col(f"{side}_entry.word"))
        pairs = joined.unionByName(
            pairs.where(col(side) >= 0), allowMissingColumns=True
        )
    return pairs


def _split(
    classes: ClassModels, vocabulary: Vocabulary, head_size: int
) -> tuple[HeadTerms, DataFrame, DataFrame]:
    """Return the head terms and the full word and pair term tables. A pair's term is added on top of its two word terms."""

    def scaled_log_ratio(expr_template: str) -> Column:
        ordinary, toxic = (F.expr(expr_template.format(name)) for name in CLASSES)
        return rint(ln(toxic / ordinary) * _SCALE).cast("long")

    terms = {
        "previous_term": scaled_log_ratio("backoff_{0}"),
        "word_term": scaled_log_ratio("unigram_{0}"),
    }
    words = classes.words.withColumns(terms).select("key", "word", *terms)
    head_words = (
        words.where(col("word") <= len(vocabulary.head))
        .drop("key")
        .toArrow()
        .sort_by("word")
    )

    pairs = classes.pairs.select(
        *_PAIR_KEYS, "count", scaled_log_ratio("1 + mass_{0} / lower_{0}").alias("term")
    )
    both_in_head = greatest(*_PAIR_KEYS) <= len(vocabulary.head)
    head_pairs = collect_most_frequent(
        pairs.where(both_in_head), col("count"), head_size
    )
    min_head_count = (
        int(head_pairs["count"].to_numpy().min()) if len(head_pairs) else math.inf
    )
    tail = BloomFilter.of(
        pairs.where(~both_in_head | (col("count") < min_head_count)).select(*_PAIR_KEYS)
    )
    keys = pd.Index(
        encode_pair_keys(*(head_pairs[side].to_numpy() for side in _PAIR_KEYS))
    )
    word_terms = (head_words[name].to_numpy() for name in terms)
    head = HeadTerms(
        vocabulary, *word_terms, keys, np.append(head_pairs["term"].to_numpy(), 0), tail
    )
    return head, words, pairs


def _compute_log_ratios(
    texts: DataFrame, model: ToxicityModel, store_temp: Store
) -> DataFrame:
    """Add the tail terms to the head totals and return the ``log_ratio`` for each ``digest``."""
    tail = texts.select("row", col("tail").alias("pairs"))
    terms = texts.select("row", "total")
    if model.head.vocabulary.tail.n_keys:
        word_term_sum = sum(
            coalesce(f"{side}_entry.{side}_term", lit(0)) for side in _PAIR_KEYS
        )
        with temporary_store(texts.sparkSession) as store_scratch:
            resolved = _resolve_pending_words(
                texts.select("row", inline("pending")), model.words, store_scratch
            )
            aggregates = collect_list(struct(*_PAIR_KEYS, "uses")), F.sum(
                col("uses") * word_term_sum
            )
            resolved = store_temp(
                resolved.groupBy("row").agg(*aggregates).toDF("row", "pairs", "total"),
                "toxicity-settled",
            )
        tail = tail.union(resolved["row", "pairs"])
        terms = terms.union(resolved["row", "total"])
    # A pending word may have fallen back to a head word, so the lookup must include head pairs too.
    terms = terms.union(store_temp(sum_pair_terms(tail, model.pairs), "toxicity-tail"))
    totals = terms.groupBy("row").agg(F.sum("total").alias("total"))
    by_digest = (
        texts.select("row", "digest", "n_words").join(totals, "row").groupBy("digest")
    )
    log_ratio = F.max(_mean_per_word(col("total"), col("n_words")))
    return store(by_digest.agg(log_ratio.alias("log_ratio")), "toxicity-ratios")


def _mean_per_word(total: Column, n_words: Column) -> Column:
    return total / _SCALE / greatest(n_words, lit(1))


def _word_keys(words: Words) -> np.ndarray:
    stems = replace(words, ends=np.minimum(words.ends, words.starts + _STEM_BYTES))
    return (stems.hashes() >> np.uint64(2)).view(
        np.int64
    ) & ~_FORM_BITS | words.hashes().view(np.int64) & _FORM_BITS


def _assign_head_ids(head: Broadcast, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        word_ids = head.value.get_indexer(batch["key"].to_numpy()) + 1
        yield dict(zip(batch.column_names, batch.columns), word=word_ids)


def _encode_bigrams(
    words: Words, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and current word id at each position. An unknown word falls back to its stem's id.

    A word whose id may be in the tail is *pending*, and is encoded as the bitwise complement of its key (a negative value).
    """
    keys = _word_keys(words)
    word_ids = vocabulary.head.get_indexer(keys) + 1
    is_unknown = word_ids == 0
    form_keys = keys[is_unknown]
    stem_keys = keys[is_unknown] & ~_FORM_BITS
    stem_ids = vocabulary.head.get_indexer(stem_keys) + 1
    is_pending = vocabulary.tail.may_have(form_keys) | (
        stem_ids == 0
    ) & vocabulary.tail.may_have(stem_keys)
    word_ids[is_unknown] = np.where(is_pending, ~form_keys, stem_ids)
    previous_ids = np.append(0, word_ids)
    previous_ids[words.bounds] = 0
    return previous_ids[:-1], word_ids


def _count_pair_occurrences(
    offsets: np.ndarray,
    previous_ids: np.ndarray,
    word_ids: np.ndarray,
    mask: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Count each text's distinct pairs where ``mask`` is true. Return the text indices, both word ids and the counts."""
    columns = offsets_to_group_ids(offsets)[mask], previous_ids[mask], word_ids[mask]
    order = np.lexsort(columns[::-1])
    columns = [column[order] for column in columns]
    run_starts, run_lengths = runs(*columns)
    return *(column[run_starts] for column in columns), run_lengths


def _count_documents(
    keys: np.ndarray, offsets: np.ndarray, labels: pa.Array
) -> Columns:
    """Return the per-class document frequency of each distinct key."""
    keys, offsets = sorted_unique_by_group(keys, offsets)
    labelled_keys = np.sort(keys << 1 | np.repeat(labels.to_numpy(), np.diff(offsets)))
    run_starts, run_lengths = runs(labelled_keys >> 1)
    toxic = np.add.reduceat(labelled_keys & 1, run_starts)
    return {
        "key": labelled_keys[run_starts] >> 1,
        "ordinary": run_lengths - toxic,
        "toxic": toxic,
    }


def _count_words(batches: Batches) -> Iterator[Columns]:
    for chunk in rebatch(batches, size=_CHUNK_BYTES):
        words = Words.of(chunk["text"], ALPHANUMERIC)
        keys = _word_keys(words)
        yield _count_documents(keys, words.bounds, chunk["label"])
        yield _count_documents(keys & ~_FORM_BITS, words.bounds, chunk["label"])


def _count_pairs(broadcast: Broadcast, batches: Batches) -> Iterator[Columns]:
    """Count documents per pair. Pairs that may resolve to duplicates within a text are emitted separately with its row id."""
    vocabulary = broadcast.value
    # Flag pending words (looked up as id 0) and every id they may fall back to.
    may_collide = np.append(True, vocabulary.head.to_numpy() & _FORM_BITS == 0) & (
        vocabulary.tail.n_keys > 0
    )
    for chunk in rebatch(batches, size=_CHUNK_BYTES):
        words = Words.of(chunk["text"], ALPHANUMERIC)
        previous_ids, word_ids = _encode_bigrams(words, vocabulary)
        deferred = may_collide[previous_ids.clip(0)] | may_collide[word_ids.clip(0)]
        counts = _count_documents(
            encode_pair_keys(previous_ids, word_ids)[~deferred],
            sizes_to_offsets(~deferred)[words.bounds],
            chunk["label"],
        )
        keys = counts["key"]
        yield counts | {
            "row": pa.nulls(len(keys), pa.int64()),
            "previous": keys >> 32,
            "word": keys & 0xFFFFFFFF,
        }
        text_indices, previous_ids, word_ids, _ = _count_pair_occurrences(
            words.bounds, previous_ids, word_ids, deferred
        )
        row_ids = chunk["row"].take(text_indices)
        toxic = chunk["label"].to_numpy().astype(np.int64)[text_indices]
        yield {
            "row": row_ids,
            "previous": previous_ids,
            "word": word_ids,
            "ordinary": 1 - toxic,
            "toxic": toxic,
        }


def _sum_head_terms(broadcast: Broadcast, texts: pa.Array) -> Columns:
    """Return each text's ``total`` of head terms, its ``pending`` pairs and its candidate ``tail`` pairs."""
    head = broadcast.value
    words = Words.of(texts, ALPHANUMERIC)
    previous_ids, word_ids = _encode_bigrams(words, head.vocabulary)
    pair_indices = head.pairs.get_indexer(encode_pair_keys(previous_ids, word_ids))
    terms = head.pair_terms[pair_indices]
    for ids, term_lookup in (
        (previous_ids, head.previous_terms),
        (word_ids, head.word_terms),
    ):
        terms += term_lookup[ids.clip(0)] * (ids >= 0)
    is_pending = (previous_ids | word_ids) < 0
    is_head_miss = (pair_indices < 0) & ~is_pending
    maybe_in_tail = np.zeros_like(is_head_miss)
    maybe_in_tail[is_head_miss] = head.tail_pairs.may_have(
        previous_ids[is_head_miss], word_ids[is_head_miss]
    )

    def build_pair_lists(mask: np.ndarray) -> pa.ListArray:
        text_indices, first_ids, second_ids, counts = _count_pair_occurrences(
            words.bounds, previous_ids, word_ids, mask
        )
        return to_struct_list_array(
            text_indices, len(texts), previous=first_ids, word=second_ids, uses=counts
        )

    total = np.diff(sizes_to_offsets(terms)[words.bounds])
    return {
        "n_words": words.counts,
        "total": total,
        "tail": build_pair_lists(maybe_in_tail),
        "pending": build_pair_lists(is_pending),
    }
