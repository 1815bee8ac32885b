"""Two interpolated Kneser-Ney bigram models, for ordinary and toxic text, that back off to shared counts.

Independently estimated models differ by chance on every rare n-gram, and that noise outweighs the few informative ones.
So at each order, a class keeps only the discounted counts that the evidence shows to be class-specific. The remainder
goes into counts shared by both classes. The backoff order is:

    class bigrams -> shared bigrams -> class continuations -> stem continuations -> shared continuations -> uniform

The stem pools evidence across a word's inflected forms, each of which may be unseen or too rare to estimate reliably.

Each step is a standard interpolation, so both models are proper distributions, and they differ only where the classes
do. Count tables have one column per class. Word id 0 represents both unknown words and the start of a text.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit, ln, tanh, when

from millrace.llm.runtime import Store, TemporaryStore, store

CLASSES = ("ordinary", "toxic")
DISCOUNT = 0.75
# Prior log odds that a word or a bigram is class-specific.
_TYPICAL_WORD, _TYPICAL_PAIR = -7.0, -12.0


@dataclass(frozen=True)
class ClassModels:
    """Two materialized tables that define P(word | previous, class) = mass(pair) + backoff(previous) * unigram(word).

    ``words`` has ``word``, ``key``, ``unigram_<class>`` and ``backoff_<class>``. ``pairs`` has ``previous``, ``word``,
    their ``count`` across both classes, ``mass_<class>``, and ``lower_<class>`` (backoff times unigram).
    """

    words: DataFrame
    pairs: DataFrame

    @classmethod
    def estimate(
        cls,
        n_documents: Mapping[str, int],
        words: DataFrame,
        pairs: DataFrame,
        temp_store: TemporaryStore,
    ) -> ClassModels:
        """Estimate both models from the class sizes and the per-class document frequencies of words and bigrams.

        A word's ``stem`` is the ``key`` of another entry, which represents out-of-vocabulary forms and counts the
        documents containing any form. The mass of a bigram seen in only one document goes to the lower order.
        ``temp_store`` materializes intermediate tables that the result doesn't depend on. Its previous contents are
        released once the counts have been read.
        """
        continuation_aggs = [count_if(col(c) > 0).alias(f"kinds_{c}") for c in CLASSES]
        context_counts = pairs.groupBy(col("previous").alias("word")).agg(
            *(F.sum(c).alias(f"starts_{c}") for c in CLASSES)
        )
        words = (
            words.join(pairs.groupBy("word").agg(*continuation_aggs), "word", "left")
            .join(context_counts, "word", "left")
            .fillna(0)
        )
        words = _compute_unigrams(
            n_documents, temp_store(words, "bigram-counts"), temp_store
        )

        pairs = pairs.withColumn("count", sum(map(col, CLASSES))).where("count > 1")
        pairs = pairs.join(
            words.select(col("word").alias("previous"), *_class_columns("starts")),
            "previous",
        )
        share = _class_specific_share(
            {c: col(f"starts_{c}") for c in CLASSES}, _TYPICAL_PAIR
        )
        class_counts = [
            (_apply_discount(col(c)) * share[c]).alias(f"own_{c}") for c in CLASSES
        ]
        # Materialize both sides of each join, so adaptive execution can split partitions skewed by frequent words.
        pairs = temp_store(
            pairs.select("previous", "word", "count", *class_counts), "bigram-own"
        )
        temp_store.keep_only(words, pairs)
        pairs = pairs.join(words.select("word", *_class_columns("unigram")), "word")
        # A bigram ending in a word specific to one class is no evidence for the other class, so it isn't shared.
        unigram_ratio = least(*_class_columns("unigram")) / greatest(
            *_class_columns("unigram")
        )
        shared_count = (
            _apply_discount(col("count") - sum(map(col, _class_columns("own"))))
            * unigram_ratio
        )
        pairs = temp_store(pairs.withColumn("shared", shared_count), "bigram-shared")
        temp_store.keep_only(words, pairs)

        allocated_counts = pairs.groupBy(col("previous").alias("word")).agg(
            *_sum_columns("shared", *_class_columns("own"))
        )
        pooled_total = greatest(
            sum(col(f"starts_{c}") - col(f"own_{c}") for c in CLASSES), lit(1)
        )
        weights, terms = {}, {}
        for c in CLASSES:
            normalizer = 1 / greatest(f"starts_{c}", lit(1))
            residual_mass = 1 - col(f"own_{c}") * normalizer
            weights[f"per_shared_{c}"] = residual_mass / pooled_total
            weights[f"backoff_{c}"] = residual_mass * (1 - col("shared") / pooled_total)
            terms[f"mass_{c}"] = col(f"own_{c}") * normalizer + col("shared") * col(
                f"per_shared_{c}"
            )
            terms[f"lower_{c}"] = col(f"backoff_{c}") * col(f"unigram_{c}")
        words = store(
            words.join(allocated_counts, "word", "left").fillna(0).withColumns(weights),
            "bigram-words",
        )
        context_weights = words.selectExpr(
            "word AS previous", *_class_columns("starts"), *weights
        )
        pairs = (
            pairs.join(context_weights, "previous")
            .withColumns(terms)
            .select("previous", "word", "count", *terms)
        )
        return cls(
            words.select(
                "word", "key", *_class_columns("unigram"), *_class_columns("backoff")
            ),
            store(pairs, "bigram-pairs"),
        )


def _compute_unigrams(
    n_documents: Mapping[str, int], words: DataFrame, temp_store: Store
) -> DataFrame:
    """Compute the unigram probabilities of each class.

    A stem's class-specific count is distributed over its forms by their continuation counts across both classes.
    """
    corpus_totals = words.agg(
        *_sum_columns(*CLASSES, *_class_columns("kinds")), F.count("*").alias("words")
    ).first()
    # Short texts inflate the per-word rate of common words, and long texts inflate the per-document rate of rare words.
    # A word is class-specific only if it is overrepresented by both measures.
    shares = [
        _class_specific_share({c: lit(size[c]) for c in CLASSES}, _TYPICAL_WORD)
        for size in (n_documents, corpus_totals)
    ]
    words = words.withColumns(
        {f"typical_{c}": least(*(share[c] for share in shares)) for c in CLASSES}
    )
    class_counts = {
        c: _apply_discount(col(f"kinds_{c}")) * col(f"typical_{c}") for c in CLASSES
    }
    residual_counts = {c: col(f"kinds_{c}") - class_counts[c] for c in CLASSES}
    form_weight = sum(map(col, _class_columns("kinds"))) + 1

    stem_aggs = [F.sum(form_weight).alias("stem_use")]
    for c in CLASSES:
        stem_share = F.max(when(col("key") == col("stem"), col(f"typical_{c}")))
        pooled_share = stem_share * (
            1 - DISCOUNT / greatest(F.sum(residual_counts[c]), lit(DISCOUNT))
        )
        stem_aggs += [
            pooled_share.alias(f"part_{c}"),
            (pooled_share * F.sum(residual_counts[c])).alias(f"pooled_{c}"),
        ]
    counts = {
        f"own_{c}": class_counts[c] + col(f"pooled_{c}") * form_weight / col("stem_use")
        for c in CLASSES
    }
    counts["shared"] = sum(residual_counts[c] * (1 - col(f"part_{c}")) for c in CLASSES)
    words = words.join(
        temp_store(words.groupBy("stem").agg(*stem_aggs), "bigram-stems"), "stem"
    ).withColumns(counts)
    words = temp_store(
        words.select("word", "key", *_class_columns("starts"), *counts), "bigram-pooled"
    )

    discounted_shared = _apply_discount(col("shared"))
    totals = words.agg(
        *_sum_columns(*counts), F.sum(discounted_shared).alias("kept")
    ).first()
    n_shared = max(totals["shared"], 1)
    shared_unigram = (
        discounted_shared / n_shared
        + (1 - totals["kept"] / n_shared) / corpus_totals["words"]
    )

    def build_unigram_column(c: str) -> Column:
        n_bigram_types = max(corpus_totals[f"kinds_{c}"], 1)
        return (
            col(f"own_{c}") / n_bigram_types
            + (1 - totals[f"own_{c}"] / n_bigram_types) * shared_unigram
        ).alias(f"unigram_{c}")

    return temp_store(
        words.select(
            "word",
            "key",
            *_class_columns("starts"),
            *map(build_unigram_column, CLASSES),
        ),
        "bigram-unigrams",
    )


def _class_columns(prefix: str) -> list[str]:
    return [f"{prefix}_{c}" for c in CLASSES]


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _apply_discount(count: Column) -> Column:
    return greatest(count - DISCOUNT, lit(0.0))


def _class_specific_share(
    totals: Mapping[str, Column], prior_log_odds: float
) -> dict[str, Column]:
    """Return the fraction of each count above the other class's rate, times the posterior that the rates differ."""
    totals = {c: totals[c] + 1.0 for c in CLASSES}
    rates = {c: col(c) / totals[c] for c in CLASSES}
    pooled_rate = sum(map(col, CLASSES)) / sum(totals.values())
    expected = {c: greatest(totals[c] * pooled_rate, lit(1e-12)) for c in CLASSES}
    log_likelihood_ratio = sum(
        col(c) * ln(greatest(c, lit(1)) / expected[c]) for c in CLASSES
    )
    posterior = 0.5 + 0.5 * tanh(0.5 * (log_likelihood_ratio + prior_log_odds))
    return {
        c: greatest(1 - rates[other] / greatest(rates[c], lit(1e-30)), lit(0.0))
        * posterior
        for c, other in zip(CLASSES, CLASSES[::-1])
    }
