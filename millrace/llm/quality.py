"""Document quality filtering by count-based rules and distance from per-language distributions. Uses no Python UDFs.

A language's *reference* consists of two histograms: character classes and most frequent words. Each document's
histograms are compared with them by Jensen-Shannon distance. Both are computed per row, so text is only shuffled
if a corpus has more references than Spark can broadcast.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    ln,
    log2,
    ltrim,
    median,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from millrace.llm.expressions import nested_literal, let, split_words
from millrace.llm.runtime import unique_column_name, store

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
# Character classes other than a-z, whitespace and the catch-all class.
_RARER_CLASSES = (
    r"[\p{L}\p{M}&&[^\p{Lu}]]",
    r"\p{Lu}",
    r"\p{N}",
    r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，]""",
    r"[!?¡¿！？]",
    SYMBOLS,
)
_SPACE_CLASS = 1
_SYMBOL_CLASS = 2 + _RARER_CLASSES.index(SYMBOLS)
_N_CLASSES = 3 + len(_RARER_CLASSES)
_REFERENCES_SCHEMA = "array<struct<lang string, char_shares array<double>, words array<string>, word_shares array<double>>>"
# Listing the common characters explicitly compiles to one table lookup instead of a chain of range checks.
_COMMON_CHARS_PATTERN = rf"[{string.ascii_lowercase}{string.whitespace}]+|(?<=\d)\d+"
_DOCUMENT_WEIGHT = 10**7
_START_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet to be kept.

    Short texts deviate from the reference through sampling noise alone. A distance check is therefore skipped below its
    minimum length; otherwise the squared threshold is raised by ``chance_allowance`` times the expected sampling
    divergence.
    """

    least_words: int = 10
    most_repeat_percent: int = 20
    char_distance: float = 0.16
    word_distance: float = 0.26
    least_chars_to_judge: int = 50
    least_words_to_judge: int = 50
    chance_allowance: float = 3.0


@dataclass(frozen=True)
class LanguageReference:
    """A language's reference distributions. ``word_shares`` has one entry per word, then one for all other words."""

    lang: str | None
    char_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class FitConfig:
    """Settings for fitting references. A language needs ``least_documents`` documents that pass the base rules.

    A text that has no reference, or doesn't match its own, is also compared with the references of the
    ``most_languages`` largest languages.
    """

    n_words: int = 24
    least_documents: int = 5
    most_languages: int = 256


def fit_references(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    fitting: FitConfig = FitConfig(),
) -> list[LanguageReference]:
    """Fit a reference for each ``lang`` in a corpus, including null, for use in evaluating other texts.

    Fitting uses all texts that pass the base rules, a minority of which may still be low quality. For robustness,
    character shares are medians across documents, and words are selected and counted with equal weight per document.
    """
    stats_df = store(
        _with_text_stats(docs.select("lang", "text"), "quality"), "quality"
    )
    return _collect_references(
        _build_references(stats_df, "quality", thresholds, fitting)
    )


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference] | FitConfig = FitConfig(),
    thresholds: QualityThresholds = QualityThresholds(),
    keep_text: bool = True,
) -> DataFrame:
    """Add base counts for each ``text``, its distances from the reference for its ``lang``, and pass/fail flags.

    If ``references`` is a ``FitConfig``, references are fitted to these documents, reusing the same text statistics.

    ``n_words``, ``word_chars``   words delimited by ASCII whitespace, and their total code points
    ``n_symbols``                 characters matching ``SYMBOLS``
    ``n_dup_lines``               non-blank lines that duplicate an earlier line
    ``n_repeat_words``            words covered by 5-grams that occur more than once in the text
    ``base_failed``               too few words, or too many repeated words
    ``char_distance``, ``word_distance``   Jensen-Shannon distances, from 0 to 1
    ``kept``                      the text passes the base rules and both distance checks

    Null and empty texts have zero counts and null distances, and fail the base rules. Texts are never truncated.
    If the language is null, has no reference or doesn't match the word distribution, the nearest reference is used.
    With no references, distances are null and only the base rules apply. Rows are evaluated independently, so
    duplicate rows get the same result.
    """
    stats_col = unique_column_name(docs, "quality")
    reference_col = unique_column_name(docs, "reference")
    stats = col(stats_col)
    stats_df = _with_text_stats(docs, stats_col)
    extra_references = nested_literal([], _REFERENCES_SCHEMA)
    if isinstance(references, FitConfig):
        stats_df = store(stats_df, "quality")
        fitted_df = _build_references(stats_df, stats_col, thresholds, references)
        # Sort the null language first so that it is collected: a null join key would never match.
        top_langs_df = fitted_df.orderBy(
            isnotnull("lang"), desc("n_documents"), "lang"
        ).limit(references.most_languages)
        references = _collect_references(top_langs_df)
        if fitted_df.count() > len(references):
            other_langs_df = (
                fitted_df.join(top_langs_df, "lang", "anti")
                .drop("n_documents")
                .select(struct("*").alias(reference_col))
            )
            stats_df = stats_df.join(
                store(other_langs_df, "quality-others"),
                col("lang") == col(reference_col)["lang"],
                "left",
            )
            extra_references = when(isnull(reference_col), extra_references).otherwise(
                array(reference_col)
            )
    stats_df = _with_column_evaluated_once(
        stats_df,
        stats_col,
        stats.withField(
            "nearest",
            _reference_distances(stats, references, extra_references, thresholds),
        ),
    )

    def exceeds_threshold(
        distance: str, threshold: float, n_bins: Column, length: Column, min_length: int
    ) -> Column:
        sampling_divergence = (n_bins - 1) / (8 * ln(lit(2)) * greatest(length, lit(1)))
        return (length >= min_length) & (
            stats["nearest"][distance] ** 2
            > threshold**2 + thresholds.chance_allowance * sampling_divergence
        )

    n_words = stats["n_words"]
    n_classes = lit(_N_CLASSES)
    base_failed = _fails_base_rules(stats, thresholds)
    is_char_outlier = exceeds_threshold(
        "char_distance",
        thresholds.char_distance,
        n_classes,
        stats["n_chars"],
        thresholds.least_chars_to_judge,
    )
    is_word_outlier = exceeds_threshold(
        "word_distance",
        thresholds.word_distance,
        stats["nearest"]["n_bins"],
        n_words,
        thresholds.least_words_to_judge,
    )
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return stats_df.withColumns(
        {
            **{field: stats[field] for field in count_fields},
            "base_failed": base_failed,
            "kept": ~base_failed
            & ~coalesce(is_char_outlier | is_word_outlier, lit(False)),
            **{
                distance: stats["nearest"][distance]
                for distance in ("char_distance", "word_distance")
            },
        }
    ).drop(stats_col, reference_col, *([] if keep_text else ["text"]))


def drop_low_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference] | FitConfig = FitConfig(),
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    # Blank the text in the packed struct so that it is materialized only once.
    packed_df = docs.select(
        struct("*").withField("text", lit("")).alias("row"), "text", "lang"
    )
    passed_df = evaluate_quality(packed_df, references, thresholds).where("kept")
    return passed_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two probability arrays."""

    def half_kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q)) / 2).otherwise(0.0)

    terms = zip_with(
        first, second, lambda p, q: half_kl_term(p, q) + half_kl_term(q, p)
    )
    return sqrt(greatest(_array_sum(terms), lit(0.0)))


def _build_references(
    stats_df: DataFrame,
    stats_col: str,
    thresholds: QualityThresholds,
    fitting: FitConfig,
) -> DataFrame:
    """Return one row per eligible language, with the ``LanguageReference`` fields and ``n_documents``."""
    valid_df = stats_df.where(~_fails_base_rules(col(stats_col), thresholds)).select(
        "lang", "text", f"{stats_col}.*"
    )
    # Integer weights keep the sums deterministic regardless of aggregation order.
    valid_df = valid_df.withColumn(
        "weight", ceil(_DOCUMENT_WEIGHT / greatest("n_words", lit(1)))
    )
    # Rounding limits the number of distinct values, which bounds the exact median's aggregation state.
    medians = array(
        *(median(F.round(col("char_shares")[k], 3)) for k in range(_N_CLASSES))
    )
    total = F.sum(col("weight") * col("n_words")).alias("total")
    languages_df = valid_df.groupBy("lang").agg(
        F.count("*").alias("n_documents"), medians.alias("chars"), total
    )
    languages_df = languages_df.where(
        (col("n_documents") >= fitting.least_documents) & (col("total") > 0)
    )

    top_words_df = _find_top_words(valid_df, fitting.n_words).withColumnRenamed(
        "lang", "tag"
    )
    normalizer = let(
        _array_sum(col("chars")),
        lambda share_sum: when(share_sum > 0, share_sum).otherwise(1.0),
    )
    references_df = languages_df.join(
        top_words_df, col("lang").eqNullSafe(col("tag")), "left"
    ).select(
        "lang",
        transform("chars", lambda share: share / normalizer).alias("char_shares"),
        coalesce("leaders.word", array()).alias("words"),
        _shares_with_remainder(coalesce("leaders.weight", array()), col("total")).alias(
            "word_shares"
        ),
        "n_documents",
    )
    return store(references_df, "quality-references")


def _find_top_words(valid_df: DataFrame, n_words: int) -> DataFrame:
    """Return each language's top alphabetic words as ``leaders``, in descending order of total ``weight``."""
    words = regexp_extract_all("text", lit(r"(?:^|\s)([\p{L}\p{M}]++)(?!\S)"))
    grouped = valid_df.select("lang", "weight", explode(words).alias("word")).groupBy(
        "lang", "word"
    )
    weights_df = grouped.agg(
        F.sum("weight").alias("weight"), F.count("*").alias("count")
    ).where("count > 1")
    # Spark applies the rank limit per task before the shuffle, so no task ranks an entire vocabulary.
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("weight"), "word"))
    top_words = (
        weights_df.withColumn("rank", rank)
        .where(col("rank") <= n_words)
        .groupBy("lang")
    )
    return top_words.agg(
        sort_array(collect_list(struct("rank", "word", "weight"))).alias("leaders")
    )


def _collect_references(references_df: DataFrame) -> list[LanguageReference]:
    return [
        LanguageReference(*row) for row in references_df.drop("n_documents").collect()
    ]


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator so that it is evaluated once, however many filters and projections use it."""
    return df.withColumn(name, explode(array(value)))


def _with_text_stats(docs: DataFrame, stats_col: str) -> DataFrame:
    """Add a struct column with each text's counts and character class distribution."""
    text = coalesce("text", lit(""))
    lines = F.filter(
        split(text, "\n"), lambda line: ltrim(line, lit(string.whitespace)) != ""
    )

    def build_stats(words: Column, n_chars: Column, char_counts: Column) -> Column:
        counts = {
            "n_chars": n_chars,
            "n_words": size(words),
            "word_chars": n_chars - char_counts[_SPACE_CLASS],
            "n_symbols": char_counts[_SYMBOL_CLASS],
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            when(n_chars > 0, _shares_with_remainder(char_counts, n_chars)).alias(
                "char_shares"
            ),
        )

    def compute_stats(words: Column, n_chars: Column) -> Column:
        return let(
            _char_counts(text, words, n_chars), partial(build_stats, words, n_chars)
        )

    return _with_column_evaluated_once(
        docs,
        stats_col,
        let(
            split_words(text),
            lambda words: let(F.length(text), partial(compute_stats, words)),
        ),
    )


def _fails_base_rules(stats: Column, thresholds: QualityThresholds) -> Column:
    n_words = stats["n_words"]
    return (n_words < thresholds.least_words) | (
        100 * stats["n_repeat_words"] > thresholds.most_repeat_percent * n_words
    )


def _reference_distances(
    stats: Column,
    references: Sequence[LanguageReference],
    extra_references: Column,
    thresholds: QualityThresholds,
) -> Column:
    """Return a text's distances from its language's reference, falling back to the nearest reference.

    The fallback prevents a text from being rejected just because its language tag is wrong.
    ``extra_references`` holds the reference for the row's language if ``references`` lacks it, and is empty otherwise.
    """
    all_references = concat(
        nested_literal(
            [asdict(reference) for reference in references], _REFERENCES_SCHEMA
        ),
        extra_references,
    )
    lang_references = F.filter(
        all_references, lambda reference: reference["lang"] == col("lang")
    )

    def compute_distances(words: Column, reference: Column) -> Column:
        counts = transform(
            reference["words"],
            lambda word: size(words) - size(array_remove(words, word)),
        )
        word_shares = _shares_with_remainder(counts, stats["n_words"])
        return struct(
            jensen_shannon_distance(word_shares, reference["word_shares"]).alias(
                "word_distance"
            ),
            jensen_shannon_distance(
                stats["char_shares"], reference["char_shares"]
            ).alias("char_distance"),
            size(reference["word_shares"]).alias("n_bins"),
        )

    def find_nearest(words: Column, candidates: Column) -> Column:
        distances = transform(
            candidates, lambda reference: compute_distances(words, reference)
        )
        totals = transform(
            distances,
            lambda x: struct(
                x["word_distance"] + x["char_distance"], x.alias("option")
            ),
        )
        return array_min(totals)["option"]

    def select_distances(words: Column) -> Column:
        def apply_fallback(distances: Column) -> Column:
            return when(
                distances["word_distance"] <= thresholds.word_distance, distances
            ).otherwise(find_nearest(words, all_references))

        return let(find_nearest(words, lang_references), apply_fallback)

    vocabulary = sorted({word for reference in references for word in reference.words})
    extra_vocabulary = get(extra_references, 0)["words"]
    common_words = F.filter(
        split_words("text"),
        lambda word: word.isin(vocabulary) | array_contains(extra_vocabulary, word),
    )
    return when(stats["n_words"] > 0, let(common_words, select_distances))


def _char_counts(text: Column, words: Column, n_chars: Column) -> Column:
    """Count the characters in each class except the catch-all. The two most common classes are stripped first.

    Only a number's first digit counts as a digit and the rest as letters, so one long id doesn't look like tabular data.
    """

    def count_matching_chars(remainder: Column, pattern: str) -> Column:
        return F.length(remainder) - F.length(
            regexp_replace(remainder, f"{pattern}+", "")
        )

    def count_by_class(remainder: Column) -> Column:
        n_spaces = octet_length(text) - octet_length(array_join(words, ""))
        common_counts = let(
            n_spaces,
            lambda spaces: array(n_chars - F.length(remainder) - spaces, spaces),
        )
        return concat(
            common_counts,
            array(
                *(
                    count_matching_chars(remainder, pattern)
                    for pattern in _RARER_CLASSES
                )
            ),
        )

    return let(regexp_replace(text, _COMMON_CHARS_PATTERN, ""), count_by_class)


def _shares_with_remainder(counts: Column, total: Column) -> Column:
    """Convert counts to fractions of ``total`` and append the remaining fraction."""
    shares = let(
        total, lambda denominator: transform(counts, lambda count: count / denominator)
    )
    return let(
        shares,
        lambda values: array_append(values, greatest(1 - _array_sum(values), lit(0.0))),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Only n-grams with matching hashes are compared as text."""
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
        def keep_adjacent_matches(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda entry, k: key(entry).isin(
                    *(key(get(ordered, k + offset)) for offset in (-1, 1))
                ),
            )

        return let(sort_array(entries), keep_adjacent_matches)

    def resolve_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(_START_MASK).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(positions: Column) -> Column:
        return _array_sum(
            transform(
                positions,
                lambda start, k: least(
                    start - get(positions, k - 1), lit(REPEAT_WINDOW)
                ),
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        # Pack the start position into the hash's low bits so that the pair sorts as a single integer.
        packed_keys = transform(
            hashes, lambda hashed, start: hashed.bitwiseAND(~_START_MASK) + start
        )
        candidates = transform(
            find_duplicates(
                packed_keys, lambda packed_key: packed_key.bitwiseAND(~_START_MASK)
            ),
            resolve_ngram,
        )
        repeat_starts = sort_array(
            find_duplicates(candidates, lambda candidate: candidate["words"])["start"]
        )
        return when(_count_duplicates(hashes) == 0, 0).otherwise(
            let(repeat_starts, count_covered_words)
        )

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    return when(size(words) <= REPEAT_WINDOW, 0).otherwise(
        let(hashes, count_from_hashes)
    )
