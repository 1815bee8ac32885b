"""Classify URLs with allow and block rules, falling back to a per-host tree of path templates. Uses no Python UDFs.

The tree is built one split at a time over distinct path *shapes*: paths with numbers and ids replaced by placeholders.
A branch keeps its literal segment only if it has enough labels and its bad-label rate differs significantly from its
siblings'. A node's other branches are merged into ``*``, along with their subtrees. A template's *purity* is its
bad-label rate, smoothed towards its parent's so that a few labels aren't enough to block it.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    repeat,
    size,
    sort_array,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from millrace.llm.expressions import nested_literal
from millrace.llm.runtime import unique_column_name, store

ALLOW, BLOCK = "allow", "block"
# Keywords that indicate gambling, drug or adult spam when they appear as whole words in a URL.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ID = r"(?<![0-9a-zA-Z])(?:[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9a-fA-F]{16,}+)(?![0-9a-zA-Z])"
_COUNT_COLUMNS = ("n_labelled", "n_bad")


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeConfig:
    """Settings for building and classifying path templates."""

    reject_from: float = 0.8
    smoothing: float = 2.0
    least_labels: int = 3
    z_score: float = 2.0


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    is_bad: Column,
    config: TreeConfig = TreeConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` columns for each ``url``.

    The longest matching rule determines the verdict, with block rules winning ties. If no rule matches, a URL is
    blocked when its template's purity is at least ``config.reject_from``. The tree is trained on ``is_bad`` across all
    pages, where null means unlabelled; with no labels it blocks nothing.

    URLs that are null or lack ``://`` get an empty host and path, and are classified as one group. URLs are never
    truncated. Duplicate rows each contribute to the label counts, and get the same verdict.
    """
    host = extract_host("url")
    path = extract_path("url")
    labelled = pages.select(
        host.alias("host"),
        _normalize_path(path).alias("shape"),
        is_bad.cast("boolean").alias("bad"),
    )
    shapes = labelled.groupBy("host", "shape").agg(
        count("bad").alias("n_labelled"), count_if("bad").alias("n_bad")
    )

    leaf_col = unique_column_name(pages, "leaf")
    leaf = col(leaf_col)
    rule = longest_matching_rule(rules, col("host"), col("path"))
    leaves = _build_tree(store(shapes, "url-shapes"), config).select(
        struct("*").alias(leaf_col)
    )
    parsed = pages.withColumns({"host": host, "path": path})
    joined = parsed.join(
        leaves,
        (col("host") == leaf["host"]) & (_normalize_path(col("path")) == leaf["shape"]),
        "left",
    )
    purity_verdict = when(leaf["purity"] >= config.reject_from, BLOCK).otherwise(ALLOW)
    return joined.withColumns(
        {
            "rule": concat(rule["host"], rule["path"]),
            "verdict": coalesce(rule["verdict"], purity_verdict),
            "template": leaf["node"],
            "purity": leaf["purity"],
        }
    ).drop(leaf_col)


def seed_labels(
    rules: Sequence[Rule], spam_words: Sequence[str] = SPAM_WORDS
) -> Column:
    """Return weak labels for an unlabelled crawl: a ``url`` is bad if a rule blocks it or it contains a spam word, else good.

    The tree can then distinguish an all-spam site from one that merely has an article about casinos.
    """
    host = extract_host("url")
    path = extract_path("url")
    words = split(lower(concat(host, path)), "[^a-z]+")
    is_blocked = longest_matching_rule(rules, host, path)["verdict"].eqNullSafe(BLOCK)
    return is_blocked | arrays_overlap(
        words, nested_literal(list(spam_words), "array<string>")
    )


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased text between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if absent."""
    host = coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Return the URL path, without the query string or fragment."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the longest matching rule as a struct, or null if no rule matches."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"A rule must allow or block, not {sorted(invalid_verdicts)}.")
    ranked = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    rule_array = nested_literal(
        [rule._asdict() for rule in ranked],
        "array<struct<verdict: string, host: string, path: string>>",
    )

    def matches(rule: Column) -> Column:
        dot = lit(".")
        return concat(dot, host).endswith(concat(dot, rule["host"])) & path.startswith(
            rule["path"]
        )

    return get(F.filter(rule_array, matches), 0)


def _normalize_path(path: Column) -> Column:
    return regexp_replace(regexp_replace(path, _ID, "{id}"), "[0-9]+", "{n}")


def _build_tree(shapes: DataFrame, config: TreeConfig) -> DataFrame:
    """Map each ``host`` and ``shape`` to its leaf ``node`` and that leaf's ``purity``.

    All paths below a node share a chain of wildcards (the *trunk*) until a branch is significant. Each iteration
    advances the unfinished shapes to the trunk's first split, or to their last segment, so depth alone adds no
    iterations.

    Every iteration works on aggregated counts. Both sides of a join are materialized, so adaptive query execution can
    split a skewed host.
    """
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    n_labelled, n_bad = shapes.agg(*sums).first()

    def smooth_purity(prior: Column, counts: Column) -> Column:
        return (counts["n_bad"] + config.smoothing * prior) / (
            counts["n_labelled"] + config.smoothing
        )

    def with_purity(nodes: DataFrame, prior: Column) -> DataFrame:
        return store(
            nodes.select(
                "node", smooth_purity(prior, struct(*_COUNT_COLUMNS)).alias("purity")
            ),
            "url-nodes",
        )

    # Only non-final segments keep their trailing slash, so every path ends in a leaf.
    segments = split(btrim("shape", lit("/")), "(?<=/)")
    shapes = shapes.withColumns({"node": concat("host", lit("/")), "rest": segments})
    leaves = []
    nodes = with_purity(
        shapes.groupBy("node").agg(*sums),
        lit(n_bad / n_labelled if n_labelled else 0.0),
    )
    while not leaves or not shapes.isEmpty():
        exploded = shapes.select(
            "node", *_COUNT_COLUMNS, posexplode("rest").alias("level", "segment")
        )
        branches = store(
            exploded.groupBy("node", "level", "segment").agg(*sums), "url-branches"
        )
        levels = store(
            branches.groupBy("node", "level").agg(struct(*sums).alias("parent")),
            "url-levels",
        )
        advanced = _descend(
            shapes,
            branches.join(levels, ["node", "level"]).where(
                _is_significant_branch(config)
            ),
        )
        trunk = sort_array(collect_list(struct("level", "parent")))["parent"].alias(
            "trunk"
        )
        trunks = (
            levels.groupBy("node")
            .agg(trunk)
            .join(nodes, "node")
            .withColumnRenamed("node", "origin")
        )
        children = (
            advanced.groupBy("origin", "level", "node")
            .agg(*sums)
            .join(trunks, "origin")
        )
        nodes = with_purity(
            children,
            aggregate(F.slice("trunk", 2, col("level")), "purity", smooth_purity),
        )
        leaves.append(
            advanced.where(size("rest") == 0)
            .select("host", "shape", "node")
            .join(nodes, "node")
        )
        shapes = advanced.where(size("rest") > 0).drop("origin", "level")
    return reduce(DataFrame.union, leaves)


def _descend(shapes: DataFrame, significant: DataFrame) -> DataFrame:
    """Advance each shape from its ``origin`` past the first ``level`` with a ``significant`` branch, or to its end."""
    significant = store(
        significant.select("node", "level", "segment", col("segment").alias("kept")),
        "url-distinct",
    )
    split_levels = store(
        significant.groupBy("node").agg(F.min("level").alias("fork")), "url-forks"
    )
    advanced = shapes.join(split_levels, "node", "left").withColumn(
        "level", least("fork", size("rest") - 1)
    )
    advanced = advanced.withColumn("segment", get("rest", "level")).join(
        significant, ["node", "level", "segment"], "left"
    )
    wildcard = when(col("segment").endswith("/"), "*/").otherwise("*")
    child = concat("node", repeat(lit("*/"), "level"), coalesce("kept", wildcard))
    remaining_segments = F.slice("rest", col("level") + 2, size("rest"))
    advanced = advanced.withColumns(
        {"origin": col("node"), "node": child, "rest": remaining_segments}
    )
    return store(advanced.drop("fork", "segment", "kept"), "url-shapes")


def _is_significant_branch(config: TreeConfig) -> Column:
    """Check whether a branch differs from its combined siblings under a two-proportion z-test."""
    n_branch, n_branch_bad, n_total, n_total_bad = (
        col(f"{prefix}{name}") for prefix in ("", "parent.") for name in _COUNT_COLUMNS
    )
    pooled_rate = try_divide(n_total_bad, n_total)
    rate_diff = try_divide(n_branch_bad, n_branch) - try_divide(
        n_total_bad - n_branch_bad, n_total - n_branch
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (try_divide(lit(1), n_branch) + try_divide(lit(1), n_total - n_branch))
    )
    return (n_branch >= config.least_labels) & (
        rate_diff * rate_diff > config.z_score**2 * variance
    )
