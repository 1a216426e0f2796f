"""Allow or block pages using URL rules, falling back to the host's link graph scores when no rule matches.

Trust propagates along links from trusted hosts, as personalised PageRank (Gyöngyi, Garcia-Molina and Pedersen, 2004).
Distrust propagates backwards from blocked hosts, since linking to spam is a sign of spam (Krishnan and Raj, 2006).
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    translate,
    when,
)

from rosterflow.functions.columns import ColumnOrName, as_column
from rosterflow.operators.joins import SideTable, lookup_join
from rosterflow.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """A rule that matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


DEFAULT_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

# A host with one of these words in its name is a blocked seed.
SPAM_WORDS = ("adult", "bets", "casino", "pills", "poker", "porn", "spam")

# Captures the target of an absolute or protocol-relative link, starting at the "//".
_LINK_TARGET_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?(//[^\s"'<>]+)"""
)

_CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings. A host is blocked if its distrust is at least `min_distrust` and exceeds its trust.

    Every seed starts with a score of 1, so the threshold is independent of the number of hosts. Propagation runs until
    every score is provably within `tolerance` of its converged value, or for at most `steps` hops if that is set.
    """

    damping: float = 0.85
    steps: int | None = None
    min_distrust: float = 0.1
    tolerance: float = 0.01

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError("damping must be in [0, 1) and tolerance positive")


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return coalesce(
        regexp_extract(as_column(url), r"://([^/?#]*)([^?#]*)", group), lit("")
    )


def extract_host(url: ColumnOrName) -> Column:
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `page_id`, `host`, `path`, and the longest matching `rule` with its `verdict` (null if none matches)."""
    best_match = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict == BLOCK)
    ):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        rule_result = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = coalesce(when(is_match, rule_result), best_match)
    parsed = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        _extract_url_part("url", 2).alias("path"),
    )
    return parsed.withColumn("best", best_match).select(
        "page_id", "host", "path", "best.*"
    )


def extract_links(pages: DataFrame) -> DataFrame:
    """Return the page `url` and the `target` of each link in `html` that has a host. Relative links are skipped."""
    targets = pages.select(
        "url",
        explode(regexp_extract_all("html", lit(_LINK_TARGET_PATTERN))).alias("target"),
    )
    return targets.withColumn("target", concat(lit("https:"), "target"))


def select_seed_hosts(
    rule_results: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Return a `verdict` for each `host` whose name has a spam word, or whose pages the rules mostly allow or block."""
    has_spam_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(spam_words)).cast("array<string>")
    )
    mostly_blocked, mostly_allowed = (
        2 * count_if(col("verdict") == v) > count("*") for v in (BLOCK, ALLOW)
    )
    verdict = when(has_spam_word | mostly_blocked, BLOCK).when(mostly_allowed, ALLOW)
    return rule_results.groupBy("host").agg(verdict.alias("verdict")).dropna()


def classify_hosts(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute `trust`, `distrust` and `verdict` for each `host` that is a seed or is reached from one.

    Links are deduplicated to one edge per source and target host, so a link farm gains nothing by repeating them.
    Seeds keep their own verdict, and a seed listed as both allowed and blocked is blocked.
    """
    edges = links.select(
        extract_host("url").alias("a"), extract_host("target").alias("b")
    ).filter("a != b AND '' NOT IN (a, b)")
    bidirectional_expr = (
        f"stack(2, '{ALLOW}', a, b, '{BLOCK}', b, a) AS (signal, host, to)"
    )
    transitions = materialize(edges.distinct().selectExpr(bidirectional_expr))
    edge_weights = transitions.groupBy("signal", "host").agg(
        (propagation.damping / count("*")).alias("share")
    )
    transitions = materialize(
        lookup_join(transitions, edge_weights, ["signal", "host"])
    )
    seeds = (
        seeds.filter(col("verdict").isin(ALLOW, BLOCK))
        .groupBy("host")
        .agg(F.max("verdict").alias("signal"))
    )
    seed_scores = materialize(seeds.select("signal", "host", lit(1.0).alias("score")))
    scores = _propagate_scores(transitions, seed_scores, propagation)

    trust, distrust = (
        F.sum(when(col("signal") == kind, col("score")).otherwise(0.0))
        for kind in (ALLOW, BLOCK)
    )
    host_scores = scores.groupBy("host").agg(
        trust.alias("trust"), distrust.alias("distrust")
    )
    is_distrusted = (col("distrust") >= propagation.min_distrust) & (
        col("distrust") > col("trust")
    )
    verdict = coalesce("signal", when(is_distrusted, BLOCK).otherwise(ALLOW))
    return host_scores.join(seed_scores, "host", "left").select(
        "host", "trust", "distrust", verdict.alias("verdict")
    )


def _propagate_scores(
    transitions: DataFrame, seed_scores: DataFrame, propagation: PropagationConfig
) -> DataFrame:
    """Propagate the seed scores by power iteration.

    Each step adds at most `damping` times the mass added by the previous one, which bounds the remaining error.
    The number of steps grows logarithmically with the number of seeds, and not with the size of the graph.
    """

    def sum_scores(scores: DataFrame) -> float:
        return scores.agg(F.sum("score")).first()[0] or 0.0

    decay = propagation.damping**_CHECKPOINT_INTERVAL
    steps_left = math.inf if propagation.steps is None else propagation.steps
    scores, total, error_bound = seed_scores, sum_scores(seed_scores), math.inf
    while steps_left > 0 and error_bound > propagation.tolerance:
        for _ in range(min(_CHECKPOINT_INTERVAL, steps_left)):
            scored_edges = lookup_join(transitions, scores, ["signal", "host"])
            contributions = scored_edges.selectExpr(
                "signal", "to AS host", "score * share AS score"
            )
            scores = (
                contributions.unionByName(seed_scores)
                .groupBy("signal", "host")
                .agg(F.sum("score").alias("score"))
            )
        scores, steps_left = materialize(scores), steps_left - _CHECKPOINT_INTERVAL
        previous_total, total = total, sum_scores(scores)
        error_bound = (total - previous_total) * decay / (1 - decay)
    return scores


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    links: DataFrame | None = None,
    seeds: DataFrame | None = None,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, `rule` and `verdict`, with its host's `trust` and `distrust`.

    The longest matching rule applies, and block rules win ties. If no rule matches, the host's verdict applies; hosts
    that no seed reaches are allowed. A null URL, or one without `://`, has an empty host and path and is allowed.
    `links` (`url`, `target`) defaults to `extract_links`, and `seeds` (`host`, `verdict`) to `select_seed_hosts`.
    """
    rule_results = apply_rules(pages, rules)
    links = extract_links(pages) if links is None else links
    seeds = select_seed_hosts(rule_results) if seeds is None else seeds
    host_verdicts = SideTable.of(
        classify_hosts(links, seeds, propagation).withColumnRenamed(
            "verdict", "host_verdict"
        )
    )
    scored = lookup_join(rule_results, host_verdicts.for_join, "host", "left").fillna(
        0.0, ["trust", "distrust"]
    )
    return scored.withColumn(
        "verdict", coalesce("verdict", "host_verdict", lit(ALLOW))
    ).drop("host_verdict")
