"""All hosts in this module are synthetic test data."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rosterflow.llm.url_filter import (
    DEFAULT_RULES,
    PropagationConfig,
    apply_rules,
    filter_urls,
    classify_hosts,
    extract_links,
)
from tests.comparing import collect_sorted
from tests.llm.texts import with_colliding_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?x=/en/": ("example.net", "", None, None),
        "x://example.com/de/://org/fr/": (
            "example.com",
            "/de/://org/fr/",
            "example.com/de/",
            "block",
        ),
        "://org/fr/\né": ("org", "/fr/\né", "org/fr/", "allow"),
        "http://É.net:80/": ("É.net:80", "/", None, None),
        "example.net/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages_df = spark.createDataFrame(
        [(n, url, None) for n, url in enumerate(cases)], PAGES_SCHEMA
    )
    assert [
        row[1:] for row in collect_sorted(apply_rules(pages_df, DEFAULT_RULES))
    ] == list(cases.values())


def test_extracts_links_only_from_anchors_with_a_host(spark):
    html = """<A class=x HREF='HTTP://a.test/p'><a href=//b.test><a href="/own"><link href="http://c.test">"""
    pages_df = spark.createDataFrame(
        [(1, "u", "<a " * 200_000 + html), (2, "u", None)], PAGES_SCHEMA
    )
    assert collect_sorted(extract_links(pages_df), "target") == [
        ("https://a.test/p",),
        ("https://b.test",),
    ]


def test_scores_match_matrix_iteration(spark):
    rng, num_hosts = random.Random(1), 25
    edges = [(rng.randrange(num_hosts), rng.randrange(num_hosts)) for _ in range(70)]
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[*zip(*edges)] = 1
    np.fill_diagonal(adjacency, 0)

    def propagate(matrix, seeds):
        scores = restart = np.isin(np.arange(num_hosts), seeds).astype(float)
        for _ in range(6):
            scores = restart + 0.85 * (scores / matrix.sum(axis=1).clip(1)) @ matrix
        return scores

    links_df = spark.createDataFrame(
        [(f"x://{a}/", f"x://{b}/") for a, b in edges * 2], "url string, target string"
    )
    verdicts = [("0", "allow"), ("1", "allow"), ("2", "block"), ("2", "allow")]
    hosts_df = classify_hosts(
        links_df,
        spark.createDataFrame(verdicts, "host string, verdict string"),
        PropagationConfig(steps=6),
    )
    scores = np.zeros((2, num_hosts))
    for host, trust, distrust, verdict in hosts_df.collect():
        scores[:, int(host)] = trust, distrust
        assert (verdict == "block") == (
            host == "2" or int(host) > 2 and trust < distrust >= 0.1
        )
    assert scores == pytest.approx(
        np.array([propagate(adjacency, [0, 1]), propagate(adjacency.T, [2])])
    )


def test_distrust_from_multiple_seeds_propagates_along_long_chain(spark):
    edges = [("0", f"seed{n}") for n in range(4)] + [
        (str(n + 1), str(n)) for n in range(23)
    ]
    links_df = spark.createDataFrame(
        [(f"x://{a}", f"x://{b}") for a, b in edges], "url string, target string"
    )
    seeds_df = spark.createDataFrame(
        [(f"seed{n}", "block") for n in range(4)], "host string, verdict string"
    )
    verdicts = dict(
        collect_sorted(classify_hosts(links_df, seeds_df), "host", "verdict")
    )
    assert [verdicts[str(n)] for n in range(24)] == ["block"] * 22 + ["allow"] * 2


def test_scores_on_cycle_converge_within_tolerance(spark):
    links_df = spark.createDataFrame(
        [("x://a", "x://b"), ("x://b", "x://a")], "url string, target string"
    )
    seeds_df = spark.createDataFrame([("a", "allow")], "host string, verdict string")
    trust = dict(
        collect_sorted(
            classify_hosts(
                links_df, seeds_df, PropagationConfig(damping=0.5, tolerance=1e-4)
            ),
            "host",
            "trust",
        )
    )
    assert trust == pytest.approx({"a": 4 / 3, "b": 2 / 3}, abs=1e-4)
    with pytest.raises(ValueError, match="damping"):
        PropagationConfig(damping=1)


def test_host_linking_to_spam_is_blocked_unless_trusted(spark):
    def make_page(url, *targets):
        return (
            None,
            url and f"http://{url}",
            "".join(f'<a href="http://{target}/">' for target in targets),
        )

    verdicts = {
        make_page("casino.test/", "victim.test"): "block",
        make_page("feeder.test/", "casino.test"): "block",
        make_page("far.test/", "feeder.test"): "block",
        make_page("victim.test/"): "allow",
        make_page("good.org/fr/", "news.test"): "allow",
        make_page("news.test/", "casino.test"): "allow",
        make_page("spam.org/fr/"): "allow",
        make_page(None, "casino.test"): "allow",
    }
    pages = [(n % 7 or None, *row[1:]) for n, row in enumerate(verdicts)]
    classified_df = filter_urls(
        with_colliding_columns(spark.createDataFrame(pages * 2, PAGES_SCHEMA)),
        propagation=PropagationConfig(steps=3),
    )
    expected = [
        ((url or "//").split("/")[2], verdict)
        for (_, url, _), verdict in verdicts.items()
    ]
    assert collect_sorted(classified_df, "host", "verdict") == sorted(expected * 2)


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []
