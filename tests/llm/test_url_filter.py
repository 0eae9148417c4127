"""Tests for URL filtering and trust propagation. All hosts are fictitious."""

import random

import numpy as np

from starcast.llm.queries import URL_RULES
from starcast.llm.url_filter import (
    PropagationSettings,
    UrlRule,
    host_links,
    classify_urls,
    propagate_trust,
)
from tests.compare import assert_same_rows, create_df
from tests.llm.corpus import add_colliding_columns


def create_pages_df(spark, rows):
    return create_df(spark, rows, "url STRING, html STRING")


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://WWW.Example.ORG/en/12?q=/x",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/en/2#/es/", "example.org", "/en/2", "org/", "allow"),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("https://example.org", "example.org", "", None, "allow"),
        ("http://org/", "org", "/", "org/", "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://É.com/de/x://b.org/", "É.com", "/de/x://b.org/", "com/de/", "block"),
        ("http://casino.com/fr/", "casino.com", "/fr/", "com/fr/", "allow"),
        ("http://big-casino.test?x", "big-casino.test", "", None, "block"),
        ("http://roads.test/", "roads.test", "/", None, "allow"),
        ("http://tie.test/a", "tie.test", "/a", "tie.test/", "block"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rules = [*URL_RULES, UrlRule("allow", "tie.test"), UrlRule("block", "tie.test")]
    pages_df = add_colliding_columns(
        create_pages_df(spark, [(row[0], None) for row in expected]), "ruling", "Host"
    )
    classified_df = classify_urls(pages_df, rules)
    assert classified_df.columns == [
        *pages_df.columns[:-1],
        "host",
        "path",
        "rule",
        "verdict",
        "trust",
        "distrust",
    ]
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_only_links_to_other_hosts_are_edges(spark):
    html = """<a href="/here"><A class=x HREF='HTTP://B.test/x'><a href=//c.test><a href="https://a.test/">
        <img src="http://d.test/"><a href="mailto:e.test"><a href="http://b.test?again">"""
    pages_df = create_pages_df(
        spark, [("http://a.test/", "<a " * 100_000 + html), (None, html)]
    )
    assert_same_rows(host_links(pages_df), [("a.test", "b.test"), ("a.test", "c.test")])


def test_trust_propagates_forward_and_distrust_backward(spark):
    links = {
        "good": ["news"],
        "news": ["bad"],
        "farm": ["bad"],
        "feeder": ["farm"],
        "bad": ["victim"],
        "victim": [],
    }
    rows = [
        (f"http://{host}/", "".join(f'<a href="//{target}">' for target in targets))
        for host, targets in links.items()
    ]
    seeds_df = create_df(
        spark,
        [("GOOD", "allow"), (None, "block"), ("news", None)],
        "host STRING, verdict STRING",
    )
    classified_df = classify_urls(
        create_pages_df(spark, rows), [UrlRule("block", "bad")], seeds_df
    )
    expected = [
        ("good", "allow", 1.0, 0.85**2 / 2),
        ("news", "allow", 0.85, 0.85 / 2),
        ("farm", "block", 0.0, 0.85 / 2),
        ("feeder", "block", 0.0, 0.85**2 / 2),
        ("bad", "block", 0.85**2, 1.0),
        ("victim", "allow", 0.85**3, 0.0),
    ]
    assert_same_rows(
        classified_df.select("host", "verdict", "trust", "distrust"), expected
    )


def test_scores_match_personalised_pagerank_solution(shuffling):
    rng, n_hosts, damping = random.Random(0), 30, 0.3
    links = {(a, (a + 1) % n_hosts) for a in range(n_hosts)} | {
        tuple(rng.sample(range(n_hosts), 2)) for _ in range(150)
    }
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*links))] = 1
    trust, distrust = (
        np.linalg.solve(
            np.eye(n_hosts) - damping * (matrix / matrix.sum(axis=1, keepdims=True)).T,
            np.eye(n_hosts)[seed],
        )
        for matrix, seed in ((adjacency, 0), (adjacency.T, 1))
    )
    scores_df = propagate_trust(
        create_df(
            shuffling,
            [map(str, link) for link in links],
            "source STRING, target STRING",
        ),
        create_df(
            shuffling,
            [("0", "allow"), ("1", "allow"), ("1", "block")],
            "host STRING, verdict STRING",
        ),
        PropagationSettings(damping=damping, tolerance=1e-4),
    )
    assert_same_rows(
        scores_df.drop("blocked"),
        zip(map(str, range(n_hosts)), trust, distrust),
        tolerance=1e-4,
    )


def test_empty_input_without_rules_returns_no_rows(spark):
    assert classify_urls(create_pages_df(spark, []), []).collect() == []
