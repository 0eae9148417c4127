"""URL filtering with explicit allow and block rules, falling back to host reputation in the link graph.

Trust propagates along links from trusted hosts using personalized PageRank (Gyongyi, Garcia-Molina and
Pedersen, VLDB 2004). Distrust propagates in reverse, from blocked hosts to the hosts that link to them
(Krishnan and Raj, AIRWeb 2006).
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    translate,
    when,
)

from starcast.llm.frames import unnest_columns, nest_columns
from starcast.operators.skew import PinnedRows, lookup
from starcast.sources.scratch import materialize, release_tables

# Hostname keywords that indicate gambling, pornography, drug spam, link farms or advertising.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_LINKED_HOST = r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class PropagationSettings:
    """Trust propagation settings. Each seed starts with a score of 1, so thresholds are independent of graph size.

    A host is blocked if its distrust is at least ``min_distrust`` and exceeds its trust. Each hop scales
    scores by ``damping``, and iteration stops once no host receives more than ``tolerance`` in a step.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.05
    blocked_words: Sequence[str] = BLOCKED_WORDS

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError("needs 0 <= damping < 1 and a positive tolerance")


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if missing."""
    return coalesce(_ascii_lower(regexp_extract(url, "://([^/?#]*)", 1)), lit(""))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to pages with ``url`` and ``html``.

    The longest matching rule applies, and block rules win ties. If no rule matches, ``rule`` is null and the
    host's scores determine the verdict. A host is a seed if the rules allow most of its pages or block most of
    them, if its name contains a blocked word, or if it is listed in ``seeds`` (``host``, ``verdict``). A blocked
    seed is never a trust seed and stays blocked regardless of its trust score. Null or hostless URLs get an
    empty host and path, are excluded from the graph, and are allowed. Null HTML has no links. Duplicate rows
    are preserved and empty input produces empty output.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    matches = [
        when(rule.fits(host, path), lit([rule.name, rule.verdict]))
        for rule in sorted_rules
    ]
    best_match = coalesce(*matches, lit(None).cast("array<string>"))
    parsed = nest_columns(pages, host=url_host("url"), path=url_path("url"))
    pages_with_rules = parsed.withColumns(
        {"rule": best_match[0], "ruling": best_match[1]}
    )

    all_seeds = _select_seed_hosts(pages_with_rules, settings.blocked_words)
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select(_ascii_lower(host), "verdict"))
    host_scores = propagate_trust(host_links(pages), all_seeds, settings)

    scored = lookup(pages_with_rules, host_scores, "host").fillna(
        {"trust": 0.0, "distrust": 0.0, "blocked": False}
    )
    verdict = coalesce("ruling", when(col("blocked"), "block").otherwise("allow"))
    return unnest_columns(
        scored.withColumn("verdict", verdict),
        "host",
        "path",
        "rule",
        "verdict",
        "trust",
        "distrust",
    )


def host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (``source``, ``target``) edges of the host link graph, excluding self-links."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST), 1))
    links = pages.select(
        url_host("url").alias("source"), explode(targets).alias("target")
    )
    return (
        links.withColumn("target", _ascii_lower(col("target")))
        .filter("source NOT IN ('', target)")
        .distinct()
    )


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return ``host``, ``trust``, ``distrust`` and ``blocked`` for each host reached from ``seeds``.

    A score is the expected number of visits by random walks, one per seed, that continue with probability
    ``damping``. Normalizing the scores by their sum gives personalized PageRank. Both propagations share
    one loop, over a graph with a ``+host`` node for trust and a ``-host`` node for distrust.
    """
    links = materialize(links, "host-links")
    forward_edges = links.selectExpr("'+' || source AS node", "'+' || target AS next")
    edges = forward_edges.union(links.selectExpr("'-' || target", "'-' || source"))
    out_degrees = materialize(
        edges.groupBy("node").agg(count("*").alias("degree")), "degrees"
    )
    edges = materialize(lookup(edges, out_degrees, "node", "inner"), "arcs")

    seeds = seeds.filter("host <> '' AND verdict IN ('allow', 'block')")
    seeds = seeds.groupBy("host").agg(expr("any(verdict = 'block') AS is_blocked"))
    initial_state = seeds.selectExpr(
        "if(is_blocked, '-', '+') || host AS node",
        "1D AS score",
        "1D AS fresh",
        "is_blocked",
    )
    state = materialize(initial_state, "standing")
    with PinnedRows(edges, "node") as pinned_edges:
        while not state.filter(col("fresh") > settings.tolerance).isEmpty():
            delta = settings.damping * col("fresh") / col("degree")
            contributions = pinned_edges.lookup(state.filter("fresh > 0")).select(
                "next", delta, delta, lit(False)
            )
            grouped = (
                state.withColumn("fresh", lit(0.0)).union(contributions).groupBy("node")
            )
            totals = grouped.agg(
                F.sum("score"), F.sum("fresh"), F.max("is_blocked")
            ).toDF(*state.columns)
            previous_state, state = state, materialize(totals, "standing")
            release_tables(previous_state)

    hosts = state.groupBy(expr("substr(node, 2) AS host")).agg(
        expr("sum(if(startswith(node, '+'), score, 0)) AS trust"),
        expr("sum(if(startswith(node, '-'), score, 0)) AS distrust"),
        expr("any(is_blocked) AS is_blocked"),
    )
    blocked = col("is_blocked") | (col("distrust") >= settings.min_distrust) & expr(
        "distrust > trust"
    )
    return materialize(
        hosts.select("host", "trust", "distrust", blocked.alias("blocked")), "hosts"
    )


def _select_seed_hosts(
    pages_with_rules: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    hosts = pages_with_rules.groupBy("host").agg(
        expr("2 * count_if(ruling = 'allow') > count(*) AS mostly_allowed"),
        expr("2 * count_if(ruling = 'block') > count(*) AS mostly_blocked"),
    )
    has_blocked_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(blocked_words)).cast("array<string>")
    )
    verdict = when(has_blocked_word | col("mostly_blocked"), "block").when(
        col("mostly_allowed"), "allow"
    )
    return hosts.select("host", verdict.alias("verdict"))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
