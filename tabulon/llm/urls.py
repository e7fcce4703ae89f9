"""URL filtering with allow and block rules, plus trust and distrust propagation over the host link graph.

Trust propagates along links, as personalised PageRank seeded with the allowed hosts. Distrust propagates in reverse,
from blocked hosts to the hosts that link to them. Pages are reduced to distinct host edges during the scan,
and both scores are updated together with one join and one aggregation per iteration.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import column, nested_literal, first_match
from tabulon.llm.linking import eager_shuffle_cleanup
from tabulon.operators.ordering import union_all
from tabulon.operators.summaries import KEY_COUNT_COLUMN, join_summary
from tabulon.runtime import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

ALLOW, BLOCK = "allow", "block"

# Compact the per-iteration deltas once this many accumulate, to bound the query plan and the materialized rows.
_MAX_WAVES = 16
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# HTML comments and scripts are matched only to skip any link-like text inside them.
_LINKED_HOST = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+))"""
)


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        """The host followed by the path prefix."""
        return self.host + self.path


def url_host(url: str | Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return _ascii_lower(
        F.regexp_extract(F.coalesce(column(url), F.lit("")), _HOST_AND_PATH, 1)
    )


def url_path(url: str | Column) -> Column:
    """Extract the path, from the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(column(url), F.lit("")), _HOST_AND_PATH, 2)


def host_edges(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Extract the distinct links from one host (``source``) to another (``target``). Null pages produce no edges."""
    targets = F.array_distinct(F.regexp_extract_all(column(html), F.lit(_LINKED_HOST)))
    candidate_pages = pages.where(column(html).contains("//"))
    links = candidate_pages.select(
        url_host(url).alias("source"), F.explode(targets).alias("to")
    )
    edges = links.select("source", _ascii_lower(F.col("to")).alias("target"))
    return edges.where("source != '' AND target != '' AND source != target").distinct()


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    steps: int | None = None,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` from distinct edges and the initial scores in ``seeds``.

    A host distributes ``damping`` times its trust evenly over its outgoing links, and the same fraction of its
    distrust over its incoming links. The totals are personalised PageRank, scaled so that a seed that receives
    nothing keeps its initial score, which makes thresholds independent of the graph size.

    Each iteration propagates at most ``damping`` times the previous one's total, which bounds the residual. Iteration
    stops once that bound, summed over all hosts, is below ``tolerance``. Raises ``RuntimeError`` if ``steps`` is
    given and the scores do not converge within that many iterations.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and under 1, and tolerance above 0"
        )
    forward = F.struct(
        F.lit("trust").alias("kind"),
        F.col("source").alias("host"),
        F.col("target").alias("to"),
    )
    reverse = F.struct(
        F.lit("distrust").alias("kind"),
        F.col("target").alias("host"),
        F.col("source").alias("to"),
    )
    arcs, arc_count = materialize_with_count(
        edges.select(F.inline(F.array(forward, reverse)))
    )
    deltas = [
        seeds.unpivot("host", ["trust", "distrust"], "kind", "score").where("score > 0")
    ]
    if arc_count:
        degrees = materialize(
            arcs.groupBy("kind", "host").agg(F.count("*").alias(KEY_COUNT_COLUMN))
        )
        contribution = damping * F.col("score") / F.col(KEY_COUNT_COLUMN)
        score_sum = F.sum("score").alias("score")
        delta = deltas[0]
        iteration = 0
        residual = math.inf
        with eager_shuffle_cleanup(edges.sparkSession):
            while residual >= tolerance:
                if steps is not None and iteration >= steps:
                    raise RuntimeError(
                        f"scores did not converge in {steps} steps; up to {residual:.3g} is missing"
                    )
                outgoing = delta.join(degrees, ["kind", "host"]).withColumn(
                    "score", contribution
                )
                incoming = join_summary(arcs, outgoing, ["kind", "host"]).groupBy(
                    "kind", F.col("to").alias("host")
                )
                delta, metrics = materialize_with_metrics(
                    incoming.agg(score_sum), moving=F.sum("score")
                )
                deltas.append(delta)
                if len(deltas) == _MAX_WAVES:
                    deltas = [
                        materialize(
                            union_all(deltas).groupBy("kind", "host").agg(score_sum)
                        )
                    ]
                iteration, residual = iteration + 1, (
                    metrics["moving"] or 0
                ) * damping / (1 - damping)
    totals = (
        F.expr(f"sum(IF(kind = '{kind}', score, 0)) AS {kind}")
        for kind in ("trust", "distrust")
    )
    return union_all(deltas).groupBy("host").agg(*totals)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    edges: DataFrame | None = None,
    threshold: float = 0.5,
    key: str = "page_id",
    url: str = "url",
    **propagation_options: float,
) -> DataFrame:
    """Classify each page, returning ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The longest matching rule applies, and block rules win ties. Rules also seed the graph: a host's initial trust
    is the fraction of its pages that they allow, and its initial distrust is the fraction that they block.
    A page that matches no rule is blocked if its host's distrust exceeds its trust by more than ``threshold``.

    ``edges`` defaults to the links in the ``html`` column, and ``propagation_options`` is passed to
    ``propagate_trust``. A null or malformed URL has an empty host and is allowed. Duplicate rows are preserved,
    and empty input gives empty output.
    """
    host, path = F.col("host"), F.col("path")
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    dotted_host = F.concat(F.lit("."), host)
    matched_rule = first_match(
        [
            (dotted_host.endswith(f".{r.host}") & path.startswith(r.path), r.name)
            for r in ranked
        ]
    )
    verdicts = nested_literal(
        {rule.name: rule.verdict for rule in reversed(ranked)}, "map<string, string>"
    )
    rule_results = (
        pages.select(
            column(key).alias("page_id"),
            url_host(url).alias("host"),
            url_path(url).alias("path"),
        )
        .withColumn("rule", matched_rule.cast("string"))
        .withColumn("verdict", verdicts[F.col("rule")])
    )

    def fraction(verdict: str) -> Column:
        return F.count_if(F.col("verdict") == verdict) / F.count("*")

    seeds = materialize(
        rule_results.groupBy("host").agg(
            fraction(ALLOW).alias("trust"),
            fraction(BLOCK).alias("distrust"),
            F.count("*").alias(KEY_COUNT_COLUMN),
        )
    )
    scores = propagate_trust(
        host_edges(pages, url) if edges is None else edges, seeds, **propagation_options
    )
    hosts = (
        seeds.select("host", KEY_COUNT_COLUMN)
        .join(scores, "host", "left")
        .fillna(0.0, ["trust", "distrust"])
    )
    link_verdict = F.when(
        F.col("distrust") - F.col("trust") > threshold, BLOCK
    ).otherwise(ALLOW)
    return join_summary(rule_results, hosts, ["host"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", link_verdict).alias("verdict"),
        "trust",
        "distrust",
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
