"""Tests for URL filtering and trust propagation. All hosts and pages are synthetic."""

import numpy as np
import pytest

from tabulon import runtime
from tabulon.llm.jobs import URL_RULES
from tabulon.llm.urls import Rule, filter_urls, host_edges, propagate_trust
from tests.llm.texts import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows, to_pandas

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_links_html(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/x">more</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "HTTP://WWW.Example.NET/en/a?q=/de/#x",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("ftp://org/fr/://x", "org", "/fr/://x", "org/fr/", "allow"),
        ("http://É.planet/de/", "É.planet", "/de/", None, "allow"),
        ("http://lone.net?/", "lone.net", "", None, "allow"),
        (
            "http://a.net:80/" + "x" * 100_000,
            "a.net:80",
            "/" + "x" * 100_000,
            None,
            "allow",
        ),
        ("example.net/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        make_df(
            spark,
            [(page_id, case[0], None) for page_id, case in enumerate(cases)],
            PAGE_SCHEMA,
        )
    )
    assert [
        row[1:5] for row in collect_sorted_rows(filter_urls(pages_df, URL_RULES))
    ] == [case[1:] for case in cases]


def test_handles_tied_rules_duplicate_pages_and_empty_inputs(spark):
    pages_df = make_df(
        spark,
        [
            (1, "http://a.test/", ""),
            (1, "http://a.test/", ""),
            (None, "http://b.test/", ""),
        ],
        PAGE_SCHEMA,
    )
    verdicts_df = filter_urls(
        pages_df, [Rule("allow", "a.test"), Rule("block", "a.test")]
    )
    assert collect_sorted_rows(verdicts_df.select("page_id", "verdict")) == [
        (1, "block"),
        (1, "block"),
        (None, "allow"),
    ]
    assert (
        collect_sorted_rows(filter_urls(pages_df, []).select("rule", "verdict"))
        == [(None, "allow")] * 3
    )
    assert filter_urls(pages_df.limit(0), URL_RULES).count() == 0


def test_host_edges_include_only_valid_external_links(spark):
    html = (
        "<A class=x HREF='//B.test'><a href=http://c.test?x><a href='/local'><a href='http://a.test/self'>"
        "<!-- <a href='//comment.test'> --><script>\"<a href='//script.test'>\"</script>"
        "<abbr href='//abbr.test'><a data-href='//data.test'>"
        + "filler " * 100_000
        + make_links_html("b.test")
    )
    pages_df = make_df(
        spark, [(1, "http://a.test/", html), (2, None, html)], PAGE_SCHEMA
    )
    assert collect_sorted_rows(host_edges(pages_df)) == [
        ("a.test", "b.test"),
        ("a.test", "c.test"),
    ]


@pytest.mark.parametrize(
    "broadcast_values", [runtime.BROADCAST_VALUES, 0], ids=["broadcast", "shuffled"]
)
def test_scores_match_personalised_pagerank(spark, monkeypatch, broadcast_values):
    monkeypatch.setattr(runtime, "BROADCAST_VALUES", broadcast_values)
    rng = np.random.default_rng(0)
    links = (rng.random((30, 30)) < 0.1) & ~np.eye(30, dtype=bool)
    links[1:, 0] = True
    seed_scores = rng.random((30, 2)) * (rng.random((30, 2)) < 0.2)
    edges_df = make_df(spark, np.argwhere(links).tolist(), "source int, target int")
    seeds_df = make_df(
        spark,
        [(host, *host_scores) for host, host_scores in enumerate(seed_scores)],
        "host int, trust double, distrust double",
    )
    scores = to_pandas(propagate_trust(edges_df, seeds_df, damping=0.2, tolerance=1e-4))
    actual = scores.set_index("host").reindex(range(30)).fillna(0)
    for column, seed_vector, adjacency in (
        ("trust", seed_scores[:, 0], links),
        ("distrust", seed_scores[:, 1], links.T),
    ):
        transition_matrix = adjacency / np.maximum(
            adjacency.sum(axis=1, keepdims=True), 1
        )
        np.testing.assert_allclose(
            actual[column],
            np.linalg.solve(np.eye(30) - 0.2 * transition_matrix.T, seed_vector),
            atol=1e-4,
        )


def test_distrust_propagates_to_linking_hosts_and_is_offset_by_trust(spark):
    sites = {
        "spam": make_links_html("victim.test"),
        "scam": "",
        "victim": "",
        "doorway": make_links_html("spam.test"),
        "feeder": make_links_html("doorway.test"),
        "library": make_links_html("reporter.test"),
        "reporter": make_links_html("scam.test"),
    }
    pages_df = make_df(
        spark,
        [
            (page_id, f"http://{name}.test/", html)
            for page_id, (name, html) in enumerate(sites.items())
        ],
        PAGE_SCHEMA,
    )
    rules = [
        Rule("block", "spam.test"),
        Rule("block", "scam.test"),
        Rule("allow", "library.test"),
    ]
    blocked_df = filter_urls(pages_df, rules).where("verdict = 'block'").select("host")
    assert collect_sorted_rows(blocked_df) == [
        ("doorway.test",),
        ("feeder.test",),
        ("scam.test",),
        ("spam.test",),
    ]


def test_distrust_propagates_through_thousands_of_doorway_hosts(spark):
    doorway_hosts = [f"door{i}.test" for i in range(3_000)]
    sites = {
        "spam.test": "",
        "feeder.test": make_links_html(*doorway_hosts),
        **dict.fromkeys(doorway_hosts, make_links_html("spam.test")),
    }
    pages_df = make_df(
        spark,
        [
            (page_id, f"http://{host}/", html)
            for page_id, (host, html) in enumerate(sites.items())
        ],
        PAGE_SCHEMA,
    )
    blocked_df = filter_urls(pages_df, [Rule("block", "spam.test")]).where(
        "verdict = 'block'"
    )
    assert dict(
        collect_sorted_rows(blocked_df.select("host", "distrust"))
    ) == pytest.approx({"feeder.test": 0.85**2, "spam.test": 1})


def make_ring_graph(spark):
    edges_df = make_df(spark, [(0, 1), (1, 2), (2, 0)], "source int, target int")
    return edges_df, make_df(
        spark, [(0, 1.0, 0.0)], "host int, trust double, distrust double"
    )


def test_scores_converge_on_cyclic_graph_with_defaults(spark):
    scores = to_pandas(propagate_trust(*make_ring_graph(spark)), "host")
    assert np.abs(scores.trust - 0.85 ** np.arange(3) / (1 - 0.85**3)).sum() < 1e-3


def test_propagation_raises_on_non_convergence_or_invalid_damping(spark):
    with pytest.raises(RuntimeError, match="did not converge in 2 steps"):
        propagate_trust(*make_ring_graph(spark), steps=2)
    with pytest.raises(ValueError, match="damping"):
        propagate_trust(*make_ring_graph(spark), damping=1)
