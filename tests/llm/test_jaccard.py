import random
from itertools import combinations

import pytest

from tabulon import runtime
from tabulon.llm import linking
from tabulon.llm.jaccard import find_optimal_boundary, jaccard_join
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    replace_words,
    generate_text,
)
from tests.support import make_df, collect_sorted_rows


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def brute_force_jaccard_clusters(texts, threshold_percent=80, width=5):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in enumerate(texts)}
    labels = brute_force_components(
        shingle_sets, lambda a, b: 100 * len(a & b) >= threshold_percent * len(a | b)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    ]


def corpus() -> list[str | None]:
    """Build texts with similarities above, below and exactly at the threshold, plus transitive chains and shared passages."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One TWO",
        "one\ttwo\n",
        "one two three",
        "É",
        "é",
    ]
    for group, num_words in enumerate([9, 14, 30, 60, 61, 200, 1_500]):
        texts += [
            replace_words(
                generate_text("aa", num_words, group),
                variant * num_words // 250,
                50 * group + variant,
            )
            for variant in range(12)
        ]
    chain_words = generate_text("bb", 400, 0).split()
    shared_passage = generate_text("cc", 60, 0)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{generate_text('cc', prefix_length, prefix_length)} {shared_passage}"
        for prefix_length in range(1, 40)
    ]
    texts += [
        " ".join(f"w{i}" for i in range(num_words))
        for num_words in (8, 9, 11, 44, 54, 68)
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_components_match_brute_force(spark):
    texts = corpus()
    assert collect_sorted_rows(
        jaccard_join(documents(spark, texts)).components()
    ) == brute_force_jaccard_clusters(texts)


@pytest.mark.parametrize(
    "boundary",
    [None, 0, 56, 300],
    ids=["by cost", "all heavy", "inside a group", "most light"],
)
def test_finds_all_links_for_any_boundary(spark, boundary):
    shingle_sets = [shingles(text, 5) for text in corpus()]
    members = [
        (doc_id, shingle_sets.index(shingle_set))
        for doc_id, shingle_set in enumerate(shingle_sets)
        if shingle_set
    ]
    pairs = combinations(
        sorted({representative_id for _, representative_id in members}), 2
    )
    similarities = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    ]
    join = jaccard_join(documents(spark, corpus()), boundary=boundary)
    assert collect_sorted_rows(join.members()) == members
    assert collect_sorted_rows(join.links()) == [
        link for link in similarities if link[2] >= 0.8
    ]


def test_dense_overlaps_with_broadcast_disabled_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_VALUES", 0)
    monkeypatch.setattr(linking, "_BLOCK", 16)
    rng = random.Random(1)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrstuvwx", rng.randint(1, 12)))
        for _ in range(500)
    ]
    assert collect_sorted_rows(
        jaccard_join(documents(spark, texts), 65, 1).components()
    ) == brute_force_jaccard_clusters(texts, 65, 1)


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    comparison_counts = []
    original_verified = linking._verified

    def verified_spy(candidates_df, *args):
        comparison_counts.append(candidates_df.select("a", "b").distinct().count())
        return original_verified(candidates_df, *args)

    monkeypatch.setattr(linking, "_verified", verified_spy)
    texts = [
        replace_words(generate_text("aa", 300, 0), 2, seed) for seed in range(2_000)
    ] + [generate_text("bb", 50, 0)] * 1_000
    component_sizes = collect_sorted_rows(
        jaccard_join(documents(spark, texts))
        .components()
        .groupBy("component_id")
        .count()
    )
    assert (
        component_sizes == [(0, 2_000), (2_000, 1_000)]
        and sum(comparison_counts) < 5 * 2_000
    )


def test_near_duplicate_postings_do_not_exceed_shingle_count(spark):
    texts = [replace_words(generate_text("aa", 300, 0), 2, seed) for seed in range(200)]
    join = jaccard_join(documents(spark, texts))
    assert join.postings.count() <= sum(len(shingles(text, 5)) for text in texts)
    assert collect_sorted_rows(join.components()) == brute_force_jaccard_clusters(texts)


def test_handles_long_texts_edge_case_keys_and_empty_input(spark):
    long_text = generate_text("aa", 150_000, 0)
    changed_suffix_text = " ".join(
        [*long_text.split()[:120_000], generate_text("bb", 30_000, 0)]
    )
    rows = [
        (2**62, long_text),
        (-5, replace_words(long_text, 100, 1)),
        (1, changed_suffix_text),
        (None, long_text),
        (7, "a b"),
        (7, "a b"),
        (8, "A B"),
    ]
    docs_df = make_df(spark, rows, "doc_id bigint, text string")
    components_df = jaccard_join(docs_df).components().drop("n_shingles")
    assert collect_sorted_rows(components_df) == [
        (-5, -5),
        (1, 1),
        (7, 7),
        (8, 7),
        (2**62, -5),
    ]
    assert jaccard_join(docs_df.limit(0)).components().count() == 0


def test_optimal_boundary_grows_with_posting_list_length(spark):
    def compute_boundary(doc_frequency: int) -> int:
        rows = [
            (size, [{"holders": doc_frequency}] * (size // 5 + 2))
            for size in (5, 50, 500)
        ]
        return find_optimal_boundary(
            make_df(spark, rows, "size bigint, prefix array<struct<holders: bigint>>")
        )

    assert [compute_boundary(doc_frequency) for doc_frequency in (1, 2, 20, 200)] == [
        0,
        5,
        50,
        500,
    ]


@pytest.mark.parametrize(
    "texts",
    [corpus() + corpus()[:60], [None, "", "alone"], []],
    ids=["groups", "apart", "none"],
)
def test_link_counts_match_brute_force(spark, texts):
    shingle_sets = [shingles(text, 5) for text in texts]
    link_counts = [
        sum(5 * len(a & b) >= 4 * len(a | b) for b in shingle_sets) - 1 if a else 0
        for a in shingle_sets
    ]
    expected = [
        (*row, count)
        for row, count in zip(brute_force_jaccard_clusters(texts), link_counts)
    ]
    assert (
        collect_sorted_rows(jaccard_join(documents(spark, texts)).link_counts())
        == expected
    )
