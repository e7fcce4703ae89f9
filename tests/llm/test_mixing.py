import random
from itertools import accumulate, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabulon.llm.flow import allocate_capped_shares, solve_min_cost_flow
from tabulon.llm.jobs import cycling_weights
from tabulon.llm.mixing import mix_sources, order_for_cuts
from tests.llm.texts import with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_sorted_rows, to_pandas

PATTERNS = [("a",), ("a", "b"), ("b", "c"), ("c",)]


def test_redistributes_excess_until_all_shares_are_within_caps():
    shares = allocate_capped_shares(
        100, {"a": 1, "b": 2, "c": 3, "d": 0}, {"a": 500, "b": 45, "c": 10, "d": 500}
    )
    assert shares == {"a": 45, "b": 45, "c": 10, "d": 0}
    assert allocate_capped_shares(100, {"a": 1}, {"a": 30}) == {"a": 30}


@settings(deadline=None, database=None, max_examples=40)
@given(st.tuples(*[st.sampled_from([8, 16])] * 4), st.tuples(*[st.integers(0, 22)] * 3))
def test_solver_finds_max_flow_at_min_cost(sizes, quotas):
    def compute_objective(flows):
        cost = sum(
            unit * 8 // size for size, flow in zip(sizes, flows) for unit in range(flow)
        )
        return -sum(flows), cost

    def iter_feasible_flows():
        a, b, c = quotas
        for ab_a, ab_b, bc_c in product(range(a + 1), range(b + 1), range(c + 1)):
            if ab_a + ab_b <= sizes[1] and bc_c <= sizes[2]:
                yield min(a - ab_a, sizes[0]), ab_a + ab_b, min(
                    bc_c + b - ab_b, sizes[2]
                ), min(c - bc_c, sizes[3])

    allocations = solve_min_cost_flow(
        dict(zip(PATTERNS, sizes)), dict(zip("abc", quotas)), max_epochs=1
    )
    assert all(
        flow >= 0 for allocation in allocations.values() for flow in allocation.values()
    )
    assert all(
        sum(allocation.get(source, 0) for allocation in allocations.values()) <= quota
        for source, quota in zip("abc", quotas)
    )
    assert compute_objective(
        [sum(allocation.values()) for allocation in allocations.values()]
    ) == min(map(compute_objective, iter_feasible_flows()))


@pytest.mark.usefixtures("many_partitions")
def test_overlapping_sources_meet_targets_with_minimal_repetition(spark):
    memberships = [["web"]] * 6 + [
        ["web", "news"],
        ["news", "web", "web"],
        ["code"],
        [],
    ]
    rows = [
        (doc_id, memberships[doc_id % 10], 1 + doc_id % 19) for doc_id in range(3_000)
    ]
    docs_df = make_df(spark, rows, "doc_id bigint, source array<string>, tokens int")
    weights = {"web": 3, "news": 4, "code": 2, None: 1}
    mix = mix_sources(with_conflicting_columns(docs_df), weights, size=F.col("tokens"))

    credits = (
        mix.documents.select("size", F.inline("credits"))
        .groupBy("source")
        .agg(F.expr("sum(size * copies)"))
    )
    total_tokens = sum(tokens for *_, tokens in rows)
    assert dict(collect_sorted_rows(credits)) == {
        source: pytest.approx(total_tokens * weight / 10, abs=10)
        for source, weight in weights.items()
    }
    mixed_docs = to_pandas(mix.documents)
    assert mixed_docs.groupby(
        mixed_docs.sources.map(lambda sources: str(list(sources)))
    ).copies.max().to_dict() == {
        "['code']": pytest.approx(2, abs=1),
        "['news', 'web']": pytest.approx(2, abs=1),
        "['web']": 1,
        "[None]": pytest.approx(1, abs=1),
    }
    assert not any(
        credit["copies"]
        for credits in mixed_docs.credits
        if len(credits) == 2
        for credit in credits[1:]
    )
    repartitioned_mix, reseeded_mix = (
        mix_sources(docs_df.repartition(7), weights, seed=seed, size=F.col("tokens"))
        for seed in (0, 1)
    )
    assert_same_rows(
        repartitioned_mix.documents.select("doc_id", "copies"),
        mix.documents.select("doc_id", "copies"),
    )
    assert collect_sorted_rows(
        reseeded_mix.documents.select("doc_id", "copies")
    ) != collect_sorted_rows(mix.documents.select("doc_id", "copies"))


def test_handles_caps_nulls_duplicates_and_long_texts(spark):
    rows = [
        (1, "a", "w " * 100_000),
        *[(2, "b", "x y")] * 2,
        (None, None, "z"),
        (3, "c", None),
        (4, "c", " "),
    ]
    docs_df = make_df(spark, rows, "doc_id bigint, source string, text string")
    mix = mix_sources(docs_df, cycling_weights)
    assert collect_sorted_rows(mix.sources) == [
        ("a", 100_000, 99_990, 99_990),
        ("b", 4, 12, 12),
        ("c", 0, 0, 0),
        (None, 1, 3, 3),
    ]
    assert collect_sorted_rows(mix.documents.select("doc_id", "taken")) == [
        (1, 100_000),
        (2, 6),
        (2, 6),
        (3, 0),
        (4, 0),
        (None, 3),
    ]
    empty_mix = mix_sources(docs_df.limit(0), cycling_weights)
    assert empty_mix.documents.count() == empty_mix.sources.count() == 0
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs_df, {"a": -1})


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 60), max_size=8), st.integers(-5, 300))
def test_ordering_minimises_distance_from_prefix_sum_to_cut(sizes, cut):
    order = order_for_cuts(sizes, [cut])
    assert sorted(order) == list(range(len(sizes)))
    prefix_sums = accumulate((sizes[i] for i in order), initial=0)
    subset_sums = map(sum, product(*((0, size) for size in sizes)))
    assert min(abs(prefix_sum - cut) for prefix_sum in prefix_sums) == min(
        abs(subset_sum - cut) for subset_sum in subset_sums
    )


def test_ordering_handles_multiple_cuts_and_large_sizes():
    sizes = [size << 40 for size in (9, 1, 4, 2)]
    assert order_for_cuts(sizes, [7 << 40, 3 << 40, 99 << 40]) == [1, 3, 2, 0]


@pytest.mark.usefixtures("many_partitions")
def test_sources_get_exact_allocation_with_skewed_document_sizes(spark):
    rng = random.Random(0)
    sources = [
        source
        for source, count in {"few": 40, "some": 65, "many": 700}.items()
        for _ in range(count)
    ]
    rows = [
        (doc_id, source, int(rng.lognormvariate(5, 1.2)))
        for doc_id, source in enumerate(sources)
    ]
    docs_df = make_df(spark, rows, "doc_id bigint, source string, tokens int")
    mix = mix_sources(docs_df, {"few": 1, "some": 2, "many": 9}, size=F.col("tokens"))
    docs_by_source = (
        to_pandas(mix.documents, "doc_id").assign(source=sources).groupby("source")
    )
    assert docs_by_source.taken.sum().to_dict() == dict(
        collect_sorted_rows(mix.sources.select("source", "routed"))
    )
    assert (docs_by_source.copies.max() - docs_by_source.copies.min()).max() == 1
