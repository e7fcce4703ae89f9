from itertools import product

import numpy as np
import pytest

from tabulon.llm import vector_search
from tabulon.llm.multiprobe import (
    HashFamily,
    HashTables,
    euclidean_distances,
    perturbation_order,
)
from tabulon.llm.vector_search import VectorSearch
from tests.llm.texts import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows, to_pandas

SCHEMA = "vec_id bigint, embedding array<float>"


def clustered(num_rows: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 32))[rng.integers(0, 60, num_rows)]
    return (
        (centroids + spread * rng.normal(size=(num_rows, 32)))
        .astype(np.float32)
        .astype(float)
    )


def test_probes_are_ordered_by_simulated_cost():
    boundary_distances = np.sort(
        np.random.default_rng(0).uniform(0, 0.5, (400_000, 3)), axis=1
    )
    mean_squared_distances = np.mean(
        np.hstack([boundary_distances, 1 - boundary_distances[:, ::-1]]) ** 2, axis=0
    )
    order = perturbation_order(3, 100)
    assert (
        len(np.unique(order, axis=0)) == len(order) == 27
        and not (order & order[:, ::-1]).any()
    )
    assert (np.diff(order @ mean_squared_distances) > -0.002).all()


def test_probes_cover_query_bucket_and_adjacent_buckets():
    random_family = HashFamily.draw(2, tables=1, functions=2, probes=9, seed=0)
    family = HashFamily(
        np.eye(2)[:, None],
        np.zeros((1, 2)),
        random_family.weights,
        random_family.perturbations,
    )
    query = np.array([[0.1, -3.3]])
    probes = family.probes(query)[0, 0]
    assert list(probes[:3]) == list(
        family.keys(query + [[0, 0], [-1, 0], [0, 1]])[:, 0]
    )
    assert set(probes) == set(
        family.keys(query + list(product((-1, 0, 1), repeat=2)))[:, 0]
    )


def test_clustered_vectors_yield_few_candidates():
    vectors = clustered(3_000, 0.2)
    neighbour_indices = [
        np.argsort(euclidean_distances(vectors, query))[10] for query in vectors[:200]
    ]
    family = HashFamily.draw(32, 24, 16, 48, seed=0).tuned(
        vectors[:200], vectors[neighbour_indices], 0.97
    )
    tables = HashTables(family, vectors)
    assert (
        np.mean(
            [len(tables.candidates(probes)) for probes in family.probes(vectors[:50])]
        )
        < 150
    )


@pytest.mark.parametrize("spread", [0.2, 100.0], ids=["clustered", "diffuse"])
def test_recall_against_brute_force_over_many_shards_and_blocks(
    spark, monkeypatch, spread
):
    monkeypatch.setattr(vector_search, "_MOST_ROWS_PER_TASK", 150)
    points = clustered(4_000, spread)
    points[::3] = points[0]
    vectors_df = with_conflicting_columns(
        make_df(spark, enumerate(points.tolist()), SCHEMA)
    )
    result = to_pandas(
        VectorSearch().nearest(vectors_df, vectors_df.where("vec_id % 20 = 0")), "rank"
    )
    hits = 0
    for query_id, neighbours in result.groupby("query_id"):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = np.inf
        hits += len({*np.argsort(distances, kind="stable")[:10]} & {*neighbours.vec_id})
        np.testing.assert_allclose(
            neighbours.score, distances[neighbours.vec_id], rtol=1e-14
        )
        assert list(neighbours["rank"]) == list(range(1, 11))
        assert list(zip(neighbours.score, neighbours.vec_id)) == sorted(
            zip(neighbours.score, neighbours.vec_id)
        )
    assert hits >= 0.9 * 10 * 200


def test_search_handles_invalid_vectors_ties_and_fewer_than_k_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, np.nan], [np.inf, 1], [1, 1, 1]]
    rows = [
        (0, [1, 1]),
        (3, [1, 2]),
        *[(2, [2, 1])] * 2,
        (2, [1, 5]),
        (1, [1, 1]),
        (4, [2.0**100, 1]),
        (None, [1, 1]),
    ]
    vectors_df = make_df(spark, [*rows, *enumerate(invalid_vectors, 10)], SCHEMA)
    search = VectorSearch()
    queries_df = vectors_df.where("vec_id = 0 OR vec_id >= 10")
    assert collect_sorted_rows(search.nearest(vectors_df, queries_df)) == [
        (0, 1, 1, 0),
        (0, 2, 2, 1),
        (0, 3, 3, 1),
        (0, 4, 4, 2.0**100),
    ]
    assert search.measure_recall(vectors_df, queries_df) == 1
    assert (
        search.nearest(vectors_df.limit(0), queries_df).count()
        == search.nearest(vectors_df, queries_df.limit(0)).count()
        == 0
    )
