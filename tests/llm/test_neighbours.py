"""Test cross-polytope LSH search against exact nearest-neighbour search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tallyfold.llm import neighbours
from tallyfold.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from tallyfold.llm.neighbours import nearest_neighbours
from tallyfold.llm.queries import embedding_neighbours
from tallyfold.sources.tables import create_summary_df
from tests.llm.support import read_column_by_key
from tests.support import assert_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force(vectors, query_ids, k=10):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - vectors[query_id], axis=1)
        top_k = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != query_id
        ][:k]
        yield from (
            (query_id, rank, int(ids[i]), float(distances[i]))
            for rank, i in enumerate(top_k, 1)
        )


def recall(result_df, vectors, query_ids):
    """Validate the result's distances and ranks, then return recall@10."""
    hits_by_query = defaultdict(list)
    for query_id, rank, neighbour_id, score in sorted(result_df.collect()):
        hits_by_query[query_id].append((score, neighbour_id))
        assert rank == len(hits_by_query[query_id]) and neighbour_id != query_id
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[neighbour_id]), rel=1e-12
        )
    assert hits_by_query.keys() == set(query_ids)
    assert all(
        len(hits) == 10 and hits == sorted(set(hits)) for hits in hits_by_query.values()
    )
    pairs = {
        (query_id, neighbour_id)
        for query_id, hits in hits_by_query.items()
        for _, neighbour_id in hits
    }
    expected = brute_force(vectors, query_ids)
    return np.mean(
        [(query_id, neighbour_id) in pairs for query_id, _, neighbour_id, _ in expected]
    )


def test_fast_transform_matches_hadamard_matrix():
    expected = [[(-1) ** (i & j).bit_count() / 4 for j in range(16)] for i in range(16)]
    assert hadamard_transform(np.eye(16)) == pytest.approx(np.array(expected))


def test_probe_sequence_has_stable_order_and_covers_all_buckets():
    vectors = np.random.default_rng(0).normal(size=(50, 5))
    lsh = CrossPolytopeHash(vectors, buckets=100, tables=2, seed=0)
    all_probes = lsh.probe(vectors, lsh.buckets)
    assert len(lsh.axes) == 2 and len(np.unique(all_probes[0])) == 2 * lsh.buckets
    for num_probes in (1, 7):
        assert (lsh.probe(vectors, num_probes) == all_probes[:, :, :num_probes]).all()


def test_recall_holds_out_of_sample_with_varying_norms_and_skew(spark):
    rng = np.random.default_rng(1)
    matrix = 50 + rng.normal(size=(3_000, 24)) * rng.lognormal(0, 0.5, (3_000, 1))
    matrix[:1_000] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_summary_df(spark, vectors.items(), VECTOR_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 5 = 0 AND vec_id > 950")
    result_df = nearest_neighbours(vectors_df, queries_df, tile_rows=300)
    assert recall(result_df, vectors, range(955, 3_000, 5)) >= 0.9
    assert_rows(result_df.filter("query_id = 955"), brute_force(vectors, [955]))


def test_index_caps_duplicate_vectors_without_changing_results(spark, monkeypatch):
    vectors = {key: [1.0 + key % 2, 2.0] for key in range(4_000)} | {4_000: [1.25, 2.0]}
    vectors_df = create_summary_df(
        spark, [*vectors.items(), *[(0, vectors[0])] * 20], VECTOR_SCHEMA
    )
    original_search = neighbours._search
    index_sizes = []

    def search_spy(index_df, *args):
        index_sizes.append(index_df.count())
        return original_search(index_df, *args)

    monkeypatch.setattr(neighbours, "_search", search_spy)
    query_ids = [0, 1, 20, 22, 3_999, 4_000]
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter(vectors_df.vec_id.isin(query_ids))
    )
    assert_rows(result_df, brute_force(vectors, query_ids))
    assert index_sizes == [2 * 11 + 1]


def test_ignores_invalid_vectors_and_finds_all_neighbours_in_small_inputs(spark):
    valid = {
        1: [1.0, 0.0],
        2: [0.0, 1.0],
        3: [0.0, -1.0],
        4: [1.0, 0.0],
        5: [-3e30, 1e-30],
    }
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    rows = [*valid.items(), (2, valid[2]), (None, valid[1]), *enumerate(invalid, 6)]
    vectors_df = create_summary_df(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 id", "2 vector", "3 score"
    )
    assert_rows(nearest_neighbours(vectors_df, vectors_df), brute_force(valid, valid))
    for small_df in (vectors_df.limit(0), vectors_df.filter("vec_id = 1")):
        assert_rows(nearest_neighbours(small_df, small_df), [])


def test_probing_continues_until_k_neighbours_are_found(spark):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(200, 8)).tolist()))
    vectors_df = create_summary_df(spark, vectors.items(), VECTOR_SCHEMA)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 20"), k=30, tables=1, recall=0.01
    )
    assert_rows(
        result_df.groupBy("query_id").count(),
        [(query_id, 30) for query_id in range(20)],
    )


def test_query_meets_recall_target(spark, sample_dir):
    vectors = read_column_by_key(sample_dir, "embeddings", "vec_id", "embedding")
    query_ids = [key for key in vectors if key % 100 == 0]
    assert recall(embedding_neighbours(spark, sample_dir), vectors, query_ids) >= 0.9
