"""Tests for nearest-neighbour search against brute-force pairwise distances."""

import math
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallymill.llm import neighbours, queries
from tallymill.llm.neighbours import Coder, Shard, nearest_neighbours
from tests.llm.support import table
from tests.support import to_multiset, records


def create_vectors_df(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<double>")


def find_exact_neighbours(points: dict, query_ids, k: int = 10) -> dict[tuple, tuple]:
    """Map (query ID, neighbour ID) to (rank, distance) for each query's k nearest neighbours."""
    nearest = {}
    for query_id in query_ids:
        candidates = sorted(
            (math.dist(points[query_id], p), n)
            for n, p in points.items()
            if n != query_id
        )
        nearest |= {
            (query_id, n): (rank, d)
            for rank, (d, n) in enumerate(candidates[:k], start=1)
        }
    return nearest


def test_probing_retrieves_every_code_within_the_radius():
    points = np.random.default_rng(0).normal(size=(2000, 6))
    coder = Coder.learn(points, substrings=4, substring_bits=8)
    codes = coder.encode(points)
    shard = Shard(coder, np.arange(2000), points, codes)
    retrieved = set()
    hamming_distances = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    for flips in range(3):
        retrieved.update(shard.probe(codes[0], flips))
        assert set(np.flatnonzero(hamming_distances < 4 * (flips + 1))) <= retrieved
    assert len(retrieved) < 2000


@pytest.fixture
def search():
    """Return a function that finds the neighbours of a given slice of 2,000 random vectors."""
    ids = np.arange(2000)
    points = np.random.default_rng(4).normal(size=(2000, 64))
    points[:40:2] = points[0] + points[:40:2] / 10
    coder = Coder.learn(points, substrings=10, substring_bits=12)
    codes = coder.encode(points)
    shard = Shard(coder, ids, points, codes)
    return lambda batch, caution: shard.nearest(
        ids[batch], points[batch], codes[batch], 10, caution
    )


def test_batched_queries_share_probes_and_bound_comparisons_and_sorting(
    search, monkeypatch
):
    monkeypatch.setattr(
        neighbours, "ranges", ranges_spy := Mock(wraps=neighbours.ranges)
    )
    monkeypatch.setattr(
        np, "bitwise_count", bit_count_spy := Mock(wraps=np.bitwise_count)
    )
    monkeypatch.setattr(np, "lexsort", lexsort_spy := Mock(wraps=np.lexsort))
    search(slice(100, 130), caution=2)
    assert 0 < ranges_spy.call_count <= 13
    assert (
        0
        < sum(call.args[0].size for call in bit_count_spy.call_args_list)
        <= 30 * 2000 * 10
    )
    assert (
        0 < sum(len(call.args[0][0]) for call in lexsort_spy.call_args_list) <= 30 * 100
    )


@pytest.mark.parametrize("caution", [-2, 0, 2])
def test_batched_search_matches_individual_queries(search, caution):
    individual_results = [search(slice(n, n + 1), caution)[0] for n in range(30)]
    assert np.array_equal(search(slice(30), caution), individual_results)


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize("rows_per_id", [1, 3])
@pytest.mark.parametrize(
    ("offset", "scale"), [(0, 0.1), (1e8, 1), (0, 1e-162), (10, 1e153)]
)
def test_rounding_errors_and_duplicate_ids_do_not_drop_neighbours(
    rows_per_id, offset, scale
):
    ids = np.arange(900) // rows_per_id
    points = np.random.default_rng(5).integers(0, 4, (900, 6))[ids] + float(offset)
    coder = Coder.learn(points, substrings=4, substring_bits=8)
    codes = coder.encode(points)
    points = points * scale
    distances = np.linalg.norm(points - points[0], axis=1)
    expected = sorted({(distance, n) for distance, n in zip(distances, ids) if n != 0})[
        :10
    ]
    [actual] = Shard(coder, ids, points, codes).nearest(
        ids[:1], points[:1], codes[:1], 10, math.inf
    )
    assert [(distance, n) for n, distance in zip(*actual)] == expected


def test_learned_rotation_aligns_clusters_with_hypercube_vertices():
    rng = np.random.default_rng(1)
    points = rng.choice([-1, 1], (4000, 2)) @ np.linalg.qr(rng.normal(size=(2, 2))).Q
    points = np.vstack((points, -points))
    rotated = points @ Coder.learn(points, substrings=1, substring_bits=2).directions
    assert np.abs(rotated) == pytest.approx(1, abs=0.05)


def test_exhaustive_search_is_exact_with_duplicate_vectors(spark):
    grid = np.random.default_rng(2).integers(1, 6, (300, 4)).astype(float)
    grid[::3] = 2
    points = dict(enumerate(grid.tolist()))
    query_ids = range(0, 300, 4)
    vectors_df = create_vectors_df(spark, points.items())
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 4 = 0"), caution=math.inf, shard_rows=50
    )
    expected = {
        (*pair, rank): 1
        for pair, (rank, _) in find_exact_neighbours(points, query_ids).items()
    }
    assert to_multiset(result_df, "query_id", "vec_id", "rank") == expected


def test_recall_stays_high_for_widely_varying_vector_norms(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 32)) * rng.lognormal(size=(3000, 1)) + 5
    points = dict(enumerate(vectors.tolist()))
    vectors_df = create_vectors_df(spark, points.items())
    actual = to_multiset(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 50 = 0")),
        "query_id",
        "vec_id",
    )
    expected = find_exact_neighbours(points, range(0, 3000, 50))
    assert len(actual.keys() & expected.keys()) / len(expected) >= 0.95


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (2, [1.0, 3.0]),
        (3, [1.0, 9.0]),
        (3, [1.0, 4.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, start=10)]
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3)")
    )
    assert sorted(to_multiset(result_df).elements()) == [(1, 1, 2, 3.0), (1, 2, 3, 4.0)]

    empty_df = create_vectors_df(spark, [])
    for empty_result_df in (
        nearest_neighbours(empty_df, vectors_df),
        nearest_neighbours(vectors_df, empty_df),
    ):
        assert empty_result_df.isEmpty() and empty_result_df.dtypes == result_df.dtypes


def test_vectors_are_stored_without_dictionary_encoding(spark):
    vectors_df = create_vectors_df(spark, [(n, [1.0, 2.0] * 8) for n in range(200)])
    result_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id = 0"))
    files = [
        file
        for file in map(pq.read_metadata, result_df.inputFiles())
        if file.num_rows > 1
    ]
    assert files and not any(
        file.row_group(0).column(1).has_dictionary_page for file in files
    )
    assert spark.conf.get("parquet.enable.dictionary", None) is None


def test_query_has_high_recall_and_exact_distances(spark, large_data):
    points = {row["vec_id"]: row["embedding"] for row in large_data.table("embeddings")}
    expected = find_exact_neighbours(points, [n for n in points if n % 100 == 0])
    actual = records(queries.nearest_embeddings(spark, large_data.folder))
    assert len(actual) == len(expected)
    assert sum(
        (row["query_id"], row["vec_id"]) in expected for row in actual
    ) >= 0.95 * len(actual)
    for row in actual:
        distance = math.dist(points[row["query_id"]], points[row["vec_id"]])
        assert row["score"] == pytest.approx(distance, rel=1e-12)
