"""Tests for the permutation index, validated against brute-force inner product search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import neighbours
from creditloom.llm.neighbours import (
    PermutationIndex,
    build_index,
    measure_recall,
    search,
)
from creditloom.llm.pivot_regions import PivotRegions
from tests.comparison import rows
from tests.samples import make_df

VECTORS_SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, score STRING, shard STRING"


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(0)
    signatures = np.array([rng.permutation(12)[:5] for _ in range(30)])
    positions = np.full((30, 12), 5)
    np.put_along_axis(positions, signatures, np.arange(5), axis=1)
    distances = neighbours._InvertedIndex(signatures, 12).footrule(signatures[0])
    np.testing.assert_allclose(
        distances * 5 * 6, np.abs(positions - positions[0]).sum(axis=1)
    )


@pytest.mark.parametrize("shape", ["unit", "uneven norms", "one tight cluster"])
def test_recall_and_exact_scores(spark, shape):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(6_000, 48))
    if shape == "one tight cluster":
        points[::3] = points[0] + 0.01 * points[::3]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    if shape == "uneven norms":
        points *= rng.lognormal(size=(len(points), 1))
    points = points.astype(np.float32).astype(float)
    products = points[::100] @ points.T
    products[np.arange(60), np.arange(0, 6_000, 100)] = -np.inf
    expected = [
        (100 * n, vec_id)
        for n, row in enumerate(products)
        for vec_id in np.argsort(-row)[:10]
    ]

    vectors = make_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    index = build_index(vectors, fit_rows=500, shard_rows=4_000)
    queries = vectors.where("vec_id % 100 = 0")
    result_df = search(index, queries, 10, block_queries=25)
    assert index.rows.count() == 6_000 and index.shards == 2
    result_pdf = result_df.toPandas().sort_values(["query_id", "rank"])
    recall = len(
        set(expected) & set(zip(result_pdf.query_id, result_pdf.vec_id))
    ) / len(expected)
    assert recall >= 0.9 and measure_recall(index, queries, 10) == pytest.approx(recall)
    assert result_pdf["rank"].tolist() == list(range(1, 11)) * 60
    assert result_pdf.groupby("query_id").score.is_monotonic_decreasing.all()
    np.testing.assert_allclose(
        result_pdf.score, products[result_pdf.query_id // 100, result_pdf.vec_id], 1e-12
    )


@pytest.mark.parametrize("spread", [0, 0.001, 0.2])
def test_recall_with_large_duplicate_and_near_duplicate_groups(spread):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(16_000, 64))
    for group in rng.permutation(16_000)[:6_000].reshape(4, 1_500):
        points[group] = points[group[0]] + spread * points[group]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points = points.astype(np.float32).astype(float)
    products = np.einsum("qj,ij->qi", points[::40], points)
    products[np.arange(400), np.arange(0, 16_000, 40)] = -np.inf
    expected = np.argsort(-products, kind="stable")[:, :20]

    pivots = neighbours._sample_pivots(points[: neighbours.FIT_ROWS], neighbours.PIVOTS)
    signature_length = neighbours.SIGNATURE_PIVOTS
    signatures = [
        row.tobytes()
        for row in neighbours._find_nearest_pivots(points, pivots, signature_length)
    ]
    shard = pa.table(
        {"vec_id": range(16_000), "embedding": list(points), "signature": signatures}
    )
    first_round_size = neighbours.FIRST_ROUND * 20 + neighbours.FIRST_ROUND_EXTRA
    result = neighbours._search_shard(
        shard[::40], shard, pivots, signature_length, 20, first_round_size
    )
    recalls = [
        np.isin(*pair).mean() for pair in zip(expected, result["vec_ids"].to_pylist())
    ]
    assert np.mean(recalls) >= 0.98 and min(recalls) >= 0.5


def test_returns_k_results_when_all_vectors_duplicate_the_query(spark):
    vectors = make_df(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(100)], VECTORS_SCHEMA
    )
    result_df = search(build_index(vectors), vectors.where("vec_id = 0"), 25)
    assert rows(result_df.select("rank", "vec_id")) == [(n, n) for n in range(1, 26)]


def test_small_cells_share_a_shard_and_large_cells_are_split():
    cell_stats = pa.table(
        {"cell": [9, 0, 2, 5, 7], "rows": [1, 4, 6, 35, 3], "norm": [1.0] * 5}
    )
    regions = PivotRegions.of(cell_stats, shard_rows=10)
    assert regions.of_cells().tolist() == [
        0,
        0,
        1,
        2,
        2,
    ] and regions.shards.tolist() == [1, 4, 1]


@pytest.mark.parametrize(
    ("shape", "most_visited"),
    [("clusters", 0.3), ("one long cluster", 0.5), ("even", 1)],
)
def test_query_routing_prunes_regions_and_preserves_recall(
    spark, monkeypatch, shape, most_visited
):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(8_000, 48))
    cluster_ids = rng.integers(100, size=8_000)
    if shape != "even":
        points = rng.normal(size=(100, 48))[cluster_ids] + 0.3 * points
    if shape == "one long cluster":
        points[cluster_ids == 0] *= 100
    points = points.astype(np.float32).astype(float)
    products = points[::100] @ points.T
    products[np.arange(80), np.arange(0, 8_000, 100)] = -np.inf
    expected = {
        (100 * n, vec_id)
        for n, row in enumerate(products)
        for vec_id in np.argsort(-row)[:3]
    }

    region_counts = []
    original_visit = neighbours._visit

    def spy_visit(index, routed_df, *args):
        region_counts.extend(len(row.regions) for row in routed_df.collect())
        return original_visit(index, routed_df, *args)

    monkeypatch.setattr(neighbours, "_visit", spy_visit)
    vectors = make_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    index = build_index(vectors, shard_rows=100)
    actual = rows(
        search(index, vectors.where("vec_id % 100 = 0"), 3).select("query_id", "vec_id")
    )
    assert len(set(actual)) == len(actual) == len(expected) and len(
        expected & set(actual)
    ) >= 0.9 * len(expected)
    assert sum(region_counts) <= most_visited * 80 * len(index.regions.starts)


def test_many_ties_are_broken_by_smallest_id(spark):
    vectors = make_df(
        spark,
        [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(900, 0, -1)],
        VECTORS_SCHEMA,
    )
    result_df = search(build_index(vectors), vectors.where("vec_id = 2"), 3)
    assert rows(result_df.select("rank", "vec_id")) == [(1, 1), (2, 3), (3, 4)]


def test_skips_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-1.0, 0.0]),
        (2, [-3.0, 0.0]),
        (3, [4.0]),
    ]
    vectors = make_df(
        spark,
        [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_embeddings, start=10)],
        VECTORS_SCHEMA,
    )
    assert rows(
        search(build_index(vectors), vectors.where("vec_id NOT IN (2, 3)"), 20)
    ) == [
        (1, 1, 3, 4.0),
        (1, 2, 2, -1.0),
    ]


def test_reloaded_index_supports_new_queries(spark, tmp_path):
    vectors = make_df(
        spark, [(1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, [-1.0, 0.0])], VECTORS_SCHEMA
    )
    build_index(vectors).save(str(tmp_path / "index"))
    index = PermutationIndex.load(spark, str(tmp_path / "index"))
    result_df = search(index, make_df(spark, [(9, [1.0, 1.0])], VECTORS_SCHEMA), 2)
    assert rows(result_df) == [(9, 1, 2, 2.0), (9, 2, 1, 1.0)]


def test_empty_index_and_no_queries(spark):
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    single_row_df = make_df(spark, [(1, [1.0, 2.0])], VECTORS_SCHEMA)
    assert search(build_index(empty_df), single_row_df, 5).collect() == []
    assert search(build_index(single_row_df), empty_df, 5).collect() == []
