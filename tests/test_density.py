"""Density operators against brute force on points built here."""

from __future__ import annotations

import numpy as np
import pytest

from postlens.operators import density


def _brute(ids, x, eps, min_samples, k):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    neighbours = (d <= eps).sum(1)
    core = neighbours >= min_samples
    kth = np.sort(d, axis=1)[:, k - 1] if len(ids) >= k else np.full(len(ids), np.nan)
    order = np.argsort(ids)
    label = -np.ones(len(ids), dtype=int)
    next_label = 0
    for i in order:
        if core[i] and label[i] < 0:
            stack, label[i] = [i], next_label
            while stack:
                u = stack.pop()
                for v in np.nonzero((d[u] <= eps) & core)[0]:
                    if label[v] < 0:
                        label[v] = next_label
                        stack.append(v)
            next_label += 1
    for i in range(len(ids)):
        if not core[i]:
            near = np.nonzero((d[i] <= eps) & core)[0]
            if len(near):
                label[i] = label[near].min()
    return neighbours, kth, label


def _vectors(spark, ids, x):
    return spark.createDataFrame([(int(i), [float(v) for v in row]) for i, row in zip(ids, x)],
                                 "id bigint, features array<double>")


def test_line_example(spark):
    ids = [10, 11, 12, 13, 14]
    x = np.array([[0.0], [1.0], [2.0], [3.0], [4.0]])
    vec = _vectors(spark, ids, x)
    got = {r.id: r.k_distance for r in density.k_distance(vec, k=5, eps=1.0, numeric_dims=1).collect()}
    assert [got[i] for i in ids] == [4.0, 3.0, 2.0, 3.0, 4.0]


def test_dbscan_small_line(spark):
    ids = list(range(7))
    x = np.array([[0.0], [1.0], [2.0], [10.0], [11.0], [12.0], [50.0]])
    got = {r.id: r.cluster for r in density.dbscan(_vectors(spark, ids, x), eps=1.0, min_samples=3,
                                                      numeric_dims=1).collect()}
    assert [got[i] for i in ids] == [0, 0, 0, 1, 1, 1, -1]


@pytest.mark.parametrize("seed", [1, 2])
def test_blocked_search_equals_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    n = 400
    numeric = rng.normal(size=(n, 3)) * rng.choice([0.5, 1.5], size=(n, 1))
    # A categorical tail: two one-hot groups scaled like standardised dummies.
    a = rng.integers(0, 4, n)
    b = rng.integers(0, 3, n)
    tail = np.concatenate([np.eye(4)[a][:, 1:] * 2.2, np.eye(3)[b][:, 1:] * 1.7], axis=1)
    x = np.concatenate([numeric, tail], axis=1)
    x[5] = x[6]  # identical vectors count separately
    x[7] = x[6]
    ids = rng.permutation(np.arange(1000, 1000 + n))
    vec = _vectors(spark, ids, x)
    eps, min_samples, k = 1.6, 6, 5
    neighbours, kth, label = _brute(ids, x, eps, min_samples, k)
    counts = {r.id: r.neighbours for r in density.neighbour_counts(vec, eps, min_samples, numeric_dims=3).collect()}
    assert [counts[i] for i in ids] == neighbours.tolist()
    kd = {r.id: r.k_distance for r in density.k_distance(vec, k, eps, numeric_dims=3).collect()}
    assert np.allclose([kd[i] for i in ids], kth)
    clusters = {r.id: r.cluster for r in density.dbscan(vec, eps, min_samples, numeric_dims=3).collect()}
    assert [clusters[i] for i in ids] == label.tolist()


@pytest.mark.parametrize("tile", [density.TILE, 400])
def test_crowded_blocks_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(density, "TILE", tile)
    rng = np.random.default_rng(tile)
    n = 1500
    numeric = np.round(rng.lognormal(0, 1.2, size=(n, 2)), 1)  # many points near each other, a few far away, some alike
    x = np.concatenate([numeric, (rng.random((n, 1)) < 0.3) * 1.5, (rng.random((n, 1)) < 0.01) * 9.0], axis=1)
    ids = rng.permutation(n)
    vec = _vectors(spark, ids, x).localCheckpoint()
    eps, min_samples, k = 1.6, 12, 5
    neighbours, kth, label = _brute(ids, x, eps, min_samples, k)
    assert len(set(label)) > 1
    counts = {r.id: r.neighbours for r in density.neighbour_counts(vec, eps, min_samples, numeric_dims=2).collect()}
    assert [counts[i] for i in ids] == neighbours.tolist()
    kd = {r.id: r.k_distance for r in density.k_distance(vec, k, eps, numeric_dims=2).collect()}
    assert np.allclose([kd[i] for i in ids], kth)
    clusters = {r.id: r.cluster for r in density.dbscan(vec, eps, min_samples, numeric_dims=2).collect()}
    assert [clusters[i] for i in ids] == label.tolist()


def test_points_of_one_block_travel_once(spark):
    vec = _vectors(spark, range(3000), np.arange(3000.0)[:, None])
    _, _, blocks, tiled = density._points_and_blocks(vec, 1)
    rows = density.pair_rows(tiled.drop("vec"), tiled.drop("vec"), density._radius_tile_pairs(blocks, 1.0))
    assert rows.count() == 3000


def test_clusters_send_few_points_between_blocks(spark, monkeypatch):
    """Neighbouring blocks of many close points are linked by their boxes, so no point is compared with another."""
    compared = []
    query_rows = density.query_rows
    monkeypatch.setattr(density, "query_rows", lambda queries, points: compared.append(queries.count()) or query_rows(queries, points))
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.random((3000, 2)), np.eye(6)[rng.integers(0, 6, 3000)]], axis=1)
    clusters = density.dbscan(_vectors(spark, range(3000), x), eps=4.5, numeric_dims=2)
    assert [tuple(r) for r in clusters.select("cluster").distinct().collect()] == [(0,)]
    assert compared and sum(compared) == 0


def test_posts_find_their_vector_without_sorting_vectors(spark):
    vec = _vectors(spark, range(200), (np.arange(200) // 4 % 25 - 12.0)[:, None])
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        points, membership = density.unique_points(vec, 1)
        assert "Sort [features" not in membership._jdf.queryExecution().executedPlan().toString()
        assert {(r.id, r.uid) for r in membership.collect()} == {(k, k // 4 % 25 * 4) for k in range(200)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert {r.w for r in points.collect()} == {8}
