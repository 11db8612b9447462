"""Hashtag pairs and virality drivers against independent computations."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from postlens.operators import drivers, text_ops
from postlens.sources.tables import POSTS_DDL


def _tables(folder: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def test_hashtag_pairs_by_hand(spark):
    texts = {1: "#B and #a, #b", 2: "#a #B", 3: "#a", 4: "none", 5: "#é #e"}
    posts = spark.createDataFrame([(k, "A", "l", t, None, k, 0, 0, "IA", 0) for k, t in texts.items()], POSTS_DDL)
    got = sorted(tuple(r) for r in text_ops.hashtag_pairs(posts).collect())
    assert got == [("#a", "#b", 2, pytest.approx(2 * 5 / (3 * 2)), 1.5), ("#e", "#é", 1, 5.0, 5.0)]


def _points(spark, x, viral):
    return spark.createDataFrame([(list(map(float, row)), bool(v)) for row, v in zip(x, viral)], "x array<double>, viral boolean")


def test_weights_minimise_the_penalised_loss(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 3))
    x[:, 2] = 0
    viral = rng.random(400) < 1 / (1 + np.exp(-(2.5 * x[:, 0] - x[:, 1] - 2)))
    got = drivers.fit_weights(_points(spark, x, viral), 3)
    # Plain gradient descent on the same function.
    w, b = np.zeros(3), 0.0
    for _ in range(20_000):
        error = 1 / (1 + np.exp(-(x @ w + b))) - viral
        w, b = w - 0.5 * (x.T @ error / 400 + 0.02 * w), b - 0.5 * error.mean()
    assert got == pytest.approx(w, abs=1e-7) and got[2] == 0
