"""Segmentation jobs against NumPy and pandas computations over the same rows."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from postlens.operators import segment
from postlens.plans import segmentation

TABLES = "sf0.001"


def _tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], TABLES)


def test_encoding_is_one_hot_then_population_zscore(spark):
    tables = _tables()
    feats = segmentation.segmentation_features(spark, tables).toPandas().sort_values("id")
    vectors = segmentation.encode_features(spark, tables).toPandas().sort_values("id")
    raw = [feats[c].astype(float) for c in ["likes", "comments", "shares", "followers", "text_length", "nbr_hashtags"]]
    raw.append(feats["is_viral"].astype(float))
    for column in ["theme", "day_of_week", "time_of_day", "engagement_category"]:
        levels = sorted(feats[column].dropna().unique())
        raw += [(feats[column] == level).astype(float) for level in levels[1:]]
    x = np.column_stack(raw)
    dev = x.std(axis=0)
    want = np.where(dev > 0, (x - x.mean(axis=0)) / np.where(dev > 0, dev, 1), 0.0)
    got = np.array(vectors["features"].tolist())
    assert got.shape == want.shape
    assert np.allclose(got, want, atol=1e-9)


def test_projection_matches_numpy_pca_up_to_sign(spark):
    tables = _tables()
    vectors = segmentation.encode_features(spark, tables).toPandas().sort_values("id")
    got = segmentation.project_2d(spark, tables).toPandas().sort_values("id")
    x = np.array(vectors["features"].tolist())
    cov = np.cov(x, rowvar=False, bias=True)
    values, axes = np.linalg.eigh(cov)
    top = axes[:, np.argsort(values)[::-1][:2]]
    want = x @ top
    for i, column in enumerate(["dim1", "dim2"]):
        col = got[column].to_numpy()
        assert np.allclose(col, want[:, i], atol=1e-6) or np.allclose(col, -want[:, i], atol=1e-6)


def test_cluster_sizes_and_profile_agree_with_pandas(spark):
    tables = _tables()
    clusters = segmentation.segment_posts(spark, tables).toPandas()
    sizes = {r.cluster: r.posts for r in segmentation.cluster_sizes(spark, tables).collect()}
    assert sizes == clusters["cluster"].value_counts().to_dict()
    feats = segmentation.segmentation_features(spark, tables).toPandas().merge(clusters, on="id")
    profile = segmentation.cluster_profile(spark, tables).toPandas()
    for _, row in profile.iterrows():
        values = feats.loc[feats["cluster"] == row["cluster"], row["column"]].dropna().astype(float)
        described = values.describe()
        assert row["count"] == described["count"]
        assert np.isclose(row["mean"], described["mean"])
        assert (pd.isna(row["std"]) and len(values) < 2) or np.isclose(row["std"], described["std"])
        for name, key in (("min", "min"), ("p25", "25%"), ("p50", "50%"), ("p75", "75%"), ("max", "max")):
            assert np.isclose(row[name], described[key])


def test_categorical_profile_of_clusters(spark):
    features = spark.createDataFrame(
        [(1, "IA", None, True, "Fort"), (2, "IA", None, False, "Fort"), (3, "Data", "Soir", False, "Faible"),
         (4, "Cloud", "Soir", None, "Faible")],
        "id long, theme string, time_of_day string, is_viral boolean, engagement_category string")
    clusters = spark.createDataFrame([(1, 0), (2, 0), (3, -1), (4, -1)], "id long, cluster long")
    rows = segment.cluster_categorical_profile(features, clusters).collect()
    assert {(r.cluster, r.column): tuple(r)[2:] for r in rows} == {
        (0, "theme"): (2, 1, "IA", 2), (0, "time_of_day"): (0, 0, None, 0),
        (0, "is_viral"): (2, 2, "false", 1), (0, "engagement_category"): (2, 1, "Fort", 2),
        (-1, "theme"): (2, 2, "Cloud", 1), (-1, "time_of_day"): (2, 1, "Soir", 2),
        (-1, "is_viral"): (1, 1, "false", 1), (-1, "engagement_category"): (2, 1, "Faible", 2)}
