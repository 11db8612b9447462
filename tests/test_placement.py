"""New posts find their place among the stored segments."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from postlens.operators import density, ingest
from postlens.plans import placement, segmentation
from postlens.sources.tables import POST_COLUMNS, POSTS_DDL, read_table


def test_posts_like_old_ones_join_their_cluster_and_others_match_brute_force(spark, tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    posts = read_table(spark, tables, "posts")
    model = str(tmp_path / "model")
    placement.write_segment_model(posts, model)
    clusters = {r.id: r.cluster for r in segmentation.segment_posts(spark, tables).collect()}
    assert len(set(clusters.values())) > 1
    # The law of the model: old posts, given as new ones, get the cluster they have.
    old = posts.where(F.col("id").isin(list(clusters)))
    new = ingest.load_raw_posts(read_table(spark, tables, "raw_posts"), read_table(spark, tables, "authors"))
    strange = new.limit(5).withColumns({"theme": F.lit("no such theme"), "id": F.col("id") + 1, "date": F.lit(None).cast("timestamp_ntz")})
    both = spark.createDataFrame(old.unionByName(new).unionByName(strange).select(POST_COLUMNS).collect(), POSTS_DDL)
    placed = {r.id: r.cluster for r in placement.place_posts(both, model).collect()}
    assert len(placed) == both.count()
    assert all(placed[k] == cluster for k, cluster in clusters.items())

    cores = spark.read.parquet(os.path.join(model, "cores")).toPandas()
    settings = placement.read_settings(spark, model)
    vectors = {r.id: r.features for r in placement.encoded(both, settings).collect()}
    known = np.array(cores["vec"].tolist())
    for key in [k for k in placed if k not in clusters]:
        near = np.sqrt(((known - np.array(vectors[key])) ** 2).sum(1)) <= density.EPS
        assert placed[key] == (cores["cluster"][near].min() if near.any() else -1)


def test_without_history_every_post_is_apart(spark, tmp_path):
    placement.write_segment_model(spark.createDataFrame([], POSTS_DDL), str(tmp_path / "model"))
    new = spark.createDataFrame([(1, "A", "l", "text", None, 1, 2, 3, "IA", 4)], POSTS_DDL)
    assert [tuple(r) for r in placement.place_posts(new, str(tmp_path / "model")).collect()] == [(1, -1)]


def test_density_of_no_points(spark):
    vectors = spark.createDataFrame([], "id bigint, features array<double>")
    assert density.dbscan(vectors).count() == 0
    assert density.neighbour_counts(vectors).count() == 0 and density.k_distance(vectors).count() == 0
