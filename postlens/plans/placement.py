"""Placing new posts in existing segments.

The segments of the history are stored as a model: what labelled and scaled its posts, and the core posts of every
cluster. New posts are measured with the same thresholds, means and deviations and looked up among the core posts, so
they never change the segments and the history is not clustered again.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import clean, density, features, ingest, segment
from postlens.session import fresh_dir
from postlens.sources.tables import read_table


def write_segment_model(posts: DataFrame, path: str) -> None:
    """Segment the history and store the model in the new folder ``path``."""
    spark = posts.sparkSession
    enriched = os.path.join(path, "features")
    cleaned = clean.clean_posts(posts)
    limits = features.thresholds(cleaned)
    labelled = features.label_posts(features.add_post_features(cleaned), *limits)
    segment.segmentation_features(labelled).write.parquet(enriched)
    found = spark.read.parquet(enriched)
    encoding = segment.fit_encoding(found)
    clustered, _ = density.clustered_points(segment.encode_features(found, encoding))
    clustered.where("core").select("vec", "cluster").write.parquet(os.path.join(path, "cores"))
    settings = json.dumps({"thresholds": limits, "levels": encoding.levels, "scales": encoding.scales})
    spark.createDataFrame([(settings,)], "settings string").coalesce(1).write.parquet(os.path.join(path, "settings"))


def read_settings(spark: SparkSession, model_path: str) -> dict:
    """Thresholds, category levels and scales of a stored model."""
    return json.loads(spark.read.parquet(os.path.join(model_path, "settings")).first()[0])


def encoded(posts: DataFrame, settings: dict) -> DataFrame:
    """New typed posts as vectors on the scales of the model."""
    labelled = features.label_posts(features.add_post_features(clean.recode_theme(posts)), *settings["thresholds"])
    encoding = segment.Encoding(settings["levels"], settings["scales"])
    return segment.encode_features(segment.segmentation_features(labelled), encoding)


def place_posts(posts: DataFrame, model_path: str) -> DataFrame:
    """(id, cluster) of new typed posts: the lowest cluster with a core post within the clustering radius, else -1."""
    spark = posts.sparkSession
    vectors = encoded(posts, read_settings(spark, model_path))
    return density.nearest_clusters(vectors, spark.read.parquet(os.path.join(model_path, "cores")))


def assign_new_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The existing segment of every collected row."""
    scratch = fresh_dir(spark, "assign_new_posts")
    model, typed = os.path.join(scratch, "model"), os.path.join(scratch, "typed")
    write_segment_model(read_table(spark, tables_dir, "posts"), model)
    with_followers = ingest.attach_followers(read_table(spark, tables_dir, "raw_posts"), read_table(spark, tables_dir, "authors"))
    ingest.type_raw_posts(with_followers, keep=("run", "position")).write.parquet(typed)
    rows = spark.read.parquet(typed)
    return rows.join(place_posts(rows, model), "id").select("run", "theme", "position", "cluster")
