"""Segmentation jobs, each a function of (spark, tables_dir).

Enriched posts -> eleven features -> standardised vectors -> density
clusters (eps 4.5, min_samples 28) -> sizes, profiles and a 2-D picture.
Intermediate results are written under the shared checkpoint folder and
read back, so each stage starts from stored data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import density, segment
from postlens.plans.reports import ENRICHED_WITH_SLOT_SQL, enriched
from postlens.session import new_output, output_dir

SEGMENTATION_FEATURES_SQL = f"""
SELECT id, likes, comments, shares, theme, followers, text_length, day_of_week, time_of_day, nbr_hashtags,
       is_viral, engagement_category
FROM ({ENRICHED_WITH_SLOT_SQL})
"""


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment.segmentation_features(enriched(spark, tables_dir))


def segmentation_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven clustering features of every enriched post, written as Parquet and read back."""
    with new_output(spark, tables_dir, "segmentation", "features") as path:
        _features(spark, tables_dir).write.parquet(path)
        return spark.read.parquet(path)


def encode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised feature vector of every enriched post."""
    return segment.encode_features(_features(spark, tables_dir))


def _vectors(spark: SparkSession, tables_dir: str, features: DataFrame | None = None) -> DataFrame:
    """Encoded vectors, written under the shared folder and read back.

    Encoding reads the features three times (levels, moments, vectors), so they start from stored ``features``.
    """
    features = segmentation_features(spark, tables_dir) if features is None else features
    with new_output(spark, tables_dir, "segmentation", "vectors") as path:
        segment.encode_features(features).write.parquet(path)
        return spark.read.parquet(path)


def k_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from each post to its fifth nearest post, itself counted."""
    return density.k_distance(_vectors(spark, tables_dir))


def neighbour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbours within the clustering radius and the core flag of each post."""
    return density.neighbour_counts(_vectors(spark, tables_dir))


def cluster_posts(features: DataFrame, vectors: DataFrame, path: str) -> DataFrame:
    """Cluster the vectors, write features plus cluster as Parquet, return (id, cluster) read back."""
    clusters = density.dbscan(vectors)
    features.join(clusters, "id").write.parquet(path)
    return features.sparkSession.read.parquet(path).select("id", "cluster")


def segment_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density cluster of every enriched post; the clustered posts are written as Parquet."""
    features = segmentation_features(spark, tables_dir)
    vectors = _vectors(spark, tables_dir, features)
    with new_output(spark, tables_dir, "segmentation", "clustered_posts") as path:
        return cluster_posts(features, vectors, path)


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per cluster, noise included."""
    return segment.cluster_sizes(segment_posts(spark, tables_dir))


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of every numeric feature per cluster."""
    clusters = segment_posts(spark, tables_dir)
    features = spark.read.parquet(output_dir(spark, tables_dir, "segmentation", "features"))
    return segment.cluster_profile(features, clusters)


def categorical_cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent theme, slot, virality and engagement category of every cluster."""
    clusters = segment_posts(spark, tables_dir)
    features = spark.read.parquet(output_dir(spark, tables_dir, "segmentation", "features"))
    return segment.cluster_categorical_profile(features, clusters)


def project_2d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two principal coordinates and the cluster of every post."""
    clusters = segment_posts(spark, tables_dir)
    vectors = spark.read.parquet(output_dir(spark, tables_dir, "segmentation", "vectors"))
    return segment.project_2d(vectors, clusters)
