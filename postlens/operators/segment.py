"""Feature encoding for segmentation, cluster summaries and the 2-D projection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import calendar
from postlens.operators import stats

SEGMENTATION_COLUMNS = [
    "id", "likes", "comments", "shares", "theme", "followers", "text_length", "day_of_week", "time_of_day",
    "nbr_hashtags", "is_viral", "engagement_category",
]
# Continuous features first, then the 0/1 viral flag, then one-hot categories.
NUMERIC_FEATURES = ("likes", "comments", "shares", "followers", "text_length", "nbr_hashtags")
CATEGORICAL_FEATURES = ("theme", "day_of_week", "time_of_day", "engagement_category")


def segmentation_features(enriched: DataFrame) -> DataFrame:
    """The eleven clustering features of every enriched post, keyed by id."""
    return enriched.withColumn("time_of_day", calendar.time_of_day(F.col("hour"))).select(SEGMENTATION_COLUMNS)


def category_levels(features: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES) -> dict[str, list]:
    """Sorted distinct non-null levels of each categorical column.

    One small aggregate; the driver receives only the level lists, whose
    size is the number of categories, not the number of posts.
    """
    row = features.agg(*[F.array_sort(F.collect_set(F.col(c))).alias(c) for c in columns]).first()
    return {c: list(row[c]) for c in columns}


def feature_entries(levels: dict[str, list], numeric: Sequence[str] = NUMERIC_FEATURES) -> list[F.Column]:
    """Unscaled features: numeric values, viral 0/1, and one-hot levels minus the first of each."""
    entries = [F.col(c).cast("double") for c in numeric]
    entries.append(F.coalesce(F.col("is_viral").cast("double"), F.lit(0.0)))
    for column, column_levels in levels.items():
        for level in column_levels[1:]:
            entries.append(F.when(F.col(column) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0)))
    return entries


def column_scales(df: DataFrame, names: Sequence[str]) -> list[tuple[float, float] | None]:
    """Mean and population deviation of each column, None where it is constant; one global aggregate."""
    moments = df.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(names)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(names)],
    ).first()
    found = [(moments[f"m{i}"], moments[f"s{i}"]) for i in range(len(names))]
    return [None if mean is None or not dev else (float(mean), float(dev)) for mean, dev in found]


def scaled_columns(names: Sequence[str], scales: Sequence[tuple[float, float] | None]) -> F.Column:
    """The columns as one array of z-scores; a constant column gives 0."""
    return F.array(*[F.lit(0.0) if scale is None else (F.col(c) - F.lit(scale[0])) / F.lit(scale[1])
                     for c, scale in zip(names, scales)])


def standardize_columns(df: DataFrame, names: Sequence[str], out: str) -> DataFrame:
    """Replace scalar columns ``names`` by one array ``out`` of their z-scores."""
    rest = [c for c in df.columns if c not in set(names)]
    return df.select(*rest, scaled_columns(names, column_scales(df, names)).alias(out))


def standardize(df: DataFrame, column: str = "raw") -> DataFrame:
    """Z-score every position of an array column (population deviation; constant positions give 0)."""
    width = df.select(F.size(F.col(column)).alias("n")).agg(F.max("n")).first()[0] or 0
    names = [f"_x{i}" for i in range(width)]
    kept = [c for c in df.columns if c != column]
    split = df.select(*kept, *[F.col(column)[i].alias(n) for i, n in enumerate(names)])
    return standardize_columns(split, names, column)


@dataclass(frozen=True)
class Encoding:
    """How features become vectors: the levels of each category, and mean and deviation of each position."""

    levels: dict[str, list]
    scales: list[tuple[float, float] | None]


def _entries(features: DataFrame, levels: dict[str, list]) -> tuple[DataFrame, list[str]]:
    entries = feature_entries(levels)
    names = [f"_f{i}" for i in range(len(entries))]
    return features.select("id", *[e.alias(n) for e, n in zip(entries, names)]), names


def fit_encoding(features: DataFrame) -> Encoding:
    """Levels, means and deviations of these posts."""
    levels = category_levels(features)
    return Encoding(levels, column_scales(*_entries(features, levels)))


def encode_features(features: DataFrame, encoding: Encoding | None = None) -> DataFrame:
    """One standardised numeric vector per post: (id, features array<double>).

    With the ``encoding`` of other posts, a level unknown to it sets all indicators of its column to 0.
    """
    encoding = encoding or fit_encoding(features)
    wide, names = _entries(features, encoding.levels)
    return wide.select("id", scaled_columns(names, encoding.scales).alias("features"))


def cluster_sizes(clusters: DataFrame) -> DataFrame:
    """Posts per cluster, noise (-1) included."""
    return clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("posts"))


def cluster_profile(features: DataFrame, clusters: DataFrame) -> DataFrame:
    """Summary statistics of every numeric feature per cluster."""
    joined = features.join(clusters, "id")
    return stats.describe_numeric(joined, stats.NUMERIC_FEATURES, group_by="cluster").drop("nulls")


def cluster_categorical_profile(features: DataFrame, clusters: DataFrame) -> DataFrame:
    """Count, distinct values, top value and its frequency of every categorical feature per cluster."""
    return stats.describe_categorical(
        features.join(clusters, "id"), ("theme", "time_of_day", "is_viral", "engagement_category"), group_by="cluster"
    )


def project_2d(vectors: DataFrame, clusters: DataFrame) -> DataFrame:
    """Projection of every vector on the two leading principal axes, with its cluster.

    MLlib's PCA accumulates the covariance matrix with a tree aggregate (its
    size is the vector width squared) and solves the eigenproblem once on
    the driver; the projection is a per-row product.
    """
    as_vectors = vectors.select("id", array_to_vector("features").alias("v"))
    model = PCA(k=2, inputCol="v", outputCol="p").fit(as_vectors)
    projected = model.transform(as_vectors).select("id", vector_to_array("p").alias("p"))
    return projected.join(clusters, "id").select(
        "id", F.col("p")[0].alias("dim1"), F.col("p")[1].alias("dim2"), "cluster"
    )
