"""Descriptive statistics: summaries, correlations, length statistics and box plots.

Summaries over several columns are computed as one wide global aggregate
(every statistic of every column in a single pass, combined partially per
partition), then turned into one row per column with ``stack``. Quantiles
use Spark's exact ``percentile``, which interpolates linearly at position
``(n - 1) * q`` and keeps one counter per distinct value, not per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

NUMERIC_FEATURES = ("likes", "comments", "shares", "followers", "text_length", "day_of_week", "nbr_hashtags")
CORRELATION_FEATURES = ("likes", "comments", "shares", "followers", "text_length", "nbr_hashtags")
CATEGORICAL_FEATURES = ("theme", "time_of_day", "is_viral", "engagement_category")
CORRELATION_DRIVERS = ("nbr_hashtags", "followers")
CORRELATION_TARGETS = ("engagement_total", "shares")
QUARTILES = (0.25, 0.5, 0.75)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ("day_of_week",)) -> list[str]:
    """Names of the numeric columns of ``df`` (from its schema), minus ``exclude``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in set(exclude)]


def describe_numeric(df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES, group_by: str | None = None) -> DataFrame:
    """Count, nulls, mean, sample deviation, min, quartiles and max of each column.

    One row per column (and per group when ``group_by`` is given). Quartiles
    are linear; the deviation is null below two values.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.lit(c).alias(f"c{i}_column"),
            F.count(v).alias(f"c{i}_count"),
            F.count_if(v.isNull()).alias(f"c{i}_nulls"),
            F.avg(v).alias(f"c{i}_mean"),
            F.stddev_samp(v).alias(f"c{i}_std"),
            F.min(v).alias(f"c{i}_min"),
            F.percentile(v, list(QUARTILES)).alias(f"c{i}_q"),
            F.max(v).alias(f"c{i}_max"),
        ]
    wide = df.groupBy(group_by).agg(*aggs) if group_by else df.agg(*aggs)
    stats = ["column", "count", "nulls", "mean", "std", "min", "q", "max"]
    names = [f"c{i}_{s}" for i in range(len(columns)) for s in stats]
    stacked = wide.select(
        *([group_by] if group_by else []),
        F.expr(f"stack({len(columns)}, " + ", ".join(f"`{n}`" for n in names) + ") AS (" + ", ".join(stats) + ")"),
    )
    keys = [group_by] if group_by else []
    return stacked.select(
        *keys, "column", "count", "nulls", "mean", "std", "min",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max",
    )


def describe_categorical(df: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES,
                         group_by: str | None = None) -> DataFrame:
    """Count, distinct values, most frequent value (ties by smallest) and its frequency per column.

    Values are compared as text; booleans read 'true' / 'false'. The data is
    unpivoted to (column, value) and reduced per partition before the
    shuffle, so the shuffle carries one row per distinct value per partition.
    With ``group_by`` there is one row per group and column.
    """
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    keys = [group_by] if group_by else []
    value, n = F.col("value"), F.when(F.col("value").isNotNull(), F.col("n"))
    per_column = (
        df.select(*keys, F.expr(f"stack({len(columns)}, {pairs}) AS (column, value)"))
        .groupBy(*keys, "column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*keys, "column")
        .agg(
            F.coalesce(F.sum(n), F.lit(0)).alias("count"),
            F.count(value).alias("unique"),
            F.min_by(value, F.when(value.isNotNull(), F.struct((-F.col("n")).alias("n"), value.alias("v")))).alias("top"),
            F.coalesce(F.max(n), F.lit(0)).alias("freq"),
        )
    )
    if group_by:
        return per_column
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return (
        names.join(per_column, "column", "left")
        .select(
            "column",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
            "top",
            F.coalesce(F.col("freq"), F.lit(0)).cast("bigint").alias("freq"),
        )
    )


def _pearson(a: str, b: str) -> Column:
    """Pearson coefficient over rows where both are non-null; null if constant or under two rows."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x = F.when(both, F.col(a).cast("double"))
    y = F.when(both, F.col(b).cast("double"))
    denom = F.stddev_samp(x) * F.stddev_samp(y)
    return F.try_divide(F.covar_samp(x, y), F.when(denom > 0, denom))


def driver_correlations(
    df: DataFrame, drivers: Sequence[str] = CORRELATION_DRIVERS, targets: Sequence[str] = CORRELATION_TARGETS
) -> DataFrame:
    """Pearson correlation of each driver with each target, one row per pair."""
    pairs = [(d, t) for d in drivers for t in targets]
    wide = df.agg(*[_pearson(d, t).alias(f"r{i}") for i, (d, t) in enumerate(pairs)])
    body = ", ".join(f"'{d}', '{t}', r{i}" for i, (d, t) in enumerate(pairs))
    return wide.select(F.expr(f"stack({len(pairs)}, {body}) AS (driver, target, correlation)"))


def correlation_matrix(df: DataFrame, columns: Sequence[str] = CORRELATION_FEATURES) -> DataFrame:
    """Symmetric Pearson matrix, one row per ordered pair, diagonal 1 unless null."""
    aggs = [_pearson(a, b).alias(f"r_{a}__{b}") for a, b in combinations(columns, 2)]
    for c in columns:
        v = F.col(c).cast("double")
        aggs.append(F.when(F.stddev_samp(v) > 0, F.lit(1.0)).alias(f"r_{c}__{c}"))
    wide = df.agg(*aggs)
    cells = []
    for a in columns:
        for b in columns:
            name = f"r_{a}__{b}" if f"r_{a}__{b}" in wide.columns else f"r_{b}__{a}"
            cells.append(f"'{a}', '{b}', `{name}`")
    return wide.select(
        F.expr(f"stack({len(cells)}, {', '.join(cells)}) AS (column_a, column_b, correlation)")
    )


def length_stats(enriched: DataFrame, key: str, with_followers: bool = False) -> DataFrame:
    """Mean, median, sample deviation and count of text_length per value of ``key``."""
    aggs = [
        F.avg("text_length").alias("mean_text_length"),
        F.median("text_length").alias("median_text_length"),
        F.stddev_samp("text_length").alias("std_text_length"),
        F.count(F.lit(1)).alias("count"),
    ]
    if with_followers:
        aggs.append(F.avg("followers").alias("mean_followers"))
    return enriched.groupBy(key).agg(*aggs)


def box_stats(enriched: DataFrame, value: str = "text_length") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts of ``value`` per category and per virality.

    Pass one computes the quartiles per group; the quartile table has at most
    one row per engagement category and virality value (five), so it is
    broadcast back for pass two, which finds the whiskers and counts outliers.
    """
    long = enriched.select(
        F.expr(
            "stack(2, 'engagement_category', engagement_category, 'is_viral', CAST(is_viral AS STRING)) "
            "AS (group_by, group_value)"
        ),
        F.col(value).cast("double").alias("x"),
    )
    quartiles = long.groupBy("group_by", "group_value").agg(
        F.percentile("x", list(QUARTILES)).alias("q")
    ).select(
        "group_by", "group_value",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    low = F.col("q1") - 1.5 * F.col("iqr")
    high = F.col("q3") + 1.5 * F.col("iqr")
    q = F.broadcast(quartiles.withColumnRenamed("group_by", "_gb").withColumnRenamed("group_value", "_gv"))
    joined = long.join(q, (long["group_by"] == q["_gb"]) & long["group_value"].eqNullSafe(q["_gv"]))
    return (
        joined.groupBy("group_by", "group_value", "q1", "median", "q3")
        .agg(
            F.min(F.when(F.col("x") >= low, F.col("x"))).alias("lower_whisker"),
            F.max(F.when(F.col("x") <= high, F.col("x"))).alias("upper_whisker"),
            F.count_if((F.col("x") < low) | (F.col("x") > high)).alias("outliers"),
        )
    )
