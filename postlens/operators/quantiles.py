"""Exact and approximate quantiles.

The labelling thresholds use the "nearest rank" rule: the value at 0-based
index ``floor((n - 1) * q + 0.5)`` of the n sorted non-null values. Equal values
are counted across the cluster first, and ranks are found on the counts, so one
pass over the data serves all columns and no task receives a value twice from
the shuffle of the ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_quantiles(
    df: DataFrame, columns: Sequence[str], q: float = 0.9, aliases: Sequence[str] | None = None
) -> DataFrame:
    """One-row DataFrame with the nearest-rank q-quantile of each column (bigint); null without values."""
    aliases = list(aliases) if aliases is not None else list(columns)
    pairs = ", ".join(f"{i}, CAST(`{c}` AS BIGINT)" for i, c in enumerate(columns))
    counts = (
        df.select(F.expr(f"stack({len(columns)}, {pairs}) AS (i, value)"))
        .where("value IS NOT NULL")
        .groupBy("i", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    column = Window.partitionBy("i")
    ranked = counts.select(
        "i", "value", F.sum("n").over(column.orderBy("value")).alias("upto"), F.sum("n").over(column).alias("total")
    )
    index = F.floor((F.col("total") - 1) * F.lit(q) + 0.5)
    return ranked.where(F.col("upto") > index).agg(
        *[F.min(F.when(F.col("i") == i, F.col("value"))).alias(alias) for i, alias in enumerate(aliases)]
    )


def nearest_rank_values(df: DataFrame, columns: Sequence[str], q: float = 0.9) -> list[int | None]:
    """The nearest-rank q-quantiles of ``columns`` as Python values."""
    row = nearest_rank_quantiles(df, columns, q).first()
    return [row[i] for i in range(len(columns))]


APPROX_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_quantiles(
    df: DataFrame, value: str, quantiles: Sequence[float] = APPROX_QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of a column, one row per q: (q double, value bigint).

    ``percentile_approx`` (a Greenwald-Khanna sketch merged across partitions)
    returns a value present in the data whose rank is within ``n / accuracy``
    of ``q * n``; memory per task is bounded by the accuracy, not the data.
    """
    qs = [float(q) for q in quantiles]
    approx = df.agg(F.percentile_approx(F.col(value), qs, accuracy).alias("v"))
    return approx.select(
        F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("i", "q"), F.col("v")
    ).select(F.col("q"), F.col("v")[F.col("i")].cast("bigint").alias("value"))
