"""What drives virality: a penalised logistic model over the features an author controls or knows before posting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import calendar
from postlens.operators import features, segment
from postlens.operators.quantiles import nearest_rank_values

NUMERIC = ("followers", "text_length", "nbr_hashtags")
CATEGORICAL = ("theme", "day_of_week", "time_of_day")
PENALTY = 0.01
# Newton's method ends when a step moves no weight by more than this; it takes 6 to 10 passes.
PRECISION = 1e-10
MAX_PASSES = 100


def driver_features(posts: DataFrame) -> tuple[DataFrame, list[str]]:
    """(x array<double>, viral boolean) of every post, and the name of each position of ``x``.

    Numbers come first, then an indicator for each level but the first of every category; all are standardised. A post
    is viral if its shares reach the 90th percentile of these posts.
    """
    threshold = nearest_rank_values(posts, ["shares"], features.VIRAL_QUANTILE)[0]
    featured = features.add_post_features(posts).withColumn("time_of_day", calendar.time_of_day(F.col("hour")))
    levels = segment.category_levels(featured, CATEGORICAL)
    entries = {name: F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in NUMERIC}
    entries |= {f"{column}={level}": F.when(F.col(column) == F.lit(level), 1.0).otherwise(0.0)
                for column in CATEGORICAL for level in levels[column][1:]}
    columns = [f"_x{i}" for i in range(len(entries))]
    viral = F.coalesce(F.col("shares") >= F.lit(threshold).cast("bigint"), F.lit(False)).alias("viral")
    wide = featured.select(viral, *[entry.alias(c) for entry, c in zip(entries.values(), columns)])
    return segment.standardize_columns(wide, columns, "x"), list(entries)


def _sums(points: DataFrame, weights: np.ndarray) -> tuple[int, float, np.ndarray, np.ndarray]:
    """Number of points, and the sums of their loss, gradient and curvature at ``weights`` (the last one is the bias)."""
    size = len(weights)

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2 + size + size * size)
        for frame in frames:
            if len(frame):
                x = np.column_stack([np.array(frame["x"].tolist()).reshape(len(frame), size - 1), np.ones(len(frame))])
                viral = frame["viral"].to_numpy(dtype=float)
                score = x @ weights
                chance = np.exp(-np.logaddexp(0, -score))
                total += np.concatenate([[len(frame), (np.logaddexp(0, score) - viral * score).sum()], x.T @ (chance - viral),
                                         ((x * (chance * (1 - chance))[:, None]).T @ x).ravel()])
        yield pd.DataFrame({"place": np.arange(len(total)), "total": total})

    rows = points.mapInPandas(partial, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    totals = np.zeros(2 + size + size * size)
    for row in rows.collect():
        totals[row.place] = row.total
    return int(totals[0]), totals[1], totals[2:2 + size], totals[2 + size:].reshape(size, size)


def fit_weights(points: DataFrame, size: int, penalty: float = PENALTY) -> np.ndarray:
    """Weights that minimise the mean log loss plus ``penalty`` times their squared sum; the bias is free.

    ``points`` has ``x`` (``size`` numbers) and ``viral``, and is read once per pass; the driver receives sums only. If
    all points are of one kind, or there are none, all weights are 0.
    """
    shrink = np.append(np.full(size, 2 * penalty), 0.0)
    kinds = {row.viral for row in points.select("viral").distinct().collect()}
    if len(kinds) < 2:
        return np.zeros(size)
    weights, step, best = np.zeros(size + 1), np.zeros(size + 1), np.inf
    for _ in range(MAX_PASSES):
        rows, loss, slope, curvature = _sums(points, weights + step)
        value = loss / rows + penalty * ((weights + step)[:-1] ** 2).sum()
        if value > best + 1e-12:
            step = step / 2
            continue
        weights, best = weights + step, value
        step = -np.linalg.solve(curvature / rows + np.diag(shrink), slope / rows + shrink * weights)
        if np.abs(step).max() < PRECISION:
            return (weights + step)[:-1]
    raise RuntimeError("the model did not converge")
