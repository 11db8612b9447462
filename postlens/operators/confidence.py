"""How far slot means can be trusted: a bootstrap over all posts of a cohort, drawn where the posts are."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REDRAWS = 2000
# Posts that one task draws from; a larger cohort is cut into more shares.
POSTS_PER_SHARE = 200_000
SEED = 42
INTERVAL = (0.025, 0.975)
SLOT = ["day_of_week", "time_of_day"]


def redrawn_slots(cohort: DataFrame, redraws: int = REDRAWS, per_share: int = POSTS_PER_SHARE, seed: int = SEED) -> DataFrame:
    """Hits and summed engagement of every slot in every redraw: (day_of_week, time_of_day, redraw, hits, total).

    A redraw picks as many posts as the cohort has, with replacement. Posts are dealt into shares by id. How many picks
    fall to each share is drawn first, from the same seed in every task; each task then picks among its own posts. So the
    result depends on the posts alone, not on how they are stored, and a lost task gives the same picks again.
    """
    posts = cohort.count()
    shares = -(-posts // per_share) or 1
    dealt = cohort.select(*SLOT, "id", "engagement_total", F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int").alias("share"))
    sizes = np.zeros(shares)
    for row in dealt.groupBy("share").count().collect():
        sizes[row["share"]] = row["count"]

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "engagement_total", *SLOT], ignore_index=True)
        share = int(rows["share"].iloc[0])
        slots = rows[SLOT].drop_duplicates(ignore_index=True)
        slot = rows[SLOT].merge(slots.assign(slot=range(len(slots))), on=SLOT)["slot"].to_numpy()
        engagement = rows["engagement_total"].to_numpy(dtype=float)
        everywhere, here = np.random.default_rng(seed), np.random.default_rng([seed, share])
        hits, total = np.zeros((2, redraws, len(slots)))
        for redraw in range(redraws):
            picks = here.integers(0, len(rows), everywhere.multinomial(posts, sizes / posts)[share])
            hits[redraw] = np.bincount(slot[picks], minlength=len(slots))
            total[redraw] = np.bincount(slot[picks], weights=engagement[picks], minlength=len(slots))
        redraw, hit = np.nonzero(hits)
        return slots.iloc[hit].assign(redraw=redraw, hits=hits[redraw, hit].astype(int), total=total[redraw, hit])

    schema = "day_of_week int, time_of_day string, redraw int, hits long, total double"
    return dealt.groupBy("share").applyInPandas(draw, schema).groupBy(*SLOT, "redraw").agg(
        F.sum("hits").alias("hits"), F.sum("total").alias("total"))


def slot_confidence(cohort: DataFrame, redraws: int = REDRAWS, per_share: int = POSTS_PER_SHARE) -> DataFrame:
    """Per slot: posts, mean engagement, the range of 95 % of its redrawn means, and how often it is the best slot.

    ``cohort`` has id, day_of_week, time_of_day and engagement_total, none of them null. The range covers the redraws that
    hit the slot; ties for the best slot count for each. Windows run over slots and redraws only, never over posts.
    """
    means = redrawn_slots(cohort, redraws, per_share).withColumn("mean", F.col("total") / F.col("hits"))
    best = F.col("mean") == F.max("mean").over(Window.partitionBy("redraw"))
    ranges = means.withColumn("best", best).groupBy(*SLOT).agg(
        *[F.percentile("mean", F.lit(q)).alias(name) for q, name in zip(INTERVAL, ("low", "high"))],
        (F.count_if("best") / F.lit(redraws)).alias("best_share"))
    observed = cohort.groupBy(*SLOT).agg(
        F.count(F.lit(1)).alias("posts"), F.avg("engagement_total").alias("mean_engagement_total"))
    return observed.join(ranges, SLOT, "left").select(*SLOT, "posts", "mean_engagement_total", "low", "high", "best_share")
