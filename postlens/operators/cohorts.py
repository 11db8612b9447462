"""Comparisons of the viral and high-engagement cohorts.

A post may belong to both cohorts. Instead of scanning the enriched posts
once per cohort, each post is tagged with the array of cohorts it belongs to
and exploded, so one scan and one partial aggregation serve both cohorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import calendar, text
from postlens.operators.clean import recode_theme
from postlens.operators.kpis import cohort_condition

COHORT_NAMES = ("viral", "fort")


def tag_cohorts(enriched: DataFrame, names: tuple[str, ...] = COHORT_NAMES) -> DataFrame:
    """One row per (post, cohort it belongs to), with a ``cohort`` column."""
    tags = F.array(*[F.when(cohort_condition(n), F.lit(n)) for n in names])
    return enriched.withColumn("cohort", F.explode(F.filter(tags, lambda c: c.isNotNull())))


def theme_share(enriched: DataFrame) -> DataFrame:
    """Posts per (cohort, theme) and the share of the cohort they make up."""
    counts = tag_cohorts(enriched).groupBy("cohort", "theme").agg(F.count(F.lit(1)).alias("posts"))
    per_cohort = Window.partitionBy("cohort")
    return counts.withColumn("share", F.col("posts") / F.sum("posts").over(per_cohort))


def cohort_timing(enriched: DataFrame, names: tuple[str, ...] = COHORT_NAMES) -> DataFrame:
    """Mean engagement per (cohort, weekday, slot) for both cohorts in one pass."""
    return (
        tag_cohorts(enriched, names)
        .where(F.col("day_of_week").isNotNull() & F.col("hour").isNotNull())
        .groupBy("cohort", "day_of_week", calendar.time_of_day(F.col("hour")).alias("time_of_day"))
        .agg(F.avg("engagement_total").alias("mean_engagement_total"))
    )


def weekday_share(enriched: DataFrame) -> DataFrame:
    """Each weekday's share of a cohort's summed slot means, as a weekday pie chart shows it."""
    per_day = cohort_timing(enriched).groupBy("cohort", "day_of_week").agg(
        F.sum("mean_engagement_total").alias("total")
    )
    cohort_total = F.sum("total").over(Window.partitionBy("cohort"))
    return per_day.withColumn("share", F.try_divide(F.col("total"), F.when(cohort_total != 0, cohort_total)))


def best_slots(slots: DataFrame) -> DataFrame:
    """Rank weekday and time slots by mean engagement, best first; ties by weekday then slot.

    The input is an aggregated slot table (at most 7 x 5 rows), so the
    unpartitioned ranking window sees only those rows.
    """
    order = Window.orderBy(F.desc("mean_engagement_total"), F.asc("day_of_week"), F.asc("time_of_day"))
    return slots.withColumn("rank", F.row_number().over(order).cast("int"))


def timing_profile(enriched: DataFrame) -> DataFrame:
    """Per cohort, weekday and slot: count, mean engagement and shares, themes and hashtags used.

    ``themes`` lists distinct themes in code-point order; ``hashtags`` joins the
    hashtag strings of the group's posts in id order, empty strings kept.
    """
    return (
        tag_cohorts(enriched)
        .where(F.col("day_of_week").isNotNull() & F.col("hour").isNotNull())
        .groupBy("cohort", "day_of_week", calendar.time_of_day(F.col("hour")).alias("time_of_day"))
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg("engagement_total").alias("mean_engagement_total"),
            F.avg("shares").alias("mean_shares"),
            F.array_join(F.array_sort(F.collect_set("theme")), ", ").alias("themes"),
            F.expr("listagg(hashtags, ', ') WITHIN GROUP (ORDER BY id)").alias("hashtags"),
        )
    )


def _leader(counts: DataFrame, key: str, value: str, count: str) -> DataFrame:
    """Per ``key``, the ``value`` with the largest ``count``, ties by smallest value."""
    return counts.groupBy(key).agg(
        F.min_by(F.col(value), F.struct((-F.col(count)).alias("c"), F.col(value).alias("v"))).alias(value)
    )


def cohort_comparison(enriched: DataFrame) -> DataFrame:
    """Viral against high-engagement posts: size, mean length, mean followers, top theme and hashtag."""
    tagged = tag_cohorts(enriched)
    summary = tagged.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("text_length").alias("mean_text_length"),
        F.avg("followers").alias("mean_followers"),
    )
    themes = _leader(
        tagged.groupBy("cohort", "theme").agg(F.count(F.lit(1)).alias("n")), "cohort", "theme", "n"
    ).withColumnRenamed("theme", "top_theme")
    tags = _leader(
        tagged.select("cohort", F.explode(text.hashtag_array(F.col("hashtags"))).alias("tag"))
        .select("cohort", F.lower("tag").alias("hashtag"))
        .groupBy("cohort", "hashtag")
        .agg(F.count(F.lit(1)).alias("n")),
        "cohort", "hashtag", "n",
    ).withColumnRenamed("hashtag", "top_hashtag")
    # One row per cohort on every side (two at most), so the joins are tiny.
    return (
        summary.join(F.broadcast(themes), "cohort", "left")
        .join(F.broadcast(tags), "cohort", "left")
        .select("cohort", "posts", "mean_text_length", "mean_followers", "top_theme", "top_hashtag")
    )


def theme_timing_lift(enriched: DataFrame) -> DataFrame:
    """Per theme, weekday and slot: posts, mean engagement and its lift over the theme's own mean.

    The theme mean is taken over the theme's posts that have a slot, from the
    aggregated slot rows (at most 35 per theme), so the window never sees
    post rows.
    """
    slots = (
        enriched.where(F.col("day_of_week").isNotNull() & F.col("hour").isNotNull())
        .groupBy("theme", "day_of_week", calendar.time_of_day(F.col("hour")).alias("time_of_day"))
        .agg(F.count(F.lit(1)).alias("posts"), F.sum("engagement_total").alias("_total"))
    )
    per_theme = Window.partitionBy("theme")
    theme_mean = F.sum("_total").over(per_theme) / F.sum("posts").over(per_theme)
    return slots.select(
        "theme", "day_of_week", "time_of_day", "posts",
        (F.col("_total") / F.col("posts")).alias("mean_engagement_total"),
        theme_mean.alias("theme_mean_engagement_total"),
        ((F.col("_total") / F.col("posts")) / F.when(theme_mean != 0, theme_mean)).alias("lift"),
    )


def monthly_slot_lift(enriched: DataFrame) -> DataFrame:
    """Per month, weekday and slot of viral posts: posts, mean engagement and its lift over the
    month's viral mean, to see whether the best publishing slots drift over time.

    The month mean comes from the aggregated slot rows of that month (at
    most 35), so the window never sees post rows.
    """
    slots = (
        enriched.where(
            F.coalesce(F.col("is_viral"), F.lit(False)) & F.col("day_of_week").isNotNull() & F.col("hour").isNotNull()
        )
        .groupBy(
            F.date_trunc("month", F.col("date")).cast("date").alias("month"),
            "day_of_week",
            calendar.time_of_day(F.col("hour")).alias("time_of_day"),
        )
        .agg(F.count(F.lit(1)).alias("posts"), F.sum("engagement_total").alias("_total"))
    )
    per_month = Window.partitionBy("month")
    month_mean = F.sum("_total").over(per_month) / F.sum("posts").over(per_month)
    return slots.select(
        "month", "day_of_week", "time_of_day", "posts",
        (F.col("_total") / F.col("posts")).alias("mean_engagement_total"),
        month_mean.alias("month_mean_engagement_total"),
        ((F.col("_total") / F.col("posts")) / F.when(month_mean != 0, month_mean)).alias("lift"),
    )


def theme_growth(posts: DataFrame) -> DataFrame:
    """Per theme (legacy names folded) and month of publication: posts and mean engagement.

    Reads the whole history, without the cap, so the counts show how much
    each theme is actually collected. Posts without a date or theme belong
    to no month.
    """
    return (
        recode_theme(posts)
        .where(F.col("theme").isNotNull() & F.col("date").isNotNull())
        .groupBy("theme", F.date_trunc("month", F.col("date")).cast("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.avg(F.col("likes") + F.col("comments") + F.col("shares")).alias("mean_engagement_total"),
        )
    )


SLOTS_PER_THEME = 3
MIN_SLOT_POSTS = 3


def slot_recommendation(enriched: DataFrame, top: int = SLOTS_PER_THEME, min_posts: int = MIN_SLOT_POSTS) -> DataFrame:
    """Per theme, the ``top`` weekday and slot combinations by viral mean engagement among slots
    with at least ``min_posts`` viral posts; ties by weekday, then slot.

    The ranking window runs over the aggregated slot rows of one theme
    (at most 35), never over posts.
    """
    slots = (
        viral_posts(enriched)
        .groupBy("theme", "day_of_week", calendar.time_of_day(F.col("hour")).alias("time_of_day"))
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("engagement_total").alias("mean_engagement_total"))
        .where(F.col("posts") >= F.lit(min_posts))
    )
    order = Window.partitionBy("theme").orderBy(
        F.desc("mean_engagement_total"), F.asc("day_of_week"), F.asc("time_of_day")
    )
    return slots.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= F.lit(top))


def viral_posts(enriched: DataFrame) -> DataFrame:
    """Viral posts with a known weekday and hour."""
    return enriched.where(
        F.coalesce(F.col("is_viral"), F.lit(False)) & F.col("day_of_week").isNotNull() & F.col("hour").isNotNull()
    )
