"""The twelve KPI tables computed from enriched posts.

Each builder takes the enriched posts and returns a small DataFrame. All are
partial-then-final aggregations on low-cardinality keys (category, theme,
weekday and slot, hashtag), so even a key holding a third of the rows is
reduced map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import calendar, text
from postlens.operators.features import HIGH_ENGAGEMENT

TOP_HASHTAGS = 15
SMALLEST_HASHTAG_COUNTS = 10


def viral_cohort(enriched: DataFrame) -> DataFrame:
    """Posts labelled viral."""
    return enriched.where(F.col("is_viral"))


def high_engagement_cohort(enriched: DataFrame) -> DataFrame:
    """Posts in the high-engagement ('Fort') category."""
    return enriched.where(F.col("engagement_category") == F.lit(HIGH_ENGAGEMENT))


COHORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "viral": viral_cohort,
    "fort": high_engagement_cohort,
}


def cohort_condition(name: str) -> Column:
    """Boolean membership of a post in cohort ``name`` ('viral' or 'fort')."""
    if name == "viral":
        return F.coalesce(F.col("is_viral"), F.lit(False))
    if name == "fort":
        return F.col("engagement_category") == F.lit(HIGH_ENGAGEMENT)
    raise ValueError(f"unknown cohort {name!r}")


def nbre_posts(enriched: DataFrame) -> DataFrame:
    """One row: all posts, high-engagement posts and viral posts (cohorts overlap)."""
    return enriched.agg(
        F.count(F.lit(1)).alias("nbre_postes"),
        F.count_if(F.col("engagement_category") == F.lit(HIGH_ENGAGEMENT)).alias("nbre_fort"),
        F.count_if(F.coalesce(F.col("is_viral"), F.lit(False))).alias("nbre_viraux"),
    )


def engagement_category_proportion(enriched: DataFrame) -> DataFrame:
    """Mean text length per engagement category (a mean, despite the table name)."""
    return enriched.groupBy("engagement_category").agg(F.avg("text_length").alias("mean_text_length"))


def viral_categoy_proportion(enriched: DataFrame) -> DataFrame:
    """Mean text length of viral and non-viral posts (table name kept as published)."""
    return enriched.groupBy("is_viral").agg(F.avg("text_length").alias("mean_text_length"))


def hashtag_impact(enriched: DataFrame) -> DataFrame:
    """Per number of hashtags: posts, mean and median of engagement and of shares."""
    return enriched.groupBy("nbr_hashtags").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("engagement_total").alias("mean_engagement_total"),
        F.median("engagement_total").alias("median_engagement_total"),
        F.avg("shares").alias("mean_shares"),
        F.median("shares").alias("median_shares"),
    )


def top_hashtag_impact(enriched: DataFrame, limit: int = SMALLEST_HASHTAG_COUNTS) -> DataFrame:
    """Hashtag impact for the ``limit`` smallest hashtag counts (the smallest, not the best)."""
    return (
        hashtag_impact(enriched)
        .orderBy("nbr_hashtags")
        .limit(limit)
        .select("nbr_hashtags", "mean_engagement_total", "median_engagement_total", "mean_shares", "median_shares")
    )


def hashtag_occurrences(df: DataFrame, column: str = "hashtags") -> DataFrame:
    """One lower-cased row per hashtag occurrence in ``column``."""
    return df.select(F.explode(text.hashtag_array(F.col(column))).alias("hashtag")).select(
        F.lower("hashtag").alias("hashtag")
    )


def top_hashtags(cohort: DataFrame, limit: int = TOP_HASHTAGS) -> DataFrame:
    """The ``limit`` most used hashtags (occurrences, case folded), ties by hashtag."""
    return (
        hashtag_occurrences(cohort)
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("len"))
        .orderBy(F.desc("len"), F.asc("hashtag"))
        .limit(limit)
    )


def top_viral_hashtags(enriched: DataFrame, limit: int = TOP_HASHTAGS) -> DataFrame:
    return top_hashtags(viral_cohort(enriched), limit)


def top_engagement_hashtags(enriched: DataFrame, limit: int = TOP_HASHTAGS) -> DataFrame:
    return top_hashtags(high_engagement_cohort(enriched), limit)


def theme_distribution(cohort: DataFrame) -> DataFrame:
    """Posts per theme in a cohort."""
    return cohort.groupBy("theme").agg(F.count(F.lit(1)).alias("count"))


def viral_post_theme_repartition(enriched: DataFrame) -> DataFrame:
    return theme_distribution(viral_cohort(enriched))


def engagement_post_theme(enriched: DataFrame) -> DataFrame:
    return theme_distribution(high_engagement_cohort(enriched))


def slot_means(cohort: DataFrame, value: str, alias: str) -> DataFrame:
    """Mean of ``value`` per (day_of_week, time_of_day), both non-null, ordered by weekday and slot."""
    slot = calendar.time_of_day(F.col("hour"))
    return (
        cohort.where(F.col("day_of_week").isNotNull() & F.col("hour").isNotNull())
        .groupBy(F.col("day_of_week"), slot.alias("time_of_day"))
        .agg(F.avg(value).alias(alias))
        .orderBy("day_of_week", "time_of_day")
    )


def viral_timing(enriched: DataFrame) -> DataFrame:
    return slot_means(viral_cohort(enriched), "engagement_total", "mean_engagement_total")


def engagement_timing(enriched: DataFrame) -> DataFrame:
    return slot_means(high_engagement_cohort(enriched), "engagement_total", "mean_engagement_total")


def viral_shares_timing(enriched: DataFrame) -> DataFrame:
    return slot_means(viral_cohort(enriched), "shares", "mean_shares")


def engagement_shares_timing(enriched: DataFrame) -> DataFrame:
    return slot_means(high_engagement_cohort(enriched), "shares", "mean_shares")


# The KPI tables in the order the daily job writes them; names are kept as
# published, including the misspelled one.
KPI_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "nbre_posts": nbre_posts,
    "engagement_category_proportion": engagement_category_proportion,
    "viral_categoy_proportion": viral_categoy_proportion,
    "top_hashtag_impact": top_hashtag_impact,
    "top_viral_hashtags": top_viral_hashtags,
    "top_engagement_hashtags": top_engagement_hashtags,
    "viral_post_theme_repartition": viral_post_theme_repartition,
    "engagement_post_theme": engagement_post_theme,
    "viral_timing": viral_timing,
    "engagement_timing": engagement_timing,
    "viral_shares_timing": viral_shares_timing,
    "engagement_shares_timing": engagement_shares_timing,
}
