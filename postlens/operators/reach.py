"""Who and what carries engagement: hashtag lift and author reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import text

MIN_HASHTAG_POSTS = 5
MISSING = "N/A"


def hashtag_engagement_lift(enriched: DataFrame, min_posts: int = MIN_HASHTAG_POSTS) -> DataFrame:
    """Per lower-cased hashtag used by at least ``min_posts`` posts: mean engagement of the posts
    using it, of the posts not using it, and their ratio.

    A post counts once per hashtag however often it repeats the tag. The
    two totals of all posts are scalars from one small aggregate; the rest
    is one partial-then-final aggregation per hashtag.
    """
    totals = enriched.agg(F.count(F.lit(1)).alias("n"), F.sum("engagement_total").alias("s")).first()
    n_all, sum_all = totals["n"], totals["s"] or 0
    tags = F.array_distinct(F.transform(text.hashtag_array(F.col("hashtags")), lambda t: F.lower(t)))
    per_tag = (
        enriched.select("engagement_total", F.explode(tags).alias("hashtag"))
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("posts"), F.sum("engagement_total").alias("_sum"))
        .where(F.col("posts") >= F.lit(min_posts))
    )
    others = F.lit(n_all) - F.col("posts")
    without = F.when(others > 0, (F.lit(sum_all) - F.col("_sum")) / others)
    with_tag = F.col("_sum") / F.col("posts")
    return per_tag.select(
        "hashtag", "posts",
        with_tag.alias("mean_engagement_with"),
        without.alias("mean_engagement_without"),
        (with_tag / F.when(without != 0, without)).alias("lift"),
    )


def author_reach(enriched: DataFrame) -> DataFrame:
    """Per known author link: posts, mean engagement, share of viral posts and the follower count
    of the author's latest loaded post (largest id).
    """
    return (
        enriched.where(F.col("author_link") != F.lit(MISSING))
        .groupBy("author_link")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.avg("engagement_total").alias("mean_engagement_total"),
            F.avg(F.coalesce(F.col("is_viral"), F.lit(False)).cast("double")).alias("viral_share"),
            F.max_by("followers", "id").alias("followers"),
        )
    )


def follower_engagement_bands(enriched: DataFrame) -> DataFrame:
    """Engagement per follower-count band (powers of ten), to separate an author's reach from content.

    ``follower_band`` is the number of digits of the count minus one (0 for
    1-9, 1 for 10-99, ...) and -1 for an unknown (0 or null) count;
    ``band_floor`` is the smallest count of the band.
    """
    followers = F.col("followers")
    band = F.when(followers > 0, F.length(followers.cast("string")) - 1).otherwise(F.lit(-1)).cast("int")
    return (
        enriched.groupBy(band.alias("follower_band"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.avg("engagement_total").alias("mean_engagement_total"),
            F.median("engagement_total").alias("median_engagement_total"),
            F.avg(F.coalesce(F.col("is_viral"), F.lit(False)).cast("double")).alias("viral_share"),
        )
        .select(
            "follower_band",
            F.when(F.col("follower_band") >= 0, F.pow(F.lit(10), F.col("follower_band")).cast("bigint"))
            .otherwise(F.lit(0).cast("bigint")).alias("band_floor"),
            "posts", "mean_engagement_total", "median_engagement_total", "viral_share",
        )
    )


def posting_frequency(enriched: DataFrame) -> DataFrame:
    """Per known author and ISO week (Monday start): posts published and their mean engagement.

    Posts without a date belong to no week. One partial-then-final
    aggregation; a prolific author spreads over many (author, week) keys.
    """
    return (
        enriched.where((F.col("author_link") != F.lit(MISSING)) & F.col("date").isNotNull())
        .groupBy("author_link", F.date_trunc("week", F.col("date")).cast("date").alias("week"))
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("engagement_total").alias("mean_engagement_total"))
    )
