"""Per-post features and the viral / high-engagement labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import calendar, text
from postlens.operators.clean import clean_posts, recode_theme
from postlens.operators.quantiles import nearest_rank_values

VIRAL_QUANTILE = 0.9
HIGH_ENGAGEMENT = "Fort"
LOW_ENGAGEMENT = "Faible"

ENRICHED_COLUMNS = [
    "id", "author", "author_link", "text", "date", "likes", "comments", "shares", "theme", "followers",
    "engagement_total", "text_length", "day_of_week", "hour", "hashtags", "nbr_hashtags",
    "is_viral", "engagement_category",
]


def add_post_features(posts: DataFrame) -> DataFrame:
    """Add engagement_total, text_length, day_of_week, hour, hashtags and nbr_hashtags.

    All are built-in expressions evaluated in one projection; the hashtag
    array is computed once and shared by both hashtag columns.
    """
    tags = text.hashtag_array(F.col("text"))
    return (
        posts.withColumn("_tags", tags)
        .withColumns(
            {
                "engagement_total": (F.col("likes") + F.col("comments") + F.col("shares")).cast("bigint"),
                "text_length": text.text_length(F.col("text")),
                "day_of_week": calendar.day_of_week(F.col("date")),
                "hour": calendar.hour(F.col("date")),
                "hashtags": F.array_join(F.col("_tags"), " "),
                "nbr_hashtags": F.size(F.col("_tags")).cast("bigint"),
            }
        )
        .drop("_tags")
    )


def post_features(posts: DataFrame) -> DataFrame:
    """Per-post features over the whole history, without cleaning or thresholds."""
    return add_post_features(posts).select(
        "id", "engagement_total", "text_length", "day_of_week", "hour",
        calendar.time_of_day(F.col("hour")).alias("time_of_day"), "hashtags", "nbr_hashtags",
    )


def label_posts(featured: DataFrame, shares_threshold: int | None, engagement_threshold: int | None) -> DataFrame:
    """Add is_viral (shares at or above its threshold) and engagement_category.

    Ties at the threshold count as above. A null input gives a null is_viral
    but the low category, as a failed comparison is not a high one.
    """
    viral = F.col("shares") >= F.lit(shares_threshold).cast("bigint")
    strong = F.col("engagement_total") >= F.lit(engagement_threshold).cast("bigint")
    return featured.withColumns(
        {
            "is_viral": viral,
            "engagement_category": F.when(strong, F.lit(HIGH_ENGAGEMENT)).otherwise(F.lit(LOW_ENGAGEMENT)),
        }
    )


def thresholds(cleaned: DataFrame, q: float = VIRAL_QUANTILE) -> tuple[int | None, int | None]:
    """Nearest-rank q-quantiles of shares and of likes+comments+shares."""
    frame = cleaned.select(
        "shares", (F.col("likes") + F.col("comments") + F.col("shares")).alias("engagement_total")
    )
    shares_q, engagement_q = nearest_rank_values(frame, ["shares", "engagement_total"], q)
    return shares_q, engagement_q


def enrich_posts(posts: DataFrame, q: float = VIRAL_QUANTILE, **clean_options) -> DataFrame:
    """Clean the history, add post features and label viral and high-engagement posts.

    Thresholds are taken over the cleaned rows, after the dominant theme is
    capped. They are two scalars, computed eagerly by two small aggregate jobs
    and inlined as literals, so the returned plan joins nothing.
    """
    return _labelled(clean_posts(posts, **clean_options), q)


def enrich_history(posts: DataFrame, q: float = VIRAL_QUANTILE) -> DataFrame:
    """Add the same features and labels to every post: legacy themes are folded, but none is capped or dropped."""
    return _labelled(recode_theme(posts), q)


def _labelled(posts: DataFrame, q: float) -> DataFrame:
    shares_q, engagement_q = thresholds(posts, q)
    return label_posts(add_post_features(posts), shares_q, engagement_q).select(ENRICHED_COLUMNS)


def with_time_of_day(enriched: DataFrame) -> DataFrame:
    """Add the posting slot of each post's hour."""
    return enriched.withColumn("time_of_day", calendar.time_of_day(F.col("hour")))
