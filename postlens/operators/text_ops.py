"""Text-level operators: hashtag occurrences and lexicon sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import text

# Lexicons above this many rows are joined with a shuffle instead of broadcast.
BROADCAST_LEXICON_ROWS = 2_000_000


def explode_hashtags(posts: DataFrame) -> DataFrame:
    """One lower-cased row per hashtag occurrence: (id, ordinal from 1, hashtag)."""
    return posts.select(
        "id", F.posexplode(text.hashtag_array(F.col("text"))).alias("pos", "tag")
    ).select("id", (F.col("pos") + 1).cast("int").alias("ordinal"), F.lower("tag").alias("hashtag"))


def post_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean lexicon polarity of each post's words; 0.0 when no word matches.

    Words are maximal runs of Unicode letters, lower-cased. Word rows are
    generated per post inside its partition and joined to the lexicon; the
    per-post mean is combined map-side, so the shuffle carries about one row
    per post. The lexicon is broadcast only when its row count is under a
    fixed bound.
    """
    occurrences = posts.select("id", F.explode_outer(text.words(F.col("text"))).alias("word"))
    lex = lexicon.select("word", "polarity")
    if lex.count() <= BROADCAST_LEXICON_ROWS:
        lex = F.broadcast(lex)
    return (
        occurrences.join(lex, "word", "left")
        .groupBy("id")
        .agg(F.coalesce(F.avg("polarity"), F.lit(0.0)).alias("sentiment"))
    )


def hashtag_trend(posts: DataFrame) -> DataFrame:
    """Weekly use of each hashtag (lower-cased): occurrences and distinct posts per ISO week.

    Posts without a date belong to no week. Weeks start on Monday.
    """
    tagged = posts.where(F.col("date").isNotNull()).select(
        "id",
        F.date_trunc("week", F.col("date")).cast("date").alias("week"),
        F.explode(text.hashtag_array(F.col("text"))).alias("tag"),
    )
    return tagged.groupBy("week", F.lower("tag").alias("hashtag")).agg(
        F.count(F.lit(1)).alias("occurrences"), F.countDistinct("id").alias("posts")
    )


# Sentiment scores within this distance of zero count as neutral; scores are
# compared at this many decimals.
NEUTRAL_BAND = 0.1
SCORE_DECIMALS = 9


def sentiment_engagement(enriched: DataFrame, lexicon: DataFrame, neutral: float = NEUTRAL_BAND) -> DataFrame:
    """Posts, mean and median engagement and viral share per tone ('negative', 'neutral', 'positive').

    Each enriched post is scored with :func:`post_sentiment`; the scores join
    back on the unique post id.
    """
    scores = post_sentiment(enriched.select("id", "text"), lexicon)
    # Rounded first, so a mean that sits on a band edge does not flip with summation order.
    score = F.round(F.col("sentiment"), SCORE_DECIMALS)
    tone = (
        F.when(score < F.lit(-neutral), F.lit("negative"))
        .when(score > F.lit(neutral), F.lit("positive"))
        .otherwise(F.lit("neutral"))
    )
    return (
        enriched.select("id", "engagement_total", "is_viral")
        .join(scores, "id")
        .groupBy(tone.alias("tone"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.avg("engagement_total").alias("mean_engagement_total"),
            F.median("engagement_total").alias("median_engagement_total"),
            F.avg(F.coalesce(F.col("is_viral"), F.lit(False)).cast("double")).alias("viral_share"),
        )
    )


def hashtag_pairs(posts: DataFrame) -> DataFrame:
    """Every two different hashtags that share a post: posts with both, lift over chance and mean engagement.

    A hashtag counts once per post, whatever its case. Pairs are counted before the shuffle, so a pair in every post
    costs one row per task; how often a single hashtag is used is joined to the counted pairs only.
    """
    tags = F.array_sort(F.array_distinct(F.transform(text.hashtag_array(F.col("text")), lambda tag: F.lower(tag))))
    tagged = posts.select(tags.alias("tags"), (F.col("likes") + F.col("comments") + F.col("shares")).alias("engagement_total"))
    uses = tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("uses"))
    total = posts.count()

    first = tagged.where(F.size("tags") > 1).select("engagement_total", "tags", F.posexplode("tags").alias("place", "hashtag_a"))
    later = F.slice("tags", F.col("place") + 2, F.size("tags"))
    pairs = (
        first.select("engagement_total", "hashtag_a", F.explode(later).alias("hashtag_b"))
        .groupBy("hashtag_a", "hashtag_b")
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("engagement_total").alias("mean_engagement_total"))
    )
    for side in ("hashtag_a", "hashtag_b"):
        pairs = pairs.join(uses.select(F.col("tag").alias(side), F.col("uses").alias(f"{side}_uses")), side)
    lift = F.col("posts") * F.lit(float(total)) / (F.col("hashtag_a_uses").cast("double") * F.col("hashtag_b_uses"))
    return pairs.select("hashtag_a", "hashtag_b", "posts", lift.alias("lift"), "mean_engagement_total")
