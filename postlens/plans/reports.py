"""Reports over the post history, each a function of (spark, tables_dir).

``tables_dir`` holds one Parquet table per name (``posts.parquet`` ...). Every
report reads the whole ``posts`` table and derives its answer with Spark.

Beside most reports sits a DuckDB statement computing the same answer over
the same tables registered as views under their names; the test suite runs
both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import clean, cohorts, features, ingest, kpis, reach, stats, text_ops
from postlens.operators.quantiles import approx_quantiles, nearest_rank_quantiles
from postlens.sources.tables import read_table

# ---------------------------------------------------------------------------
# DuckDB statements for the cleaned and enriched history, shared by the
# statements below.

CLEAN_POSTS_SQL = r"""
WITH recoded AS (
  SELECT id, author, author_link, text, date, likes, comments, shares,
         CASE theme WHEN 'DataScience' THEN 'IA' WHEN 'DataScienceInnovation' THEN 'IA'
                    WHEN 'Innovation' THEN 'Technology' WHEN 'Devoloppement' THEN 'Technology'
                    ELSE theme END AS theme,
         followers
  FROM posts WHERE theme IS NOT NULL
)
SELECT * FROM (SELECT * FROM recoded WHERE theme = 'IA' ORDER BY md5('42:' || id::VARCHAR), id LIMIT 220)
UNION ALL
SELECT * FROM recoded WHERE theme <> 'IA' AND theme <> 'hackathonsport'
"""

QUANTILE_THRESHOLDS_SQL = rf"""
WITH c AS ({CLEAN_POSTS_SQL}),
s AS (SELECT list_sort(list(shares)) AS sv, list_sort(list(likes + comments + shares)) AS ev, count(*) AS n FROM c)
SELECT CASE WHEN n = 0 THEN NULL ELSE sv[CAST(floor((n - 1) * 0.9 + 0.5) AS BIGINT) + 1] END AS shares_q90,
       CASE WHEN n = 0 THEN NULL ELSE ev[CAST(floor((n - 1) * 0.9 + 0.5) AS BIGINT) + 1] END AS engagement_q90
FROM s
"""

ENRICH_POSTS_SQL = rf"""
WITH c AS ({CLEAN_POSTS_SQL}),
f AS (
  SELECT *, likes + comments + shares AS engagement_total,
         CAST(len(string_split(text, ' ')) AS INTEGER) AS text_length,
         CAST(isodow(date) AS INTEGER) AS day_of_week, CAST(hour(date) AS INTEGER) AS hour,
         array_to_string(regexp_extract_all(text, '#[\p{{L}}\p{{N}}_]+'), ' ') AS hashtags,
         CAST(len(regexp_extract_all(text, '#[\p{{L}}\p{{N}}_]+')) AS BIGINT) AS nbr_hashtags
  FROM c
),
t AS ({QUANTILE_THRESHOLDS_SQL})
SELECT f.id, f.author, f.author_link, f.text, f.date, f.likes, f.comments, f.shares, f.theme, f.followers,
       f.engagement_total, f.text_length, f.day_of_week, f.hour, f.hashtags, f.nbr_hashtags,
       f.shares >= t.shares_q90 AS is_viral,
       CASE WHEN f.engagement_total >= t.engagement_q90 THEN 'Fort' ELSE 'Faible' END AS engagement_category
FROM f, t
"""

TIME_OF_DAY_SQL = """CASE WHEN hour IS NULL THEN NULL
     WHEN hour BETWEEN 6 AND 8 THEN 'Tôt le matin' WHEN hour BETWEEN 9 AND 11 THEN 'Milieu de matinée'
     WHEN hour BETWEEN 12 AND 16 THEN 'Après-midi' WHEN hour BETWEEN 17 AND 19 THEN 'Fin de journée'
     ELSE 'Soir' END"""

ENRICHED_WITH_SLOT_SQL = f"SELECT *, {TIME_OF_DAY_SQL} AS time_of_day FROM ({ENRICH_POSTS_SQL})"

# The whole history with the same features and labels: no theme is capped or left out.
RECODED_POSTS_SQL = """
SELECT id, author, author_link, text, date, likes, comments, shares,
       CASE theme WHEN 'DataScience' THEN 'IA' WHEN 'DataScienceInnovation' THEN 'IA'
                  WHEN 'Innovation' THEN 'Technology' WHEN 'Devoloppement' THEN 'Technology'
                  ELSE theme END AS theme,
       followers
FROM posts
"""
ENRICHED_HISTORY_SQL = ENRICH_POSTS_SQL.replace(CLEAN_POSTS_SQL, RECODED_POSTS_SQL)
HISTORY_WITH_SLOT_SQL = f"SELECT *, {TIME_OF_DAY_SQL} AS time_of_day FROM ({ENRICHED_HISTORY_SQL})"

DEDUP_POSTS_VIEW_SQL = """
SELECT id, author, author_link, text, date, likes, comments, shares, theme, followers FROM (
  SELECT *, row_number() OVER (PARTITION BY author_link, text ORDER BY id DESC) AS rn FROM posts
  WHERE author_link <> 'N/A' AND text <> 'N/A'
) WHERE rn = 1
UNION ALL
SELECT * FROM posts WHERE author_link = 'N/A' OR text = 'N/A'
"""


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched history (cleaned, featured and labelled), as a lazy plan."""
    return features.enrich_posts(_posts(spark, tables_dir))


def enriched_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post with features and labels, no theme capped or left out."""
    return features.enrich_history(_posts(spark, tables_dir))


# ---------------------------------------------------------------------------
# Cleaning and thresholds

def clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts after theme recoding, the IA cap and the theme exclusion."""
    return clean.clean_posts(_posts(spark, tables_dir))


THEME_COUNTS_SQL = f"SELECT theme, count(*) AS count FROM ({CLEAN_POSTS_SQL}) GROUP BY theme"


def theme_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per theme after cleaning."""
    return clean.theme_counts(clean_posts(spark, tables_dir))


def quantile_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact nearest-rank 90th percentiles of shares and engagement over cleaned posts."""
    cleaned = clean_posts(spark, tables_dir).select(
        "shares", (F.col("likes") + F.col("comments") + F.col("shares")).alias("engagement_total")
    )
    return nearest_rank_quantiles(
        cleaned, ["shares", "engagement_total"], features.VIRAL_QUANTILE, ["shares_q90", "engagement_q90"]
    )


POST_FEATURES_SQL = rf"""
SELECT id, likes + comments + shares AS engagement_total,
       CAST(len(string_split(text, ' ')) AS INTEGER) AS text_length,
       CAST(isodow(date) AS INTEGER) AS day_of_week, CAST(hour(date) AS INTEGER) AS hour,
       {TIME_OF_DAY_SQL.replace('hour', 'hour(date)')} AS time_of_day,
       array_to_string(regexp_extract_all(text, '#[\p{{L}}\p{{N}}_]+'), ' ') AS hashtags,
       CAST(len(regexp_extract_all(text, '#[\p{{L}}\p{{N}}_]+')) AS BIGINT) AS nbr_hashtags
FROM posts
"""


def post_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-post features over the whole history, without cleaning or thresholds."""
    return features.post_features(_posts(spark, tables_dir))


# ---------------------------------------------------------------------------
# The twelve KPI tables

NBRE_POSTS_SQL = f"""
SELECT count(*) AS nbre_postes, count(*) FILTER (WHERE engagement_category = 'Fort') AS nbre_fort,
       count(*) FILTER (WHERE is_viral) AS nbre_viraux
FROM ({ENRICH_POSTS_SQL})
"""

ENGAGEMENT_CATEGORY_PROPORTION_SQL = f"""
SELECT engagement_category, avg(text_length) AS mean_text_length FROM ({ENRICH_POSTS_SQL}) GROUP BY 1
"""

VIRAL_CATEGOY_PROPORTION_SQL = f"""
SELECT is_viral, avg(text_length) AS mean_text_length FROM ({ENRICH_POSTS_SQL}) GROUP BY 1
"""

HASHTAG_IMPACT_ALL_SQL = f"""
SELECT nbr_hashtags, count(*) AS posts, avg(engagement_total) AS mean_engagement_total,
       median(engagement_total) AS median_engagement_total, avg(shares) AS mean_shares,
       median(shares) AS median_shares
FROM ({ENRICH_POSTS_SQL}) GROUP BY 1
"""

TOP_HASHTAG_IMPACT_SQL = f"""
SELECT nbr_hashtags, mean_engagement_total, median_engagement_total, mean_shares, median_shares
FROM ({HASHTAG_IMPACT_ALL_SQL}) ORDER BY nbr_hashtags LIMIT 10
"""


def _top_hashtags_sql(cohort_filter: str) -> str:
    return rf"""
SELECT lower(h) AS hashtag, count(*) AS len
FROM (SELECT unnest(regexp_extract_all(hashtags, '#[\p{{L}}\p{{N}}_]+')) AS h
      FROM ({ENRICH_POSTS_SQL}) WHERE {cohort_filter})
GROUP BY 1 ORDER BY len DESC, hashtag LIMIT 15
"""


TOP_VIRAL_HASHTAGS_SQL = _top_hashtags_sql("is_viral")
TOP_ENGAGEMENT_HASHTAGS_SQL = _top_hashtags_sql("engagement_category = 'Fort'")

VIRAL_POST_THEME_REPARTITION_SQL = f"""
SELECT theme, count(*) AS count FROM ({ENRICH_POSTS_SQL}) WHERE is_viral GROUP BY 1
"""
ENGAGEMENT_POST_THEME_SQL = f"""
SELECT theme, count(*) AS count FROM ({ENRICH_POSTS_SQL}) WHERE engagement_category = 'Fort' GROUP BY 1
"""


def _timing_sql(cohort_filter: str, value: str, alias: str) -> str:
    return f"""
SELECT day_of_week, time_of_day, avg({value}) AS {alias}
FROM ({ENRICHED_WITH_SLOT_SQL})
WHERE {cohort_filter} AND day_of_week IS NOT NULL AND time_of_day IS NOT NULL
GROUP BY 1, 2
"""


VIRAL_TIMING_SQL = _timing_sql("is_viral", "engagement_total", "mean_engagement_total")
ENGAGEMENT_TIMING_SQL = _timing_sql("engagement_category = 'Fort'", "engagement_total", "mean_engagement_total")
VIRAL_SHARES_TIMING_SQL = _timing_sql("is_viral", "shares", "mean_shares")
ENGAGEMENT_SHARES_TIMING_SQL = _timing_sql("engagement_category = 'Fort'", "shares", "mean_shares")


def nbre_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All analysed posts, high-engagement posts and viral posts, in one row."""
    return kpis.nbre_posts(enriched(spark, tables_dir))


def engagement_category_proportion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean text length per engagement category."""
    return kpis.engagement_category_proportion(enriched(spark, tables_dir))


def viral_categoy_proportion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean text length of viral and non-viral posts."""
    return kpis.viral_categoy_proportion(enriched(spark, tables_dir))


def top_hashtag_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement and shares per hashtag count, for the ten smallest counts."""
    return kpis.top_hashtag_impact(enriched(spark, tables_dir))


def hashtag_impact_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement and shares per hashtag count, for every count present."""
    return kpis.hashtag_impact(enriched(spark, tables_dir))


def top_viral_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 most used hashtags of viral posts."""
    return kpis.top_viral_hashtags(enriched(spark, tables_dir))


def top_engagement_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 most used hashtags of high-engagement posts."""
    return kpis.top_engagement_hashtags(enriched(spark, tables_dir))


def viral_post_theme_repartition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viral posts per theme."""
    return kpis.viral_post_theme_repartition(enriched(spark, tables_dir))


def engagement_post_theme(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-engagement posts per theme."""
    return kpis.engagement_post_theme(enriched(spark, tables_dir))


def viral_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean engagement of viral posts per weekday and time slot."""
    return kpis.viral_timing(enriched(spark, tables_dir))


def engagement_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean engagement of high-engagement posts per weekday and time slot."""
    return kpis.engagement_timing(enriched(spark, tables_dir))


def viral_shares_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean shares of viral posts per weekday and time slot."""
    return kpis.viral_shares_timing(enriched(spark, tables_dir))


def engagement_shares_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean shares of high-engagement posts per weekday and time slot."""
    return kpis.engagement_shares_timing(enriched(spark, tables_dir))


# ---------------------------------------------------------------------------
# Cohort comparisons

COHORT_ROWS_SQL = f"""
SELECT 'viral' AS cohort, * FROM ({ENRICHED_WITH_SLOT_SQL}) WHERE is_viral
UNION ALL
SELECT 'fort' AS cohort, * FROM ({ENRICHED_WITH_SLOT_SQL}) WHERE engagement_category = 'Fort'
"""

THEME_SHARE_SQL = f"""
SELECT cohort, theme, count(*) AS posts, count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS share
FROM ({COHORT_ROWS_SQL}) GROUP BY 1, 2
"""

WEEKDAY_SHARE_SQL = f"""
WITH s AS (
  SELECT cohort, day_of_week, time_of_day, avg(engagement_total) AS m FROM ({COHORT_ROWS_SQL})
  WHERE day_of_week IS NOT NULL AND time_of_day IS NOT NULL GROUP BY 1, 2, 3
), d AS (SELECT cohort, day_of_week, sum(m) AS total FROM s GROUP BY 1, 2)
SELECT cohort, day_of_week, total, total / nullif(sum(total) OVER (PARTITION BY cohort), 0) AS share FROM d
"""

BEST_SLOTS_SQL = f"""
SELECT day_of_week, time_of_day, mean_engagement_total,
       CAST(row_number() OVER (ORDER BY mean_engagement_total DESC, day_of_week, time_of_day) AS INTEGER) AS rank
FROM ({VIRAL_TIMING_SQL})
"""

TIMING_PROFILE_SQL = f"""
SELECT cohort, day_of_week, time_of_day, count(*) AS count, avg(engagement_total) AS mean_engagement_total,
       avg(shares) AS mean_shares, array_to_string(list_sort(list(DISTINCT theme)), ', ') AS themes,
       string_agg(hashtags, ', ' ORDER BY id) AS hashtags
FROM ({COHORT_ROWS_SQL})
WHERE day_of_week IS NOT NULL AND time_of_day IS NOT NULL
GROUP BY 1, 2, 3
"""

COHORT_COMPARISON_SQL = rf"""
WITH t AS ({COHORT_ROWS_SQL}),
s AS (SELECT cohort, count(*) AS posts, avg(text_length) AS mean_text_length, avg(followers) AS mean_followers
      FROM t GROUP BY 1),
th AS (SELECT cohort, theme, row_number() OVER (PARTITION BY cohort ORDER BY count(*) DESC, theme) AS rn
       FROM t GROUP BY 1, 2),
tg AS (SELECT cohort, h, row_number() OVER (PARTITION BY cohort ORDER BY count(*) DESC, h) AS rn
       FROM (SELECT cohort, lower(unnest(regexp_extract_all(hashtags, '#[\p{{L}}\p{{N}}_]+'))) AS h FROM t)
       GROUP BY 1, 2)
SELECT s.cohort, s.posts, s.mean_text_length, s.mean_followers, th.theme AS top_theme, tg.h AS top_hashtag
FROM s LEFT JOIN th ON th.cohort = s.cohort AND th.rn = 1 LEFT JOIN tg ON tg.cohort = s.cohort AND tg.rn = 1
"""


def theme_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each theme's share of the viral and of the high-engagement cohort."""
    return cohorts.theme_share(enriched(spark, tables_dir))


def weekday_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each weekday's share of the summed slot mean engagement, per cohort."""
    return cohorts.weekday_share(enriched(spark, tables_dir))


def best_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday and time slots of viral posts ranked by mean engagement, best first."""
    return cohorts.best_slots(viral_timing(spark, tables_dir))


def timing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full weekday and slot profile of both cohorts."""
    return cohorts.timing_profile(enriched(spark, tables_dir))


def cohort_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viral against high-engagement posts side by side."""
    return cohorts.cohort_comparison(enriched(spark, tables_dir))


# ---------------------------------------------------------------------------
# Descriptive statistics


def _union_sql(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


DESCRIBE_NUMERIC_SQL = f"""
WITH e AS ({ENRICH_POSTS_SQL}), u AS (
{_union_sql([f"SELECT '{c}' AS col, CAST({c} AS DOUBLE) AS v FROM e" for c in stats.NUMERIC_FEATURES])}
)
SELECT col AS "column", count(v) AS count, count(*) - count(v) AS nulls, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM u GROUP BY col
"""

DESCRIBE_CATEGORICAL_SQL = f"""
WITH e AS ({ENRICHED_WITH_SLOT_SQL}), u AS (
{_union_sql([f"SELECT '{c}' AS col, CAST({c} AS VARCHAR) AS value FROM e" for c in stats.CATEGORICAL_FEATURES])}
), c AS (SELECT col, value, count(*) AS n FROM u WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY col ORDER BY n DESC, value) AS rn FROM c)
SELECT col AS "column", sum(n)::BIGINT AS count, count(*) AS "unique", max(CASE WHEN rn = 1 THEN value END) AS top,
       max(n) AS freq
FROM r GROUP BY col
"""

DRIVER_CORRELATIONS_SQL = f"""
WITH e AS ({ENRICH_POSTS_SQL})
{_union_sql([f"SELECT '{d}' AS driver, '{t}' AS target, corr({d}, {t}) AS correlation FROM e"
             for d in stats.CORRELATION_DRIVERS for t in stats.CORRELATION_TARGETS])}
"""

CORRELATION_MATRIX_SQL = f"""
WITH e AS ({ENRICH_POSTS_SQL})
{_union_sql([f"SELECT '{a}' AS column_a, '{b}' AS column_b, corr({a}, {b}) AS correlation FROM e"
             for a in stats.CORRELATION_FEATURES for b in stats.CORRELATION_FEATURES])}
"""

LENGTH_STATS_BY_ENGAGEMENT_SQL = f"""
SELECT engagement_category, avg(text_length) AS mean_text_length, median(text_length) AS median_text_length,
       stddev_samp(text_length) AS std_text_length, count(*) AS count
FROM ({ENRICH_POSTS_SQL}) GROUP BY 1
"""

LENGTH_STATS_BY_VIRALITY_SQL = f"""
SELECT is_viral, avg(text_length) AS mean_text_length, median(text_length) AS median_text_length,
       stddev_samp(text_length) AS std_text_length, count(*) AS count, avg(followers) AS mean_followers
FROM ({ENRICH_POSTS_SQL}) GROUP BY 1
"""

BOX_STATS_SQL = f"""
WITH e AS ({ENRICH_POSTS_SQL}), u AS (
  SELECT 'engagement_category' AS group_by, engagement_category AS group_value, CAST(text_length AS DOUBLE) AS x FROM e
  UNION ALL
  SELECT 'is_viral', CAST(is_viral AS VARCHAR), CAST(text_length AS DOUBLE) FROM e
), q AS (
  SELECT group_by, group_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3 FROM u GROUP BY 1, 2
)
SELECT q.group_by, q.group_value, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM u JOIN q ON u.group_by = q.group_by AND u.group_value = q.group_value
GROUP BY 1, 2, 3, 4, 5
"""


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of each numeric segmentation feature."""
    return stats.describe_numeric(enriched(spark, tables_dir))


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, distinct values, top value and its frequency for each categorical feature."""
    return stats.describe_categorical(features.with_time_of_day(enriched(spark, tables_dir)))


def driver_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of hashtag count and followers with engagement and shares."""
    return stats.driver_correlations(enriched(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson matrix of the numeric segmentation features."""
    return stats.correlation_matrix(enriched(spark, tables_dir))


def length_stats_by_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text length statistics per engagement category."""
    return stats.length_stats(enriched(spark, tables_dir), "engagement_category")


def length_stats_by_virality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text length statistics and mean followers of viral against non-viral posts."""
    return stats.length_stats(enriched(spark, tables_dir), "is_viral", with_followers=True)


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of text length per engagement category and per virality."""
    return stats.box_stats(enriched(spark, tables_dir))


def approx_engagement_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate engagement percentiles over the whole history (sketch-based, bounded memory)."""
    engagement = _posts(spark, tables_dir).select(
        (F.col("likes") + F.col("comments") + F.col("shares")).alias("engagement_total")
    )
    return approx_quantiles(engagement, "engagement_total")


# ---------------------------------------------------------------------------
# Text


EXPLODE_HASHTAGS_SQL = r"""
SELECT id, CAST(unnest(range(1, len(m) + 1)) AS INTEGER) AS ordinal, lower(unnest(m)) AS hashtag
FROM (SELECT id, regexp_extract_all(text, '#[\p{L}\p{N}_]+') AS m FROM posts)
"""

POST_SENTIMENT_SQL = r"""
WITH w AS (SELECT id, unnest(list_transform(regexp_extract_all(text, '\p{L}+'), lambda x: lower(x))) AS word FROM posts),
s AS (SELECT id, avg(l.polarity) AS sentiment FROM w JOIN lexicon l ON l.word = w.word GROUP BY id)
SELECT p.id, coalesce(s.sentiment, 0.0) AS sentiment FROM posts p LEFT JOIN s ON s.id = p.id
"""


def explode_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One lower-cased row per hashtag occurrence in every post of the history."""
    return text_ops.explode_hashtags(_posts(spark, tables_dir))


def post_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon polarity of every post, in [-1, 1]."""
    return text_ops.post_sentiment(_posts(spark, tables_dir), read_table(spark, tables_dir, "lexicon"))


# ---------------------------------------------------------------------------
# Trends and lifts

HASHTAG_TREND_SQL = rf"""
SELECT CAST(date_trunc('week', date) AS DATE) AS week, lower(tag) AS hashtag, count(*) AS occurrences,
       count(DISTINCT id) AS posts
FROM (SELECT id, date, unnest(regexp_extract_all(text, '#[\p{{L}}\p{{N}}_]+')) AS tag
      FROM ({DEDUP_POSTS_VIEW_SQL}) WHERE date IS NOT NULL)
GROUP BY 1, 2
"""

THEME_TIMING_LIFT_SQL = f"""
WITH s AS (
  SELECT theme, day_of_week, time_of_day, count(*) AS posts, sum(engagement_total) AS total
  FROM ({HISTORY_WITH_SLOT_SQL}) WHERE day_of_week IS NOT NULL AND time_of_day IS NOT NULL GROUP BY 1, 2, 3
), m AS (SELECT *, sum(total) OVER (PARTITION BY theme) / sum(posts) OVER (PARTITION BY theme) AS tm FROM s)
SELECT theme, day_of_week, time_of_day, posts, total / posts AS mean_engagement_total,
       tm AS theme_mean_engagement_total, (total / posts) / nullif(tm, 0) AS lift
FROM m
"""


def hashtag_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly occurrences and posts of each hashtag over the whole history."""
    return text_ops.hashtag_trend(ingest.dedup_posts(_posts(spark, tables_dir)))


def theme_timing_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per theme, how much each weekday and slot lifts engagement over the theme's mean."""
    return cohorts.theme_timing_lift(enriched_history(spark, tables_dir))


HASHTAG_ENGAGEMENT_LIFT_SQL = rf"""
WITH e AS ({ENRICHED_HISTORY_SQL}),
tot AS (SELECT count(*) AS n, sum(engagement_total) AS s FROM e),
t AS (
  SELECT hashtag, count(*) AS posts, sum(engagement_total) AS s
  FROM (SELECT id, engagement_total,
               unnest(list_distinct(list_transform(regexp_extract_all(hashtags, '#[\p{{L}}\p{{N}}_]+'),
                                                   lambda x: lower(x)))) AS hashtag
        FROM e)
  GROUP BY hashtag HAVING count(*) >= 5
)
SELECT t.hashtag, t.posts, t.s / t.posts AS mean_engagement_with,
       CASE WHEN tot.n - t.posts > 0 THEN (tot.s - t.s) / (tot.n - t.posts) END AS mean_engagement_without,
       (t.s / t.posts) / nullif(CASE WHEN tot.n - t.posts > 0 THEN (tot.s - t.s) / (tot.n - t.posts) END, 0) AS lift
FROM t, tot
"""

AUTHOR_REACH_SQL = f"""
SELECT author_link, count(*) AS posts, avg(engagement_total) AS mean_engagement_total,
       avg(CASE WHEN coalesce(is_viral, false) THEN 1.0 ELSE 0.0 END) AS viral_share,
       arg_max(followers, id) AS followers
FROM ({ENRICHED_HISTORY_SQL}) WHERE author_link <> 'N/A' GROUP BY author_link
"""


def hashtag_engagement_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement of posts using each common hashtag against posts not using it."""
    return reach.hashtag_engagement_lift(enriched_history(spark, tables_dir))


def author_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: posts, mean engagement, viral share and latest follower count."""
    return reach.author_reach(enriched_history(spark, tables_dir))


MONTHLY_SLOT_LIFT_SQL = f"""
WITH s AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, day_of_week, time_of_day, count(*) AS posts,
         sum(engagement_total) AS total
  FROM ({HISTORY_WITH_SLOT_SQL})
  WHERE coalesce(is_viral, false) AND day_of_week IS NOT NULL AND time_of_day IS NOT NULL
  GROUP BY 1, 2, 3
), m AS (SELECT *, sum(total) OVER (PARTITION BY month) / sum(posts) OVER (PARTITION BY month) AS mm FROM s)
SELECT month, day_of_week, time_of_day, posts, total / posts AS mean_engagement_total,
       mm AS month_mean_engagement_total, (total / posts) / nullif(mm, 0) AS lift
FROM m
"""


def monthly_slot_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, how much each weekday and slot lifts viral engagement over the month's mean."""
    return cohorts.monthly_slot_lift(enriched_history(spark, tables_dir))


FOLLOWER_ENGAGEMENT_BANDS_SQL = f"""
SELECT follower_band, CASE WHEN follower_band >= 0 THEN CAST(10 ** follower_band AS BIGINT) ELSE 0 END AS band_floor,
       posts, mean_engagement_total, median_engagement_total, viral_share
FROM (
  SELECT CAST(CASE WHEN followers > 0 THEN length(CAST(followers AS VARCHAR)) - 1 ELSE -1 END AS INTEGER) AS follower_band,
         count(*) AS posts, avg(engagement_total) AS mean_engagement_total,
         median(engagement_total) AS median_engagement_total,
         avg(CASE WHEN coalesce(is_viral, false) THEN 1.0 ELSE 0.0 END) AS viral_share
  FROM ({ENRICHED_HISTORY_SQL}) GROUP BY 1
)
"""


def follower_engagement_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement and viral share per follower-count band."""
    return reach.follower_engagement_bands(enriched_history(spark, tables_dir))


SENTIMENT_ENGAGEMENT_SQL = rf"""
WITH e AS ({ENRICHED_HISTORY_SQL}),
w AS (SELECT id, unnest(list_transform(regexp_extract_all(text, '\p{{L}}+'), lambda x: lower(x))) AS word FROM e),
s AS (SELECT id, avg(l.polarity) AS sentiment FROM w JOIN lexicon l ON l.word = w.word GROUP BY id),
t AS (SELECT e.id, e.engagement_total, e.is_viral, round(coalesce(s.sentiment, 0.0), 9) AS sentiment
      FROM e LEFT JOIN s ON s.id = e.id)
SELECT CASE WHEN sentiment < -0.1 THEN 'negative' WHEN sentiment > 0.1 THEN 'positive' ELSE 'neutral' END AS tone,
       count(*) AS posts, avg(engagement_total) AS mean_engagement_total,
       median(engagement_total) AS median_engagement_total,
       avg(CASE WHEN coalesce(is_viral, false) THEN 1.0 ELSE 0.0 END) AS viral_share
FROM t GROUP BY 1
"""


def sentiment_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement and viral share of negative, neutral and positive posts."""
    return text_ops.sentiment_engagement(enriched_history(spark, tables_dir), read_table(spark, tables_dir, "lexicon"))


POSTING_FREQUENCY_SQL = f"""
SELECT author_link, CAST(date_trunc('week', date) AS DATE) AS week, count(*) AS posts,
       avg(engagement_total) AS mean_engagement_total
FROM ({ENRICHED_HISTORY_SQL.replace("FROM posts", f"FROM ({DEDUP_POSTS_VIEW_SQL})")})
WHERE author_link <> 'N/A' AND date IS NOT NULL
GROUP BY 1, 2
"""


def posting_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per author and week with their mean engagement."""
    return reach.posting_frequency(features.enrich_history(ingest.dedup_posts(_posts(spark, tables_dir))))


THEME_GROWTH_SQL = f"""
SELECT CASE theme WHEN 'DataScience' THEN 'IA' WHEN 'DataScienceInnovation' THEN 'IA'
                  WHEN 'Innovation' THEN 'Technology' WHEN 'Devoloppement' THEN 'Technology' ELSE theme END AS theme,
       CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS posts,
       avg(likes + comments + shares) AS mean_engagement_total
FROM ({DEDUP_POSTS_VIEW_SQL}) WHERE theme IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2
"""


def theme_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and mean engagement per theme and month over the whole history."""
    return cohorts.theme_growth(ingest.dedup_posts(_posts(spark, tables_dir)))


SLOT_RECOMMENDATION_SQL = f"""
SELECT * FROM (
  SELECT theme, day_of_week, time_of_day, posts, mean_engagement_total,
         CAST(row_number() OVER (PARTITION BY theme ORDER BY mean_engagement_total DESC, day_of_week, time_of_day)
              AS INTEGER) AS rank
  FROM (
    SELECT theme, day_of_week, time_of_day, count(*) AS posts, avg(engagement_total) AS mean_engagement_total
    FROM ({HISTORY_WITH_SLOT_SQL})
    WHERE coalesce(is_viral, false) AND day_of_week IS NOT NULL AND time_of_day IS NOT NULL
    GROUP BY 1, 2, 3 HAVING count(*) >= 3
  )
) WHERE rank <= 3
"""


def slot_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per theme, the three best weekday and slot combinations for viral engagement."""
    return cohorts.slot_recommendation(enriched_history(spark, tables_dir))


def _summary(posts: DataFrame, variant: str) -> DataFrame:
    e = features.enrich_posts(posts)
    shares_q, engagement_q = features.thresholds(clean.clean_posts(posts))
    return kpis.nbre_posts(e).select(
        F.lit(variant).alias("variant"), "nbre_postes", "nbre_fort", "nbre_viraux",
        F.lit(shares_q).cast("bigint").alias("shares_q90"), F.lit(engagement_q).cast("bigint").alias("engagement_q90"),
    )


def dedup_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post counts and thresholds of the analysis with and without collapsing re-collected posts."""
    posts = _posts(spark, tables_dir)
    return _summary(posts, "all_loads").unionByName(_summary(ingest.dedup_posts(posts), "latest_load"))


def _deduped_sql(statement: str) -> str:
    """The same statement over the history with re-collected posts collapsed."""
    return statement.replace("FROM posts WHERE theme IS NOT NULL", "FROM (" + DEDUP_POSTS_VIEW_SQL + ") WHERE theme IS NOT NULL")

DEDUP_EFFECT_SQL = f"""
SELECT 'all_loads' AS variant, n.*, t.* FROM ({NBRE_POSTS_SQL}) n, ({QUANTILE_THRESHOLDS_SQL}) t
UNION ALL
SELECT 'latest_load', n.*, t.* FROM ({_deduped_sql(NBRE_POSTS_SQL)}) n, ({_deduped_sql(QUANTILE_THRESHOLDS_SQL)}) t
"""
