"""Collection and loading jobs, each a function of (spark, tables_dir).

They read the collected tables (``raw_posts``, ``authors``, ``search_pages``,
``profile_pages``) and the typed history (``posts``). Jobs that must leave a
table behind write it under the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import calendar
from postlens.operators import ingest
from postlens.session import fresh_dir, new_output
from postlens.sources import history, pages
from postlens.sources.tables import POST_COLUMNS, read_table

# ---------------------------------------------------------------------------
# Collected rows

THEME_QUOTA_SQL = "SELECT * FROM raw_posts WHERE position < 7"

DISTINCT_AUTHORS_SQL = """
SELECT DISTINCT run, author_link FROM raw_posts WHERE author_link IS NOT NULL AND author_link <> 'N/A'
"""

ATTACH_FOLLOWERS_SQL = """
SELECT r.run, r.captured_at, r.position, r.author, r.author_link, r.text, r.date, r.likes, r.comments, r.shares,
       r.theme, coalesce(a.followers, 0) AS followers
FROM raw_posts r
LEFT JOIN (SELECT run, author_link, max(followers) AS followers FROM authors
           WHERE author_link IS NOT NULL AND author_link <> 'N/A' GROUP BY 1, 2) a
  ON a.run = r.run AND a.author_link = r.author_link
"""

_PLAIN = r"'^[+-]?[0-9]+(\.[0-9]*)?$'"
_DATE_OK = (
    r"(regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') "
    r"AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
)

VALIDATE_RAW_POSTS_SQL = rf"""
WITH r AS (SELECT * FROM raw_posts)
SELECT 'missing_author' AS rule, count(*) FILTER (WHERE author_link IS NULL OR author_link = 'N/A') AS failing_rows FROM r
UNION ALL SELECT 'missing_text', count(*) FILTER (WHERE text IS NULL OR text = 'N/A') FROM r
UNION ALL SELECT 'bad_likes', count(*) FILTER (WHERE NOT coalesce(regexp_matches(trim(likes), {_PLAIN}), false)) FROM r
UNION ALL SELECT 'bad_comments', count(*) FILTER (WHERE NOT coalesce(regexp_matches(trim(comments), {_PLAIN}), false)) FROM r
UNION ALL SELECT 'bad_shares', count(*) FILTER (WHERE NOT coalesce(regexp_matches(trim(shares), {_PLAIN}), false)) FROM r
UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE NOT coalesce({_DATE_OK}, false)) FROM r
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * FROM r))
UNION ALL SELECT 'repeated_post',
  (SELECT count(*) FROM r WHERE author_link IS NOT NULL AND author_link <> 'N/A' AND text IS NOT NULL)
  - (SELECT count(*) FROM (SELECT DISTINCT author_link, text FROM r
                           WHERE author_link IS NOT NULL AND author_link <> 'N/A' AND text IS NOT NULL))
"""


def _count_sql(c: str) -> str:
    return (
        f"CASE WHEN coalesce(regexp_matches(trim({c}), {_PLAIN}), false) "
        f"THEN coalesce(TRY_CAST(regexp_extract(trim({c}), '^([+-]?[0-9]+)', 1) AS BIGINT), 0) ELSE 0 END"
    )


# Every typed column of a loaded row; the id is left out because its values are open.
LOAD_RAW_POSTS_WITHOUT_ID_SQL = f"""
SELECT r.author, r.author_link, coalesce(r.text, 'N/A') AS text,
       CASE WHEN {_DATE_OK} THEN CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS date,
       {_count_sql('likes')} AS likes, {_count_sql('comments')} AS comments, {_count_sql('shares')} AS shares,
       r.theme, coalesce(a.followers, 0) AS followers
FROM raw_posts r
LEFT JOIN (SELECT run, author_link, max(followers) AS followers FROM authors
           WHERE author_link IS NOT NULL AND author_link <> 'N/A' GROUP BY 1, 2) a
  ON a.run = r.run AND a.author_link = r.author_link
"""

DEDUP_POSTS_SQL = """
SELECT id, author, author_link, text, date, likes, comments, shares, theme, followers FROM (
  SELECT *, row_number() OVER (PARTITION BY author_link, text ORDER BY id DESC) AS rn FROM posts
  WHERE author_link <> 'N/A' AND text <> 'N/A'
) WHERE rn = 1
UNION ALL
SELECT * FROM posts WHERE author_link = 'N/A' OR text = 'N/A'
"""

SNAPSHOT_HISTORY_SQL = "SELECT * FROM posts"


def theme_quota(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected rows within the per-theme quota of each run."""
    return ingest.theme_quota(read_table(spark, tables_dir, "raw_posts"))


def distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct author profiles of each run to look up."""
    return ingest.distinct_authors(read_table(spark, tables_dir, "raw_posts"))


def attach_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected rows with their run's follower lookup."""
    return ingest.attach_followers(read_table(spark, tables_dir, "raw_posts"), read_table(spark, tables_dir, "authors"))


def validate_raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality report on collected rows, one row per rule."""
    return ingest.validate_raw_posts(read_table(spark, tables_dir, "raw_posts"))


def dedup_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history with re-collected posts collapsed to their latest load."""
    return ingest.dedup_posts(read_table(spark, tables_dir, "posts"))


def extract_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follower count of every saved profile page."""
    return pages.extract_followers(read_table(spark, tables_dir, "profile_pages"))


def latest_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current follower count per author profile."""
    return ingest.latest_followers(extract_followers(spark, tables_dir))


def extract_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw string rows of every post block of every saved search page."""
    return pages.extract_posts(read_table(spark, tables_dir, "search_pages"))


def resolve_dates(extracted: DataFrame) -> DataFrame:
    """Replace each age label by the date string the collector stores."""
    return extracted.withColumn("date", calendar.resolve_relative_date(F.col("age_label"), F.col("captured_at")))


def resolve_relative_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date string of every extracted post block."""
    return resolve_dates(extract_posts(spark, tables_dir)).select("run", "theme", "position", "date")


def load_raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type collected rows, attach follower lookups and append them to a history copy.

    The history copy is seeded from ``posts`` in a fresh folder under the
    shared checkpoint folder; each run's rows land in their own batch
    partition. Returns the typed rows that were appended, read back.
    """
    target = fresh_dir(spark, "history")
    history.start_history(read_table(spark, tables_dir, "posts"), target)
    with_followers = ingest.attach_followers(
        read_table(spark, tables_dir, "raw_posts"), read_table(spark, tables_dir, "authors")
    )
    rows = ingest.type_raw_posts(with_followers, keep=("run",)).withColumnRenamed("run", history.BATCH_COLUMN)
    history.append_batch(rows, target)
    return (
        spark.read.schema(history.HISTORY_SCHEMA).parquet(target)
        .where(F.col(history.PART_COLUMN) != F.lit(history.SEED_PART))
        .select(POST_COLUMNS)
    )


def snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot of the whole history, written as Parquet and read back."""
    with new_output(spark, tables_dir, "snapshot", "posts") as target:
        return history.write_snapshot(read_table(spark, tables_dir, "posts"), target)


def raw_rows_from_pages(search_pages: DataFrame, within_quota: bool = False) -> DataFrame:
    """Collected string rows, as the collector wrote them, from saved search pages.

    Age labels are resolved against each page's capture time. All posts are
    kept unless ``within_quota`` asks for the per-theme quota.
    """
    extracted = pages.extract_posts(search_pages)
    extracted = ingest.theme_quota(extracted) if within_quota else extracted
    return resolve_dates(extracted).select(
        "run", "captured_at", "position", "author", "author_link", "text", "date", "likes", "comments", "shares",
        "theme",
    )


def follower_lookups_from_profiles(raw_rows: DataFrame, profile_pages: DataFrame) -> DataFrame:
    """Per (run, author_link), the latest follower count read from saved profiles (authors table shape)."""
    latest = ingest.latest_followers(pages.extract_followers(profile_pages))
    links = ingest.distinct_authors(raw_rows)
    return links.join(latest.select("author_link", "followers"), "author_link", "inner")


def ingest_pages(spark: SparkSession, search_pages: DataFrame, profile_pages: DataFrame, history_path: str) -> DataFrame:
    """Daily load: saved pages become typed posts appended to the history, one batch per run.

    Returns the typed rows of this load.
    """
    raw = raw_rows_from_pages(search_pages).persist()
    try:
        authors = follower_lookups_from_profiles(raw, profile_pages)
        with_followers = ingest.attach_followers(raw, authors)
        rows = ingest.type_raw_posts(with_followers, keep=("run",)).withColumnRenamed("run", history.BATCH_COLUMN)
        history.append_batch(rows, history_path)
    finally:
        raw.unpersist()
    runs = search_pages.select(F.col("run").alias(history.BATCH_COLUMN)).distinct()
    return (
        spark.read.schema(history.HISTORY_SCHEMA).parquet(history_path)
        .where(F.col(history.PART_COLUMN) != F.lit(history.SEED_PART))
        .join(runs, history.BATCH_COLUMN, "left_semi")
        .select(POST_COLUMNS)
    )


def daily_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved search and profile pages become typed posts appended to a copy of the history.

    Returns the whole updated history.
    """
    target = fresh_dir(spark, "history")
    history.start_history(read_table(spark, tables_dir, "posts"), target)
    ingest_pages(
        spark, read_table(spark, tables_dir, "search_pages"), read_table(spark, tables_dir, "profile_pages"), target
    )
    return history.read_history(spark, target)


AUTHOR_FOLLOWER_GROWTH_SQL = r"""
WITH l AS (
  SELECT author_link, run, max(followers) AS followers FROM authors
  WHERE author_link IS NOT NULL AND author_link <> 'N/A' GROUP BY 1, 2
), t AS (
  SELECT *, CAST(try_strptime(nullif(regexp_extract(run, '_([0-9]{2}_[0-9]{2}_[0-9]{2}_[0-9]{2}_[0-9]{4})$', 1), ''),
                              '%H_%M_%d_%m_%Y') AS TIMESTAMP) AS run_time FROM l
)
SELECT author_link, run, run_time, followers,
       lag(followers) OVER (PARTITION BY author_link ORDER BY run_time NULLS FIRST, run) AS previous_followers,
       followers - lag(followers) OVER (PARTITION BY author_link ORDER BY run_time NULLS FIRST, run) AS growth
FROM t
"""


def author_follower_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follower count of each author per run and its change since the previous run."""
    return ingest.author_follower_growth(read_table(spark, tables_dir, "authors"))


RUN_QUALITY_SQL = rf"""
WITH r AS (SELECT * FROM raw_posts),
n AS (SELECT run, count(*) AS rows FROM r GROUP BY run),
f AS (
  SELECT run, 'missing_author' AS rule, count(*) FILTER (WHERE author_link IS NULL OR author_link = 'N/A') AS failing_rows FROM r GROUP BY run
  UNION ALL SELECT run, 'missing_text', count(*) FILTER (WHERE text IS NULL OR text = 'N/A') FROM r GROUP BY run
  UNION ALL SELECT run, 'bad_likes', count(*) FILTER (WHERE NOT coalesce(regexp_matches(trim(likes), {_PLAIN}), false)) FROM r GROUP BY run
  UNION ALL SELECT run, 'bad_comments', count(*) FILTER (WHERE NOT coalesce(regexp_matches(trim(comments), {_PLAIN}), false)) FROM r GROUP BY run
  UNION ALL SELECT run, 'bad_shares', count(*) FILTER (WHERE NOT coalesce(regexp_matches(trim(shares), {_PLAIN}), false)) FROM r GROUP BY run
  UNION ALL SELECT run, 'bad_date', count(*) FILTER (WHERE NOT coalesce({_DATE_OK}, false)) FROM r GROUP BY run
  UNION ALL SELECT run, 'repeated_row', count(*) - count(DISTINCT r) FROM r GROUP BY run
  UNION ALL SELECT run, 'repeated_post',
    count(*) FILTER (WHERE author_link IS NOT NULL AND author_link <> 'N/A' AND text IS NOT NULL)
    - count(DISTINCT (author_link, text)) FILTER (WHERE author_link IS NOT NULL AND author_link <> 'N/A' AND text IS NOT NULL)
  FROM r GROUP BY run
)
SELECT f.run, f.rule, f.failing_rows, n.rows, f.failing_rows / n.rows AS share FROM f JOIN n ON n.run = f.run
"""


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection run, how many of its rows fail each data-quality rule."""
    return ingest.run_quality(read_table(spark, tables_dir, "raw_posts"))


def page_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved search page, the post blocks found and how many lack each field."""
    return pages.page_coverage(read_table(spark, tables_dir, "search_pages"))


def caption_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile pages per follower-caption form, with how many read as zero followers."""
    return pages.caption_formats(read_table(spark, tables_dir, "profile_pages"))
