"""From collected rows to the typed post history.

Collected rows arrive as strings, one batch per collection run. These
operators keep the per-theme quota, look up follower counts for the run's
authors, report data-quality problems, cast the rows to the history schema
with stable ids, and collapse re-collected posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import values
from postlens.sources.tables import POST_COLUMNS, RAW_POST_COLUMNS

MISSING = "N/A"
TARGET_POSTS_PER_RUN = 100
SEARCH_THEMES = 13


def theme_quota(raw_posts: DataFrame, target: int = TARGET_POSTS_PER_RUN, n_themes: int = SEARCH_THEMES) -> DataFrame:
    """Keep the first ``target // n_themes`` collected posts of each theme in each run.

    ``position`` is the row's rank within its (run, theme) results, so the
    quota is a plain filter that Parquet can push down.
    """
    quota = target // n_themes
    return raw_posts.where(F.col("position") < F.lit(quota))


def known_link(link: Column) -> Column:
    """True when an author's profile link was found."""
    return link.isNotNull() & (link != F.lit(MISSING))


def distinct_authors(raw_posts: DataFrame) -> DataFrame:
    """Distinct (run, author_link) pairs whose follower counts must be looked up."""
    return raw_posts.where(known_link(F.col("author_link"))).select("run", "author_link").distinct()


def follower_lookup(authors: DataFrame) -> DataFrame:
    """One follower count per (run, author_link); repeated lookups collapse to one row."""
    return (
        authors.where(known_link(F.col("author_link")))
        .groupBy("run", "author_link")
        .agg(F.max("followers").alias("followers"))
    )


def attach_followers(raw_posts: DataFrame, authors: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every collected row with the follower count looked up for its author in the same run.

    A left equi-join on (run, author_link). The lookup is one row per key, so
    the join never multiplies rows; adaptive execution broadcasts it when its
    measured size is small and splits skewed partitions of a hot author when
    it is not. No match, a null link or 'N/A' gives 0. Columns named in ``keep`` follow.
    """
    lookup = follower_lookup(authors)
    return raw_posts.join(lookup, ["run", "author_link"], "left").select(
        *RAW_POST_COLUMNS, F.coalesce(F.col("followers"), F.lit(0)).cast("bigint").alias("followers"), *keep
    )


# Validation rules on collected rows, each a condition that marks a failing row.
def _rule_conditions() -> dict[str, Column]:
    return {
        "missing_author": ~known_link(F.col("author_link")),
        "missing_text": F.col("text").isNull() | (F.col("text") == F.lit(MISSING)),
        "bad_likes": ~values.is_plain_number(F.col("likes")),
        "bad_comments": ~values.is_plain_number(F.col("comments")),
        "bad_shares": ~values.is_plain_number(F.col("shares")),
        "bad_date": ~values.is_valid_date(F.col("date")),
    }


def validate_raw_posts(raw_posts: DataFrame) -> DataFrame:
    """Rows failing each data-quality rule, one row per rule, computed before loading.

    The row rules are counted in one pass. Repeated rows and repeated posts
    are counted as rows minus distinct keys, with the per-key counts combined
    map-side, so a key repeated a million times costs one counter.
    """
    conditions = _rule_conditions()
    per_rule = raw_posts.agg(*[F.count_if(c).alias(name) for name, c in conditions.items()])
    stacked = per_rule.select(
        F.expr(
            f"stack({len(conditions)}, " + ", ".join(f"'{n}', `{n}`" for n in conditions) + ") AS (rule, failing_rows)"
        )
    )
    repeated_rows = (
        raw_posts.groupBy(*RAW_POST_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("failing_rows"))
        .select(F.lit("repeated_row").alias("rule"), "failing_rows")
    )
    repeated_posts = (
        raw_posts.where(known_link(F.col("author_link")) & F.col("text").isNotNull())
        .groupBy("author_link", "text")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("failing_rows"))
        .select(F.lit("repeated_post").alias("rule"), "failing_rows")
    )
    return stacked.unionByName(repeated_rows).unionByName(repeated_posts).select(
        "rule", F.col("failing_rows").cast("bigint").alias("failing_rows")
    )


def run_quality(raw_posts: DataFrame) -> DataFrame:
    """Per collection run and rule: rows of the run failing it, the run's rows and the failing share.

    The same rules as :func:`validate_raw_posts`, counted per run in one
    pass for the row rules; repeats are counted per run as rows minus
    distinct keys, combined map-side.
    """
    conditions = _rule_conditions()
    per_rule = raw_posts.groupBy("run").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(name) for name, c in conditions.items()]
    )
    stacked = per_rule.select(
        "run", "rows",
        F.expr(f"stack({len(conditions)}, " + ", ".join(f"'{n}', `{n}`" for n in conditions) + ") AS (rule, failing_rows)"),
    )
    repeated_rows = (
        raw_posts.groupBy(*RAW_POST_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("run").agg(F.sum(F.col("n") - 1).alias("failing_rows"), F.sum("n").alias("rows"))
        .select("run", "rows", F.lit("repeated_row").alias("rule"), "failing_rows")
    )
    keyed = raw_posts.withColumn("_post", known_link(F.col("author_link")) & F.col("text").isNotNull())
    repeated_posts = (
        keyed.groupBy("run", "author_link", "text", "_post").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("run")
        .agg(
            F.sum(F.when(F.col("_post"), F.col("n") - 1).otherwise(F.lit(0))).alias("failing_rows"),
            F.sum("n").alias("rows"),
        )
        .select("run", "rows", F.lit("repeated_post").alias("rule"), "failing_rows")
    )
    return stacked.unionByName(repeated_rows).unionByName(repeated_posts).select(
        "run", "rule", F.col("failing_rows").cast("bigint").alias("failing_rows"),
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("failing_rows") / F.col("rows")).alias("share"),
    )


def row_id(copy: Column) -> Column:
    """Stable id of a collected row: a 63-bit hash of its values and of its number among equal rows.

    The id does not depend on the file or load that brought the row. New ids carry the sign bit, so they never meet
    the positive serial ids of an existing history.
    """
    columns = [F.col(c) for c in RAW_POST_COLUMNS]
    # Hashing skips nulls, so their places are hashed as well.
    nulls = F.concat(*[c.isNull().cast("string") for c in columns])
    return F.xxhash64(*columns, nulls, copy).bitwiseOR(F.lit(-(1 << 63)).cast("bigint"))


def batch_ids(file: str | None = None) -> Column:
    """:func:`row_id` of each collected row, with equal rows numbered in any order; no task holds a whole run.

    With ``file``, a column that names the file of a row, equal rows are numbered within their file and get other ids
    than those of other files.
    """
    within = [*RAW_POST_COLUMNS, *([file] if file else [])]
    copy = F.row_number().over(Window.partitionBy(*within).orderBy(F.lit(0)))
    return row_id(F.struct(F.col(file), copy) if file else copy)


def type_raw_posts(with_followers: DataFrame, strip_separators: bool = False, keep: tuple[str, ...] = (),
                   file: str | None = None) -> DataFrame:
    """Cast collected strings to the history schema (ids included, see :func:`batch_ids`); nothing is dropped.

    Columns named in ``keep`` (such as ``run``) are carried through after the history columns.
    """
    return with_followers.select(
        batch_ids(file).alias("id"),
        "author",
        "author_link",
        values.fill_text(F.col("text")).alias("text"),
        values.coerce_date(F.col("date")).alias("date"),
        values.coerce_count(F.col("likes"), strip_separators).alias("likes"),
        values.coerce_count(F.col("comments"), strip_separators).alias("comments"),
        values.coerce_count(F.col("shares"), strip_separators).alias("shares"),
        "theme",
        "followers",
        *keep,
    )


def load_raw_posts(raw_posts: DataFrame, authors: DataFrame, strip_separators: bool = False) -> DataFrame:
    """Typed history rows for collected rows: counts, date, text, followers and a stable id."""
    return type_raw_posts(attach_followers(raw_posts, authors), strip_separators).select(POST_COLUMNS)


def dedup_posts(posts: DataFrame) -> DataFrame:
    """Collapse re-collected posts (same author_link and text) to their latest load (largest id).

    ``max_by(row, id)`` is combined map-side, so a post collected many times
    moves as one row per partition, never as a whole group. Rows whose link
    or text is 'N/A' are never merged.
    """
    mergeable = F.col("author_link") != F.lit(MISSING)
    mergeable = mergeable & (F.col("text") != F.lit(MISSING))
    row = F.struct(*[F.col(c) for c in POST_COLUMNS])
    latest = (
        posts.where(F.coalesce(mergeable, F.lit(False)))
        .groupBy("author_link", "text")
        .agg(F.max_by(row, F.col("id")).alias("r"))
        .select("r.*")
    )
    kept_apart = posts.where(~F.coalesce(mergeable, F.lit(False)))
    return latest.unionByName(kept_apart)


def latest_followers(followers: DataFrame) -> DataFrame:
    """One current follower count per author link: the latest capture, ties by the largest count."""
    return (
        followers.groupBy("author_link")
        .agg(F.max(F.struct("captured_at", "followers")).alias("m"))
        .select("author_link", F.col("m.captured_at").alias("captured_at"), F.col("m.followers").alias("followers"))
    )


def run_time(run: Column) -> Column:
    """Capture time encoded in a run name '<node>_HH_MM_DD_MM_YYYY'; null when the name has another form."""
    stamp = F.regexp_extract(run, r"_([0-9]{2}_[0-9]{2}_[0-9]{2}_[0-9]{2}_[0-9]{4})$", 1)
    return F.try_to_timestamp(F.when(stamp != "", stamp), F.lit("HH_mm_dd_MM_yyyy")).cast("timestamp_ntz")


def author_follower_growth(authors: DataFrame) -> DataFrame:
    """Follower count of each author at each run and its change since the author's previous lookup.

    Repeated lookups of a (run, link) collapse to one row. Runs are ordered by
    the capture time in their name, then by name. The window is partitioned
    by author link, so it holds one row per run of one author.
    """
    lookups = follower_lookup(authors).withColumn("run_time", run_time(F.col("run")))
    previous = Window.partitionBy("author_link").orderBy(F.col("run_time").asc_nulls_first(), F.col("run"))
    return lookups.select(
        "author_link", "run", "run_time", "followers",
        F.lag("followers").over(previous).alias("previous_followers"),
    ).withColumn("growth", F.col("followers") - F.col("previous_followers"))
