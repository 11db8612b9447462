"""Cleaning of the post history before analysis.

Legacy search themes are folded into current ones, the dominant theme is
capped to a fixed number of posts chosen reproducibly, and themes that are
out of scope are dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Legacy search themes and the current theme each one now counts as.
LEGACY_THEMES = {
    "DataScience": "IA",
    "DataScienceInnovation": "IA",
    "Innovation": "Technology",
    "Devoloppement": "Technology",
}
CAPPED_THEME = "IA"
THEME_CAP = 220
SAMPLE_SEED = 42
EXCLUDED_THEMES = ("hackathonsport",)


def recode_theme(df: DataFrame, mapping: Mapping[str, str] = LEGACY_THEMES, column: str = "theme") -> DataFrame:
    """Replace legacy theme names exactly (case-sensitive); other values stay."""
    theme = F.col(column)
    expr = theme
    for old, new in mapping.items():
        expr = F.when(theme == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(column, expr)


def sample_rank_key(id_col: Column, seed: int = SAMPLE_SEED) -> Column:
    """Reproducible pseudo-random order of posts: md5 of '<seed>:<id>' as lower-case hex.

    It depends only on the id, so it survives task retries and repartitioning,
    unlike ``rand()`` or ``monotonically_increasing_id()``.
    """
    return F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))


# The final merge of a per-partition top-k receives (partitions x cap) rows
# in one task; above this many rows the cap first narrows the candidates.
MERGE_ROWS_LIMIT = 1_000_000
# Hex digits of the sample key used to narrow candidates, and the bounds
# tried (each a quarter of the previous), all counted in one pass.
KEY_PREFIX_DIGITS = 12
KEY_BOUNDS = 24


def smallest_by_key(rows: DataFrame, key: Column, cap: int) -> DataFrame:
    """The ``cap`` rows with the smallest (key, id), for a uniformly distributed hex key.

    With few partitions this is a per-partition top-k. With many, one pass
    counts the rows under a ladder of key-prefix bounds; the smallest bound
    holding at least ``cap`` rows keeps only a few times ``cap`` candidates,
    and the top-k runs on those. All rows below the bound are kept, so the
    result is exact.
    """
    ranked = rows.withColumn("_sample_key", key)
    if ranked.rdd.getNumPartitions() * cap > MERGE_ROWS_LIMIT:
        prefix = F.substring(F.col("_sample_key"), 1, KEY_PREFIX_DIGITS)
        space = 16 ** KEY_PREFIX_DIGITS
        bounds = [format(space >> (2 * j), f"0{KEY_PREFIX_DIGITS}x") if j else None for j in range(KEY_BOUNDS)]
        counts = ranked.agg(*[
            (F.count(F.lit(1)) if b is None else F.count_if(prefix < F.lit(b))).alias(f"c{j}")
            for j, b in enumerate(bounds)
        ]).first()
        usable = [j for j in range(KEY_BOUNDS) if counts[f"c{j}"] >= cap and bounds[j] is not None]
        if usable:
            ranked = ranked.where(prefix < F.lit(bounds[max(usable)]))
    return ranked.orderBy("_sample_key", "id").limit(cap).drop("_sample_key")


def cap_theme(
    df: DataFrame,
    theme: str = CAPPED_THEME,
    cap: int = THEME_CAP,
    seed: int = SAMPLE_SEED,
    column: str = "theme",
) -> DataFrame:
    """Keep ``min(cap, n)`` posts of ``theme`` (smallest sample key, ties by id) and all others.

    Posts with a null theme match neither branch and are dropped.
    """
    capped = smallest_by_key(df.where(F.col(column) == F.lit(theme)), sample_rank_key(F.col("id"), seed), cap)
    others = df.where(F.col(column) != F.lit(theme))
    return capped.unionByName(others)


def exclude_themes(df: DataFrame, themes: Iterable[str] = EXCLUDED_THEMES, column: str = "theme") -> DataFrame:
    """Drop posts whose theme is one of ``themes``."""
    return df.where(~F.col(column).isin(list(themes)))


def _sources_of(targets: Iterable[str], mapping: Mapping[str, str]) -> list[str]:
    """Raw theme values that become one of ``targets`` after recoding."""
    wanted = set(targets)
    sources = {old for old, new in mapping.items() if new in wanted}
    sources |= {t for t in wanted if t not in mapping}
    return sorted(sources)


def clean_posts(
    posts: DataFrame,
    mapping: Mapping[str, str] = LEGACY_THEMES,
    capped_theme: str = CAPPED_THEME,
    cap: int = THEME_CAP,
    seed: int = SAMPLE_SEED,
    excluded: Iterable[str] = EXCLUDED_THEMES,
) -> DataFrame:
    """Recode legacy themes, cap the dominant theme, then drop excluded themes.

    Equivalent to recoding first, but each branch filters on the raw theme
    values that recode into it, so both filters reach the Parquet scan: the
    capped branch reads only the dominant theme's rows.
    """
    capped_sources = _sources_of([capped_theme], mapping)
    dropped_sources = _sources_of(excluded, mapping)
    theme = F.col("theme")
    capped = smallest_by_key(
        posts.where(theme.isin(capped_sources)).transform(lambda d: recode_theme(d, mapping)),
        sample_rank_key(F.col("id"), seed),
        cap,
    )
    others = posts.where(~theme.isin(capped_sources + dropped_sources)).transform(lambda d: recode_theme(d, mapping))
    return capped.unionByName(others)


def theme_counts(cleaned: DataFrame) -> DataFrame:
    """Number of posts per theme."""
    return cleaned.groupBy("theme").agg(F.count(F.lit(1)).alias("count"))


def order_posts(posts: DataFrame, preview: int | None = None) -> DataFrame:
    """Posts in id order; with ``preview`` only the first rows (a per-partition top-k, not a full sort)."""
    ordered = posts.orderBy("id")
    return ordered.limit(preview) if preview is not None else ordered
