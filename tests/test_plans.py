"""Plan shape and partitioning properties of the daily reports."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from postlens.operators import clean, features, kpis
from postlens.plans import reports


def _tables(folder: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", list(kpis.KPI_TABLES))
def test_kpi_plans_run_no_python(spark, name):
    plan = _plan(getattr(reports, name)(spark, _tables()))
    assert "Python" not in plan and "InPandas" not in plan


def test_thresholds_and_pruning_reach_the_scan(spark):
    plan = _plan(reports.viral_timing(spark, _tables()))
    assert "GreaterThanOrEqual(shares" in plan
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("text" not in line and "author_link" not in line for line in schemas)


def test_results_do_not_depend_on_partitioning(spark):
    posts = spark.read.parquet(os.path.join(_tables(), "posts.parquet"))
    one = features.enrich_posts(posts.coalesce(1))
    many = features.enrich_posts(posts.repartition(13, "author_link"))
    for build in (kpis.viral_timing, kpis.top_viral_hashtags, kpis.nbre_posts, kpis.top_hashtag_impact):
        assert spark_rows(build(one)) == spark_rows(build(many))


def test_cap_keeps_exactly_the_smallest_sample_keys(spark):
    posts = spark.read.parquet(os.path.join(_tables(), "posts.parquet"))
    ia_sources = ["IA", "DataScience", "DataScienceInnovation"]
    n = posts.where(F.col("theme").isin(ia_sources)).count()
    kept = clean.clean_posts(posts).where("theme = 'IA'")
    assert kept.count() == min(220, n)
    keys = sorted(
        r.k for r in posts.where(F.col("theme").isin(ia_sources))
        .select(clean.sample_rank_key(F.col("id")).alias("k")).collect()
    )
    got = sorted(r.k for r in kept.select(clean.sample_rank_key(F.col("id")).alias("k")).collect())
    assert got == keys[:220]


def test_narrowed_cap_equals_plain_top_k(spark, monkeypatch):
    # Enough dominant-theme rows that the narrowing keeps only part of them.
    posts = spark.read.parquet(os.path.join(_tables("sf0.1"), "posts.parquet"))
    plain = sorted(r.id for r in clean.clean_posts(posts).where("theme = 'IA'").select("id").collect())
    monkeypatch.setattr(clean, "MERGE_ROWS_LIMIT", 0)
    narrowed_posts = clean.clean_posts(posts.repartition(16))
    narrowed = sorted(r.id for r in narrowed_posts.where("theme = 'IA'").select("id").collect())
    assert "search_theme" not in narrowed_posts.columns
    assert narrowed == plain and len(plain) == 220


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approximate_quantiles_land_within_rank_tolerance(spark, folder):
    import numpy as np

    posts = spark.read.parquet(os.path.join(_tables(folder), "posts.parquet"))
    values = np.sort(np.array([r.x for r in posts.select(
        (F.col("likes") + F.col("comments") + F.col("shares")).alias("x")).collect()]))
    n = len(values)
    for row in reports.approx_engagement_quantiles(spark, _tables(folder)).collect():
        first = np.searchsorted(values, row.value, side="left")
        last = np.searchsorted(values, row.value, side="right") - 1
        assert first <= last, "value must be present in the data"
        target = row.q * (n - 1)
        closest = min(max(target, first), last)
        assert abs(closest - target) <= 0.001 * n


def test_full_history_labels_keep_every_post(spark):
    from postlens.operators import features

    rows = [(i, "a", "l", f"post {i}", None, i, 0, 0, theme, 1)
            for i, theme in enumerate(["DataScience"] * 300 + ["hackathonsport"] * 5 + [None])]
    posts = spark.createDataFrame(rows, "id long, author string, author_link string, text string, date timestamp_ntz, "
                                        "likes long, comments long, shares long, theme string, followers long")
    themes = {r.theme: r["count"] for r in features.enrich_history(posts).groupBy("theme").count().collect()}
    assert themes == {"IA": 300, "hackathonsport": 5, None: 1}
