"""Every report that has a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from compare import assert_same
from postlens.plans import reports

REPORTS_WITH_SQL = [
    "clean_posts", "theme_counts", "quantile_thresholds", "post_features",
    "nbre_posts", "engagement_category_proportion", "viral_categoy_proportion", "top_hashtag_impact",
    "hashtag_impact_all", "top_viral_hashtags", "top_engagement_hashtags", "viral_post_theme_repartition",
    "engagement_post_theme", "viral_timing", "engagement_timing", "viral_shares_timing",
    "engagement_shares_timing", "theme_share", "weekday_share", "best_slots", "timing_profile",
    "cohort_comparison", "describe_numeric", "describe_categorical", "driver_correlations",
    "correlation_matrix", "length_stats_by_engagement", "length_stats_by_virality", "box_stats",
    "explode_hashtags", "post_sentiment", "hashtag_trend", "theme_timing_lift",
    "hashtag_engagement_lift", "author_reach", "monthly_slot_lift",
    "follower_engagement_bands", "sentiment_engagement", "posting_frequency",
    "theme_growth", "slot_recommendation", "dedup_effect",
]


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_duckdb(spark, name, folder):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(reports, name)(spark, tables)
    assert_same(df, tables, getattr(reports, name.upper() + "_SQL"))
