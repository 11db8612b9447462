"""Edge cases of the column functions and small operators, on rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from postlens.functions import calendar, captions, text
from postlens.operators import clean, features, kpis, quantiles, stats, segment


def _one_column(spark, items, ddl="v string"):
    return spark.createDataFrame([(x,) for x in items], ddl)


def test_nearest_rank_quantile(spark):
    for items, want in (([1, 2, 3, 4, 5, 6, 7, 8], 7), ([1, 2, 3, 4, 5, 6], 6), ([], None)):
        df = _one_column(spark, items, "x bigint")
        assert quantiles.nearest_rank_values(df, ["x"], 0.9) == [want]


@pytest.mark.parametrize("seed", range(5))
def test_nearest_rank_quantile_matches_sorting(spark, seed):
    import random

    rng = random.Random(seed)
    items = [rng.choice([0, 0, 0, 1, 2, 5, 9, 40, 1000]) for _ in range(rng.randint(1, 300))]
    q = rng.choice([0.1, 0.5, 0.9, 0.99])
    df = _one_column(spark, items, "x bigint")
    ordered = sorted(items)
    assert quantiles.nearest_rank_values(df, ["x"], q) == [ordered[math.floor((len(items) - 1) * q + 0.5)]]


def test_all_viral_when_threshold_is_zero(spark):
    rows = [(i, 0) for i in range(19)] + [(19, 5)]
    df = spark.createDataFrame(rows, "id bigint, shares bigint")
    (t,) = quantiles.nearest_rank_values(df, ["shares"], 0.9)
    assert t == 0
    labelled = df.withColumn("engagement_total", F.col("shares"))
    assert features.label_posts(labelled, t, t).where("is_viral").count() == 20


def test_clean_keeps_capped_sample_and_recodes(spark):
    themes = ["IA"] * 100 + ["DataScience"] * 200 + ["Innovation"] * 5 + ["hackathonsport"] * 3 + [None] * 2
    df = spark.createDataFrame([(i, t) for i, t in enumerate(themes)], "id bigint, theme string")
    counts = {r.theme: r["count"] for r in clean.theme_counts(clean.clean_posts(df)).collect()}
    assert counts == {"IA": 220, "Technology": 5}


def test_text_length_and_hashtags(spark):
    df = _one_column(spark, ["", "a  b ", "a\nb", "#Bénin ##a#b C#", None])
    got = df.select(text.text_length(F.col("v")), text.hashtags(F.col("v")), text.nbr_hashtags(F.col("v"))).collect()
    assert [r[0] for r in got] == [1, 4, 1, 3, None]
    assert got[3][1] == "#Bénin #a #b" and got[3][2] == 3
    assert got[0][1] == "" and got[0][2] == 0


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 4, 27, 23, 10),)], "d timestamp_ntz")
    row = df.select(calendar.day_of_week(F.col("d")), calendar.hour(F.col("d"))).first()
    assert tuple(row) == (7, 23)


def test_time_of_day(spark):
    hours = [5, 6, 8, 9, 11, 12, 16, 17, 19, 20, None]
    df = _one_column(spark, hours, "h int")
    got = [r[0] for r in df.select(calendar.time_of_day(F.col("h"))).collect()]
    assert got == ["Soir", "Tôt le matin", "Tôt le matin", "Milieu de matinée", "Milieu de matinée",
                   "Après-midi", "Après-midi", "Fin de journée", "Fin de journée", "Soir", None]


def test_top_hashtags_count_occurrences(spark):
    df = spark.createDataFrame([("#AI #ai #b",)], "hashtags string")
    got = [tuple(r) for r in kpis.top_hashtags(df).collect()]
    assert got == [("#ai", 2), ("#b", 1)]


def test_relative_dates(spark):
    captured = dt.datetime(2025, 4, 25, 13, 4)
    labels = ["5 min", "3 h ", "2 months", "2 d", "1 w", "1 mois", "3h", "3 j", "2 sem.", "N/A", "  4 h"]
    df = spark.createDataFrame([(x, captured) for x in labels], "label string, at timestamp_ntz")
    got = [r[0] for r in df.select(calendar.resolve_relative_date(F.col("label"), F.col("at"))).collect()]
    assert got == [
        "2025-04-25 12:59:00", "2025-04-25 10:04:00", "2025-04-25 11:04:00", "2025-04-23 12:00:00",
        "2025-04-18 12:00:00", "2025-03-26 12:00:00", "3h", "3 j", "2 sem.", "N/A", "2025-04-25 09:04:00",
    ]


def test_follower_captions(spark):
    captions_in = ["9 517 abonnés", "1,234 followers", "500+ relations", "1.2 k abonnés", None, "12 abonné"]
    df = _one_column(spark, captions_in)
    got = [r[0] for r in df.select(captions.follower_count(F.col("v"))).collect()]
    assert got == [9517, 1234, 0, 0, 0, 12]


def test_single_row_group_has_null_deviation(spark):
    df = spark.createDataFrame([("Fort", 3)], "engagement_category string, text_length int")
    row = stats.length_stats(df, "engagement_category").first()
    assert row.std_text_length is None and row.median_text_length == 3.0


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1, 5, 1, 2), (2, 5, 2, 4), (3, 5, 3, 7)],
                               "nbr_hashtags bigint, followers bigint, engagement_total bigint, shares bigint")
    got = {(r.driver, r.target): r.correlation for r in stats.driver_correlations(df).collect()}
    assert got[("followers", "shares")] is None and abs(got[("nbr_hashtags", "engagement_total")] - 1.0) < 1e-12


def test_one_hot_skips_first_level_and_zeroes_nulls(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), (None,)], "theme string")
    levels = segment.category_levels(df, ["theme"])
    assert levels == {"theme": ["a", "b", "c"]}
    onehot = F.array(*[F.when(F.col("theme") == lv, 1.0).otherwise(0.0) for lv in levels["theme"][1:]])
    got = [r[0] for r in df.select(onehot).collect()]
    assert got == [[1.0, 0.0], [0.0, 0.0], [0.0, 1.0], [0.0, 0.0]]


def test_standardize_population(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],)], "raw array<double>")
    got = [r.raw for r in segment.standardize(df).collect()]
    assert got == [[-1.0, 0.0], [1.0, 0.0]]
