"""Phrases of viral posts, repeated posts, slot confidence and age-fair labels against independent computations."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import numpy as np
import pytest
from postlens.operators import confidence


def _tables(folder: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def _repeats(rows, percent):
    """Every post against every earlier one of its author."""
    once = {}
    for row in sorted(rows):
        if "N/A" not in row[2:4]:
            first = once.get(row[2:4], (row[0],))[0]
            once[row[2:4]] = (first, row[4], sum(row[5:8]), set(re.findall(r"\w+", row[3].lower())))
    found = set()
    for (author, _), (key, date, engagement, words) in once.items():
        best = None
        for (other, _), (first, day, before, seen) in once.items():
            if other == author and first < key and words and seen:
                similarity = len(words & seen) / len(words | seen)
                if 100 * len(words & seen) >= percent * len(words | seen) and (best is None or (-similarity, first) < best[0]):
                    best = (-similarity, first), day, engagement - before
        if best:
            (similarity, first), day, change = best
            found.add((key, first, -similarity, (date.date() - day.date()).days if date and day else None, change))
    return found


def test_slot_ranges_match_a_plain_bootstrap(spark):
    rng = np.random.default_rng(3)
    slot = rng.integers(0, 3, 120)
    engagement = np.round(rng.lognormal(4, 1, 120)) + 30 * slot
    rows = [(k, int(s), "Soir", int(e)) for k, (s, e) in enumerate(zip(slot, engagement))] + [(120, 5, "Soir", 7)]
    cohort = spark.createDataFrame(rows, "id long, day_of_week int, time_of_day string, engagement_total long")
    slot, engagement = np.append(slot, 5), np.append(engagement, 7)
    means = np.full((20_000, 6), np.nan)
    for redraw in means:
        picks = rng.integers(0, 121, 121)
        hits = np.bincount(slot[picks], minlength=6)
        redraw[hits > 0] = (np.bincount(slot[picks], engagement[picks], minlength=6)[hits > 0] / hits[hits > 0])
    best = (means == np.nanmax(means, axis=1)[:, None]).mean(axis=0)
    for per_share in (200_000, 25):
        got = {r.day_of_week: r for r in confidence.slot_confidence(cohort, per_share=per_share).collect()}
        assert sorted(got) == [0, 1, 2, 5] and (got[5].low, got[5].high, got[5].posts) == (7, 7, 1)
        for k in (0, 1, 2):
            low, high = np.nanpercentile(means[:, k], [[1, 4], [96, 99]])
            assert low[0] <= got[k].low <= low[1] and high[0] <= got[k].high <= high[1]
            assert got[k].best_share == pytest.approx(best[k], abs=0.06)
            assert got[k].mean_engagement_total == pytest.approx(engagement[slot == k].mean())
    again = confidence.slot_confidence(cohort.repartition(5, "engagement_total"), per_share=25).collect()
    assert {r.day_of_week: r for r in again} == got
    assert confidence.slot_confidence(cohort.where("false")).count() == 0
