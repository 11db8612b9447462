"""Nearest-rank quantiles against sorted values."""

from __future__ import annotations

import math
import random

import pytest

from postlens.operators.quantiles import nearest_rank_values


@pytest.mark.parametrize("size", [1, 2, 6, 11, 500])
def test_nearest_rank_equals_the_sorted_value(spark, size):
    draw = random.Random(size)
    rows = [(draw.randrange(40), draw.choice([None, -5, 7, 10**12]), None) for _ in range(size)]
    df = spark.createDataFrame(rows, "a long, b long, c long")
    want = []
    for values in zip(*rows):
        found = sorted(v for v in values if v is not None)
        want.append(found[math.floor((len(found) - 1) * 0.9 + 0.5)] if found else None)
    assert nearest_rank_values(df, ["a", "b", "c"]) == want


def test_no_rows_give_nulls(spark):
    assert nearest_rank_values(spark.createDataFrame([], "a long"), ["a"]) == [None]
