"""Collocations against a count of every phrase in plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from postlens.llm import collocations

SCHEMA = "doc_id long, lang string, text string, n int"


def expected(rows: list[tuple], support: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, lang, text, _ in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[k: k + size]) for size in range(1, 5) for k in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= support}
        scored = []
        for phrase, a in candidates.items():
            inside = any(100 * b >= 80 * a for longer, b in candidates.items() if len(longer) > len(phrase)
                         and any(longer[k: k + len(phrase)] == phrase for k in range(len(longer))))
            if not inside:
                score, _, left, right = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k, found[phrase[:k]],
                                             found[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        result += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("shard_bytes", [1 << 24, 4000, 300])
def test_collocations_match_a_full_count(spark, shard_bytes):
    draw = random.Random(4)
    words = ["New", "york", "city", "hall", "É", "é", "of", "the", "the", "x\x0by", "a b", "Ünder", "zz"]
    rows = []
    for k in range(300):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n"]) for _ in range(draw.randrange(60)))
        rows.append((k, draw.choice(["en", "en", "fr", None, ""]), text, k))
    rows += [(900, "en", None, 1), (901, "en", "", 1), (902, "de", "only once", 1), *rows[:5]]
    got = collocations.collocations(spark.createDataFrame(rows, SCHEMA), support=8, top=25, shard_bytes=shard_bytes)
    assert sorted(map(tuple, got.collect())) == expected(rows, 8, 25)


def test_an_empty_table_has_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    frame = spark.sql("SELECT CAST(9223372036854775807 AS BIGINT) a, CAST(9223372036854775807 AS BIGINT) l, CAST(0 AS BIGINT) r")
    assert frame.select(collocations.cut_score()).first()[0] == 2_000_000
