"""Shards of near-equal bytes: every row once, gapless slots, even sizes, whatever the texts."""

from __future__ import annotations

import random
from collections import defaultdict

from postlens.llm import sharding

SCHEMA = "doc_id long, text string, shard string, key int, cell int"


def _shards(docs, count):
    found = defaultdict(list)
    for row in sharding.balanced_shards(docs, count).collect():
        found[row.shard].append(row)
    return found


def test_shards_are_even_and_gapless_with_a_third_of_equal_texts(spark):
    draw = random.Random(2)
    texts = ["é same text " * 4 if k % 3 == 0 else "w" * draw.randrange(200) for k in range(3000)] + [None, "", "x" * 900]
    docs = spark.createDataFrame([(k, t, "old", k, None) for k, t in enumerate(texts)], SCHEMA)
    found = _shards(docs, 7)
    rows = [r for group in found.values() for r in group]
    assert sorted(r.doc_id for r in rows) == list(range(len(texts))) and set(found) == set(range(7))
    assert all(r["size"] == len((texts[r.doc_id] or "").encode()) + 1 and r.key == r.doc_id for r in rows)
    assert all(sorted(r.slot for r in group) == list(range(len(group))) for group in found.values())
    sizes = [sum(r["size"] for r in group) for group in found.values()]
    assert max(sizes) - min(sizes) <= 901
    small = {k: t for k, t in enumerate(texts) if t and t.startswith("w")}
    places = defaultdict(set)
    for row in rows:
        if row.doc_id in small:
            places[row.text].add(row.shard)
    # Only boundaries part equal texts.
    assert sum(len(shards) - 1 for shards in places.values()) <= 6


def test_odd_rows_and_empty_tables(spark):
    rows = [(None, None, None, None, None), (1, "a", None, None, None), (1, "a", None, None, None)]
    found = _shards(spark.createDataFrame(rows, SCHEMA), 4)
    assert sum(map(len, found.values())) == 3
    assert all(sorted(r.slot for r in group) == list(range(len(group))) for group in found.values())
    assert _shards(spark.createDataFrame([], SCHEMA), 4) == {}


def test_written_shards_hold_every_document(spark, tmp_path):
    docs = spark.createDataFrame([(k, "text " * (k % 9)) for k in range(200)], "doc_id long, text string")
    sharding.write_shards(docs, str(tmp_path / "shards"), 4)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == 200 and back.select("shard").distinct().count() == 4
