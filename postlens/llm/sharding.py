"""Shards of near-equal bytes by histogram sort.

Documents are ordered by a key that puts equal texts side by side. The keys at which one shard ends and the next begins
are found without sorting: a histogram counts the exact bytes below evenly spaced keys, and the bins that hold a
boundary are probed again, more finely, until every boundary meets its tolerance. Only then do the documents move, once.
The same histogram splits each shard into cells of near-equal bytes, so no task ever holds a whole shard.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.storage import stored, table

SHARDS = 16
# How far a boundary may lie from its place, as a share of a shard's bytes. One document may always exceed it.
TOLERANCE = 0.0001
# Bins of a probed interval, and first bins per cell. What a round brings to the driver grows with the number of cells
# (twice the shuffle partitions), not with the documents.
PROBES = 16
FIRST_PROBES = 8

_TEXT_BITS, _ROW_BITS = 39, 24
_KEYS = 1 << (_TEXT_BITS + _ROW_BITS)


@dataclass(frozen=True)
class Boundary:
    """The first key above a boundary, with the exact bytes and rows below it."""

    key: int
    size: int
    rows: int


@dataclass(frozen=True)
class Interval:
    """Keys from ``low`` to ``high`` (exclusive) to be probed, with the bytes and rows below them."""

    low: int
    high: int
    size: int
    rows: int


def _sort_key(doc_id: Column, text: Column) -> Column:
    """A key of 63 bits: a hash of the text, then of the row, so that copies lie together but can be parted."""
    content = F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - _TEXT_BITS), _ROW_BITS)
    return content.bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))


def _numbers(values: list[int]) -> Column:
    """The values as one constant array."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _count_up_to(values: list[int], key: Column) -> Column:
    """How many of the ascending ``values`` are at most ``key``, by binary search."""
    if not values:
        return F.lit(0)
    bounds = _numbers(values)
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(values).bit_length()))])

    def advance(low: Column, step: Column) -> Column:
        ahead = low + step
        return F.when((ahead <= len(values)) & (F.get(bounds, ahead - 1) <= key), ahead).otherwise(low)

    return F.aggregate(steps, F.lit(0), advance)


def _histogram(keys: DataFrame, intervals: list[Interval], probes: int) -> dict[int, list]:
    """Per interval, the filled bins in order of their keys: bytes, rows, smallest and largest key."""
    widths = [max(1, math.ceil((i.high - i.low) / probes)) for i in intervals]
    found = keys.withColumn("interval", _count_up_to([i.low for i in intervals], F.col("key")) - 1)
    inside = (F.col("interval") >= 0) & (F.col("key") <= F.get(_numbers([i.high - 1 for i in intervals]), F.col("interval")))
    low, width = F.get(_numbers([i.low for i in intervals]), F.col("interval")), F.get(_numbers(widths), F.col("interval"))
    offset = F.col("key") - low
    bins = found.filter(inside).groupBy("interval", ((offset - offset % width) / width).cast("long").alias("bin")).agg(
        F.sum("size").alias("size"), F.count("*").alias("rows"), F.min("key").alias("first"), F.max("key").alias("last"))
    by_interval: dict[int, list] = {}
    for row in sorted(bins.collect(), key=lambda r: r["first"]):
        by_interval.setdefault(row["interval"], []).append(row)
    return by_interval


def _boundaries(keys: DataFrame, total: int, parts: int, tolerance: float) -> list[Boundary]:
    """The ``parts`` - 1 keys that cut the rows into parts of equal bytes, each within ``tolerance`` bytes if it can be."""
    found: dict[int, Boundary] = {}
    probed = {Interval(0, _KEYS, 0, 0): list(range(1, parts))}
    probes = FIRST_PROBES * parts
    while probed:
        intervals = sorted(probed, key=lambda i: i.low)
        bins = _histogram(keys, intervals, probes)
        finer: dict[Interval, list[int]] = {}
        for number, interval in enumerate(intervals):
            filled = bins[number]
            sizes = list(accumulate((b["size"] for b in filled), initial=interval.size))
            rows = list(accumulate((b["rows"] for b in filled), initial=interval.rows))
            for part in probed[interval]:
                goal = total * part / parts
                at = max(0, min(bisect_left(sizes, goal) - 1, len(filled) - 1))
                below = Boundary(filled[at]["first"], sizes[at], rows[at])
                above = Boundary(filled[at]["last"] + 1, sizes[at + 1], rows[at + 1])
                if goal - below.size <= tolerance:
                    found[part] = below
                elif above.size - goal <= tolerance:
                    found[part] = above
                elif below.key + 1 == above.key:
                    found[part] = min(below, above, key=lambda b: abs(b.size - goal))
                else:
                    finer.setdefault(Interval(below.key, above.key, below.size, below.rows), []).append(part)
        probed, probes = finer, PROBES
    return [found[part] for part in range(1, parts)]


def _free_name(docs: DataFrame, name: str) -> str:
    while name in docs.columns:
        name += "_"
    return name


def balanced_shards(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes.

    ``docs`` needs ``doc_id`` and ``text``; all columns are kept, except that ``size``, ``shard`` and ``slot`` are
    replaced. A document's size is the length of its text in UTF-8 plus 1; null counts as empty. Shards differ by at
    most about one document. Equal texts lie in one shard unless a boundary falls among them. Rows that repeat
    both the id and the text stay together. An empty table gives no rows.

    Adds ``size``, ``shard`` (from 0) and ``slot``, the document's place in its shard, from 0 without gaps.
    """
    spark = docs.sparkSession
    cells = math.ceil(2 * int(spark.conf.get("spark.sql.shuffle.partitions")) / shards)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    key = _sort_key(F.col("doc_id"), F.col("text"))
    keys = stored(docs.select(key.alias("key"), size.alias("size")))
    total = keys.agg(F.sum("size")).first()[0]
    bounds = _boundaries(keys, total, shards * cells, tolerance * total / shards) if total else []

    key_name, cell_name = _free_name(docs, "key"), _free_name(docs, "cell")
    placed = docs.withColumns({key_name: key, "size": size})
    placed = placed.withColumn(cell_name, _count_up_to([b.key for b in bounds], F.col(key_name)))
    before = [0] + [b.rows for b in bounds]
    # Rows of earlier cells of the same shard.
    offsets = _numbers([rows - before[cell - cell % cells] for cell, rows in enumerate(before)])
    in_order = Window.partitionBy(cell_name).orderBy(key_name, "doc_id")
    slot = F.row_number().over(in_order) - 1 + F.get(offsets, F.col(cell_name))
    shard = F.floor(F.col(cell_name) / cells).cast("int")
    return placed.withColumns({"slot": slot, "shard": shard}).select(
        *[c for c in docs.columns if c not in ("size", "shard", "slot")], "size", "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the documents as Parquet, one folder per shard."""
    balanced_shards(docs, shards).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document; ``law`` says that the shards' bytes are near equal."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    checked = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return balanced_shards(checked).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
