"""Collocations: the phrases of each language whose words occur together far more often than apart.

Counting every phrase of a large corpus exactly would move nearly every phrase once, as most occur in one place only.
The corpus is therefore mined in two passes over shards of bounded size. In the first, each shard counts its own
phrases completely and reports hashed names of those that reach the support lowered to the shard's share of the corpus.
A phrase that is frequent overall must reach it somewhere, so the union of the reports holds every frequent phrase. In
the second pass the phrases of that union are counted over the whole corpus, by their words, and rare ones go.

A shard reports by how much a phrase passes its lowered support. The sum of these is still an upper bound of the true
count, which keeps the union small even where a shard's share of the support is less than one occurrence.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.shingles import mixed
from postlens.llm.storage import stored, table

SUPPORT = 30
TOP = 2000
LONGEST = 4
# A phrase goes if a longer one holds it and occurs at least 4/5 as often.
COVERED_PERCENT = 80

# The text mined as one shard, counted at once and hashed at once; they bound a worker's memory. With small shards the
# first pass moves about the same share of any corpus above 100 MB; larger ones would save work on small corpora only.
SHARD_BYTES = 1 << 22
COUNTED_BYTES = 1 << 23
SLICE_BYTES = 1 << 20
# The union of the first pass is broadcast as a bitmap of this fixed size (16 MB). It only saves work: a phrase let
# through by chance is counted like the others and then dropped.
FILTER_BITS = 27
MAX_BUCKET_BITS = 24

_CUTS = re.compile(rb"[.,;:!?\n\v\f\r]")
_WORD = re.compile(rb"[^ \t]+")


def _byte_table(members: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(members)] = True
    return found


_IS_CUT = _byte_table(b".,;:!?\n\v\f\r")
_IS_GAP = _byte_table(b".,;:!?\n\v\f\r \t")
_VALUES = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)


def _shards(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[dict[str, list[str]]]:
    """Texts by language, in shards of about ``shard_bytes``, one text at least."""
    shard, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            text = text.as_py()
            shard[lang.as_py()].append(text)
            size += len(text)
            if size >= shard_bytes:
                yield shard
                shard, size = defaultdict(list), 0
    if shard:
        yield shard


def _slices(texts: list[str]) -> Iterator[bytes]:
    """The texts in UTF-8 with A-Z lower-cased, in slices that end where a piece ends."""
    data = "\n".join(texts).encode("utf-8").lower()
    start = 0
    while start < len(data):
        cut = _CUTS.search(data, start + SLICE_BYTES)
        end = cut.end() if cut else len(data)
        yield data[start:end]
        start = end


def _phrases(data: bytes, lang: str, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For phrases of 1, 2, ... words: the hashed name, first byte and end of every occurrence inside a piece."""
    codes = np.frombuffer(data, np.uint8)
    gap = np.concatenate([[True], _IS_GAP[codes], [True]])
    starts = np.nonzero(gap[:-1] & ~gap[1:])[0]
    ends = np.nonzero(~gap[:-1] & gap[1:])[0]
    if not len(starts):
        return
    marks = np.zeros(len(codes), np.int64)
    marks[starts] = starts
    inside = np.arange(len(codes)) - np.maximum.accumulate(marks)
    inside[_IS_GAP[codes]] = 0
    factors = np.cumprod(np.full(int(inside.max()) + 1, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
    parts = np.where(_IS_GAP[codes], np.uint64(0), _VALUES[codes] * factors[inside])
    words = mixed(np.add.reduceat(parts, starts))
    piece = np.cumsum(_IS_CUT[codes])[starts]
    names = mixed(words ^ np.uint64(zlib.crc32(lang.encode("utf-8"))))
    yield names, starts, ends
    for size in range(1, longest):
        if len(starts) <= size:
            return
        names = mixed(names[:-1] * np.uint64(31) + words[size:])
        whole = piece[:-size] == piece[size:]
        yield names[whole], starts[:-size][whole], ends[size:][whole]


def _bucket_bits(total_bytes: int, shard_bytes: int) -> int:
    """Enough buckets for each to hold the phrases of about one shard's text."""
    return min(MAX_BUCKET_BITS, max(4, math.ceil(math.log2(max(1, total_bytes / shard_bytes)))))


def _local_reports(docs: DataFrame, total_bytes: int, support: int, longest: int, shard_bytes: int) -> DataFrame:
    """First pass: per shard and bucket of hashed names, the names that reach the shard's share of the support.

    ``names`` holds 32 bits of each name after the bucket's own, ``excess`` by how much each passes, up to ``support``.
    ``hidden`` is how often the shard may hold a name that it does not report; such a shard reports to every bucket.
    """
    bits = _bucket_bits(total_bytes, shard_bytes)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, shard_bytes):
            size = sum(len(t) for texts in shard.values() for t in texts)
            needed = max(1, math.ceil(support * min(size, shard_bytes) / total_bytes))
            found = [names for lang, texts in shard.items() for data in _slices(texts)
                     for names, _, _ in _phrases(data, lang, longest)]
            if not found:
                continue
            names, counts = np.unique(np.concatenate(found), return_counts=True)
            del found
            names, counts = names[counts >= needed], counts[counts >= needed]
            excess = np.minimum(counts - needed + 1, support).astype(np.uint8)
            buckets = (names >> np.uint64(64 - bits)).astype(np.int32)
            low = (names << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
            reached = np.arange(1 << bits, dtype=np.int32) if needed > 1 else np.unique(buckets)
            spans = list(zip(np.searchsorted(buckets, reached), np.searchsorted(buckets, reached, "right")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(reached), pa.array([low[a:b].tobytes() for a, b in spans], pa.binary()),
                 pa.array([excess[a:b].tobytes() for a, b in spans], pa.binary()),
                 pa.array([needed - 1] * len(spans), pa.int32())], ["bucket", "names", "excess", "hidden"])

    return docs.mapInArrow(mine, "bucket int, names binary, excess binary, hidden int")


def _candidate_filter(reports: DataFrame, total_bytes: int, support: int, shard_bytes: int) -> np.ndarray:
    """The union of the shards' reports as a bitmap over hashed names."""
    bits = _bucket_bits(total_bytes, shard_bytes)
    slot_bits = FILTER_BITS - bits

    def unite(key: tuple, group: pa.Table) -> pa.Table:
        names = np.concatenate([np.frombuffer(b.as_py(), np.uint32) for b in group["names"]])
        excess = np.concatenate([np.frombuffer(b.as_py(), np.uint8) for b in group["excess"]])
        hidden = sum(group["hidden"].to_pylist())
        both = np.sort(names.astype(np.uint64) << np.uint64(8) | excess)
        names = (both >> np.uint64(8)).astype(np.uint32)
        firsts = np.nonzero(np.diff(names, prepend=~names[:1]))[0]
        sums = np.add.reduceat((both & np.uint64(255)).astype(np.int64), firsts) if len(names) else firsts
        kept = names[firsts[sums >= support - hidden]]
        slots = np.zeros(1 << slot_bits, bool)
        slots[kept >> np.uint32(32 - slot_bits)] = True
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int32()),
                         "bits": pa.array([np.packbits(slots).tobytes()], pa.binary())})

    found = np.zeros(1 << FILTER_BITS >> 3, np.uint8)
    width = 1 << slot_bits >> 3
    for row in reports.groupBy("bucket").applyInArrow(unite, "bucket int, bits binary").collect():
        found[row.bucket * width: (row.bucket + 1) * width] = np.frombuffer(row.bits, np.uint8)
    return found


def phrase_counts(docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST,
                  shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Exact counts of all phrases of up to ``longest`` words that occur ``support`` times or more in their language.

    ``docs`` needs ``lang`` (null: ``und``) and ``text`` (null: empty). Returns ``lang, phrase, n``, and per language
    one row with a null phrase and the number of all its words.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 1
    reports = _local_reports(texts, total, support, longest, shard_bytes)
    union = _candidate_filter(reports, total, support, shard_bytes)
    candidates = spark.sparkContext.broadcast(union)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, COUNTED_BYTES):
            for lang, shard_texts in shard.items():
                kept, words, before = [], 0, 0
                buffers = list(_slices(shard_texts))
                for data in buffers:
                    for size, (names, starts, ends) in enumerate(_phrases(data, lang, longest)):
                        words += len(names) * (size == 0)
                        slot = (names >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                        known = candidates.value[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1 == 1
                        kept.append((names[known], (starts[known] + before).astype(np.int32), (ends - starts)[known].astype(np.int32)))
                    before += len(data)
                phrases, counts = [None], [words]
                if kept:
                    names, starts, lengths = (np.concatenate(column) for column in zip(*kept))
                    del kept
                    _, first, times = np.unique(names, return_index=True, return_counts=True)
                    whole = b"".join(buffers)
                    for start, length in zip(starts[first].tolist(), lengths[first].tolist()):
                        phrase = whole[start: start + length]
                        if b"\t" in phrase or b"  " in phrase:
                            phrase = b" ".join(_WORD.findall(phrase))
                        phrases.append(phrase.decode("utf-8"))
                    counts += times.tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(counts), pa.string()), pa.array(phrases, pa.string()),
                     pa.array(counts, pa.int64())], ["lang", "phrase", "n"])

    found = texts.mapInArrow(count, "lang string, phrase string, n long")
    counts = found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.filter(F.col("phrase").isNull() | (F.col("n") >= support))


def cut_score() -> Column:
    """``2000000 a / (l + r)``, rounded down; in decimals, as the product may not fit 64 bits."""
    return F.expr("(CAST(a AS DECIMAL(20, 0)) * CAST(2000000 AS DECIMAL(7, 0))) div (CAST(l AS DECIMAL(20, 0)) + r)")


def collocations(docs: DataFrame, support: int = SUPPORT, top: int = TOP, longest: int = LONGEST,
                 shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The ``top`` collocations of each language, best first.

    Texts are cut into pieces at ``. , ; : ! ?`` and line breaks, pieces into words at spaces and tabs; only A-Z is
    lower-cased. A candidate is a phrase of 2 to ``longest`` words that occurs ``a >= support`` times. It is cut in two
    after each of its words; with ``l`` and ``r`` the counts of both parts, a cut scores ``2000000 a / (l + r)``,
    rounded down, and the lowest score counts (ties: the first cut). A candidate inside a longer one that occurs at
    least 4/5 as often is dropped. Ties in the ranking go to the more frequent, then to the smaller phrase.

    ``docs`` needs ``lang`` (null: ``und``) and ``text`` (null: empty); other columns are ignored. Repeated rows count
    each time; an empty table, and a language without candidates, give no rows.
    Returns ``lang, rank, phrase, a, l, r, n, score``.
    """
    counts = stored(phrase_counts(docs, support, longest, shard_bytes))
    frequent = counts.filter("phrase IS NOT NULL")
    words = F.split("phrase", " ", -1)
    candidates = frequent.withColumn("words", words).filter(F.size("words") > 1)

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "words",
                             F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"),
                       part(F.col("k") + 1, F.size("words") - F.col("k")).alias("tail"))
    heads = frequent.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = frequent.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    scored = (
        cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", cut_score())
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )

    longer = candidates.filter(F.size("words") > 2).select(
        "lang", "n", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("length"))
    longer = longer.select("lang", "n", "words", "length",
                           F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start"))
    holders = longer.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("held"))
    free = scored.join(holders, ["lang", "phrase"], "left").filter(
        F.col("held").isNull() | (F.col("held") * 100 < F.col("a") * COVERED_PERCENT))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    totals = counts.filter("phrase IS NULL").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language of ``documents``."""
    return collocations(table(spark, tables_dir, "documents"))
