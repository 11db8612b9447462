"""Exact deduplication by sorting the contents.

Sampled splitters range-partition the normalised texts, every range is sorted
by Spark's external sort so that equal texts lie side by side, and each row is
compared in full with its neighbour. The splitters also cut on the document
id, so a text with very many copies is spread over several ranges; such texts
are joined up again from one summary row per range.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.storage import stored, table

PREFIX_CHARS = 32
SAMPLE_PER_RANGE = 40


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; null becomes the empty string."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _splitters(rows: DataFrame, ranges: int) -> list:
    """About ``ranges`` - 1 sort keys, evenly spaced in a random sample of the rows' keys."""
    total = rows.count()
    if total == 0:
        return []
    share = min(1.0, ranges * SAMPLE_PER_RANGE / total)
    sample = sorted(rows.sample(share, seed=17).select("prefix", "digest", "doc").collect())
    step = max(1, math.ceil(len(sample) / ranges))
    return sample[step::step]


def _range_of(key: Column, splitters: list) -> Column:
    """The number of splitters that are at most ``key``, by binary search."""
    if not splitters:
        return F.lit(0)
    bounds = F.array(*[F.struct(F.lit(p).alias("prefix"), F.lit(d).alias("digest"), F.lit(i).alias("doc"))
                       for p, d, i in splitters])
    steps = [1 << k for k in reversed(range(len(splitters).bit_length()))]

    def advance(low: Column, step: Column) -> Column:
        ahead = low + step
        return F.when((ahead <= len(splitters)) & (F.get(bounds, ahead - 1) <= key), ahead).otherwise(low)

    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), advance)


def exact_duplicates(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Group documents whose texts are equal once A-Z is lower-cased.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty, and empty texts equal each other. The row with the
    largest ``doc_id`` of a group stays; a ``doc_id`` that occurs twice is two
    rows, and both carry the id that stays. An empty table gives no rows.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256`` (digest of the normalised text in UTF-8).
    """
    spark = docs.sparkSession
    ranges = ranges or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    content = docs.select(F.col("doc_id").alias("doc"), lower_ascii(F.col("text")).alias("content"))
    keyed = content.withColumns({"prefix": F.left("content", F.lit(PREFIX_CHARS)), "digest": F.sha2("content", 256)})
    key = F.struct("prefix", "digest", "doc")
    ranged = keyed.withColumn("range", _range_of(key, _splitters(keyed, ranges)))

    in_order = Window.partitionBy("range").orderBy("prefix", "digest", "doc")
    starts = F.coalesce(F.col("content") != F.lag("content").over(in_order), F.lit(True))
    sorted_rows = ranged.withColumn("starts", starts.cast("int")).select(
        "range", "doc", "digest", F.sum("starts").over(in_order).alias("run"))
    run = Window.partitionBy("range", "run")
    local = stored(sorted_rows.select(
        "range", "run", "doc", "digest", F.max("doc").over(run).alias("last"), F.count("*").over(run).alias("size")))

    # Only a text that a splitter cuts lies in more than one range, so this
    # table has fewer rows than there are splitters and may be broadcast.
    across = (
        local.select("range", "run", "digest", "last", "size").distinct()
        .groupBy("digest").agg(F.count("*").alias("parts"), F.max("last").alias("all_last"),
                               F.sum("size").alias("all_size"))
        .filter("parts > 1").drop("parts")
    )
    keep, size = F.coalesce("all_last", "last"), F.coalesce("all_size", "size")
    return local.join(F.broadcast(across), "digest", "left").select(
        F.col("doc").alias("doc_id"), keep.alias("keep_id"), size.alias("group_size"),
        (F.col("doc") == keep).alias("kept"), F.col("digest").alias("text_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group."""
    return exact_duplicates(table(spark, tables_dir, "documents"))


EXACT_COPIES_SQL = """
WITH normalised AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
  FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY content)
"""
