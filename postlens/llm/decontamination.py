"""Benchmark decontamination by spaced-seed hashing.

A fixed mask is laid over every stretch of words and only the words it selects
are hashed, so a passage is still found when some of its words were replaced.
Hits of the corpus' hashes in those of the benchmark are verified in place by
comparing the words around them one by one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.storage import table

# Selected word positions; each mask forgives replacements where the other has none.
MASKS = ((0, 1, 2, 4, 7), (0, 2, 3, 6, 7))
SPAN = 8
WINDOW = 20
SHARE = 0.7
BROADCAST_SEEDS = 500_000
MARKS = '.,;:!?"()[]{}*#$%&|'


def _words(text: Column) -> Column:
    """Hashes of a text's words in order, without case and punctuation."""
    plain = F.translate(F.lower(text), MARKS + "\n\r\t", " " * (len(MARKS) + 3))
    return F.transform(F.array_remove(F.split(plain, " "), ""), lambda w: F.xxhash64(w))


def _seeds(words: Column) -> Column:
    """All (hash, position) seeds of a word array; an array shorter than the masks has none."""
    places = F.when(F.size(words) >= SPAN, F.sequence(F.lit(0), F.size(words) - SPAN)).otherwise(
        F.array().cast("array<int>"))

    def seed(number: int, mask: tuple[int, ...]) -> Callable[[Column], Column]:
        return lambda place: F.struct(
            F.xxhash64(F.lit(number), *[F.get(words, place + p) for p in mask]).alias("seed"), place.alias("place"))

    return F.flatten(F.array(*[F.transform(places, seed(k, mask)) for k, mask in enumerate(MASKS)]))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find passages of benchmark items in documents, allowing for replaced words.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. A hit counts if at least ``SHARE`` of
    the ``WINDOW`` words around it (of the whole item, if that is shorter) are
    equal in place. Null texts, and texts or items of fewer than ``SPAN``
    words, match nothing. Repeated rows give the same result as one.

    Returns one row per document, item and alignment: ``doc_id, item_id,
    start`` (word of the document at which the item begins, negative if its
    beginning is missing), ``matched`` (equal words) and ``item_words``.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("item")).distinct()
    seeds = items.select("item_id", "item", F.explode(_seeds(F.col("item"))).alias("s")).select(
        "item_id", "item", F.col("s.seed").alias("seed"), F.col("s.place").alias("item_place"))
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    words = docs.select("doc_id", _words(F.col("text")).alias("words"))
    hits = words.select("doc_id", "words", F.explode(_seeds(F.col("words"))).alias("s")).select(
        "doc_id", "words", F.col("s.seed").alias("seed"), F.col("s.place").alias("place")).join(seeds, "seed")

    def equal(low: Column, high: Column) -> Column:
        """Equal words in the item's places from ``low`` to before ``high``."""
        return F.aggregate(F.sequence(low, high - 1), F.lit(0), lambda n, i: n + F.coalesce(
            (F.get("item", i) == F.get("words", i + F.col("start"))).cast("int"), F.lit(0)))

    size = F.size("item")
    low = F.greatest(F.lit(0), F.least(F.col("item_place") - (WINDOW - SPAN) // 2, size - WINDOW))
    near = F.least(size, low + WINDOW)
    return (
        hits.withColumn("start", F.col("place") - F.col("item_place"))
        .filter(equal(low, near) >= SHARE * (near - low))
        .select("doc_id", "item_id", "start", equal(F.lit(0), size).alias("matched"), size.alias("item_words"))
        .distinct()
    )


def leaked_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in the documents."""
    return contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
