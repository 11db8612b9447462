"""The corpus pipeline: raw documents in, packed training sequences out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import decontamination, language_id, line_dedup, ngram_join, packing
from postlens.llm.storage import stored, table

# Share of a document that must be left once repeated lines are gone: the next stage takes 0.8 as similar.
LEAST_LEFT = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language of the labelled ones, such as empty ones, rows of digits and random letters.

    Without any labelled document, all that have letters stay.
    """
    model = language_id.train(docs)
    return docs.filter(language_id.in_known_language(spark, model, F.col("text")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that occur earlier in the corpus, and documents that were little else.

    A document of which less than ``LEAST_LEFT`` is left was a near copy; what remains of it is no text to train on, and
    too little for the next stage to tell what it copied. Documents without repeated lines stay as they are.
    """
    before = "length_before"
    while before in docs.columns:
        before += "_"
    found = line_dedup.drop_repeated_lines(docs.withColumn(before, F.length("text")))
    left = found.filter((F.col("removed_lines") == 0) | (F.length("text") >= LEAST_LEFT * F.col(before)))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group linked by 0.8 or more common 5-word shingles."""
    groups = ngram_join.similar_groups(docs, words=5, percent=80)
    later = groups.filter("component_id < doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = decontamination.contaminated(docs, table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the remaining documents into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("ngram_join", keep_one_of_similar),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; each stage's result is written before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
