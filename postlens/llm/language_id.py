"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts are gathered by Spark over a bounded sample of labelled
documents; the log-probability matrix is small and fixed in size, is broadcast
once, and whole texts are scored in numpy batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.storage import small_batches, table, text_slices

BUCKET_BITS = 15
ORDERS = (1, 2, 3)
MAX_TRAINING_DOCS = 5000
SMOOTHING = 0.1
UNKNOWN = "und"


def _letter_table() -> np.ndarray:
    """Lower-cased code of every letter of the basic plane, 0 for anything else."""
    codes = np.zeros(1 << 16, np.uint32)
    for code in range(1 << 16):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            codes[code] = ord(lower) if len(lower) == 1 else code
    return codes


_LETTERS = _letter_table()


def _grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per n-gram order, the bucket of the n-gram starting at every character, and where each text starts.

    Each text starts with two blanks, so no n-gram holds letters of another text.
    """
    points = np.frombuffer("".join(["\0\0" + t for t in texts] + ["\0\0"]).encode("utf-32-le", "replace"), np.uint32)
    letters = np.where(points < 1 << 16, _LETTERS[np.minimum(points, 0xFFFF)], points)
    starts = np.cumsum([0] + [len(t) + 2 for t in texts[:-1]])
    key = np.zeros(len(letters), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        shifted = np.zeros_like(letters)
        shifted[: len(letters) - order + 1] = letters[order - 1:]
        key = key * np.uint32(0x01000193) + shifted
        if order in ORDERS:
            mixed = (key ^ (key >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            # Bucket 0 holds the n-grams without letters and carries no weight.
            yield np.where(key == 0, 0, (mixed >> np.uint32(32 - BUCKET_BITS)) + np.uint32(1)), starts


@dataclass
class LanguageModel:
    """Languages and, per language, the log-probability of each bucket and of the language itself.

    ``spread`` is the deviation of an n-gram's log-probability in labelled texts, and ``least`` the mean
    log-probability below which a text is in none of the languages.
    """

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray
    spread: np.ndarray
    least: np.ndarray

    def _scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each text in each language, and its number of n-grams."""
        scores, sizes = np.tile(self.priors, (len(texts), 1)), np.zeros(len(texts))
        for buckets, starts in _grams(texts):
            sizes += np.add.reduceat(buckets != 0, starts, dtype=np.int64)
            for k, weights in enumerate(self.weights):
                scores[:, k] += np.add.reduceat(weights[buckets], starts, dtype=np.float64)
        return scores, sizes

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Best language and its posterior probability; ``und`` and 0 for a text without letters."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        scores, _ = self._scores(texts)
        best = scores.argmax(axis=1)
        posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        lettered = _lettered(texts)
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
        return names, np.where(lettered, posterior, 0.0)

    def recognises(self, texts: list[str]) -> np.ndarray:
        """Whether each text is in a known language; without any known one, whether it has letters."""
        if not self.languages or not texts:
            return _lettered(texts)
        scores, sizes = self._scores(texts)
        best, sizes = scores.argmax(axis=1), np.maximum(sizes, 1)
        # Short texts stray further from the mean by chance.
        chance = 4 * self.spread[best] / np.sqrt(sizes)
        return _lettered(texts) & ((scores.max(axis=1) - self.priors[best]) / sizes + chance >= self.least[best])


def _lettered(texts: list[str]) -> np.ndarray:
    return np.array([any(map(str.isalpha, t)) for t in texts], bool)


def train(labelled: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> LanguageModel:
    """Fit the model on the ``text`` and ``lang`` of labelled rows (rows with a null in either are skipped).

    At most about ``max_docs`` documents of each language are counted, chosen
    by a hash of the text so that a rerun takes the same ones. Without any
    usable row the model knows no language and answers ``und``.
    """
    small_batches(labelled.sparkSession)
    labelled = labelled.select("text", "lang").dropna()
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    slots = (1 << BUCKET_BITS) + 1
    weights = np.zeros((len(languages), slots))
    spread, least = np.zeros(len(languages)), np.zeros(len(languages))
    if languages:
        share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, max_docs / n))])
        drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.element_at(share, F.col("lang")) * 1_000_003

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals: dict[str, np.ndarray] = {}
            for batch in batches:
                langs = batch.column("lang").to_pylist()
                row = 0
                for texts in text_slices(batch.column("text")):
                    own = np.array(langs[row: row + len(texts)])
                    row += len(texts)
                    for lang in set(own.tolist()):
                        total = totals.setdefault(lang, np.zeros(slots, np.int64))
                        for buckets, _ in _grams([t for t, is_own in zip(texts, own == lang) if is_own]):
                            total += np.bincount(buckets, minlength=slots)
            for lang, total in totals.items():
                used = np.nonzero(total)[0]
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used), pa.string()),
                                                  "bucket": pa.array(used, pa.int32()),
                                                  "n": pa.array(total[used], pa.int64())})

        counts = (labelled.filter(drawn).mapInArrow(count, "lang string, bucket int, n long")
                  .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
        rows = counts["lang"].map({lang: k for k, lang in enumerate(languages)}).to_numpy()
        weights[rows, counts["bucket"].to_numpy()] = counts["n"].to_numpy()
        weights[:, 0] = 0
        shares = weights / np.maximum(1, weights.sum(axis=1, keepdims=True))
        weights = np.log(weights + SMOOTHING) - np.log(weights.sum(axis=1, keepdims=True) + SMOOTHING * slots)
        weights[:, 0] = 0
        mean = (shares * weights).sum(axis=1)
        spread = np.sqrt((shares * (weights - mean[:, None]) ** 2).sum(axis=1))
        # Halfway between the n-grams of labelled texts and n-grams drawn at random.
        least = (mean + weights[:, 1:].mean(axis=1)) / 2
    priors = np.log(np.array([sizes[lang] for lang in languages]) / max(1, sum(sizes.values())))
    return LanguageModel(languages, weights.astype(np.float32), priors, spread, least)


def in_known_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Whether the model recognises the language of the whole text; false for null."""
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def recognised(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, bool), *map(shared.value.recognises, text_slices(texts))]))

    return recognised(text)


def predicted_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct column ``(lang, score)`` of the model's answer for the whole text; null counts as empty."""
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], [np.zeros(0)]
        for part in text_slices(texts):
            langs, probabilities = shared.value.predict(part)
            names += langs
            scores.append(probabilities)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))],
                                          ["lang", "score"])

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents that no model may learn from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that has not seen the held-out third."""
    docs = table(spark, tables_dir, "documents")
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       predicted_language(spark, model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
