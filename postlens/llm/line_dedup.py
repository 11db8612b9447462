"""Removal of repeated runs of words.

A run of at least ``min_words`` words that occurs earlier in the corpus is
deleted word for word, wherever it starts and ends. This takes two steps, so
that only repeated places are compared closely:

1. Of all runs of half that length, those with the least hash among their
   neighbours are seeds. The choice depends on the words alone, so two equal
   runs of ``min_words`` words always share a seed.
2. Around seeds that occur more than once, each run of ``min_words`` words gets
   a name; all but the first run of a name are later copies. Overlapping later
   copies add up to the whole repeated passage.

Words are compared without regard to white space and the case of A-Z.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.shingles import mixed, word_hashes
from postlens.llm.storage import small_batches, table, text_slices

MIN_WORDS = 50
COMBINED_ROWS = 1 << 18
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LINE_END = re.compile(r"(?<=[.!?])[\x20\x09-\x0D]+|[\x20\x09-\x0D]*\n[\x20\x09-\x0D]*")


def _over_runs(combine: Callable, values: np.ndarray, size: int) -> np.ndarray:
    """``combine`` over each run of ``size`` values, from runs of 1, 2, 4, ... values; the last two may overlap."""
    count, reach = len(values) - size + 1, 1
    if count <= 0:
        return values[:0]
    while 2 * reach <= size:
        values = combine(values[:-reach], values[reach:])
        reach *= 2
    return combine(values[:count], values[size - reach:])


def _joined_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mixed(left * np.uint64(31) + right)


def _laid_out(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of several texts in a row, and where each text starts and ends."""
    ends = np.cumsum([len(w) for w in words])
    return np.concatenate(words), ends - [len(w) for w in words], ends


def seeds(texts: list[str], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, owning text and first word of the seeds; each run of ``min_words`` words holds one at least."""
    words, starts, ends = _laid_out(word_hashes(texts))
    half = (min_words + 1) // 2
    spread = min_words - half
    names = _over_runs(_joined_names, words, half)
    least = _over_runs(np.minimum, names, spread + 1)
    if not len(least):
        return names[:0], np.zeros(0, np.int64), np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(texts)), ends - starts)
    # Runs that reach into the next text choose no seed.
    least[np.arange(len(least)) + min_words > ends[owner[: len(least)]]] = 0
    edge = np.zeros(spread, np.uint64)
    chosen = np.nonzero(_over_runs(np.maximum, np.concatenate([edge, least, edge]), spread + 1) == names)[0]
    return names[chosen], owner[chosen], chosen - starts[owner[chosen]]


def runs_around(texts: list[str], places: pa.ListArray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, owning text and first word of each run of ``min_words`` words that holds a seed at one of ``places``."""
    words, starts, ends = _laid_out(word_hashes(texts))
    owner = np.repeat(np.arange(len(texts)), places.value_lengths().to_numpy(zero_copy_only=False))
    spread = min_words // 2
    first = (starts[owner] + places.flatten().to_numpy(zero_copy_only=False))[:, None] - np.arange(spread + 1)
    inside = (first >= starts[owner][:, None]) & (first + min_words <= ends[owner][:, None])
    first = np.unique(first[inside])
    owner = np.searchsorted(ends, first, side="right")
    return _over_runs(_joined_names, words, min_words)[first], owner, first - starts[owner]


def _groups(name: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted names, the place of the first equal one and the number of equal ones."""
    heads = np.nonzero(np.concatenate([[True], name[1:] != name[:-1]]))[0]
    sizes = np.diff([*heads, len(name)])
    return np.repeat(heads, sizes), np.repeat(sizes, sizes)


def _own_names(name: np.ndarray, doc: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Names of rows that need no comparison, so that a very common name does not gather its rows in one task."""
    return mixed(name + mixed(doc.view(np.uint64)) + first.astype(np.uint64))


def _combined(parts: Iterator[tuple], combine: Callable) -> Iterator[pa.RecordBatch]:
    """Apply ``combine`` to the sorted names, documents and places of many texts at once."""
    held, rows = [], 0

    def done() -> pa.RecordBatch:
        name, doc, first = (np.concatenate(c) for c in zip(*held))
        order = np.lexsort((first, doc, name))
        return combine(name[order], doc[order], first[order])

    for part in parts:
        held.append(part)
        rows += len(part[0])
        if rows >= COMBINED_ROWS:
            yield done()
            held, rows = [], 0
    if rows:
        yield done()


def _repeated_seeds(docs: DataFrame, min_words: int) -> DataFrame:
    """Per document, the places of seeds that occur more than once in the corpus."""

    def combine(name: np.ndarray, doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
        head, size = _groups(name)
        name = np.where(head == np.arange(len(name)), name, _own_names(name, doc, place))
        # Rows in the order of the texts take less room in a shuffle.
        order = np.lexsort((place, doc))
        name, doc, place, size = name[order], doc[order], place[order], size[order]
        spot = pa.array(2 * place + (size > 1), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), pa.array(doc), spot], ["name", "doc", "spot"])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            ids, row = batch.column("doc_id").to_numpy(zero_copy_only=False), 0
            for texts in text_slices(batch.column("text")):
                name, owner, place = seeds(texts, min_words)
                yield name, ids[row + owner], place
                row += len(texts)

    found = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null").mapInArrow(
        lambda batches: _combined(parts(batches), combine), "name long, doc long, spot long")
    # The last bit of a spot says that its name repeats; fewer columns take less room in a shuffle.
    again = found.withColumn("n", F.count("*").over(Window.partitionBy("name"))).filter("spot % 2 = 1 or n > 1")
    place = F.shiftright("spot", 1).cast("int")
    return again.groupBy(F.col("doc").alias("_doc")).agg(F.collect_list(place).alias("_places"))


def _later_copies(docs: DataFrame, min_words: int) -> DataFrame:
    """Per document, the first words of runs that occur earlier, as ranges."""

    def combine(name: np.ndarray, doc: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        head, _ = _groups(name)
        later = (doc != doc[head]) | (first != first[head])
        order = np.lexsort((first, doc))
        name, doc, first, later = name[order], doc[order], first[order], later[order]
        # Neighbouring runs that are surely later copies make one row.
        own, at = doc[later], first[later]
        new = np.concatenate([[True], (own[1:] != own[:-1]) | (at[1:] > at[:-1] + 1)])[: len(at)]
        end = np.concatenate([new[1:], [True]])[: len(at)]
        names = np.concatenate([name[~later], _own_names(name[later], own, at)[new]])
        spans = np.concatenate([first[~later] << 32, at[new] << 32 | at[end] - at[new] << 1 | 1])
        return pa.RecordBatch.from_arrays(
            [pa.array(names.view(np.int64)), pa.array(np.concatenate([doc[~later], own[new]])), pa.array(spans, pa.int64())],
            ["name", "doc", "span"])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            batch = batch.filter(batch.column("_places").is_valid())
            ids, row = batch.column("doc_id").to_numpy(zero_copy_only=False), 0
            for texts in text_slices(batch.column("text")):
                name, owner, first = runs_around(texts, batch.column("_places").slice(row, len(texts)), min_words)
                yield name, ids[row + owner], first
                row += len(texts)

    # An outer join, like the one that cuts the texts, lets both read the same exchange of the documents.
    places = docs.join(_repeated_seeds(docs, min_words), F.col("doc_id") == F.col("_doc"), "left").select(
        F.col("doc_id").cast("long"), F.when(F.col("_places").isNotNull(), F.col("text")).alias("text"), "_places")
    found = places.mapInArrow(lambda batches: _combined(parts(batches), combine),
                              "name long, doc long, span long")
    # A span holds its first run, the number of runs that follow, and in the last bit whether they are surely copies.
    order = Window.partitionBy("name").orderBy("doc", "span")
    later = found.withColumn("place", F.rank().over(order)).filter("span % 2 = 1 or place > 1")
    first = F.shiftright("span", 32)
    last = first + F.shiftright(F.col("span").bitwiseAND(F.lit((1 << 32) - 1)), 1)
    return later.groupBy(F.col("doc").alias("_doc")).agg(
        F.collect_list(F.struct(first.cast("int").alias("first"), last.cast("int").alias("last"))).alias("_runs"))


def without_words(text: str, first: np.ndarray, last: np.ndarray) -> tuple[str, int]:
    """``text`` without the given runs of words (first and last, both included), and how many lines lost words.

    Lines end at line breaks and at sentence ends; one that loses words in two places counts twice.
    """
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    first, last = np.sort(first), np.sort(last)
    # Runs that overlap or touch are one.
    new = np.nonzero(first[1:] > last[:-1] + 1)[0]
    kept, at, lines = [], 0, 0
    for start, end in zip(first[[0, *(new + 1)]].tolist(), last[[*new, -1]].tolist()):
        if end + 1 < len(starts):
            kept.append(text[at: starts[start]])
            at = starts[end + 1]
            lines += 1 + len(_LINE_END.findall(text[starts[start]: at].rstrip()))
    return ("".join(kept) + text[at:]).rstrip() if lines else text, lines


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete later copies of runs of at least ``min_words`` words that occur before.

    ``docs`` needs ``doc_id`` and ``text``. Documents are ordered by
    ``doc_id``, and the first copy of a run stays, also within one document.
    All rows and columns are returned, with the new text and a column
    ``removed_lines`` (replaced if there is one), the number of lines that lost
    words; a text that is all copy becomes empty. Null texts stay null, rows without an id stay as they
    are, and so do repeated rows, since none of them is the earlier one.
    """
    small_batches(docs.sparkSession)
    runs = _later_copies(docs, min_words)

    @F.arrow_udf("struct<text string, lines int>")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        ranges = runs.flatten()
        first, last = (ranges.field(k).to_numpy(zero_copy_only=False) for k in ("first", "last"))
        done, at = [], 0
        for text, size in zip(texts, runs.value_lengths().to_pylist()):
            text, size = text.as_py(), size or 0
            own = slice(at, at + size)
            done.append(without_words(text, first[own], last[own] + min_words - 1) if text and size else (text, 0))
            at += size
        return pa.StructArray.from_arrays([pa.array([t for t, _ in done], pa.string()),
                                           pa.array([n for _, n in done], pa.int32())], ["text", "lines"])

    joined = docs.join(runs, docs["doc_id"] == runs["_doc"], "left").withColumn("_cut", cut("text", "_runs"))
    kept = [c for c in docs.columns if c != "removed_lines"]
    return joined.select(*[F.col("_cut.text").alias("text") if c == "text" else docs[c] for c in kept],
                         F.col("_cut.lines").alias("removed_lines"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of words that occur earlier in the corpus."""
    return drop_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
