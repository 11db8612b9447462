"""Similarity join of documents on word n-grams by vertical partitioning.

The global order of all n-grams is cut into fragments. A document's n-grams
within one fragment form a segment, and documents that agree on a whole segment
are candidates. Candidates are compared in bounded blocks: the overlap of every
pair is counted fragment by fragment and summed.

How many fragments the order is cut into depends on the size of a set. It is
chosen so that two sets at the least allowed similarity agree on no segment
with a probability below ``MISS``, less than the chance of a hash collision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.shingles import mixed, shingle_set, word_hashes
from postlens.llm.storage import small_batches, stored, table, text_slices
from postlens.operators.density import connected_components

WORDS, PERCENT = 4, 85
MISS = 1e-12
SIZE_STEP = 1.5
BLOCK_SHINGLES, BLOCK_DOCS = 1 << 20, 1024
FRAGMENT = 4096


def _class_of(size: int) -> int:
    return int(math.log(size) / math.log(SIZE_STEP) + 1e-9)


@lru_cache(maxsize=None)
def _cuts(size_class: int, percent: int) -> tuple[int, int]:
    """Number of fragments, and of independent orders to cut, for sets of a size class.

    In the worst case the smaller set has the least size of its class and the
    two differ by as many n-grams as its largest size allows.
    """
    low, high = SIZE_STEP ** size_class, SIZE_STEP ** (size_class + 1)
    differ = high * (100 - percent) / percent
    best = None
    for orders in range(1, 9):
        fragments = 2
        while fragments <= low:
            agree = (1 - math.exp(-low / fragments)) * math.exp(-differ / fragments)
            if (1 - agree) ** (fragments * orders) < MISS:
                if best is None or fragments * orders < best[0] * best[1]:
                    best = fragments, orders
                break
            fragments += 1
    return best or (max(2, int(low / 2)), 12)


def segment_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of a set's segments. Sets too small to differ from a similar one have none."""
    size = len(shingles)
    if size * (100 - percent) < percent:
        return np.zeros(0, np.uint64)
    own = _class_of(size)
    classes = [own]
    if own and _class_of(max(1, math.ceil(size * percent / 100))) < own:
        classes.append(own - 1)  # a similar smaller set may lie in the class below
    keys = []
    for size_class in classes:
        fragments, orders = _cuts(size_class, percent)
        for order in range(orders):
            placed = shingles if order == 0 else np.sort(mixed(shingles + np.uint64(order)))
            place = ((placed >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
            starts = np.concatenate([[0], np.nonzero(place[1:] != place[:-1])[0] + 1])
            segments = np.add.reduceat(mixed(placed), starts, dtype=np.uint64)
            label = np.uint64((size_class << 40) | (order << 32)) + place[starts]
            keys.append(mixed(segments + mixed(label)))
    return np.concatenate(keys)


def _profiles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: size and hash of its shingle set, and the hashes of its segments.

    Of equal sets met by one task only the first carries segments, so a text
    with very many copies adds at most one candidate per task.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()

        def segments(shingles: np.ndarray, same: int) -> np.ndarray:
            if same in seen:
                return np.zeros(0, np.int64)
            seen.add(same)
            return segment_keys(shingles, percent).view(np.int64)

        for batch in batches:
            row = 0
            for texts in text_slices(batch.column("text")):
                sets = [shingle_set(w, words) for w in word_hashes(texts)]
                same = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets]
                yield pa.RecordBatch.from_pydict({
                    "doc": batch.column("doc_id").slice(row, len(texts)),
                    "size": pa.array([len(s) for s in sets], pa.int64()),
                    "same": pa.array(same, pa.int64()),
                    "segments": pa.array(list(map(segments, sets, same)), pa.list_(pa.int64()))})
                row += len(texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        profile, "doc long, size long, same long, segments array<long>")


def _shingles_of(docs: DataFrame, words: int) -> DataFrame:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in text_slices(batch.column("text")):
                yield pa.RecordBatch.from_pydict({
                    "doc": batch.column("doc_id").slice(row, len(texts)),
                    "shingles": pa.array([shingle_set(w, words).tobytes() for w in word_hashes(texts)], pa.binary())})
                row += len(texts)

    return docs.mapInArrow(extract, "doc long, shingles binary")


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of the first set it is connected to by links within the block, or its own."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    rank = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], rank[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), FRAGMENT):
        part = slice(*np.searchsorted(column, [first, first + FRAGMENT]))
        width = min(FRAGMENT, int(shared.sum()) - first)
        present = np.zeros((len(sets), width), np.float32)
        present[owner[part], column[part] - first] = 1
        overlap += present @ present.T
    union = sizes[:, None] + sizes[None, :] - overlap
    near = 100 * overlap.astype(np.float64) >= percent * union
    np.fill_diagonal(near, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(near, label[None, :], len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _links(blocks: DataFrame, percent: int) -> DataFrame:
    """Links within each block of candidates, as one edge per document to the first of its connected documents."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, docs, sets = None, [], []
        edges: list[tuple[int, int]] = []

        def close() -> None:
            if len(docs) > 1:
                edges.extend((docs[k], docs[j]) for k, j in enumerate(linked(sets, percent)) if j != k)

        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("hub", "left", "right", "doc")))
            for (*block, doc), shingles in zip(keys, batch.column("shingles")):
                if block != current:
                    close()
                    current, docs, sets = block, [], []
                docs.append(doc)
                sets.append(np.frombuffer(shingles.as_py(), np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array([e[k] for e in edges], pa.int64()) for k in (0, 1)],
                                             ["src", "dst"])
            edges.clear()
        close()
        yield pa.RecordBatch.from_arrays([pa.array([e[k] for e in edges], pa.int64()) for k in (0, 1)], ["src", "dst"])

    return blocks.mapInArrow(compare, "src long, dst long")


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents connected by links between similar word n-gram sets.

    Two documents link when their sets' intersection is at least ``percent`` %
    of the union. ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored. Words lie between ASCII white space, with A-Z lower-cased. A text
    of fewer than ``words`` words is one n-gram; a null text or one without
    words has none and links with nothing.

    Returns one row per input row: ``doc_id, n_shingles, component_id``, the
    smallest ``doc_id`` reachable by links. An empty table gives no rows.
    """
    small_batches(docs.sparkSession)
    profiles = stored(_profiles(docs, words, percent))
    keys = profiles.select("doc", "size", F.explode("segments").alias("key"))
    hub = F.min("doc").over(Window.partitionBy("key").orderBy("doc"))
    pairs = keys.select("doc", "size", hub.alias("hub")).filter("hub < doc").distinct()
    candidates = stored(pairs)

    # A hub's candidates are compared with each other in blocks of bounded size.
    hubs = candidates.groupBy("hub").agg(F.sum("size").alias("load"), F.count("*").alias("docs"))
    parts = F.ceil(F.greatest(F.col("load") / BLOCK_SHINGLES, F.col("docs") / BLOCK_DOCS)).cast("int")
    members = candidates.select("hub", "doc").union(hubs.select("hub", F.col("hub").alias("doc"))).join(
        hubs.select("hub", parts.alias("parts")), "hub")
    own = F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int")
    placed = members.withColumn("own", own).select(
        "hub", "doc", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).select(
        "hub", "doc", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))

    wanted = members.select(F.col("doc").alias("doc_id")).distinct()
    # The wanted ids grow with the corpus, so they are never broadcast.
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted.hint("merge"), "doc_id", "left_semi")
    blocks = placed.join(_shingles_of(texts, words), "doc").repartition("hub", "left", "right").sortWithinPartitions(
        "hub", "left", "right", "doc")
    edges = stored(_links(blocks, percent))

    # Equal sets are one node: its label is the least of its documents' labels.
    nodes = profiles.filter("size > 0").groupBy("same", "size").agg(F.min("doc").alias("node"))
    heads = profiles.filter(F.size("segments") > 0).select(F.col("doc").alias("src"), "same", "size").join(
        nodes, ["same", "size"]).select("src", F.col("node").alias("dst"))
    grouped = connected_components(nodes.select("node"), edges.union(heads)).join(nodes, "node").select(
        "same", "size", "label")
    return profiles.join(grouped, ["same", "size"], "left").select(
        F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"),
        F.coalesce("label", "doc").alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar documents by 4-word shingles."""
    return similar_groups(table(spark, tables_dir, "documents"))
