"""Packing token streams into training sequences by dynamic programming.

Documents keep their order. Within each partition their tokens form one
stream, and the cuts between sequences are placed at document or sentence ends
so that padding plus cutting penalties are least. The cost of a sequence from
cut i to cut j splits into a part for i and a part for j, so the best i within
the last ``length`` tokens is the front of a monotone queue and each possible
cut is handled once.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from postlens.llm.storage import small_batches, table, text_slices

SEQUENCE_TOKENS = 4096
END_ID = 2
SENTENCE_PENALTY = 4
WORD_PENALTY = 16
BLOCK_TOKENS = 1 << 19
CUT_EVERY = 64
CACHED_WORDS = 150_000
CACHED_STEMS = 450_000
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")

# White space as the tokenizer sees it; str.split also cuts at U+001C to U+001F.
_SPACES = re.compile("[\t-\r \x85\xa0  -     　]+")
_EXTRA_SPACES = re.compile("[\x1c-\x1f]")
_MARKS = ".,;:!?*#$%&"

# 1 for white space, 2 for a mark that ends a sentence.
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[list(b"\t\n\v\f\r ")] = 1
_BYTE_KINDS[list(b".!?")] = 2


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word once.

    The vocabulary drops white space, splits letters from punctuation and
    ignores case, so a text's ids are its words' ids in a row, and a word's are
    those of its letters followed by those of its trailing marks.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.stems: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _encoded(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words met for the first time. Once the tables are full, they keep what they have."""
        split = {}
        for word in words:
            stem = word.rstrip(_MARKS)
            # Letters that a lower-case or composed form turns into several characters, and Greek capital sigma with
            # its two lower-case forms, keep their words whole.
            plain = stem.isalpha() and "Σ" not in stem and unicodedata.normalize("NFC", stem.lower()).isalpha()
            split[word] = (stem.lower(), word[len(stem):]) if plain else (word, "")
        new = list({part for pair in split.values() for part in pair if part and part not in self.stems})
        stems = {part: array("I", found.ids).tobytes()
                 for part, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))}
        if len(self.stems) < CACHED_STEMS:
            self.stems |= stems
        found = {word: b"".join([stems.get(p) or self.stems.get(p, b"") for p in pair if p]) for word, pair in split.items()}
        if len(self.words) < CACHED_WORDS:
            self.words |= found
        return found

    def encode(self, text: str) -> tuple[bytes, np.ndarray]:
        """32-bit ids and the token counts at which sentences end."""
        words = list(filter(None, _SPACES.split(text))) if _EXTRA_SPACES.search(text) else text.split()
        parts = list(map(self.words.get, words))
        if None in parts:
            found = self._encoded({w for w, p in zip(words, parts) if p is None})
            parts = [found[w] if p is None else p for w, p in zip(words, parts)]
        tokens = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts))) // 4
        kinds = _BYTE_KINDS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
        after_word = (kinds[1:] == 1) & (kinds[:-1] != 1)
        closes = np.nonzero(kinds[:-1][after_word] == 2)[0]
        return b"".join(parts), tokens[closes[closes < len(tokens)]]


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordEncoder:
    """A Python worker runs many tasks; the words it has met serve the next ones too."""
    return WordEncoder(vocabulary)


def best_cuts(positions: list[int], penalties: list[int], length: int = SEQUENCE_TOKENS) -> list[int]:
    """Cuts of the stream 0..positions[-1] into sequences of at most ``length`` tokens.

    ``positions`` are the allowed cuts in rising order, at most ``length``
    apart, and ``penalties`` the cost of each. The cuts minimise padding plus
    penalties; what follows the last cut, at most ``length`` tokens, is left
    for the caller and costs nothing.
    """
    places = [0, *positions]
    cost, came_from = [0] * len(places), [0] * len(places)
    queue = deque([0])
    value = [0] * len(places)  # cost + place: what a sequence that starts here adds to its padding
    for j in range(1, len(places)):
        while places[j] - places[queue[0]] > length:
            queue.popleft()
        came_from[j] = queue[0]
        cost[j] = value[queue[0]] + length - places[j] + penalties[j - 1]
        value[j] = cost[j] + places[j]
        while queue and value[queue[-1]] >= value[j]:
            queue.pop()
        queue.append(j)
    open_end = [i for i in range(len(places) - 1, -1, -1) if places[-1] - places[i] <= length]
    i, cuts = min(open_end, key=cost.__getitem__), []
    while i:
        cuts.append(places[i])
        i = came_from[i]
    return cuts[::-1]


def _allowed_cuts(docs: list[tuple]) -> tuple[list[int], list[int]]:
    """Cut positions in a row of documents and the penalty of each; document ends are free.

    Where no sentence ends for long, cuts between words are allowed as well.
    """
    positions, penalties, base, last = [], [], 0, 0
    for _, ids, ends, skip in docs:
        size = len(ids) // 4 - skip
        for end in [*(ends[(ends > skip) & (ends < size + skip)] - skip).tolist(), size]:
            while base + end - last > CUT_EVERY:
                last += CUT_EVERY
                positions.append(last)
                penalties.append(WORD_PENALTY)
            if base + end > last:
                last = base + end
                positions.append(last)
                penalties.append(0 if end == size else SENTENCE_PENALTY)
        base += size
    return positions, penalties


def _powers_of_two(size: int) -> list[int]:
    """Cuts that leave ``size`` tokens in runs whose lengths are powers of two, which need no padding."""
    runs = [1 << k for k in reversed(range(size.bit_length())) if size >> k & 1]
    return np.cumsum(runs).tolist()


def pack(docs: DataFrame, tokenizer_file: str | None = None, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Lay every document's tokens, with an end token each, into sequences of at most ``length`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    or empty text is the end token alone. Repeated ids are packed as rows of
    their own. An empty table gives no rows. Sequences shorter than ``length``
    are meant to be padded up to it, except where their size is a power of two.

    Returns one row per piece of a document: the place of the piece in the
    document (``start, length, doc_tokens``), a CRC-32 of its ids, and the place
    in its sequence (``sequence_id, offset``). No shuffle takes place: each
    partition is packed as a stream, holding a block of tokens at a time.
    ``length`` must be a power of two.
    """
    small_batches(docs.sparkSession)
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end_id = np.array([END_ID], "<u4").tobytes()

    def pieces(docs: list[tuple], cuts: list[int], sequence: int) -> tuple[list[tuple], list[tuple]]:
        """Rows of the sequences that end at ``cuts``, and the documents or rests of them that follow."""
        rows, base, k, begin = [], 0, 0, 0
        for n, (doc_id, ids, ends, skip) in enumerate(docs):
            total = len(ids) // 4
            while skip < total:
                if k == len(cuts):
                    return rows, [(doc_id, ids, ends, skip), *docs[n + 1:]]
                size = min(total - skip, cuts[k] - base)
                crc = zlib.crc32(memoryview(ids)[4 * skip: 4 * (skip + size)])
                rows.append((doc_id, skip, size, crc, total, sequence + k, base - begin))
                skip, base = skip + size, base + size
                if base == cuts[k]:
                    k, begin = k + 1, base
        return rows, []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoder(vocabulary.value)
        sequence = TaskContext.get().partitionId() << 40
        waiting, tokens = [], 0

        def emit(last: bool) -> pa.RecordBatch:
            nonlocal waiting, tokens, sequence
            cuts = best_cuts(*_allowed_cuts(waiting), length)
            if last:
                done = cuts[-1] if cuts else 0
                cuts += [done + cut for cut in _powers_of_two(tokens - done)]
            rows, waiting = pieces(waiting, cuts, sequence)
            sequence += len(cuts)
            tokens -= cuts[-1] if cuts else 0
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or
                                              [pa.array([], pa.int64())] * 7,
                                              [f.split()[0] for f in PIECES.split(", ")])

        for batch in batches:
            names = iter(batch.column("doc_id").to_pylist())
            for texts in text_slices(batch.column("text")):
                for text in texts:
                    ids, ends = encoder.encode(text)
                    waiting.append((next(names), ids + end_id, ends, 0))
                    tokens += len(ids) // 4 + 1
                    if tokens >= BLOCK_TOKENS:
                        yield emit(last=False)
        if waiting:
            yield emit(last=True)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack(table(spark, tables_dir, "documents"))
