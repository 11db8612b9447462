"""Toxicity scores from a learned lexicon, misspellings of its terms, and their surroundings.

The lexicon is learned from labelled documents as word stems. Misspelled terms
are found by a Levenshtein automaton run against the trie of known forms; the
states of the two together are built as words ask for them. Around every hit a
window of words tells quotation from abuse, and a logistic model turns the
counts into a score.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.language_id import held_out
from postlens.llm.storage import table, text_slices

MAX_TRAINING_DOCS = 4000
MIN_STEM, MAX_STEM = 4, 12
MIN_SUPPORT = 3
LEAST_RATIO = 10
MAX_TERMS = 2000
HITS_PER_DOC = 3
WINDOW = 12
THRESHOLD = 0.7
# A missed toxic text counts as much as this many false alarms.
MISS_COST = 3.0
CACHED_WORDS = 400_000

_WORD = re.compile(r"[^\W\d_]+")
# Words with digits or symbols in place of letters, such as 'id1ot' and 'st**id'.
_MASKED = re.compile(r"(?<![^\W\d_])[^\W\d_]++(?:[\d*@$!#%]{1,2}[^\W\d_]++)+")
_QUOTES = re.compile("[\"“”„«»]")
# Words that announce someone else's words, in English, French, German and Spanish.
REPORTING = frozenset("said says wrote called quote quoted dit écrit cite sagte schrieb zitat dijo escribió cita".split())

_MIXERS = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F)

NONE, EXACT, MISSPELLED = 0, 1, 2


class TermAutomaton:
    """Levenshtein automaton intersected with a trie of terms.

    A state is the set of (trie node, edits so far) that a word's letters so
    far can lead to. Terms of 6 letters or more allow one edit, of 10 or more two.
    A digit or symbol stands for any letter.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.budget = [-1]  # edits allowed for the longest term below a node
        self.accepts = [-1]  # edits allowed for the term that ends here
        for term in terms:
            edits = (len(term) >= 6) + (len(term) >= 10)
            node = 0
            self.budget[0] = max(self.budget[0], edits)
            for char in term:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.budget.append(-1)
                    self.accepts.append(-1)
                node = self.children[node][char]
                self.budget[node] = max(self.budget[node], edits)
            self.accepts[node] = edits
        self.start = self._closed({0: 0})
        self.moves: dict[tuple, frozenset] = {}

    def _closed(self, edits: dict[int, int]) -> frozenset:
        """Add the nodes reached by skipping letters of a term."""
        queue = list(edits)
        while queue:
            node = queue.pop()
            for child in self.children[node].values():
                cost = edits[node] + 1
                if cost <= self.budget[child] and cost < edits.get(child, 9):
                    edits[child] = cost
                    queue.append(child)
        return frozenset(edits.items())

    def _move(self, state: frozenset, char: str) -> frozenset:
        reached: dict[int, int] = {}

        def reach(node: int, cost: int) -> None:
            if cost <= self.budget[node] and cost < reached.get(node, 9):
                reached[node] = cost

        for node, cost in state:
            reach(node, cost + 1)
            for letter, child in self.children[node].items():
                reach(child, cost + (letter != char and char.isalpha()))
        return self._closed(reached)

    def matches(self, word: str, most: int = 9) -> bool:
        """Whether ``word`` is a term or close enough to one, with ``most`` edits at most."""
        state = self.start
        for char in word:
            key = (state, char)
            following = self.moves.get(key)
            if following is None:
                if len(self.moves) > CACHED_WORDS:
                    self.moves.clear()
                following = self.moves[key] = self._move(state, char)
            state = following
            if not state:
                return False
        return any(cost <= min(most, self.accepts[node]) for node, cost in state)


def slips(term: str) -> set[str]:
    """A term with two neighbouring letters swapped, or one doubled: slips that name it clearly, however short it is."""
    swapped = {term[:k] + term[k + 1] + term[k] + term[k + 2:] for k in range(len(term) - 1)}
    return (swapped | {term[:k] + term[k] + term[k:] for k in range(len(term))}) - {term}


@dataclass
class ToxicityModel:
    """Word stems, forms of them met in toxic texts, words known to be clean, and feature weights."""

    stems: frozenset[str] = frozenset()
    forms: tuple[str, ...] = ()
    clean: frozenset[str] = frozenset()
    weights: np.ndarray = field(default_factory=lambda: PRIOR_WEIGHTS.copy())

    def __post_init__(self) -> None:
        self.automaton = TermAutomaton(list(self.forms))
        self.slips = {slip for form in self.forms for slip in slips(form)} - self.clean
        self.kinds: dict[str, int] = {}

    def __getstate__(self) -> dict:
        return {k: getattr(self, k) for k in ("stems", "forms", "clean", "weights")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.__post_init__()

    def kind(self, word: str) -> int:
        """Whether a lower-case word is a term, a misspelled one, or neither; slips and masked letters count as the term."""
        found = self.kinds.get(word)
        if found is None:
            if len(self.kinds) > CACHED_WORDS:
                self.kinds.clear()
            if _MASKED.fullmatch(word):
                found = EXACT if self.automaton.matches(word, 0) else NONE
            elif word in self.slips or not self.stems.isdisjoint(_stems(word)):
                found = EXACT
            else:
                found = MISSPELLED if word not in self.clean and self.automaton.matches(word) else NONE
            self.kinds[word] = found
        return found

    def features(self, text: str) -> list[float]:
        """Logarithmic counts of abusive and quoted hits, and how close together the hits stand."""
        text = text.lower()
        hits = {w for w in {*_WORD.findall(text), *_MASKED.findall(text)} if self.kind(w)}
        counts = [0, 0, 0, 0]
        places = []
        if hits:
            words = [(m.start(), m[0]) for m in _WORD.finditer(text)]
            words = sorted(words + [(m.start(), m[0]) for m in _MASKED.finditer(text) if m[0] in hits])
            marks = np.array([m.start() for m in _QUOTES.finditer(text)])
            for k, (at, word) in enumerate(words):
                if word in hits:
                    near = words[max(0, k - WINDOW): k]
                    open_quote = len(marks) > 0 and int(np.searchsorted(marks, at)) % 2 == 1
                    quoted = open_quote or any(w in REPORTING for _, w in near)
                    counts[2 * (self.kind(word) == MISSPELLED) + quoted] += 1
                    places.append(k)
        close = sum(b - a <= WINDOW for a, b in zip(places, places[1:]))
        return [1.0, *np.log1p(counts), float(np.log1p(close))]

    def score(self, text: str) -> float:
        """Probability between 0 and 1 that a text is toxic."""
        return float(1 / (1 + np.exp(-np.dot(self.weights, self.features(text)))))


# Constant, abusive terms, quoted terms, misspelled terms, quoted misspelled ones, closeness. Training
# starts from these, so a quoted term weighs less than an abusive one unless the labels say otherwise.
PRIOR_WEIGHTS = np.array([-3.0, 4.0, 1.0, 1.0, 0.2, 0.5])


def _stems(word: str) -> list[str]:
    return [word[:n] for n in range(MIN_STEM, min(len(word), MAX_STEM) + 1)]


def learn_stems(docs: list[list[str]], clean_share: dict[str, float]) -> list[str]:
    """Choose the stems that explain the toxic documents, best first.

    ``docs`` holds the candidate stems of each toxic document. A document
    counts until ``HITS_PER_DOC`` of its words are explained, so odd words that
    near copies of one document share are not taken for insults.
    """
    holders = defaultdict(set)
    for k, stems in enumerate(docs):
        for stem in stems:
            holders[stem].add(k)
    open_docs = {k: HITS_PER_DOC for k in range(len(docs))}
    chosen: list[str] = []
    while holders and len(chosen) < MAX_TERMS:
        gain = {s: len(h) for s, h in holders.items()}
        best = max(gain, key=lambda s: (gain[s] * (1 - 20 * clean_share.get(s, 0.0)), len(s), s))
        if gain[best] < MIN_SUPPORT:
            break
        chosen.append(best)
        for k in list(holders[best]):
            open_docs[k] -= 1
            if open_docs[k] == 0:
                for stem in docs[k]:
                    if stem in holders:
                        holders[stem].discard(k)
        for stem in [s for s, h in holders.items() if s.startswith(best) or best.startswith(s) or len(h) < MIN_SUPPORT]:
            del holders[stem]
    return chosen


def without_near_copies(docs: list[list[str]]) -> Iterator[list[str]]:
    """Skip word lists that share one of four min-hashes of word pairs with an earlier list."""
    seen: set[tuple[int, int]] = set()
    for words in docs:
        pairs = np.array([zlib.crc32(f"{a} {b}".encode()) for a, b in zip(words, words[1:])] or [0], np.uint32)
        marks = {(k, int((pairs * np.uint32(factor)).min())) for k, factor in enumerate(_MIXERS)}
        if seen.isdisjoint(marks):
            yield words
        seen |= marks


def fit_weights(features: np.ndarray, labels: np.ndarray, shrink: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards the prior weights; toxic texts weigh ``MISS_COST``."""
    weights = PRIOR_WEIGHTS.copy()
    cost = np.where(labels == 1, MISS_COST, 1.0)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (cost * (p - labels)) + shrink * (weights - PRIOR_WEIGHTS)
        curve = (features * (cost * p * (1 - p))[:, None]).T @ features + shrink * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> ToxicityModel:
    """Learn the lexicon and the weights from documents with a ``toxic`` label.

    At most about ``max_docs`` documents of each label are used, chosen by a
    hash of their id. Rows without a text or label are left out; without toxic
    examples the lexicon is empty and every text scores low.
    """
    labels = labels.select("doc_id", "toxic").dropna()
    sizes = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1):
        return ToxicityModel()
    share = F.when(F.col("toxic") == 1, min(1.0, max_docs / sizes[1])).otherwise(
        min(1.0, max_docs / max(1, sizes.get(0, 0))))
    drawn = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    # The drawn labels are at most about 2 * max_docs rows of two numbers.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").dropna().select("text", "toxic")

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = iter(batch.column("toxic").to_pylist())
            for part in text_slices(batch.column("text")):
                counts = {0: Counter(), 1: Counter()}
                for text in part:
                    words = set(_WORD.findall(text.lower()))
                    counts[next(toxic)].update({s for w in words for s in _stems(w)})
                both = list(counts[0].keys() | counts[1].keys())
                yield pa.RecordBatch.from_pydict({
                    "stem": pa.array(both, pa.string()), "bad": pa.array([counts[1][s] for s in both], pa.int64()),
                    "good": pa.array([counts[0][s] for s in both], pa.int64())})

    stems = (sample.dropDuplicates().mapInArrow(words_of, "stem string, bad long, good long").groupBy("stem")
             .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    bad_docs, good_docs = min(max_docs, sizes[1]), min(max_docs, sizes.get(0, 0))
    telling = stems.filter((F.col("bad") >= MIN_SUPPORT) & (
        F.col("bad") / bad_docs >= LEAST_RATIO * F.col("good") / max(1, good_docs)))
    clean_share = {r["stem"]: r["good"] / (r["bad"] + r["good"])
                   for r in telling.orderBy(F.desc("bad"), "stem").limit(10 * MAX_TERMS).collect()}

    texts = sample.dropDuplicates().toPandas()
    toxic = texts["toxic"].to_numpy() == 1
    toxic_words = [set(w) for w in without_near_copies([_WORD.findall(t.lower()) for t in texts["text"][toxic]])]
    clean: Counter = Counter()
    for text in texts["text"][~toxic]:
        clean.update(set(_WORD.findall(text.lower())))
    chosen = frozenset(learn_stems([[s for s in {s for w in own for s in _stems(w)} if s in clean_share]
                                    for own in toxic_words], clean_share))
    forms = Counter(w for own in toxic_words for w in own if not chosen.isdisjoint(_stems(w)))
    model = ToxicityModel(chosen, tuple(w for w, _ in forms.most_common(MAX_TERMS)),
                          frozenset(w for w, _ in clean.most_common(50_000)))
    features = np.array([model.features(t) for t in texts["text"]])
    model.weights = fit_weights(features, toxic.astype(float))
    return model


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Column of scores of whole texts; a null or empty text scores like one without any hit."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(text) for part in text_slices(texts) for text in part], pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of the held-out third."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = train(docs, labels.filter(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       toxicity_score(spark, model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
