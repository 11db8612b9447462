"""Secret scanning: fixed patterns plus a linear-chain conditional random field.

The patterns find assignments of credentials, access keys and long hexadecimal
strings. The random field tags every token as begin, inside or outside of a
secret from its shape, its neighbours and traits of the whole file, and so also
finds secrets that no pattern describes. It is trained on the patterns' own
finds in a bounded sample of documents.

Every token of a text can be part of a secret. Most are so plainly outside that
no labels of their neighbours could change it; these cut the chain into short
independent runs, each decoded exactly by the Viterbi algorithm.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.storage import table, text_slices

KINDS = ("assign", "access", "hex", "tagged")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
MIN_ASSIGNED, MIN_ACCESS = 12, 18

_KEY_LETTERS = string.ascii_letters + string.digits
_MARKS = "+/_.=-"


def _kinds(code: int) -> tuple[int, int]:
    """Bits for what a character is (upper, lower, digit, each mark), and its kind: 0 for none, 1 for space, 2 and up in tokens.

    All characters beyond ASCII have code 128.
    """
    letter = chr(code) if code < 128 else ""
    groups = (string.ascii_uppercase, string.ascii_lowercase, string.digits, *_MARKS)
    bits = [k for k, group in enumerate(groups) if letter and letter in group]
    return sum(1 << k for k in bits), 2 + min(bits[0], 3) if bits else int(letter.isspace())


_BITS = np.array([_kinds(code)[0] for code in range(129)], np.int32)
_KIND = bytes(_kinds(code)[1] if code <= 128 else 0 for code in range(256))
# Vowels and hexadecimal digits, to be counted in one sum with the changes of kind.
_COUNTED = np.array([(chr(code) in "aeiouyAEIOUY") << 20 | (chr(code) in "0123456789abcdef") << 40 for code in range(129)])

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
MAX_TRAINING_DOCS = 4000
MAX_TRAINING_RUNS = 20_000
RUN_TOKENS = 8
# Runs without a secret that each training document shows at most.
PLAIN_RUNS = 1
# How many values each feature of a token has, see `token_features`.
FEATURE_SIZES = (1, 6, 48, 12, 64, 54, 54, 129, 1024, 1024, 2, 2, 2)

Span = tuple[int, int, int]  # start, kind, end


def pattern_spans(text: str, lowered: str | None = None) -> list[Span]:
    """Spans of the fixed patterns: leftmost matches per kind, dropped where too short."""
    lowered = text.lower() if lowered is None else lowered
    spans = []
    if any(word in lowered for word in KEYWORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def token_features(text: str, lowered: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of a text: their starts, ends and features, and whether a letter beyond ASCII parts them from the next one.

    Features are the size, the shape, the next character, the two tokens before, and traits of the whole file.
    """
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128).astype(np.uint8)
    kinds = np.frombuffer(codes.tobytes().translate(_KIND), np.uint8)
    edges = np.flatnonzero(np.diff(kinds > 1, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.zeros((0, len(FEATURE_SIZES)), np.int64), np.zeros(0, bool)
    length = ends - starts
    size = np.minimum(length, 20) // 4
    # A text that ends with a token has no edge to give for its end.
    within = edges[: len(edges) - (ends[-1] == len(codes))]
    bits = np.bitwise_or.reduceat(_BITS[codes], within)[::2]
    counted = _COUNTED[codes]
    counted[1:] += kinds[1:] != kinds[:-1]
    counts = np.add.reduceat(counted, within)[::2]
    # The first character of a token is no change of kind within it.
    turns = (counts & 0xFFFFF) - (starts > 0)
    vowels, hexadecimal = counts >> 20 & 0xFFFFF, counts >> 40
    solid = np.flatnonzero(kinds != 1)
    after = np.append(codes[solid], 0)[np.searchsorted(solid, ends)].astype(np.int64)
    after[np.append(kinds[solid], 0)[np.searchsorted(solid, ends)] > 1] = 1
    tail = after.astype(np.uint64)
    for back in range(1, 9):
        # Letters count alike in either case.
        letters = np.where(length >= back, codes[np.maximum(ends - back, 0)] | 32, 0)
        tail = tail * np.uint64(257) + letters.astype(np.uint64)
    context = np.concatenate([[0, 0], (tail * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(54)).astype(np.int64)])
    columns = [
        0, size, (bits & 7) * 6 + size, (hexadecimal == length) * 6 + size, bits >> 3,
        turns * 8 // length * 6 + size, vowels * 8 // length * 6 + size,
        after, context[1:-1], context[:-2], *_traits(lowered),
    ]
    features = np.empty((len(starts), len(columns)), np.int64)
    for k, (column, first) in enumerate(zip(columns, np.cumsum((0, *FEATURE_SIZES)))):
        features[:, k] = column + first
    foreign = np.flatnonzero(codes == 128)
    parted = np.searchsorted(foreign, ends) < np.searchsorted(foreign, np.append(starts[1:], len(codes)))
    return starts, ends, features, parted


def _traits(lowered: str) -> list[bool]:
    """Traits of the whole file: does it name secrets, assign values, hold braces?"""
    return [any(word in lowered for word in KEYWORDS), "=" in lowered, "{" in lowered]


@dataclass
class TokenTagger:
    """Weights of the random field: features by label, and label by next label."""

    emit: np.ndarray
    move: np.ndarray

    def open_tokens(self, scores: np.ndarray) -> np.ndarray:
        """Tokens that may be part of a secret.

        For the others, any labelling of the text gets better when the token becomes outside and a secret that went on
        after it begins anew there.
        """
        anew = (self.move[BEGIN] - self.move[INSIDE]).min()
        ahead = np.append(scores[1:, BEGIN] - scores[1:, INSIDE], 0.0)[:len(scores)] + anew
        gain = np.full(len(scores), np.inf)
        for label in (BEGIN, INSIDE):
            before = (self.move[:, OUTSIDE] - self.move[:, label]).min()
            for following, instead in ((OUTSIDE, OUTSIDE), (BEGIN, BEGIN), (INSIDE, BEGIN)):
                moved = before + self.move[OUTSIDE, instead] - self.move[label, following]
                more = ahead if following == INSIDE else 0.0
                gain = np.minimum(gain, scores[:, OUTSIDE] - scores[:, label] + moved + more)
        return np.flatnonzero(gain <= 1e-9)

    def decode(self, scores: np.ndarray) -> list[int]:
        """The most probable labels of a run (Viterbi); the run lies between outside tokens."""
        best = scores[0] + self.move[OUTSIDE]
        back = []
        for score in scores[1:]:
            paths = best[:, None] + self.move
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + score
        labels = [int((best + self.move[:, OUTSIDE]).argmax())]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]

    def labels(self, features: np.ndarray, parted: np.ndarray) -> dict[int, int]:
        """The most probable labels of a text's tokens, by number; those not named are outside."""
        scores = self.emit[features].sum(axis=1)
        maybe = self.open_tokens(scores)
        cuts = np.flatnonzero((np.diff(maybe) > 1) | parted[maybe[:-1]]) + 1
        return {int(k): label for run in np.split(maybe, cuts) if len(run)
                for k, label in zip(run, self.decode(scores[run])) if label != OUTSIDE}


def fit(runs: list[tuple[list[list[int]], list[int]]], rounds: int = 150, rate: float = 0.1,
        decay: float = 1e-3) -> TokenTagger:
    """Maximum-likelihood weights for labelled runs: forward-backward over all runs at once, Adam steps.

    Long runs are cut into pieces of 16 tokens for training. An inside label
    cannot follow an outside one.
    """
    pieces = [(f[k: k + 16], y[k: k + 16]) for f, y in runs for k in range(0, len(y), 16)]
    barred = np.zeros((3, 3))
    barred[OUTSIDE, INSIDE] = -1e4
    emit, move = np.zeros((sum(FEATURE_SIZES), 3)), np.zeros((3, 3))
    emit[:, OUTSIDE] = 1e-3
    if not pieces:
        return TokenTagger(emit, move + barred)
    longest, width = max(len(y) for _, y in pieces), len(pieces[0][0][0])
    x = np.zeros((len(pieces), longest, width), np.int64)
    y = np.zeros((len(pieces), longest), np.int64)  # padding is outside, as are the tokens around a run
    real = np.zeros((len(pieces), longest), bool)
    for k, (rows, labels) in enumerate(pieces):
        x[k, : len(labels)], y[k, : len(labels)], real[k, : len(labels)] = rows, labels, True
    one_hot = np.eye(3)
    seen = [np.zeros((2, *w.shape)) for w in (emit, move)]

    def log_sum(a: np.ndarray, axis: int) -> np.ndarray:
        top = a.max(axis=axis, keepdims=True)
        return np.log(np.exp(a - top).sum(axis=axis)) + top.squeeze(axis)

    for step in range(1, rounds + 1):
        moves = move + barred
        score = np.where(real[..., None], emit[x].sum(axis=2), np.array([0.0, -1e4, -1e4]))
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0] + moves[OUTSIDE]
        for t in range(1, longest):
            ahead[:, t] = log_sum(ahead[:, t - 1, :, None] + moves, 1) + score[:, t]
        behind[:, -1] = moves[:, OUTSIDE]
        for t in range(longest - 2, -1, -1):
            behind[:, t] = log_sum(moves + (score[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = log_sum(ahead[:, -1] + behind[:, -1], 1)
        wrong = (np.exp(ahead + behind - total[:, None, None]) - one_hot[y]) * real[..., None]
        emit_slope = np.stack([np.bincount(x.ravel(), np.repeat(wrong[..., c].ravel(), width), len(emit))
                               for c in range(3)], axis=1) / len(pieces)
        move_slope = np.zeros((3, 3))
        for t in range(1, longest):
            both = np.exp(ahead[:, t - 1, :, None] + moves + (score[:, t] + behind[:, t])[:, None, :]
                          - total[:, None, None])
            move_slope += ((both - one_hot[y[:, t - 1]][:, :, None] * one_hot[y[:, t]][:, None, :])
                           * real[:, t, None, None]).sum(axis=0) / len(pieces)
        for weights, slope, past in ((emit, emit_slope, seen[0]), (move, move_slope, seen[1])):
            slope = slope + decay * weights
            past[0] = 0.9 * past[0] + 0.1 * slope
            past[1] = 0.999 * past[1] + 0.001 * slope ** 2
            weights -= rate * (past[0] / (1 - 0.9 ** step)) / (np.sqrt(past[1] / (1 - 0.999 ** step)) + 1e-8)
    return TokenTagger(emit, move + barred)


def _labelled_runs(text: str, plain: int | None = None) -> Iterator[tuple[list[list[int]], list[int]]]:
    """Runs of a text's tokens, labelled by the fixed patterns; of those without a secret at most ``plain``.

    Those with the longest tokens are taken, as they are the hardest to tell from secrets.
    """
    lowered = text.lower()
    starts, ends, features, _ = token_features(text, lowered)
    # A find ends with the secret itself, which is one token.
    secret = {int(np.searchsorted(starts, end - 1, side="right")) - 1 for _, _, end in pattern_spans(text, lowered)}
    telling = {k // RUN_TOKENS for k in secret}
    others = [k for k in range(-(-len(starts) // RUN_TOKENS)) if k not in telling]
    if plain is not None and len(others) > plain:
        longest = np.maximum.reduceat(ends - starts, np.arange(0, len(starts), RUN_TOKENS))
        others = sorted(others, key=lambda run: -longest[run])[:plain]
    redrawn = text
    for k in sorted(secret):
        # The patterns know few alphabets. Shown again in mixed letters, with and without digits, their finds teach the
        # shape of keys of other makes.
        draw = random.Random(text[starts[k]: ends[k]])
        letters = draw.choice((_KEY_LETTERS, string.ascii_letters))
        redrawn = redrawn[:starts[k]] + "".join(draw.choices(letters, k=int(ends[k] - starts[k]))) + redrawn[ends[k]:]
    again = token_features(redrawn, lowered)[2] if secret else features
    for run in sorted([*telling, *others]):
        tokens = range(run * RUN_TOKENS, min(len(starts), (run + 1) * RUN_TOKENS))
        labels = [BEGIN if k in secret else OUTSIDE for k in tokens]
        for shown in (features, again) if run in telling else (features,):
            yield shown[tokens.start: tokens.stop].tolist(), labels


def train(docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS, max_runs: int = MAX_TRAINING_RUNS) -> TokenTagger:
    """Train the tagger on about ``max_docs`` documents, and at most ``max_runs`` of their runs."""
    texts = docs.select("text").filter(F.length("text") > 0)
    share = min(1.0, max_docs / max(1, docs.count()))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                for text in part:
                    runs = [r for _, r in zip(range(50), _labelled_runs(text, PLAIN_RUNS))]
                    yield pa.RecordBatch.from_pydict({
                        "features": pa.array([f for f, _ in runs], pa.list_(pa.list_(pa.int32()))),
                        "labels": pa.array([y for _, y in runs], pa.list_(pa.int32()))})

    drawn = texts.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)
    rows = drawn.mapInArrow(extract, "features array<array<int>>, labels array<int>").limit(max_runs).collect()
    return fit([(r["features"], r["labels"]) for r in rows])


def secret_spans(text: str, tagger: TokenTagger) -> list[Span]:
    """Pattern spans, and the tagger's where no pattern span overlaps them."""
    lowered = text.lower()
    spans = pattern_spans(text, lowered)
    starts, ends, features, parted = token_features(text, lowered)
    tagged: list[Span] = []
    for k, label in tagger.labels(features, parted).items():
        tagged.append((int(starts[k]) if label == BEGIN else tagged.pop()[0], 3, int(ends[k])))
    return sorted(spans + [t for t in tagged if not any(s[0] < t[2] and t[0] < s[2] for s in spans)])


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def found_secrets(spark: SparkSession, tagger: TokenTagger, text: Column) -> Column:
    """Struct column with the counts by pattern, the digest of the pattern spans, and all spans.

    A span reads ``kind:start:end`` in code points, end exclusive. A null or
    empty text has no spans.
    """
    shared = spark.sparkContext.broadcast(tagger)
    schema = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"

    @F.arrow_udf(f"struct<{schema.replace(' ', ':').replace(',:', ',')}>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for part in text_slices(texts):
            for text in part:
                spans = secret_spans(text, shared.value)
                base = [s for s in spans if s[1] < 3]
                rows.append((*(sum(s[1] == kind for s in base) for kind in range(3)),
                             hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)))
        types = [pa.int64()] * 3 + [pa.string()] * 2
        columns = list(zip(*rows)) or [[]] * 5
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          [f.split()[0] for f in schema.split(", ")])

    return scan(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    docs = table(spark, tables_dir, "documents")
    found = found_secrets(spark, train(docs), F.col("text"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
