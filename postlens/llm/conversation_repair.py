"""Repair of chat conversations whose turns were lost, cut, repeated or given to the wrong speaker.

Training needs conversations of an optional system turn followed by pairs of user and assistant. For each conversation
the cheapest edits that give this form are found: keep a turn, give it to the other speaker, delete it, or insert an
empty one. Among equally cheap edits the alphabetically least list of their letters (D, I, K, R) is taken, so a repair
never depends on how Spark dealt the rows.

The edits follow from a few flags of each turn, so only these are brought together first. Costs are found from the last
turn back; they leave a graph of optimal arcs between nodes (turn, last speaker). Its nodes are then ranked by the next
1, 2, 4, ... letters of their least path, while each node's pointer doubles its reach. Nodes of equal rank have equal
paths, so each different list of edits is read off once. The texts follow in a second step: they stream past the edits
in the order of the turns, and no task holds the texts of a conversation.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
# Turns whose edits travel as one row, and turns ranked together.
PIECE_TURNS = 4096
RANKED_TURNS = 1 << 15

# The last speaker: none yet, system, user, assistant. A conversation may end after none and after the assistant.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_ENDS = (_NONE, _ASSISTANT)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_INITIALS = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_LETTERS = "DIKR"
_FAR = 1 << 60

_BLANK = r"^[ \t-\r]*$"
_CUT_SHORT = r"[^.!? \t-\r][ \t-\r]*$"


def _follows(last: int, speaker: int | None) -> bool:
    return speaker == _SYSTEM and last == _NONE or speaker == _NEXT[last]


def _arcs(last: int, speaker: int | None, removed: bool, cut: bool) -> list[tuple[int, int, int]]:
    """Edits that use up a turn after speaker ``last``: letter, cost and the speaker they leave."""
    arcs = [(0, DELETE, last)]
    if not removed:
        if _follows(last, speaker):
            arcs.append((2, KEEP + TRUNCATED * cut, speaker))
        arcs.append((3, REROLE + TRUNCATED * cut, _NEXT[last]))
    return arcs


# By flags of a turn: speaker (3: none of the three), must be deleted, cut short.
_TURN_ARCS = {(code, last): _arcs(last, (_SYSTEM, _USER, _ASSISTANT, None)[code & 3], bool(code & 4), bool(code & 8))
              for code in range(16) for last in range(4)}


def _with_insertions(costs: list[int]) -> list[int]:
    """The costs of one place between turns, once empty turns may be inserted there."""
    for _ in range(2):
        costs = [min(cost, INSERT + costs[_NEXT[last]]) for last, cost in enumerate(costs)]
    return costs


def _optimal_arcs(codes: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    """The cheapest cost of a conversation and, per node, the least letter of an optimal arc and the node it leads to.

    Node ``4 k + last`` lies before turn ``k``. Optimal arcs of a node differ in their letters. The two final nodes
    have no arc: letter -1, leading to themselves.
    """
    size = len(codes)
    letters = np.full(4 * size + 4, -1, np.int64)
    targets = np.arange(4 * size + 4)
    after = [0 if last in _ENDS else _FAR for last in range(4)]
    for place in range(size, -1, -1):
        if place == size:
            direct = [[] for _ in range(4)]
            costs = _with_insertions(after)
        else:
            direct = [_TURN_ARCS[codes[place], last] for last in range(4)]
            costs = _with_insertions([min(cost + after[then] for _, cost, then in arcs) for arcs in direct])
        for last in range(4):
            if place == size and last in _ENDS:
                continue
            best = min([(letter, 4 * place + 4 + then) for letter, cost, then in direct[last]
                        if cost + after[then] == costs[last]]
                       + [(1, 4 * place + _NEXT[last])] * (INSERT + costs[_NEXT[last]] == costs[last]))
            letters[4 * place + last], targets[4 * place + last] = best
        after = costs
    return after[_NONE], letters, targets


def least_edits(conversations: list[bytes]) -> list[tuple[int, str]]:
    """For each conversation, given as one byte of flags per turn, the cheapest cost and the least list of edits."""
    found = [_optimal_arcs(codes) for codes in conversations]
    offsets = np.cumsum([0] + [len(letters) for _, letters, _ in found])
    letters = np.concatenate([letters for _, letters, _ in found])
    pointers = [np.concatenate([targets + offset for (_, _, targets), offset in zip(found, offsets)])]
    ranks = letters + 1
    # A final node is its own successor; once all pointers are final, ranks compare whole paths.
    while not np.array_equal(pointers[-1][pointers[-1]], pointers[-1]):
        ahead = pointers[-1]
        ranks = np.unique(ranks * (int(ranks.max()) + 1) + ranks[ahead], return_inverse=True)[1]
        pointers.append(ahead[ahead])

    starts = offsets[:-1] + _NONE
    _, first, same = np.unique(ranks[starts], return_index=True, return_inverse=True)
    edits = []
    for start in starts[first]:
        path = np.array([start])
        for ahead in pointers:
            if letters[path[-1]] < 0:
                break
            path = np.concatenate([path, ahead[path]])
        steps = letters[path]
        edits.append("".join(_LETTERS[s] for s in steps[steps >= 0].tolist()))
    return [(cost, edits[group]) for (cost, _, _), group in zip(found, same.tolist())]


def _pieces(edits: str) -> list[str]:
    """The edits in pieces that each use up ``PIECE_TURNS`` turns; the last one takes what is left."""
    pieces, start, used = [], 0, 0
    if len(edits) > PIECE_TURNS:
        for end, letter in enumerate(edits):
            if letter != "I" and used == PIECE_TURNS:
                pieces.append(edits[start:end])
                start, used = end, 0
            used += letter != "I"
    return [*pieces, edits[start:]]


class _Conversation:
    """Flags and counts of one conversation, turn by turn."""

    def __init__(self, conv_id):
        self.conv_id, self.codes, self.counts = conv_id, bytearray(), defaultdict(int)
        self.keys, self.turns, self.role = [], [], None

    def add(self, turn, role: str, digest: bytes, blank: bool, repeated: bool, cut: bool) -> None:
        fault = "blank" if blank else "duplicate" if repeated else "truncated" if cut else None
        self.counts[fault] += 1
        self.counts["illegal"] += self.role is not None and self.role + role not in ("su", "ua", "au")
        self.role = role
        if len(self.codes) % PIECE_TURNS == 0:
            self.keys.append((turn, role, digest))
        if turn is not None:
            if not self.turns:
                self.turns = [turn, turn, 0]
            self.turns[2] += turn != self.turns[1] or not self.turns[2]
            self.turns[1] = turn
        speaker = _INITIALS[role] - 1 if role in _INITIALS else 3
        self.codes.append(speaker | 4 * (blank or repeated) | 8 * (fault == "truncated"))

    @property
    def gaps(self) -> int:
        return self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _in_turn(df: DataFrame, *more: str) -> DataFrame:
    """Each conversation's rows together in one partition, by turn, nulls first; ties by speaker and text."""
    return df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "initial", "digest", *more)


def _prepared(turns: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.left(role, F.lit(1)).alias("initial"), _digest(role, text).alias("digest"))


def _id_field(df: DataFrame) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}"


def _digest(role: Column, text: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws("\n", role, text)))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation, and its faults.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored, a null role or text counts as empty, and
    null turns come first. A turn is blank (no text), a duplicate (same role and text earlier in the conversation) or
    truncated (its text does not end in ``. ! ?``), whichever comes first. Blank turns and duplicates are deleted.
    Speakers are told by the first letter of their role.

    Returns one row per piece of a conversation's edits, most often one in all: ``conv_id, piece, edits``, the turn it
    starts at (``turn, initial, digest``), and with piece 0 the counts ``gaps, blank, duplicate, truncated, illegal,
    cost``. An empty table gives no rows.
    """
    flags = _prepared(turns).select(
        "conv_id", "turn", "initial", "digest", F.col("text").rlike(_BLANK).alias("blank"),
        F.col("text").rlike(_CUT_SHORT).alias("cut"))
    schema = (f"{_id_field(turns)}, piece int, edits string, turn long, initial string, digest binary, "
              + ", ".join(f"{name} long" for name in _COUNTS))

    def rows(batch: list[_Conversation]) -> Iterator[dict]:
        for talk, (cost, edits) in zip(batch, least_edits([bytes(t.codes) for t in batch])):
            counts = {**{name: talk.counts[name] for name in _COUNTS}, "gaps": talk.gaps, "cost": cost}
            pieces = _pieces(edits)
            for number, ((turn, initial, digest), piece) in enumerate(zip(talk.keys, pieces)):
                yield {"conv_id": talk.conv_id, "piece": number, "edits": piece, "turn": turn, "initial": initial,
                       "digest": digest, **(counts if number == 0 else dict.fromkeys(_COUNTS))}

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, seen, arrow = [], 0, set(), None
        for batch in batches:
            arrow = pa.schema([
                batch.schema.field("conv_id"), ("piece", pa.int32()), ("edits", pa.string()), ("turn", pa.int64()),
                ("initial", pa.string()), ("digest", pa.binary()), *[(name, pa.int64()) for name in _COUNTS]])
            for conv_id, turn, role, digest, blank, cut in zip(*(column.to_pylist() for column in batch.columns)):
                if not waiting or waiting[-1].conv_id != conv_id:
                    if size >= RANKED_TURNS:
                        yield pa.RecordBatch.from_pylist(list(rows(waiting)), arrow)
                        waiting, size = [], 0
                    waiting.append(_Conversation(conv_id))
                    seen = set()
                waiting[-1].add(turn, role, digest, blank, digest in seen, cut)
                seen.add(digest)
                size += 1
        if waiting:
            yield pa.RecordBatch.from_pylist(list(rows(waiting)), arrow)

    return _in_turn(flags).mapInArrow(plan, schema)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The conversations after the edits of :func:`plan_repairs`: ``conv_id, turn`` (from 0), ``role, text``.

    Kept turns keep their full role; the others are ``user`` or ``assistant``, inserted ones with an empty text. A
    conversation that loses all its turns gives no rows.
    """
    texts = _prepared(turns).withColumns({"piece": F.lit(None).cast("int"), "edits": F.lit(None).cast("string")})
    edits = repairs.select("conv_id", "turn", F.lit(None).cast("string").alias("role"),
                           F.lit(None).cast("string").alias("text"), "initial", "digest", "piece", "edits")
    # A piece of edits comes just before the turn it starts at.
    both = _in_turn(texts.unionByName(edits), F.col("piece").asc_nulls_last())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        todo, at, last_turn, last, turn = "", 0, 0, _NONE, 0
        for batch in batches:
            out = []

            def speak(letter: str, role: str, text: str, initial: str) -> None:
                nonlocal at, last, turn
                at += 1
                if letter != "D":
                    last = _INITIALS[initial] if letter == "K" else _NEXT[last]
                    out.append((conv_id, turn, role if letter == "K" else _ROLES[last], text))
                    turn += 1

            columns = [batch.column(name).to_pylist() for name in ("conv_id", "piece", "edits", "role", "text", "initial")]
            for conv_id, piece, edits, role, text, initial in zip(*columns):
                if piece is not None:
                    if piece == 0:
                        todo, at, last, turn = "", 0, _NONE, 0
                    todo, at = todo[at:] + edits, 0
                    last_turn = len(todo.rstrip("I"))
                    continue
                while todo[at] == "I":
                    speak("I", "", "", "")
                speak(todo[at], role, text, initial)
                while last_turn <= at < len(todo):
                    speak("I", "", "", "")
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[k] for row in out], kind) for k, kind in enumerate(
                    (batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()))],
                ["conv_id", "turn", "role", "text"])

    return both.mapInArrow(apply, f"{_id_field(turns)}, turn long, role string, text string")


def _text_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, streamed in the order :func:`repaired_turns` leaves them in."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, lines, kind = None, None, None
        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for conv_id, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if turn == 0:
                    if lines:
                        done.append((current, lines.hexdigest()))
                    current, lines = conv_id, hashlib.sha256()
                lines.update(f"{chr(10) * (turn > 0)}{role}:{text}".encode("utf-8"))
            yield _digest_batch(done, kind)
        if lines:
            yield _digest_batch([(current, lines.hexdigest())], kind)

    return repaired.mapInArrow(digest, f"{_id_field(repaired)}, repaired_sha256 string")


def _digest_batch(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())],
                                      ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost and list of the cheapest edits, and a digest of the repaired texts.

    Takes what :func:`plan_repairs` takes. Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256``: missing turn numbers, turns by first fault, neighbouring speakers that may not follow each
    other, and the digest of the ``role:text`` lines, which is that of the empty string if no turn is left.
    """
    repairs = stored(plan_repairs(turns))
    in_order = F.sort_array(F.collect_list(F.struct("piece", "edits")))
    audits = repairs.groupBy("conv_id").agg(
        *[F.max(name).alias(name) for name in _COUNTS], F.array_join(in_order["edits"], "").alias("audit"))
    digests = _text_digests(repaired_turns(turns, repairs)).withColumnRenamed("conv_id", "repaired_id")
    return audits.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").select(
        "conv_id", *_COUNTS, "audit", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
