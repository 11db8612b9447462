"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from postlens.llm import conversation_repair

SCHEMA = "conv_id long, turn int, role string, text string, edits string"


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, edits and repaired lines of the least repair, by best-first search over all edits."""
    heap = [(0, "", 0, "", ())]
    done = set()
    while True:
        cost, audit, at, initials, lines = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, "\n".join(lines)
        state = (at, initials[-1:])
        if state in done or not re.fullmatch("(s?(ua)*u?)?", initials):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", at, initials + role[0], (*lines, role + ":")))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, initials, lines))
            if text.strip(" \t\n\v\f\r") and (role, text) not in turns[:at]:
                cut = text.strip(" \t\n\v\f\r")[-1] not in ".!?"
                if role:
                    heapq.heappush(heap, (cost + cut, audit + "K", at + 1, initials + role[0], (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + cut + 2, audit + "R", at + 1, initials + new[0], (*lines, f"{new}:{text}")))


def test_repairs_are_the_least_of_the_cheapest(spark):
    draw = random.Random(3)
    talks = {}
    for conv in range(250):
        size = draw.choice([1, 2, 3, 5, 8, 14])
        talks[conv] = [(draw.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                        draw.choice(["Yes.", "No!", "cut off", " \t", "", f"Line {k}.\n", f"also {k} "])) for k in range(size)]
    rows = [(conv, turn, *line, "other") for conv, lines in talks.items() for turn, line in enumerate(lines)]
    draw.shuffle(rows)
    got = {r.conv_id: r for r in conversation_repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(talks)
    for conv, lines in talks.items():
        cost, audit, text = cheapest(lines)
        assert (got[conv].cost, got[conv].audit) == (cost, audit), lines
        assert got[conv].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(lines, lines[1:])]
        assert got[conv].illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_long_conversations_keep_every_edit(spark):
    size = 3 * conversation_repair.PIECE_TURNS + 7
    lines = [("assistant" if k % 2 else "user", f"Turn {k}." if k % 5 else "") for k in range(size)]
    turns = spark.createDataFrame([(7, k, *line, None) for k, line in enumerate(lines)], SCHEMA)
    repairs = conversation_repair.plan_repairs(turns)
    assert repairs.count() == 4
    left = conversation_repair.repaired_turns(turns, repairs).orderBy("turn").collect()
    assert [r.turn for r in left] == list(range(len(left)))
    assert [r.role for r in left] == ["user", "assistant"] * (len(left) // 2)
    assert [r.text for r in left if r.text] == [text for _, text in lines if text]


def test_odd_conversations(spark):
    rows = [(None, None, None, None, None), (None, 1, "user", "Hi.", None), (1, 5, "user", "Hi.", None), (1, 5, "user", "Hi.", None),
            (1, 9, "assistant", "Hello", None), (2, None, "user", "", None)]
    got = {r.conv_id: tuple(r)[1:8] for r in
           conversation_repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {None: (0, 1, 0, 0, 0 + 1, 5, "DKI"), 1: (3, 0, 1, 1, 1, 4, "KDK"), 2: (0, 1, 0, 0, 0, 3, "D")}
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.repair_report(empty).count() == 0
