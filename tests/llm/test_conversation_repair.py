"""The repair of conversations against a search of all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from ragtables.llm import conversation_repair as repair

TURNS = "conv_id long, turn long, role string, text string, edit string, cost int"


def plain_report(turns):
    """The same figures from one conversation's (turn, role, text), by trying all edits, cheapest and first ones first."""
    turns = sorted(((t, *(" " if part is None else part for part in (r, x))) for t, r, x in turns), key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
    seen, faults = set(), []
    for _, role, text in turns:
        mark = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        faults.append("blank" if not mark else "duplicate" if (role, text) in seen else "truncated" if mark not in ".!?" else None)
        seen.add((role, text))
    queue, sound = [(0, "", 0, ())], re.compile(r"(s?(ua)+)?")
    while True:
        cost, audit, at, rows = heapq.heappop(queue)
        roles = "".join(role[:1] or "?" for role, _ in rows)
        if at == len(turns) and sound.fullmatch(roles):
            break
        if not re.fullmatch(r"(s?(ua)*u?)?", roles):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, audit + "I", at, (*rows, (role, ""))))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, rows))
            if faults[at] not in ("blank", "duplicate"):
                more = faults[at] == "truncated"
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, (*rows, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 2, audit + "R", at + 1, (*rows, (new, text))))
    numbers = {t for t, _, _ in turns if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(x) for x in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{x}" for r, x in rows).encode()).hexdigest())


@pytest.fixture(scope="module")
def turns():
    pick = random.Random(5)
    return [(conv if conv else None, pick.choice([None, *range(6)]), pick.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]),
             pick.choice(["Yes.", "No!\n", "why", "", " \t", None, "é?", "So on."]), "x", 1) for conv in range(300) for _ in range(pick.randrange(1, 7))]


def test_repairs_are_the_cheapest(spark, turns):
    due = defaultdict(list)
    for conv, *turn, _, _ in turns:
        due[conv].append(turn)
    rows = repair.reports(spark.createDataFrame(turns, TURNS)).collect()
    assert len(rows) == len(due)
    for row in rows:
        assert tuple(row[1:]) == plain_report(due[row["conv_id"]])


def test_long_conversations_wait_in_a_file(turns, monkeypatch):
    rows = [("c", str(i), ("user", "assistant")[i % 2], f"Turn {i}.", None) for i in range(999)][::-1]
    whole = list(repair.edited(iter(rows)))
    monkeypatch.setattr(repair, "HELD_CHARS", 500)
    assert list(repair.edited(iter(rows))) == whole
    assert [r[3] for r in whole] == [f"Turn {i}." for i in range(999)] + [""]
    assert [r[4] for r in whole] == ["keep"] * 999 + ["insert"]


def test_batches_may_cut_a_conversation(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", "", 0) for i in range(100)]
        row, = repair.reports(spark.createDataFrame(rows, TURNS)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert row["audit"] == "K" * 100 and row["cost"] == row["gaps"] == row["illegal"] == 0


def test_no_conversations(spark):
    assert repair.reports(spark.createDataFrame([], TURNS)).count() == 0
    assert repair.repaired(spark.createDataFrame([], TURNS)).columns[:4] == ["conv_id", "turn", "role", "text"]
