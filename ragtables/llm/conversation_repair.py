"""Repair the structure of conversations by the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn, or no turn at
all. Turns can be kept, given another role, deleted or inserted. All turns of a conversation meet in one task,
sorted, and stream through it from last to first: for each turn and each role that may come before it, the task
notes the best edit in two bits. From the first turn on, those notes then lead along the cheapest way. Only
they and the rows of the current conversation are held. Beyond ``HELD_CHARS`` characters they wait in an unnamed file of
the task's own, as the rows of a Spark sort do, so that a conversation may be of any length.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Characters of one conversation that a task holds in memory.
HELD_CHARS = 16_000_000
#: Edits in the order in which they are preferred where the costs are equal: by their initials.
EDITS = ("delete", "insert", "keep", "rerole")
COSTS = {"delete": 3, "insert": 2, "keep": 0, "rerole": 2}
#: By the initial of the role before: the role that comes next. A system turn can only come first.
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}
BEFORE = tuple(NEXT)
#: A conversation may end on an assistant turn or be empty; else the missing turns are inserted.
END = (0, 4, 2, 0)
FLAWED = ("blank", "duplicate")
TURNS = "conv_id string, turn string, role string, text string, edit string, fault string, given_role string"
REPORT = ("conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


@lru_cache(maxsize=None)
def step(later: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Costs from a turn on, by the role before it, and the best edits in two bits each.

    ``later`` has the costs from the next turn on. Only differences between costs matter, so the least is
    taken off all of them; few such tuples ever occur.
    """
    ways = []
    for before, cost in zip(BEFORE, later):
        found = {"delete": cost + COSTS["delete"]}
        if fault not in FLAWED:
            flaw = fault == "truncated"
            if initial == NEXT[before][0] or (not before and initial == "s"):
                found["keep"] = later[BEFORE.index(initial)] + flaw
            found["rerole"] = later[BEFORE.index(NEXT[before][0])] + COSTS["rerole"] + flaw
        ways.append(found)
    costs = [min(found.values()) for found in ways]
    for _ in BEFORE:  # one more insertion each time
        for i, before in enumerate(BEFORE):
            ways[i]["insert"] = costs[BEFORE.index(NEXT[before][0])] + COSTS["insert"]
            costs[i] = min(costs[i], ways[i]["insert"])
    best = sum(next(e for e, edit in enumerate(EDITS) if found.get(edit) == cost) << 2 * i
               for i, (found, cost) in enumerate(zip(ways, costs)))
    return tuple(cost - min(costs) for cost in costs), best


class Backlog:
    """Rows put in from last to first and taken out from first to last, in memory or in a file of their own."""

    def __init__(self):
        self.rows, self.chars, self.file, self.starts = [], 0, None, []

    def put(self, row: tuple, chars: int) -> None:
        self.rows.append(row)
        self.chars += chars
        if self.chars > HELD_CHARS:
            self.file = self.file or tempfile.TemporaryFile()
            self.starts.append(self.file.seek(0, 2))
            pickle.dump(self.rows, self.file)
            self.rows, self.chars = [], 0

    def taken(self) -> Iterator[tuple]:
        yield from reversed(self.rows)
        for start in reversed(self.starts):
            self.file.seek(start)
            yield from reversed(pickle.load(self.file))
        if self.file:
            self.file.close()


def edited(turns: Iterator[tuple]) -> Iterator[tuple]:
    """The rows of ``TURNS`` of one conversation, from its (conv_id, turn, role, text, fault), last turn first."""
    costs, backlog = END, Backlog()
    for conv, turn, role, text, fault in turns:
        costs, best = step(costs, role[:1] if role[:1] in ("s", "u", "a") else "?", fault)
        backlog.put((turn, role, text, fault, best), len(text) + 50)
    before = ""
    for turn, role, text, fault, best in backlog.taken():
        while (edit := EDITS[best >> 2 * BEFORE.index(before) & 3]) == "insert":
            yield conv, None, NEXT[before], "", edit, None, None
            before = NEXT[before][0]
        new = NEXT[before] if edit == "rerole" else role
        yield conv, turn, new, text, edit, fault, role
        before = before if edit == "delete" else new[0]
    while before in ("s", "u"):
        yield conv, None, NEXT[before], "", "insert", None, None
        before = NEXT[before][0]


def streamed(columns: str, one):
    """Apply ``one`` to the rows of each conversation in turn, however the batches cut them."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in columns.split(", ")]
        rows = (row for batch in batches for row in zip(*(batch[name].tolist() for name in batch)))
        out, chars = [], 0
        for _, turns in groupby(rows, lambda row: row[0]):
            for row in one(turns):
                out.append(row)
                chars += 50 + sum(len(x) for x in row if isinstance(x, str))
                if chars > HELD_CHARS:
                    yield pd.DataFrame(out, columns=names, dtype=object)
                    out, chars = [], 0
        yield pd.DataFrame(out, columns=names, dtype=object)
    return run


def repaired(turns: DataFrame) -> DataFrame:
    """The edited turns of ``turns`` (conv_id, turn, role, text; turn a whole number), deleted ones among them.

    Columns: those four, edit (one of ``EDITS``), fault and given_role. A turn's fault is the first that fits:
    ``blank`` (no text but white space), ``duplicate`` (role and text as in an earlier turn) or ``truncated`` (no
    mark at the end of the sentence). Blank and duplicate turns are always deleted; keeping a truncated one costs 1.
    Among equally cheap repairs, the one whose initials of edits come first in the alphabet is taken.

    Turns are ordered by number, null first, then by role and text. Null roles and texts count as one space; turns
    without a conv_id are one conversation. Inserted turns have no number and no text. Rows come out
    conversation by conversation in their new order, which holds until Spark shuffles them. Other columns are not read.
    """
    space = F.lit(" ")
    text = F.col("text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text")).repartition("conv_id")
    # Windows over more columns than conv_id sort each task's rows again, but don't move them.
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("nth") > 1, "duplicate")
             .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated"))
    last_first = [F.desc_nulls_last(name) for name in ("turn", "role", "text", "nth")]
    sent = (rows.withColumn("nth", F.row_number().over(same)).withColumn("fault", fault)
            .sortWithinPartitions("conv_id", *last_first)
            .select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", "fault"))
    kinds = {name: turns.schema[name].dataType for name in ("conv_id", "turn")}
    return sent.mapInPandas(streamed(TURNS, edited), TURNS).withColumns({name: F.col(name).cast(kind) for name, kind in kinds.items()})


def reported(turns: Iterator[tuple]) -> Iterator[tuple]:
    """The row of ``REPORT`` of one conversation, from its rows of ``TURNS``."""
    faults, audit, illegal, cost = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [], 0, 0
    least = most = last = None
    numbers, digest, separator = 0, hashlib.sha256(), b""
    for conv, turn, role, text, edit, fault, given in turns:
        audit.append(edit[0].upper())
        cost += COSTS[edit] + (fault == "truncated" and edit != "delete")
        if fault:
            faults[fault] += 1
        if given is not None:
            illegal += last is not None and last + given[:1] not in ("su", "ua", "au")
            last = given[:1]
        if turn is not None and turn != most:
            least, most, numbers = turn if least is None else least, turn, numbers + 1
        if edit != "delete":
            digest.update(separator + f"{role}:{text}".encode())
            separator = b"\n"
    gaps = int(most) - int(least) + 1 - numbers if numbers else 0
    yield conv, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def reports(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``: what was wrong, and how :func:`repaired` mends it.

    Columns: conv_id; gaps (turn numbers missing between the least and the largest); blank, duplicate and truncated
    turns; illegal (neighbours whose roles may not follow each other); cost of the repair, its edits' initials (audit) and the
    SHA-256 of the repaired ``role:text`` lines.
    """
    rows = repaired(turns).withColumns({name: F.col(name).cast("string") for name in ("conv_id", "turn")})
    return rows.mapInPandas(streamed(REPORT, reported), REPORT).withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
