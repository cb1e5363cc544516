"""Find personal data: by exact patterns, and by a model of whole spans for what the patterns miss.

A semi-Markov conditional random field cuts a stretch of text into segments. Each candidate segment is
scored as a whole (digits, separators, checksum, neighbours), entities have a bounded length, and dynamic
programming chooses boundaries and kinds together. It learns from the patterns' own finds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragtables.llm.chain import Steps

KINDS = ("email", "ip", "card", "phone")
#: The sample to learn from: texts with a digit or @, and characters of a text at most.
SAMPLE_TEXTS, TEXT_CHARS = 1000, 20_000
#: Atoms in an entity at most, and atoms decoded at once.
LONGEST, BLOCK_ATOMS = 16, 200_000
NEG = -1e30

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGNAL = re.compile(r"[0-9@]")
#: Neighbouring words that each have a digit or @.
REGION = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [^\s0-9@]*+[0-9@]\S*+)*+")
ATOM = re.compile(r"[^\W\d_]+|[0-9]+|.", re.S)
Span = tuple[int, int, int]  # kind, start, end


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn checksum."""
    twice = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost mail addresses, in time that grows with the text even for endless words."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text[start - 1]):
            start -= 1
        found = start < at and DOMAIN.match(text, at + 1)
        end = found.end() if found else max(end, at + 1)
        if found:
            yield start, end
        at = text.find("@", end)


def pattern_spans(text: str) -> list[Span]:
    """Finds of the exact patterns, by kind and start. Failing matches are dropped without a second try."""
    if not SIGNAL.search(text):
        return []
    spans = [(0, a, b) for a, b in emails(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
    spans += [(2, *m.span()) for m in CARD.finditer(text) if 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return spans


class Segments:
    """Candidate segments of some regions, with the features of each."""

    #: Features: bounds of each measure's bins.
    BINS = ((1, 4, 8, 9, 12, 16, 20), (1, 2), (1, 2, 3, 4), (1, 2, 5), (1, 2, 4, 5), (1,), (1,), (1,), (1, 2, 3), (1, 2), (1, 2), (1, 2), (2, 3, 5, 8, 12))
    OFFSETS = np.cumsum([0] + [len(b) + 1 for b in BINS])

    def __init__(self, regions: list[str]):
        atoms = [[*ATOM.finditer(r)] for r in regions]
        self.lengths = np.array([len(a) for a in atoms], np.int64)
        self.starts = np.array([m.start() for a in atoms for m in a], np.int64)
        self.ends = np.array([m.end() for a in atoms for m in a], np.int64)
        texts = [m[0] for a in atoms for m in a]
        n = len(texts)
        # 0 other, 1 letters, 2 digits, 3 plus, 4 bracket, 5 space, 6 plain separator, 7 at, 8 dot
        marks = {"+": 3, "(": 4, ")": 4, " ": 5, "-": 6, "_": 6, "%": 6, "@": 7, ".": 8}
        kind = np.array([2 if t[0] in "0123456789" else marks.get(t, 1 if t[0].isalpha() else 0) for t in texts], np.int64)
        # A region's last row, and for each atom the number of segments that fit behind it.
        last = np.repeat(np.cumsum(self.lengths), self.lengths)
        row, size = np.nonzero((np.arange(n)[:, None] + np.arange(LONGEST)) < last[:, None])
        stop = row + size
        usable = np.isin(kind[row], (1, 2, 3, 4)) & np.isin(kind[stop], (1, 2))

        def count(flags: np.ndarray) -> np.ndarray:
            total = np.r_[0, np.cumsum(flags)]
            return total[stop + 1] - total[row]

        sizes = np.array([len(t) for t in texts])
        digits, ats = count(np.where(kind == 2, sizes, 0)), count(kind == 7)
        usable &= (digits > 0) | (ats > 0)
        large = np.array([k == 2 and (len(t) > 3 or int(t) > 255) for k, t in zip(kind, texts)], bool)
        before = np.where(np.isin(row, np.cumsum(self.lengths) - self.lengths), 5, kind[row - 1])
        after = np.where(stop + 1 == last[row], 5, kind[np.minimum(stop + 1, n - 1)])
        near = np.array([2, 1, 1, 1, 1, 0, 1, 1, 2])
        measures = (digits, ats, count(kind == 8), count(kind == 1), count(kind == 2), count(large), count(kind == 0),
                    self._checked(texts, kind, row, stop, digits), np.select([kind[row] == k for k in (2, 1, 3)], (0, 1, 2), 3),
                    kind[stop], near[before], near[after], size + 1)
        self.features = np.stack([np.digitize(m, b) + at for m, b, at in zip(measures, self.BINS, self.OFFSETS)], axis=1)[usable]
        self.row, self.size, self.count = row[usable], size[usable], n

    @staticmethod
    def _checked(texts: list[str], kind: np.ndarray, row: np.ndarray, stop: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Whether a segment with as many digits as a card number passes the Luhn checksum."""
        out = np.zeros(len(row), np.int64)
        for i in np.flatnonzero((digits >= 16) & (digits <= 19) & (kind[row] == 2) & (kind[stop] == 2)):
            out[i] = luhn("".join(t for t in texts[row[i]:stop[i] + 1] if t[0] in "0123456789"))
        return out

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Scores of every start, size and kind; impossible segments have none to speak of."""
        table = np.full((self.count, LONGEST, len(KINDS)), NEG)
        table[self.row, self.size] = weights[self.features].sum(axis=1)
        return table

    def _slots(self) -> tuple[Steps, np.ndarray]:
        """Steps through the regions, and each atom's place in a table with one more entry a region."""
        return Steps(self.lengths), np.arange(self.count) + np.repeat(np.arange(len(self.lengths)), self.lengths) + 1

    def _reach(self, rows: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        size = np.arange(min(LONGEST, step + 1))
        return rows[:, None] - size, size

    def chances(self, table: np.ndarray) -> np.ndarray:
        """Forward-backward over segments: the probability of each candidate and kind."""
        steps, slot = self._slots()
        whole = np.logaddexp.reduce(table, axis=2)
        ahead, back = np.zeros(self.count + len(self.lengths)), np.zeros(self.count + len(self.lengths))
        for step, rows in enumerate(steps):
            begin, size = self._reach(rows, step)
            via = np.logaddexp.reduce(ahead[slot[begin] - 1] + whole[begin, size], axis=1)
            ahead[slot[rows]] = np.logaddexp(ahead[slot[rows] - 1], via)
        left = np.repeat(np.cumsum(self.lengths), self.lengths) - np.arange(self.count)
        for rows in reversed(steps):
            stop = np.minimum(np.arange(LONGEST), left[rows][:, None] - 1)
            via = np.logaddexp.reduce(np.where(np.arange(LONGEST) < left[rows][:, None], back[slot[rows][:, None] + stop] + whole[rows], NEG), axis=1)
            back[slot[rows] - 1] = np.logaddexp(back[slot[rows]], via)
        total = np.repeat(back[slot[np.cumsum(self.lengths) - self.lengths] - 1], self.lengths)[self.row]
        outside = ahead[slot[self.row] - 1] + back[slot[self.row] + self.size] - total
        return np.exp(table[self.row, self.size] + outside[:, None])

    def best(self, table: np.ndarray) -> list[tuple[int, int, int]]:
        """The likeliest entities: (kind, first atom, last atom)."""
        steps, slot = self._slots()
        value, kinds = table.max(axis=2), table.argmax(axis=2)
        total, came = np.zeros(self.count + len(self.lengths)), np.full(self.count, -1)
        for step, rows in enumerate(steps):
            begin, size = self._reach(rows, step)
            via = total[slot[begin] - 1] + value[begin, size]
            pick, skip = via.argmax(axis=1), total[slot[rows] - 1]
            entity = via.max(axis=1) > skip
            came[rows] = np.where(entity, pick, -1)
            total[slot[rows]] = np.where(entity, via.max(axis=1), skip)
        found, edges = [], np.cumsum(self.lengths)
        for low, high in zip((edges - self.lengths).tolist(), edges.tolist()):
            at = high - 1
            while at >= low:
                if came[at] >= 0:
                    found.append((int(kinds[at - came[at], came[at]]), int(at - came[at]), at))
                at -= max(0, int(came[at])) + 1
        return found


def fit(texts: list[str], rounds: int = 80, rate: float = 0.3) -> np.ndarray:
    """Feature weights of greatest likelihood for the patterns' finds in ``texts``."""
    regions, gold = [], []
    for text in texts:
        spans = pattern_spans(text)
        for m in REGION.finditer(text):
            gold.append([(k, a - m.start(), b - m.start()) for k, a, b in spans if m.start() <= a and b <= m.end()])
            regions.append(m[0])
    weights = np.zeros((Segments.OFFSETS[-1], len(KINDS)))
    if not regions:
        return weights - 1
    segments = Segments(regions)
    region = np.repeat(np.arange(len(regions)), segments.lengths)
    known = {(r, a, b): k for r, spans in enumerate(gold) for k, a, b in spans}
    right = np.zeros((len(segments.row), len(KINDS)))
    for i, place in enumerate(zip(region[segments.row].tolist(), segments.starts[segments.row].tolist(), segments.ends[segments.row + segments.size].tolist())):
        if place in known:
            right[i, known[place]] = 1
    squares = np.full(weights.shape, 1e-8)
    for _ in range(rounds):
        off = right - segments.chances(segments.scores(weights))
        slope = np.stack([np.bincount(segments.features.ravel(), np.repeat(off[:, k], segments.features.shape[1]), len(weights))
                          for k in range(len(KINDS))], axis=1) / len(regions) - 1e-4 * weights
        squares += slope**2
        weights += rate * slope / np.sqrt(squares)
    return weights


def all_spans(texts: list[str | None], weights: np.ndarray) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the patterns' spans, and these with the model's further ones."""
    base = [pattern_spans(text or "") for text in texts]
    more: list[list[Span]] = [[] for _ in texts]
    waiting, atoms = [], 0

    def decode() -> None:
        segments = Segments([m[0] for _, m in waiting])
        region = np.repeat(np.arange(len(waiting)), segments.lengths)
        for kind, first, last in segments.best(segments.scores(weights)):
            i, m = waiting[region[first]]
            start, end = int(segments.starts[first]) + m.start(), int(segments.ends[last]) + m.start()
            if all(b <= start or end <= a for _, a, b in base[i]):
                more[i].append((kind, start, end))

    for i, text in enumerate(texts):
        for m in REGION.finditer(text) if text and SIGNAL.search(text) else ():
            waiting.append((i, m))
            atoms += len(m[0])
            if atoms > BLOCK_ATOMS:
                decode()
                waiting, atoms = [], 0
    if waiting:
        decode()
    return [(spans, sorted(spans + added)) for spans, added in zip(base, more)]


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def spans(text: Column, weights: np.ndarray) -> Column:
    """A text column's spans as kind:start:end lists: (base, spans), in code points, the end exclusive."""
    @F.pandas_udf("base string, spans string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([(listed(a), listed(b)) for a, b in all_spans(texts.tolist(), weights)], columns=["base", "spans"])

    return found(text)


def learn(docs: DataFrame, most: int = SAMPLE_TEXTS) -> np.ndarray:
    """Fit the span model to at most ``most`` texts of ``docs`` (doc_id, text) that have a digit or @, chosen by hash."""
    usable = (docs.where((F.length("text") <= TEXT_CHARS) & F.col("text").rlike("[0-9@]"))
              .select("text", F.xxhash64("doc_id", "text").alias("key")))
    chosen = usable.select("key").orderBy("key").limit(most).distinct()
    return fit(sorted(row["text"] for row in usable.join(F.broadcast(chosen), "key").select("text").distinct().toLocalIterator()))


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the personal data in its whole text.

    Columns: doc_id; n_email, n_ip, n_card and n_phone (finds of the exact patterns); base_sha256 (of their
    list) and spans (theirs and the model's, which never overlap them). Null texts have none. Other columns are not read.
    """
    found = docs.select("doc_id", spans(F.col("text"), learn(docs)).alias("s")).select("doc_id", "s.*")
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")
