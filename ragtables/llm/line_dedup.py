"""Drop repeated lines of a corpus, also those that differ by a few edits.

Two lines within e edits share at least one of the e + 1 segments that the shorter one is cut into, at
nearly the same place. An index holds the segments of every distinct line by length and place; each line
probes it with its own substrings, and the pairs found are verified with a banded bit-parallel edit distance.
Long lines are also compared word by word in the same way, so that a changed word is one edit.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragtables.llm.chain import Steps
from ragtables.llm.components import components
from ragtables.llm.tables import likely, saved

#: Shorter lines count as repeated only if they are equal.
LEAST_CHARS = 20
#: Lines of fewer words are not compared word by word.
LEAST_WORDS = 10
#: Keeps keys of words apart from those of characters.
WORDS = 1 << 62
KEYS = "key long, line long, chars long, indexed boolean"


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and end of the ``edits`` + 1 segments of a line of this length."""
    cuts = [length * i // (edits + 1) for i in range(edits + 2)]
    return [*zip(cuts, cuts[1:])]


def probes(length: int, edits: int) -> Iterator[tuple[int, int, int, int]]:
    """What a line of this length looks up: (indexed length, segment, start, end) of its substrings.

    If the first i segments of the other line hold i edits or more, a later segment is free of edits; so
    segment i need be sought only up to i places from its own, seen from either end of the line.
    """
    for other in range(max(1, length - edits), length + 1):
        shift = length - other
        for i, (start, end) in enumerate(segments(other, edits)):
            low = max(start - i, start + shift - (edits - i), 0)
            high = min(start + i, start + shift + (edits - i), length - (end - start))
            for at in range(low, high + 1):
                yield other, i, at, at + end - start


def characters(line: str) -> int:
    """A bit for each class of characters that occurs an odd number of times: an edit changes two at most."""
    codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32) & 63
    odd = np.bincount(codes, minlength=64) & 1
    return int(np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")[0])


def word_classes(words: list[str]) -> int:
    """A bit for each class of words that occurs an odd number of times, as in :func:`characters`."""
    odd = 0
    for word in words:
        odd ^= 1 << (zlib.crc32(word.encode("utf-8", "surrogatepass")) & 63)
    return odd - (odd >> 63 << 64)


def line_keys(lines: DataFrame, edits: int) -> DataFrame:
    """Index entries and probes of ``lines`` (line, text). If a line is given more than once, they may repeat."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes: dict[int, list[tuple[int, int, int, int, bool]]] = {}
        for batch in batches:
            for part in range(0, len(batch), 2000):
                keys, ids, classes, indexed = [], [], [], []
                for line, text in dict(zip(*(batch[name].slice(part, 2000).to_pylist() for name in ("line", "text")))).items():
                    words = text.split(" ")
                    for n in (len(text), len(words)):
                        if n not in shapes:
                            index = [(n, i, a, b) for i, (a, b) in enumerate(segments(n, edits))]
                            # A line's own segments serve as probes too.
                            shapes[n] = [(*part, True) for part in index] + [(*probe, False) for probe in probes(n, edits) if probe not in index]
                    # One changed character changes a word or parts it in two: the words before or after it find the pair too.
                    if edits != 1 or len(words) <= LEAST_WORDS:
                        shape = shapes[len(text)]
                        keys += [xxhash.xxh64_intdigest(text[a:b].encode("utf-8", "surrogatepass"), size * 64 + i) for size, i, a, b, _ in shape]
                        ids += [line] * len(shape)
                        classes += [characters(text)] * len(shape)
                        indexed += [x[-1] for x in shape]
                    if edits and len(words) >= LEAST_WORDS:
                        shape = shapes[len(words)]
                        keys += [xxhash.xxh64_intdigest(" ".join(words[a:b]).encode("utf-8", "surrogatepass"), WORDS + size * 64 + i)
                                 for size, i, a, b, _ in shape]
                        ids += [line] * len(shape)
                        classes += [word_classes(words)] * len(shape)
                        indexed += [x[-1] for x in shape]
                yield pa.RecordBatch.from_arrays([pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(ids, pa.int64()),
                                                  pa.array(classes, pa.int64()), pa.array(indexed, pa.bool_())],
                                                 names=["key", "line", "chars", "indexed"])

    return lines.select("line", "text").mapInArrow(keyed, KEYS)


def within(left: Sequence[str | np.ndarray], right: Sequence[str | np.ndarray], edits: int) -> np.ndarray:
    """Which pairs of non-empty lines, or arrays of word numbers, are at most ``edits`` insertions, deletions or changes apart.

    Bit k of word e says whether, after some characters of the left line, the right line can have consumed
    k - ``edits`` more of them at the cost of e edits. All pairs take a step together.
    """
    a, b = (np.frombuffer("".join(x).encode("utf-32-le", "surrogatepass"), np.uint32) if isinstance(x[0], str) else np.concatenate(x)
            for x in (left, right))
    sizes, others = np.array([len(x) for x in left]), np.array([len(x) for x in right])
    begin = np.cumsum(others) - others
    order = np.argsort(-sizes, kind="stable")
    begin, ends = begin[order], others[order]
    band = np.uint64((1 << (2 * edits + 1)) - 1)
    reach = np.array([[((1 << (e + 1)) - 1) << edits] * len(left) for e in range(edits + 1)], np.uint64)
    one = np.uint64(1)
    for step, rows in enumerate(Steps(sizes)):
        n = len(rows)
        match = np.zeros(n, np.uint64)
        for k in range(2 * edits + 1):
            at = step + k - edits
            there = (at >= 0) & (at < ends[:n])
            same = there & (b[np.where(there, begin[:n] + at, 0)] == a[rows])
            match |= same.astype(np.uint64) << np.uint64(k)
        before = None
        for e in range(edits + 1):
            old = reach[e, :n].copy()
            new = old & match
            if before is not None:
                new |= before | (before >> one) | ((reach[e - 1, :n] << one) & band)
            reach[e, :n], before = new, old
    close = np.abs(ends - sizes[order]) <= edits
    final = np.clip(ends - sizes[order] + edits, 0, 2 * edits).astype(np.uint64)
    out = np.empty(len(left), bool)
    out[order] = close & ((reach[edits] >> final) & one).astype(bool)
    return out


def alike(left: list[str], right: list[str], edits: int) -> np.ndarray:
    """Which pairs of non-empty lines are at most ``edits`` characters apart, or as many words if both have ``LEAST_WORDS``."""
    near = within(left, right, edits)
    words = [(i, left[i].split(" "), right[i].split(" ")) for i in np.flatnonzero(~near)]
    words = [x for x in words if min(len(x[1]), len(x[2])) >= LEAST_WORDS]
    if words:
        rows, *sides = zip(*words)
        lines = [line for side in sides for line in side]
        codes, _ = pd.factorize(np.array([word for line in lines for word in line], object))
        numbers = np.split(codes, np.cumsum([len(line) for line in lines])[:-1])
        near[list(rows)] = within(numbers[:len(rows)], numbers[len(rows):], edits)
    return near


def among(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The distinct ``lines`` (line, text) whose ``line`` is in ``wanted`` (line): few, so the whole corpus is not shuffled."""
    return likely(lines.select("line", "text"), wanted, F.col("line")).dropDuplicates(["line"]).join(wanted, "line", "left_semi")


def similar_lines(lines: DataFrame, edits: int) -> DataFrame:
    """Pairs (a, b) of ``lines`` (line, text) that are :func:`alike`; rows may repeat, and ``text`` must not be empty."""
    keys = saved(line_keys(lines, edits).distinct(), "line_keys")
    index = keys.where("indexed").select("key", F.col("line").alias("b"), F.col("chars").alias("b_chars"))
    found = keys.join(index, "key").where(
        (F.col("line") != F.col("b")) & (F.bit_count(F.col("chars").bitwiseXOR(F.col("b_chars"))) <= 2 * edits + 1))  # a word parted in two changes three classes
    pairs = saved(found.select(F.least("line", "b").alias("a"), F.greatest("line", "b").alias("b")).distinct(), "line_pairs")
    texts = saved(among(lines, pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()), "line_texts")

    def verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in np.array_split(np.arange(len(batch)), -(-len(batch) // 2000)):
                rows = batch.iloc[part]
                yield rows.loc[alike(rows["left"].tolist(), rows["right"].tolist(), edits), ["a", "b"]]

    return (pairs.join(texts.select(F.col("line").alias("a"), F.col("text").alias("left")), "a")
            .join(texts.select(F.col("line").alias("b"), F.col("text").alias("right")), "b")
            .mapInPandas(verified, "a long, b long"))


def repeated_lines(docs: DataFrame, edits: int = 1) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): which of its lines occur earlier in the corpus.

    Columns: doc_id, n_lines (lines with a word), n_repeated and repeated (places of the repeated lines among
    all lines of the text, from 0). Lines are repeated if they are equal or, from ``LEAST_CHARS`` characters on,
    linked by lines at most ``edits`` characters apart, or as many words in lines of ``LEAST_WORDS`` or more. The first of them, by doc_id and place, stays. Lines are known by a
    64-bit hash. Null texts have no lines. Other columns are not read.
    """
    split = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    hashes = F.transform(split, lambda x: F.when(x.rlike(r"[^\x20\x09-\x0D]"), F.xxhash64(x)))
    docs_lines = saved(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", hashes.alias("lines")), "lines")
    long_lines = (docs.select(F.explode(split).alias("text")).where((F.length("text") >= LEAST_CHARS) & F.col("text").rlike(r"[^\x20\x09-\x0D]"))
                  .withColumn("line", F.xxhash64("text")))
    roots = components(similar_lines(long_lines, edits))
    places = docs_lines.select("row", "doc_id", F.posexplode("lines").alias("place", "line")).where("line is not null")
    grouped = saved(places.join(roots, places.line == roots.node, "left")
                    .select("row", "doc_id", "place", F.coalesce("root", "line").alias("root")), "line_places")
    this = F.struct("doc_id", "row", "place")
    first = grouped.groupBy("root").agg(F.min(this).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = (grouped.join(first, "root").where(F.col("first") != this)
             .groupBy("row").agg(F.array_sort(F.collect_list("place")).alias("repeated")))
    return docs_lines.join(again, "row", "left").select(
        "doc_id", F.size(F.filter("lines", lambda x: x.isNotNull())).cast("long").alias("n_lines"),
        F.coalesce(F.size("repeated"), F.lit(0)).cast("long").alias("n_repeated"),
        F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated"))


def without_lines(text: Column, places: Column) -> Column:
    """A text without the lines at ``places``."""
    kept = F.filter(F.split(text, "\n", -1), lambda _, i: ~F.array_contains(places, i))
    return F.array_join(kept, "\n")
