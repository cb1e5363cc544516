"""Find test passages in a training corpus through a positional inverted index.

The index is a table of segments. A segment holds the postings of some whole documents: each term
with the sorted positions at which it stands. A search takes every window of test words, begins with
the postings of its rarest term in the segment, shifts them by the term's place in the window, and
keeps the starts that the postings of the next rarest terms confirm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragtables.llm.tables import arrow_batches, saved

#: Words in a segment (a longer document has one of its own), and windows searched in one pass.
SEGMENT_WORDS, PASS_WINDOWS = 100_000, 500_000
#: Bytes of texts or segments that a task writes or reads at a time.
GROUP_BYTES = 4 << 20
#: Lower-cases A-Z and blanks the ASCII bytes that are neither letters nor digits.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
SEGMENT = ("doc_ids array<long>, doc_starts array<int>, n_words int, "
           "terms array<binary>, term_starts array<int>, positions array<int>")
HIT = "segment long, doc int, item_id string, first int, last int"


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: runs of ASCII letters, digits and all non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def _segment(ids: list, starts: list[int], words: list[bytes]) -> dict:
    codes, terms = pd.factorize(np.array([*words, b""], object)[:-1])
    counts = np.bincount(codes, minlength=len(terms))
    return {"doc_ids": ids, "doc_starts": starts, "n_words": len(words), "terms": terms.tolist(),
            "term_starts": np.cumsum(counts) - counts, "positions": np.argsort(codes, kind="stable")}


def build_index(docs: DataFrame) -> DataFrame:
    """The saved segments of ``docs`` (doc_id, text): one entry per row, null texts having no words."""
    schema = pa.schema([("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int32())), ("n_words", pa.int32()),
                        ("terms", pa.list_(pa.binary())), ("term_starts", pa.list_(pa.int32())),
                        ("positions", pa.list_(pa.int32()))])

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, starts, words = [], [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = words_of(text.as_py())
                if words and len(words) + len(found) > SEGMENT_WORDS:
                    yield pa.RecordBatch.from_pylist([_segment(ids, starts, words)], schema)
                    ids, starts, words = [], [], []
                ids.append(doc_id)
                starts.append(len(words))
                words += found
        if ids:
            yield pa.RecordBatch.from_pylist([_segment(ids, starts, words)], schema)

    segments = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(indexed, SEGMENT)
    with arrow_batches(docs.sparkSession, GROUP_BYTES):
        return saved(segments.select(F.monotonically_increasing_id().alias("segment"), "*"), "phrase_index", GROUP_BYTES)


def windows(items: DataFrame, size: int) -> DataFrame:
    """Every window (item_id, words) of ``size`` consecutive words; a shorter item is one window.

    Items without words have no window; equal windows of an item are kept once.
    """
    @F.pandas_udf("array<array<binary>>")
    def cut(texts: pd.Series) -> pd.Series:
        found = map(words_of, texts)
        return pd.Series([[w[i:i + size] for i in range(max(1, len(w) - size + 1))] if w else [] for w in found])

    return (items.select(F.col("item_id").cast("string"), cut("text").alias("all"))
            .select("item_id", F.explode("all").alias("words")).distinct())


class Search:
    """A bounded set of windows, searched in one segment at a time."""

    def __init__(self, items: list[str | None], phrases: list[list[bytes]], slop: int):
        flat = [w for phrase in phrases for w in phrase]
        codes, self.terms = pd.factorize(np.array([*flat, b""], object)[:-1])
        self.items, self.slop = np.array(items, object), slop
        self.sizes = np.array([len(p) for p in phrases])
        self.codes = np.full((len(phrases), max(self.sizes, default=1)), -1)
        self.codes[np.arange(self.codes.shape[1]) < self.sizes[:, None]] = codes

    def starts(self, terms: list[bytes], term_starts: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows and the positions of their first words, wherever all their words stand in place."""
        where = pd.Index(np.array([*terms, None], object)[:-1]).get_indexer(self.terms)
        ends = np.r_[term_starts[1:], len(positions)]
        counts = np.where(where < 0, 0, (ends - term_starts)[where])
        lengths = np.where(self.codes < 0, np.iinfo(np.int64).max, counts[self.codes])
        window = np.flatnonzero(lengths.min(axis=1) > 0)
        rarest = np.argsort(lengths[window], axis=1, kind="stable")
        # The rarest term's postings give the candidates ...
        place = rarest[:, 0]
        code = self.codes[window, place]
        n = counts[code]
        at = np.repeat(term_starts[where[code]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        start = positions[at] - np.repeat(place, n)
        row = np.repeat(np.arange(len(window)), n)
        # ... and those of the others, by rising length, confirm them. Postings sort by term, then position.
        span = len(positions) + 2 * self.slop + self.codes.shape[1] + 1
        keys = np.repeat(np.arange(len(term_starts)), ends - term_starts) * span + positions
        for k in range(1, self.codes.shape[1]):
            place = rarest[row, k]
            code = self.codes[window[row], place]
            due = where[code] * span + start + place
            found = np.searchsorted(keys, due - self.slop)
            near = keys[np.minimum(found, len(keys) - 1)]
            ok = (code < 0) | ((found < len(keys)) & (near <= due + self.slop) & (near // span == where[code]))
            row, start = row[ok], start[ok]
        return window[row], start


def search(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Where the windows ``phrases`` (item_id, words) occur: (segment, doc, item_id, first, last).

    ``doc`` counts a segment's documents, ``first`` and ``last`` its words. With ``slop`` 0 a match
    is the exact phrase; else each word may stand up to ``slop`` words from its place (proximity).
    Overlapping matches of an item in a document are joined. The windows go to the executors in
    blocks of bounded size, each searched against the whole index.
    """
    spark = index.sparkSession
    phrases = saved(phrases, "phrases")
    blocks = -(-phrases.count() // PASS_WINDOWS)
    block = F.pmod(F.xxhash64("item_id", "words"), F.lit(max(1, blocks)))
    hits = spark.createDataFrame([], HIT)
    for i in range(blocks):
        chosen = phrases.where(block == i).toPandas()
        hits = hits.union(_search_block(index, Search(chosen["item_id"].tolist(), chosen["words"].tolist(), slop)))
    return hits


def _search_block(index: DataFrame, query: Search) -> DataFrame:
    sent = index.sparkSession.sparkContext.broadcast(query)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query = sent.value
        for batch in batches:
            for i in range(len(batch)):
                value = {name: batch[name][i] for name in batch.schema.names}
                arrays = {name: value[name].values.to_numpy(zero_copy_only=False).astype(np.int64)
                          for name in ("doc_starts", "term_starts", "positions")}
                if not len(arrays["positions"]):
                    continue
                window, first = query.starts(value["terms"].as_py(), arrays["term_starts"], arrays["positions"])
                last = first + query.sizes[window] - 1
                starts = arrays["doc_starts"]
                doc = np.searchsorted(starts, first, "right") - 1
                inside = (first >= 0) & (last < value["n_words"].as_py()) & (doc == np.searchsorted(starts, last, "right") - 1)
                rows = pd.DataFrame({"doc": doc, "item_id": query.items[window], "first": first, "last": last})[inside]
                rows = rows.sort_values(["doc", "item_id", "first"])
                key = rows[["doc", "item_id"]].fillna("")
                apart = (key != key.shift()).any(axis=1) | (rows["first"] > rows["last"].shift() + 1)
                rows = rows.groupby(apart.cumsum()).agg(doc=("doc", "first"), item_id=("item_id", "first"),
                                                        first=("first", "min"), last=("last", "max"))
                rows.insert(0, "segment", value["segment"].as_py())
                yield pa.RecordBatch.from_pandas(rows, pa.schema([
                    ("segment", pa.int64()), ("doc", pa.int32()), ("item_id", pa.string()),
                    ("first", pa.int32()), ("last", pa.int32())]), preserve_index=False)

    return index.select("segment", "doc_starts", "n_words", "terms", "term_starts", "positions").mapInArrow(searched, HIT)


def contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """One row per row of ``docs``: what it shares with the test ``items`` (item_id, text).

    Columns: doc_id, n_words, n_hit (words inside a shared window of ``size`` words), n_items,
    items_sha256 (of the sorted item_ids joined by commas; of the empty text if there are none) and
    contaminated. Null texts have no words. An item without an id marks words but isn't counted in
    n_items. Repeated rows are judged one by one. Other columns are not read.
    """
    index = build_index(docs)
    with arrow_batches(docs.sparkSession, GROUP_BYTES):
        hits = saved(search(index, windows(items, size)), "phrase_hits")
    document = ["segment", "doc"]
    earlier = Window.partitionBy(*document).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("last") - F.greatest(F.col("first") - 1, F.coalesce(F.max("last").over(earlier), F.lit(-1)))
    found = (hits.withColumn("fresh", F.greatest(fresh, F.lit(0))).groupBy(*document)
             .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items")))
    ends = F.expr("concat(slice(doc_starts, 2, size(doc_starts)), array(n_words))")
    listed = (index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "doc_starts", ends.alias("ends"))))
              .select("segment", F.col("pos").alias("doc"), F.col("col.doc_ids").alias("doc_id"),
                      (F.col("col.ends") - F.col("col.doc_starts")).cast("long").alias("n_words")))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return listed.join(found, document, "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
