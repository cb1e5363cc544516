"""SimHash near-duplicates: fingerprints of word shingles, linked when few of their bits differ.

Fingerprints are compared exactly, in tiles. Two fingerprints at most r bits apart agree in at least
one of r + 1 fixed bit ranges, so only tiles that share the value of a range need to meet. Within a
shared value, tiles are ranges of population counts, and tiles whose counts lie further apart than
r are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ragtables.llm.components import components
from ragtables.llm.tables import saved

SEED = 42
#: Fingerprints in a tile, and links that a task gathers before it thins them out.
TILE_ROWS, HELD_LINKS = 2048, 1_000_000
UPPER_TO_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint_of(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of one text: the majority vote of its shingles' XXH64 hashes.

    Words are runs without ASCII white space, A-Z lower-cased. A text with fewer words than a
    shingle is one shingle; a text without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(UPPER_TO_LOWER).split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[shingle - 1:].tolist() or [len(joined)]
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, last)], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text column as a signed 64-bit integer."""
    @F.pandas_udf(LongType())
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(text, shingle) for text in texts], dtype="int64")

    return hashed(text)


def thinned(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among nodes 0 to n - 1 that join the same nodes as ``a``-``b``: each to its group's least."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            node = np.flatnonzero(label != np.arange(n))
            return node, label[node]
        label = new


def compare(tile: np.ndarray, side: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of the same tile group that differ in at most ``radius`` bits.

    Rows come sorted by group. ``side`` is 0, or 1 and 2 for the two tiles of a pair, whose rows are
    compared across only. Returns few links that join the same rows as all of them would.
    """
    ones = np.bitwise_count(prints).astype(np.int16)
    order = np.lexsort((ones, tile))
    tile, side, prints, ones = tile[order], side[order], prints[order], ones[order]
    held: list[tuple[np.ndarray, np.ndarray]] = []
    n, count, step, at = len(tile), 0, 1, np.arange(len(tile))
    while True:
        # Sorted by population count: once a partner is too far off, all later ones are.
        at = at[at + step < n]
        at = at[(tile[at] == tile[at + step]) & (ones[at + step] - ones[at] <= radius)]
        if not len(at):
            break
        near = np.bitwise_count(prints[at] ^ prints[at + step]) <= radius
        near &= (side[at] == 0) | (side[at] != side[at + step])
        if near.any():
            held.append((at[near], at[near] + step))
            count += len(held[-1][0])
        if count > HELD_LINKS:
            held = [thinned(*map(np.concatenate, zip(*held)), n)]
            count = len(held[0][0]) - n
        step += 1
    if not held:
        return order[:0], order[:0]
    a, b = thinned(*map(np.concatenate, zip(*held)), n)
    return order[a], order[b]


def _tiles(prints: DataFrame, radius: int) -> DataFrame:
    """Deal distinct fingerprints (fp, ones) to tile groups: (key, first, second, side, fp).

    Every two fingerprints within the radius share a group. Groups of one row are left out.
    """
    parts = radius + 1
    cuts = [64 * i // parts for i in range(parts + 1)]
    ranges = F.array(*(F.struct(F.lit(i).alias("part"), F.shiftrightunsigned("fp", a).bitwiseAND(
        (1 << (b - a)) - 1 if b - a < 64 else -1).alias("value")) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))))
    keyed = prints.select("fp", "ones", F.explode(ranges).alias("r")).select("fp", "ones", "r.part", "r.value")
    key = ["part", "value"]
    upto = Window.partitionBy(*key).orderBy("ones")
    plan = (keyed.groupBy(*key, "ones").agg(F.count("*").alias("n"))
            .withColumn("start", F.sum("n").over(upto) - F.col("n"))
            .withColumn("total", F.sum("n").over(Window.partitionBy(*key)))
            .where("total > 1"))
    share = F.pmod(F.xxhash64("fp"), F.lit(1 << 20)) / (1 << 20)
    tiled = saved(keyed.join(plan, [*key, "ones"]).select(
        *key, "fp", "ones", (F.col("total") > TILE_ROWS).alias("many"),
        F.floor((F.col("start") + share * F.col("n")) / TILE_ROWS).cast("int").alias("tile")), "simhash")
    few = tiled.where("not many").select(*key, F.lit(0).alias("first"), F.lit(0).alias("second"), F.lit(0).alias("side"), "fp")
    many = tiled.where("many")
    spans = many.groupBy(*key, "tile").agg(F.min("ones").alias("low"), F.max("ones").alias("high"))
    pairs = (spans.alias("x").join(spans.alias("y"), key)
             .where((F.col("x.tile") <= F.col("y.tile")) & (F.col("y.low") - F.col("x.high") <= radius))
             .select(*key, F.col("x.tile").alias("first"), F.col("y.tile").alias("second")))
    one = pairs.select(*key, F.col("first").alias("tile"), "first", "second", F.expr("if(first = second, 0, 1)").alias("side"))
    other = pairs.where("first < second").select(*key, F.col("second").alias("tile"), "first", "second", F.lit(2).alias("side"))
    return few.unionByName(many.join(one.unionByName(other), [*key, "tile"])
                           .select(*key, "first", "second", "side", "fp"))


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all fingerprints at most ``radius`` bits apart, directly or by others."""
    group = ["part", "value", "first", "second"]

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None  # the last group may go on in the next batch
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            ids = (rows[group] != rows[group].shift()).any(axis=1).cumsum().to_numpy()
            whole = ids < ids[-1]
            rest = rows[~whole]
            yield _linked(rows[whole], ids[whole], radius)
        if rest is not None:
            yield _linked(rest, np.zeros(len(rest), int), radius)

    return (_tiles(prints, radius).repartition(*group).sortWithinPartitions(*group)
            .mapInPandas(compared, "a long, b long"))


def _linked(rows: pd.DataFrame, ids: np.ndarray, radius: int) -> pd.DataFrame:
    prints = rows["fp"].to_numpy(np.int64)
    a, b = compare(ids, rows["side"].to_numpy(), prints.view(np.uint64), radius)
    return pd.DataFrame({"a": prints[a], "b": prints[b]})


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked when their fingerprints differ in at most ``radius`` bits; component_id is
    the smallest doc_id reachable over links, the document's own included. Null texts and texts
    without words have fingerprint 0 and are linked like any other. Repeated rows stay. Other columns are not read.
    """
    hashed = saved(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")), "simhash")
    prints = saved(hashed.groupBy("fp").agg(F.min("doc_id").alias("least"), F.bit_count("fp").alias("ones")), "simhash")
    roots = components(links(prints.select("fp", "ones"), radius))
    rooted = (prints.join(roots, prints.fp == roots.node, "left")
              .select("fp", "least", F.coalesce("root", "fp").alias("root")))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return (hashed.join(rooted.join(least, "root").select("fp", "component_id"), "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))
