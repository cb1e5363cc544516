"""Put documents into shards of equal row counts, linked documents together where they fit.

Balanced label propagation: documents start in a shard by hash. A plan, made from the number of links of
each size, says how many links of a size each shard has places for, the largest first. In each round the
documents of a link move to the shard where most of them are already, as long as it has a place. Links
without a place where they have documents take those left over. Documents without links give way to them
and fill up the rest, so that row counts end at most one apart.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ragtables.llm.tables import running_sum, saved, spread


def _quotas(spark, rows: int, shards: int) -> DataFrame:
    """The rows that each shard must hold: (shard, quota)."""
    return spark.range(shards).select(F.col("id").cast("int").alias("shard"),
                                      (F.lit(rows // shards) + (F.col("id") < rows % shards).cast("long")).alias("quota"))


def planned(quotas: Sequence[int], sizes: Sequence[tuple[int, int]], even: bool) -> Counter:
    """How many links of a size each shard takes, by (members, shard); ``sizes`` has (members, links).

    The largest links choose first. ``even`` deals a size over all shards, else the fullest are filled up
    first. Rows of links that no shard has room for stand under 0 members, in as few shards as can be.
    """
    room, places, split = np.array(quotas, np.int64), Counter(), 0
    for members, links in sorted(sizes, reverse=True):
        while links and len(fits := np.flatnonzero(room >= members)):
            fits = fits[np.argsort(-room[fits] if even else room[fits], kind="stable")]
            most = -(-links // len(fits)) if even else links
            taken = np.diff(np.minimum(np.cumsum(np.minimum(room[fits] // members, most)), links), prepend=0)
            room[fits] -= taken * members
            links -= int(taken.sum())
            places.update({(members, shard): n for shard, n in zip(fits.tolist(), taken.tolist()) if n})
        split += links * members
    for shard in np.argsort(-room, kind="stable").tolist():
        if n := min(split, int(room[shard])):
            places[0, shard] = n
            split -= n
    return places


def _places(spark, quotas: Sequence[int], sizes: Sequence[tuple[int, int]]) -> DataFrame:
    """The plan that splits fewer rows, as a table (members, shard, places)."""
    plans = [planned(quotas, sizes, even) for even in (True, False)]
    best = min(plans, key=lambda plan: sum(n for (members, _), n in plan.items() if not members))
    cells = json.dumps([{"members": members, "shard": shard, "places": n} for (members, shard), n in best.items()])
    return saved(spark.range(1).select(F.inline(F.from_json(F.lit(cells), "array<struct<members:long,shard:int,places:long>>"))), "shard_places")


def _moves(held: DataFrame, places: DataFrame) -> DataFrame:
    """The links whose documents gather in one shard this round: (link, members, home)."""
    best = (held.join(places, ["members", "shard"]).groupBy("link", "members")
            .agg(F.max_by(F.struct("shard", "here", "places"), F.struct("here", F.xxhash64("link", "shard"))).alias("best"))
            .select("link", "members", F.col("best.shard").alias("home"), "best.here", "best.places"))
    # Links that have most documents in place go first; those beyond the places wait.
    rank = -F.floor(F.log2(F.col("here").cast("double")))
    queue = running_sum(best, ["members", "home"], rank * 64 + F.pmod(F.xxhash64("link"), F.lit(64)), [F.col("link")], F.lit(1), "ahead")
    return queue.where("ahead < places").select("link", "members", "home")


def _dealt(items: DataFrame, places: DataFrame, order: Sequence[str], rows: int) -> DataFrame:
    """Give ``items`` (link, members and others) the places for their size in turn, as ``home``; those beyond are left out."""
    before = Window.partitionBy("members").orderBy(F.desc("places"), "shard").rowsBetween(Window.unboundedPreceding, -1)
    turns = (places.withColumn("begin", F.coalesce(F.sum("places").over(before), F.lit(0)))
             .select("members", F.col("shard").alias("home"), F.explode(F.expr("sequence(begin, begin + places - 1)")).alias("turn")))
    queue = running_sum(items, ["members"], spread(F.col("link"), rows), [F.col(name) for name in order], F.lit(1), "turn")
    return queue.join(turns, ["members", "turn"]).drop("turn")


def _homes(linked: DataFrame, places: DataFrame, rows: int) -> DataFrame:
    """The shard of every link that has a place: (link, home)."""
    held = saved(linked.groupBy("link", "members", "shard").agg(F.count("*").alias("here")), "shard_held")
    homes = []
    while not (moves := saved(_moves(held, places), "shard_moves")).isEmpty():
        homes.append(moves.select("link", "home"))
        taken = moves.groupBy("members", F.col("home").alias("shard")).agg(F.count("*").alias("taken"))
        places = saved(places.join(taken, ["members", "shard"], "left")
                       .withColumn("places", F.col("places") - F.coalesce("taken", F.lit(0))).drop("taken").where("places > 0"), "shard_places")
        held = saved(held.join(moves, "link", "left_anti"), "shard_held")
    homes.append(_dealt(held.select("link", "members").distinct(), places, ["link"], rows).select("link", "home"))
    return saved(reduce(DataFrame.union, homes), "shard_homes")


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``docs`` (doc_id, link and other columns).

    Rows with the same ``link`` belong together; ``link`` is a long and not null. Shards hold row counts
    at most one apart; slots count a shard's rows from 0. A link with more rows than a shard is first cut
    into parts of that size. A link is split only if no shard has room for it beside larger ones.
    """
    docs = saved(docs, "shard_docs")
    rows, spark = docs.count(), docs.sparkSession
    part, beyond = max(1, rows // shards), F.col("members") > -(-rows // shards)
    known = docs.join(docs.groupBy("link").agg(F.count("*").alias("members")), "link")
    number = F.floor(F.col("place") / part)
    large = running_sum(known.where(beyond), ["link"], spread(F.col("doc_id"), rows), [F.col("doc_id")], F.lit(1), "place").withColumns(
        {"link": F.xxhash64("link", number), "members": F.least(F.lit(part), F.col("members") - number * part)}).drop("place")
    start = F.pmod(F.xxhash64("doc_id", F.lit("shard")), F.lit(shards)).cast("int")
    known = saved(known.where(~beyond).unionByName(large).withColumn("shard", start), "shard_start")
    linked, alone = known.where("members > 1"), known.where("members = 1")
    sizes = [tuple(r) for r in linked.groupBy("members").agg(F.count("*").alias("n")).select("members", F.expr("n div members")).collect()]
    places = _places(spark, [rows // shards + (k < rows % shards) for k in range(shards)], sizes)
    placed = saved(linked.drop("shard").join(_homes(linked, places.where("members > 0"), rows), "link", "left"), "shard_state")
    split = _dealt(placed.where("home is null").drop("home").withColumn("members", F.lit(0).cast("long")), places.where("members = 0"), ["link", "doc_id"], rows)
    linked = placed.where("home is not null").unionByName(split).withColumnRenamed("home", "shard")
    return _filled(linked.unionByName(alone), _quotas(spark, rows, shards), rows).drop("members", "link")


def _filled(placed: DataFrame, quotas: DataFrame, rows: int) -> DataFrame:
    """Number each shard's rows, linked ones first, and move those beyond the quota to free slots."""
    order = [F.col("link"), F.col("doc_id")]
    first = F.when(F.col("members") != 1, F.lit(0)).otherwise(F.lit(1 << 40)) + spread(F.col("link"), rows)
    numbered = saved(running_sum(placed, ["shard"], first, order, F.lit(1), "slot").join(quotas, "shard"), "shard_slots")
    kept = numbered.where("slot < quota").drop("quota")
    over = running_sum(numbered.where("slot >= quota").withColumn("one", F.lit(1)).drop("slot", "quota", "shard"), ["one"],
                       spread(F.col("link"), rows), order, F.lit(1), "number").drop("one")
    used = numbered.groupBy("shard").agg(F.count("*").alias("used"))
    free = (quotas.join(used, "shard", "left").withColumn("used", F.coalesce("used", F.lit(0))).where("used < quota")
            .select("shard", F.explode(F.expr("sequence(used, quota - 1)")).alias("slot")).withColumn("one", F.lit(1)))
    free = running_sum(free, ["one"], F.col("shard") * 1_000_000 + F.floor(F.col("slot") / 100_000), [F.col("shard"), F.col("slot")],
                       F.lit(1), "number").drop("one")
    return kept.unionByName(over.join(free, "number").drop("number"))


def text_size(text: Column) -> Column:
    """Bytes that a text takes in a shard: UTF-8 and a header of 16."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def sharded_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Deal every row of ``docs`` (doc_id, text) to a shard; equal texts are linked.

    Columns: doc_id, size, text_crc32 (of a null text: 0), law ('rows': counts at most one apart), shard,
    slot and grown_shard (null: adding a shard moves rows). Null texts are not linked. Other columns are not read.
    """
    items = docs.select("doc_id", text_size(F.col("text")).alias("size"), F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"),
                        F.when(F.col("text").isNull(), F.xxhash64("doc_id", F.lit("null"))).otherwise(F.xxhash64("text")).alias("link"))
    return balanced_shards(items, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
