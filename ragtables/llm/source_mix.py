"""Mix the sources of a corpus to target weights with a low-discrepancy schedule.

The training stream is a row of slots. Slot i takes the golden-ratio point frac(i * phi); the point
falls into one source's share of the unit interval, so that every stretch of the stream keeps close to
the targets. A source's documents, shuffled and repeated as often as needed, are cut into equal blocks
of words, one for each of its slots in turn.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragtables.llm.tables import running_sum, saved, spread

#: Words of a slot on average, slots numbered in one window, and cells that match points to shares.
SLOT_WORDS, SLOT_RANGE, CELLS = 1024, 100_000, 4096
GOLDEN = (math.sqrt(5) - 1) / 2
#: A word of a text, for its size.
WORD = r"[^\x20\x09-\x0D]+"


def targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """Add ``target`` to ``sources`` (source_size, weight): its words in a mix as large as all sources.

    Words are shared out by weight, but no source gives more than ``most`` times its size; what is left
    over goes to the others by weight. In closed form: min(weight * level, most * size), with the least
    level that shares out everything.
    """
    limit, weight = F.col("source_size") * F.lit(float(most)), F.col("weight")
    before = Window.orderBy(limit / weight, "key").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(limit / weight, "key").rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(limit / weight, "key").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum(weight).over(onward)
    return (sources.withColumn("_level", level)
            .withColumn("target", F.least(limit, weight * F.max("_level").over(everything))).drop("_level"))


def schedule(plan: DataFrame, slots: int) -> DataFrame:
    """Slots (slot, key, turn) for the sources of ``plan`` (key, target): ``turn`` counts a source's slots.

    Every source with a target has at least one slot: one that no point falls to comes last.
    """
    order = Window.orderBy("key")
    total = F.sum("target").over(Window.orderBy("key").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    shares = (plan.where("target > 0").withColumn("high", F.sum("target").over(order) / total)
              .withColumn("low", F.coalesce(F.lag("high").over(order), F.lit(0.0)))
              .withColumn("high", F.when(F.lead("key").over(order).isNull(), 1.0).otherwise(F.col("high"))))
    cells = shares.select("key", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias("cell"))
    spark = plan.sparkSession
    point = (F.col("id") * F.lit(GOLDEN)) % 1.0
    points = spark.range(slots).select(F.col("id").alias("slot"), point.alias("point"), F.floor(point * CELLS).alias("cell"))
    dealt = points.join(cells, "cell").where("low <= point and point < high").select("slot", "key")
    missing = shares.join(dealt.select("key").distinct(), "key", "left_anti").select(F.lit(slots).cast("long").alias("slot"), "key")
    return saved(running_sum(dealt.union(missing), ["key"], F.floor(F.col("slot") / SLOT_RANGE), [F.col("slot")],
                             F.lit(1), "turn"), "mix_slots")


def mix(docs: DataFrame, weights: DataFrame, most: float = 3.0) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs`` (doc_id, key, size) by the ``weights`` (key, weight) of their sources.

    Returns the documents with source_size and target, and the schedule's entries (slot, key, row, size,
    first, last): in its slot, the mix takes a document's words first to last - 1. ``row`` numbers the documents.
    Documents without words are never taken. Neither ``key`` nor ``size`` may be null.
    """
    docs = saved(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "key", "size"), "mix_docs")
    sizes = docs.groupBy("key").agg(F.sum("size").alias("source_size"))
    plan = saved(targets(sizes.join(weights, "key"), most).withColumn("words", F.floor("target")), "mix_plan")
    count, words = docs.select(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    slots = schedule(plan, -(-words // SLOT_WORDS))
    plan = plan.join(slots.groupBy("key").agg(F.count("*").alias("turns")), "key", "left")
    placed = running_sum(docs.where("size > 0"), ["key"], spread(F.col("doc_id"), count),
                         [F.xxhash64("doc_id", F.lit("mix")), F.col("doc_id"), F.col("size")], F.col("size"), "start")
    # Each pass over a source lays its documents end to end; a slot takes the words that fall into its block.
    laid = (placed.join(plan, "key")
            .withColumn("pass", F.explode(F.expr("sequence(0L, int((words - 1) div source_size))")))
            .withColumn("start", F.col("start") + F.col("pass") * F.col("source_size"))
            .withColumn("end", F.least(F.col("start") + F.col("size"), "words")).where("start < end"))
    # Block t of a source runs from floor(t * words / turns) up to the next block.
    block = "int(((%s + 1) * turns - 1) div words)"
    pieces = (laid.withColumn("turn", F.explode(F.expr(f"sequence(bigint({block % 'start'}), bigint({block % '(end - 1)'}))")))
              .withColumn("from", F.greatest("start", F.expr("turn * words div turns")))
              .withColumn("to", F.least("end", F.expr("(turn + 1) * words div turns"))))
    taken = pieces.join(slots, ["key", "turn"]).select("slot", "key", "row", "size", (F.col("from") - F.col("start")).alias("first"),
                                                       (F.col("to") - F.col("start")).alias("last"))
    return docs.join(plan.select("key", "source_size", "target"), "key"), taken


def source_weights(docs: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Weights (key, weight) for the sources of ``docs``: the ``cycle``, over and over, in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    at = F.array(*map(F.lit, cycle))
    return docs.select("source").distinct().select(source_key().alias("key"), F.element_at(at, (place % len(cycle) + 1).cast("int")).alias("weight"))


def source_key():
    """A join key for ``source`` that is never null."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def _sized(docs: DataFrame) -> DataFrame:
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", source_key().alias("key"), words.alias("size"))


def mixed_documents(docs: DataFrame, most: float = 3.0) -> DataFrame:
    """How many words the mix takes of each row of ``docs`` (doc_id, text, source).

    Columns: doc_id, size (words; null text: 0), source_size, target and taken (repeats counted). A null
    source is a source of its own. Reruns agree. Other columns are not read.
    """
    sized = saved(_sized(docs), "mix_sizes")
    all_docs, taken = mix(sized, source_weights(sized), most)
    words = taken.groupBy("row").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    return all_docs.join(words, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def repeats(docs: DataFrame, most: float = 3.0) -> DataFrame:
    """How often each document of ``docs`` (doc_id, text, source) starts in the mix: (doc_id, times), 1 at least."""
    sized = saved(_sized(docs), "mix_sizes")
    all_docs, taken = mix(sized, source_weights(sized), most)
    starts = taken.where("first = 0 and last > first").groupBy("row").agg(F.count("*").cast("int").alias("times"))
    return all_docs.join(starts, "row").groupBy("doc_id").agg(F.max("times").alias("times"))
