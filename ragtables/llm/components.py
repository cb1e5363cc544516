"""Connected components by iterative joins: the large-star and small-star steps of Kiveris et al."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragtables.llm.tables import saved


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Join each node's neighbours to the least of them: the larger neighbours, or the smaller ones."""
    if large:
        near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = near.join(least, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (a, b), as (node, root): the least node it reaches.

    Nodes may be of any type that sorts, and not null. A node without an edge to another has no
    row. No component is ever gathered in one task: each step only passes on minima, and its result
    is saved, so that steps don't pile up in one plan.
    """
    def mark(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = saved(edges.select("a", "b").where("a <> b").distinct(), "components")
    before = mark(edges)
    while before[0]:
        edges = saved(_stars(_stars(edges, True), False), "components")
        if (now := mark(edges)) == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
