"""Streaming jobs over the add log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragtables.operators.collection import catalogue, earliest_adds, state_rows
from ragtables.sources import tables
from ragtables.streaming.common import BucketTable, job_paths, run_available, stream_table

KEYS = ("collection", "id")
FIRST_ADDS = T.StructType([
    T.StructField("collection", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("document", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.IntegerType())])


def run_state_stream(spark: SparkSession, adds: DataFrame, collections: DataFrame,
                     checkpoint: str, out: str) -> DataFrame:
    """Maintain first-write-wins collection state from a stream of add-log rows.

    The table under ``out/state`` holds, per (collection, id), the add with the least
    (sent_at, batch_id, attempt) seen so far, so a late row with an earlier time still wins.
    A micro-batch rewrites only the buckets that hold its ids.  Adds for unknown collections
    are kept and appear once the collection is in the catalogue.
    """
    first = BucketTable(spark, f"{out}/state", FIRST_ADDS, KEYS, earliest_adds)
    run_available(adds.writeStream.foreachBatch(first.merge)
                  .option("checkpointLocation", checkpoint))
    return state_rows(first.read(), catalogue(collections))


def collection_state_stream(spark: SparkSession, data_dir: str,
                            run: str | None = None) -> DataFrame:
    """Collection state kept continuously from the add log read as a stream."""
    cp, out = job_paths(spark, "collection_state_stream", run)
    adds = stream_table(spark, data_dir, "index_adds")
    return run_state_stream(spark, adds, tables.collections(spark, data_dir), cp, out)


TOTALS = T.StructType([T.StructField("collection", T.StringType()),
                       T.StructField("id", T.StringType()),
                       T.StructField("n", T.LongType()), T.StructField("e", T.LongType()),
                       T.StructField("last", T.TimestampType())])


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*KEYS).agg(F.sum("n").alias("n"), F.sum("e").alias("e"), F.max("last").alias("last"))


def run_running_totals(spark: SparkSession, adds: DataFrame, checkpoint: str,
                       out: str) -> DataFrame:
    """Running per-collection rows, distinct ids, empty vectors and latest send time.

    The table under ``out/counts`` keeps counts per (collection, id), so the distinct-id count
    needs no per-collection set; the per-collection totals are summed from it.
    """
    counts = BucketTable(spark, f"{out}/counts", TOTALS, KEYS, _summed)
    rows = adds.select(*KEYS, F.lit(1).cast("bigint").alias("n"),
                       F.coalesce((F.size("embedding") == 0).cast("bigint"), F.lit(0)).cast("bigint").alias("e"),
                       F.col("sent_at").alias("last"))
    run_available(rows.writeStream.foreachBatch(counts.merge)
                  .option("checkpointLocation", checkpoint))
    return (counts.read().groupBy("collection")
            .agg(F.sum("n").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).cast("bigint").alias("n_ids"),
                 F.sum("e").cast("bigint").alias("n_empty"),
                 F.max("last").alias("last_sent")))


def adds_running_totals(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Running totals per collection over the add log read as a stream."""
    cp, out = job_paths(spark, "adds_running_totals", run)
    return run_running_totals(spark, stream_table(spark, data_dir, "index_adds"), cp, out)
