"""Vector collections as tables built from the add log.

A collection holds (id, document, embedding, metadata) rows.  The vector index keeps the
first add of an id and ignores later ones, so the stored state of every collection is a
pure function of the add log: for each (collection, id) the add with the least
(sent_at, batch_id, attempt) wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragtables.operators.joins import checked_broadcast

ORDER_KEY = ("sent_at", "batch_id", "attempt")

STATE_SCHEMA = T.StructType([
    T.StructField("collection", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("document", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("searchable", T.BooleanType()),
])
STATE_COLUMNS = [f.name for f in STATE_SCHEMA.fields]


def catalogue(collections: DataFrame) -> DataFrame:
    """The (collection, embedding_model, dim) catalogue, measured and broadcast when small."""
    return checked_broadcast(collections.select("collection", "embedding_model", "dim"))


def earliest_adds(adds: DataFrame) -> DataFrame:
    """One row per (collection, id): the add with the least (sent_at, batch_id, attempt).

    A row_number() = 1 window that Catalyst turns into a WindowGroupLimit on both sides of
    the shuffle: every map partition keeps one row per (collection, id) before the
    exchange, so repeats, resends and a hot id shrink before the payload moves.  (A
    ``min_by`` aggregation reduces map-side in the same way and measured the same.)
    """
    w = Window.partitionBy("collection", "id").orderBy(*[F.col(c) for c in ORDER_KEY])
    return adds.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_adds(adds: DataFrame) -> DataFrame:
    """The records that collections keep: the content of each id's earliest add."""
    return earliest_adds(adds).select("collection", "id", "document", "embedding", "metadata",
                                      F.col("sent_at").alias("added_at"))


def collection_state(adds: DataFrame, collections: DataFrame) -> DataFrame:
    """Current contents of every catalogued collection, with a ``searchable`` flag.

    ``searchable`` is true when the vector has the collection's declared dimension.
    Adds for collections missing from the catalogue are left out.
    """
    cat = catalogue(collections)
    known = adds.join(cat.select("collection"), "collection", "left_semi")
    return state_rows(earliest_adds(known), cat)


def state_rows(first: DataFrame, cat: DataFrame) -> DataFrame:
    """State rows of the collections in ``cat``, from each id's earliest add."""
    return first.join(cat.select("collection", "dim"), "collection").select(
        "collection", "id", "document", "embedding", "metadata", F.col("sent_at").alias("added_at"),
        (F.size("embedding") == F.col("dim")).alias("searchable"))


def write_state(state: DataFrame, path: str) -> None:
    """Replace the state table at ``path``, one folder per collection."""
    (state.select(*STATE_COLUMNS).hint("rebalance", "collection")
     .write.mode("overwrite").partitionBy("collection").parquet(path))


def read_state(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATE_SCHEMA).parquet(path).select(*STATE_COLUMNS)


def vector_norm(c) -> F.Column:
    """Euclidean norm of an array column, summed in double in index order."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sqrt(F.aggregate(col, F.lit(0.0).cast("double"),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))


def collection_stats(adds: DataFrame, collections: DataFrame, state: DataFrame) -> DataFrame:
    """Per catalogued collection: add-log volume, stored records and vector health."""
    log = (adds.groupBy("collection")
           .agg(F.count(F.lit(1)).alias("n_adds"),
                F.min("sent_at").alias("first_sent"),
                F.max("sent_at").alias("last_sent")))
    st = (state.join(catalogue(collections).select("collection", "dim"), "collection")
          .withColumn("n", F.size("embedding"))
          .groupBy("collection")
          .agg(F.count(F.lit(1)).alias("n_records"),
               F.count_if(F.col("searchable")).alias("n_searchable"),
               F.count_if(F.col("n") == 0).alias("n_empty"),
               F.count_if((F.col("n") > 0) & (F.col("n") != F.col("dim"))).alias("n_wrong_dim"),
               F.count_if(F.col("searchable")
                          & (F.abs(vector_norm("embedding") - 1.0) <= 1e-3)).alias("n_unit")))
    counts = ["n_adds", "n_records", "n_searchable", "n_empty", "n_wrong_dim", "n_unit"]
    out = (collections.select("collection", "embedding_model", "dim")
           .join(log, "collection", "left").join(st, "collection", "left"))
    return out.select("collection", "embedding_model", "dim",
                      F.coalesce("n_adds", F.lit(0)).cast("bigint").alias("n_adds"),
                      "first_sent", "last_sent",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts[1:]])
