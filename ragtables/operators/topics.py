"""Topic requests: usability, subset names, result keys and subset analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragtables.functions.qa import EXPORT_FIELDS, meta, restore_record
from ragtables.functions.slugs import query_slug
from ragtables.functions.text import is_blank
from ragtables.operators.collection import catalogue


def topic_flags(topics: DataFrame, collections: DataFrame) -> DataFrame:
    """Topics with ``usable`` (cached vector of the collection's dimension) and reasons."""
    cat = catalogue(collections).select("collection", "dim")
    t = topics.join(cat, "collection", "left")
    no_vec = F.col("embedding").isNull()
    wrong = ~no_vec & (F.col("dim").isNull() | (F.size("embedding") != F.col("dim")))
    return t.select("*", no_vec.alias("no_vector"), wrong.alias("wrong_dim"),
                    is_blank("query_text").alias("blank_text"),
                    (~no_vec & ~wrong).alias("usable"))


def usable_topics(topics: DataFrame, collections: DataFrame) -> DataFrame:
    """(collection, query_id, embedding) of topics that can be searched."""
    return (topic_flags(topics, collections).where("usable")
            .select("collection", "query_id", "embedding"))


def topic_report(topics: DataFrame, collections: DataFrame) -> DataFrame:
    flags = topic_flags(topics, collections)
    return (flags.groupBy("collection")
            .agg(F.count(F.lit(1)).alias("n_topics"),
                 F.count_if("no_vector").alias("n_no_vector"),
                 F.count_if("wrong_dim").alias("n_wrong_dim"),
                 F.count_if("blank_text").alias("n_blank_text"),
                 F.count_if("usable").alias("n_usable")))


def slugs(topics: DataFrame) -> DataFrame:
    """query_slug of every topic and whether another topic shares it."""
    s = topics.select("query_id", query_slug("query_text").alias("query_slug"))
    counts = s.groupBy("query_slug").agg(F.count(F.lit(1)).alias("_n"))
    return s.join(counts, "query_slug").select("query_id", "query_slug",
                                                (F.col("_n") > 1).alias("shared"))


def result_keys(hits: DataFrame) -> DataFrame:
    """Key hits by metadata id, else rank; repeats within a topic get _1, _2, ... by rank.

    ``hits`` has query_id, rank and metadata.
    """
    mid = meta("metadata", "id")
    base = F.when(F.coalesce(mid, F.lit("")) != "", mid).otherwise(F.col("rank").cast("string"))
    w = Window.partitionBy("query_id", "_base").orderBy("rank")
    n = F.row_number().over(w) - 1
    return (hits.withColumn("_base", base)
            .withColumn("result_key", F.when(n == 0, F.col("_base"))
                        .otherwise(F.concat(F.col("_base"), F.lit("_"), n.cast("string"))))
            .drop("_base"))


def subset_places(hits: DataFrame, records: DataFrame, topics: DataFrame) -> DataFrame:
    """What the subsets hold, without the records' contents: slug, rank, collection, id, distance and result key.

    ``hits`` has collection, id, query_id, rank and distance; ``records`` has collection, id and metadata.
    """
    named = records.select("collection", "id", F.create_map(F.lit("id"), meta("metadata", "id")).alias("metadata"))
    slug = topics.select("query_id", query_slug("query_text").alias("query_slug"))
    return (result_keys(hits.join(named, ["collection", "id"])).join(slug, "query_id")
            .select("query_id", "query_slug", "rank", "collection", "id", "distance", "result_key"))


def subset_rows(places: DataFrame, records: DataFrame) -> DataFrame:
    """Ranked subset rows of every topic: slug, id, distance, result key and the restored QA record."""
    restored = records.select("collection", "id", *restore_record("metadata"))
    return (places.join(restored, ["collection", "id"])
            .select("query_id", "query_slug", "rank", "id", "distance", "result_key", *EXPORT_FIELDS))


def subset_union(hits: DataFrame) -> DataFrame:
    """Distinct (collection, id) chosen by any topic, with topic count and best rank."""
    return (hits.groupBy("collection", "id")
            .agg(F.count_distinct("query_id").alias("n_topics"),
                 F.min("rank").alias("best_rank"),
                 F.min("distance").alias("min_distance")))


def topic_overlap(hits: DataFrame, chunk: int = 64) -> DataFrame:
    """Pairs of topics on one collection sharing ids, with shared count and Jaccard index.

    Topic pairs are formed per chosen record.  To keep a record chosen by very many topics
    from landing in one task, its topics are split into ``b`` buckets (``b`` grows with the
    number of topics choosing it) and each pair of buckets is joined in its own group.
    """
    h = hits.select("collection", "id", "query_id")
    per_id = h.groupBy("collection", "id").agg(F.count(F.lit(1)).alias("_n"))
    b = F.greatest(F.lit(1), F.ceil(F.sqrt(F.col("_n") / chunk)))
    hb = (h.join(per_id.where(F.col("_n") > 1), ["collection", "id"])
          .withColumn("_b", b.cast("int"))
          .withColumn("_own", F.pmod(F.xxhash64("query_id"), F.col("_b")).cast("int")))
    left = (hb.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_b") - 1)))
            .select("collection", "id", F.col("_own").alias("_x"), F.col("_other").alias("_y"),
                    F.col("query_id").alias("query_id_a")))
    right = (hb.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_b") - 1)))
             .select("collection", "id", F.col("_other").alias("_x"), F.col("_own").alias("_y"),
                     F.col("query_id").alias("query_id_b")))
    pairs = (left.join(right, ["collection", "id", "_x", "_y"])
             .where(F.col("query_id_a") < F.col("query_id_b")))
    shared = pairs.groupBy("query_id_a", "query_id_b").agg(F.count(F.lit(1)).alias("shared"))
    sizes = h.groupBy("query_id").agg(F.count_distinct("id").alias("_size"))
    sa = sizes.select(F.col("query_id").alias("query_id_a"), F.col("_size").alias("_na"))
    sb = sizes.select(F.col("query_id").alias("query_id_b"), F.col("_size").alias("_nb"))
    return (shared.join(sa, "query_id_a").join(sb, "query_id_b")
            .select("query_id_a", "query_id_b", "shared",
                    (F.col("shared") / (F.col("_na") + F.col("_nb") - F.col("shared")))
                    .alias("jaccard")))


EXPORT_COLUMNS = ("query_id", "query_slug", "rank", "result_key") + EXPORT_FIELDS
