"""Analytics over the add log of the vector index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragtables.functions.text import char_length, utc_day
from ragtables.operators.collection import catalogue


def content_fingerprint(*cols: str) -> F.Column:
    """SHA-256 of a canonical JSON form of the given columns.

    Map columns are put in key order first, so equal maps with different stored key order
    compare equal.  Fingerprints let distinct-content checks shuffle 32 bytes per row
    instead of whole documents.
    """
    parts = []
    for c in cols:
        if c == "metadata":
            parts.append(F.array_sort(F.map_entries(F.col(c))).alias(c))
        else:
            parts.append(F.col(c))
    return F.sha2(F.to_json(F.struct(*parts)), 256)


ROW_CONTENT = ("document", "embedding", "metadata")


def add_conflicts(adds: DataFrame) -> DataFrame:
    """Records added more than once to a collection with differing content.

    ``kept_at`` is the sent_at of the add the index kept (the earliest); ``last_at`` the
    latest add.  Collections missing from the catalogue are included.
    """
    fp = adds.select("collection", "id", "sent_at", content_fingerprint(*ROW_CONTENT).alias("fp"))
    return (fp.groupBy("collection", "id")
            .agg(F.count(F.lit(1)).alias("n_adds"),
                 F.count_distinct("fp").alias("n_versions"),
                 F.min("sent_at").alias("kept_at"),
                 F.max("sent_at").alias("last_at"))
            .where(F.col("n_versions") >= 2))


def adds_per_day(adds: DataFrame) -> DataFrame:
    """Rows, distinct ids and distinct batches per collection and UTC day."""
    return (adds.groupBy("collection", utc_day("sent_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("id").alias("n_ids"),
                 F.count_distinct("batch_id").alias("n_batches")))


def retried_batches(adds: DataFrame) -> DataFrame:
    """Batches sent more than once, and whether every attempt carried the same row set."""
    fp = adds.select("batch_id", "attempt",
                     content_fingerprint("collection", "id", *ROW_CONTENT).alias("fp"))
    per_batch = (adds.groupBy("batch_id")
                 .agg(F.count_distinct("attempt").alias("n_attempts"),
                      F.count(F.lit(1)).alias("n_rows"))
                 .where(F.col("n_attempts") > 1))
    # For each distinct row of a batch, the number of attempts that carried it.
    carried = (fp.distinct().groupBy("batch_id", "fp").agg(F.count(F.lit(1)).alias("n_with"))
               .groupBy("batch_id").agg(F.min("n_with").alias("min_with")))
    return (per_batch.join(carried, "batch_id")
            .select("batch_id", "n_attempts", "n_rows",
                    (F.col("min_with") == F.col("n_attempts")).alias("same_content")))


def add_status(adds: DataFrame, collections: DataFrame) -> DataFrame:
    """Every add-log row with the first reason it cannot be indexed, or null."""
    cat = catalogue(collections).select("collection", F.lit(True).alias("_known"), "dim")
    n = F.size("embedding")
    meta_id = F.coalesce(F.try_element_at("metadata", F.lit("id")), F.lit(""))
    reason = (F.when(F.col("_known").isNull(), "unknown_collection")
              .when(n == 0, "empty_vector")
              .when(n != F.col("dim"), "wrong_dim")
              .when(meta_id == "", "missing_metadata_id"))
    return (adds.join(cat, "collection", "left")
            .select("collection", "id", "batch_id", "attempt", "sent_at",
                    reason.isNull().alias("ok"), reason.alias("reason")))


def distinct_ids_approx(adds: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct ids per collection and UTC day from mergeable HLL sketches.

    With ``lg_config_k = 12`` the relative standard error is about 1.6%; sketches of
    small groups keep every coupon, so counts under a few hundred are exact.
    """
    return (adds.groupBy("collection", utc_day("sent_at").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_config_k)).alias("approx_ids")))


def document_length_quantiles(state: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of document length, and the exact maximum."""
    n = char_length("document")
    q = F.percentile_approx(n, [0.25, 0.5, 0.75, 0.99], accuracy)
    return (state.groupBy("collection")
            .agg(q.alias("q"), F.max(n).alias("max_len"))
            .select("collection",
                    *[F.col("q")[i].cast("bigint").alias(name)
                      for i, name in enumerate(["p25", "p50", "p75", "p99"])],
                    F.col("max_len").cast("bigint")))


def running_totals(adds: DataFrame) -> DataFrame:
    """Per collection: rows, distinct ids, empty vectors and latest send time."""
    return (adds.groupBy("collection")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("id").alias("n_ids"),
                 F.count_if(F.size("embedding") == 0).alias("n_empty"),
                 F.max("sent_at").alias("last_sent")))


def window_diff(adds: DataFrame, collections: DataFrame, t0: Column, t1: Column) -> DataFrame:
    """What appending the adds sent in [t0, t1) to the state before t0 would change, per (collection, id).

    ``added`` ids are new and have a valid add; their first valid add is kept. All other valid adds are
    ignored, and those that differ from the kept add count as changed. Unknown collections and vectors of the
    wrong length are rejected.
    """
    order = F.struct("sent_at", "batch_id", "attempt")
    content = content_fingerprint(*ROW_CONTENT)
    rows = (adds.where(F.col("sent_at") < t1).join(catalogue(collections).select("collection", "dim"), "collection", "left")
            .select("collection", "id", order.alias("at"), content.alias("content"), (F.col("sent_at") < t0).alias("earlier"),
                    F.coalesce(F.size("embedding") != F.col("dim"), F.lit(True)).alias("rejected")))
    kept = (rows.where("earlier or not rejected").groupBy("collection", "id")
            .agg(F.min_by("content", F.struct(~F.col("earlier"), "at")).alias("kept"), F.max("earlier").alias("held")))
    counted = (rows.where("not earlier").join(kept, ["collection", "id"], "left").groupBy("collection", "id")
               .agg(F.count("*").alias("n_adds"), F.count_if("rejected").alias("n_rejected"),
                    F.count_if(~F.col("rejected") & (F.col("content") != F.col("kept"))).alias("n_changed"),
                    F.coalesce(F.max("held"), F.lit(False)).alias("held")))
    added = ~F.col("held") & (F.col("n_adds") > F.col("n_rejected"))
    return counted.select("collection", "id", added.alias("added"), "n_adds", "n_rejected",
                          (F.col("n_adds") - F.col("n_rejected") - added.cast("int")).alias("n_ignored"), "n_changed")
