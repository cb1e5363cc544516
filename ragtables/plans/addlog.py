"""Jobs over the add log: collection state, conflicts, retries, volumes and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragtables import session
from ragtables.operators import addlog as ops
from ragtables.operators.collection import catalogue, first_adds, read_state, write_state
from ragtables.operators.collection import collection_state as build_state
from ragtables.operators.collection import collection_stats as stats_of
from ragtables.operators.store import CollectionStore
from ragtables.sources import tables

# Shared DuckDB fragment: the first-write-wins contents of every catalogued collection.
STATE_CTE_SQL = """
state AS (
  SELECT collection, id, document, embedding, metadata, added_at, searchable FROM (
    SELECT a.collection, a.id, a.document, a.embedding, a.metadata, a.sent_at AS added_at,
           len(a.embedding) = c.dim AS searchable,
           row_number() OVER (PARTITION BY a.collection, a.id
                              ORDER BY a.sent_at, a.batch_id, a.attempt) AS rn
    FROM index_adds a JOIN collections c ON a.collection = c.collection)
  WHERE rn = 1)
"""

COLLECTION_STATE_SQL = "WITH " + STATE_CTE_SQL + " SELECT * FROM state"


def state_of(spark: SparkSession, data_dir: str):
    return build_state(tables.index_adds(spark, data_dir), tables.collections(spark, data_dir))


def collection_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every collection from the add log and store it, one folder per collection.

    The first add of an id wins (least sent_at, then batch_id, then attempt); repeats,
    resent batches and later changed adds are ignored.  Returns the stored table.
    """
    path = session.store_path(spark, "collection_state")
    write_state(state_of(spark, data_dir), path)
    return read_state(spark, path)


ADD_CONFLICTS_SQL = """
SELECT collection, id, count(*) AS n_adds,
       count(DISTINCT (document, embedding, list_sort(map_entries(metadata)))) AS n_versions,
       min(sent_at) AS kept_at, max(sent_at) AS last_at
FROM index_adds GROUP BY collection, id
HAVING count(DISTINCT (document, embedding, list_sort(map_entries(metadata)))) >= 2
"""


def add_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids added to a collection more than once with different content; the later adds were ignored."""
    return ops.add_conflicts(tables.index_adds(spark, data_dir))


ADDS_PER_DAY_SQL = """
SELECT collection, CAST(timezone('UTC', sent_at) AS DATE) AS day, count(*) AS n_rows,
       count(DISTINCT id) AS n_ids, count(DISTINCT batch_id) AS n_batches
FROM index_adds GROUP BY 1, 2
"""


def adds_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily add volume per collection (UTC days): rows, distinct ids, distinct batches."""
    return ops.adds_per_day(tables.index_adds(spark, data_dir))


RETRIED_BATCHES_SQL = """
WITH rows_ AS (
  SELECT DISTINCT batch_id, attempt, collection, id, document, embedding,
         list_sort(map_entries(metadata)) AS m FROM index_adds),
carried AS (
  SELECT batch_id, count(*) AS n_with FROM rows_
  GROUP BY batch_id, collection, id, document, embedding, m),
per AS (
  SELECT batch_id, count(DISTINCT attempt) AS n_attempts, count(*) AS n_rows
  FROM index_adds GROUP BY batch_id HAVING count(DISTINCT attempt) > 1)
SELECT p.batch_id, p.n_attempts, p.n_rows, min(c.n_with) = p.n_attempts AS same_content
FROM per p JOIN carried c ON p.batch_id = c.batch_id
GROUP BY p.batch_id, p.n_attempts, p.n_rows
"""


def retried_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches sent more than once, and whether every resend carried the same rows."""
    return ops.retried_batches(tables.index_adds(spark, data_dir))


COLLECTION_STATS_SQL = "WITH " + STATE_CTE_SQL + """,
log AS (SELECT collection, count(*) AS n_adds, min(sent_at) AS first_sent,
               max(sent_at) AS last_sent FROM index_adds GROUP BY collection),
st AS (
  SELECT s.collection, count(*) AS n_records,
         count(*) FILTER (WHERE searchable) AS n_searchable,
         count(*) FILTER (WHERE len(embedding) = 0) AS n_empty,
         count(*) FILTER (WHERE len(embedding) > 0 AND len(embedding) <> c.dim) AS n_wrong_dim,
         count(*) FILTER (WHERE searchable AND abs(sqrt(list_sum(list_transform(embedding,
             lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) - 1) <= 1e-3) AS n_unit
  FROM state s JOIN collections c ON s.collection = c.collection GROUP BY s.collection)
SELECT c.collection, c.embedding_model, c.dim, coalesce(l.n_adds, 0) AS n_adds,
       l.first_sent, l.last_sent, coalesce(st.n_records, 0) AS n_records,
       coalesce(st.n_searchable, 0) AS n_searchable, coalesce(st.n_empty, 0) AS n_empty,
       coalesce(st.n_wrong_dim, 0) AS n_wrong_dim, coalesce(st.n_unit, 0) AS n_unit
FROM collections c LEFT JOIN log l ON c.collection = l.collection
LEFT JOIN st ON c.collection = st.collection
"""


def collection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogued collection: add volume and span, stored records and vector health."""
    adds = tables.index_adds(spark, data_dir)
    cols = tables.collections(spark, data_dir)
    return stats_of(adds, cols, build_state(adds, cols))


INDEX_ADDS_QUARANTINE_SQL = """
SELECT a.collection, a.id, a.batch_id, a.attempt, a.sent_at, r.reason IS NULL AS ok, r.reason
FROM index_adds a LEFT JOIN collections c ON a.collection = c.collection,
LATERAL (SELECT CASE
    WHEN c.collection IS NULL THEN 'unknown_collection'
    WHEN len(a.embedding) = 0 THEN 'empty_vector'
    WHEN len(a.embedding) <> c.dim THEN 'wrong_dim'
    WHEN coalesce(a.metadata['id'], '') = '' THEN 'missing_metadata_id'
  END AS reason) r
"""


def index_adds_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every add-log row against the catalogue; set rows with a reason aside.

    Rows with a reason are written to the ``quarantine/index_adds`` table of the store.
    """
    status = ops.add_status(tables.index_adds(spark, data_dir),
                            tables.collections(spark, data_dir))
    (status.where("reason IS NOT NULL").write.mode("overwrite")
     .parquet(session.store_path(spark, "quarantine", "index_adds")))
    return status


DISTINCT_IDS_APPROX_SQL = """
SELECT collection, CAST(timezone('UTC', sent_at) AS DATE) AS day, count(DISTINCT id) AS approx_ids
FROM index_adds GROUP BY 1, 2
"""


def distinct_ids_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct record ids per collection and UTC day, from HLL sketches."""
    return ops.distinct_ids_approx(tables.index_adds(spark, data_dir))


DOCUMENT_LENGTH_QUANTILES_SQL = "WITH " + STATE_CTE_SQL + """
SELECT collection,
       quantile_disc(length(document), 0.25) AS p25, quantile_disc(length(document), 0.5) AS p50,
       quantile_disc(length(document), 0.75) AS p75, quantile_disc(length(document), 0.99) AS p99,
       max(length(document)) AS max_len
FROM state GROUP BY collection
"""


def document_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate length quantiles (code points) of stored documents per collection."""
    return ops.document_length_quantiles(state_of(spark, data_dir))


# Default window of the registered append: the first quarter of 2025.
APPEND_T0 = "2025-01-01T00:00:00Z"
APPEND_T1 = "2025-04-01T00:00:00Z"


def instant(t: str):
    """A timestamp literal; a trailing zone (``Z`` or an offset) fixes the instant."""
    return F.lit(t).cast("timestamp")


def append_window(spark: SparkSession, adds: DataFrame, collections: DataFrame, store,
                  t0: str, t1: str, staging: str) -> DataFrame:
    """Merge the adds sent in [t0, t1) into ``store``: new ids only, first add wins.

    Rows of unknown collections or with a vector of the wrong length are rejected.  The
    earliest valid add of each (collection, id) the store lacks is appended; appending the
    same window again adds nothing.  Returns the appended rows.
    """
    ts = F.col("sent_at")
    window = adds.where((ts >= instant(t0)) & (ts < instant(t1)))
    cat = catalogue(collections).select("collection", "dim")
    valid = window.join(cat, "collection").where(F.size("embedding") == F.col("dim"))
    new = first_adds(valid.drop("dim")).withColumn("searchable", F.lit(True))
    return store.append(new, staging)


def collection_append(spark: SparkSession, data_dir: str, t0: str = APPEND_T0,
                      t1: str = APPEND_T1) -> DataFrame:
    """Append one window of the add log to a store holding the state before ``t0``."""
    adds = tables.index_adds(spark, data_dir)
    cols = tables.collections(spark, data_dir)
    root = session.run_path(spark, "collection_append")
    store = CollectionStore(spark, f"{root}/store")
    store.register_catalogue(cols)
    before = build_state(adds.where(F.col("sent_at") < instant(t0)), cols)
    before.write.mode("overwrite").partitionBy("collection").parquet(store.data_path)
    added = append_window(spark, adds, cols, store, t0, t1, f"{root}/added")
    return added.select("collection", "id", "document", "embedding", "metadata", "added_at")


def collection_window_diff(spark: SparkSession, data_dir: str, t0: str = "2025-10-01T00:00:00Z",
                           t1: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Audit a window of the add log before it is appended; totals per collection go to a report table.

    No stored collection is touched.
    """
    path = session.scratch_path(spark, "collection_window_diff")
    ops.window_diff(tables.index_adds(spark, data_dir), tables.collections(spark, data_dir), instant(t0), instant(t1)).write.parquet(path)
    rows = spark.read.parquet(path)
    totals = rows.groupBy("collection").agg(F.count_if("added").alias("n_added"), *(F.sum(c).alias(c) for c in (
        "n_adds", "n_rejected", "n_ignored", "n_changed")))
    totals.write.mode("overwrite").parquet(session.store_path(spark, "reports", "collection_window_diff"))
    return rows


# The busiest collection of the catalogue, rebuilt by the registered job.
REBUILD_COLLECTION = "qa_unlabeled_main"


def collection_drop_rebuild(spark: SparkSession, data_dir: str,
                            collection: str = REBUILD_COLLECTION) -> DataFrame:
    """Replace one stored collection with its first-write-wins contents from the add log.

    The store's model and dimension tags are kept; only the collection's folder is
    swapped, at job commit.
    """
    adds = tables.index_adds(spark, data_dir)
    cols = tables.collections(spark, data_dir)
    store = CollectionStore(spark, session.store_path(spark, "collections"))
    store.register_catalogue(cols)
    store.replace(collection, build_state(adds, cols))
    return store.read(collection)


COLLECTION_APPEND_SQL = "WITH " + STATE_CTE_SQL.replace(
    "FROM index_adds a JOIN", "FROM (SELECT * FROM index_adds WHERE sent_at < "
    "TIMESTAMPTZ '2025-01-01 00:00:00+00') a JOIN") + """,
win AS (
  SELECT a.*, row_number() OVER (PARTITION BY a.collection, a.id
                                 ORDER BY a.sent_at, a.batch_id, a.attempt) AS rn
  FROM index_adds a JOIN collections c ON a.collection = c.collection
  WHERE a.sent_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND a.sent_at < TIMESTAMPTZ '2025-04-01 00:00:00+00' AND len(a.embedding) = c.dim)
SELECT w.collection, w.id, w.document, w.embedding, w.metadata, w.sent_at AS added_at
FROM win w WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM state s WHERE s.collection = w.collection AND s.id = w.id)
"""

COLLECTION_DROP_REBUILD_SQL = ("WITH " + STATE_CTE_SQL +
                               " SELECT * FROM state WHERE collection = 'qa_unlabeled_main'")

ADDS_RUNNING_TOTALS_SQL = """
SELECT collection, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(*) FILTER (WHERE len(embedding) = 0) AS n_empty, max(sent_at) AS last_sent
FROM index_adds GROUP BY collection
"""
