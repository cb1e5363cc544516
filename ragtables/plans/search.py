"""Jobs over topic requests: nearest-neighbour search, subsets and their analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ragtables import session
from ragtables.functions.hashing import hashed_embedding
from ragtables.functions.qa import EXPORT_FIELDS, RECORD_FIELDS, encode_metadata, restore_record
from ragtables.functions.slugs import query_slug
from ragtables.functions.text import is_blank, strip
from ragtables.operators import topics as tops
from ragtables.operators.collection import collection_state
from ragtables.operators.joins import checked_broadcast
from ragtables.operators.knn import knn_join as knn
from ragtables.plans.addlog import STATE_CTE_SQL
from ragtables.plans.metadata import decode_list_sql
from ragtables.plans.qa import json_list_sql
from ragtables.plans.qa import built_records, hashed_search_sql
from ragtables.sinks.json_sinks import keyed_object_sink
from ragtables.sources import tables

TOPIC_K = 3000
# Topics whose subsets one task writes, about 3,000 records each.
TOPICS_TOGETHER = 32
# Exports of more records, all topics together, are compressed.
PLAIN_RECORDS = 100_000
SEARCH_K = 5
# The question answered by the registered interactive search.
DEFAULT_QUESTION = "Does early treatment reduce the risk of complications in patients?"


def _inputs(spark: SparkSession, data_dir: str):
    adds = tables.index_adds(spark, data_dir)
    cols = tables.collections(spark, data_dir)
    tps = tables.topics(spark, data_dir)
    return adds, cols, tps


def searchable(state: DataFrame) -> DataFrame:
    return state.where("searchable").select("collection", "id", "embedding")


def materialised(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a run folder and read it back.

    The search engine reads its records twice (block sizes and blocks); reading a written
    table runs the add-log aggregation once and cuts the lineage for retries.
    """
    path = session.scratch_path(spark, job)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def topic_hits(spark: SparkSession, data_dir: str, k: int = TOPIC_K,
               metric: str = "l2sq") -> DataFrame:
    """The k nearest stored records of every usable topic, with the topic's collection."""
    adds, cols, tps = _inputs(spark, data_dir)
    recs = materialised(spark, searchable(collection_state(adds, cols)), "knn_records")
    q = tops.usable_topics(tps, cols)
    hits = knn(q, recs, k, metric)
    return hits.join(q.select("query_id", "collection"), "query_id")


# DuckDB: the k nearest searchable records of every usable topic by squared distance.
KNN_JOIN_SQL_TEMPLATE = "WITH " + STATE_CTE_SQL + """,
usable AS (
  SELECT t.query_id, t.collection, t.embedding FROM topics t
  JOIN collections c ON t.collection = c.collection
  WHERE t.embedding IS NOT NULL AND len(t.embedding) = c.dim),
scored AS (
  SELECT u.query_id, s.id, {distance} AS distance
  FROM usable u JOIN state s ON s.collection = u.collection AND s.searchable{extra}),
ranked AS (
  SELECT query_id, id, distance,
         row_number() OVER (PARTITION BY query_id ORDER BY distance, id) AS rank FROM scored)
SELECT query_id, CAST(rank AS INTEGER) AS rank, id, distance FROM ranked WHERE rank <= {k}
"""
_L2 = ("list_sum(list_transform(list_zip(u.embedding, s.embedding), "
       "lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) * "
       "(CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE))))")
_DOT = ("list_sum(list_transform(list_zip(u.embedding, s.embedding), "
        "lambda p: CAST(p[1] AS DOUBLE) * CAST(p[2] AS DOUBLE)))")


def _sq(side):
    return (f"list_sum(list_transform({side}.embedding, "
            "lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))")


KNN_JOIN_SQL = KNN_JOIN_SQL_TEMPLATE.format(distance=_L2, extra="", k=TOPIC_K)
KNN_JOIN_IP_SQL = KNN_JOIN_SQL_TEMPLATE.format(distance="1 - " + _DOT, extra="", k=TOPIC_K)
KNN_JOIN_COSINE_SQL = KNN_JOIN_SQL_TEMPLATE.format(
    distance=f"1 - {_DOT} / (sqrt({_sq('u')}) * sqrt({_sq('s')}))",
    extra=f" AND {_sq('u')} > 0 AND {_sq('s')} > 0", k=TOPIC_K)


def knn_join(spark: SparkSession, data_dir: str, k: int = TOPIC_K) -> DataFrame:
    """The k nearest records of every usable topic's collection by squared distance."""
    return topic_hits(spark, data_dir, k, "l2sq").select("query_id", "rank", "id", "distance")


def knn_join_cosine(spark: SparkSession, data_dir: str, k: int = TOPIC_K) -> DataFrame:
    """The k-nearest join by cosine distance; zero-norm vectors are left out."""
    return topic_hits(spark, data_dir, k, "cosine").select("query_id", "rank", "id", "distance")


def knn_join_ip(spark: SparkSession, data_dir: str, k: int = TOPIC_K) -> DataFrame:
    """The k-nearest join by inner-product distance, one minus the dot product."""
    return topic_hits(spark, data_dir, k, "ip").select("query_id", "rank", "id", "distance")


def knn_search(spark: SparkSession, data_dir: str, query_id: int | None = None,
               k: int = SEARCH_K) -> DataFrame:
    """The k nearest records to one topic's cached vector, with document and metadata.

    Without ``query_id`` the usable topic with the least id is searched.  An unusable
    topic gives no rows.
    """
    adds, cols, tps = _inputs(spark, data_dir)
    q = tops.usable_topics(tps, cols)
    if query_id is None:
        q = q.join(q.agg(F.min("query_id").alias("query_id")), "query_id")
    else:
        q = q.where(F.col("query_id") == query_id)
    # Only the topic's own collection is rebuilt from the log.
    names = [row["collection"] for row in q.select("collection").distinct().collect()]
    state = collection_state(adds.where(F.col("collection").isin(names)), cols)
    hits = knn(q, materialised(spark, searchable(state), "knn_records"), k)
    return (hits.join(q.select("query_id", "collection"), "query_id")
            .join(state.select("collection", "id", "document", "metadata"), ["collection", "id"])
            .select("rank", "id", "distance", "document", "metadata"))


KNN_SEARCH_SQL = KNN_JOIN_SQL_TEMPLATE.format(
    distance=_L2, extra="", k=SEARCH_K).replace(
    "WHERE t.embedding IS NOT NULL AND len(t.embedding) = c.dim)",
    "WHERE t.embedding IS NOT NULL AND len(t.embedding) = c.dim\n"
    "  ORDER BY t.query_id LIMIT 1)").replace(
    "SELECT query_id, CAST(rank AS INTEGER) AS rank, id, distance FROM ranked WHERE rank <= 5",
    "SELECT CAST(r.rank AS INTEGER) AS rank, r.id, r.distance, s.document, s.metadata\n"
    "FROM ranked r JOIN usable u ON r.query_id = u.query_id\n"
    "JOIN state s ON s.collection = u.collection AND s.id = r.id WHERE r.rank <= 5")


def result_keys(spark: SparkSession, data_dir: str, k: int = TOPIC_K) -> DataFrame:
    """Result key of every topic hit: record id, else rank, made unique within the topic."""
    adds, cols, _ = _inputs(spark, data_dir)
    hits = topic_hits(spark, data_dir, k)
    state = collection_state(adds, cols).select("collection", "id", "metadata")
    keyed = tops.result_keys(hits.join(state, ["collection", "id"]))
    return keyed.select("query_id", "rank", "result_key")


def subset_rows(spark: SparkSession, data_dir: str, k: int = TOPIC_K) -> DataFrame:
    adds, cols, tps = _inputs(spark, data_dir)
    state = collection_state(adds, cols).select("collection", "id", "metadata")
    return tops.subset_rows(tops.subset_places(topic_hits(spark, data_dir, k), state, tps), state)


def with_records(places: DataFrame, records: DataFrame) -> DataFrame:
    """The rows of ``places`` (see :func:`tops.subset_places`) with their records as JSON texts, dealt by collection and ``batch``.

    A batch holds some 32 topics of a collection. A record that many of them chose is encoded once and goes to the
    batch once, so that far less is shuffled than is written.
    """
    topics = places.select("collection", "query_id").distinct().groupBy("collection").count()
    batches = topics.select("collection", F.ceil(F.col("count") / TOPICS_TOGETHER).alias("_batches"))
    parts = batches.agg(F.coalesce(F.sum("_batches"), F.lit(1))).first()[0]
    chosen = (places.join(checked_broadcast(batches), "collection")
              .groupBy("collection", "id", F.pmod(F.xxhash64("query_id"), "_batches").alias("batch"))
              .agg(F.collect_list(F.struct("query_id", "rank", "result_key")).alias("_places")))
    texts = records.select("collection", "id", *restore_record("metadata")).select(
        "collection", "id", F.to_json(F.struct(*EXPORT_FIELDS)).alias("record"))
    return (chosen.join(texts, ["collection", "id"]).repartition(parts, "collection", "batch")
            .select("collection", "batch", "record", F.inline("_places")))


def export_places(places: DataFrame, records: DataFrame, base_dir: str, run: str) -> str:
    """Write the subsets that ``places`` lists like :func:`export_subsets`, with the contents of ``records``.

    A record is written again for each topic that chose it. So that large exports don't fill the disk, the objects of
    those with more than ``PLAIN_RECORDS`` records in all are gzip files.
    """
    path = f"{base_dir.rstrip('/')}/{run}"
    large = places.limit(PLAIN_RECORDS + 1).count() > PLAIN_RECORDS
    keyed_object_sink(with_records(places, records), path, ["query_id"], "result_key", "record", ["rank"],
                      dealt_by=["collection", "batch"], compression="gzip" if large else "none")
    return path


def export_subsets(rows: DataFrame, base_dir: str, run: str) -> str:
    """Write one keyed JSON object per topic under ``base_dir/run``; return that folder.

    Keys are result keys in rank order and values the nine-field records, without
    distances.  Each topic gets its own folder ``query_id=<id>``: names made from
    topic texts could be too long for a file system, or be shared.
    """
    path = f"{base_dir.rstrip('/')}/{run}"
    value = F.to_json(F.struct(*EXPORT_FIELDS))
    keyed_object_sink(rows.select("query_id", "rank", "result_key",
                                  value.alias("record")),
                      path, ["query_id"], "result_key", "record", ["rank"])
    return path


def read_manifest(spark: SparkSession, path: str, topics: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """List the subset files of an export run: topic, slug, record count and file path.

    Each record has a line of its own, and the brace that ends the object another. With ``rows``, those that the run
    exported, records are counted there, and the files are listed but not read again.
    """
    slugs = topics.select("query_id", query_slug("query_text").alias("query_slug"))
    if rows is None:
        files = (spark.read.schema("value string, query_id bigint").text(path, lineSep="\n")
                 .select("query_id", F.input_file_name().alias("path"), (F.col("value") != "}").alias("_record"))
                 .groupBy("query_id", "path").agg(F.count_if("_record").alias("n_records")))
    else:
        listed = spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary, query_id bigint")
        files = (listed.load(path).select("query_id", F.input_file_name().alias("path"))
                 .join(rows.groupBy("query_id").agg(F.count("*").alias("n_records")), "query_id"))
    return files.join(slugs, "query_id").select("query_id", "query_slug", "n_records", "path")


def topic_subset_export(spark: SparkSession, data_dir: str, k: int = TOPIC_K,
                        base_dir: str | None = None, run: str | None = None) -> DataFrame:
    """Select each topic's k nearest records and export them as rank-ordered keyed subsets.

    The records and what each subset holds of them are written once, apart; the JSON export
    and the returned rows both read from these.
    """
    base_dir = base_dir or session.store_path(spark, "subsets")
    run = run or session.run_id()
    adds, cols, tps = _inputs(spark, data_dir)
    records = materialised(spark, collection_state(adds, cols).select("collection", "id", "metadata"), "topic_subset_records")
    places = materialised(spark, tops.subset_places(topic_hits(spark, data_dir, k), records, tps), "topic_subset_places")
    export_places(places, records, base_dir, run)
    return tops.subset_rows(places, records).select(*tops.EXPORT_COLUMNS)


def subset_export_manifest(spark: SparkSession, data_dir: str, k: int = TOPIC_K,
                           base_dir: str | None = None, run: str | None = None) -> DataFrame:
    """Run a topic export and list the files it wrote, one per topic with hits."""
    base_dir = base_dir or session.store_path(spark, "subsets")
    run = run or session.run_id()
    rows = topic_subset_export(spark, data_dir, k, base_dir, run)
    return read_manifest(spark, f"{base_dir.rstrip('/')}/{run}", tables.topics(spark, data_dir), rows)


def subset_balance_report(spark: SparkSession, data_dir: str, k: int = TOPIC_K) -> DataFrame:
    """Each topic's subset by final decision and publication year, with each group's share of it."""
    groups = subset_rows(spark, data_dir, k).groupBy("query_id", F.lower(strip("final_decision")).alias("final_decision"),
                                                     strip("YEAR").alias("year")).agg(F.count("*").alias("n_records"))
    whole = F.sum("n_records").over(Window.partitionBy("query_id"))
    return groups.withColumn("share", F.col("n_records") / whole)


def subset_union(spark: SparkSession, data_dir: str, k: int = TOPIC_K) -> DataFrame:
    """The selected dataset: distinct records chosen by any topic, with topic count and best rank."""
    return tops.subset_union(topic_hits(spark, data_dir, k))


SUBSET_UNION_SQL = KNN_JOIN_SQL.replace(
    "SELECT query_id, CAST(rank AS INTEGER) AS rank, id, distance FROM ranked WHERE rank <= 3000",
    "SELECT u.collection, r.id, count(DISTINCT r.query_id) AS n_topics,\n"
    "       CAST(min(r.rank) AS INTEGER) AS best_rank, min(r.distance) AS min_distance\n"
    "FROM ranked r JOIN usable u ON r.query_id = u.query_id WHERE r.rank <= 3000\n"
    "GROUP BY u.collection, r.id")


def topic_overlap(spark: SparkSession, data_dir: str, k: int = TOPIC_K) -> DataFrame:
    """Overlap of the subsets of topics on the same collection: shared ids and Jaccard index.

    The hits feed three branches (pair counts, per-record fan-out, subset sizes), so they
    are written once and read back instead of being searched three times.
    """
    hits = materialised(spark, topic_hits(spark, data_dir, k), "overlap_hits")
    return tops.topic_overlap(hits)


TOPIC_OVERLAP_SQL = KNN_JOIN_SQL.replace(
    "SELECT query_id, CAST(rank AS INTEGER) AS rank, id, distance FROM ranked WHERE rank <= 3000",
    """, hits AS (
  SELECT r.query_id, u.collection, r.id FROM ranked r JOIN usable u ON r.query_id = u.query_id
  WHERE r.rank <= 3000),
sizes AS (SELECT query_id, count(*) AS n FROM hits GROUP BY query_id)
SELECT a.query_id AS query_id_a, b.query_id AS query_id_b, count(*) AS shared,
       count(*) / (sa.n + sb.n - count(*)) AS jaccard
FROM hits a JOIN hits b ON a.collection = b.collection AND a.id = b.id AND a.query_id < b.query_id
JOIN sizes sa ON sa.query_id = a.query_id JOIN sizes sb ON sb.query_id = b.query_id
GROUP BY a.query_id, b.query_id, sa.n, sb.n""")


def topic_requests_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection named by topics: requests, and why those not usable are not."""
    _, cols, tps = _inputs(spark, data_dir)
    return tops.topic_report(tps, cols)


TOPIC_REQUESTS_REPORT_SQL = """
SELECT t.collection, count(*) AS n_topics,
  count(*) FILTER (WHERE t.embedding IS NULL) AS n_no_vector,
  count(*) FILTER (WHERE t.embedding IS NOT NULL AND (c.dim IS NULL OR len(t.embedding) <> c.dim))
    AS n_wrong_dim,
  count(*) FILTER (WHERE regexp_replace(t.query_text, '^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+$', '', 'g') = '')
    AS n_blank_text,
  count(*) FILTER (WHERE t.embedding IS NOT NULL AND len(t.embedding) = c.dim) AS n_usable
FROM topics t LEFT JOIN collections c ON t.collection = c.collection GROUP BY t.collection
"""


def query_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """File-safe subset name of every topic and whether another topic shares it."""
    return tops.slugs(tables.topics(spark, data_dir))


def hashed_topic_search(spark: SparkSession, data_dir: str, k: int = TOPIC_K) -> DataFrame:
    """Search the offline-embedded QA records with each topic's text, embedded the same way.

    Topics with blank text are skipped; the verbatim text is embedded.
    """
    recs = materialised(spark, built_records(spark, data_dir).where(F.col("embed_status") == "ok")
                        .select(F.lit(0).alias("_c"), "doc_id", "embedding"), "hashed_records")
    tps = tables.topics(spark, data_dir)
    q = (tps.where(~is_blank("query_text"))
         .select(F.lit(0).alias("_c"), "query_id",
                 hashed_embedding("query_text").alias("embedding")))
    return knn(q, recs, k, "l2sq", keys=["_c"], rid="doc_id").select(
        "query_id", "rank", "doc_id", "distance")


def interactive_search(spark: SparkSession, data_dir: str, question: str = DEFAULT_QUESTION,
                       k: int = SEARCH_K) -> DataFrame:
    """Answer one typed question with its k nearest offline-embedded QA records."""
    recs = materialised(spark, built_records(spark, data_dir)
                        .where(F.col("embed_status") == "ok"), "hashed_records")
    q = (spark.createDataFrame([(0, question)], "query_id bigint, query_text string")
         .select(F.lit(0).alias("_c"), "query_id",
                 hashed_embedding("query_text").alias("embedding")))
    hits = knn(q, recs.select(F.lit(0).alias("_c"), F.col("doc_id").alias("id"), "embedding"),
               k, "l2sq", keys=["_c"])
    meta = encode_metadata("doc_id", {f: f for f in RECORD_FIELDS})
    docs = recs.select(F.col("doc_id").alias("id"), F.col("rag_text").alias("document"),
                       meta.alias("metadata"))
    return hits.join(docs, "id").select("rank", "id", "distance", "document", "metadata")


# Python's whitespace set as an RE2 class, for DuckDB.
_WS = (r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
       r"\x{202f}\x{205f}\x{3000}]")

QUERY_SLUGS_SQL = f"""
WITH s AS (
  SELECT query_id,
    left(regexp_replace(regexp_extract(query_text, '^{_WS}*([^\\s\\x0b\\x1c-\\x1f\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]+)', 1),
                        '[\\\\/*?:"<>|]', '', 'g'), 100) AS w
  FROM topics),
t AS (SELECT query_id, CASE WHEN coalesce(w, '') = '' THEN 'default_query' ELSE w END AS query_slug
      FROM s)
SELECT query_id, query_slug, count(*) OVER (PARTITION BY query_slug) > 1 AS shared FROM t
"""

RESULT_KEYS_SQL = KNN_JOIN_SQL.replace(
    "SELECT query_id, CAST(rank AS INTEGER) AS rank, id, distance FROM ranked WHERE rank <= 3000",
    """, hits AS (
  SELECT r.query_id, r.rank, CASE WHEN coalesce(s.metadata['id'], '') <> ''
         THEN s.metadata['id'] ELSE CAST(r.rank AS VARCHAR) END AS base
  FROM ranked r JOIN usable u ON r.query_id = u.query_id
  JOIN state s ON s.collection = u.collection AND s.id = r.id WHERE r.rank <= 3000),
numbered AS (
  SELECT query_id, rank, base,
         row_number() OVER (PARTITION BY query_id, base ORDER BY rank) - 1 AS n FROM hits)
SELECT query_id, CAST(rank AS INTEGER) AS rank,
       CASE WHEN n = 0 THEN base ELSE base || '_' || CAST(n AS VARCHAR) END AS result_key
FROM numbered""")


HASHED_TOPIC_SEARCH_SQL = hashed_search_sql(
    "SELECT query_id, query_text FROM topics WHERE regexp_replace(query_text, "
    "'^' || '" + _WS + "' || '+|' || '" + _WS + "' || '+$', '', 'g') <> ''",
    TOPIC_K, "SELECT query_id, rank, doc_id, distance FROM ranked WHERE rank <= {k}")

INTERACTIVE_SEARCH_SQL = hashed_search_sql(
    "SELECT 0 AS query_id, '" + DEFAULT_QUESTION.replace("'", "''") + "' AS query_text",
    SEARCH_K, """SELECT r.rank, r.doc_id AS id, r.distance, b.rag_text AS document,
  MAP {'id': b.doc_id, 'question': b.QUESTION, 'labels': """ + json_list_sql("b.LABELS") + """,
       'meshes': """ + json_list_sql("b.MESHES") + """, 'year': b.YEAR,
       'reasoning_required_pred': b.reasoning_required_pred,
       'reasoning_free_pred': b.reasoning_free_pred, 'final_decision': b.final_decision,
       'contexts': """ + json_list_sql("b.CONTEXTS") + """, 'long_answer': b.LONG_ANSWER} AS metadata
FROM ranked r JOIN built b ON b.doc_id = r.doc_id WHERE r.rank <= {k}""")


def _topic_subset_export_sql() -> str:
    slug_word = ("left(regexp_replace(regexp_extract(t.query_text, '^" + _WS + "*([^\\s\\x0b"
                 "\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}"
                 "\\x{202f}\\x{205f}\\x{3000}]+)', 1), '[\\\\/*?:\"<>|]', '', 'g'), 100)")
    return KNN_JOIN_SQL.replace(
        "SELECT query_id, CAST(rank AS INTEGER) AS rank, id, distance FROM ranked WHERE rank <= 3000",
        """, hits AS (
  SELECT r.query_id, r.rank, s.metadata,
         CASE WHEN coalesce(s.metadata['id'], '') <> '' THEN s.metadata['id']
              ELSE CAST(r.rank AS VARCHAR) END AS base
  FROM ranked r JOIN usable u ON r.query_id = u.query_id
  JOIN state s ON s.collection = u.collection AND s.id = r.id WHERE r.rank <= 3000),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY query_id, base ORDER BY rank) - 1 AS n FROM hits),
slugs AS (
  SELECT t.query_id, CASE WHEN coalesce(""" + slug_word + """, '') = '' THEN 'default_query'
         ELSE """ + slug_word + """ END AS query_slug FROM topics t)
SELECT h.query_id, sl.query_slug, CAST(h.rank AS INTEGER) AS rank,
  CASE WHEN h.n = 0 THEN h.base ELSE h.base || '_' || CAST(h.n AS VARCHAR) END AS result_key,
  coalesce(h.metadata['question'], '') AS QUESTION,
  """ + decode_list_sql("h.metadata['contexts']", "contexts") + """ AS CONTEXTS,
  """ + decode_list_sql("h.metadata['labels']", "labels") + """ AS LABELS,
  """ + decode_list_sql("h.metadata['meshes']", "meshes") + """ AS MESHES,
  coalesce(h.metadata['year'], '') AS YEAR,
  coalesce(h.metadata['reasoning_required_pred'], '') AS reasoning_required_pred,
  coalesce(h.metadata['reasoning_free_pred'], '') AS reasoning_free_pred,
  coalesce(h.metadata['final_decision'], '') AS final_decision,
  coalesce(h.metadata['long_answer'], '') AS LONG_ANSWER
FROM numbered h JOIN slugs sl ON sl.query_id = h.query_id""")


TOPIC_SUBSET_EXPORT_SQL = _topic_subset_export_sql()
