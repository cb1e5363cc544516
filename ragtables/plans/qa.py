"""Jobs over uploaded keyed QA JSON: validation, conforming, embedding and indexing."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ragtables import session
from ragtables.functions.hashing import DIM, MODEL_NAME, hashed_embedding
from ragtables.functions.qa import RECORD_FIELDS, encode_metadata
from ragtables.functions.text import strip
from ragtables.operators import embed as emb
from ragtables.operators import qa as ops
from ragtables.operators.collection import collection_state as build_state
from ragtables.operators.store import CollectionStore
from ragtables.operators.vector_table import VectorTable, embed_once
from ragtables.plans.addlog import STATE_CTE_SQL
from ragtables.sinks.json_sinks import keyed_object_sink, sized_json_sink
from ragtables.sources import tables
from ragtables.sources.keyed_json import file_summary

OFFLINE_COLLECTION = "qa_offline"
#: Records that one task of a keyed export writes.
PART_RECORDS = 50_000
EMBED_URL_CONF = "spark.ragtables.embed.url"
EMBED_MODEL_CONF = "spark.ragtables.embed.model"


def qa_files_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload: a JSON object whose values are records or null.

    Invalid files' names and reasons go to the ``quarantine/qa_files`` table.
    """
    summary = file_summary(tables.qa_files(spark, data_dir))
    out = summary.select("file_name", "valid", "n_keys", "n_null", "n_duplicate_keys",
                         "n_records", "reason")
    (out.where(~F.col("valid")).select("file_name", "reason").write.mode("overwrite")
     .parquet(session.store_path(spark, "quarantine", "qa_files")))
    return out


def qa_records_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document key per file; null records skipped, last repeat kept."""
    recs = ops.unpivot(tables.qa_files(spark, data_dir))
    return recs.select("file_name", "doc_id", "n_fields", "duplicated")


def qa_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed nine-field record per doc_id; the latest upload wins."""
    return ops.conform(tables.qa_files(spark, data_dir)).select(*ops.CONFORMED_COLUMNS)


def qa_rag_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieval text of every conformed record in both styles, and whether it can be embedded."""
    df = ops.with_rag_text(ops.conform(tables.qa_files(spark, data_dir)))
    return df.select("doc_id", "rag_text", "rag_text_compact", "embeddable")


def qa_embed_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline 64-dimension hashed embedding of every embeddable record's stripped text."""
    df = ops.with_rag_text(ops.conform(tables.qa_files(spark, data_dir)))
    return (df.where("embeddable")
            .select("doc_id", hashed_embedding(strip("rag_text"), DIM).alias("embedding")))


def model_transport(spark: SparkSession):
    """A factory of the embedding client named by the session.

    ``spark.ragtables.embed.url`` names the service endpoint and ``spark.ragtables.embed.model``
    the model. Without a URL this fails: other vectors must not pass for the model's.
    """
    url = spark.conf.get(EMBED_URL_CONF, None)
    model = spark.conf.get(EMBED_MODEL_CONF, MODEL_NAME)
    if not url:
        raise ValueError(f"set {EMBED_URL_CONF} to the embedding service's address")
    return lambda: emb.HttpEmbedder(url, model)


def qa_embed_model(spark: SparkSession, data_dir: str, make_transport=None) -> DataFrame:
    """Embed every conformed record through the model service, batched, with retry.

    ``make_transport`` makes the client on each executor; by default the session names the service.
    """
    make_transport = make_transport or model_transport(spark)
    df = ops.with_rag_text(ops.conform(tables.qa_files(spark, data_dir)))
    return emb.embed_text(df, "rag_text", "doc_id", make_transport, role="document")


def qa_embed_stored(spark: SparkSession, data_dir: str, make_transport=None, model: str | None = None,
                    dim: int = DIM) -> DataFrame:
    """Embed every conformed record, asking the model service only for texts it hasn't answered yet.

    The answers of all runs are kept in the store's ``vectors`` table.
    """
    make_transport = make_transport or model_transport(spark)
    model = model or spark.conf.get(EMBED_MODEL_CONF, MODEL_NAME)
    path = session.scratch_path(spark, "qa_embed_stored")
    ops.with_rag_text(ops.conform(tables.qa_files(spark, data_dir))).select("doc_id", "rag_text").write.parquet(path)
    vectors = VectorTable(spark, session.store_path(spark, "vectors"), model, dim)
    return embed_once(spark.read.parquet(path), "rag_text", "doc_id", make_transport, vectors)


@dataclass
class BuildResult:
    records: DataFrame
    report: DataFrame
    added: DataFrame
    copy_path: str


def service_records(spark: SparkSession, files: DataFrame, make_transport, dim: int,
                    work_path: str, vectors: VectorTable | None = None, **embed_options) -> DataFrame:
    """Built records whose vectors come from a model service instead of the hashed embedder.

    Conformed records are written once, embedded in batches with retry, and joined back
    by doc_id.  A vector whose length is not ``dim`` counts as ``failed``.  With the table
    ``vectors``, only texts that it lacks are sent, and their vectors are added to it.
    """
    conformed_path = f"{work_path}/conformed"
    ops.with_rag_text(ops.conform(files)).write.mode("overwrite").parquet(conformed_path)
    conformed = spark.read.parquet(conformed_path)
    embed = emb.embed_text if vectors is None else partial(embed_once, vectors=vectors)
    embedded = embed(conformed, "rag_text", "doc_id", make_transport, role="document", **embed_options)
    wrong = (F.col("embed_status") == "ok") & (F.size("embedding") != dim)
    embedded = embedded.select(
        "doc_id",
        F.when(wrong, F.array().cast("array<float>")).otherwise(F.col("embedding"))
        .alias("embedding"),
        F.when(wrong, F.lit("failed")).otherwise(F.col("embed_status")).alias("embed_status"))
    return (conformed.join(embedded, "doc_id")
            .select(*ops.BUILT_COLUMNS, "collection", "source_file"))


def run_index_build(spark: SparkSession, files: DataFrame, store: CollectionStore,
                    collection: str, copy_path: str, quarantine_path: str,
                    work_path: str, report_path: str | None = None, make_transport=None,
                    model: str = MODEL_NAME, dim: int = DIM, vectors_path: str | None = None,
                    **embed_options) -> BuildResult:
    """Index uploaded QA files into ``collection`` and keep an embedded JSON copy.

    Invalid files are quarantined; records are conformed (latest upload wins), given
    retrieval text and embedded once into ``work_path``, from which every sink reads.
    The collection is created with the hashed model's tag if absent (a tag mismatch
    raises), and only ``ok`` records whose id it lacks are appended.  The JSON copy is
    rewritten whole, at most 1,000 rows per file.  The counts of read, embedded,
    too-short and failed records are written to ``report_path`` (default: the work
    folder's ``report``).  With ``make_transport`` the vectors come from that model
    service (see ``operators.embed.embed_text``) and the collection is tagged with
    ``model`` and ``dim``; with ``vectors_path`` it is only asked for texts whose vectors
    that table lacks (see ``operators.vector_table``).  A collection of another model fails
    before anything is embedded.
    """
    store.ensure(collection, model, dim)
    summary = file_summary(files)
    (summary.where(~F.col("is_object")).select("file_name", F.lit("invalid_json").alias("reason"))
     .write.mode("overwrite").parquet(quarantine_path))
    if make_transport is None:
        built = ops.build_records(files)
    else:
        vectors = None if vectors_path is None else VectorTable(spark, vectors_path, model, dim)
        built = service_records(spark, files, make_transport, dim, work_path, vectors, **embed_options)
    built.write.mode("overwrite").parquet(f"{work_path}/records")
    records = spark.read.parquet(f"{work_path}/records")
    added = store.append(ops.collection_rows(records, collection), f"{work_path}/added")
    sized_json_sink(records.select(*ops.BUILT_COLUMNS), copy_path, 1000)
    report_path = report_path or f"{work_path}/report"
    (ops.ingest_report(summary, records).withColumn("collection", F.lit(collection))
     .withColumn("built_at", F.current_timestamp())
     .write.mode("overwrite").parquet(report_path))
    return BuildResult(records.select(*ops.BUILT_COLUMNS),
                       spark.read.parquet(report_path).drop("collection", "built_at"),
                       added, copy_path)


def index_build(spark: SparkSession, data_dir: str, collection: str = OFFLINE_COLLECTION,
                store_root: str | None = None) -> BuildResult:
    store = CollectionStore(spark, store_root or session.store_path(spark, "collections"))
    return run_index_build(
        spark, tables.qa_files(spark, data_dir), store, collection,
        copy_path=session.store_path(spark, "embedded_copy", collection),
        quarantine_path=session.store_path(spark, "quarantine", "qa_index_build"),
        work_path=session.scratch_path(spark, "qa_index_build"),
        report_path=session.store_path(spark, "reports", "qa_index_build", session.run_id()))


def qa_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the offline collection from the uploads; returns every built record."""
    return index_build(spark, data_dir).records


def built_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records an index build produces, without writing anything."""
    return ops.build_records(tables.qa_files(spark, data_dir))


def embed_status_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept and rejected built records; rejected ones carry their reason."""
    return ops.status_split(built_records(spark, data_dir))


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files read and invalid, and records built, embedded, too short or failed."""
    files = tables.qa_files(spark, data_dir)
    return ops.ingest_report(file_summary(files), ops.build_records(files))


COPY_SCHEMA = ("doc_id string, QUESTION string, CONTEXTS array<string>, LONG_ANSWER string, "
               "LABELS array<string>, MESHES array<string>, YEAR string, "
               "reasoning_required_pred string, reasoning_free_pred string, "
               "final_decision string, rag_text string, embedding array<float>, "
               "embed_status string")


def embedded_copy_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the embedded records as JSON Lines (at most 1,000 rows a file); read them back."""
    path = session.store_path(spark, "embedded_copy", "records")
    sized_json_sink(built_records(spark, data_dir).select(*ops.BUILT_COLUMNS), path, 1000)
    return spark.read.schema(COPY_SCHEMA).json(path)


def keyed_shard(shards: int) -> Column:
    """The shard of a record in a keyed export."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")


def keyed_export(records: DataFrame, path: str, shards: int = 1, parts: int = 1) -> None:
    """Write ``ok`` records as ``shards`` JSON objects {doc_id: record} under ``path``.

    A record is placed in shard ``pmod(xxhash64(doc_id), shards)``; it repeats its
    doc_id and holds the nine fields, retrieval text and vector.  With several ``parts``,
    so many tasks write, and the files of a shard, one after the other, are its object.
    """
    ok = records.where(F.col("embed_status") == "ok")
    value = F.to_json(F.struct("doc_id", *RECORD_FIELDS, "rag_text", "embedding"))
    keyed_object_sink(ok.select(keyed_shard(shards).alias("shard"), "doc_id", value.alias("record")),
                      path, ["shard"], "doc_id", "record", ["doc_id"], parts)


def read_keyed_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyed export back: one row per record key with the shard holding it."""
    lines = spark.read.schema("value string, shard int").text(path).where("value <> '}'")
    entry = F.concat(F.lit("{"), F.regexp_replace("value", r"^(\{|, )", ""), F.lit("}"))
    return lines.select(F.explode(F.map_keys(F.from_json(entry, "map<string,string>"))).alias("doc_id"), "shard")


def keyed_json_export(spark: SparkSession, data_dir: str, shards: int = 1) -> DataFrame:
    """Export the kept records as ``shards`` keyed JSON objects; list where each landed.

    Every ``PART_RECORDS`` records add a task and a numbered part file (see ``keyed_export``).
    """
    work = session.scratch_path(spark, "keyed_json")
    built_records(spark, data_dir).where(F.col("embed_status") == "ok").write.parquet(work)
    records = spark.read.parquet(work)
    keyed_export(records, session.store_path(spark, "exports", "keyed_json"), shards,
                 max(1, -(-records.count() // PART_RECORDS)))
    return records.select("doc_id", keyed_shard(shards).alias("shard"))


def metadata_encode(spark: SparkSession, data_dir: str, strip_scalars: bool = False) -> DataFrame:
    """The ten-key string metadata map of every ``ok`` record, lists as JSON text."""
    recs = built_records(spark, data_dir).where(F.col("embed_status") == "ok")
    meta = encode_metadata("doc_id", {f: f for f in RECORD_FIELDS}, strip_scalars)
    return recs.select("doc_id", meta.alias("metadata"))


def qa_upload_vs_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell uploaded records apart as new, unchanged or changed against their collection."""
    up = ops.with_rag_text(ops.conform(tables.qa_files(spark, data_dir)))
    state = build_state(tables.index_adds(spark, data_dir), tables.collections(spark, data_dir))
    st = state.select("collection", F.col("id").alias("doc_id"), "document")
    status = (F.when(F.col("document").isNull(), "new")
              .when(F.col("document") == F.col("rag_text"), "same").otherwise("changed"))
    return (up.select("collection", "doc_id", "rag_text")
            .join(st, ["collection", "doc_id"], "left")
            .select("collection", "doc_id", status.alias("status")))


# ---------------------------------------------------------------------------------------
# DuckDB statements of the QA jobs.  Keyed files are read with json_each, which keeps
# repeated keys in file order; text fields take JSON numbers as their text.

_WS = (r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
       r"\x{202f}\x{205f}\x{3000}]")


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


_TEXT_FIELDS = ("QUESTION", "LONG_ANSWER", "YEAR", "reasoning_required_pred",
                "reasoning_free_pred", "final_decision")
_LIST_FIELDS = ("CONTEXTS", "LABELS", "MESHES")


def _text_sql(f: str) -> str:
    return f"coalesce(json_extract_string(value, '$.{f}'), '') AS {f}"


def _list_sql(f: str) -> str:
    return (f"coalesce(CASE WHEN json_type(value, '$.{f}') = 'ARRAY' THEN "
            f"from_json(json_extract(value, '$.{f}'), '[\"VARCHAR\"]') END, "
            f"CAST([] AS VARCHAR[])) AS {f}")


_ENTRIES_CTE = """
objects AS (
  SELECT file_name, collection, uploaded_at, content FROM qa_files
  WHERE CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' ELSE false END),
entries AS (
  SELECT o.file_name, o.collection, o.uploaded_at, e.key AS doc_id, e.value, e.type, e.id AS pos
  FROM objects o, json_each(o.content) e),
lasts AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, doc_id ORDER BY pos DESC) AS rn,
         count(*) OVER (PARTITION BY file_name, doc_id) AS n_same
  FROM entries),
records AS (SELECT * FROM lasts WHERE rn = 1 AND type = 'OBJECT')"""

QA_RECORDS_UNPIVOT_SQL = "WITH " + _ENTRIES_CTE + """
SELECT file_name, doc_id, CAST(len(json_keys(value)) AS INTEGER) AS n_fields,
       n_same > 1 AS duplicated
FROM records
"""

_CONFORM_CTE = _ENTRIES_CTE + """,
winners AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY uploaded_at DESC, file_name DESC) AS w
  FROM records),
conformed AS (
  SELECT doc_id, file_name AS source_file, collection,
         """ + ",\n         ".join(
    [_text_sql("QUESTION"), _list_sql("CONTEXTS"), _text_sql("LONG_ANSWER"),
     _list_sql("LABELS"), _list_sql("MESHES"), _text_sql("YEAR"),
     _text_sql("reasoning_required_pred"), _text_sql("reasoning_free_pred"),
     _text_sql("final_decision")]) + """
  FROM winners WHERE w = 1),
rag AS (
  SELECT *,
    QUESTION || chr(10) || coalesce(list_aggregate(CONTEXTS, 'string_agg', chr(10)), '')
      || chr(10) || LONG_ANSWER AS rag_text,
    """ + _strip("array_to_string(list_filter(list_concat([QUESTION], CONTEXTS, [LONG_ANSWER]), "
                 "lambda x: x IS NOT NULL), chr(10))") + """ AS rag_text_compact
  FROM conformed),
embeddable AS (
  SELECT *, length(""" + _strip("rag_text") + """) >= 5 AS embeddable FROM rag)"""

QA_CONFORM_SQL = "WITH " + _CONFORM_CTE + """
SELECT doc_id, source_file, QUESTION, CONTEXTS, LONG_ANSWER, LABELS, MESHES, YEAR,
       reasoning_required_pred, reasoning_free_pred, final_decision FROM conformed
"""

QA_RAG_TEXT_SQL = ("WITH " + _CONFORM_CTE +
                   " SELECT doc_id, rag_text, rag_text_compact, embeddable FROM embeddable")


def _hashed_cte(name: str, source: str, id_col: str, text: str) -> str:
    """Offline hashed vectors of ``text`` for the rows of ``source``, as CTE ``name``.

    U+0130 lower-cases to 'i' plus U+0307 (full case mapping, as Spark and Python do);
    DuckDB's own ``lower`` maps it to 'i', so it is replaced first.
    """
    return f"""
{name}_tokens AS (
  SELECT {id_col} AS _id, tok FROM {source},
  unnest(list_filter(regexp_split_to_array(
    lower(replace({text}, chr(304), 'i' || chr(775))), '{_WS}+'), lambda x: x <> ''))
    AS u(tok)),
{name}_hashes AS (
  SELECT _id, CAST(('0x' || substr(md5(tok), 1, 8)) AS BIGINT) AS h FROM {name}_tokens),
{name}_slots AS (
  SELECT _id, h % 64 AS slot, sum(CASE WHEN (h // 64) % 2 = 0 THEN 1 ELSE -1 END) AS c
  FROM {name}_hashes GROUP BY _id, slot),
{name}_maps AS (
  SELECT _id, map_from_entries(list((slot, c))) AS m, sqrt(sum(c * c)) AS norm
  FROM {name}_slots GROUP BY _id),
{name} AS (
  SELECT s.{id_col} AS _id, list_transform(range(64), lambda i:
      CAST(CASE WHEN coalesce(v.norm, 0) = 0 THEN 0.0
                ELSE coalesce(v.m[i], 0) / v.norm END AS FLOAT)) AS embedding
  FROM {source} s LEFT JOIN {name}_maps v ON v._id = s.{id_col})"""


_BUILT_CTE = _CONFORM_CTE + ",\n" + "ok_text AS (SELECT doc_id, " + _strip("rag_text") + \
    " AS t FROM embeddable WHERE embeddable)," + \
    _hashed_cte("vectors", "ok_text", "doc_id", "t") + """,
built AS (
  SELECT e.doc_id, e.QUESTION, e.CONTEXTS, e.LONG_ANSWER, e.LABELS, e.MESHES, e.YEAR,
         e.reasoning_required_pred, e.reasoning_free_pred, e.final_decision, e.rag_text,
         coalesce(v.embedding, CAST([] AS FLOAT[])) AS embedding,
         CASE WHEN e.embeddable THEN 'ok' ELSE 'too_short' END AS embed_status
  FROM embeddable e LEFT JOIN vectors v ON v._id = e.doc_id)"""

QA_EMBED_STORED_SQL = "WITH " + _BUILT_CTE + " SELECT doc_id, embedding, embed_status FROM built"
QA_EMBED_HASHED_SQL = ("WITH " + _BUILT_CTE +
                       " SELECT doc_id, embedding FROM built WHERE embed_status = 'ok'")
QA_INDEX_BUILD_SQL = "WITH " + _BUILT_CTE + " SELECT * FROM built"
EMBEDDED_COPY_WRITE_SQL = QA_INDEX_BUILD_SQL
EMBED_STATUS_SPLIT_SQL = ("WITH " + _BUILT_CTE + """
SELECT doc_id, embed_status = 'ok' AND len(embedding) > 0 AS kept,
       CASE WHEN embed_status = 'ok' AND len(embedding) > 0 THEN NULL ELSE embed_status END AS reason
FROM built""")


def json_list_sql(f: str) -> str:
    return ("'[' || coalesce(array_to_string(list_transform(" + f +
            ", lambda x: to_json(x)::VARCHAR), ', '), '') || ']'")


METADATA_ENCODE_SQL = "WITH " + _BUILT_CTE + """
SELECT doc_id, MAP {'id': doc_id, 'question': QUESTION, 'labels': """ + json_list_sql("LABELS") + """,
  'meshes': """ + json_list_sql("MESHES") + """, 'year': YEAR,
  'reasoning_required_pred': reasoning_required_pred, 'reasoning_free_pred': reasoning_free_pred,
  'final_decision': final_decision, 'contexts': """ + json_list_sql("CONTEXTS") + """,
  'long_answer': LONG_ANSWER} AS metadata
FROM built WHERE embed_status = 'ok'
"""

INGEST_REPORT_SQL = "WITH " + _BUILT_CTE + """
SELECT (SELECT count(*) FROM qa_files) AS files_read,
       (SELECT count(*) FROM qa_files) - (SELECT count(*) FROM objects) AS files_invalid,
       count(*) AS total, count(*) FILTER (WHERE embed_status = 'ok') AS embedded,
       count(*) FILTER (WHERE embed_status = 'too_short') AS too_short,
       count(*) FILTER (WHERE embed_status = 'failed') AS failed
FROM built
"""

QA_FILES_QUARANTINE_SQL = """
WITH f AS (
  SELECT file_name, content,
         CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' ELSE false END AS is_obj
  FROM qa_files),
e AS (
  SELECT f.file_name, x.key, x.type, x.id AS pos FROM f, json_each(f.content) x WHERE f.is_obj),
stats AS (
  SELECT file_name, bool_and(type IN ('OBJECT', 'NULL')) AS values_ok, count(*) AS n_keys,
         count(*) FILTER (WHERE type = 'NULL') AS n_null,
         count(*) - count(DISTINCT key) AS n_duplicate_keys FROM e GROUP BY file_name),
lasts AS (
  SELECT file_name, key, type,
         row_number() OVER (PARTITION BY file_name, key ORDER BY pos DESC) AS rn FROM e),
recs AS (
  SELECT file_name, count(*) FILTER (WHERE type = 'OBJECT') AS n_records FROM lasts
  WHERE rn = 1 GROUP BY file_name),
v AS (
  SELECT f.file_name, f.is_obj AND coalesce(s.values_ok, true) AS valid, s.n_keys, s.n_null,
         s.n_duplicate_keys, r.n_records
  FROM f LEFT JOIN stats s ON s.file_name = f.file_name
  LEFT JOIN recs r ON r.file_name = f.file_name)
SELECT file_name, valid,
       CASE WHEN valid THEN coalesce(n_keys, 0) END AS n_keys,
       CASE WHEN valid THEN coalesce(n_null, 0) END AS n_null,
       CASE WHEN valid THEN coalesce(n_duplicate_keys, 0) END AS n_duplicate_keys,
       CASE WHEN valid THEN coalesce(n_records, 0) END AS n_records,
       CASE WHEN valid THEN NULL ELSE 'invalid_json' END AS reason
FROM v
"""

KEYED_JSON_EXPORT_SQL = ("WITH " + _BUILT_CTE +
                         " SELECT doc_id, 0 AS shard FROM built WHERE embed_status = 'ok'")


def _upload_vs_index_sql() -> str:
    return "WITH " + STATE_CTE_SQL + ", " + _CONFORM_CTE + """
SELECT r.collection, r.doc_id,
       CASE WHEN s.id IS NULL THEN 'new' WHEN s.document = r.rag_text THEN 'same'
            ELSE 'changed' END AS status
FROM rag r LEFT JOIN state s ON s.collection = r.collection AND s.id = r.doc_id
"""


QA_UPLOAD_VS_INDEX_SQL = _upload_vs_index_sql()


def hashed_search_sql(query_source: str, k: int, final: str) -> str:
    """Search of the offline-embedded records with hashed query vectors.

    ``query_source`` is a CTE body with (query_id, query_text); ``final`` selects from
    ``ranked`` (query_id, rank, doc_id, distance).
    """
    return ("WITH " + _BUILT_CTE + ",\nq AS (" + query_source + ")," +
            _hashed_cte("qvec", "q", "query_id", "query_text") + f""",
scored AS (
  SELECT v._id AS query_id, b.doc_id,
         list_sum(list_transform(list_zip(v.embedding, b.embedding), lambda p:
           (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) *
           (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)))) AS distance
  FROM qvec v JOIN built b ON b.embed_status = 'ok'),
ranked AS (
  SELECT query_id, doc_id, distance,
         CAST(row_number() OVER (PARTITION BY query_id ORDER BY distance, doc_id) AS INTEGER)
           AS rank
  FROM scored)
""" + final.replace("{k}", str(k)))

QA_INDEX_RESUME_SQL = METADATA_ENCODE_SQL.replace(
    "SELECT doc_id, MAP {", "SELECT doc_id AS id, rag_text AS document, embedding, MAP {")
QA_INDEX_STREAM_SQL = ("WITH " + _BUILT_CTE +
                       " SELECT doc_id AS id, embedding FROM built WHERE embed_status = 'ok'")
