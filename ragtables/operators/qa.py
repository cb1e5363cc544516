"""QA uploads to conformed, embedded records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragtables.functions import qa as qf
from ragtables.functions.hashing import hashed_embedding
from ragtables.functions.text import strip
from ragtables.sources.keyed_json import keyed_records

CONFORMED_COLUMNS = ("doc_id", "source_file") + qf.RECORD_FIELDS
BUILT_COLUMNS = ("doc_id",) + qf.RECORD_FIELDS + ("rag_text", "embedding", "embed_status")


def unpivot(files: DataFrame) -> DataFrame:
    """One row per (file, doc_id) of every JSON-object file, with its field count.

    Repeated keys keep their last value and null records give no row.
    """
    recs = keyed_records(files)
    return recs.withColumn("n_fields",
                           F.size(F.from_json("raw", "map<string,string>")).cast("int"))


def conform(files: DataFrame) -> DataFrame:
    """One typed nine-field record per doc_id; the latest upload wins.

    The winner is the record from the file with the greatest (uploaded_at, file_name).
    ``max_by`` aggregates map-side first, so re-uploads shrink before the shuffle.
    Text fields default to '', lists to []; the winning file's name and collection are
    kept as ``source_file`` and ``collection``.
    """
    recs = keyed_records(files.select("file_name", "collection", "uploaded_at", "content"))
    win = (recs.groupBy("doc_id")
           .agg(F.max_by(F.struct(F.col("file_name").alias("source_file"), "collection", "raw"),
                         F.struct("uploaded_at", "file_name")).alias("w")))
    parsed = win.select("doc_id", "w.source_file", "w.collection",
                        qf.parse_record("w.raw").alias("r"))
    return parsed.select("doc_id", "source_file", "collection", *qf.conformed_fields("r"))


def with_rag_text(conformed: DataFrame) -> DataFrame:
    """Add ``rag_text`` (not stripped), ``rag_text_compact`` and ``embeddable``."""
    rag = qf.rag_text("QUESTION", "CONTEXTS", "LONG_ANSWER")
    return (conformed.withColumn("rag_text", rag)
            .withColumn("rag_text_compact",
                        qf.rag_text_compact("QUESTION", "CONTEXTS", "LONG_ANSWER"))
            .withColumn("embeddable", qf.embeddable(F.col("rag_text"))))


def embed_offline(df: DataFrame, text: str = "rag_text") -> DataFrame:
    """Embed the stripped text of embeddable rows with the offline hashed embedder.

    Rows under five characters get ``[]`` and status ``too_short``; the offline embedder
    never fails, so every other row is ``ok``.
    """
    ok = qf.embeddable(F.col(text))
    return (df.withColumn("embedding", F.when(ok, hashed_embedding(strip(text)))
                          .otherwise(F.array().cast("array<float>")))
            .withColumn("embed_status", F.when(ok, "ok").otherwise("too_short")))


def build_records(files: DataFrame) -> DataFrame:
    """Conformed records with retrieval text, vector and embed status, one per doc_id."""
    conformed = conform(files)
    rag = conformed.withColumn("rag_text", qf.rag_text("QUESTION", "CONTEXTS", "LONG_ANSWER"))
    return embed_offline(rag).select(*BUILT_COLUMNS, "collection", "source_file")


def metadata_of(built: DataFrame, strip_scalars: bool = False) -> F.Column:
    return qf.encode_metadata("doc_id", {f: f for f in qf.RECORD_FIELDS}, strip_scalars)


def collection_rows(built: DataFrame, name: str) -> DataFrame:
    """The ``ok`` records as rows of collection ``name``: id, rag_text, vector, metadata."""
    return (built.where(F.col("embed_status") == "ok")
            .select(F.lit(name).alias("collection"), F.col("doc_id").alias("id"),
                    F.col("rag_text").alias("document"), "embedding",
                    metadata_of(built).alias("metadata"),
                    F.current_timestamp().alias("added_at"),
                    (F.size("embedding") > 0).alias("searchable")))


def status_split(built: DataFrame) -> DataFrame:
    """Kept rows have status ``ok`` and a non-empty vector; others keep their reason."""
    kept = (F.col("embed_status") == "ok") & (F.size("embedding") > 0)
    return built.select("doc_id", kept.alias("kept"),
                        F.when(~kept, F.col("embed_status")).alias("reason"))


def keep_embedded(built: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split built records into kept rows and rejected rows carrying their ``reason``."""
    kept = (F.col("embed_status") == "ok") & (F.size("embedding") > 0)
    return (built.where(kept),
            built.where(~kept).withColumn("reason", F.col("embed_status")))


def ingest_report(summary: DataFrame, built: DataFrame) -> DataFrame:
    """One row: files read and invalid, records built and their outcomes.

    Both inputs are reduced by one global aggregation over their union, so no join is
    needed and each side is aggregated map-side.
    """
    zero = F.lit(0)
    files = summary.select(F.lit(1).alias("files_read"),
                           (~F.col("is_object")).cast("int").alias("files_invalid"),
                           *[zero.alias(c) for c in ("total", "embedded", "too_short", "failed")])
    st = F.col("embed_status")
    recs = built.select(zero.alias("files_read"), zero.alias("files_invalid"),
                        F.lit(1).alias("total"), (st == "ok").cast("int").alias("embedded"),
                        (st == "too_short").cast("int").alias("too_short"),
                        (st == "failed").cast("int").alias("failed"))
    cols = ("files_read", "files_invalid", "total", "embedded", "too_short", "failed")
    return files.unionByName(recs).agg(
        *[F.coalesce(F.sum(c), zero).cast("bigint").alias(c) for c in cols])
