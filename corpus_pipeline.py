"""Prepare a document corpus for training: from raw documents to balanced shards.

``STAGES`` lists the steps. Each takes (spark, docs, data_dir) and returns a DataFrame; all but the last
return the columns of ``docs``. :func:`run` applies them to the table ``documents`` of a folder, and saves each
step's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ragtables.llm import languages, phrase_index, shards, simhash, source_mix
from ragtables.llm.tables import saved
from ragtables.sources.tables import read_table

#: A text is in no language if none makes up this share of its words.
LEAST_LANGUAGE = 0.35


def document_key() -> Column:
    """Tells documents apart where doc_ids are null or repeat: a 64-bit hash of doc_id and text."""
    return F.xxhash64("doc_id", "text")


def in_a_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text or letters, and those in no one language.

    The model learns from the documents that have ``lang``; without any, all documents are dropped.
    """
    told = languages.language(F.col("text"), languages.learn(docs))
    keep = (told["lang_pred"] != languages.UNKNOWN) & (told["score"] >= LEAST_LANGUAGE)
    return docs.where(keep)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group, once if its row repeats.

    Null is the smallest doc_id. Different texts under one doc_id are documents of their own.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    groups = saved(simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle=3, radius=2), "near_duplicates")
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct().toDF("copy")
    kept = docs.join(copies, key == copies["copy"], "left_anti")
    repeated = groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id").toDF("copy")
    if repeated.isEmpty():
        return kept
    return (kept.join(repeated, key == repeated["copy"], "left_anti")
            .union(kept.join(repeated, key == repeated["copy"], "left_semi").dropDuplicates(["doc_id", "text"])))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item, or a whole shorter item."""
    found = phrase_index.contamination(docs.select(document_key().alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    leaks = found.where("contaminated").select("doc_id").distinct().toDF("leak")
    return docs.join(leaks, document_key() == leaks["leak"], "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights: a document's row comes as often as the mix reaches its start.

    So documents of scarce sources can repeat, up to three times, and some of plentiful sources drop out.
    """
    times = source_mix.repeats(docs.select(document_key().alias("doc_id"), "text", "source")).toDF("key", "times")
    rows = docs.select(document_key().alias("key"), F.struct("*").alias("doc")).join(times, "key")
    return rows.select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")


def in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The shard and slot of every document, repeats side by side where they fit."""
    return shards.sharded_documents(docs)


STAGES = [
    ("language identification", in_a_language),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_text),
    ("source mixing", mixed),
    ("sharding", in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), "corpus_pipeline")
    return docs
