"""Vectors that an embedding model already returned, kept by model and text.

Calls of a model service are slow and cost money. ``embed_once`` asks for each distinct text once, and writes the
answers to a Parquet table as it goes. A job that stopped half-way, or one over texts that were embedded before, goes on
from there.
"""

from __future__ import annotations

from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragtables import session
from ragtables.operators.embed import Transport, embed_text, sent_text

SCHEMA = "digest binary, embedding array<float>, model string, dim int"
#: Texts that are asked for before their vectors are committed.
COMMIT_TEXTS = 100_000


class VectorTable:
    """The vectors of ``dim`` numbers that ``model`` gave, in a table shared by all models under ``path``."""

    def __init__(self, spark: SparkSession, path: str, model: str, dim: int):
        self.spark, self.path, self.model, self.dim = spark, path, model, dim

    def read(self) -> DataFrame:
        """Rows (digest, embedding); a text can repeat where two jobs asked for it at the same time."""
        try:
            rows = self.spark.read.schema(SCHEMA).parquet(self.path)
        except AnalysisException:
            rows = self.spark.createDataFrame([], SCHEMA)
        return rows.where((F.col("model") == self.model) & (F.col("dim") == self.dim)).select("digest", "embedding")

    def add(self, vectors: DataFrame) -> None:
        """Store the rows (digest, embedding) that have the table's number of dimensions."""
        (vectors.where(F.size("embedding") == self.dim).select("digest", "embedding")
         .withColumns({"model": F.lit(self.model), "dim": F.lit(self.dim)})
         .write.mode("append").partitionBy("model", "dim").parquet(self.path))


def embed_once(df: DataFrame, text_col: str, id_col: str, make_transport: Callable[[], Transport],
               vectors: VectorTable, role: str = "document", commit_texts: int = COMMIT_TEXTS,
               **embed_options) -> DataFrame:
    """Embed ``text_col`` like ``embed_text``, but ask the model only for texts that ``vectors`` lacks.

    Returns (id, embedding, embed_status). Equal texts are sent once. About ``commit_texts`` texts are sent at a time,
    and their vectors stored before the next ones, so a stopped run repeats at most so many calls. Texts that got no
    vector of the right length are ``failed``; the next run asks for them again. ``df`` is read twice and should be a
    stored table.
    """
    spark = df.sparkSession
    work = session.scratch_path(spark, "embed_once")
    text, eligible = sent_text(text_col, role)
    digest = F.when(eligible, F.unhex(F.sha2(text, 256))).alias("digest")
    rows = df.select(F.col(id_col).cast("string").alias(id_col), digest)
    texts = df.where(eligible).select(digest, text.alias("text")).groupBy("digest").agg(F.first("text").alias("text"))
    texts.write.parquet(f"{work}/texts")
    texts = spark.read.parquet(f"{work}/texts")

    texts.join(vectors.read(), "digest", "left_anti").write.parquet(f"{work}/missing")
    missing = spark.read.parquet(f"{work}/missing")
    steps = -(-missing.count() // commit_texts)
    for step in range(steps):
        now = missing.where(F.pmod(F.xxhash64("digest"), F.lit(steps)) == step).withColumn("key", F.hex("digest"))
        answers = embed_text(now, "text", "key", make_transport, role="query", **embed_options)
        vectors.add(answers.select(F.unhex("key").alias("digest"), "embedding"))

    # One row a text, stored, so that Spark can split the join where many rows share a text.
    (texts.select("digest").join(vectors.read(), "digest").dropDuplicates(["digest"])
     .write.parquet(f"{work}/vectors"))
    found = rows.join(spark.read.parquet(f"{work}/vectors"), "digest", "left")
    status = (F.when(F.col("digest").isNull(), "too_short").when(F.col("embedding").isNull(), "failed").otherwise("ok"))
    return found.select(id_col, F.coalesce("embedding", F.array().cast("array<float>")).alias("embedding"),
                        status.alias("embed_status"))
