"""Answer topic requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ragtables import session
from ragtables.operators.collection import collection_state
from ragtables.operators.knn import knn_join
from ragtables.operators.topics import usable_topics
from ragtables.plans.search import TOPIC_K
from ragtables.sources import tables
from ragtables.streaming.common import EpochTable, job_paths, run_available, stream_table

HITS = T.StructType([T.StructField("query_id", T.LongType()),
                     T.StructField("rank", T.IntegerType()),
                     T.StructField("id", T.StringType()),
                     T.StructField("distance", T.DoubleType())])


def run_topic_stream(spark: SparkSession, topics: DataFrame, records: DataFrame,
                     collections: DataFrame, checkpoint: str, out: str,
                     k: int = TOPIC_K) -> DataFrame:
    """Search each micro-batch of topics against ``records``; every topic answered once.

    ``records`` (collection, id, embedding) is a table, searched as it is when each
    micro-batch runs.  Answers of a replayed micro-batch are committed only once.
    """
    answers = EpochTable(spark, f"{out}/answers")

    def batch(df: DataFrame, epoch: int) -> None:
        answers.commit(knn_join(usable_topics(df, collections), records, k), epoch)

    run_available(topics.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint))
    return answers.read(HITS).select("query_id", "rank", "id", "distance")


def topic_stream_search(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Nearest stored records of topic requests read as a stream."""
    cp, out = job_paths(spark, "topic_stream_search", run)
    cols = tables.collections(spark, data_dir)
    state = collection_state(tables.index_adds(spark, data_dir), cols)
    path = session.scratch_path(spark, "topic_stream_records")
    state.where("searchable").select("collection", "id", "embedding") \
        .write.mode("overwrite").parquet(path)
    records = spark.read.parquet(path)
    return run_topic_stream(spark, stream_table(spark, data_dir, "topics"), records, cols, cp, out)
