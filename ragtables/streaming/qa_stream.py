"""Index QA upload files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragtables import session
from ragtables.functions.hashing import DIM, MODEL_NAME
from ragtables.operators import qa as ops
from ragtables.operators.store import CollectionStore
from ragtables.plans.qa import OFFLINE_COLLECTION
from ragtables.sources.keyed_json import file_summary
from ragtables.streaming.common import EpochTable, job_paths, run_available, stream_table


def run_index_stream(spark: SparkSession, files: DataFrame, store: CollectionStore,
                     collection: str, checkpoint: str, out: str) -> DataFrame:
    """Append each micro-batch's new ``ok`` records to ``collection``, insert-if-absent.

    Within a micro-batch the latest upload of a doc_id wins; across micro-batches the
    first appended record of an id stays.  A replayed micro-batch appends nothing new,
    because ids already stored are skipped, and its quarantine rows are written once.
    """
    store.ensure(collection, MODEL_NAME, DIM)
    quarantine = EpochTable(spark, f"{out}/quarantine")

    def batch(df: DataFrame, epoch: int) -> None:
        summary = file_summary(df)
        quarantine.commit(summary.where(~F.col("is_object"))
                          .select("file_name", "reason"), epoch)
        rows = ops.collection_rows(ops.build_records(df), collection)
        store.append(rows, f"{out}/staging/epoch={epoch}/{session.run_id()}")

    run_available(files.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint))
    return store.read(collection).select("id", "embedding")


def qa_index_stream(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """The offline collection built from QA uploads read as a stream."""
    cp, out = job_paths(spark, "qa_index_stream", run)
    store = CollectionStore(spark, f"{out}/collections")
    return run_index_stream(spark, stream_table(spark, data_dir, "qa_files"), store,
                            OFFLINE_COLLECTION, cp, out)
