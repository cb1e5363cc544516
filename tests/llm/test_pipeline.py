"""The corpus pipeline, stage by stage, on odd rows, no rows and a sample."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from ragtables.llm.tables import saved

from tests.llm.test_operators import DOCS, ODD


@pytest.mark.parametrize("rows", [ODD, []])
def test_stages_take_odd_and_no_rows(spark, sf0001, rows):
    docs = spark.createDataFrame(rows, DOCS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf0001)
        assert out.columns == docs.columns, name
        out.collect()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).count() == len(rows)


def test_documents_with_null_or_repeated_ids_are_told_apart(spark, sf0001):
    leak = next(r["text"] for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect() if len((r["text"] or "").split()) > 12)
    clean = [f"{word} " * 5 + "and some more words follow here" for word in ("apple", "river", "stone", "cloud")]
    # Invented rows; the extra columns are named like those that a join could add.
    rows = [(None, clean[0], "a", 1), (None, clean[1], "a", 1), (7, clean[2], "a", 1), (7, clean[3], "b", 2), (7, clean[3], "b", 2),
            (8, clean[2], "a", 1), (7, leak, "b", 1), (None, leak, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, times int").withColumn("key", F.lit(1))
    single = corpus_pipeline.without_near_duplicates(spark, docs, sf0001)
    assert sorted(((r["doc_id"], r["text"]) for r in single.collect()), key=str) == sorted(
        [(None, clean[0]), (None, clean[1]), (7, clean[2]), (7, clean[3]), (None, leak)], key=str)
    no_leak = corpus_pipeline.without_benchmark_text(spark, docs, sf0001)
    assert [r["text"] for r in no_leak.collect() if r["text"] == leak] == [] and no_leak.count() == 6
    out = corpus_pipeline.mixed(spark, docs.where("source = 'a'"), sf0001)
    assert out.columns == docs.columns and out.where("doc_id is null").count() == 3


def test_run_keeps_one_of_each_group_and_no_benchmark_text(spark, sf0001):
    docs, kept = spark.read.parquet(f"{sf0001}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = saved(stage(spark, docs, sf0001), "test")
        kept.append(docs.count())
    assert kept[0] >= kept[1] >= kept[2] > 0.5 * kept[0]
    assert docs.select("text").distinct().count() == kept[2]
    assert corpus_pipeline.run(spark, sf0001).select("shard").distinct().count() == 40
