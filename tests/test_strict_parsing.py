"""Inputs that parsers often get wrong. All texts here are made up for the tests."""

import json
from collections import Counter, defaultdict

import numpy as np
import pytest

from pyspark.sql import functions as F
from ragtables.functions.qa import decode_list, parse_record
from ragtables.operators import knn
from ragtables.plans import addlog, metadata, qa, search
from ragtables.sources.keyed_json import file_summary, keyed_records

HEAD = "<front><article-meta><title-group><article-title>T</article-title></title-group></article-meta></front>"


def article(body=""):
    return f"<article>{HEAD}<body>{body}</body></article>"


GOOD = {
    "plain": (article("<p>a</p>"), "a"),
    "instruction": (f"<?xml version='1.0'?><?style x?><!-- c -->{article('<p>a</p>')}<?end?>\n", "a"),
    "mark": ("﻿" + article("<p>a</p>"), "a"),
    "attribute": (article('<p id="x>y">a</p>'), "a"),
    "cdata": (article("<p>a <![CDATA[x < y]]> tail</p>"), "a x < y tail"),
    "comment": (article("<p>a<!-- <![CDATA[ --> b</p>"), "a b"),
    "entity": ('<!DOCTYPE article PUBLIC "-//x>y//EN" "absent.dtd" [<!ENTITY x "abc ]&y;"> <!-- ] > --> <!ENTITY y \'d>\'>]>' + article("<p>&x; <![CDATA[&x;]]></p>"), "abc ]d> &x;"),
    "private": (article("<p>a\ue000b \ue0010 &#xE000;</p><p>c</p>"), "a\ue000b \ue0010 \ue000\n\nc"),
    "sub": (article("<p>a</p>").replace("</article>", "<sub-article><body><p>b</p></body></sub-article></article>"), "a"),
}
BAD = {"two": article() + article(), "text": article() + "x", "cut": article()[:-4], "other": "<r/>", "empty": ""}


@pytest.mark.parametrize("content, is_object, records", [
    ('{"a": {}}', True, 1), (' {"a": null}\n', True, 0), ('{"a": {}} junk', False, 0), ('{"a": {}}{"b": {}}', False, 0),
    ("{'a': {}}", False, 0), ('{"a": NaN}', False, 0), ('{"a": "{not a record"}', True, 0), ('{"a": {}},null] junk', False, 0),
    (r'{"a": "{\"QUESTION\": \"q\"}", "b": "\u007b}", "c": {"QUESTION": "{x}"}}', True, 1), ('{"a": {}}]', False, 0), ("[]", False, 0)])
def test_keyed_files(spark, content, is_object, records):
    files = spark.createDataFrame([("f", content)], "file_name string, content string")
    assert file_summary(files).first()["is_object"] == is_object
    assert keyed_records(files).count() == records


def test_numbers_keep_their_text(spark):
    text = r'{"a": {"YEAR": 2011.50, "QUESTION": "say \"YEAR\": 1.0", "LONG_ANSWER": -1e3}}'
    raw = keyed_records(spark.createDataFrame([(text,)], "content string")).select(parse_record("raw").alias("r")).first()["r"]
    assert (raw["YEAR"], raw["QUESTION"], raw["LONG_ANSWER"]) == ("2011.50", 'say "YEAR": 1.0', "-1e3")


def test_stored_lists(spark):
    values = ['["a", " b"]', '["a"] ["b"]', "['a']", "[]", '["a"],null]']
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(decode_list("v", "labels").alias("l")).collect()
    assert [r["l"] for r in rows] == [["a", "b"], ['["a"] ["b"]'], ["['a']"], [], ['["a"],null]']]


def test_topics_in_any_script_are_exported(spark, tmp_path):
    names = {1: "漢" * 100, 2: "a=b#c", 3: "a b"}
    rows = [(i, 1, "k", "q", ["c"], [], [], "2020", "", "", "yes", "a") for i in names]
    schema = ("query_id long, rank int, result_key string, QUESTION string, CONTEXTS array<string>, LABELS array<string>, MESHES array<string>, "
              "YEAR string, reasoning_required_pred string, reasoning_free_pred string, final_decision string, LONG_ANSWER string")
    path = search.export_subsets(spark.createDataFrame(rows, schema), str(tmp_path), "r")
    topics = spark.createDataFrame([*names.items()], "query_id long, query_text string")
    listed = search.read_manifest(spark, path, topics).collect()
    assert {r["query_id"] for r in listed} == {*names}
    assert all(json.loads(open(r["path"].replace("file://", "", 1)).read())["k"]["QUESTION"] == "q" for r in listed)


def test_vectors_are_not_shuffled_by_collection(spark, sf0001):
    records = spark.read.parquet(f"{sf0001}/index_adds.parquet").select("collection", "id", "embedding")
    queries = spark.read.parquet(f"{sf0001}/topics.parquet").select("collection", "query_id", "embedding")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = knn.knn_join(queries, records, 3)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan.split("BroadcastExchange")[0]


def test_the_model_job_needs_a_service(spark, sf0001):
    with pytest.raises(ValueError, match="embed.url"):
        qa.qa_embed_model(spark, sf0001)


def test_window_diff_agrees_with_the_append(spark, sf0001):
    window = ("2025-01-01T00:00:00Z", "2025-04-01T00:00:00Z")
    rows = addlog.collection_window_diff(spark, sf0001, *window).collect()
    appended = addlog.collection_append(spark, sf0001, *window).collect()
    assert {(r["collection"], r["id"]) for r in rows if r["added"]} == {(r["collection"], r["id"]) for r in appended}
    assert all(r["n_ignored"] == r["n_adds"] - r["n_rejected"] - r["added"] and r["n_changed"] <= r["n_adds"] - r["n_rejected"] for r in rows)


def test_subset_balance(spark, sf0001):
    rows = search.subset_balance_report(spark, sf0001, 20).collect()
    due = Counter((r["query_id"], r["final_decision"].strip().lower(), r["YEAR"].strip()) for r in search.subset_rows(spark, sf0001, 20).collect())
    assert {tuple(r[:3]): r["n_records"] for r in rows} == due
    whole = defaultdict(float)
    for r in rows:
        whole[r["query_id"]] += r["share"]
    assert all(abs(x - 1) < 1e-9 for x in whole.values())


def test_prediction_scores(spark, sf0001):
    found = {(r["collection"], r["predictor"]): r for r in metadata.decision_prediction_scores(spark, sf0001).collect()}
    pairs, records = defaultdict(list), Counter()
    for r in metadata.restore_qa_records(spark, sf0001).collect():
        records[r["collection"]] += 1
        for name in ("reasoning_required_pred", "reasoning_free_pred"):
            due, said = r["final_decision"].strip().lower(), r[name].strip().lower()
            if {due, said} <= {"yes", "no", "maybe"}:
                pairs[r["collection"], name].append((due, said))
    assert {*found} == {*pairs}
    for key, both in pairs.items():
        f1 = [2 * sum(d == p == a for d, p in both) / (sum(d == a for d, _ in both) + sum(p == a for _, p in both)) for a in {x for y in both for x in y}]
        row = found[key]
        assert (row["n_scored"], row["n_scored"] + row["n_unscored"]) == (len(both), records[key[0]])
        assert row["accuracy"] == pytest.approx(sum(d == p for d, p in both) / len(both)) and row["macro_f1"] == pytest.approx(sum(f1) / len(f1))
