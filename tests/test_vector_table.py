"""Vectors kept between calls of a model service."""

import json

import pytest

from ragtables import session
from ragtables.operators.vector_table import VectorTable, embed_once
from ragtables.plans import qa
from ragtables.operators.embed import HashedEmbedder
from tests.oracle import assert_same


class Recorder:
    """Made-up embedding service that notes each text it is asked about in a file."""

    def __init__(self, log, fails="", stops=""):
        self.log, self.fails, self.stops = log, fails, stops

    def __call__(self, texts):
        if self.stops and any(self.stops in t for t in texts):
            raise SystemExit("made-up loss of the service's client")
        with open(self.log, "a") as f:
            f.writelines(json.dumps(t) + "\n" for t in texts)
        return [None if self.fails and self.fails in t else [float(len(t)), 1.0] for t in texts]


def asked(log):
    return sorted(json.loads(line) for line in open(log)) if log.exists() else []


def stored(spark, path, model="made-up"):
    return VectorTable(spark, str(path / "vectors"), model, 2)


def embedded(df, make, table, **options):
    rows = embed_once(df, "text", "id", make, table, pause=0.0, attempts=1, **options).collect()
    return sorted((r.id or "", r.embedding, r.embed_status) for r in rows)


def test_equal_texts_are_sent_once_and_never_again(spark, tmp_path):
    df = spark.createDataFrame([("a", "apples"), ("b", " apples "), ("c", "pears!"), ("d", "x"), ("e", None),
                                (None, "pears!"), ("c", "pears!")], "id string, text string")
    log, table = tmp_path / "log", stored(spark, tmp_path)
    want = [("", [6.0, 1.0], "ok"), ("a", [6.0, 1.0], "ok"), ("b", [6.0, 1.0], "ok"), ("c", [6.0, 1.0], "ok"),
            ("c", [6.0, 1.0], "ok"), ("d", [], "too_short"), ("e", [], "too_short")]
    make = lambda: Recorder(str(log))
    assert embedded(df, make, table) == want and asked(log) == ["apples", "pears!"]
    assert embedded(df, make, table) == want and asked(log) == ["apples", "pears!"]
    assert embedded(df, make, stored(spark, tmp_path, "another")) == want and len(asked(log)) == 4
    assert embedded(df.limit(0), make, table) == []


def test_failed_texts_are_asked_again(spark, tmp_path):
    df = spark.createDataFrame([("a", "apples"), ("b", "pears!")], "id string, text string")
    log, table = tmp_path / "log", stored(spark, tmp_path)
    assert embedded(df, lambda: Recorder(str(log), fails="pears"), table)[1] == ("b", [], "failed")
    assert embedded(df, lambda: Recorder(str(log)), table)[1] == ("b", [6.0, 1.0], "ok")
    assert asked(log) == ["apples", "pears!", "pears!"]


def test_a_stopped_run_goes_on_where_it_was(spark, tmp_path):
    texts = [f"made-up text {i}" for i in range(12)]
    df = spark.createDataFrame([(t, t) for t in texts], "id string, text string")
    log, table = tmp_path / "log", stored(spark, tmp_path)
    last = "text 7"
    with pytest.raises(Exception):
        embedded(df, lambda: Recorder(str(log), stops=last), table, commit_texts=2)
    kept = table.read().count()
    assert kept < 12
    log.write_text("")
    assert all(status == "ok" for _, _, status in embedded(df, lambda: Recorder(str(log)), table, commit_texts=2))
    assert len(asked(log)) == 12 - kept


def test_records_match_the_sql(spark, sf001):
    for _ in range(2):  # the second run only reads stored vectors
        got = qa.qa_embed_stored(spark, sf001, HashedEmbedder, "made-up-hash")
        assert_same(got, qa.QA_EMBED_STORED_SQL, sf001)
