"""One keyed JSON file cut into small ranges. All records are made up for the tests."""

import json
import random

import pytest

from ragtables.sources.large_json import import_records, members, put_together


@pytest.fixture
def small_ranges(spark):
    """Ranges of about 100 bytes, far shorter than a member."""
    settings = {"spark.sql.files.maxPartitionBytes": "100", "spark.sql.files.openCostInBytes": "0"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def write(tmp_path, text):
    path = tmp_path / "corpus.json"
    path.write_text(text, encoding="utf-8")
    return str(path)


@pytest.mark.parametrize("indent", [None, 2])
def test_members_do_not_depend_on_the_ranges(spark, tmp_path, small_ranges, indent):
    pick = random.Random(2)
    pieces = ['}', '{', '"', ',', '\\', ']', '[', "é", "日", " ", "a", '\\"', "},{"]
    pairs = [(str(pick.randrange(25)) + pick.choice(["", '"}', "\\"]),
              None if pick.random() < 0.2 else {"QUESTION": "".join(pick.choices(pieces, k=pick.randrange(40))), "CONTEXTS": ["{", "}"] * pick.randrange(20)})
             for _ in range(60)]
    text = "{" + ",".join(f"{json.dumps(k)}: {json.dumps(v, indent=indent, ensure_ascii=pick.random() < 0.5)}" for k, v in pairs) + "}" + "\n" * (indent or 0)
    rows = {r["doc_id"]: r for r in import_records(spark, write(tmp_path, text)).collect()}
    last = dict(pairs)
    assert rows.keys() == {k for k, v in last.items() if v is not None}
    for key, row in rows.items():
        assert (row["QUESTION"], row["CONTEXTS"]) == (last[key]["QUESTION"], last[key]["CONTEXTS"])
        assert row["n_members"] == sum(k == key for k, _ in pairs)


@pytest.mark.parametrize("text", ["", "[]", '{"a": {}', '{"a": null', '{"a": {}}}', '{"a": {}} {"b": {}}', '{"a": {},}', '{"a": "x}', '{"a" {}}', '{"a": {}} x'])
def test_incomplete_files_fail(spark, tmp_path, text):
    with pytest.raises(ValueError):
        members(spark, write(tmp_path, text))


def test_empty_object(spark, tmp_path):
    assert import_records(spark, write(tmp_path, " { } \n")).count() == 0


def test_whole_members_are_not_shuffled(spark):
    """Only the ends of members that run on into later ranges are sent anywhere."""
    parts = spark.createDataFrame([(0, 1, '"a": 1'), (0, 2, '"b": "x'), (9, 0, "y"), (18, 0, 'z"'), (18, 1, '"c": 2')], "start long, seq long, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        whole = put_together(parts)
        plan = whole._jdf.queryExecution().optimizedPlan().toString()
        rows = sorted(tuple(row) for row in whole.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "strategy=broadcast" in plan.split("Join LeftOuter")[1].split("\n")[0]
    assert rows == [(0, 1, '"a": 1'), (0, 2, '"b": "xyz"'), (18, 1, '"c": 2')]
