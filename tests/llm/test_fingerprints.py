"""Fingerprints against the similarity that they estimate. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ragtables.llm.fingerprints import fingerprints, likeness, weighted_words

DOCS = "doc_id long, text string, fingerprint string, word int"
LONG = "lorem ipsum dolor " * 30_000


def jaccard(left, right):
    a, b = (Counter(re.findall(r"[^\x20\x09-\x0D]+", text)) for text in (left, right))
    return sum((a & b).values()) / sum((a | b).values())


def test_likeness_is_the_generalised_jaccard_similarity(spark):
    pick, rows, due = random.Random(7), [], {}
    for pair in range(60):
        words = [pick.choice("abcdefghijklmnopqrst") * pick.randrange(1, 3) for _ in range(pick.randrange(5, 200))]
        other = [word for word in words if pick.random() < pair / 60] + [pick.choice("abcxyz") for _ in range(pick.randrange(1, 60))]
        texts = " ".join(words), "\n".join(pick.sample(other, len(other)))
        due[pair] = jaccard(*texts)
        rows += [(2 * pair, texts[0], "", 0), (2 * pair + 1, texts[1], "", 0)]
    found = fingerprints(spark.createDataFrame(rows, DOCS), samples=64)
    pairs = found.where("doc_id % 2 = 0").alias("l").join(found.alias("r"), F.expr("l.doc_id + 1 = r.doc_id"))
    told = {r[0] // 2: r[1] for r in pairs.select("l.doc_id", likeness(F.col("l.fingerprint"), F.col("r.fingerprint"))).collect()}
    errors = np.array([told[pair] - due[pair] for pair in due])
    deviations = np.sqrt(np.array([due[pair] * (1 - due[pair]) for pair in due]) / 64)
    assert (np.abs(errors) <= 4.5 * deviations + 1e-9).all()
    assert abs(errors.mean()) < 3 * np.sqrt((deviations ** 2).mean() / len(due))


def test_words_weigh_as_often_as_they_occur(spark):
    text = "b a\tb é\n\nb a "
    row = spark.createDataFrame([(text,)], "text string").select(
        weighted_words(F.col("text")).alias("w"), *(F.xxhash64(F.lit(word)).alias(word) for word in "abé")).first()
    assert {(x["word"], x["weight"]) for x in row["w"]} == {(row["a"], 2), (row["b"], 3), (row["é"], 1)}


def test_odd_rows(spark):
    rows = [(1, None, "x", 1), (2, "", "x", 1), (3, " \n", None, None), (4, LONG, "x", 1), (5, "a b b", "x", 1), (5, "a b b", "x", 1),
            (6, "a b b", "x", 1), (None, "a b", "x", 1), (None, "b b", "x", 1), (7, "日本語", "x", 1)]
    found = fingerprints(spark.createDataFrame(rows, DOCS), samples=16)
    told = {r["doc_id"]: r["fingerprint"] for r in found.collect()}
    assert found.count() == len(told) == 8
    assert told[1] == told[2] == told[3] != told[5]
    assert told[5] == told[6] == told[None]  # rows without a doc_id: each word as often as in the row with most of it
    assert len(set(told.values())) == 4
    assert fingerprints(spark.createDataFrame([], DOCS)).count() == 0
