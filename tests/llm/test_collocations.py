"""Collocations against plain counts. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ragtables.llm import collocations as c

DOCS = "lang string, text string, phrase string, n int"


def plain(rows, longest, least, most):
    """The collocations of (lang, text) rows, counted one by one."""
    counts, totals, out = defaultdict(Counter), Counter(), {}
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        long, rows = {p: a for p, a in found.items() if len(p) > 1 and a >= least}, []
        inner = {(q[i:j], a) for q, a in long.items() for i in range(len(q)) for j in range(i + 1, len(q) + 1) if j - i < len(q)}
        for p, a in long.items():
            if (p, a) not in inner:
                score, _, l, r = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                rows.append((" ".join(p), a, l, r, totals[lang], score))
        rows.sort(key=lambda x: (-x[-1], -x[1], x[0].encode()))
        out |= {(lang, i): row for i, row in enumerate(rows[:most], 1)}
    return out


@pytest.mark.parametrize("block, slice_words", [(c.BLOCK_BYTES, c.SLICE_WORDS), (300, 40)])
def test_collocations_match_plain_counts(spark, monkeypatch, block, slice_words):
    monkeypatch.setattr(c, "BLOCK_BYTES", block)
    monkeypatch.setattr(c, "SLICE_WORDS", slice_words)
    pick = random.Random(3)
    words = ["New", "york", "city", "Été", "a", "b", "日本", "of", "the", "\x1c", "x-y"]
    rows = [(pick.choice(["en", "fr", None, ""]), "".join(pick.choice(words[:pick.randrange(2, 12)]) + pick.choice("   \t\t.\n,") for _ in range(pick.randrange(60))), "x", 1)
            for _ in range(300)] + [("en", None, "x", 1), ("en", "", "x", 1), ("de", "rare words only", None, None), ("en", "so it goes on " * 3000, "x", 1)]
    found = c.collocations(spark.createDataFrame(rows, DOCS), 5, 5, 40).collect()
    assert {(r["lang"], r["rank"]): tuple(r[2:]) for r in found} == plain([r[:2] for r in rows], 5, 5, 40)


def test_filters_and_permutations_lose_nothing():
    pick = np.random.default_rng(2)
    for bits in (1, 2, 7, 31, 40, 63, 64):
        keys = np.unique(pick.integers(0, 2 ** bits - 1, 500, np.uint64, endpoint=True))
        counts = pick.integers(1, 600, len(keys))
        for got, due in zip(c.unpacked_filter(c.packed_filter(keys, counts, bits), bits), (keys, counts)):
            assert (got == due).all()
        permuted = c.Permutation(bits).apply(keys)
        assert (c.Permutation(bits).invert(permuted) == keys).all() and int(permuted.max()) < 2 ** bits
    assert len(c.unpacked_filter(c.packed_filter(np.zeros(0, np.uint64), np.zeros(0, int), 9), 9)[0]) == 0


def test_no_texts(spark):
    assert c.collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_counted_blocks_reach_python_in_small_batches(spark, monkeypatch):
    """Their rows take megabytes, and a task holds a batch several times over."""
    from ragtables.llm import collocations as steps
    key, seen, run = "spark.sql.execution.arrow.maxBytesPerBatch", [], steps.counted
    before = spark.conf.get(key)
    monkeypatch.setattr(steps, "counted", lambda *rest: seen.append(spark.conf.get(key)) or run(*rest))
    table, _ = steps.frequent_phrases(spark.createDataFrame([("en", "a b a b")], "lang string, text string"), 2, 2)
    assert seen == [str(steps.BATCH_BYTES)] and spark.conf.get(key) == before
    assert {(row["phrase"], row["n"]) for row in table.collect()} == {("a", 2), ("b", 2), ("a b", 2)}


def test_blocks_hand_on_each_number_once(spark, monkeypatch):
    """Rows of blocks take megabytes: numbers take four bytes where they fit, and those of words aren't repeated as phrases."""
    for numbers in ([], [0, -1, 2 ** 31 - 1], [-2 ** 31 - 1, 5], [2 ** 31]):
        assert c.expanded(c.compressed(np.array(numbers, np.int64))).tolist() == numbers
    spread_out = np.random.default_rng(1).integers(0, 2 ** 31, 10_000)
    assert len(c.compressed(spread_out)) < 4.1 * len(spread_out)
    blocks, run = [], c.counted
    monkeypatch.setattr(c, "counted", lambda coded, *rest: blocks.append(coded.collect()) or run(coded, *rest))
    table, _ = c.frequent_phrases(spark.createDataFrame([("en", "a b c a b c")], "lang string, text string"), 3, 2)
    assert [[row["grams"] is None for row in rows] for rows in blocks] == [[True], [False]]
    assert {row["phrase"] for row in table.where("length = 3").collect()} == {"a b c"}
