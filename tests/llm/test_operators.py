"""Every corpus operator against a plain rewrite of its rule, on odd rows and on the sample tables."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ragtables.llm import (components, jobs, languages, line_dedup, line_quality, personal_data, phrase_index, shards, simhash,
                           source_mix, tables, token_counts, url_filter)

DOCS = "doc_id long, text string, lang string, source string, segment int, row string, key int"
LONG = "lorem ipsum " * 20_000
# Invented rows: nulls, empty and very long texts, repeats, and columns named like the operators' own.
ODD = [
    (1, None, "en", "a", 1, "x", 1), (2, "", None, None, 1, "x", 1), (3, " \n\t ", "en", "a", None, None, None),
    (4, LONG, "la", "b", 1, "x", 1), (5, "the same few words stand here in both", "en", "a", 1, "x", 1),
    (6, "the same few words stand here in both", "en", None, 1, "x", 1), (7, "the same few words stand here in both", None, "a", 1, "x", 1),
    (8, "one\ntwo\none\n\ntwo", "en", "", 1, "x", 1), (9, "日本語 ½ ² \U0001f600 naïve", "xx", "b", 1, "x", 1), (10, "²", "en", "b", 1, "x", 1),
    (11, "Write to jo.doe@mail.example.com, +1 (555) 010-9999 or 10.0.0.7 now", "en", "a", 1, "x", 1),
    (12, "<|endoftext|> 'll  don't   x\r\n", "en", "a", 1, "x", 1), (12, "<|endoftext|> 'll  don't   x\r\n", "en", "a", 1, "x", 1),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def sample(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_token_counts_match_the_library(docs, sample):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    for table in (docs, sample):
        texts = [r["text"] for r in table.collect()]
        rows = token_counts.with_token_counts(table, open(path, encoding="utf-8").read()).collect()
        due = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
        assert sorted(r["n_tokens"] for r in rows) == sorted(due)
        assert sorted(r["n_bytes"] for r in rows) == sorted(len((t or "").encode()) for t in texts)
        assert all(r["over_limit"] == (r["n_tokens"] > 1024) for r in rows)


def test_token_counts_of_random_texts():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, count = tokenizers.Tokenizer.from_file(path), token_counts.counter(open(path, encoding="utf-8").read())
    pick = random.Random(3)
    texts = ["".join(pick.choice("aab the'sd12 \n\t\x1c\x85\xa0　é²½日_.!<|endoftext|>") for _ in range(60)) for _ in range(2000)]
    assert count(texts) == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def base_quality(text):
    w, hit, text = words(text), set(), text or ""
    triples = Counter(zip(w, w[1:], w[2:]))
    for i in range(len(w) - 2):
        if triples[tuple(w[i:i + 3])] > 1:
            hit |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if words(line)]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(hit)


def test_quality_counts_and_held_out_verdicts(spark, docs, sample, sf001):
    for table in (docs, sample):
        rows = line_quality.with_quality(table, spark.createDataFrame([], "doc_id long, quality int")).collect()
        due = Counter((r["doc_id"], *base_quality(r["text"])) for r in table.collect())
        assert Counter(tuple(r[:6]) for r in rows) == due
        assert all(r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"]) for r in rows)
        assert all(r["kept"] != r["base_failed"] for r in rows)  # nothing learned: all lines are content
    whole = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    half = line_quality.learn(whole, labels.where("doc_id % 2 = 0"))
    told = whole.select("doc_id", line_quality.measures(F.col("text"), half).alias("m")).join(labels.where("doc_id % 2 = 1"), "doc_id")
    right = told.where("m.n_words >= 50").select(F.avg(((F.col("m.content_share") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_mix_meets_its_targets(docs, sample):
    for table in (docs, sample):
        rows = source_mix.mixed_documents(table).toPandas()
        sizes = {(r["doc_id"], len(words(r["text"]))) for r in table.collect()}
        assert {*zip(rows["doc_id"], rows["size"])} == sizes and len(rows) == table.count()
        assert (rows["taken"] <= 3 * rows["size"]).all()
        assert (rows["target"] <= 3 * rows["source_size"] + 1e-6).all()
        again = source_mix.mixed_documents(table).toPandas()
        order = ["doc_id", "size", "taken"]
        assert rows[order].sort_values(order).values.tolist() == again[order].sort_values(order).values.tolist()
    named = rows.merge(sample.select("doc_id", "source").toPandas(), on="doc_id").groupby("source", dropna=False)
    assert (named["taken"].sum() - named["target"].first()).abs().max() < 1.001
    assert abs(named["target"].first().sum() - rows["size"].sum()) < 1e-3


def test_mix_targets_reshare_the_excess(spark):
    plan = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 90, 1.0)], "key string, source_size long, weight double")
    found = {r["key"]: r["target"] for r in source_mix.targets(plan).collect()}
    assert found == pytest.approx({"a": 30.0, "b": 170 * 2 / 3, "c": 170 / 3})


def contaminated(docs, items, size):
    cut, low = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found, out = {}, []
    for item, text in items:
        w = cut.findall((text or "").translate(low))
        for i in range(max(1, len(w) - size + 1) if w else 0):
            found.setdefault(tuple(w[i:i + size]), set()).add(str(item))
    for doc, text in docs:
        w, hit, names = cut.findall((text or "").translate(low)), set(), set()
        for n in {len(k) for k in found}:
            for i in range(len(w) - n + 1):
                if k := found.get(tuple(w[i:i + n])):
                    hit |= {*range(i, i + n)}
                    names |= k
        out.append((doc, len(w), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)))
    return Counter(out)


def test_contamination_matches_a_plain_search(spark, docs, sample, sf0001):
    odd_items = spark.createDataFrame([(1, None), (2, " .. "), (3, "LOREM"), (3, "ipsum lorem"), (20, "same few words stand here"),
                                       (4, "the same few words stand here in both")], "item_id long, text string")
    given = spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text")
    for table, items, size in ((docs, odd_items, 4), (sample, given, 10)):
        due = contaminated(table.select("doc_id", "text").collect(), items.collect(), size)
        assert Counter(map(tuple, phrase_index.contamination(table, items, size).collect())) == due
    assert any(row[-1] for row in due)


def test_proximity_search_allows_words_out_of_place(spark):
    docs = spark.createDataFrame([(1, "red green old blue"), (2, "red green blue"), (3, "blue red green")], "doc_id long, text string")
    index = phrase_index.build_index(docs)
    items = phrase_index.windows(spark.createDataFrame([(7, "red green blue")], "item_id long, text string"), 10)
    assert phrase_index.search(index, items).count() == 1
    assert phrase_index.search(index, items, slop=1).count() == 2


def test_near_duplicates_match_all_pairs(docs, sample):
    for table in (docs, sample):
        rows = simhash.near_duplicates(table).collect()
        prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
        assert len(rows) == table.count()
        group = {d: d for d in prints}
        changed = True
        while changed:
            changed = False
            for a in prints:
                for b in prints:
                    if group[a] > group[b] and (prints[a] ^ prints[b]).bit_count() <= 2:
                        group[a], changed = group[b], True
        assert {r["doc_id"]: r["component_id"] for r in rows} == group


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    one = spark.createDataFrame([("a b c",)], "t string").select(F.xxhash64("t")).first()[0]
    assert simhash.fingerprint_of(" A\tb  C ", 3) == one and simhash.fingerprint_of(None, 3) == 0


def test_large_groups_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 8)
    pick = np.random.default_rng(5)
    # Invented fingerprints that share most bits, so that they crowd in few tiles.
    prints = np.unique(pick.integers(0, 1 << 12, 150) | 0x5A5A_0000_0000_0000)
    table = spark.createDataFrame([(int(p),) for p in prints], "fp long").withColumn("ones", F.bit_count("fp"))
    roots = {r["node"]: r["root"] for r in components.components(simhash.links(table, 2)).collect()}
    group = {int(p): int(p) for p in prints}
    for _ in range(len(prints)):
        new = {a: min(group[b] for b in group if (a ^ b).bit_count() <= 2) for a in group}
        if new == group:
            break
        group = new
    assert {p: roots.get(p, p) for p in group} == group


def test_repeated_lines(spark, docs, sample):
    text = "A line that is long enough to compare."
    near = [(1, text), (2, f"x\n{text[:-1]}!\n{text}"), (3, "x\nA line that is quite long enough to compare"), (4, None)]
    table = spark.createDataFrame(near, "doc_id long, text string")
    found = {r["doc_id"]: (r["n_lines"], r["repeated"]) for r in line_dedup.repeated_lines(table).collect()}
    assert found == {1: (1, []), 2: (3, [1, 2]), 3: (2, [0]), 4: (0, [])}
    kept = table.select(line_dedup.without_lines(F.col("text"), F.array(F.lit(1)))).collect()
    assert [r[0] for r in kept] == [text, f"x\n{text}", "x", None]
    for whole in (docs, sample):
        rows = line_dedup.repeated_lines(whole, edits=0).collect()
        lines = [line for r in whole.collect() for line in (r["text"] or "").split("\n") if words(line)]
        assert len(rows) == whole.count() and sum(r["n_lines"] for r in rows) == len(lines)
        assert sum(r["n_repeated"] for r in rows) == len(lines) - len(set(lines))


def test_a_changed_word_in_a_long_line_is_one_edit(spark):
    text = "The committee will meet again on the 12 of {} to decide about the new {}"
    lines = [text.format("March", "bridge"), text.format("September", "bridge"), text.format("March", "old bridge"),
             text.format("June", "university"), "Only a few words stand here", "Only a few letters stand here"]
    table = spark.createDataFrame([*enumerate(lines)], "doc_id long, text string")
    assert [r["n_repeated"] for r in line_dedup.repeated_lines(table).orderBy("doc_id").collect()] == [0, 1, 1, 0, 0, 0]


def distance(a, b):
    row = [*range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_join_misses_nothing():
    pick = random.Random(1)
    left = ["".join(pick.choice("ab c") for _ in range(pick.randint(1, 12))) for _ in range(1500)]
    right = [a[:k] + pick.choice(["", "a", "bc"]) + a[k + pick.randint(0, 2):] or "a" for a in left for k in [pick.randint(0, len(a))]]
    for edits in (1, 2, 3):
        near = [distance(a, b) <= edits for a, b in zip(left, right)]
        assert line_dedup.within(left, right, edits).tolist() == near
        for (a, b), close in zip((sorted(p, key=len, reverse=True) for p in zip(left, right)), near):
            if close and len(b) > edits:
                index = {(len(b), i, b[x:y]) for i, (x, y) in enumerate(line_dedup.segments(len(b), edits))}
                assert any((n, i, a[x:y]) in index for n, i, x, y in line_dedup.probes(len(a), edits))


@pytest.mark.parametrize("count", [3, 40])
def test_shards_are_even_and_keep_equal_texts_together(docs, sample, count):
    for table in (docs, sample):
        rows = shards.sharded_documents(table, count).toPandas()
        slots = rows.groupby("shard")["slot"].apply(sorted)
        sizes = [len(slots.get(s, [])) for s in range(count)]
        assert sum(sizes) == table.count() and max(sizes) - min(sizes) <= 1
        assert all(s == [*range(len(s))] for s in slots)
        due = Counter((r["doc_id"], len((r["text"] or "").encode()) + 16, zlib.crc32((r["text"] or "").encode())) for r in table.collect())
        assert Counter(zip(rows["doc_id"], rows["size"], rows["text_crc32"])) == due
    if count == 3:
        groups = rows.groupby("text_crc32")["shard"].agg(["count", "nunique"])
        assert (groups["nunique"][groups["count"] > 1] == 1).mean() > 0.9


@pytest.mark.parametrize("copies, linked, count", [(3, 0.9, 40), (125, 1, 40), (2000, 0.8, 4)])
def test_shards_gather_every_group_that_fits(spark, copies, linked, count):
    rows = 10_000
    text = F.when(F.col("id") < int(rows * linked) // copies * copies, F.floor(F.col("id") / copies)).otherwise(-F.col("id")).cast("string")
    table = shards.sharded_documents(spark.range(rows).select(F.col("id").alias("doc_id"), text.alias("text")), count).toPandas()
    assert set(table["shard"].value_counts()) == {rows // count}
    groups = table.groupby("text_crc32")["shard"].agg(["count", "nunique"])
    assert (groups["nunique"][groups["count"] == copies] == 1).all()


def test_shard_plan_splits_only_what_fits_nowhere():
    for even in (True, False):
        plan = shards.planned([10, 10, 10], [(6, 4), (4, 1), (2, 1)], even)
        assert sum(n for (members, _), n in plan.items() if members == 6) == 3
        assert sum(max(members, 1) * n for (members, _), n in plan.items()) == 30
        assert sum(n for (members, _), n in plan.items() if not members) == 6


def patterns(text):
    def digits(found):
        return re.sub(r"\D", "", found)

    text, out = text or "", []
    out += [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    out += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m[0])) <= 19 and personal_data.luhn(digits(m[0]))]
    out += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m[0])) <= 15]
    return ",".join(f"{k}:{a}:{b}" for k, a, b in out)


def test_personal_data(docs, sample):
    for table in (docs, sample):
        rows = personal_data.personal_data(table).collect()
        due = Counter((r["doc_id"], hashlib.sha256(patterns(r["text"]).encode()).hexdigest()) for r in table.collect())
        assert Counter((r["doc_id"], r["base_sha256"]) for r in rows) == due
        texts = {r["doc_id"]: r["text"] for r in table.collect()}
        assert all({*patterns(texts[r["doc_id"]]).split(",")} - {""} <= {*r["spans"].split(",")} for r in rows)


def test_patterns_on_random_texts():
    pick = random.Random(2)
    for _ in range(5000):
        text = "".join(pick.choice("ab01.@+-( )_ 25") for _ in range(40))
        assert personal_data.listed(personal_data.pattern_spans(text)) == patterns(text), text


def test_model_finds_the_numbers_that_patterns_run_together(spark, sf001):
    # Made-up card numbers; side by side, the pattern takes them for one number that is too long.
    text = "to 4111111111111111 5500005555555559 and"
    weights = personal_data.learn(spark.read.parquet(f"{sf001}/documents.parquet"))
    (base, spans), = personal_data.all_spans([text], weights)
    assert not base and spans == [(2, 3, 19), (2, 20, 36)]


def test_url_verdicts(spark, sf001):
    odd = [(1, None, "x"), (2, "no scheme", "x"), (3, "http://A.Example.ORG/es/1?q#f", "x"), (4, "https://example.org/en/17", "x"),
           (5, "http://org", "x"), (6, "ftp://x.net?a/b", "x"), (6, "ftp://x.net?a/b", "x"), (7, "http://myorg/", "x")]
    rows = url_filter.judged_urls(spark.createDataFrame(odd, "page_id long, url string, text string"), jobs.URL_RULES).collect()
    assert Counter(tuple(r[:4]) for r in rows) == Counter([
        (1, "", "", None), (2, "", "", None), (3, "a.example.org", "/es/1", "example.org/es/"), (4, "example.org", "/en/17", "example.org/en/1"),
        (5, "org", "", None), (6, "x.net", "", None), (6, "x.net", "", None), (7, "myorg", "/", None)])
    verdicts = {r["page_id"]: r["verdict"] for r in rows}
    assert [verdicts[i] for i in (1, 2, 3, 4)] == ["allow", "allow", "block", "block"]
    pages = spark.range(600).select("id", F.concat(F.when(F.col("id") % 2 == 0, "good-read.").otherwise("spam-win."), F.lit("x/"), "id").alias("text"),
                                    (F.col("id") % 2 == 0).alias("allow"))  # invented hosts
    model = url_filter.train(pages.where("id % 3 > 0"))
    held = url_filter.score(pages.where("id % 3 = 0"), model).join(pages, "id")
    least = url_filter.calibrate(held)
    assert held.where((F.col("score") >= least) != F.col("allow")).count() == 0


def test_languages(spark, docs, sf001):
    rows = {r["doc_id"]: r for r in languages.with_languages(docs).collect()}
    assert all(rows[i]["lang_pred"] == "und" and rows[i]["score"] == 0 for i in (1, 2, 3, 10))
    whole = spark.read.parquet(f"{sf001}/documents.parquet")
    told = languages.with_languages(whole).join(whole.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    assert told.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_models_learn_from_long_texts(spark):
    # Made-up books, all too long to be learned from whole.
    books = [(1, "the cat sat on the mat and it was there " * 1000, "en", 1), (2, "der Hund und die Katze sind nicht hier " * 1000, "de", 1),
             (3, "## BUY || NOW $$ 100% ##\n" * 2000, None, 0), (4, "A plain sentence of quite common words stands here.\n" * 1000, None, 1)]
    docs = spark.createDataFrame(books, "doc_id long, text string, lang string, quality int")
    told = languages.learn(docs).predict(["the mat was there", "die Katze und der Hund"])
    assert [lang for lang, _ in told] == ["en", "de"]
    model = line_quality.learn(docs.select("doc_id", "text"), docs.where("doc_id > 2").select("doc_id", "quality"))
    lines, counts = line_quality.content_lines(b"## BUY || NOW $$ 100% ##\nA plain sentence of quite common words stands here.")
    assert [model.content([line], np.array([n]), np.array([1])).tolist() for line, n in zip(lines, counts)] == [[False], [True]]
    cut = [r[0] for r in docs.select(tables.excerpt(F.col("text"), 20_000)).collect()]
    assert all(10_000 < len(text) <= 20_000 for text in cut) and {*cut[3].split("\n")} == {books[3][1].split("\n")[0]}


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([], "item_id long, text string")
    labels, pages = spark.createDataFrame([], "doc_id long, quality int"), spark.createDataFrame([], "page_id long, url string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    results = [token_counts.with_token_counts(none, open(path, encoding="utf-8").read()), line_quality.with_quality(none, labels),
               source_mix.mixed_documents(none), phrase_index.contamination(none, items), simhash.near_duplicates(none),
               line_dedup.repeated_lines(none), shards.sharded_documents(none), personal_data.personal_data(none),
               url_filter.judged_urls(pages, jobs.URL_RULES), languages.with_languages(none)]
    assert [r.count() for r in results] == [0] * len(results)
    assert phrase_index.contamination(docs, items).where("contaminated").count() == 0


def test_running_sum_over_buckets(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("g"), "id")
    out = tables.running_sum(rows, ["g"], F.floor(F.col("id") / 50), [F.col("id")], F.col("id"), "before").collect()
    assert all(r["before"] == sum(range(r["g"], r["id"], 3)) for r in out)


def test_addresses_may_have_very_many_zeros():
    text = "0" * 5000 + "1.0.00.256 " + "0" * 5000 + "1.1.1.1"
    assert personal_data.pattern_spans(text) == [(1, 5011, len(text))]


def test_index_is_written_and_read_in_small_groups(spark):
    """Segments take megabytes each; a task must not hold a hundred of them."""
    docs = spark.range(0, 12, 1, 1).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 250000), x -> hex(x * (id + 9)))) AS text")
    index = phrase_index.build_index(docs)
    files = [pq.ParquetFile(name.removeprefix("file://")).metadata for name in index.inputFiles()]
    groups = [file.row_group(i).total_byte_size for file in files for i in range(file.num_row_groups)]
    assert index.count() == 12 and sum(groups) > 2 * phrase_index.GROUP_BYTES
    assert max(groups) < 1.5 * phrase_index.GROUP_BYTES


def test_index_is_made_and_searched_in_small_batches(spark, monkeypatch):
    """A task holds each batch of rows that Python gets several times over."""
    key, seen = "spark.sql.execution.arrow.maxBytesPerBatch", {}
    before = spark.conf.get(key)

    def noted(rows, name, *rest):
        seen[name] = int(spark.conf.get(key).rstrip("b"))
        return tables.saved(rows, name, *rest)

    monkeypatch.setattr(phrase_index, "saved", noted)
    docs = spark.createDataFrame([(1, "red green blue")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "green blue")], "item_id string, text string")
    assert phrase_index.contamination(docs, items).first()["n_hit"] == 2
    assert max(seen["phrase_index"], seen["phrase_hits"]) <= phrase_index.GROUP_BYTES < 16 << 20
    assert spark.conf.get(key) == before


def test_long_lines_are_found_by_their_words_alone(spark):
    """Lines of many words need half as many keys, and no pair one character apart is lost."""
    line = "one two three four five six seven eight nine ten eleven"
    texts = [line] + [line[:i] + c + line[i + d:] for i in range(len(line)) for c, d in (("", 1), (" ", 0), (" ", 1), ("x", 0), ("x", 1))]
    # Ten words on the one side and nine on the other.
    ten = "red green blue white black brown pink grey gold lime"
    texts += [ten] + [ten[:i] + ten[i + 1:] for i, c in enumerate(ten) if c == " "]
    texts = sorted(set(texts))
    lines = spark.createDataFrame([*enumerate(texts)], "line long, text string")
    assert line_dedup.line_keys(lines.where(F.col("text") == line), 1).count() == 4
    found = {tuple(row) for row in line_dedup.similar_lines(lines, 1).collect()}
    pairs = [(a, b) for a in range(len(texts)) for b in range(a + 1, len(texts))]
    near = line_dedup.alike([texts[a] for a, _ in pairs], [texts[b] for _, b in pairs], 1)
    assert found == {pair for pair, ok in zip(pairs, near) if ok} and len(found) > 200


def test_only_lines_to_compare_are_kept_with_their_text(spark, monkeypatch):
    """Most lines are like no other; their texts are neither saved nor shuffled."""
    kept = []

    def noted(rows, name, *rest):
        out = tables.saved(rows, name, *rest)
        if "text" in out.columns:
            kept.extend(row["text"] for row in out.select("text").collect())
        return out

    monkeypatch.setattr(line_dedup, "saved", noted)
    near = ["Both of these lines are nearly equal.", "Both of these lines are nearly equal!"]
    others = [f"{n:x} stands alone in this line {n * n:x}" for n in range(10 ** 6, 10 ** 8, 10 ** 6)]
    docs = spark.createDataFrame([(i, f"{line}\n{near[i % 2]}") for i, line in enumerate(others)], "doc_id long, text string")
    rows = line_dedup.repeated_lines(docs).orderBy("doc_id").collect()
    assert [r["repeated"] for r in rows] == [[], *[[1]] * (len(others) - 1)]
    assert sorted(kept) == sorted(near)


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_lines_are_chosen_by_their_whole_hash(spark, monkeypatch, words):
    monkeypatch.setattr(tables, "FILTER_WORDS", words)
    ids = [0, 63, 64, -1, -64, -2 ** 63, 2 ** 63 - 1, 5, 5 + (1 << 26), 5 + (1 << 40)]
    lines = spark.createDataFrame([(i, str(i)) for i in ids] * 3, "line long, text string")
    for wanted in (ids[::2], ids[1::2], []):
        found = line_dedup.among(lines, spark.createDataFrame([(i,) for i in wanted], "line long")).collect()
        assert sorted(map(tuple, found)) == sorted((i, str(i)) for i in wanted)
