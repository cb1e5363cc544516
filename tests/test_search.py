import pytest

from ragtables.plans import search
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (search.knn_join, search.KNN_JOIN_SQL),
    (search.knn_join_cosine, search.KNN_JOIN_COSINE_SQL),
    (search.knn_join_ip, search.KNN_JOIN_IP_SQL),
    (search.knn_search, search.KNN_SEARCH_SQL),
    (search.subset_union, search.SUBSET_UNION_SQL),
    (search.topic_overlap, search.TOPIC_OVERLAP_SQL),
    (search.topic_requests_report, search.TOPIC_REQUESTS_REPORT_SQL),
    (search.query_slugs, search.QUERY_SLUGS_SQL),
    (search.result_keys, search.RESULT_KEYS_SQL),
    (search.hashed_topic_search, search.HASHED_TOPIC_SEARCH_SQL),
    (search.interactive_search, search.INTERACTIVE_SEARCH_SQL),
    (search.topic_subset_export, search.TOPIC_SUBSET_EXPORT_SQL),
], ids=["knn", "cosine", "ip", "search", "union", "overlap", "report", "slugs", "keys",
        "hashed", "interactive", "subset"])
def test_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), sql, d)


def test_small_k_cuts_ranks(spark, sf001):
    sql = search.KNN_JOIN_SQL_TEMPLATE.format(distance=search._L2, extra="", k=7)
    assert_same(search.knn_join(spark, sf001, k=7), sql, sf001)


def test_blocks_do_not_change_result(spark, sf001):
    from ragtables.operators.collection import collection_state
    from ragtables.operators.knn import knn_join
    from ragtables.operators.topics import usable_topics
    from ragtables.sources import tables
    adds, cols = tables.index_adds(spark, sf001), tables.collections(spark, sf001)
    state = collection_state(adds, cols).where("searchable")
    q = usable_topics(tables.topics(spark, sf001), cols)
    one = knn_join(q, state, 11).collect()
    many = knn_join(q, state, 11, record_block=3).collect()
    key = lambda r: (r.query_id, r.rank)
    assert sorted(one, key=key) == sorted(many, key=key)


def test_knn_fixture_excludes_empty_vectors(spark):
    # made-up vectors: the query [0, 0] against a, b, c and an empty vector d
    from ragtables.operators.knn import knn_join
    recs = spark.createDataFrame(
        [("c1", "a", [1.0, 0.0]), ("c1", "b", [0.0, 1.0]), ("c1", "c", [2.0, 0.0])],
        "collection string, id string, embedding array<float>")
    q = spark.createDataFrame([("c1", 1, [0.0, 0.0])],
                              "collection string, query_id bigint, embedding array<float>")
    rows = knn_join(q, recs, 5).orderBy("rank").collect()
    assert [(r.id, r.distance) for r in rows] == [("a", 1.0), ("b", 1.0), ("c", 4.0)]


def test_result_keys_numbering(spark):
    # made-up hits: ids in rank order x, x, "", x
    from ragtables.operators.topics import result_keys
    hits = spark.createDataFrame(
        [(1, 1, {"id": "x"}), (1, 2, {"id": "x"}), (1, 3, {"id": ""}), (1, 4, {"id": "x"})],
        "query_id bigint, rank int, metadata map<string,string>")
    got = [r.result_key for r in result_keys(hits).orderBy("rank").collect()]
    assert got == ["x", "x_1", "3", "x_2"]


def test_query_slugs_shared(spark, sf001):
    rows = search.query_slugs(spark, sf001).collect()
    from collections import Counter
    c = Counter(r.query_slug for r in rows)
    assert all(r.shared == (c[r.query_slug] > 1) for r in rows)


def test_subset_export_roundtrip(spark, sf001):
    import json
    from ragtables import session
    base = session.run_path(spark, "subset_test")
    rows = search.topic_subset_export(spark, sf001, k=50, base_dir=base, run="r1")
    man = search.read_manifest(spark, base + "/r1", spark.read.parquet(f"{sf001}/topics.parquet")).collect()
    per_topic = {}
    for r in rows.collect():
        per_topic.setdefault(r.query_id, []).append(r)
    assert {m.query_id for m in man} == set(per_topic)
    for m in man:
        obj = json.loads(open(m.path.replace("file:", ""), encoding="utf-8").read())
        ranked = sorted(per_topic[m.query_id], key=lambda r: r.rank)
        assert list(obj) == [r.result_key for r in ranked]
        assert m.n_records == len(ranked)
        first = obj[ranked[0].result_key]
        assert list(first) == ["QUESTION", "CONTEXTS", "LABELS", "MESHES", "YEAR",
                               "reasoning_required_pred", "reasoning_free_pred",
                               "final_decision", "LONG_ANSWER"]
        assert first["CONTEXTS"] == ranked[0].CONTEXTS
    assert len({m.path for m in man}) == len(man)


def test_hashed_topic_search_matches_bruteforce(spark, sf001):
    import pyarrow.parquet as pq
    from tests import qa_bruteforce as ref
    recs = {k: w["embedding"] for k, w in ref.built(sf001).items() if w["embed_status"] == "ok"}
    import numpy as np
    ids = sorted(recs)
    R = np.array([recs[i] for i in ids], dtype=np.float32).astype(np.float64)
    got = {}
    for r in search.hashed_topic_search(spark, sf001, k=20).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.doc_id, r.distance))
    for t in pq.read_table(f"{sf001}/topics.parquet").to_pylist():
        if not t["query_text"].strip():
            assert t["query_id"] not in got
            continue
        q = np.array(ref.hashed(t["query_text"]), dtype=np.float32).astype(np.float64)
        d = ((R - q) ** 2).sum(axis=1)
        order = sorted(range(len(ids)), key=lambda i: (round(d[i], 9), ids[i]))[:20]
        want = [ids[i] for i in order]
        mine = [x[1] for x in sorted(got[t["query_id"]])]
        assert mine == want


def test_overlap_buckets_do_not_change_result(spark):
    from ragtables.operators.topics import topic_overlap
    from tests.oracle import as_tuples, spark_rows
    # made-up hits: a hot record chosen by every topic, plus a few shared ones
    rows = [(q, "c1", "hot", 1, 0.0) for q in range(1, 30)]
    rows += [(q, "c1", f"r{q % 5}", 2, 0.5) for q in range(1, 30)]
    rows += [(q, "c2", "hot", 1, 0.0) for q in range(40, 45)]
    hits = spark.createDataFrame(rows, "query_id bigint, collection string, id string, "
                                       "rank int, distance double")
    plain = topic_overlap(hits, chunk=10_000)
    bucketed = topic_overlap(hits, chunk=1)
    cols = plain.columns
    a, b = as_tuples(spark_rows(plain), cols), as_tuples(spark_rows(bucketed), cols)
    assert a == b
    by_pair = {(r[0], r[1]): r[2] for r in a}
    assert by_pair[(1, 6)] == 2 and by_pair[(1, 2)] == 1 and (1, 40) not in by_pair


def test_search_equals_join_for_one_topic(spark, sf001):
    from ragtables.operators.topics import usable_topics
    from ragtables.sources import tables
    q = usable_topics(tables.topics(spark, sf001), tables.collections(spark, sf001))
    qid = q.agg({"query_id": "max"}).collect()[0][0]
    one = [(r.rank, r.id, r.distance) for r in
           search.knn_search(spark, sf001, query_id=qid, k=5).orderBy("rank").collect()]
    joined = [(r.rank, r.id, r.distance) for r in
              search.knn_join(spark, sf001, k=5).where(f"query_id = {qid}").orderBy("rank").collect()]
    assert one == joined and len(one) > 0


def test_nearest_to_one_vector(spark):
    from ragtables.operators.knn import nearest
    # made-up records: d has no vector and e has the wrong length
    recs = spark.createDataFrame(
        [("a", [1.0, 0.0]), ("b", [0.0, 1.0]), ("c", [2.0, 0.0]), ("d", []), ("e", [1.0])],
        "id string, embedding array<float>")
    rows = nearest(recs, [0.0, 0.0], k=5).orderBy("rank").collect()
    assert [(r.id, r.distance) for r in rows] == [("a", 1.0), ("b", 1.0), ("c", 4.0)]
    cos = nearest(recs, [1.0, 0.0], k=2, metric="cosine").orderBy("rank").collect()
    assert [r.id for r in cos] == ["a", "c"]


@pytest.mark.parametrize("metric", ["l2sq", "ip", "cosine"])
def test_norms_rule_out_only_distant_records(spark, metric):
    import numpy as np
    from ragtables.operators.knn import RecordBlock, knn_join
    pick = np.random.default_rng(4)
    scaled = [pick.normal(size=(n, 6)) * pick.lognormal(0, 2, size=(n, 1)) for n in (400, 30)]
    records, queries = ([("c", i, row.tolist()) for i, row in enumerate(side)] for side in scaled)
    found = knn_join(spark.createDataFrame(queries, "collection string, query_id long, embedding array<double>"),
                     spark.createDataFrame(records, "collection string, id long, embedding array<double>"), 5, metric, record_block=90).collect()
    R, Q = scaled
    norms = [np.linalg.norm(side, axis=1) for side in scaled]
    due = {"l2sq": ((Q[:, None] - R[None]) ** 2).sum(axis=2), "ip": 1 - Q @ R.T, "cosine": 1 - Q @ R.T / np.outer(norms[1], norms[0])}[metric]
    assert {(r.query_id, r["rank"]): r.id for r in found} == {(q, i + 1): str(r) for q in range(30) for i, r in enumerate(np.argsort(due[q])[:5])}
    if metric != "cosine":
        block = RecordBlock(np.arange(400), R, metric, 5)
        assert min(len(R[block.in_reach(Q[i:i + 1])]) for i in range(30)) < 200


def test_each_record_is_sent_once(spark):
    """Two thousand queries don't multiply the records: only queries are copied, once for each block of records."""
    from ragtables.operators.knn import knn_join
    queries = spark.range(2000).selectExpr("'c' AS collection", "id AS query_id", "array(double(id), 1D) AS embedding")
    records = spark.range(300).selectExpr("'c' AS collection", "id", "array(double(id), 0D) AS embedding")
    hits = knn_join(queries, records, 1, record_block=100)
    assert hits.where("id = least(query_id, 299)").count() == 2000
    logical = hits._jdf.queryExecution().optimizedPlan().toString()
    assert logical.count("Generate explode(sequence") == 1


def test_candidates_are_dealt_before_they_are_sorted(spark, sf0001):
    """One task scores all queries of a block; it must not sort the k candidates of each."""
    hits = search.knn_join(spark, sf0001)
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("WindowGroupLimit") < plan.index("MapInArrow")
    assert "Exchange hashpartitioning(query_id" in plan[plan.rindex("WindowGroupLimit"):plan.index("MapInArrow")]


def test_scores_held_at_a_time_are_bounded():
    import numpy as np
    from ragtables.operators import knn
    sizes = []

    class Measured(knn.RecordBlock):
        def scores(self, queries, rows):
            found = super().scores(queries, rows)
            sizes.append(found.size)
            return found

    pick = np.random.default_rng(2)
    records, queries = pick.normal(size=(40_000, 4)), pick.normal(size=(150, 4))
    found = list(Measured(np.arange(40_000).astype(str), records, "l2sq", 30_000).nearest(np.arange(150), queries))
    assert len(found) == 150 and max(sizes) <= 2_000_000


def made_up_subsets(spark):
    """Forty topics that choose the same three records, in different orders."""
    rows = [(q, "slug", 1 + (i + q) % 3, "c", f"r{i}", 0.5, f"key{i}") for q in range(40) for i in range(3)]
    places = spark.createDataFrame(rows, "query_id long, query_slug string, rank int, collection string, id string, distance double, result_key string")
    records = spark.createDataFrame([("c", f"r{i}", {"id": f"r{i}", "question": f"line {i}\n}}\n"}) for i in range(3)],
                                    "collection string, id string, metadata map<string,string>")
    return places, records


def test_shared_records_are_sent_once_to_a_batch_of_topics(spark, tmp_path):
    import json
    places, records = made_up_subsets(spark)
    plan = search.with_records(places, records)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate inline") < plan.index("Exchange")
    path = search.export_places(places, records, str(tmp_path), "r")
    topics = spark.createDataFrame([(q, "slug") for q in range(40)], "query_id long, query_text string")
    listed = search.read_manifest(spark, path, topics).collect()
    assert [r["n_records"] for r in listed] == [3] * 40
    for row in listed:
        held = json.loads(open(row["path"].replace("file://", "", 1), encoding="utf-8").read())
        assert list(held) == [f"key{i}" for i in sorted(range(3), key=lambda i: (i + row["query_id"]) % 3)]
        assert held["key1"]["QUESTION"] == "line 1\n}\n"


def test_manifest_counts_records_without_holding_whole_files(spark, tmp_path):
    places, records = made_up_subsets(spark)
    path = search.export_places(places, records, str(tmp_path), "r")
    listed = search.read_manifest(spark, path, spark.createDataFrame([(1, "a")], "query_id long, query_text string"))
    assert "from_json" not in listed._jdf.queryExecution().optimizedPlan().toString() and listed.first()["n_records"] == 3


def test_manifest_of_exported_rows_reads_no_file_again(spark, tmp_path):
    places, records = made_up_subsets(spark)
    path = search.export_places(places, records, str(tmp_path), "r")
    topics = spark.createDataFrame([(q, "slug") for q in range(40)], "query_id long, query_text string")
    listed = search.read_manifest(spark, path, topics, places)
    assert "text" not in "".join(x for x in listed._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan" in x)
    assert listed.schema == search.read_manifest(spark, path, topics).schema
    assert sorted(listed.collect()) == sorted(search.read_manifest(spark, path, topics).collect())


def test_stored_lists_are_parsed_once(spark):
    from ragtables.functions.qa import decode_list
    df = spark.createDataFrame([('["a", " b"]',), ("a\nb",), (None,)], "v string").select(decode_list("v", "contexts").alias("items"))
    # One call finds out whether the text is a JSON list, the other takes its items.
    assert df._jdf.queryExecution().optimizedPlan().toString().lower().count("from_json") == 2
    assert [row["items"] for row in df.collect()] == [["a", "b"], ["a", "b"], []]


def test_large_exports_are_compressed(spark, tmp_path, monkeypatch):
    import gzip
    import json
    places, records = made_up_subsets(spark)
    plain = search.export_places(places, records, str(tmp_path), "plain")
    monkeypatch.setattr(search, "PLAIN_RECORDS", 119)
    packed = search.export_places(places, records, str(tmp_path), "packed")
    topics = spark.createDataFrame([(q, "slug") for q in range(40)], "query_id long, query_text string")
    files = [{r["query_id"]: r for r in search.read_manifest(spark, path, topics).collect()} for path in (plain, packed)]
    assert len(files[1]) == 40
    for query_id, row in files[1].items():
        assert row["path"].endswith(".gz") and row["n_records"] == 3
        with open(files[0][query_id]["path"].replace("file://", "", 1), encoding="utf-8") as one, \
                gzip.open(row["path"].replace("file://", "", 1), "rt", encoding="utf-8") as other:
            assert list(json.load(one).items()) == list(json.load(other).items())
