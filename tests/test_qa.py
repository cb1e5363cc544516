import json

import pytest

from ragtables.plans import qa
from tests import qa_bruteforce as ref

DIRS = ["sf001", "odd"]


def close(a, b, tol=1e-6):
    return len(a) == len(b) and all(abs(x - y) <= tol for x, y in zip(a, b))


@pytest.mark.parametrize("which", DIRS)
def test_unpivot(spark, request, which):
    d = request.getfixturevalue(which)
    want = {k: v[:2] for k, v in ref.unpivot(d).items()}
    got = {(r.file_name, r.doc_id): (r.n_fields, r.duplicated)
           for r in qa.qa_records_unpivot(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("which", DIRS)
def test_quarantine(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r.file_name: (r.valid, r.n_keys, r.n_null, r.n_duplicate_keys, r.n_records, r.reason)
           for r in qa.qa_files_quarantine(spark, d).collect()}
    assert got == ref.file_summary(d)


@pytest.mark.parametrize("which", DIRS)
def test_conform(spark, request, which):
    d = request.getfixturevalue(which)
    want = ref.conform(d)
    rows = qa.qa_conform(spark, d).collect()
    assert len(rows) == len(want)
    for r in rows:
        w = want[r.doc_id]
        assert r.asDict() == {k: w[k] for k in r.asDict()}


@pytest.mark.parametrize("which", DIRS)
def test_rag_text(spark, request, which):
    d = request.getfixturevalue(which)
    want = ref.conform(d)
    rows = qa.qa_rag_text(spark, d).collect()
    assert len(rows) == len(want)
    for r in rows:
        w = want[r.doc_id]
        assert r.rag_text == ref.rag_text(w)
        assert r.rag_text_compact == ref.rag_compact(w)
        assert r.embeddable == (len(ref.rag_text(w).strip()) >= 5)


def test_keyed_export_shards(spark, sf001):
    from ragtables import session
    want = {k for k, w in ref.built(sf001).items() if w["embed_status"] == "ok"}
    for shards in (1, 3):
        path = session.run_path(spark, "keyed_export")
        recs = qa.built_records(spark, sf001)
        qa.keyed_export(recs, path, shards)
        rows = qa.read_keyed_export(spark, path).collect()
        assert sorted(r.doc_id for r in rows) == sorted(want)
        assert {r.shard for r in rows} <= set(range(shards))
        import glob
        objs = glob.glob(path.replace("file:", "") + "/shard=*/*.txt")
        assert len(objs) == len({r.shard for r in rows})
        for f in objs:
            obj = json.loads(open(f, encoding="utf-8").read())
            for k, v in obj.items():
                assert v["doc_id"] == k and "rag_text" in v and "embedding" in v


def test_embedded_copy_roundtrip(spark, sf001):
    want = ref.built(sf001)
    rows = qa.embedded_copy_write(spark, sf001).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert close(r.embedding, want[r.doc_id]["embedding"])
        assert r.LABELS == want[r.doc_id]["LABELS"]


def test_metadata_encode(spark, sf001):
    want = ref.built(sf001)
    for r in qa.metadata_encode(spark, sf001).collect():
        assert r.metadata == ref.metadata(want[r.doc_id])


def test_status_split(spark, odd):
    want = ref.built(odd)
    for r in qa.embed_status_split(spark, odd).collect():
        ok = want[r.doc_id]["embed_status"] == "ok"
        assert r.kept == ok and r.reason == (None if ok else "too_short")


from tests.oracle import assert_same


@pytest.mark.parametrize("which", DIRS)
@pytest.mark.parametrize("job,sql", [
    (qa.qa_records_unpivot, qa.QA_RECORDS_UNPIVOT_SQL),
    (qa.qa_conform, qa.QA_CONFORM_SQL),
    (qa.qa_rag_text, qa.QA_RAG_TEXT_SQL),
    (qa.qa_embed_hashed, qa.QA_EMBED_HASHED_SQL),
    (qa.qa_index_build, qa.QA_INDEX_BUILD_SQL),
    (qa.embed_status_split, qa.EMBED_STATUS_SPLIT_SQL),
    (qa.metadata_encode, qa.METADATA_ENCODE_SQL),
    (qa.ingest_report, qa.INGEST_REPORT_SQL),
    (qa.qa_files_quarantine, qa.QA_FILES_QUARANTINE_SQL),
    (qa.keyed_json_export, qa.KEYED_JSON_EXPORT_SQL),
    (qa.qa_upload_vs_index, qa.QA_UPLOAD_VS_INDEX_SQL),
], ids=["unpivot", "conform", "rag", "hashed", "build", "split", "encode", "report", "quarantine",
        "keyed", "upload"])
def test_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), sql, d)
