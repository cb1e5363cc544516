import numpy as np
from ragtables.functions.hashing import DIM
from ragtables.operators.embed import HashedEmbedder
from ragtables.plans import search


class Flaky:
    """Made-up embedding service: fails a text's first ``n`` requests, then answers."""

    def __init__(self, fail_times, dim=4):
        self.fail_times, self.dim, self.seen = fail_times, dim, {}

    def __call__(self, texts):
        out = []
        for t in texts:
            c = self.seen.get(t, 0)
            self.seen[t] = c + 1
            limit = self.fail_times.get(t, 0)
            out.append(None if c < limit else [float(len(t))] * self.dim)
        return out


def test_embedder_retries_and_failures(spark):
    from ragtables.operators.embed import embed_text
    # made-up documents
    df = spark.createDataFrame([(1, "retry twice text"), (2, "never answered text"),
                                (3, "fine text here"), (4, " hi ")], "doc_id long, t string")
    plan = {"retry twice text": 2, "never answered text": 99}
    out = {r.doc_id: r for r in embed_text(df.coalesce(1), "t", "doc_id",
                                           lambda: Flaky(plan), pause=0.0).collect()}
    assert out["1"].embed_status == "ok" and out["1"].attempts == 3
    assert out["2"].embed_status == "failed" and out["2"].embedding == []
    assert out["3"].embed_status == "ok" and out["3"].attempts == 1
    assert out["4"].embed_status == "too_short" and out["4"].attempts == 0


def test_embedder_transport_errors(spark):
    from ragtables.operators.embed import embed_text

    class Down:
        def __call__(self, texts):
            raise OSError("made-up outage")

    df = spark.createDataFrame([(1, "some document text")], "doc_id long, t string")
    r = embed_text(df, "t", "doc_id", Down, pause=0.0).collect()[0]
    assert r.embed_status == "failed" and r.attempts == 3


def test_model_backend_matches_offline(spark, sf001):
    from ragtables.plans import qa
    model = {r.doc_id: r for r in qa.qa_embed_model(spark, sf001, lambda: HashedEmbedder(DIM)).collect()}
    for r in qa.qa_embed_hashed(spark, sf001).collect():
        assert model[r.doc_id].embed_status == "ok"
        assert np.allclose(model[r.doc_id].embedding, r.embedding, atol=1e-6)
