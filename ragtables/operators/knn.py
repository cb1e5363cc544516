"""Exact k-nearest-neighbour join over vector tables, without materialising all pairs.

Within each partition key (a collection, or a collection's cell for the approximate
join), records are hashed into blocks of about ``record_block`` rows.  Every record goes to
one block, so its vector is shuffled once however many queries there are; only queries are
copied, once per record block of their key.  Blocks stream through their task: first a
block's records, which are held, then its queries, batch by batch.  Each batch is scored in
NumPy and gives at most k candidates per query; these are dealt by query, and a windowed
top-k (cut short by WindowGroupLimit) merges the blocks.

Records are held in the order of their norms.  Those whose norms are the most promising
bound the k-th distance, and records whose norms rule out a smaller one are not
scored.

Scores are exact: a matrix product ranks the block, every record within a safe margin of
the k-th score is rescored as a sequential sum in double over the dimensions, and ties are
broken by record id.  Supported metrics:

* ``l2sq``: sum of squared differences;
* ``cosine``: 1 - a.b / (|a| |b|), zero-norm vectors left out;
* ``ip``: 1 - a.b.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragtables.operators.joins import checked_broadcast
from ragtables.operators.collection import vector_norm
from ragtables.session import raise_window_group_limit

METRICS = ("l2sq", "cosine", "ip")
# Every query emits up to k candidates per record block, so large record blocks keep the
# candidate volume (queries x record blocks x k) small.  A task holds one block.
RECORD_BLOCK = 100_000
# Queries scored at a time, and the number of scores that they may have together.
_QUERY_CHUNK, _SCORES = 128, 2_000_000


def _exact(metric: str, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Exact scores of one query against rows of ``r``, summed over dimensions in order."""
    d = q.shape[0]
    if metric == "l2sq":
        acc = np.zeros(r.shape[0])
        for j in range(d):
            diff = r[:, j] - q[j]
            acc += diff * diff
        return acc
    dot = np.zeros(r.shape[0])
    for j in range(d):
        dot += r[:, j] * q[j]
    if metric == "ip":
        return 1.0 - dot
    qq = 0.0
    for j in range(d):
        qq += q[j] * q[j]
    rr = np.zeros(r.shape[0])
    for j in range(d):
        rr += r[:, j] * r[:, j]
    return 1.0 - dot / (np.sqrt(qq) * np.sqrt(rr))


def _vectors(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column, all of one length, as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


class RecordBlock:
    """The records of one block, by norm, and the search among them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, metric: str, k: int):
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        order = np.argsort(norms, kind="stable")
        self.ids, self.vectors, self.norms = pa.array(ids[order].astype(object)), vectors[order], norms[order]
        # Where each id stands among all: ties are broken by numbers, not by texts.
        self.places = np.empty(len(ids), np.int64)
        self.places[np.argsort(ids[order], kind="stable")] = np.arange(len(ids))
        self.metric, self.k = metric, min(k, len(ids))

    def scores(self, queries: np.ndarray, rows: slice) -> np.ndarray:
        """Approximate distances of all ``queries`` to the records at ``rows``."""
        dots = queries @ self.vectors[rows].T
        norms = np.sqrt(np.einsum("ij,ij->i", queries, queries))[:, None]
        if self.metric == "ip":
            return 1.0 - dots
        if self.metric == "cosine":
            return 1.0 - dots / (norms * self.norms[None, rows])
        dots *= -2.0
        dots += norms ** 2
        dots += self.norms[None, rows] ** 2
        return dots

    def in_reach(self, queries: np.ndarray) -> slice:
        """The records that can be among the k nearest of any of ``queries``, judged by their norms."""
        n = len(self.ids)
        tried = 2 * self.k + 64
        if tried >= n or self.metric == "cosine":
            return slice(0, n)
        norms = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        start = n - tried if self.metric == "ip" else int(np.clip(np.searchsorted(self.norms, np.median(norms)) - tried // 2, 0, n - tried))
        worst = np.partition(self.scores(queries, slice(start, start + tried)), self.k - 1, axis=1)[:, self.k - 1]
        if self.metric == "ip":  # a dot product is at most the product of the norms
            least = np.where(norms > 0, (1.0 - worst) / np.maximum(norms, 1e-300), 0.0).min()
            return slice(int(np.searchsorted(self.norms, least - 1e-6 * abs(least) - 1e-6)), n)
        # a distance is at least the difference of the norms
        reach = np.sqrt(np.maximum(worst, 0.0)) * (1 + 1e-6) + 1e-6 * (norms + self.norms[-1])
        return slice(int(np.searchsorted(self.norms, (norms - reach).min())), int(np.searchsorted(self.norms, (norms + reach).max(), "right")))

    def nearest(self, qids: np.ndarray, queries: np.ndarray) -> Iterator[tuple]:
        """(query ids, rows of the records in ``ids``, distances) of the k nearest records of each query."""
        order = np.argsort(np.einsum("ij,ij->i", queries, queries), kind="stable")
        size = max(1, min(_QUERY_CHUNK, _SCORES // len(self.ids)))
        for s in range(0, len(order), size):
            chunk = order[s:s + size]
            rows = self.in_reach(queries[chunk])
            found = self.scores(queries[chunk], rows)
            places, vectors, top = self.places[rows], self.vectors[rows], self.norms[rows].max()
            kth = np.partition(found, self.k - 1, axis=1)[:, self.k - 1]
            norms = np.sqrt(np.einsum("ij,ij->i", queries[chunk], queries[chunk]))
            margin = 1e-9 * {"l2sq": norms ** 2 + top ** 2 + 1.0, "ip": norms * top + 1.0, "cosine": np.ones(len(chunk))}[self.metric]
            for i, row in enumerate(chunk):
                near = np.flatnonzero(found[i] <= kth[i] + 2.0 * margin[i])
                exact = _exact(self.metric, queries[row], vectors[near])
                best = np.lexsort((places[near], exact))[:self.k]
                yield np.full(len(best), qids[row]), rows.start + near[best], exact[best]


def _scored(metric: str, k: int):
    """Score sorted rows (_group, _query, id, qid, vec): the records of each group, then its queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, block = None, [], None
        for batch in batches:
            marks = [batch[name].to_numpy(zero_copy_only=False) for name in ("_group", "_query")]
            cuts = np.flatnonzero(np.logical_or(*(mark[1:] != mark[:-1] for mark in marks))) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(start, end - start)
                if marks[0][start] != group:
                    group, held, block = marks[0][start], [], None
                if not marks[1][start]:
                    held.append((part["id"].to_numpy(zero_copy_only=False).astype(str), _vectors(part["vec"])))
                elif held or block:
                    if block is None:
                        block, held = RecordBlock(*map(np.concatenate, zip(*held)), metric, k), []
                    out, rows = [], 0
                    for hits in block.nearest(part["qid"].to_numpy(), _vectors(part["vec"])):
                        out.append(hits)
                        rows += len(hits[0])
                        if rows >= RECORD_BLOCK:
                            yield _hits(out, block.ids)
                            out, rows = [], 0
                    if out:
                        yield _hits(out, block.ids)
    return run


def _hits(found: list[tuple], ids: pa.Array) -> pa.RecordBatch:
    qids, rows, distances = map(np.concatenate, zip(*found))
    return pa.RecordBatch.from_arrays([pa.array(qids, pa.int64()), ids.take(pa.array(rows)), pa.array(distances)],
                                      names=["qid", "id", "distance"])


def knn_join(queries: DataFrame, records: DataFrame, k: int, metric: str = "l2sq",
             keys: Sequence[str] = ("collection",), qid: str = "query_id", rid: str = "id",
             vec: str = "embedding", record_block: int = RECORD_BLOCK) -> DataFrame:
    """The k nearest records of every query within the same ``keys``.

    ``queries`` has (keys..., qid, vec) and ``records`` (keys..., rid, vec); vectors of
    one key must have one length.  Returns (qid, rank, rid, distance) with ranks 1..k by
    distance, ties by ``rid``; fewer rows when the key holds fewer records.
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    keys = list(keys)
    spark = queries.sparkSession
    rq = records.select(*keys, F.col(rid).cast("string").alias(rid),
                        F.col(vec).cast("array<double>").alias(vec))
    qq = queries.select(*keys, F.col(qid).cast("bigint").alias(qid),
                        F.col(vec).cast("array<double>").alias(vec))
    if metric == "cosine":
        rq = rq.where(vector_norm(vec) > 0)
        qq = qq.where(vector_norm(vec) > 0)
    blocks = (rq.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nr"))
              .select(*keys, F.ceil(F.col("_nr") / record_block).cast("int").alias("_blocks")))
    # One row per key: broadcast, so that no vector is shuffled by its key alone.
    blocks = checked_broadcast(blocks)
    group = F.to_json(F.struct(*keys, "_block")).alias("_group")
    rside = (rq.join(blocks, keys)
             .withColumn("_block", F.pmod(F.xxhash64(rid), F.col("_blocks")).cast("int"))
             .select(group, F.lit(False).alias("_query"), F.col(rid).alias("id"),
                     F.lit(None).cast("bigint").alias("qid"), F.col(vec).alias("vec")))
    qside = (qq.join(blocks, keys)
             .withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .select(group, F.lit(True).alias("_query"), F.lit(None).cast("string").alias("id"),
                     F.col(qid).alias("qid"), F.col(vec).alias("vec")))
    cands = (rside.unionByName(qside).repartition("_group").sortWithinPartitions("_group", "_query")
             .mapInArrow(_scored(metric, k), "qid long, id string, distance double")
             .select(F.col("qid").alias(qid), F.col("id").alias(rid), "distance")
             # One task has the candidates of all queries of a block: they are dealt out before any sort.
             .repartition(qid))
    raise_window_group_limit(spark, k)
    w = Window.partitionBy(qid).orderBy(F.col("distance"), F.col(rid))
    return (cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(qid, F.col("rank").cast("int"), rid, "distance"))


def nearest(records: DataFrame, vector, k: int = 5, metric: str = "l2sq",
            rid: str = "id", vec: str = "embedding") -> DataFrame:
    """The k records nearest to one given vector: (rank, id, distance).

    ``records`` holds (rid, vec) rows whose vectors have the length of ``vector``; rows of
    another length are left out.
    """
    spark = records.sparkSession
    q = spark.createDataFrame([(0, [float(x) for x in vector])],
                              f"query_id bigint, {vec} array<double>")
    recs = (records.where(F.size(vec) == len(vector))
            .select(F.lit(0).alias("_k"), F.col(rid), F.col(vec)))
    hits = knn_join(q.select(F.lit(0).alias("_k"), "query_id", vec), recs, k, metric,
                    keys=["_k"], rid=rid, vec=vec)
    return hits.select("rank", rid, "distance")
