"""Embedding through a model service, batched per task with timeout and retry.

The service protocol is that of a local embedding server: a POST of
``{"model": ..., "prompt": ...}`` answered by ``{"embedding": [...]}``.  Each Spark task
opens one client, cuts its Arrow batches into requests of ``batch_size`` texts, sends a
request's texts concurrently, and retries texts that failed or came back without a vector
up to ``attempts`` times, ``pause`` seconds apart.  A text that never gets a vector is
kept with status ``failed``; it never fails the task.
"""

from __future__ import annotations

import hashlib
import json
import math
import time
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Iterator, Optional, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragtables.functions.qa import embeddable
from ragtables.functions.text import strip

Vector = Optional[list]
Transport = Callable[[Sequence[str]], Sequence[Vector]]


class HttpEmbedder:
    """Calls an embedding endpoint once per text, ``concurrency`` texts at a time."""

    def __init__(self, url: str, model: str, timeout: float = 30.0, concurrency: int = 50):
        self.url, self.model, self.timeout, self.concurrency = url, model, timeout, concurrency
        self._pool = None

    def _one(self, text: str) -> Vector:
        body = json.dumps({"model": self.model, "prompt": text}).encode("utf-8")
        req = urllib.request.Request(self.url, data=body,
                                     headers={"Content-Type": "application/json"})
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            vec = json.loads(resp.read().decode("utf-8")).get("embedding")
        return vec or None

    def __call__(self, texts: Sequence[str]) -> Sequence[Vector]:
        if self._pool is None:
            self._pool = ThreadPoolExecutor(max_workers=self.concurrency)
        futures = [self._pool.submit(self._one, t) for t in texts]
        out = []
        for f in futures:
            try:
                out.append(f.result())
            except Exception:
                out.append(None)
        return out


class HashedEmbedder:
    """In-process transport computing the offline hashed embedding of each text.

    It follows the same rule as ``ragtables.functions.hashing`` and stands in for a model
    service where none is reachable.
    """

    def __init__(self, dim: int = 64):
        self.dim = dim

    def __call__(self, texts: Sequence[str]) -> Sequence[Vector]:
        return [hashed_vector(t, self.dim) for t in texts]


def hashed_vector(text: str, dim: int = 64) -> list:
    counts = [0] * dim
    for tok in text.lower().split():
        h = int(hashlib.md5(tok.encode("utf-8")).hexdigest()[:8], 16)
        counts[h % dim] += 1 if (h // dim) % 2 == 0 else -1
    norm = math.sqrt(sum(c * c for c in counts))
    return [0.0 if norm == 0 else c / norm for c in counts]


def _embed_partition(make_transport: Callable[[], Transport], batch_size: int, attempts: int,
                     pause: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = make_transport()
        for pdf in batches:
            vectors: list = [None] * len(pdf)
            tries = [0] * len(pdf)
            texts = pdf["_text"].tolist()
            todo_all = [i for i, ok in enumerate(pdf["_eligible"].tolist()) if ok]
            for start in range(0, len(todo_all), batch_size):
                todo = todo_all[start:start + batch_size]
                for attempt in range(attempts):
                    if not todo:
                        break
                    if attempt:
                        time.sleep(pause)
                    try:
                        got = list(transport([texts[i] for i in todo]))
                    except Exception:
                        got = [None] * len(todo)
                    left = []
                    for i, v in zip(todo, got):
                        tries[i] += 1
                        if v:
                            vectors[i] = [float(x) for x in v]
                        else:
                            left.append(i)
                    todo = left
            status = ["too_short" if not e else ("ok" if v else "failed")
                      for e, v in zip(pdf["_eligible"].tolist(), vectors)]
            yield pd.DataFrame({
                "_id": pdf["_id"],
                "embedding": [v if v else [] for v in vectors],
                "embed_status": status,
                "attempts": tries,
            })
    return run


def sent_text(text_col: str, role: str) -> tuple[Column, Column]:
    """The text that a model is asked about, and whether it is asked: see :func:`embed_text`."""
    if role == "document":
        return strip(text_col), embeddable(F.col(text_col))
    return F.col(text_col), F.col(text_col).isNotNull()


def embed_text(df: DataFrame, text_col: str, id_col: str,
               make_transport: Callable[[], Transport], role: str = "document",
               batch_size: int = 50, attempts: int = 3, pause: float = 2.0) -> DataFrame:
    """Embed ``text_col`` through a model service; returns (id, embedding, status, attempts).

    Documents are stripped and those under five characters are not sent (status
    ``too_short``); queries are sent verbatim.  ``make_transport`` is called once per
    task and must return a callable from a list of texts to a list of vectors (None for
    a missing vector); it may raise, which counts as a failed attempt for the request.
    """
    text, eligible = sent_text(text_col, role)
    prepared = df.select(F.col(id_col).cast("string").alias("_id"),
                         F.coalesce(text, F.lit("")).alias("_text"),
                         eligible.alias("_eligible"))
    schema = T.StructType([
        T.StructField("_id", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("embed_status", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
    ])
    out = prepared.mapInPandas(_embed_partition(make_transport, batch_size, attempts, pause),
                               schema)
    return out.withColumnRenamed("_id", id_col)
