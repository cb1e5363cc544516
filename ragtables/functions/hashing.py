"""The offline embedder: signed feature hashing of lower-cased tokens (Weinberger et al., 2009).

For each whitespace-separated token of the lower-cased text, ``h`` is the first eight hex
digits of the MD5 of its UTF-8 bytes read as an unsigned integer; slot ``h mod dim`` gets
+1 when ``floor(h / dim)`` is even and -1 otherwise.  The counts are divided by their
Euclidean norm; an all-zero vector stays zero.  Everything is a Spark expression, so the
embedder runs inside the JVM and needs no model or service.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ragtables.functions.text import col, let, py_split

MODEL_NAME = "hash-64"
DIM = 64


def token_hashes(text) -> Column:
    """The 32-bit hash of every token, in text order."""
    toks = py_split(F.lower(col(text)))
    return F.transform(toks, lambda t: F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("bigint"))


def hashed_counts(text, dim: int = DIM) -> Column:
    """Signed token counts per slot, as array<bigint> of length ``dim``.

    Each token becomes +-(slot + 1), the sign carrying the hash's parity bit above the
    slot.  The codes are sorted natively, runs of equal codes give (code, count) pairs,
    and every slot looks up its positive and negative count: about two lambda calls per
    token plus a constant per row, instead of one per token and slot.
    """
    signed = F.transform(token_hashes(text), lambda h: F.when(
        F.floor(h / dim) % 2 == 0, h % dim + 1).otherwise(-(h % dim + 1)))

    def from_sorted(s):
        n = F.size(s)
        ends = F.filter(F.transform(s, lambda x, i: F.struct(x.alias("x"), i.alias("i"))),
                        lambda e: (e["i"] == n - 1) | (F.get(s, e["i"] + 1) != e["x"]))

        def per_slot(ends_):
            runs = F.transform(ends_, lambda e, j: F.struct(
                e["x"].alias("k"),
                (e["i"] - F.coalesce(F.get(ends_, j - 1)["i"], F.lit(-1))).cast("bigint")
                .alias("v")))
            return let(F.map_from_entries(runs), lambda m: F.transform(
                F.sequence(F.lit(1).cast("bigint"), F.lit(dim).cast("bigint")),
                lambda i: F.coalesce(F.try_element_at(m, i), F.lit(0).cast("bigint"))
                - F.coalesce(F.try_element_at(m, -i), F.lit(0).cast("bigint"))))
        return let(ends, per_slot)
    return let(F.array_sort(signed), from_sorted)


def hashed_embedding(text, dim: int = DIM) -> Column:
    """The unit-normalised hashed vector of ``text`` as array<float>."""
    return _normalise(hashed_counts(text, dim))


def _normalise(counts: Column) -> Column:
    def scaled(v):
        norm = F.sqrt(F.aggregate(v, F.lit(0).cast("bigint"), lambda acc, c: acc + c * c)
                      .cast("double"))
        return let(norm, lambda nv: F.transform(v, lambda c: F.when(nv == 0, F.lit(0.0))
                                                .otherwise(c.cast("double") / nv).cast("float")))
    return let(counts, scaled)
