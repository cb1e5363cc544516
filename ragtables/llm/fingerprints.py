"""Fingerprints of documents by consistent weighted sampling (Ioffe, 2010).

Every word of a text weighs as often as it occurs. For each of ``samples`` numbers and each word, a hash gives
two gamma-distributed values and a uniform one; they cut the word's weight to a step near it and score that step. The
lowest score of all words is the sample. Two texts have the same sample with a chance of the generalised
Jaccard similarity of their weights, the sum of the lesser weights over the sum of the greater ones; so the share
of equal samples estimates it, with a standard error of at most 1 / (2 * sqrt(samples)).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragtables.functions.text import let

SAMPLES = 48
#: Hexadecimal digits that a fingerprint keeps of each sample.
DIGITS = 4


def weighted_words(text: Column) -> Column:
    """The distinct words of a text as an array of (word, weight), the word as a 64-bit hash."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    hashes = F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))

    def runs(sorted_hashes: Column) -> Column:
        starts = F.filter(F.transform(sorted_hashes, lambda x, i: F.when((i == 0) | (x != F.get(sorted_hashes, i - 1)), i)),
                          lambda i: i.isNotNull())
        return let(starts, lambda at: F.transform(at, lambda start, i: F.struct(
            F.get(sorted_hashes, start).alias("word"),
            (F.coalesce(F.get(at, i + 1), F.size(sorted_hashes)) - start).alias("weight"))))

    return let(hashes, runs)


def _uniform(bits: str, start: int, size: int) -> str:
    """A number between 0 and 1, both excluded, from ``size`` of the 64 ``bits``."""
    return f"((shiftrightunsigned({bits}, {start}) & {(1 << size) - 1}L) + 0.5D) * {2.0 ** -size!r}D"


def score(word: str, log_weight: str, sample: int) -> Column:
    """The score of a word's weight for one sample.

    With r and c from Gamma(2, 1) and b from Uniform(0, 1), the weight w is cut to y = exp(r (t - b)) for
    t = floor(ln w / r + b); the score is c / (y exp(r)). One SQL text for each sample is far quicker to plan than
    dozens of column calls.
    """
    first = f"xxhash64({word}, {sample})"
    second = f"xxhash64({first})"
    r = f"(-ln({_uniform(first, 0, 21)} * {_uniform(first, 21, 21)}))"
    c = f"(-ln({_uniform(second, 0, 32)} * {_uniform(second, 32, 32)}))"
    b = f"({_uniform(first, 42, 22)})"
    return F.expr(f"{c} * exp(-{r} * (floor({log_weight} / {r} + {b}) + 1D - {b}))")


def fingerprints(docs: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """The fingerprint of each document of ``docs``: (keys..., fingerprint), one row for each value of ``keys``.

    Equal texts have equal fingerprints. Null, empty and blank texts share one of their own. Rows with the same keys, null
    or not, count as one document that has every word as often as the row with most of it. Each task reduces its texts
    to their samples, so only those are shuffled. Other columns are not read.
    """
    keys = list(keys)
    words = docs.select(*keys, F.explode_outer(weighted_words(F.col(text))).alias("_word"))
    words = words.select(*keys, F.col("_word.word").alias("_word"), F.ln("_word.weight").alias("_log_weight"))
    least = words.groupBy(*keys).agg(*(F.min(score("_word", "_log_weight", i)).alias(f"_{i}") for i in range(samples)))
    digits = (F.expr(f"lower(lpad(hex(xxhash64(_{i}) & {16 ** DIGITS - 1}L), {DIGITS}, '0'))") for i in range(samples))
    return least.select(*keys, F.concat(*digits).alias("fingerprint"))


def likeness(left: Column, right: Column) -> Column:
    """The share of equal samples of two fingerprints, from 0 to 1; null if either is null."""
    samples = F.length(left) / DIGITS
    starts = F.sequence(F.lit(1), F.length(left), F.lit(DIGITS))
    same = F.filter(starts, lambda at: F.substr(left, at, F.lit(DIGITS)) == F.substr(right, at, F.lit(DIGITS)))
    return F.when(left.isNotNull() & right.isNotNull(), F.size(same) / samples)
