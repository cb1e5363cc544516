"""Judge documents by their lines: a chain model labels each line as content or boilerplate.

A linear-chain conditional random field learns from the lines of documents with a quality label. Viterbi
decoding labels a text's lines together; the text is kept if enough of its words stand in content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragtables.llm import chain
from ragtables.llm.tables import excerpt, text_blocks

#: The sample to learn from: labelled documents, and characters of a text at most.
SAMPLE_TEXTS, TEXT_CHARS = 1500, 20_000
#: Characters of text handled at once, and the least share of words in content lines to keep a text.
BLOCK_CHARS, CONTENT_SHARE = 1_000_000, 0.5
SYMBOLS, SPACES = b"#*$%&|<>", b" \t\n\v\f\r"
#: Bounds of the bins of a line's features, in the order of ``line_features``.
BINS = (
    (1, 2, 3, 5, 8, 15, 30, 80),  # words
    (2, 3, 4, 5, 6, 8, 12, 20),  # mean letters of a word
    (0.001, 0.01, 0.03, 0.08, 0.15, 0.3),  # share of symbols
    (0.001, 0.02, 0.05, 0.1, 0.2, 0.5, 0.8),  # share of capitals
    (0.001, 0.02, 0.05, 0.1, 0.3, 0.6),  # share of digits
    (0.01, 0.03, 0.06, 0.1, 0.2, 0.4),  # share of other punctuation
    (0.5,),  # ends a sentence
    (0.5,),  # first line
)
OFFSETS = np.cumsum([0] + [len(b) + 1 for b in BINS])
OUTPUT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double")

_CLASS = np.zeros(256, np.int64)
_CLASS[[*range(65, 91)]] = 1
_CLASS[[*range(48, 58)]] = 2
_CLASS[[*SYMBOLS]] = 3
_CLASS[[b for b in range(33, 127) if not chr(b).isalnum() and b not in SYMBOLS]] = 4
_CLASS[[*SPACES]] = 5


def line_features(lines: list[bytes], words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The binned features of non-empty lines: a row of feature numbers for each."""
    sizes = np.array([len(line) for line in lines])
    starts = np.cumsum(sizes) - sizes
    classes = _CLASS[np.frombuffer(b"".join(lines), np.uint8)]
    capitals, digits, symbols, marks, spaces = (np.add.reduceat(classes == k, starts, dtype=np.int64) for k in range(1, 6))
    seen = np.maximum(sizes - spaces, 1)
    ends = np.array([line.rstrip()[-1:] in (b".", b"!", b"?", b":") for line in lines])
    values = (words, seen / np.maximum(words, 1), symbols / seen, capitals / seen, digits / seen, marks / seen, ends, first)
    return np.stack([np.digitize(v, b) + at for v, b, at in zip(values, BINS, OFFSETS)], axis=1)


def content_lines(text: bytes) -> tuple[list[bytes], list[int]]:
    """Lines of a text that have a word, and their numbers of words."""
    both = [(line, n) for line in text.split(b"\n") if (n := len(line.split()))]
    return [line for line, _ in both], [n for _, n in both]


class Model:
    """Feature weights and label changes for boilerplate (0) and content (1)."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    def content(self, lines: list[bytes], words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Which lines are content; ``lengths`` counts the lines of each text, none of them 0."""
        if not lines:
            return np.zeros(0, bool)
        first = np.zeros(len(lines), bool)
        first[np.cumsum(lengths) - lengths] = True
        scores = self.weights[line_features(lines, words, first)].sum(axis=1)
        return chain.best_labels(scores, self.moves, lengths) == 1


def learn(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_TEXTS) -> Model:
    """Fit a model to ``docs`` (doc_id, text) with ``labels`` (doc_id, quality), 1 for good texts.

    Every line bears its document's label; the model finds what the lines of either kind share. It
    learns from at most ``most`` labelled texts, chosen by hash, and from an excerpt of those over ``TEXT_CHARS``
    characters. Without both kinds of label, it takes every line for content.
    """
    chosen = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    sample = (docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("quality", excerpt(F.col("text"), TEXT_CHARS).alias("text")).orderBy(F.xxhash64("text"), "quality").limit(most).toPandas().sort_values(["quality", "text"]))
    lines, words, lengths, kinds = [], [], [], []
    for quality, text in sample.itertuples(index=False):
        found, counts = content_lines(text.encode("utf-8", "surrogatepass"))
        if found:
            lines += found
            words += counts
            lengths.append(len(found))
            kinds += [int(quality)] * len(found)
    if len(set(kinds)) < 2:
        return Model(np.tile([0.0, 1.0], (OFFSETS[-1], 1)), np.zeros((2, 2)))
    lengths = np.array(lengths)
    first = np.zeros(len(lines), bool)
    first[np.cumsum(lengths) - lengths] = True
    features = line_features(lines, np.array(words), first)
    return Model(*chain.fit(features, np.array(kinds), lengths, OFFSETS[-1], 2))


def repeated_words(words: list[bytes], counts: np.ndarray, window: int = 3) -> np.ndarray:
    """For each text, its words inside windows that occur twice or more in it.

    ``words`` holds the texts' words end to end, ``counts`` their numbers.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    n = len(words) - window + 1
    if n < 1:
        return np.zeros(len(counts), np.int64)
    codes, distinct = pd.factorize(np.array([*words, b""], object)[:-1])
    keys = codes
    for k in range(1, window):
        keys, _ = pd.factorize(keys[:n + window - 1 - k] * np.int64(len(distinct)) + codes[k:])
    inside = np.flatnonzero(owner[:n] == owner[window - 1:])
    keys, _ = pd.factorize(keys[inside] * np.int64(len(counts)) + owner[inside])
    again = inside[np.bincount(keys, minlength=1)[keys] > 1]
    hit = np.zeros(len(words), bool)
    for k in range(window):
        hit[again + k] = True
    return np.bincount(owner[hit], minlength=len(counts))


def _measured(texts: list[str | None], model: Model) -> pd.DataFrame:
    data = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    words = [d.split() for d in data]
    n_words = np.array([len(w) for w in words])
    lines, line_words, lengths, repeated = [], [], [], []
    for d in data:
        found, counts = content_lines(d)
        lines += found
        line_words += counts
        lengths.append(len(found))
        repeated.append(len(found) - len(set(found)))
    line_words, lengths = np.array(line_words, np.int64), np.array(lengths)
    content = model.content(lines, line_words, lengths[lengths > 0])
    owner = np.repeat(np.arange(len(texts)), lengths)
    kept = np.bincount(owner[content], line_words[content], len(texts))
    return pd.DataFrame({
        "n_words": n_words,
        "word_chars": [len(t or "") - len(d) + len(d.translate(None, SPACES)) for t, d in zip(texts, data)],
        "n_symbols": [len(d) - len(d.translate(None, SYMBOLS)) for d in data],
        "n_dup_lines": repeated,
        "n_repeat_words": repeated_words([w for found in words for w in found], n_words),
        "content_share": kept / np.maximum(n_words, 1)})


def measures(text: Column, model: Model) -> Column:
    """Counts and the content share of a text column, as a struct."""
    @F.pandas_udf(OUTPUT)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            values = texts.tolist()
            yield pd.concat([_measured(values[part], model) for part in text_blocks(values, BLOCK_CHARS)]
                            or [_measured([], model)], ignore_index=True)

    return measured(text)


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), judged by rules and by a model fitted to ``labels``.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (under 50
    words, or over half of them in repeated three-word windows), kept and content_share. Texts that fail
    the rules are never kept; null texts have no words. Other columns are not read.
    """
    judged = docs.select("doc_id", measures(F.col("text"), learn(docs, labels)).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         (~failed & (F.col("content_share") >= CONTENT_SHARE)).alias("kept"), "content_share")
