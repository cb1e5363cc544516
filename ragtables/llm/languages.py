"""Tell the language of whole texts from labels of their words.

A linear-chain conditional random field labels every word by its letters: affixes, n-grams and a
lexicon of whole words. Learned changes between labels keep neighbouring words together, yet let a text
switch. Forward-backward gives each word's probabilities; the text's language is the likeliest over all words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ragtables.llm import chain
from ragtables.llm.tables import excerpt, text_blocks

#: The sample to learn from: texts for each language, and characters of a text at most.
TEXTS_EACH, TEXT_CHARS = 100, 20_000
#: Hash slots of the features, and characters of text handled at once.
SLOTS, BLOCK_CHARS = 1 << 16, 1_000_000
LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of words, end to end, and where each word's begin.

    A word between marks gives its bigrams and trigrams, of which those with a mark are affixes, and
    one feature for the whole word.
    """
    marked = "".join(f"\x02{w}\x03" for w in words)
    codes = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words])
    starts = np.cumsum(sizes) - sizes
    padded = np.r_[codes, np.zeros(2, np.uint64)]
    two = codes * np.uint64(0x9E3779B97F4A7C15) + padded[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
    three = two * np.uint64(3) + padded[2:] * np.uint64(0x165667B19E3779F9)
    place = np.arange(len(codes)) - np.repeat(starts, sizes)
    whole = np.add.reduceat(codes * (np.uint64(0x27D4EB2F165667C5) * (place.astype(np.uint64) * np.uint64(2) + np.uint64(1)) ** np.uint64(3)), starts)
    # Each word of n marked characters has n - 1 bigrams, n - 2 trigrams and itself.
    table = np.stack([two, three], axis=1)
    table[starts + sizes - 1, 0] = whole
    table ^= table >> np.uint64(29)
    table *= np.uint64(0xBF58476D1CE4E5B9)
    keep = np.ones(table.shape, bool)
    keep[starts + sizes - 1, 1] = keep[starts + sizes - 2, 1] = False
    counts = 2 * sizes - 2
    return (table >> np.uint64(48)).astype(np.int64)[keep], np.cumsum(counts) - counts


@dataclass
class Model:
    """Languages, feature weights and label changes."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        out: list[tuple[str, float]] = []
        for part in text_blocks(texts, BLOCK_CHARS):
            out += self._block(texts[part])
        return out

    def _block(self, texts: list[str | None]) -> list[tuple[str, float]]:
        # A line is one sequence.
        words, lengths, owner = [], [], []
        for i, text in enumerate(texts):
            for line in (text or "").lower().split("\n"):
                if found := LETTERS.findall(line):
                    words += found
                    lengths.append(len(found))
                    owner.append(i)
        if not words or not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        codes, distinct = pd.factorize(np.array(words, object))
        features, starts = word_features(distinct.tolist())
        scores = np.add.reduceat(self.weights[features], starts, axis=0)
        lengths = np.array(lengths)
        chance, _ = chain.marginals(scores[codes].astype(float), self.moves, lengths)
        # Numerals such as a superscript two are no letters.
        chance *= np.array([w.isalpha() or any(map(str.isalpha, w)) for w in distinct])[codes, None]
        total = np.zeros((len(texts), len(self.languages)))
        np.add.at(total, np.repeat(owner, lengths), chance)
        all_words = total.sum(axis=1)
        return [(self.languages[k], min(1.0, float(row[k] / n))) if n else (UNKNOWN, 0.0)
                for row, n, k in zip(total, all_words, total.argmax(axis=1))]


def learn(docs: DataFrame, each: int = TEXTS_EACH) -> Model:
    """Fit a model to ``docs`` (doc_id, text, lang), from a bounded sample of ``each`` texts a language.

    Rows without a language or text are left out; of texts over ``TEXT_CHARS`` it reads an excerpt. Lines of
    different texts are chained, so that the model sees words where the language changes.
    """
    usable = (docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .select("lang", "text", F.xxhash64("doc_id", "text").alias("key")))
    order = Window.partitionBy("lang").orderBy("key")
    chosen = usable.select("key", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= each)
    sample = (usable.join(F.broadcast(chosen.select("key", "lang").distinct()), ["key", "lang"])
              .select("lang", excerpt(F.col("text"), TEXT_CHARS).alias("text")).distinct().toPandas().sort_values(["lang", "text"]))
    languages = sorted(sample["lang"].unique())
    pieces = [(languages.index(lang), found) for lang, text in sample.itertuples(index=False)
              for line in text.lower().split("\n") if (found := LETTERS.findall(line))]
    if not pieces:
        return Model([], np.zeros((SLOTS, 0), np.float32), np.zeros((0, 0)))
    order = np.random.default_rng(7).permutation(len(pieces))
    chained = [[pieces[i] for i in order[at:at + 4]] for at in range(0, len(order), 4)]
    words = [w for group in chained for _, found in group for w in found]
    labels = np.array([label for group in chained for label, found in group for _ in found])
    lengths = np.array([sum(len(found) for _, found in group) for group in chained])
    codes, distinct = pd.factorize(np.array(words, object))
    return Model(languages, *_fit(distinct.tolist(), codes, labels, lengths, len(languages)))


def _fit(distinct: list[str], codes: np.ndarray, labels: np.ndarray, lengths: np.ndarray, kinds: int,
         rounds: int = 25, rate: float = 0.5) -> tuple[np.ndarray, np.ndarray]:
    """Gradient steps as in :func:`chain.fit`, with each distinct word's features summed once."""
    features, starts = word_features(distinct)
    word = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(features)]))
    weights, moves, seen = np.zeros((SLOTS, kinds)), np.zeros((kinds, kinds)), np.zeros((kinds, kinds))
    squares, move_squares = np.full(weights.shape, 1e-9), np.full(moves.shape, 1e-9)
    inner = np.setdiff1d(np.arange(len(labels)), np.cumsum(lengths) - 1)
    np.add.at(seen, (labels[inner], labels[inner + 1]), 1)
    right = np.eye(kinds)[labels]
    for _ in range(rounds):
        scores = np.add.reduceat(weights[features], starts, axis=0)
        chance, expected = chain.marginals(scores[codes], moves, lengths)
        off = right - chance
        for k in range(kinds):
            by_word = np.bincount(codes, off[:, k], len(distinct))
            slope = np.bincount(features, by_word[word], SLOTS) / len(labels) - 1e-6 * weights[:, k]
            squares[:, k] += slope**2
            weights[:, k] += 0.1 * rate * slope / np.sqrt(squares[:, k])
        slope = (seen - expected) / len(labels)
        move_squares += slope**2
        moves += rate * slope / np.sqrt(move_squares)
    return weights.astype(np.float32), moves


def language(text: Column, model: Model) -> Column:
    """A text column's language and score, as a struct (lang_pred, score)."""
    @F.pandas_udf("lang_pred string, score double")
    def told(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(model.predict(texts.tolist()), columns=["lang_pred", "score"])

    return told(text)


def with_languages(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang): doc_id, held_out, lang_pred and score.

    A fifth of the documents, by crc32 of the doc_id, is held out; the model learns from the others.
    Null texts and texts without a letter are ``und`` with score 0. Predictions use the text alone.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("told")).select(
        "doc_id", "held_out", "told.lang_pred", "told.score")
