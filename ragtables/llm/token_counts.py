"""Count the tokens of a byte-level BPE vocabulary without building the tokens.

Each batch's distinct pre-tokens lie end to end in one symbol array. A round finds every
pre-token's lowest-ranked pair and merges all its occurrences at once; the symbols that survive
the last round are the tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ragtables.llm.tables import text_blocks

#: How byte-level BPE cuts a text before merging.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space of Unicode; Python's own ``\s`` has four separators more.
WHITE = "\t\n\v\f\r \x85\xa0                　"
#: A pre-token always starts at a space before a visible character. Texts are cut there first, and
#: each distinct piece is cut and counted once.
PIECE_START = re.compile(f" (?![{WHITE}]|\\Z)")
#: Characters of text handled at once, and pieces whose counts a worker remembers.
BLOCK_CHARS, REMEMBERED = 2_000_000, 800_000
NO_RANK = np.iinfo(np.int32).max


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others take the code points from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Merges:
    """The merge table as sorted arrays."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.width = max(vocabulary.values()) + 1
        self.byte_ids = np.array([vocabulary[c] for c in byte_symbols()], np.int64)
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges] or [-1], np.int64)
        made = np.array([vocabulary[a + b] for a, b in merges] or [0], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int32), made

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, ``NO_RANK`` where the pair never merges."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def survivors(self, words: list[bytes]) -> np.ndarray:
        """The number of symbols left of each non-empty word after all merges."""
        counts = np.array([len(w) for w in words], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), counts)
        ranks = np.full(len(symbols), NO_RANK, np.int32)  # of each symbol with the next
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        ranks[inside] = self.rank(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[starts, len(owner)])
            least = np.minimum.reduceat(ranks, starts)
            counts[owner[starts]] = lengths
            going = np.repeat(least < NO_RANK, lengths)
            merge = going & (ranks == np.repeat(least, lengths))
            # In a run such as "aaa" the pairs overlap: take every second one, from the left.
            run = merge & np.r_[False, merge[:-1]]
            if run.any():
                place = np.arange(len(merge))
                first = np.maximum.accumulate(np.where(merge & ~run, place, 0))
                merge &= (place - first) % 2 == 0
            at = np.flatnonzero(merge)
            symbols[at] = self.made[ranks[at]]
            keep = going
            keep[at + 1] = False
            touched = np.zeros(len(symbols), bool)
            touched[at] = True
            symbols, owner, ranks, touched = symbols[keep], owner[keep], ranks[keep], touched[keep]
            stale = touched | np.r_[touched[1:], False]
            stale[-1:] = False
            ranks[touched] = NO_RANK
            new = np.flatnonzero(stale)
            new = new[owner[new] == owner[new + 1]]
            ranks[new] = self.rank(symbols[new], symbols[new + 1])
        return counts


def counter(tokenizer: str) -> Callable[[list[str | None]], list[int]]:
    """A function that counts the tokens of texts, from the text of a ``tokenizer.json``.

    The file's added tokens count as one token wherever they stand in a text. Only plain
    byte-level BPE is taken; a file that asks for more raises ``ValueError``.
    """
    spec = json.loads(tokenizer)
    model, cut, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
    if (model["type"] != "BPE" or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space")
            or not cut.get("use_regex", True) or spec["normalizer"] or model.get("ignore_merges")
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
        raise ValueError("only plain byte-level BPE files are supported")
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    merges, find = Merges(model["vocab"], pairs), regex.compile(PRE_TOKEN).findall
    names = sorted((t["content"] for t in added), key=len, reverse=True)
    special = regex.compile("|".join(map(regex.escape, names))) if names else None
    known: dict[str | tuple[str], int] = {}

    def learn(new: list[str | tuple[str]]) -> None:
        cuts = [find(piece[0]) if isinstance(piece, tuple) else
                (" " + piece,) if piece.isalpha() else find(" " + piece) for piece in new]
        words = [*set(chain.from_iterable(cuts))]
        counts = dict(zip(words, merges.survivors([w.encode() for w in words]).tolist()))
        known.update((piece, sum(map(counts.__getitem__, cut))) for piece, cut in zip(new, cuts))

    def count(texts: list[str | None]) -> list[int]:
        out: list[int] = []
        for part in text_blocks(texts, BLOCK_CHARS):
            extra, cuts = [], []
            for text in texts[part]:
                between = special.split(text or "") if special else [text or ""]
                extra.append(len(between) - 1)
                cuts.append([piece for x in between for piece in pieces(x)])
            if len(known) > REMEMBERED:
                known.clear()
            learn([*set(chain.from_iterable(cuts)).difference(known)])
            out += [n + sum(map(known.__getitem__, words)) for n, words in zip(extra, cuts)]
        return out

    return count


def pieces(text: str) -> list[str | tuple[str]]:
    """The pieces of a text: the first in a tuple, the others without the space before them."""
    if text.endswith(" ") or any(" " + c in text for c in WHITE):
        first, *others = PIECE_START.split(text)
    else:
        first, *others = text.split(" ")
    return [(first,), *others]


def n_tokens(text: Column, tokenizer: str) -> Column:
    """The token count of a text column, whole texts, null counting as empty.

    ``tokenizer`` is the content of a ``tokenizer.json``: read on the driver and sent along, so
    that executors need no file.
    """
    @F.pandas_udf(LongType())
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(tokenizer)
        for texts in batches:
            yield pd.Series(count(texts.tolist()), dtype="int64")

    return counted(text)


def with_token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and over_limit.

    Null and empty texts have 0 bytes and 0 tokens. Other columns of ``docs`` are not read.
    """
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          n_tokens(F.col("text"), tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
