"""Find collocations: phrases whose words stand together far more often than by chance.

Phrases are counted in counting quotient filters. A phrase is packed as the number of its first words, itself a
counted phrase, and the number of its last word. An invertible permutation spreads the packed numbers evenly; its high
bits, the quotient, give the place in a filter, and only the rest, the remainder, is stored there with the
count. So filters are compact, and nothing is lost. Each block of text fills filters of its own, and those of the same
slice of the permuted numbers are merged. A phrase can't be more frequent than its parts, so
that longer ones are only counted where the shorter ones in them are frequent.

No dictionary is ever sent to all tasks: each block looks up just its own words and phrases in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragtables.llm.tables import arrow_batches, likely, running_sum, saved, spread
from ragtables.session import raise_window_group_limit

#: Bytes of text that are counted at once.
BLOCK_BYTES = 4_000_000
#: Bytes of counted blocks and filters that a task hands to Python at once: their rows take megabytes.
BATCH_BYTES = 4_000_000
#: Words of text for each slice of the filters: more text has more slices, not larger ones.
SLICE_WORDS = 1_000_000
#: Words that split a text into pieces, once each stands between spaces.
BREAKS = r"[.,;:!?\x0A-\x0D]"
NUMBERS = np.dtype("<i8")
BLOCKS = "block long, lang string, total long, words array<string>, counts array<long>, codes binary"
PARTS = "slice int, block long, filter binary"
COUNTED = ("slice int, block long, codes array<long>, places array<long>, firsts array<long>, lasts array<long>, "
           "counts array<long>")


def compressed(numbers: np.ndarray) -> bytes:
    """An array of whole numbers as bytes: those of a whole block stay small in Spark's rows."""
    width = 8 if len(numbers) and max(-int(numbers.min()), int(numbers.max())) >> 31 else 4
    data = numbers.astype(f"<i{width}").tobytes()
    return bytes([width]) + len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def expanded(data: bytes) -> np.ndarray:
    numbers = np.frombuffer(pa.decompress(data[9:], int.from_bytes(data[1:9], "little"), "zstd"), f"<i{data[0]}")
    return numbers.astype(NUMBERS, copy=False)


class Permutation:
    """An invertible permutation of the numbers below 2 ** ``bits``, for at most 64 bits."""

    FACTORS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)  # odd, so they have inverses

    def __init__(self, bits: int):
        if bits > 64:
            raise ValueError(f"phrases need {bits} bits, more than the 64 of a packed number")
        self.mask, self.shift, self.size = np.uint64((1 << bits) - 1), np.uint64((bits + 1) // 2), 1 << bits

    def apply(self, x: np.ndarray) -> np.ndarray:
        for factor in self.FACTORS:
            x = (x ^ (x >> self.shift)) * np.uint64(factor) & self.mask
        return x ^ (x >> self.shift)

    def invert(self, x: np.ndarray) -> np.ndarray:
        for factor in reversed(self.FACTORS):
            x = (x ^ (x >> self.shift)) * np.uint64(pow(factor, -1, 1 << 64)) & self.mask
        return x ^ (x >> self.shift)


def packed_filter(keys: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """A counting quotient filter of sorted, distinct ``keys`` of so many ``bits``.

    It has a bit 1 for each key and a bit 0 after the keys of each quotient, the remainders in whole bytes, and the
    counts in a byte each; counts from 255 on follow in full.
    """
    high = min(bits, max(len(keys), 1).bit_length() - 1)
    low = np.uint64(bits - high)
    places = np.zeros(len(keys) + (1 << high), bool)
    places[np.arange(len(keys)) + ((keys >> low).astype(np.int64) if high else 0)] = True
    rest = keys & np.uint64((1 << (bits - high)) - 1)
    width = -(-(bits - high) // 8)
    large = counts[counts >= 255]
    return b"".join([np.array([len(keys), high, len(large)], NUMBERS).tobytes(), np.packbits(places).tobytes(),
                     rest.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes(),
                     np.minimum(counts, 255).astype(np.uint8).tobytes(), large.astype(NUMBERS).tobytes()])


def unpacked_filter(data: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys and their counts of :func:`packed_filter`."""
    rows, high, large = np.frombuffer(data, NUMBERS, 3).tolist()
    size, width, at = rows + (1 << high), -(-(bits - high) // 8), 24
    places = np.unpackbits(np.frombuffer(data, np.uint8, -(-size // 8), at), count=size)
    at += -(-size // 8)
    rest = np.zeros((rows, 8), np.uint8)
    rest[:, :width] = np.frombuffer(data, np.uint8, rows * width, at).reshape(rows, width)
    at += rows * width
    counts = np.frombuffer(data, np.uint8, rows, at).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, NUMBERS, large, at + rows)
    keys = rest.view("<u8").reshape(-1)
    if high:
        keys = keys | ((np.flatnonzero(places) - np.arange(rows)).astype(np.uint64) << np.uint64(bits - high))
    return keys, counts


def merged(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The keys of several filters with the sums of their counts."""
    keys, counts = (np.concatenate(side) for side in zip(*filters))
    order = np.argsort(keys, kind="stable")  # quick on runs that are already sorted
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[starts], np.add.reduceat(counts, starts)


def text_codes(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of ``texts``, and all their words in order as places in that list; -1 parts the pieces."""
    plain = pc.replace_substring(pc.ascii_lower(texts), "\t", " ")
    plain = pc.replace_substring_regex(plain, BREAKS, " \n ")
    tokens = pc.split_pattern(pc.binary_join_element_wise(plain, *(pa.scalar(x, plain.type) for x in "\n ")), " ").flatten().dictionary_encode()
    words, codes = tokens.dictionary, tokens.indices.to_numpy()
    real = ~pc.is_in(words, pa.array(["", "\n"], words.type)).to_numpy(zero_copy_only=False)
    places = np.where(real, np.cumsum(real) - 1, -1)
    empty = pc.index(words, pa.scalar("", words.type)).as_py()
    return words.filter(pa.array(real)), places[codes[codes != empty]]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        langs, texts = batch["lang"], batch["text"].cast(pa.large_string())
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        for lang in langs.unique().to_pylist():
            rows = np.flatnonzero(pc.equal(langs, lang).to_numpy(zero_copy_only=False))
            ends = np.cumsum(sizes[rows]) // BLOCK_BYTES
            for part in np.split(rows, np.flatnonzero(np.diff(ends)) + 1):
                words, codes = text_codes(texts.take(part))
                if len(words):
                    counts = np.bincount(codes[codes >= 0], minlength=len(words))
                    yield pa.RecordBatch.from_pylist([{"block": number, "lang": lang, "total": int(counts.sum()), "words": words.to_pylist(),
                                                       "counts": counts, "codes": compressed(codes)}], schema=_arrow(BLOCKS))
                    number += 1


def _arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "array<string>": pa.list_(pa.string()),
             "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])


def renumbered(blocks: DataFrame, codes, length: int = 1) -> DataFrame:
    """The blocks (block, words, grams) with new numbers in ``grams``, from rows (block, known, others).

    ``codes`` makes one code for each place from the arrays in the other columns; ``known`` has pairs (code, id). Codes without
    a pair become -1. The first numbers of a block are those of its words, and ``grams`` is null. Later, a word where no known phrase of ``length``
    words ends becomes -1 too: no longer phrase can end there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                arrays = [expanded(column[row].as_py()) for column in batch.columns[2:] if column[row].is_valid]
                found = codes(*arrays)
                known, ids = (side.to_numpy() for side in batch["known"][row].values.flatten())
                order = np.argsort(known)
                at = order[np.minimum(np.searchsorted(known, found, sorter=order), len(known) - 1)]
                grams = np.where(known[at] == found, ids[at], -1)
                words, longer = grams, None
                if length > 1:
                    words, longer = np.full(len(grams), -1, NUMBERS), compressed(grams)
                    words[length - 1:] = np.where(grams[:len(grams) - length + 1] >= 0, arrays[0][length - 1:], -1)
                yield pa.RecordBatch.from_arrays([batch["block"].slice(row, 1), *(pa.array([x], pa.binary()) for x in (compressed(words), longer))],
                                                 names=["block", "words", "grams"])
    return blocks.mapInArrow(run, "block long, words binary, grams binary")


def counted(blocks: DataFrame, length: int, sizes: tuple[int, int], slices: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Count the phrases of ``length`` words in ``blocks`` (block, words, grams), and keep those found ``least`` times.

    ``grams`` has the number of the phrase that is one word shorter at each place, or -1; null stands for ``words``. ``sizes`` says how many such
    phrases and words there are. Returns the phrases (id, first, last, n) and the blocks with the longer phrases in ``grams``.
    """
    word_bits, slice_bits = max(1, sizes[1].bit_length()), slices.bit_length() - 1
    bits = max(max(1, sizes[0].bit_length()) + word_bits, slice_bits + 1)
    low, shift = bits - slice_bits, np.uint64(word_bits)

    def codes(words: np.ndarray, grams: np.ndarray | None = None) -> np.ndarray:
        """The permuted number of the phrase at each place of a block, or -1."""
        grams = words if grams is None else grams
        out = np.full(len(words), -1, NUMBERS)
        first, last = grams[:len(words) - length + 1], words[length - 1:]
        at = np.flatnonzero((first >= 0) & (last >= 0) & (grams[1:len(words) - length + 2] >= 0))
        pairs = first[at].astype(np.uint64) << shift | last[at].astype(np.uint64)
        out[at] = Permutation(bits).apply(pairs).view(np.int64)
        return out

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block, *arrays = (batch[name][row].as_py() for name in ("block", "words", "grams"))
                found = codes(*(expanded(x) for x in arrays if x is not None))
                keys, counts = np.unique(found[found != -1].view(np.uint64), return_counts=True)
                cuts = np.searchsorted(keys, np.arange(slices + 1, dtype=np.uint64) << np.uint64(low)) if slices > 1 else [0, len(keys)]
                rows = [(i, block, packed_filter(keys[a:b] & np.uint64((1 << low) - 1), counts[a:b], low))
                        for i, (a, b) in enumerate(zip(cuts[:-1], [*cuts[1:-1], len(keys)])) if b > a]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), _arrow(PARTS).types)], schema=_arrow(PARTS))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The frequent phrases of each slice in a row without block, then those that each of its blocks has."""
        def frequent(at: int, sums: list, filters: list) -> Iterator[pa.RecordBatch]:
            keys, counts = merged(sums)
            keys, counts = keys[counts >= least], counts[counts >= least]
            if not len(keys):
                return
            whole = keys | np.uint64(at << low)
            pairs = Permutation(bits).invert(whole)
            yield row(at, None, whole.view(np.int64), np.arange(len(keys)), pairs >> shift, pairs & np.uint64((1 << word_bits) - 1), counts)
            for block, data in filters:
                places = np.flatnonzero(np.isin(keys, unpacked_filter(data, low)[0], assume_unique=True))
                if len(places):
                    yield row(at, block, whole[places].view(np.int64), places)

        def row(at: int, block: int | None, *arrays: np.ndarray) -> pa.RecordBatch:
            lists = [pa.array([x.astype(NUMBERS)], pa.list_(pa.int64())) for x in arrays]
            lists += [pa.nulls(1, pa.list_(pa.int64()))] * (5 - len(lists))
            return pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([block], pa.int64()), *lists], schema=_arrow(COUNTED))

        sums, filters, now, size = [], [], None, 0
        for batch in batches:
            for at, block, data in zip(*(batch[name].to_pylist() for name in ("slice", "block", "filter"))):
                if sums and at != now:
                    yield from frequent(now, sums, filters)
                    sums, filters, size = [], [], 0
                now = at
                filters.append((block, data))
                sums.append(unpacked_filter(data, low))
                size += len(sums[-1][0])
                if size > 2 * len(sums[0][0]) + SLICE_WORDS:
                    sums = [merged(sums)]
                    size = len(sums[0][0])
        if sums:
            yield from frequent(now, sums, filters)

    parts = blocks.mapInArrow(filled, PARTS).repartition("slice").sortWithinPartitions("slice")
    found = saved(parts.mapInArrow(summed, COUNTED), "phrase_counts", BATCH_BYTES)
    whole = found.where("block is null")
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)  # one row for each slice
    starts = whole.select("slice", F.coalesce(F.sum(F.size("codes")).over(before), F.lit(0)).alias("start"))
    phrases = (whole.select("slice", F.inline(F.arrays_zip("places", "firsts", "lasts", "counts"))).join(starts, "slice")
               .select((F.col("start") + F.col("places")).alias("id"), F.col("firsts").alias("first"), F.col("lasts").alias("last"),
                       F.col("counts").alias("n")))
    ids = F.transform("places", lambda place: place + F.col("start")).alias("ids")
    known = (found.where("block is not null").join(starts, "slice").select("block", "codes", ids)
             .groupBy("block").agg(F.flatten(F.collect_list(F.arrays_zip("codes", "ids"))).alias("known")))

    longer = renumbered(blocks.join(known, "block").select("block", "known", "words", "grams"), codes, length)
    return phrases, longer


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words in ``docs`` (lang, text) that occur ``least`` times in their language.

    Returns (lang, phrase, length, n) and the words of each language (lang, total). Letters A-Z are lower-cased, and phrases
    don't reach over the marks and line ends in ``BREAKS``. Null texts are empty, null languages ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = saved(texts.mapInArrow(_blocks, BLOCKS), "text_blocks", BATCH_BYTES)
    totals = saved(blocks.groupBy("lang").agg(F.sum("total").alias("total")), "language_words")
    rows = totals.agg(F.sum("total")).first()[0] or 0
    words = (blocks.select("lang", F.inline(F.arrays_zip("words", "counts"))).groupBy("lang", F.col("words").alias("phrase"))
             .agg(F.sum("counts").alias("n")).where(F.col("n") >= least))
    words = saved(running_sum(saved(words, "frequent_words"), [], spread(F.col("phrase"), rows // least), [F.col("phrase"), F.col("lang")], F.lit(1), "id"), "word_ids")
    placed = blocks.select("block", "lang", F.posexplode("words").alias("code", "phrase"))
    known = (likely(placed, words, F.xxhash64("lang", "phrase")).join(words, ["lang", "phrase"])
             .groupBy("block").agg(F.collect_list(F.struct(F.col("code").cast("long").alias("code"), "id")).alias("known")))
    with arrow_batches(docs.sparkSession, BATCH_BYTES):
        coded = saved(renumbered(blocks.join(known, "block").select("block", "known", "codes"), lambda codes: codes), "coded_blocks", BATCH_BYTES)
    slices = 1 << (rows // SLICE_WORDS).bit_length()
    found = [words.select("id", "lang", "phrase", "n")]
    sizes = [words.count()]
    with arrow_batches(docs.sparkSession, BATCH_BYTES):
        for length in range(2, longest + 1):
            if not sizes[-1]:
                break
            phrases, coded = counted(coded, length, (sizes[-1], sizes[0]), slices, least)
            named = (phrases.join(found[-1].select(F.col("id").alias("first"), "lang", F.col("phrase").alias("start")), "first")
                     .join(words.select(F.col("id").alias("last"), F.col("phrase").alias("end")), "last"))
            found.append(saved(named.select("id", "lang", F.concat_ws(" ", "start", "end").alias("phrase"), "n"), "named_phrases"))
            sizes.append(found[-1].count())
            coded = saved(coded, "coded_blocks", BATCH_BYTES) if length < longest and sizes[-1] else coded
    table = found[0].withColumn("length", F.lit(1))
    for length, more in enumerate(found[1:], 2):
        table = table.unionByName(more.withColumn("length", F.lit(length)))
    return table.select("lang", "phrase", "length", "n"), totals


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` best collocations of each language in ``docs`` (lang, text).

    A phrase is cut in two where its parts belong together least. With a for its count, l and r for those of the
    parts and n for all words of the language, its score is floor(1000 a n / (l r)): how much more often the parts meet
    than by chance, in thousandths. Phrases that never occur outside a longer one are left out. Columns: lang, rank, phrase,
    a, l, r, n, score. Equal scores rank by a, then by phrase. See :func:`frequent_phrases` for odd rows.
    """
    table, totals = frequent_phrases(docs, longest, least)
    whole = table.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"))
    words = F.split("phrase", " ")
    cuts = whole.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumns({"start": F.array_join(F.slice(words, F.lit(1), F.col("cut")), " "),
                             "end": F.array_join(F.slice(words, F.col("cut") + 1, F.col("length") - F.col("cut")), " ")})
    start, end = (table.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)) for side, name in (("start", "l"), ("end", "r")))
    exact = "(1000BD * cast(a as decimal(18,0)) * cast(n as decimal(18,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"
    scored = (cuts.join(start, ["lang", "start"]).join(end, ["lang", "end"]).join(totals.withColumnRenamed("total", "n"), "lang")
              .withColumn("score", F.expr(exact)).groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst")))
    inner = [F.array_join(F.slice(words, F.lit(at), F.col("length") - 1), " ").alias("phrase") for at in (1, 2)]
    covered = whole.where("length > 2").select("lang", F.explode(F.array(*inner)).alias("phrase"), "a").distinct()
    raise_window_group_limit(docs.sparkSession, most)
    best = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    return (scored.join(covered, ["lang", "phrase", "a"], "left_anti").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "worst.l", "worst.r", "n", "worst.score"))
