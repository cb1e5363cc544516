"""Shared steps of the corpus operators: saved intermediate tables and distributed running sums."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ragtables.session import scratch_path

#: Rows that one window of a running sum holds on average.
BUCKET_ROWS = 10_000
#: Most numbers of 64 bits in the filter of :func:`likely`: about 40 MB in each executor, however many rows there are.
FILTER_WORDS = 1 << 20


def saved(rows: DataFrame, name: str, group_bytes: int | None = None) -> DataFrame:
    """Write ``rows`` once under the session's shared checkpoint folder and read them back.

    This cuts the lineage: losing an executor later costs no recomputation, and every reader
    sees the same rows. ``group_bytes`` is for rows of megabytes: writers and readers then hold
    about so many bytes of them at a time, rather than a hundred rows or more.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, name)
    # By default Parquet first looks at the size of a row group after a hundred rows.
    options = {} if group_bytes is None else {"parquet.block.size": group_bytes, "parquet.page.size.row.check.min": 1}
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def arrow_batches(spark: SparkSession, most: int) -> Iterator[None]:
    """Let jobs that run meanwhile hand Python at most about ``most`` bytes of rows at a time.

    Each task holds a batch several times over: Spark's buffers, what is sent and what Python makes of it.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(most))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def likely(rows: DataFrame, wanted: DataFrame, key: Column) -> DataFrame:
    """The ``rows`` whose ``key``, a 64-bit hash of columns that both tables have, is in ``wanted``, and few others.

    Before a join that keeps few rows, this drops most others where they are read, by a filter with a bit for each
    class of hashes. So they are not shuffled. It never drops a row that the join would keep.
    """
    word, place = F.pmod(F.shiftright("_key", 6), F.lit(FILTER_WORDS)), F.expr("shiftleft(1L, cast(_key & 63 as int))")
    bits = wanted.select(key.alias("_key")).groupBy(word.alias("_word")).agg(F.bit_or(place).alias("_bits"))
    found = rows.withColumn("_key", key).withColumn("_word", word).join(F.broadcast(bits), "_word")
    return found.where(F.col("_bits").bitwiseAND(place) != 0).select(*rows.columns)


def spread(key: Column, rows: int) -> Column:
    """A bucket number for ``key``, with about ``BUCKET_ROWS`` of ``rows`` rows in each."""
    return F.pmod(F.xxhash64(key, F.lit("bucket")), F.lit(max(1, -(-rows // BUCKET_ROWS))))


def running_sum(rows: DataFrame, group: Sequence[str], bucket: Column, order: Sequence[Column],
                value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come before.

    Rows are ordered by ``bucket``, then ``order``. Only one bucket is ever sorted in a task, and
    the sums of whole buckets carry over, so that a group of any size is shared out. ``group``
    columns must not be null.
    """
    keys = [*group, "_bucket"]
    rows = rows.withColumns({"_bucket": bucket, "_value": value.cast("long")})
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
               .select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(offsets, keys)
            .withColumn(name, F.col("_offset") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .drop("_bucket", "_value", "_offset"))


def excerpt(text: Column, most: int, pieces: int = 10) -> Column:
    """A text of at most ``most`` characters as it is; of a longer one, pieces from all over it on lines of their own.

    Pieces hold whole lines, or whole words where the lines are longer than a piece.
    """
    def piece(i: Column) -> Column:
        found = F.substring(text, (F.floor(F.length(text) * i / pieces) + 1).cast("int"), F.lit(most // pieces - 1))
        lines, words = (F.regexp_extract(found, rf"(?s){edge}(.*){edge}", 1) for edge in (r"\n", r"\s"))
        return F.when(lines.rlike(r"\S"), lines).when(words.rlike(r"\S"), words).otherwise(found)

    parts = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), piece)
    return F.when(F.length(text) <= most, text).otherwise(F.array_join(parts, "\n"))


def text_blocks(texts: Sequence[str | None], most: int) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of at most ``most`` characters, or one longer text."""
    start = total = 0
    for i, text in enumerate(texts):
        size = len(text or "")
        if i > start and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(texts):
        yield slice(start, len(texts))
