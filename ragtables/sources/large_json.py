"""One very large keyed JSON file, read by many tasks at once.

Spark's text reader splits a file at any separator, here at closing braces, so each task gets a range of it. A range can
start anywhere, also inside a string, so it is scanned twice. The first scan only counts: how quotes and
brackets add up if the range starts outside a string, and if it starts inside one. From the start of the file
on, these counts tell each range where it really starts. The second scan then cuts the members of the top-level object;
a member that runs on into later ranges is put together again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ragtables.functions import qa
from ragtables.operators.joins import checked_broadcast
from ragtables.session import scratch_path
from ragtables.sources.keyed_json import is_record, parse_keyed, record_text

#: Escapes count only inside strings, and there they hide the character behind them.
_TOKEN = re.compile(r'\\.|["{}\[\],]', re.DOTALL)
_RANGES = "start long, file_size long, size long, quotes int, outside long, inside long"
#: ``seq`` counts the members that start in a range from 1; 0 is the end of an earlier one, -1 what stands outside the object.
_PARTS = "start long, seq long, text string"


def _by_range(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """The rows of each range, which Spark reads in order."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    return groupby(rows, lambda row: row.start)


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for start, rows in _by_range(batches):
        within, depths, size = 0, [0, 0], 0
        for row in rows:
            size += row.size + 1
            for token in _TOKEN.findall(row.value + "}"):
                if token == '"':
                    within ^= 1
                elif token in "{[":
                    depths[within] += 1
                elif token in "}]":
                    depths[within] -= 1
        yield pd.DataFrame([(start, row.file_size, size, within, *depths)], columns=[x.split()[0] for x in _RANGES.split(", ")])


def _closed(rows: Iterator, last: bool) -> Iterator[str]:
    """The texts of a range with the braces that they were split at, the last one only if it had one."""
    held = next(rows).value
    for row in rows:
        yield held + "}"
        held = row.value
    yield held + "}" * last


def _cut(starts: dict[int, tuple[bool, int]], unclosed: int | None):
    """Cut ranges into parts of members. ``starts`` has whether each starts in a string, and how deep; ``unclosed`` is the one that ends without a brace."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for start, rows in _by_range(batches):
            (inside, depth), text, out, started = starts[start], [], [], 0
            seq = 0 if depth else -1

            def close(following):
                nonlocal text, seq
                out.append((start, seq, "".join(text)))
                text, seq = [], following

            for value in _closed(rows, start != unclosed):
                at = 0
                for found in _TOKEN.finditer(value):
                    token = found[0]
                    if token == '"':
                        inside = not inside
                    elif inside or token[0] == "\\":
                        continue
                    elif token in "{[":
                        depth += 1
                        if depth == 1:
                            text.append(value[at:found.end()])
                            at, started = found.end(), started + 1
                            close(started)
                    elif depth == 1 and token != "]":
                        text.append(value[at:found.start()])
                        at = found.end()
                        started += token == ","
                        depth -= token == "}"
                        close(started if token == "," else -1)
                    elif token in "}]":
                        depth -= 1
                text.append(value[at:])
                if len(out) >= 1000:
                    yield pd.DataFrame(out, columns=["start", "seq", "text"])
                    out.clear()
            close(-1)
            yield pd.DataFrame(out, columns=["start", "seq", "text"])
    return run


def put_together(parts: DataFrame) -> DataFrame:
    """Whole members (start, seq, text) from the ``parts`` of all ranges.

    Only the few that run on into later ranges need another part. Those parts go to the members, which stay where they are.
    """
    # The end of a member belongs to the last one that starts in an earlier range.
    order = Window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    last = parts.groupBy("start").agg(F.max("seq").alias("seq"))
    owners = last.select("start", F.last(F.when(F.col("seq") > 0, F.struct("start", "seq")), ignorenulls=True).over(order).alias("owner"))
    rest = (parts.where("seq = 0").join(owners, "start").groupBy(F.col("owner.start").alias("start"), F.col("owner.seq").alias("seq"))
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(F.col("start").alias("at"), "text"))), lambda x: x["text"]), "").alias("rest")))
    return (parts.where("seq > 0").join(checked_broadcast(rest), ["start", "seq"], "left")
            .select("start", "seq", F.concat("text", F.coalesce("rest", F.lit(""))).alias("text")))


def members(spark: SparkSession, path: str) -> DataFrame:
    """The members of the JSON object in the file ``path``, as (start, seq, doc_id, raw) in the order of start and seq.

    ``raw`` is the value's JSON text, null for null. Raises ``ValueError`` unless the file is one complete object.
    """
    pieces = (spark.read.option("lineSep", "}").text(path)
              .select("value", F.octet_length("value").alias("size"), F.col("_metadata.file_block_start").alias("start"),
                      F.col("_metadata.file_size").alias("file_size")))
    starts, inside, depth, size = {}, False, 0, 0
    ranges = pieces.mapInPandas(_counted, _RANGES).orderBy("start").collect()  # one row for each range of the file
    for part in ranges:
        starts[part["start"]] = inside, depth
        depth += part["inside" if inside else "outside"]
        inside, size = inside != bool(part["quotes"]), size + part["size"]
    unclosed = ranges[-1]["start"] if ranges and size > ranges[-1]["file_size"] else None
    if not ranges or inside or depth + (unclosed is not None) != 0:
        raise ValueError(f"{path} is not one complete JSON object")
    found = scratch_path(spark, "large_json")
    pieces.mapInPandas(_cut(starts, unclosed), _PARTS).write.parquet(found)
    parts = spark.read.schema(_PARTS).parquet(found)
    around = [row[0].strip(" \t\r\n") for row in parts.where((F.col("seq") == -1) & F.col("text").rlike(r"[^ \t\r\n]")).select("text").take(2)]
    entry = F.map_entries(parse_keyed(F.concat(F.lit("{"), F.col("text"), F.lit("}"))))
    read = scratch_path(spark, "large_json_members")
    put_together(parts).select("start", "seq", "text", entry.alias("entry")).write.parquet(read)
    table = spark.read.parquet(read)
    empty = not table.where("text rlike '[^ \\\\t\\\\r\\\\n]'").limit(1).count() and table.count() == 1
    if around != ["{"] or not empty and not table.where("entry is null or size(entry) <> 1").isEmpty():
        raise ValueError(f"{path} is not one complete JSON object")
    return table.where("size(entry) = 1").select("start", "seq", F.col("entry")[0]["key"].alias("doc_id"), F.col("entry")[0]["value"].alias("raw"))


def import_records(spark: SparkSession, path: str) -> DataFrame:
    """One typed record for each key of the keyed QA JSON file ``path``; of repeated keys the last member counts.

    Columns: doc_id, n_members (members with that key) and the nine record fields with their defaults. Keys whose last value is no
    object have no row.
    """
    last = members(spark, path).groupBy("doc_id").agg(F.count("*").alias("n_members"), F.max_by(F.struct("raw"), F.struct("start", "seq"))["raw"].alias("raw"))
    kept = last.where(F.col("raw").isNotNull() & is_record(F.col("raw")))
    return kept.select("doc_id", "n_members", qa.parse_record(record_text(F.col("raw"))).alias("r")).select("doc_id", "n_members", *qa.conformed_fields("r"))
