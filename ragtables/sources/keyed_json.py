"""Keyed QA JSON: one object per file mapping document IDs to records.

A file is parsed as ``map<string,string>``: Spark keeps every top-level key in file order,
repeats included, and each value is the raw JSON text of the record (null for ``null``).
Nothing about the set of document IDs reaches the schema or the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragtables.functions.qa import TEXT_FIELDS
from ragtables.functions.strict_json import parse_strict
from ragtables.functions.text import let

RAW_MAP = "map<string,string>"
# A number in a text field. The parser would rewrite it (2011.50 as 2011.5), so it is quoted first.
# Inside a JSON string the field name's quotes are escaped, so that nothing there matches.
_NUMBER_FIELD = (r'("(?:' + "|".join(TEXT_FIELDS) + r')"\s*:\s*)'
                 r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*[,}])")

# The parser gives a string's content, so one that holds an object would look like a record. Strings that start
# with a brace get these characters in front; they are taken out of the records again.
_STRING_MARK = r"\u0001\u0002\u0001"
_BRACED_STRING = r'(:\s*")(?=\{|\\u007[bB])'


def parse_keyed(content) -> F.Column:
    """The file as a map of doc_id to raw record text; null when it is not a JSON object.

    Strings that start with a brace, also those inside records, have a mark in front: see :func:`record_text`.
    """
    c = F.col(content) if isinstance(content, str) else content
    c = F.regexp_replace(c, _BRACED_STRING, "$1" + _STRING_MARK.replace("\\", "\\\\"))
    return parse_strict(F.regexp_replace(c, _NUMBER_FIELD, '$1"$2"'), RAW_MAP)


def record_text(raw) -> F.Column:
    """The JSON text of a record as the file has it."""
    return F.replace(raw, F.lit(_STRING_MARK), F.lit(""))


def is_record(raw) -> F.Column:
    """True when a raw value is a JSON object, not a string that starts like one."""
    return raw.startswith("{") & parse_strict(raw, RAW_MAP).isNotNull()


def _sorted_entries(m) -> F.Column:
    """Map entries tagged with their position and sorted by (key, position)."""
    return F.array_sort(F.transform(F.map_entries(m), lambda e, i: F.struct(
        e["key"].alias("key"), i.alias("pos"), e["value"].alias("value"))))


def _last_of_runs(s) -> F.Column:
    """From sorted entries, the last of each run of equal keys, with a repeat flag."""
    n = F.size(s)
    tagged = F.transform(s, lambda e, i: F.struct(
        e["key"].alias("doc_id"), e["pos"].alias("pos"), e["value"].alias("raw"),
        ((i > 0) & (F.get(s, i - 1)["key"] == e["key"])).alias("duplicated"),
        ((i == n - 1) | (F.get(s, i + 1)["key"] != e["key"])).alias("last")))
    return F.filter(tagged, lambda e: e["last"])


def keyed_records(files: DataFrame, content: str = "content") -> DataFrame:
    """One row per (file, doc_id) for every file that is a JSON object.

    A repeated key keeps its last value; null and non-object values give no row.  Columns
    of ``files`` are kept; ``doc_id``, ``pos`` (position of the kept value), ``raw``
    (record JSON text) and ``duplicated`` are added.  The explode runs per file, so no
    shuffle is needed.
    """
    parsed = files.withColumn("_m", parse_keyed(content)).where(F.col("_m").isNotNull())
    kept = let(_sorted_entries(F.col("_m")), _last_of_runs)
    out = parsed.select(*[c for c in files.columns], F.explode(kept).alias("_e"))
    out = out.where(F.col("_e.raw").isNotNull() & is_record(F.col("_e.raw")))
    return out.select(*files.columns, "_e.doc_id", "_e.pos", record_text(F.col("_e.raw")).alias("raw"), "_e.duplicated")


def file_summary(files: DataFrame, content: str = "content") -> DataFrame:
    """Per file: ``valid`` (a JSON object whose values are objects or null) and key counts.

    For valid files: ``n_keys`` counts keys with repeats, ``n_null`` null values,
    ``n_duplicate_keys`` keys beyond their first occurrence and ``n_records`` distinct
    keys whose last value is an object.  Invalid files get null counts and a reason.
    """
    df = files.withColumn("_m", parse_keyed(content))
    obj = F.col("_m").isNotNull()
    entries = F.map_entries("_m")
    # A filter on ``valid`` takes the parser along: bound once, it reads each file once.
    valid = let("_m", lambda m: F.coalesce(
        F.forall(F.map_entries(m), lambda e: e["value"].isNull() | is_record(e["value"])), F.lit(False)))
    n_keys = F.size(entries).cast("bigint")
    n_distinct = F.size(F.array_distinct(F.map_keys("_m"))).cast("bigint")
    n_null = F.size(F.filter(entries, lambda e: e["value"].isNull())).cast("bigint")
    lasts = let(_sorted_entries(F.col("_m")), _last_of_runs)
    n_records = F.size(F.filter(lasts, lambda e: e["raw"].isNotNull() & is_record(e["raw"])))
    return df.select(
        *files.columns, valid.alias("valid"), obj.alias("is_object"),
        F.when(valid, n_keys).alias("n_keys"),
        F.when(valid, n_null).alias("n_null"),
        F.when(valid, n_keys - n_distinct).alias("n_duplicate_keys"),
        F.when(valid, n_records.cast("bigint")).alias("n_records"),
        F.when(~valid, F.lit("invalid_json")).alias("reason"))


def keyed_json_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read keyed JSON files from ``path`` as (file_name, content) rows, one per file."""
    return (spark.read.text(path, wholetext=True)
            .select(F.input_file_name().alias("file_name"), F.col("value").alias("content")))
