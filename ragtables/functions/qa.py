"""QA record expressions: conforming, retrieval text and metadata encoding/decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragtables.functions.strict_json import parse_strict
from ragtables.functions.text import col, let, strip

# The nine fields of a QA record, in the order the records carry them.
TEXT_FIELDS = ("QUESTION", "LONG_ANSWER", "YEAR", "reasoning_required_pred",
               "reasoning_free_pred", "final_decision")
LIST_FIELDS = ("CONTEXTS", "LABELS", "MESHES")
RECORD_FIELDS = ("QUESTION", "CONTEXTS", "LONG_ANSWER", "LABELS", "MESHES", "YEAR",
                 "reasoning_required_pred", "reasoning_free_pred", "final_decision")
# Field order of an exported subset record.
EXPORT_FIELDS = ("QUESTION", "CONTEXTS", "LABELS", "MESHES", "YEAR", "reasoning_required_pred",
                 "reasoning_free_pred", "final_decision", "LONG_ANSWER")

RECORD_SCHEMA = T.StructType(
    [T.StructField(f, T.ArrayType(T.StringType()) if f in LIST_FIELDS else T.StringType())
     for f in RECORD_FIELDS])

# Metadata keys of a collection record and the record field each one comes from.
METADATA_KEYS = (
    ("id", None), ("question", "QUESTION"), ("labels", "LABELS"), ("meshes", "MESHES"),
    ("year", "YEAR"), ("reasoning_required_pred", "reasoning_required_pred"),
    ("reasoning_free_pred", "reasoning_free_pred"), ("final_decision", "final_decision"),
    ("contexts", "CONTEXTS"), ("long_answer", "LONG_ANSWER"),
)
META_KEY_NAMES = tuple(k for k, _ in METADATA_KEYS)


def parse_record(raw) -> Column:
    """Parse a record's JSON text into the nine typed fields; unknown fields are dropped.

    Text fields take a JSON number or boolean as its text; lists keep their order.
    """
    return F.from_json(col(raw), RECORD_SCHEMA)


def fill_text_nulls(df):
    """Replace null with '' in the six text fields of a QA record frame; lists stay."""
    return df.fillna({f: "" for f in TEXT_FIELDS if f in df.columns})


def conformed_fields(rec) -> list[Column]:
    """The nine fields of a parsed record with defaults: '' for text, [] for lists."""
    r = col(rec)
    out = []
    for f in RECORD_FIELDS:
        if f in LIST_FIELDS:
            out.append(F.coalesce(r[f], F.array().cast("array<string>")).alias(f))
        else:
            out.append(F.coalesce(r[f], F.lit("")).alias(f))
    return out


def rag_text(question, contexts, answer, style: str = "spark") -> Column:
    """Retrieval text of a record.

    ``style="spark"``: question, contexts joined by newlines and answer, joined by
    newlines, not stripped (``Q\\n\\nA`` with no contexts).  ``style="compact"``: every
    part on its own line, stripped (``Q\\nA``).
    """
    if style == "compact":
        return rag_text_compact(question, contexts, answer)
    return F.concat_ws("\n", col(question), F.array_join(col(contexts), "\n"), col(answer))


def rag_text_compact(question, contexts, answer) -> Column:
    """Question, each context and answer as separate lines, then stripped (``Q\\nA``)."""
    lines = F.concat(F.array(col(question)), col(contexts), F.array(col(answer)))
    return strip(F.array_join(lines, "\n"))


def embeddable(text, min_chars: int = 5) -> Column:
    """True when the text has at least ``min_chars`` code points after stripping."""
    return F.coalesce(F.length(strip(text)) >= min_chars, F.lit(False))


def json_list_text(items) -> Column:
    """A list as JSON text: each item a JSON string, non-ASCII kept, joined by ', '."""
    enc = F.transform(col(items), _json_string)
    return F.concat(F.lit("["), F.array_join(enc, ", "), F.lit("]"))


def _json_string(x: Column) -> Column:
    j = F.to_json(F.array(x))
    return F.substring(j, F.lit(2), F.length(j) - 2)


def encode_metadata(doc_id, fields: dict, strip_scalars: bool = False) -> Column:
    """The ten-key string metadata map of a record.

    ``fields`` maps record field names to columns.  Null gives '', lists become JSON
    text, other values their text; ``strip_scalars`` strips scalars other than the id.
    """
    kv = []
    for key, field in METADATA_KEYS:
        if field is None:
            v = F.coalesce(col(doc_id).cast("string"), F.lit(""))
        elif field in LIST_FIELDS:
            v = F.coalesce(json_list_text(fields[field]), F.lit(""))
        else:
            v = F.coalesce(col(fields[field]).cast("string"), F.lit(""))
            if strip_scalars:
                v = strip(v)
        kv += [F.lit(key), v]
    return F.create_map(*kv)


def _strict_json_list(t: Column) -> Column:
    return let(t, lambda x: F.when(x.startswith("[") & x.endswith("]"), parse_strict(x, "array<string>")))


def decode_list(value, field: str) -> Column:
    """Decode a stored list: JSON list first, then the legacy delimiter, else one item.

    * absent (null) gives [];
    * a strict JSON array gives its items, each stripped, empty items kept;
    * ``contexts`` holding a newline is split on newlines, ``meshes`` holding a comma on
      commas; pieces are stripped and empty ones dropped;
    * anything else is one stripped item (so '' gives ['']); ``labels`` is never split.
    """
    v = col(value)

    def decoded(arr: Column) -> Column:
        out = F.when(v.isNull(), F.array().cast("array<string>")) \
            .when(arr.isNotNull(), F.transform(arr, lambda x: strip(x)))
        if field == "contexts":
            out = out.when(v.contains("\n"), F.filter(F.transform(F.split(v, "\n"), strip),
                                                      lambda x: x != ""))
        elif field == "meshes":
            out = out.when(v.contains(","), F.filter(F.transform(F.split(v, ","), strip),
                                                     lambda x: x != ""))
        return out.otherwise(F.array(strip(v)))

    return let(_strict_json_list(strip(v)), decoded)


def is_json_list(value) -> Column:
    """True when the stored value is a strict JSON list."""
    return _strict_json_list(strip(col(value))).isNotNull()


def meta(m, key: str) -> Column:
    """The metadata value of ``key``, null when absent."""
    return F.try_element_at(col(m), F.lit(key))


def restore_record(m) -> list[Column]:
    """The nine QA fields rebuilt from a metadata map, under their original names.

    Text fields are the stored values verbatim ('' when absent); lists are decoded.
    """
    key_of = {field: key for key, field in METADATA_KEYS if field is not None}
    out = []
    for field in EXPORT_FIELDS:
        key = key_of[field]
        if field in LIST_FIELDS:
            out.append(decode_list(meta(m, key), key).alias(field))
        else:
            out.append(F.coalesce(meta(m, key), F.lit("")).alias(field))
    return out
