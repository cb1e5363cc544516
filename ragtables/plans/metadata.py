"""Jobs over the metadata of stored collection records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ragtables.operators import metadata as ops
from ragtables.plans.addlog import STATE_CTE_SQL, state_of


def metadata_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """contexts, labels and meshes of every stored record decoded from JSON or legacy text."""
    return ops.decoded_lists(state_of(spark, data_dir))


def restore_qa_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-field QA record of every stored record under its original field names."""
    return ops.restored_records(state_of(spark, data_dir))


def metadata_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection and key: missing, empty and legacy-encoded metadata values."""
    return ops.key_coverage(state_of(spark, data_dir))


def mesh_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """MeSH terms ranked by the number of stored records carrying them, per collection."""
    return ops.mesh_terms(state_of(spark, data_dir))


def decision_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored records per collection, final decision and publication year."""
    return ops.decisions(state_of(spark, data_dir))


def decision_prediction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the stored predictions match the final decisions, per collection."""
    return ops.prediction_scores(ops.restored_records(state_of(spark, data_dir)))


def label_section_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context section labels per collection, by occurrences and by records."""
    return ops.label_sections(state_of(spark, data_dir))


# Python's whitespace set as an RE2 class, for stripping in DuckDB.
PY_WS_RE2 = (r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
             r"\x{202f}\x{205f}\x{3000}]")


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{PY_WS_RE2}+|{PY_WS_RE2}+$', '', 'g')"


def _is_json_list_sql(s: str) -> str:
    return (f"(CASE WHEN regexp_matches({s}, '^\\[.*\\]$', 's') AND coalesce(json_valid({s}), false) "
            f"THEN json_type({s}) = 'ARRAY' ELSE false END)")


def decode_list_sql(v: str, field: str) -> str:
    s = _strip_sql(v)
    parts = [f"CASE WHEN {v} IS NULL THEN CAST([] AS VARCHAR[])",
             f"WHEN {_is_json_list_sql(s)} "
             f"THEN list_transform(from_json({s}, '[\"VARCHAR\"]'), lambda x: {_strip_sql('x')})"]
    if field == "contexts":
        parts.append(f"WHEN contains({v}, chr(10)) THEN list_filter(list_transform("
                     f"string_split({v}, chr(10)), lambda x: {_strip_sql('x')}), lambda x: x <> '')")
    if field == "meshes":
        parts.append(f"WHEN contains({v}, ',') THEN list_filter(list_transform("
                     f"string_split({v}, ','), lambda x: {_strip_sql('x')}), lambda x: x <> '')")
    parts.append(f"ELSE [{s}] END")
    return "\n  ".join(parts)


_DECODED_CTE = f"""decoded AS (
  SELECT collection, id,
  {decode_list_sql("metadata['contexts']", "contexts")} AS contexts,
  {decode_list_sql("metadata['labels']", "labels")} AS labels,
  {decode_list_sql("metadata['meshes']", "meshes")} AS meshes
  FROM state)"""

METADATA_DECODE_SQL = ("WITH " + STATE_CTE_SQL + ", " + _DECODED_CTE +
                       " SELECT * FROM decoded")

RESTORE_QA_RECORDS_SQL = "WITH " + STATE_CTE_SQL + ", " + _DECODED_CTE + """
SELECT s.collection, s.id, coalesce(s.metadata['question'], '') AS QUESTION,
       d.contexts AS CONTEXTS, d.labels AS LABELS, d.meshes AS MESHES,
       coalesce(s.metadata['year'], '') AS YEAR,
       coalesce(s.metadata['reasoning_required_pred'], '') AS reasoning_required_pred,
       coalesce(s.metadata['reasoning_free_pred'], '') AS reasoning_free_pred,
       coalesce(s.metadata['final_decision'], '') AS final_decision,
       coalesce(s.metadata['long_answer'], '') AS LONG_ANSWER
FROM state s JOIN decoded d ON s.collection = d.collection AND s.id = d.id
"""

METADATA_KEY_COVERAGE_SQL = "WITH " + STATE_CTE_SQL + """,
keys(meta_key) AS (VALUES ('id'), ('question'), ('labels'), ('meshes'), ('year'),
  ('reasoning_required_pred'), ('reasoning_free_pred'), ('final_decision'), ('contexts'),
  ('long_answer')),
kv AS (SELECT s.collection, k.meta_key, s.metadata[k.meta_key] AS v FROM state s, keys k)
SELECT collection, meta_key,
  count(*) FILTER (WHERE v IS NULL) AS n_missing,
  count(*) FILTER (WHERE v IS NOT NULL AND """ + _strip_sql("v") + """ = '') AS n_empty,
  count(*) FILTER (WHERE v IS NOT NULL AND """ + _strip_sql("v") + """ <> ''
    AND meta_key IN ('labels', 'meshes', 'contexts')
    AND NOT """ + _is_json_list_sql(_strip_sql("v")) + """) AS n_legacy
FROM kv GROUP BY collection, meta_key
"""

MESH_TERM_COUNTS_SQL = "WITH " + STATE_CTE_SQL + ", " + _DECODED_CTE + """,
terms AS (SELECT DISTINCT collection, id, t AS term FROM decoded, unnest(meshes) AS u(t)
          WHERE t <> ''),
counts AS (SELECT collection, term, count(*) AS n_records FROM terms GROUP BY collection, term)
SELECT collection, term, n_records,
  CAST(dense_rank() OVER (PARTITION BY collection ORDER BY n_records DESC, term) AS INTEGER) AS rank
FROM counts
"""

DECISION_DISTRIBUTION_SQL = "WITH " + STATE_CTE_SQL + """
SELECT collection, lower(""" + _strip_sql("coalesce(metadata['final_decision'], '')") + """) AS final_decision,
  """ + _strip_sql("coalesce(metadata['year'], '')") + """ AS year, count(*) AS n_records
FROM state GROUP BY ALL
"""

LABEL_SECTION_COUNTS_SQL = "WITH " + STATE_CTE_SQL + ", " + _DECODED_CTE + """,
items AS (SELECT collection, id, """ + _strip_sql("upper(t)") + """ AS label
          FROM decoded, unnest(labels) AS u(t))
SELECT collection, label, count(*) AS n_occurrences, count(DISTINCT id) AS n_records
FROM items WHERE label <> '' GROUP BY collection, label
"""
