"""File readers on made-up sample files: one article XML and one keyed QA JSON upload."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

# A made-up article in the journal layout, with an absent DTD.
ARTICLE = """<?xml version="1.0" encoding="UTF-8"?>
<!DOCTYPE article PUBLIC "-//EXAMPLE//DTD Article//EN" "absent.dtd">
<article>
  <front><article-meta>
    <article-id pub-id-type="pmid">11</article-id>
    <article-id pub-id-type="pmc">PMC1</article-id>
    <article-categories>
      <subj-group><subject>Case Report</subject></subj-group>
      <subj-group><subject>Ignored</subject></subj-group>
    </article-categories>
    <title-group><article-title>Growth of <italic>Abc</italic> in soil</article-title></title-group>
    <contrib-group>
      <contrib><name><surname>Doe</surname><given-names>Sam</given-names></name></contrib>
      <contrib><collab>Study Group</collab></contrib>
    </contrib-group>
    <pub-date pub-type="epub"><day>02</day><month>5</month><year>2024</year></pub-date>
  </article-meta></front>
  <body>
    <p>H<sub>2</sub>S is a gas.</p>
    <p>Second.</p>
    <sec><p>Nested.</p></sec>
  </body>
</article>
"""

# A made-up keyed QA upload with a null record, missing fields and an extra field.
KEYED = """{
  "101": {"QUESTION": "Does rest help?", "CONTEXTS": ["First.", "Second."],
          "LONG_ANSWER": "It does.", "LABELS": ["BACKGROUND", "RESULTS"],
          "MESHES": ["Humans", "Fractures, Bone"], "YEAR": "2011",
          "reasoning_required_pred": "yes", "reasoning_free_pred": "yes",
          "final_decision": "yes", "EXTRA": 1},
  "102": {"QUESTION": "Why?", "LONG_ANSWER": "Café.", "YEAR": null},
  "103": {"QUESTION": "Hi"},
  "104": null
}"""


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_keyed_json_scan_sample(spark):
    from ragtables.operators import qa as ops
    from ragtables.sources.keyed_json import keyed_json_scan
    folder = tempfile.mkdtemp(prefix="run-json-", dir="/tmp")
    write(folder, "upload.json", KEYED)
    files = (keyed_json_scan(spark, folder)
             .withColumn("collection", F.lit("c"))
             .withColumn("uploaded_at", F.current_timestamp()))
    built = {r.doc_id: r for r in ops.build_records(files).collect()}
    assert set(built) == {"101", "102", "103"}
    assert built["101"].rag_text == "Does rest help?\nFirst.\nSecond.\nIt does."
    assert built["102"].rag_text == "Why?\n\nCafé."
    assert built["102"].YEAR == "" and built["102"].LABELS == []
    assert built["103"].rag_text == "Hi\n\n" and built["103"].embed_status == "too_short"
    assert built["103"].embedding == []
    assert built["101"].embed_status == "ok" and len(built["101"].embedding) == 64
    compact = ops.with_rag_text(ops.conform(files)).where("doc_id = '102'").collect()[0]
    assert compact.rag_text_compact == "Why?\nCafé."
