"""Brute-force Python versions of the QA jobs, for comparison with the Spark plans."""

import json
import math
import hashlib

import pyarrow.parquet as pq

TEXT = ("QUESTION", "LONG_ANSWER", "YEAR", "reasoning_required_pred", "reasoning_free_pred",
        "final_decision")
LISTS = ("CONTEXTS", "LABELS", "MESHES")


def load_files(data_dir):
    return pq.read_table(f"{data_dir}/qa_files.parquet").to_pylist()


def parse_pairs(content):
    """Top-level (key, value) pairs in order, or None when the file is not a JSON object."""
    try:
        top = json.loads(content, object_pairs_hook=lambda p: ("__obj__", p))
    except ValueError:
        return None
    if not (isinstance(top, tuple) and top[0] == "__obj__"):
        return None
    return top[1]


def to_plain(v):
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "__obj__":
        d = {}
        for k, x in v[1]:
            d[k] = to_plain(x)
        return d
    if isinstance(v, list):
        return [to_plain(x) for x in v]
    return v


def is_obj(v):
    return isinstance(v, tuple) and len(v) == 2 and v[0] == "__obj__"


def unpivot(data_dir):
    out = {}
    for f in load_files(data_dir):
        pairs = parse_pairs(f["content"])
        if pairs is None:
            continue
        counts = {}
        for k, _ in pairs:
            counts[k] = counts.get(k, 0) + 1
        last = {}
        for k, v in pairs:
            last[k] = v
        for k, v in last.items():
            if is_obj(v):
                out[(f["file_name"], k)] = (len(v[1]), counts[k] > 1, to_plain(v), f)
    return out


def json_text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def conform(data_dir):
    best = {}
    for (fname, doc_id), (_, _, rec, f) in unpivot(data_dir).items():
        key = (f["uploaded_at"], fname)
        if doc_id not in best or key > best[doc_id][0]:
            best[doc_id] = (key, rec, f)
    out = {}
    for doc_id, (_, rec, f) in best.items():
        row = {"doc_id": doc_id, "source_file": f["file_name"], "collection": f["collection"]}
        for t in TEXT:
            v = rec.get(t)
            row[t] = "" if v is None else json_text(v)
        for l in LISTS:
            v = rec.get(l)
            row[l] = [] if v is None else [None if x is None else json_text(x) for x in v]
        out[doc_id] = row
    return out


def rag_text(row):
    return "\n".join([row["QUESTION"], "\n".join(x for x in row["CONTEXTS"] if x is not None),
                      row["LONG_ANSWER"]])


def rag_compact(row):
    return "\n".join([row["QUESTION"]] + [x for x in row["CONTEXTS"] if x is not None]
                     + [row["LONG_ANSWER"]]).strip()


def hashed(text, dim=64):
    counts = [0] * dim
    for tok in text.lower().split():
        h = int(hashlib.md5(tok.encode("utf-8")).hexdigest()[:8], 16)
        counts[h % dim] += 1 if (h // dim) % 2 == 0 else -1
    norm = math.sqrt(sum(c * c for c in counts))
    return [0.0 if norm == 0 else c / norm for c in counts]


def built(data_dir):
    out = {}
    for doc_id, row in conform(data_dir).items():
        r = dict(row)
        r["rag_text"] = rag_text(row)
        ok = len(r["rag_text"].strip()) >= 5
        r["embedding"] = hashed(r["rag_text"].strip()) if ok else []
        r["embed_status"] = "ok" if ok else "too_short"
        out[doc_id] = r
    return out


def metadata(r):
    def lst(xs):
        return "[" + ", ".join(json.dumps(x, ensure_ascii=False) for x in xs) + "]"
    return {"id": r["doc_id"], "question": r["QUESTION"], "labels": lst(r["LABELS"]),
            "meshes": lst(r["MESHES"]), "year": r["YEAR"],
            "reasoning_required_pred": r["reasoning_required_pred"],
            "reasoning_free_pred": r["reasoning_free_pred"],
            "final_decision": r["final_decision"], "contexts": lst(r["CONTEXTS"]),
            "long_answer": r["LONG_ANSWER"]}


def file_summary(data_dir):
    out = {}
    for f in load_files(data_dir):
        pairs = parse_pairs(f["content"])
        valid = pairs is not None and all(v is None or is_obj(v) for _, v in pairs)
        if not valid:
            out[f["file_name"]] = (False, None, None, None, None, "invalid_json")
            continue
        keys = [k for k, _ in pairs]
        last = {}
        for k, v in pairs:
            last[k] = v
        out[f["file_name"]] = (True, len(keys), sum(1 for _, v in pairs if v is None),
                               len(keys) - len(set(keys)),
                               sum(1 for v in last.values() if is_obj(v)), None)
    return out
