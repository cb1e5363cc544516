"""Brute-force versions of the article fields with Python's XML parser."""

import datetime as dt
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq


def load(data_dir):
    return pq.read_table(f"{data_dir}/article_xml.parquet").to_pylist()


def parse(xml):
    try:
        root = ET.fromstring(xml.encode("utf-8"))
    except ET.ParseError:
        return None
    return root if root.tag == "article" else None


def text(e):
    return "".join(e.itertext())


def own_pieces(e):
    parts = [e.text or ""] + [c.tail or "" for c in e]
    return [p.strip() for p in parts if p.strip()]


def collapse(s):
    return " ".join(s.split())


def meta(root):
    return root.find("front/article-meta")


def ids(root):
    return [(e.get("pub-id-type"), text(e).strip()) for e in meta(root).findall("article-id")]


def of_type(root, t):
    for k, v in ids(root):
        if k == t:
            return v
    return None


def category(root):
    groups = meta(root).findall("article-categories/subj-group")
    if not groups:
        return None
    return [text(s) for s in groups[0].findall("subject")]


def slug(cat):
    import re
    if cat is None:
        return "unknown"
    s = "[" + ", ".join(cat) + "]"
    s = s.replace("[", "").replace("]", "")
    return re.sub(r"[ \t\n\x0b\f\r/]+", "_", s).lower()


def authors(root):
    out = []
    for c in meta(root).findall("contrib-group/contrib"):
        name = c.find("name")
        parts = []
        if name is not None:
            for tag in ("surname", "given-names"):
                e = name.find(tag)
                if e is not None and e.text is not None:
                    parts.append(text(e))
        out.append(", ".join(parts))
    return out


def one_date(d):
    vals = []
    for tag in ("year", "month", "day"):
        e = d.find(tag)
        if e is None or e.text is None:
            return None
        try:
            vals.append(int(e.text.strip()))
        except ValueError:
            return None
    try:
        return dt.date(*vals)
    except ValueError:
        return None


def first_date(root):
    ds = meta(root).findall("pub-date")
    return one_date(ds[0]) if ds else None


def first_complete(root):
    for d in meta(root).findall("pub-date"):
        v = one_date(d)
        if v is not None:
            return v
    return None


def title_node(root):
    return meta(root).find("title-group/article-title")


def body_text(root):
    body = root.find("body")
    if body is None:
        return None
    ps = body.findall("p")
    if not ps:
        return None
    return "\n\n".join(" ".join(own_pieces(p)) for p in ps)


def outer_ps(e):
    for c in e:
        if c.tag == "p":
            yield c
        else:
            yield from outer_ps(c)


def full_text(root):
    body = root.find("body")
    if body is None:
        return None
    ps = list(outer_ps(body))
    if not ps:
        return None
    return "\n\n".join(collapse(text(p)) for p in ps)


def body_lost(root):
    body = root.find("body")
    if body is None:
        return True
    in_sec = any(sec.find(".//p") is not None for sec in body.iter("sec"))
    return in_sec and not body.findall("p")
