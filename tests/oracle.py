"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import math

import duckdb

TABLE_NAMES = ("collections", "index_adds", "qa_files", "article_xml", "topics")


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def norm(v, places=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True), places)
    return v


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def as_tuples(rows, cols, places=6):
    return sorted((tuple(norm(r[c], places) for c in cols) for r in rows), key=repr)


def assert_same(df, sql, data_dir, places=6):
    cols = df.columns
    got = as_tuples(spark_rows(df), cols, places)
    want_rows = duck_rows(sql, data_dir)
    assert want_rows == [] or set(want_rows[0]) >= set(cols), (cols, list(want_rows[0]))
    want = as_tuples(want_rows, cols, places)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:3]
