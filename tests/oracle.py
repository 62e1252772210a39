"""Helpers to compare Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("book_ratings", "review_lines", "pairs_read", "pairs_rating", "pairs_category", "genre_codes", "events")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def canon(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(df, con, sql):
    got = df.collect()
    res = con.execute(sql)
    want = res.fetchall()
    cols = [d[0] for d in res.description]
    assert df.columns == cols, (df.columns, cols)
    g, w = canon(got), canon(want)
    assert len(g) == len(w), (len(g), len(w))
    assert g == w, next(((a, b) for a, b in zip(g, w) if a != b), None)
