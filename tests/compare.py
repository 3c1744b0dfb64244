"""Compare a Spark DataFrame with a SQL statement run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = (
    "click_log",
    "product_master",
    "field_changes",
    "cms_pages",
    "cms_components",
    "cms_entities",
    "cms_authors_pages",
    "cms_authors",
    "cms_users",
    "cms_templates",
    "report_specs",
    "quote_responses",
    "links",
    "link_versions",
)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, norm(x)) for k, x in v.items())))
    return ("v", v)


def assert_same(df, folder: str, sql: str, check_names: bool = True):
    names, expected = duckdb_rows(folder, sql)
    got = df.collect()
    if check_names:
        assert list(df.columns) == names, (list(df.columns), names)
    exp = Counter(tuple(norm(v) for v in r) for r in expected)
    act = Counter(tuple(norm(v) for v in r) for r in got)
    missing = list((exp - act).elements())[:5]
    extra = list((act - exp).elements())[:5]
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected\nmissing: {missing}\nextra: {extra}"
    )
