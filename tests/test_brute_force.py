"""Queries with no fixed output checked against plain-Python versions on the
regular tables: the display pivot, JSON flattening and the legacy
monetised change report's name matching."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from siteledger.plans.click_reports import pivot_metrics
from siteledger.plans.quotes import flatten_struct, parse_responses
from siteledger.runs.clicks import run_provider_click_report
from siteledger.sources.tables import read_table
from tests.conftest import tables_dir


def test_pivot_holds_every_cell_once(spark):
    cells = run_provider_click_report(spark, tables_dir("sf0.01")).collect()
    schema = run_provider_click_report(spark, tables_dir("sf0.01")).schema
    wide = pivot_metrics(spark.createDataFrame(cells, schema)).collect()
    header = {}
    for c in cells:
        product = "NULL" if c["product"] is None else c["product"]
        header[(c["report_id"], c["col_pos"])] = f"{c['product_type']} | {product} | {c['metric']}"
    expected = {(c["report_id"], c["date"], c["is_total"], header[(c["report_id"], c["col_pos"])]): c["value"] for c in cells}
    got = {}
    for row in wide:
        for name, value in row.asDict().items():
            if " | " in name and value is not None:
                got[(row["report_id"], row["date"], row["is_total"], name)] = value
    assert got == expected


def test_report_pivot_headers(spark):
    cells = run_provider_click_report(spark, tables_dir("sf0.01"))
    report = sorted(r[0] for r in cells.select("report_id").distinct().collect())[0]
    wide = pivot_metrics(cells, report)
    heads = cells.where(F.col("report_id") == report).select("col_pos", "product_type", "product", "metric").distinct().orderBy("col_pos").collect()
    assert wide.columns[4:] == [f"{h['product_type']} | {h['product']} | {h['metric']}" for h in heads]


def _leaves(obj, prefix=()):
    if isinstance(obj, dict) and obj:
        for k, v in obj.items():
            yield from _leaves(v, prefix + (k,))
    else:
        yield prefix, obj


_MISSING = object()


def _at(doc, path):
    for key in path:
        if not isinstance(doc, dict) or key not in doc:
            return _MISSING
        doc = doc[key]
    return doc


def _same(value, want) -> bool:
    if value is None:
        return want is None or want is _MISSING
    if isinstance(want, (list, dict)):
        return json.loads(value) == want
    if isinstance(want, bool) or want is None:
        return value == want or value == json.dumps(want)
    if isinstance(want, (int, float)):
        number = float(json.loads(value)) if isinstance(value, str) else float(value)
        return abs(number - float(want)) < 1e-9
    return value == want or (isinstance(value, str) and value[:1] == '"' and json.loads(value) == want)


def test_flatten_struct_matches_python_walk(spark):
    responses = read_table(spark, tables_dir("sf0.01"), "quote_responses")
    flat = flatten_struct(parse_responses(responses))
    columns = [c for c in flat.columns if c != "id"]
    paths = {c: tuple(c.split(".")) for c in columns}
    texts = {r["id"]: r["third_party_response"] for r in responses.collect()}
    rows = flat.collect()
    assert rows
    for row in rows:
        doc = json.loads(texts[row["id"]])
        for c in columns:
            assert _same(row[c], _at(doc, paths[c])), (row["id"], c, row[c])
        # Every scalar leaf has a column at its own path or at a prefix kept whole.
        covered = set(paths.values())
        for path, _ in _leaves(doc):
            assert any(path[:n] in covered for n in range(1, len(path) + 1)), (row["id"], path)
