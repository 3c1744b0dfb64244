"""Drift in partner responses against a plain-Python walk of the same JSON."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from siteledger.plans.partners import partner_quote_prices, partner_schema_drift
from siteledger.plans.quotes import parse_responses
from siteledger.sources.tables import SCHEMAS, read_table
from tests.conftest import tables_dir

KINDS = {dict: "object", list: "array", bool: "boolean", str: "string", type(None): "null"}


def walk(value, path="$"):
    yield path, KINDS.get(type(value), "number")
    if isinstance(value, dict):
        for key, held in value.items():
            yield from walk(held, f"{path}.{'*' if path == '$.premiums[].benefits' else key}")
    if isinstance(value, list):
        for held in value:
            yield from walk(held, f"{path}[]")


def expected(rows):
    months = defaultdict(lambda: defaultdict(lambda: (set(), set())))
    for r in rows:
        try:
            doc = json.loads(r["third_party_response"] or "")
        except ValueError:
            continue
        partner = r["request_url"].split("://")[1].split("/")[0].split("?")[0].split(":")[0].lower()
        for path, kind in walk(doc):
            ids, kinds = months[partner, r["received_at"].date().replace(day=1)][path]
            ids.add(r["id"])
            kinds.add(kind)
    out, before = set(), {}
    for partner, month in sorted(months):
        now, last = months[partner, month], before.get(partner, {})
        for path in now.keys() | last.keys():
            ids, kinds = now[path] if path in now else (set(), set())
            change = "gone" if not ids else "new" if path not in last else "same" if kinds == last[path] else "retyped"
            out.add((partner, month, path, len(ids), tuple(sorted(kinds)), change))
        before[partner] = {path: kinds for path, (ids, kinds) in now.items() if ids}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_matches_python(spark, folder):
    responses = read_table(spark, tables_dir(folder), "quote_responses")
    found = partner_schema_drift(parse_responses(responses)).collect()
    assert {(r[0], r[1], r[2], r[3], tuple(r[4]), r[5]) for r in found} == expected(responses.collect())


def test_drift_and_prices_of_made_up_responses(spark):
    """Responses made up for the test: brackets in strings, a repeated key, a retyped and a lost field."""
    docs = [
        (1, "https://A.example:80/q?x=1&dest=eu&dest=us", '{"quotes": [{"price": {"amount": 4}, "n": "[{\\\\\\""}], "a": 1, "a": null}', 1),
        (2, "https://a.example?dest=eu", '{"quotes": [{"price": {"amount": 1}}, {"price": {"amount": 2}}, {"price": {}}], "a": [[1], {}]}', 3),
        (3, "nowhere", '{"premiums": [{"premium": 7, "benefits": {"x": 1, "y": true}}]}', 3),
        (4, "https://a.example/?dest=eu", "{", 4),
    ]
    rows = [(i, url, text, dt.datetime(2026, month, 5)) for i, url, text, month in docs]
    parsed = parse_responses(spark.createDataFrame(rows, SCHEMAS["quote_responses"]))
    drift = {(r["partner"], r["month"].month, r["path"]): (r["responses"], r["types"], r["change"]) for r in partner_schema_drift(parsed).collect()}
    assert drift["a.example", 1, "$.a"] == (1, ["null"], "new")
    assert drift["a.example", 3, "$.a"] == (1, ["array"], "retyped")
    assert drift["a.example", 3, "$.a[]"] == (1, ["array", "object"], "new")
    assert drift["a.example", 3, "$.quotes[].n"] == (0, [], "gone")
    assert drift["a.example", 3, "$.quotes[].price.amount"] == (1, ["number"], "same")
    assert drift[None, 3, "$.premiums[].benefits.*"] == (1, ["boolean", "number"], "new")
    prices = {tuple(r) for r in partner_quote_prices(parsed).collect()}
    assert prices == {("a.example", "eu", 3, 2, 4, 1.0, 2.0), (None, None, 1, 1, 1, 7.0, 7.0)}
