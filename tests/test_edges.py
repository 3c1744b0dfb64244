"""Unusual names, keys, texts and zones (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from siteledger.functions.dates import local_run_stamp, second_text
from siteledger.operators.cms import id_from_text
from siteledger.plans.click_reports import pivot_metrics
from siteledger.plans.quotes import flatten_struct, parse_json_column, parse_responses
from siteledger.session import build_session


def test_pivot_keeps_names_apart(spark):
    names = ["Card", "card", None, "NULL", "TOTAL", "a`b"]
    rows = [("r", "June", "T", n, "Clicks", dt.date(2026, 6, 1), False, i, i) for i, n in enumerate(names)]
    schema = "report_id string, period string, product_type string, product string, metric string, date date"
    cells = spark.createDataFrame(rows, schema + ", is_total boolean, col_pos int, value int")
    for report in ("r", None):
        wide = pivot_metrics(cells, report)
        assert sorted(wide.first()[4:]) == list(range(6))
        assert len({c.lower() for c in wide.columns}) == 10
    assert list(pivot_metrics(cells, "r").first()[4:]) == list(range(6))


def test_only_one_json_value_is_valid(spark):
    good = ['{"a":1}', "[1, 2]", " 1 ", '"x"', "null", "true", "[]", "{}", "-1.5e3"]
    bad = ['{"a":1}{"b":2}', '{"a":1} junk}', "1 2", "", " ", None, "[1],[2]", '1,"w":2', "{", '1}{"v":1']
    rows = spark.createDataFrame(list(enumerate(good + bad)), "id long, third_party_response string")
    found = {r["id"]: r["valid"] for r in parse_json_column(rows).collect()}
    assert [found[i] for i in range(len(good + bad))] == [True] * len(good) + [False] * len(bad)


def test_flatten_keys_with_an_apostrophe(spark):
    rows = spark.createDataFrame([(1, """{"it's": {"b": 2, "c'd": 3}, "e": 4}""")], "id long, third_party_response string")
    assert flatten_struct(parse_responses(rows)).first().asDict() == {"id": 1, "it's.b": 2, "it's.c'd": 3, "e": 4}


def test_ids_end_with_the_text(spark):
    rows = spark.createDataFrame([("12",), (" 12 ",), ("12\n",)], "t string")
    assert [r[0] for r in rows.select(id_from_text("t")).collect()] == [12, 12, None]


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_times_ignore_the_session_zone(spark, new_york):
    row = spark.range(1).select(F.lit("2026-03-08 02:30:00").cast("timestamp_ntz").alias("t"))
    assert tuple(row.select(second_text("t"), local_run_stamp("t", "UTC")).first()) == ("2026-03-08 02:30:00", "20260308_0230")


def test_static_options_are_accepted_by_a_running_session(spark):
    assert build_session(extra_conf={"spark.sql.warehouse.dir": "elsewhere"}) is spark
