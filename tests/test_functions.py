"""Column functions on small hand-built rows (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from siteledger.functions import dates, text, urls


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_scrub_value_examples(spark):
    rows = [("--- '5.99'\n",), ("--- 6.1\n...\n",), ("---\n- a\n- b\n",), (None,), ("--- Café ' x\n",)]
    got = one(spark, text.scrub_value("v"), rows, "v string")
    assert got == ["'5.99 ", "6.1; ...; ", "; - a; - b; ", None, "Café ' x; "]


def test_slugify_keeps_punctuation_and_doubles_spaces(spark):
    rows = [("A & B Bank",), ("O'Neil  Co",), ("Crédit Société",), (None,)]
    assert one(spark, text.slugify("v"), rows, "v string") == ["a-&-b-bank", "o'neil--co", "crédit-société", None]


def test_type_table_names(spark):
    rows = [("HomeLoan",), ("HomeLoanABC",), ("MppTab",)]
    assert one(spark, text.table_name("v"), rows, "v string") == ["home_loans", "home_loan_a_b_cs", "mpp_tabs"]
    assert one(spark, text.version_table_name("v"), rows[:1], "v string") == ["home_loan_versions"]


def test_strip_query_string(spark):
    rows = [("/a/b?x=1?y",), ("/a/",), ("/Q",), (None,)]
    assert one(spark, text.strip_query_string("v"), rows, "v string") == ["/a/b", "/a/", "/Q", None]


def test_product_url_routes_and_fallbacks(spark):
    rows = [("HomeLoan", "A & B Bank"), ("InternationalMoneyTransfer", "X"), ("Electricity", "X"), ("HomeLoan", None)]
    got = one(spark, urls.product_url("t", "p"), rows, "t string, p string")
    assert got == ["compare.example/home-loans/information/a-&-b-bank", "compare.example/international-money-transfer", " ", None]


def test_product_deep_url(spark):
    rows = [("CreditCard", "Big Bank", "Low Rate", 7, 42), ("PetInsurance", "Paws Co", None, None, 1), ("Fridge", "X", "Y", 1, 1)]
    got = one(spark, urls.product_deep_url("t", "p", "g", "gid", "id"), rows, "t string, p string, g string, gid long, id long")
    assert got == [
        "compare.example/credit-cards/information/big-bank/low-rate/7?id=42",
        "compare.example/insurance/pet-insurance/paws-co",
        " ",
    ]


def test_recency_score_edges(spark):
    as_of = dt.date(2026, 6, 20)
    rows = [
        (dt.datetime(2026, 6, 20, 23, 0) - dt.timedelta(days=179), "/guide/a"),
        (dt.datetime(2026, 6, 20, 0, 0) - dt.timedelta(days=180), "/guide/b"),
        (None, "/guide/c"),
        (dt.datetime(2025, 5, 16), "/best-x"),
        (dt.datetime(2025, 5, 16), "/Best-y"),
        (dt.datetime(2026, 7, 1), "/guide/future"),
    ]
    got = one(spark, dates.recency_score("u", "p", as_of), rows, "u timestamp_ntz, p string")
    assert got == [3, 1, 3, 3, 3, 3]


def test_report_periods_on_the_first(spark):
    row = spark.createDataFrame([(dt.date(2024, 3, 1),)], "d date").select(*dates.report_periods(F.col("d"))).first()
    assert row["mtd_empty"] is True
    assert (row["prior_start"], row["prior_end"]) == (dt.date(2024, 2, 1), dt.date(2024, 3, 1))
    assert (row["mtd_label"], row["prior_label"]) == ("March 2024", "February 2024")
    assert row["back_40"] == dt.date(2024, 1, 21)


def test_format_times_round_trip(spark):
    ts = dt.datetime(2026, 3, 4, 5, 6, 7)
    df = spark.createDataFrame([(ts, None)], "u timestamp_ntz, s timestamp_ntz")
    row = df.select(
        dates.day_text("u").alias("d"),
        dates.minute_text("s").alias("m"),
        dates.parse_second_text(dates.second_text("u")).alias("p"),
    ).first()
    assert (row["d"], row["m"], row["p"]) == ("2026-03-04", "", ts)


def test_local_run_stamp_follows_daylight_saving(spark):
    rows = [(dt.datetime(2026, 1, 15, 0, 0),), (dt.datetime(2026, 7, 15, 0, 0),)]
    got = one(spark, dates.local_run_stamp("t", "Australia/Sydney"), rows, "t timestamp_ntz")
    assert got == ["20260115_1100", "20260715_1000"]
