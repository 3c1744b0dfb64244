"""Click-report layout rules on hand-built clicks (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from siteledger.plans.click_reports import SpecError, provider_click_report, validate_specs

CLICK_SCHEMA = (
    "click_id long, date date, clicked_at timestamp_ntz, loaded_at timestamp_ntz, source string, "
    "provider_name string, product_type string, product_id long, product_name string, converted int, "
    "earnings_per_e2e decimal(18,2), page string, sub_channel string"
)
SPEC_SCHEMA = (
    "report_id string, provider string, product_type string, metrics array<string>, level string, "
    "regex string, label string, other_label string"
)
D1, D2, D3 = dt.date(2026, 6, 1), dt.date(2026, 6, 2), dt.date(2026, 6, 3)


def click(i, day, provider, ptype, name, converted=0, spend="1.00"):
    ts = dt.datetime.combine(day, dt.time(12))
    return (i, day, ts, ts, "gts", provider, ptype, i, name, converted, Decimal(spend) if spend else None, None, None)


def report(spark, clicks, specs):
    c = spark.createDataFrame(clicks, CLICK_SCHEMA)
    s = spark.createDataFrame(specs, SPEC_SCHEMA)
    return provider_click_report(c, s, D1, dt.date(2026, 6, 20), "June 2026").collect()


def columns(rows):
    return sorted({(r["col_pos"], r["product_type"], r["product"], r["metric"]) for r in rows})


def test_product_level_single_product_has_no_subtotal(spark):
    rows = report(spark, [click(1, D1, "Acme", "HomeLoan", "Fixed")], [("r", "acme", "HomeLoan", ["Clicks"], "product", None, None, None)])
    assert columns(rows) == [(1, "HomeLoan", "Fixed", "Clicks")]
    assert rows[0]["provider"] == "acme"


def test_product_level_subtotal_last_and_zero_cells(spark):
    clicks = [
        click(1, D1, "Acme", "HomeLoan", "B", spend="2.50"),
        click(2, D1, "Acme", "HomeLoan", "A"),
        click(3, D3, "ACME", "HomeLoan", "A", spend=None),
        click(3, D3, "ACME", "HomeLoan", "A", spend=None),  # a re-delivered copy
    ]
    rows = report(spark, clicks, [("r", "Acme", "HomeLoan", ["Clicks", "Spend"], "product", None, None, None)])
    assert columns(rows) == [
        (1, "HomeLoan", "A", "Clicks"),
        (2, "HomeLoan", "A", "Spend"),
        (3, "HomeLoan", "B", "Clicks"),
        (4, "HomeLoan", "B", "Spend"),
        (5, "HomeLoan", "TOTAL", "Clicks"),
        (6, "HomeLoan", "TOTAL", "Spend"),
    ]
    cell = {(r["col_pos"], r["date"]): r["value"] for r in rows}
    assert {d for _, d in cell} == {D1, D3, None}  # no row for a day without clicks
    assert cell[(3, D3)] == 0  # product B had no click on day 3
    assert cell[(1, D3)] == 1  # the copy counts once
    assert cell[(6, None)] == Decimal("3.50")  # NULL spend adds 0


def test_regex_level_omits_empty_side(spark):
    clicks = [click(1, D1, "Acme", "HomeLoan", "Offset Plus"), click(2, D2, "Acme", "HomeLoan", "Package Deal")]
    spec = [("r", "Acme", "HomeLoan", ["Clicks"], "regex", "Offset|Package", "Matched", "Other")]
    rows = report(spark, clicks, spec)
    assert columns(rows) == [(1, "Matched", "TOTAL", "Clicks")]


def test_regex_is_case_sensitive_and_null_names_go_to_other(spark):
    clicks = [click(1, D1, "Acme", "HomeLoan", "offset"), click(2, D1, "Acme", "HomeLoan", None)]
    spec = [("r", "Acme", "HomeLoan", ["Clicks"], "regex", "Offset", "Matched", "Other")]
    rows = report(spark, clicks, spec)
    assert columns(rows) == [(1, "Other", "TOTAL", "Clicks")]
    assert {r["value"] for r in rows if r["is_total"]} == {Decimal(2)}


def test_types_ordered_and_unconfigured_types_ignored(spark):
    clicks = [click(1, D1, "Acme", "SavingsAccount", "S"), click(2, D1, "Acme", "BankAccount", "B"), click(3, D1, "Acme", "Pet", "P")]
    specs = [
        ("r", "Acme", "SavingsAccount", ["Clicks"], "type", None, None, None),
        ("r", "Acme", "BankAccount", ["Spend", "Clicks"], "type", None, None, None),
    ]
    rows = report(spark, clicks, specs)
    assert columns(rows) == [
        (1, "BankAccount", "TOTAL", "Spend"),
        (2, "BankAccount", "TOTAL", "Clicks"),
        (3, "SavingsAccount", "TOTAL", "Clicks"),
    ]


def test_no_clicks_gives_empty_report(spark):
    assert report(spark, [click(1, D1, "Other", "HomeLoan", "X")], [("r", "Acme", "HomeLoan", ["Clicks"], "type", None, None, None)]) == []


def test_regex_spec_without_pattern_is_rejected(spark):
    specs = spark.createDataFrame([("r", "Acme", "HomeLoan", ["Clicks"], "regex", None, None, None)], SPEC_SCHEMA)
    with pytest.raises(SpecError):
        validate_specs(specs)


def test_fill_missing_leaves_text_null_unless_asked(spark):
    from siteledger.operators.clicks import fill_missing

    schema = "provider string, date date, product_type string, product string, clicks long, apps long, spend decimal(28,2)"
    df = spark.createDataFrame([(None, D1, "HomeLoan", None, 3, None, None)], schema)
    row = fill_missing(df).first()
    assert (row["provider"], row["product"], row["apps"], row["spend"]) == (None, None, 0, Decimal("0.00"))
    row = fill_missing(df, text_value="0").first()
    assert (row["provider"], row["product"], row["product_type"]) == ("0", "0", "HomeLoan")
