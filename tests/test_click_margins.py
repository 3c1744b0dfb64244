"""Click totals on a handful of rows whose sums are plain to see."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from siteledger.operators import clicks as ops

ONE, TWO = dt.date(2026, 6, 1), dt.date(2026, 6, 2)


@pytest.fixture(scope="module")
def clicks(spark):
    rows = [
        (1, ONE, "P", "Loan", "A", 1, Decimal("2.50")),
        (2, ONE, "P", "Loan", "A", 0, None),
        (3, TWO, "P", "Loan", "B", None, Decimal("-1.00")),
        (4, TWO, "Q", "Loan", None, 1, None),
    ]
    schema = "click_id long, date date, provider_name string, product_type string, product_name string, "
    return spark.createDataFrame(rows, schema + "converted int, earnings_per_e2e decimal(18,2)")


def rows_of(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_cross_tab_has_an_all_row_column_and_cell(clicks):
    found = rows_of(ops.two_way_margins(clicks), "date", "product", "all_dates", "all_products", "clicks", "apps", "spend")
    zero = Decimal("0.00")
    assert found == {
        (ONE, "A", False, False, 2, 1, Decimal("2.50")),
        (TWO, "B", False, False, 1, 0, Decimal("-1.00")),
        (TWO, None, False, False, 1, 1, zero),
        (None, "A", True, False, 2, 1, Decimal("2.50")),
        (None, "B", True, False, 1, 0, Decimal("-1.00")),
        (None, None, True, False, 1, 1, zero),
        (ONE, None, False, True, 2, 1, Decimal("2.50")),
        (TWO, None, False, True, 2, 1, Decimal("-1.00")),
        (None, None, True, True, 4, 2, Decimal("1.50")),
    }


def test_days_add_up_to_the_period(clicks):
    found = rows_of(ops.daily_totals(clicks), "provider", "date", "is_total", "clicks", "spend")
    assert found == {
        ("P", ONE, False, 2, Decimal("2.50")),
        ("P", TWO, False, 1, Decimal("-1.00")),
        ("P", None, True, 3, Decimal("1.50")),
        ("Q", TWO, False, 1, Decimal("0.00")),
        ("Q", None, True, 1, Decimal("0.00")),
    }


def test_page_views_fall_into_channel_groups(spark):
    views = [(1, "/a?x=1", "Organic Search"), (2, "/a", None), (3, "/a", "Another channel"), (4, "/b", "Another channel")]
    table = spark.createDataFrame(views, "click_id long, page string, sub_channel string")
    found = ops.pageviews_by_channel(
        table, search_channels=["Organic Search"], organic_direct=["Organic Search"], not_paid=["Organic Search"]
    )
    assert rows_of(found, "page", "search", "organic_direct", "other_paid", "total") == {("/a", 1, 1, 1, 3), ("/b", 0, 0, 1, 1)}
