"""Field history, click effects and broken references on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from siteledger.operators.cms import broken_references
from siteledger.plans.change_history import catalog_field_history, change_click_effect, field_values_at
from siteledger.sources.tables import SCHEMAS


def at(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def change(n, when, value, field="rate", state="updated", kind="HomeLoan"):
    return (n, kind, 1, field, value, None, state, None, when, when)


def log(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMAS["field_changes"])


def history(df):
    return sorted((r["valid_from"], r["valid_to"], r["value"]) for r in catalog_field_history(df).collect())


def test_history_has_no_gaps_and_late_rows_fall_into_place(spark):
    changes = log(
        spark,
        change(1, at(2), "5"),
        change(2, at(9), None),
        change(3, at(9, 8), None),  # already held
        change(4, at(2), "6"),  # saved at the same time, arrived later
        change(5, at(5), "7"),  # arrived after the row of the 9th
        change(6, at(6), "8", state="canceled"),
        change(7, at(7), "9", field=None),
        change(8, at(12), "6"),
    )
    assert history(changes) == [(at(2), at(5), "6"), (at(5), at(9), "7"), (at(9), at(12), None), (at(12), None, "6")]
    held = {day: [r["value"] for r in field_values_at(catalog_field_history(changes), at(day)).collect()] for day in (1, 2, 8, 10, 30)}
    assert held == {1: [], 2: ["6"], 8: ["7"], 10: [None], 30: ["6"]}
    assert history(changes.limit(0)) == []


def test_history_of_a_busy_field_matches_python(spark):
    rng = random.Random(5)
    rows = [change(n, at(rng.randint(1, 20), rng.randrange(24)), rng.choice(["a", "b", None])) for n in range(400)]
    last = {when: value for *_, when, value in sorted((r[9], r[0], r[9], r[4]) for r in rows)}
    times = [t for i, t in enumerate(sorted(last)) if i == 0 or last[t] != last[sorted(last)[i - 1]]]
    want = [(t, times[i + 1] if i + 1 < len(times) else None, last[t]) for i, t in enumerate(times)]
    assert [r[:2] for r in history(log(spark, *rows))] == [r[:2] for r in want]
    assert history(log(spark, *rows)) == want


def test_clicks_around_a_change_count_whole_days_once(spark):
    changes = log(spark, change(1, at(10, 9), "5"), change(2, at(10, 23), "6"), change(3, at(11), "7", field="fee"), change(4, at(30), "1", kind="CarLoan"))
    days = [1, 3, 3, 9, 10, 11, 17, 18, 18]
    clicks = [(n, dt.date(2026, 3, d), at(d), at(d), "gts", "P", "HomeLoan", 1, "x", 0, None, None, None) for n, d in enumerate(days)]
    clicks += [clicks[1], (99, dt.date(2026, 3, 9), at(9), at(9), "ga", None, "HomeLoan", 1, None, None, None, "/p", None)]
    found = change_click_effect(changes, spark.createDataFrame(clicks, SCHEMAS["click_log"])).collect()
    assert {(r["field_name"], r["product_type"]): (r["change_date"].day, r["clicks_before"], r["clicks_after"], r["complete"]) for r in found} == {
        ("rate", "HomeLoan"): (10, 3, 2, True),
        ("fee", "HomeLoan"): (11, 2, 3, True),
        ("rate", "CarLoan"): (30, 0, 0, False),
    }
    none = change_click_effect(changes, spark.createDataFrame([], SCHEMAS["click_log"])).collect()
    assert {(r["clicks_before"], r["complete"]) for r in none} == {(0, False)}


def test_broken_references_give_the_first_reason(spark):
    catalog = spark.createDataFrame([("HomeLoan", 5, "x", 1, "p", 1, "g"), ("CarLoan", 6, "y", 1, "p", 1, "g")], SCHEMAS["product_master"])
    pages = spark.createDataFrame([(1, "/a", 1, None, None, None, None), (2, "/b", 0, None, None, None, None)], SCHEMAS["cms_pages"])
    components = spark.createDataFrame([(n, 1, "product_listing", 1 if n == 12 else 0) for n in range(10, 15)], SCHEMAS["cms_components"])
    types = [(10, 81, "HomeLoan"), (10, 381, "CarLoan"), (10, 81, "CarLoan"), (11, 81, "homeloan"), (12, 81, "HomeLoan"), (13, 81, None)]
    ids = [(10, " 6 "), (10, "+5"), (10, "7"), (10, None), (10, "  "), (10, "5a"), (10, "5.0"), (11, "5"), (12, "9" * 30), (13, "5"), (99, "5")]
    rows = [(n, 1, c, p, t) for n, (c, p, t) in enumerate(types)] + [(100 + n, 2 if t == "7" else 1, c, 83, t) for n, (c, t) in enumerate(ids)]
    found = broken_references(spark.createDataFrame(rows, SCHEMAS["cms_entities"]), pages, components, catalog).collect()
    assert {r["entity_id"] - 100: (r["reason"], r["live"]) for r in found} == {
        2: ("unknown product", False),
        3: ("no id", True),
        4: ("no id", True),
        5: ("bad id", True),
        6: ("bad id", True),
        7: ("unknown type", True),
        8: ("unknown product", False),
        9: ("no type", True),
        10: ("no type", False),
    }
