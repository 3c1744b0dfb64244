"""Listings and change-impact rules on hand-built CMS rows and changes
(every row here is made up for the tests)."""

from __future__ import annotations

import datetime as dt


from siteledger.operators.changes import changed_fields, committed_changes, details_in_worklist, impact_by_id, impact_by_name
from siteledger.plans.change_impact import change_details, change_worklist, enriched_changes, sorted_worklist, worklist_rows
from siteledger.plans.listings import merge_authors, page_listings
from siteledger.sources.tables import SCHEMAS

AS_OF = dt.date(2026, 6, 20)
FRESH = dt.datetime(2026, 6, 1)


def cms(spark, entities, pages, components, bridge, authors, users=(), templates=(), catalog=()):
    def s(name, rows):
        return spark.createDataFrame(list(rows), SCHEMAS[name])

    return page_listings(
        s("cms_entities", entities),
        s("cms_pages", pages),
        s("cms_components", components),
        s("cms_authors_pages", bridge),
        s("cms_authors", authors),
        s("cms_users", users),
        s("cms_templates", templates),
        s("product_master", catalog),
        AS_OF,
    )


CATALOG = [
    ("HomeLoan", 10, "Fixed Saver", 1, "Acme Bank", 5, "Fixed"),
    ("HomeLoan", 11, "Fixed Saver", 1, "Acme Bank", 5, "Fixed"),
    ("CreditCard", 10, "Low Rate", 2, "Big Co", 6, "Cards"),
]


def test_listing_rules(spark):
    entities = [
        (1, 100, 1000, 81, "HomeLoan"),
        (2, 100, 1000, 83, " 10 "),     # spaces trimmed
        (3, 100, 1000, 382, "10"),      # the same product again on the page
        (4, 100, 1000, 83, "12abc"),    # not an id: kept with NULL product
        (5, 100, 1001, 381, "HomeLoan"),
        (6, 100, 1001, 83, "11"),       # hidden component: dropped
        (7, 101, 1002, 81, "HomeLoan"),
        (8, 101, 1002, 83, "10"),       # unpublished page: dropped
        (9, 100, 1003, 81, "homeloan"),  # type spelled in lower case: not a type
        (10, 100, 1003, 83, "10"),
        (11, 100, 1000, 381, "HomeLoan"),  # type named twice: no extra rows
    ]
    pages = [
        (100, "/best-loans-100", 1, dt.datetime(2020, 1, 1), None, 7, None),
        (101, "/guide-101", 0, None, FRESH, None, None),
    ]
    components = [(1000, 100, "product_listing", 0), (1001, 100, "product_listing", 1), (1002, 101, "product_listing", 0), (1003, 100, "product_listing", 0)]
    bridge = [(100, 1), (100, 2)]
    authors = [(1, "Ann"), (2, "Bob")]
    rows = cms(spark, entities, pages, components, bridge, authors, catalog=CATALOG).collect()
    got = sorted((r["product_id"], r["page_author"], r["last_updater"], r["recency"]) for r in rows if r["product_id"])
    assert got == [(10, "Ann", "unknown", 3), (10, "Bob", "unknown", 3)]
    unresolved = [r for r in rows if r["product_id"] is None]
    assert len(unresolved) == 2 and unresolved[0]["page_last_updated"] == dt.datetime(2020, 1, 1)
    assert {r["page_link"] for r in rows} == {"https://compare.example/best-loans-100"}


def test_merge_authors_sorted_without_spaces(spark):
    df = spark.createDataFrame(
        [("p", "Zed"), ("p", "Ann"), ("p", None), ("q", None)], "page_link string, page_author string"
    )
    got = {r["page_link"]: r["page_author"] for r in merge_authors(df).collect()}
    assert got == {"p": "Ann,Zed", "q": None}


CHANGE_SCHEMA = SCHEMAS["field_changes"]


def change(i, ptype, pid, field, when, state="updated"):
    return (i, ptype, pid, field, "--- '1'\n", None, state, None, when, when)


def test_changed_fields_order_keeps_repeats(spark):
    day1, day2 = dt.datetime(2026, 6, 2, 10), dt.datetime(2026, 6, 3, 9)
    rows = [change(1, "HomeLoan", 10, "rate", day1), change(2, "HomeLoan", 10, "fee", day1.replace(hour=11)), change(3, "HomeLoan", 10, "fee", day2)]
    df = spark.createDataFrame(rows, CHANGE_SCHEMA)
    assert changed_fields(df).first()["changed_fields"] == "fee, rate, fee"


def test_change_at_watermark_is_excluded(spark):
    rows = [change(1, "HomeLoan", 10, "rate", FRESH), change(2, "HomeLoan", 10, "rate", FRESH + dt.timedelta(seconds=1)),
            change(3, "MppTab", 10, "rate", FRESH + dt.timedelta(days=1)), change(4, "HomeLoan", 10, "gts", FRESH + dt.timedelta(days=1)),
            change(5, None, 10, "rate", FRESH + dt.timedelta(days=1)), change(6, "HomeLoan", 10, "rate", FRESH + dt.timedelta(days=1), "pending")]
    got = [r["change_id"] for r in committed_changes(spark.createDataFrame(rows, CHANGE_SCHEMA), FRESH).collect()]
    assert got == [2]


LISTING_SCHEMA = (
    "product_id long, provider string, product_name string, page_last_updated timestamp_ntz, recency int, "
    "page_link string, page_author string, last_updater string, template string, product_type string"
)


def listing(pid, link, author=None, recency=3, name="Fixed Saver"):
    return (pid, "Acme Bank", name, FRESH, recency, link, author, "unknown", None, "HomeLoan")


def test_same_name_products_by_id_and_by_name(spark):
    listings = spark.createDataFrame([listing(10, "/a"), listing(11, "/b")], LISTING_SCHEMA)
    changed = spark.createDataFrame([("HomeLoan", 10, "rate")], "product_type string, product_id long, changed_fields string")
    by_id = impact_by_id(listings, changed).collect()
    assert [r["page_link"] for r in by_id] == ["/a"]
    named = spark.createDataFrame([("HomeLoan", "Acme Bank", "Fixed Saver", "rate")], "product_type string, provider string, product_name string, changed_fields string")
    assert sorted(r["page_link"] for r in impact_by_name(listings, named).collect()) == ["/a", "/b"]


def test_one_change_three_fresh_pages_one_detail_row(spark):
    catalog = spark.createDataFrame(CATALOG, SCHEMAS["product_master"])
    changes = spark.createDataFrame([change(1, "HomeLoan", 10, "rate", FRESH + dt.timedelta(days=1)),
                                     change(2, "HomeLoan", 10, "rate", FRESH + dt.timedelta(days=1))], CHANGE_SCHEMA)  # a double save
    listings = spark.createDataFrame(
        [listing(10, "/a", "Ann"), listing(10, "/a", "Bob"), listing(10, "/b"), listing(10, "/c"), listing(10, "/d", recency=1)],
        LISTING_SCHEMA,
    )
    run = dt.datetime(2026, 6, 20, 9)
    work = change_worklist(changes, catalog, listings, FRESH, run).collect()
    assert sorted((r["page_link"], r["page_author"]) for r in work) == [("/a", "Ann,Bob"), ("/b", None), ("/c", None)]
    assert {r["changed_fields"] for r in work} == {"rate, rate"}
    details = change_details(changes, catalog, listings, FRESH, run).collect()
    assert len(details) == 1
    assert details[0]["new_value"] == "'1 " and details[0]["product_page_link"] == "compare.example/home-loans/information/acme-bank"
    enriched_keys = spark.createDataFrame([("HomeLoan", 10)], "product_type string, product_id long")
    assert details_in_worklist(enriched_changes(changes, catalog, FRESH), enriched_keys).count() == 1


def test_alias_types_match_only_with_the_alias_map(spark):
    catalog = spark.createDataFrame([("PersonalLoan", 20, "Car Loan Plus", 1, "Acme Bank", 5, "Car")], SCHEMAS["product_master"])
    changes = spark.createDataFrame([change(1, "PersonalLoan", 20, "rate", FRESH + dt.timedelta(days=1))], CHANGE_SCHEMA)
    listings = spark.createDataFrame(
        [(20, "Acme Bank", "Car Loan Plus", FRESH, 3, "/car", None, "unknown", None, "CarLoan")], LISTING_SCHEMA
    )
    enriched = enriched_changes(changes, catalog, FRESH)
    assert worklist_rows(enriched, listings).count() == 0
    rows = worklist_rows(enriched, listings, {"CarLoan": "PersonalLoan"}).collect()
    assert [(r["product_type"], r["changed_fields"]) for r in rows] == [("CarLoan", "rate")]


def changed_products(spark):
    """Two changed products on some pages, as enriched changes and listings."""
    catalog = spark.createDataFrame(CATALOG, SCHEMAS["product_master"])
    day = FRESH + dt.timedelta(days=1)
    changes = spark.createDataFrame([change(1, "HomeLoan", 10, "rate", day), change(2, "HomeLoan", 11, "fee", day)], CHANGE_SCHEMA)
    rows = [listing(11, "/b"), listing(10, "/a", "Ann"), listing(10, "/a", "Bob"), listing(10, "/c"), listing(12, "/a")]
    return enriched_changes(changes, catalog, FRESH), spark.createDataFrame(rows, LISTING_SCHEMA)


def test_details_do_not_carry_the_lists_of_changed_fields(spark):
    enriched, listings = changed_products(spark)
    details = details_in_worklist(enriched, worklist_rows(enriched, listings))
    assert details.count() == 2
    assert "changed_fields" not in details._jdf.queryExecution().optimizedPlan().toString()


def test_worklist_rows_are_numbered_before_they_get_their_changed_fields(spark):
    enriched, listings = changed_products(spark)
    found = sorted_worklist(enriched, listings, dt.datetime(2026, 6, 20, 9))
    rows = sorted((r["pos"], r["page_link"], r["page_author"], r["changed_fields"]) for r in found.collect())
    assert rows == [(1, "/a", "Ann,Bob", "rate"), (2, "/b", None, "fee"), (3, "/c", None, "rate")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [x for x in plan.splitlines() if "LogicalRDD" in x and "changed_fields" in x]
