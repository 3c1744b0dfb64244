"""Change impact: which products changed since the last run, and which
fresh pages embedding them need an editor.

Two outputs come from one enriched change set:

* the **worklist**: fresh pages (recency 3) that list a changed product, with
  the product's changed fields and the page's authors merged into one row;
* the **details**: the field-level changes behind the worklist, with
  readable old and new values and the product-page link.

The change set is the committed changes after a watermark; the job that
publishes both (``plans.jobs``) recovers the watermark from its own details
output. Scale: the change set and the listings meet in one join on
``(product_type, product_id)``; the per-product field list and the author
merge are grouped aggregates whose groups are one product or one page row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger import settings
from siteledger.functions._cols import lookup
from siteledger.functions.dates import zoneless
from siteledger.functions.text import scrub_value
from siteledger.functions.urls import product_deep_url, product_url
from siteledger.operators.changes import (
    PRODUCT_KEY,
    changed_fields,
    committed_changes,
    enrich_changes,
    impact_by_id,
    impact_by_name,
)
from siteledger.operators.ordering import asc, desc, position_within
from siteledger.plans.listings import LISTING_COLUMNS, merge_authors, recent_matched_rows

WORKLIST_COLUMNS = (
    "product_type",
    "provider",
    "product_name",
    "changed_fields",
    "page_link",
    "page_author",
    "gts_live",
    "page_last_updated",
    "run_time",
)

#: Details are sorted by change day inside each batch: a repeated detail row
#: always falls on the same day, so checks against earlier output skip the rest.
DETAIL_ORDER = ("updated_at",)
#: The restart point of the next run, kept in each batch's summary.
DETAIL_LATEST = ("added_to_admin",)

DETAIL_COLUMNS = (
    "updated_at",
    "product_type",
    "provider",
    "product_name",
    "changes",
    "new_value",
    "previous_value",
    "scheduled_at",
    "added_to_admin",
    "run_timestamp",
    "provider_id",
    "product_group_id",
    "product_group_name",
    "product_id",
    "product_page_link",
)


def enriched_changes(changes: DataFrame, catalog: DataFrame, watermark: dt.datetime) -> DataFrame:
    """Committed changes after ``watermark`` joined to their catalog rows."""
    return enrich_changes(committed_changes(changes, watermark), catalog)


def _match_type(type_aliases: dict[str, str] | None) -> Column:
    """The type under which a listing's changes are logged."""
    own = F.col("product_type")
    return F.coalesce(lookup(type_aliases, "product_type"), own) if type_aliases else own


def changed_listings(enriched: DataFrame, listings: DataFrame, type_aliases: dict[str, str] | None = None) -> DataFrame:
    """Fresh listings of changed products, authors merged.

    Fresh pages are filtered before the join so stale listings never reach
    the shuffle. ``type_aliases`` are those of :func:`worklist_rows`.
    """
    fresh = listings.where(F.col("recency") == settings.FRESH_SCORE).select(*LISTING_COLUMNS)
    changed = enriched.select(F.col("product_type").alias("_match_type"), "product_id").distinct()
    hits = fresh.withColumn("_match_type", _match_type(type_aliases)).join(changed, ["_match_type", "product_id"], "left_semi")
    return merge_authors(hits.select(*LISTING_COLUMNS))


def with_changed_fields(listed: DataFrame, fields: DataFrame, type_aliases: dict[str, str] | None = None) -> DataFrame:
    """``listed`` rows with the ``changed_fields`` of their product.

    A product's list grows with its changes and is repeated on each of its
    listings, so this comes after all grouping and sorting of the rows. Those
    of a product stay together, and a task holds few products: equal lists then
    take up little room in a file.
    """
    listed = listed.repartition(int(listed.sparkSession.conf.get("spark.sql.shuffle.partitions")), *PRODUCT_KEY)
    if not type_aliases:
        return impact_by_id(listed, fields)
    f = fields.select(F.col("product_type").alias("_match_type"), "product_id", "changed_fields")
    keyed = listed.withColumn("_match_type", _match_type(type_aliases))
    return keyed.join(f, ["_match_type", "product_id"]).select(*listed.columns, "changed_fields")


def worklist_rows(enriched: DataFrame, listings: DataFrame, type_aliases: dict[str, str] | None = None) -> DataFrame:
    """Fresh listings of changed products, authors merged, ``product_id`` kept.

    Listing types match change types exactly; ``type_aliases``
    (listing type to catalog type, such as ``{"CarLoan": "PersonalLoan"}``)
    lets a listing of an alias type match changes logged under the type
    whose table it shares. The listing keeps its own type.
    """
    return with_changed_fields(changed_listings(enriched, listings, type_aliases), changed_fields(enriched), type_aliases)


def worklist_by_author(enriched: DataFrame, listings: DataFrame) -> DataFrame:
    """Per page author, the fresh pages to edit and the changed products on them.

    One row per author and page: its distinct changed products, and the
    author's totals over all pages. A page with several named authors appears
    under each, a page without any under the NULL author.
    """
    fresh = listings.where(F.col("recency") == settings.FRESH_SCORE).select(*LISTING_COLUMNS)
    hits = impact_by_id(fresh, changed_fields(enriched)).select("page_author", "page_link", *PRODUCT_KEY).distinct()
    named = hits.where(F.col("page_author").isNotNull()).select("page_link").distinct()
    nameless = hits.where(F.col("page_author").isNull()).join(named, "page_link", "left_anti")
    hits = hits.where(F.col("page_author").isNotNull()).unionByName(nameless)
    product = F.struct(*PRODUCT_KEY)
    pages = hits.groupBy("page_author", "page_link").agg(F.array_sort(F.collect_set(product)).alias("products"))
    totals = hits.groupBy(F.col("page_author").alias("_author")).agg(
        F.count_distinct("page_link").alias("author_pages"), F.count_distinct(product).alias("author_products")
    )
    return pages.join(totals, pages["page_author"].eqNullSafe(totals["_author"])).drop("_author")


def change_worklist(
    changes: DataFrame,
    catalog: DataFrame,
    listings: DataFrame,
    watermark: dt.datetime,
    run_time: dt.datetime,
    gts_live: str = settings.GTS_LIVE_DEFAULT,
) -> DataFrame:
    """The editors' worklist: one row per fresh page row of a changed product.

    ``product_id`` is not output, so two same-named products may leave equal
    rows; the result is a multiset.
    """
    rows = worklist_rows(enriched_changes(changes, catalog, watermark), listings)
    return worklist_layout(rows, run_time, gts_live)


def worklist_layout(rows: DataFrame, run_time: dt.datetime, gts_live: str = settings.GTS_LIVE_DEFAULT) -> DataFrame:
    """Worklist columns, in report order, from merged worklist rows."""
    return rows.select(
        "product_type",
        "provider",
        "product_name",
        "changed_fields",
        "page_link",
        "page_author",
        F.lit(gts_live).alias("gts_live"),
        "page_last_updated",
        zoneless(run_time).alias("run_time"),
    )


def _detail_columns(run_time: dt.datetime | None, host: str) -> list[tuple[str, F.Column]]:
    """Each details-layout column with its expression over enriched changes."""
    return [
        ("updated_at", F.to_date("updated_at")),
        ("product_type", F.col("product_type")),
        ("provider", F.col("provider")),
        ("product_name", F.col("product_name")),
        ("changes", F.col("field_name")),
        ("new_value", scrub_value("field_value")),
        ("previous_value", scrub_value("previous_field_value")),
        ("scheduled_at", F.col("scheduled_at")),
        ("added_to_admin", F.col("updated_at")),
        ("run_timestamp", zoneless(run_time) if run_time else F.lit(None).cast("timestamp_ntz")),
        ("provider_id", F.col("provider_id")),
        ("product_group_id", F.col("product_group_id")),
        ("product_group_name", F.col("product_group_name")),
        ("product_id", F.col("product_id")),
        ("product_page_link", product_url("product_type", "provider", host)),
    ]


def detail_projection(enriched: DataFrame, run_time: dt.datetime, host: str = settings.PRODUCT_HOST) -> DataFrame:
    """Enriched changes in the details layout, one row per change."""
    return enriched.select(*[expr.alias(name) for name, expr in _detail_columns(run_time, host)])


def detail_rows(
    enriched: DataFrame,
    worklist_keys: DataFrame,
    run_time: dt.datetime,
    host: str = settings.PRODUCT_HOST,
) -> DataFrame:
    """Details layout of the enriched changes whose product is on the worklist.

    Rows are distinct: double saves (equal but for ``change_id``) give one
    row, although both count in ``changed_fields``.
    """
    keys = worklist_keys.select(*PRODUCT_KEY).distinct()
    kept = enriched.join(keys, PRODUCT_KEY, "left_semi")
    return detail_projection(kept, run_time, host).distinct()


def unreported(
    enriched: DataFrame,
    written: DataFrame,
    host: str = settings.PRODUCT_HOST,
) -> DataFrame:
    """Enriched changes whose detail row is not among ``written`` detail rows.

    Rows are compared on every detail column but the run time, NULL equal to
    NULL. Used with a look-back window, this reports changes that arrived
    after an earlier run had passed their time, without repeating the rest.
    """
    compared = [(n, e) for n, e in _detail_columns(None, host) if n != "run_timestamp"]
    mine = enriched.select("*", *[e.alias(f"_d_{n}") for n, e in compared])
    seen = written.select(*[n for n, _ in compared])
    cond = [mine[f"_d_{n}"].eqNullSafe(seen[n]) for n, _ in compared]
    return mine.join(seen, cond, "left_anti").select(*enriched.columns)


def change_details(
    changes: DataFrame,
    catalog: DataFrame,
    listings: DataFrame,
    watermark: dt.datetime,
    run_time: dt.datetime,
    host: str = settings.PRODUCT_HOST,
) -> DataFrame:
    """Field-level committed changes behind the worklist."""
    enriched = enriched_changes(changes, catalog, watermark)
    fresh_keys = listings.where(F.col("recency") == settings.FRESH_SCORE).select(*PRODUCT_KEY)
    return detail_rows(enriched, fresh_keys, run_time, host)


def stale_listing_changes(enriched: DataFrame, listings: DataFrame) -> DataFrame:
    """Changed products whose listings sit only on stale pages.

    The worklist covers fresh pages only; these products changed too, but
    every page listing them is stale, so editors may want to refresh those
    pages. One row per product with its changed fields and the number of
    distinct stale pages listing it.
    """
    listed = listings.where(F.col("product_id").isNotNull()).groupBy(*PRODUCT_KEY).agg(
        F.count_distinct("page_link").alias("stale_pages"),
        F.max((F.col("recency") == settings.FRESH_SCORE).cast("int")).alias("_any_fresh"),
    )
    stale_only = listed.where(F.col("_any_fresh") == 0).drop("_any_fresh")
    names = enriched.select(*PRODUCT_KEY, "provider", "product_name").distinct()
    return (
        changed_fields(enriched)
        .join(stale_only, PRODUCT_KEY)
        .join(names, PRODUCT_KEY)
        .select("product_type", "product_id", "provider", "product_name", "changed_fields", "stale_pages")
    )


def run_summary(worklist: DataFrame, details: DataFrame, run_time: dt.datetime) -> DataFrame:
    """One row: worklist rows (repeats counted), detail rows, notify flag."""
    counted = worklist.select(F.lit(1).alias("_w"), F.lit(0).alias("_d")).unionByName(
        details.select(F.lit(0).alias("_w"), F.lit(1).alias("_d"))
    )
    pages = F.coalesce(F.sum("_w"), F.lit(0)).cast("bigint")
    return counted.agg(
        pages.alias("pages"),
        F.coalesce(F.sum("_d"), F.lit(0)).cast("bigint").alias("changes"),
        (pages > 0).alias("notify"),
        zoneless(run_time).alias("run_time"),
    )


def sort_worklist(worklist: DataFrame) -> DataFrame:
    """Worklist with ``pos`` in editor order within each product type."""
    order = [asc("provider"), asc("product_name"), desc("gts_live"), asc("page_link"), asc("page_author"), asc("page_last_updated")]
    return position_within(worklist, ["product_type"], order)


def sorted_worklist(
    enriched: DataFrame, listings: DataFrame, run_time: dt.datetime, gts_live: str = settings.GTS_LIVE_DEFAULT
) -> DataFrame:
    """The worklist with ``pos`` as in :func:`sort_worklist`; rows get their changed fields once they are numbered."""
    placed = sort_worklist(changed_listings(enriched, listings).withColumn("gts_live", F.lit(gts_live)))
    rows = with_changed_fields(placed, changed_fields(enriched)).withColumn("run_time", zoneless(run_time))
    return rows.select(*WORKLIST_COLUMNS, "pos")


def monetised_changes(changes: DataFrame, catalog: DataFrame, monetised: DataFrame, watermark: dt.datetime) -> DataFrame:
    """Enriched changes after ``watermark`` of the monetised ``(type, id)`` pairs."""
    return enriched_changes(changes, catalog, watermark).join(monetised.select(*PRODUCT_KEY), PRODUCT_KEY, "left_semi")


def _deep_link(provider: str, host: str) -> F.Column:
    return product_deep_url("product_type", provider, "product_group_name", "product_group_id", "product_id", host)


def monetised_worklist(
    enriched: DataFrame, listings: DataFrame, run_time: dt.datetime, host: str = settings.PRODUCT_HOST
) -> DataFrame:
    """Fresh pages that list a product with the type, provider and name of a changed one, with its deep link."""
    links = enriched.select(*PRODUCT_KEY, "provider", "product_name", _deep_link("provider", host).alias("product_page_link"))
    named = changed_fields(enriched).join(links.distinct(), PRODUCT_KEY).drop("product_id")
    fresh = recent_matched_rows(listings).select(*LISTING_COLUMNS).drop("product_id")
    merged = merge_authors(impact_by_name(fresh, named, carry=("changed_fields", "product_page_link")))
    return merged.select(
        *WORKLIST_COLUMNS[:6],
        F.lit(settings.GTS_LIVE_MONETISED).alias("gts_live"),
        "page_last_updated",
        zoneless(run_time).alias("run_time"),
        "product_page_link",
    )


def monetised_details(
    enriched: DataFrame, listings: DataFrame, run_time: dt.datetime, host: str = settings.PRODUCT_HOST
) -> DataFrame:
    """The changes behind :func:`monetised_worklist`, identical ones collapsed, with deep links and no earlier value."""
    named = ["product_type", "provider", "product_name"]
    fresh = recent_matched_rows(listings).select(*[F.col(c).alias(f"_{c}") for c in named]).distinct()
    kept = enriched.join(fresh, [enriched[c].eqNullSafe(fresh[f"_{c}"]) for c in named], "left_semi")
    columns = dict(_detail_columns(run_time, host)) | {"product_page_link": _deep_link("provider", host)}
    del columns["previous_value"]
    return kept.select(*[column.alias(name) for name, column in columns.items()]).distinct()


def monetised_change_report(
    changes: DataFrame,
    catalog: DataFrame,
    monetised: DataFrame,
    listings: DataFrame,
    watermark: dt.datetime,
    run_time: dt.datetime,
    host: str = settings.PRODUCT_HOST,
) -> DataFrame:
    """Legacy worklist of monetised products, matched to listings by name.

    Changes are limited to the monetised ``(type, id)`` pairs; each changed
    product's fields reach every fresh listing with its type, provider and
    name, and carry the product's deep link.
    """
    return monetised_worklist(monetised_changes(changes, catalog, monetised, watermark), listings, run_time, host)
