"""The page-listings inventory: which published pages embed which products.

One plan covers every product type: the type is a column, not a loop. The
large inputs (``cms_entities``, ``cms_components``, ``cms_pages`` and the
author bridge) meet in shuffled joins on component id and then page id;
the fixed tables (catalog, users, templates, authors) are small enough for
the planner to broadcast, and adaptive execution falls back to a shuffled
join if they ever outgrow the broadcast threshold. A product placed on many
pages is a skewed join key, which adaptive skew-join handling splits.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger import settings
from siteledger.functions.dates import recency_score
from siteledger.functions.text import strip_query_string
from siteledger.functions.urls import page_link
from siteledger.operators.cms import eav_sibling_match, polymorphic_lookup
from siteledger.operators.ordering import asc, desc, position_within

LISTING_COLUMNS = (
    "product_id",
    "provider",
    "product_name",
    "page_last_updated",
    "recency",
    "page_link",
    "page_author",
    "last_updater",
    "template",
    "product_type",
)


def listed_types(catalog: DataFrame, excluded=settings.LISTING_EXCLUDED_TYPES) -> DataFrame:
    """Product types of the catalog that the inventory covers."""
    return catalog.select("product_type").where(~F.col("product_type").isin(*excluded)).distinct()


def page_listings(
    entities: DataFrame,
    pages: DataFrame,
    components: DataFrame,
    bridge: DataFrame,
    authors: DataFrame,
    users: DataFrame,
    templates: DataFrame,
    catalog: DataFrame,
    as_of: dt.date,
    host: str = settings.PAGE_HOST,
    excluded_types=settings.LISTING_EXCLUDED_TYPES,
) -> DataFrame:
    """Product x page x author inventory of published, visible listings.

    A listing is a product-id property with content, on a published page, in
    a component with ``hidden = 0`` whose sibling type property names a
    covered catalog type exactly. Its product is the catalog row of that type
    whose id equals the trimmed content; other content leaves the product
    columns NULL. Each page author gives a row (NULL author if none). The
    result is the set of distinct rows.
    """
    refs = eav_sibling_match(entities, carry=("cms_page_id",)).where(F.col("published_content").isNotNull())
    types = listed_types(catalog, excluded_types).withColumnRenamed("product_type", "_t")
    refs = refs.join(types, refs["product_type"] == types["_t"], "left_semi")
    shown = components.where(F.col("hidden") == 0).select(F.col("id").alias("_component"))
    refs = refs.join(shown, refs["cms_component_entity_id"] == shown["_component"], "left_semi")
    page = pages.where(F.col("is_published") == 1).select(
        F.col("id").alias("_pid"),
        "path",
        "page_updated_at",
        "published_at",
        "updater_id",
        "cms_template_id",
    )
    placed = refs.join(page, refs["cms_page_id"] == page["_pid"])
    products = polymorphic_lookup(placed, catalog)
    u = users.select(F.col("id").alias("_user"), F.col("name").alias("_uname"))
    t = templates.select(F.col("id").alias("_template"), F.col("name").alias("template"))
    b = bridge.select(F.col("cms_page_id").alias("_bpage"), F.col("cms_author_id").alias("_author_id"))
    a = authors.select(F.col("id").alias("_aid"), F.col("name").alias("page_author"))
    full = (
        products.join(u, F.col("updater_id") == u["_user"], "left")
        .join(t, F.col("cms_template_id") == t["_template"], "left")
        .join(b, F.col("_pid") == b["_bpage"], "left")
        .join(a, F.col("_author_id") == a["_aid"], "left")
    )
    return full.select(
        "product_id",
        F.col("provider_name").alias("provider"),
        "product_name",
        F.coalesce("page_updated_at", "published_at").alias("page_last_updated"),
        recency_score("page_updated_at", "path", as_of).alias("recency"),
        page_link("path", host).alias("page_link"),
        "page_author",
        F.coalesce("_uname", F.lit("unknown")).alias("last_updater"),
        "template",
        "product_type",
    ).distinct()


def recent_matched_rows(listings: DataFrame) -> DataFrame:
    """Listings that resolved to a product and sit on fresh pages."""
    return listings.where(F.col("product_id").isNotNull() & (F.col("recency") == settings.FRESH_SCORE))


def merge_authors(listings: DataFrame, author_col: str = "page_author") -> DataFrame:
    """Collapse rows equal in all columns but the author into one row.

    The merged author is the distinct non-NULL names sorted by code point and
    joined with ``','`` (no space); NULL when there are none. A page has a
    handful of authors, so the per-group list is small.
    """
    keys = [c for c in listings.columns if c != author_col]
    names = F.array_sort(F.collect_set(author_col))
    merged = listings.groupBy(*keys).agg(
        F.when(F.size(names) > 0, F.array_join(names, ",")).alias(author_col)
    )
    return merged.select(*listings.columns)


def tagged_union(frames: Mapping[str, DataFrame], tag: str = "product_type") -> DataFrame:
    """Stack per-type results, tagging each with its type; duplicates stay.

    Frames may differ in columns; missing ones are NULL.
    """
    tagged = [df.withColumn(tag, F.lit(key)) for key, df in frames.items()]
    if not tagged:
        raise ValueError("tagged_union needs at least one frame")
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def listings_with_traffic(listings: DataFrame, views: DataFrame, host: str = settings.PAGE_HOST) -> DataFrame:
    """Listings with the page's views of the last seven days (0 if none).

    ``views`` is one row per page path (query string removed) with a
    ``total``; it matches a listing when host + path equals the page link.
    """
    v = views.select(page_link("page", host).alias("_link"), F.col("total").alias("pageviews_7_days"))
    joined = listings.join(v, listings["page_link"] == v["_link"], "left").drop("_link")
    return joined.withColumn("pageviews_7_days", F.coalesce("pageviews_7_days", F.lit(0).cast("bigint")))


#: Report order of listings within a recency score, NULLs last.
LISTING_ORDER_COLUMNS = (
    "provider",
    "product_name",
    "page_link",
    "product_type",
    "product_id",
    "page_author",
    "last_updater",
    "template",
    "page_last_updated",
)


def listing_order():
    """Full report order of listings: fresh pages first, then
    :data:`LISTING_ORDER_COLUMNS`."""
    return [desc("recency")] + [asc(c) for c in LISTING_ORDER_COLUMNS]


def sort_listings(listings: DataFrame) -> DataFrame:
    """Listings with ``pos``, their order within each recency score.

    Ordered by provider, product, page link, then type, product id, author,
    editor, template and last update, NULLs last. Rows are distinct, so the
    positions are fixed.
    """
    return position_within(listings, ["recency"], [asc(c) for c in LISTING_ORDER_COLUMNS])


def page_freshness_summary(listings: DataFrame) -> DataFrame:
    """Per product type: listings, listings on fresh and stale pages, and the
    distinct pages carrying them, for planning editorial reviews."""
    fresh = F.col("recency") == settings.FRESH_SCORE
    return listings.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(fresh).alias("fresh_listings"),
        F.count_if(~fresh).alias("stale_listings"),
        F.count_distinct("page_link").alias("pages"),
        F.count_distinct(F.when(~fresh, F.col("page_link"))).alias("stale_pages"),
    )


def listing_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that only one of two listings holds: ``change`` is ``removed`` (old) or ``added`` (new).

    Rows are equal if all columns are, NULL equal to NULL. Repeated rows count:
    the old listing less the removed rows plus the added ones is the new
    listing. One shuffle nets both listings, without a join.
    """
    columns = list(LISTING_COLUMNS)
    both = old.select(*columns, F.lit(-1).alias("_n")).unionByName(new.select(*columns, F.lit(1).alias("_n")))
    net = both.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    change = F.when(F.col("_n") < 0, "removed").otherwise("added").alias("change")
    each = F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("_n")))
    return net.select(change, *columns, each.alias("_copy")).drop("_copy")


def monetised_product_reach(links: DataFrame, catalog: DataFrame, listings: DataFrame, clicks: DataFrame, host: str = settings.PAGE_HOST) -> DataFrame:
    """Per product with an active link: pages that list it, their views, and its clicks.

    ``clicks`` are the unique rows of the days looked at. Products without
    pages, views or clicks stay, with 0. Views and clicks are summed per path
    and per product before they meet the listings.
    """
    key = ["product_type", "product_id"]
    covered = listed_types(catalog)
    earning = links.where("active = 1").select(*key).distinct()
    products = catalog.join(earning, key, "left_semi").join(covered, "product_type", "left_semi")
    products = products.select(*key, F.col("provider_name").alias("provider"), "product_name")
    fresh = (F.col("recency") == settings.FRESH_SCORE).cast("int")
    placed = listings.where("product_id IS NOT NULL").groupBy(*key, "page_link").agg(F.max(fresh).alias("fresh"))
    path = F.regexp_replace(strip_query_string("page"), r"/\z", "")
    views = clicks.where(F.col("source") == settings.PAGE_VIEW_SOURCE).groupBy(page_link(path, host).alias("page_link"))
    seen = placed.join(views.agg(F.count(F.lit(1)).alias("views")), "page_link", "left").groupBy(*key).agg(
        F.count(F.lit(1)).alias("pages"), F.sum("fresh").alias("fresh_pages"), F.sum("views").alias("views")
    )
    clicked = clicks.where(F.col("source") == settings.CLICK_SOURCE).groupBy(*key).agg(F.count(F.lit(1)).alias("clicks"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("pages", "fresh_pages", "views", "clicks")]
    return products.join(seen, key, "left").join(clicked, key, "left").select(*key, "provider", "product_name", *counts)
