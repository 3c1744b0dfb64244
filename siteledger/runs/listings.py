"""Scheduled runs of the page-listings reports over a folder of source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.operators import cms
from siteledger.operators.clicks import page_views, pageviews_by_channel, unique_clicks
from siteledger.plans import listings as plan
from siteledger.runs.schedule import AS_OF
from siteledger.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]


def listings_at(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The listings inventory of the tables in ``tables_dir`` on ``as_of``."""
    inputs = _tables(
        spark,
        tables_dir,
        "cms_entities",
        "cms_pages",
        "cms_components",
        "cms_authors_pages",
        "cms_authors",
        "cms_users",
        "cms_templates",
        "product_master",
    )
    return plan.page_listings(*inputs, as_of)


def run_page_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory of products on published pages, with freshness and authors."""
    return listings_at(spark, tables_dir)


def run_recent_matched_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that resolved to a product and sit on fresh pages."""
    return plan.recent_matched_rows(listings_at(spark, tables_dir))


def run_merge_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with the authors of each page merged into one row."""
    return plan.merge_authors(listings_at(spark, tables_dir))


def run_sort_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings numbered in report order within each recency score."""
    return plan.sort_listings(listings_at(spark, tables_dir))


def run_tagged_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-type listing results stacked and tagged with their type.

    The inventory is checkpointed to the shared folder first so the per-type
    slices read it once instead of rebuilding it per type.
    """
    from siteledger.session import shared_folder

    shared_folder(spark)
    listings = listings_at(spark, tables_dir).checkpoint()
    types = [r[0] for r in listings.select("product_type").distinct().collect()]
    frames = {t: listings.where(F.col("product_type") == t).drop("product_type") for t in sorted(types)}
    if not frames:
        return listings
    return plan.tagged_union(frames).select(*plan.LISTING_COLUMNS)


def run_listings_with_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with each page's views over the last seven days."""
    views = page_views(read_table(spark, tables_dir, "click_log"), AS_OF - dt.timedelta(days=7), AS_OF)
    return plan.listings_with_traffic(listings_at(spark, tables_dir), pageviews_by_channel(views))


def run_visible_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-id properties with content on published pages in shown components."""
    return cms.visible_components(*_tables(spark, tables_dir, "cms_entities", "cms_pages", "cms_components"))


def run_dimension_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-id properties with page, editor, template and visibility."""
    names = ("cms_entities", "cms_pages", "cms_users", "cms_templates", "cms_components")
    return cms.dimension_chain(*_tables(spark, tables_dir, *names))


def run_page_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages with one row per bridged author."""
    return cms.page_authors(*_tables(spark, tables_dir, "cms_pages", "cms_authors_pages", "cms_authors"))


def run_eav_sibling_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-id properties paired with their component's product types."""
    return cms.eav_sibling_match(read_table(spark, tables_dir, "cms_entities"))


def run_polymorphic_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-and-id references resolved to catalog products."""
    refs = cms.eav_sibling_match(read_table(spark, tables_dir, "cms_entities"))
    return cms.polymorphic_lookup(refs, read_table(spark, tables_dir, "product_master")).select(
        "entity_id", "product_type", "product_id", "product_name", "provider_name"
    )


def run_page_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: last-updated time, full link and last editor."""
    return cms.page_defaults(read_table(spark, tables_dir, "cms_pages"), read_table(spark, tables_dir, "cms_users"))


def run_recency_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freshness score of every page on the run date."""
    return cms.page_recency(read_table(spark, tables_dir, "cms_pages"), AS_OF)


def run_page_freshness_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh and stale listings and pages per product type on the run date."""
    return plan.page_freshness_summary(listings_at(spark, tables_dir))


def run_broken_product_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product references on CMS pages that lead to no catalog product."""
    names = ("cms_entities", "cms_pages", "cms_components", "product_master")
    return cms.broken_references(*_tables(spark, tables_dir, *names))


def run_monetised_product_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages, views and clicks of every product with an active link, over the last seven days."""
    links, catalog, log = _tables(spark, tables_dir, "links", "product_master", "click_log")
    week = (F.col("date") >= F.lit(AS_OF - dt.timedelta(days=7))) & (F.col("date") < F.lit(AS_OF))
    clicks = unique_clicks(log.where(week).select("click_id", "source", "page", "product_type", "product_id"))
    return plan.monetised_product_reach(links, catalog, listings_at(spark, tables_dir), clicks)
