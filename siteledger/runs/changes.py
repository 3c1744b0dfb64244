"""Scheduled runs of the change-impact reports over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteledger import settings
from siteledger.functions import dates, text, urls
from siteledger.operators import changes as ops
from siteledger.plans import change_history
from siteledger.plans import change_impact as plan
from siteledger.runs.listings import listings_at
from siteledger.runs.schedule import DENIED_TYPE, RUN_TIME, WATERMARK
from siteledger.sources.tables import read_table


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.enriched_changes(
        read_table(spark, tables_dir, "field_changes"), read_table(spark, tables_dir, "product_master"), WATERMARK
    )


def run_committed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes committed after the watermark, minus the internal type and link field."""
    return ops.committed_changes(read_table(spark, tables_dir, "field_changes"), WATERMARK)


def run_enrich_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed changes with their catalog names, provider and group."""
    return _enriched(spark, tables_dir)


def run_changed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per changed product, its changed fields in time order."""
    return ops.changed_fields(_enriched(spark, tables_dir))


def run_ids_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed product ids collected per type."""
    return ops.ids_by_type(run_committed_changes(spark, tables_dir))


def run_key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows of every product named in the change log, each once."""
    return ops.key_lookup(read_table(spark, tables_dir, "product_master"), read_table(spark, tables_dir, "field_changes"))


def run_type_allow_deny(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows of the types click reports are configured for."""
    allowed = read_table(spark, tables_dir, "report_specs").select("product_type")
    return ops.type_allow_deny(read_table(spark, tables_dir, "product_master"), allowed, (DENIED_TYPE,))


def run_project_report_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed changes in the details layout with a constant link column."""
    return ops.project_report_columns(run_committed_changes(spark, tables_dir), settings.PRODUCT_HOST)


def run_scrub_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change's old and new values as readable one-line text."""
    return read_table(spark, tables_dir, "field_changes").select(
        "change_id",
        text.scrub_value("field_value").alias("new_value"),
        text.scrub_value("previous_field_value").alias("previous_value"),
    )


def run_format_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change's times as report text, and the second-level text parsed back."""
    fc = read_table(spark, tables_dir, "field_changes")
    added = dates.second_text("updated_at")
    return fc.select(
        "change_id",
        dates.day_text("updated_at").alias("updated_day"),
        dates.minute_text("scheduled_at").alias("scheduled_text"),
        added.alias("added_text"),
        dates.parse_second_text(added).alias("added_parsed"),
    )


def run_slugify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL slug of every provider name in the catalog."""
    names = read_table(spark, tables_dir, "product_master").select("provider_name").where("provider_name IS NOT NULL")
    return names.distinct().select("provider_name", text.slugify("provider_name").alias("slug"))


def run_product_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Public product-page link of every catalog product."""
    pm = read_table(spark, tables_dir, "product_master")
    return pm.select("product_type", "product_id", urls.product_url("product_type", "provider_name").alias("url"))


def run_product_deep_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy deep link of every catalog product."""
    pm = read_table(spark, tables_dir, "product_master")
    url = urls.product_deep_url("product_type", "provider_name", "product_group_name", "product_group_id", "product_id")
    return pm.select("product_type", "product_id", url.alias("url"))


def run_type_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy table names of every product type in the catalog or change log."""
    types = (
        read_table(spark, tables_dir, "product_master")
        .select("product_type")
        .unionByName(read_table(spark, tables_dir, "field_changes").select("product_type"))
        .where("product_type IS NOT NULL")
        .distinct()
    )
    return types.select(
        "product_type",
        text.table_name("product_type").alias("table_name"),
        text.version_table_name("product_type").alias("version_table_name"),
    )


def run_impact_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings of changed products, matched on type and id."""
    return ops.impact_by_id(listings_at(spark, tables_dir), ops.changed_fields(_enriched(spark, tables_dir)))


def run_impact_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings of changed products, matched on type, provider and name."""
    enriched = _enriched(spark, tables_dir)
    names = enriched.select(*ops.PRODUCT_KEY, "provider", "product_name").distinct()
    named = ops.changed_fields(enriched).join(names, ops.PRODUCT_KEY).drop("product_id")
    return ops.impact_by_name(listings_at(spark, tables_dir), named)


def run_change_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh pages to edit for products changed since the watermark."""
    return plan.change_worklist(
        read_table(spark, tables_dir, "field_changes"),
        read_table(spark, tables_dir, "product_master"),
        listings_at(spark, tables_dir),
        WATERMARK,
        RUN_TIME,
    )


def run_worklist_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages and changed products that each author has to edit."""
    changes, catalog = read_table(spark, tables_dir, "field_changes"), read_table(spark, tables_dir, "product_master")
    return plan.worklist_by_author(plan.enriched_changes(changes, catalog, WATERMARK), listings_at(spark, tables_dir))


def run_change_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-level changes behind the worklist."""
    return plan.change_details(
        read_table(spark, tables_dir, "field_changes"),
        read_table(spark, tables_dir, "product_master"),
        listings_at(spark, tables_dir),
        WATERMARK,
        RUN_TIME,
    )


def run_details_in_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched changes of products on the worklist, identical ones collapsed."""
    enriched = _enriched(spark, tables_dir)
    keys = plan.worklist_rows(enriched, listings_at(spark, tables_dir))
    return ops.details_in_worklist(enriched, keys)


def run_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the change run: pages to edit, changes, notify flag."""
    return plan.run_summary(run_change_worklist(spark, tables_dir), run_change_details(spark, tables_dir), RUN_TIME)


def run_sort_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of each enriched change within its day."""
    return ops.sort_changes(_enriched(spark, tables_dir))


def run_sort_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worklist rows numbered in editor order within each product type."""
    return plan.sorted_worklist(_enriched(spark, tables_dir), listings_at(spark, tables_dir), RUN_TIME)


def run_local_run_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File-name stamp of every quote response's arrival, in office time."""
    from siteledger.runs.schedule import LOCAL_ZONE

    q = read_table(spark, tables_dir, "quote_responses")
    return q.select("id", dates.local_run_stamp("received_at", LOCAL_ZONE).alias("stamp"))



def run_stale_listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed products listed only on stale pages, which the worklist leaves out."""
    return plan.stale_listing_changes(_enriched(spark, tables_dir), listings_at(spark, tables_dir))


def run_catalog_field_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value every catalog field held, and from when to when."""
    return change_history.catalog_field_history(read_table(spark, tables_dir, "field_changes"))


def run_change_click_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks on a product in the week before and the week after each of its changes."""
    changes, clicks = read_table(spark, tables_dir, "field_changes"), read_table(spark, tables_dir, "click_log")
    return change_history.change_click_effect(changes, clicks)
