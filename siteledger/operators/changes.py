"""Operators over the field-level change log and the product catalog.

The change log grows with every catalog edit; the catalog is a fixed-size
table keyed by ``(product_type, product_id)``. Joins of the two let the
planner broadcast the catalog while it is small and fall back to a shuffled
join beyond the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger import settings
from siteledger.functions.dates import zoneless
from siteledger.functions.text import scrub_value
from siteledger.operators.ordering import asc, position_within

PRODUCT_KEY = ["product_type", "product_id"]


def committed_changes(
    changes: DataFrame,
    since: dt.datetime | None = None,
    excluded_type: str = settings.CHANGE_EXCLUDED_TYPE,
    excluded_field: str = settings.CHANGE_EXCLUDED_FIELD,
) -> DataFrame:
    """Changes committed strictly after ``since`` (or ever): state ``updated``,
    minus the internal type and the link field.

    Pending and canceled rows drop whether or not they are scheduled; a NULL
    type or field drops too (it cannot be shown to differ from the excluded
    values). Comparisons are exact.
    """
    recent = changes if since is None else changes.where(F.col("updated_at") > zoneless(since))
    return recent.where(
        (F.col("state") == "updated")
        & (F.col("product_type") != excluded_type)
        & (F.col("field_name") != excluded_field)
    )


def enrich_changes(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Changes with catalog name, provider and group; unknown products drop."""
    cat = catalog.select(
        *PRODUCT_KEY,
        "product_name",
        "provider_id",
        F.col("provider_name").alias("provider"),
        "product_group_id",
        "product_group_name",
    )
    return changes.join(cat, PRODUCT_KEY).select(
        "change_id",
        "product_type",
        "product_id",
        "field_name",
        "field_value",
        "previous_field_value",
        "state",
        "scheduled_at",
        "updated_at",
        "product_name",
        "provider_id",
        "provider",
        "product_group_id",
        "product_group_name",
    )


def changed_fields(enriched: DataFrame) -> DataFrame:
    """Per changed product, its field names joined with ``', '`` in time order.

    Ordered by day of the change, then field name, then change time. A field
    changed twice (or saved twice) appears twice. Entries of one product, day
    and field all read the same, so that level is a plain count (combined
    map-side, whatever one product's share of the changes); the levels above
    it order at most one chunk per field, then one per day.
    """
    day = F.to_date("updated_at").alias("d")
    per_field = enriched.groupBy(*PRODUCT_KEY, day, "field_name").agg(F.count(F.lit(1)).alias("n"))
    per_field = per_field.withColumn("chunk", F.array_join(F.array_repeat("field_name", F.col("n").cast("int")), ", "))
    per_day = per_field.groupBy(*PRODUCT_KEY, "d").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("field_name", "chunk"))), lambda c: c["chunk"]), ", "
        ).alias("chunk")
    )
    chunks = F.transform(F.array_sort(F.collect_list(F.struct("d", "chunk"))), lambda c: c["chunk"])
    return per_day.groupBy(*PRODUCT_KEY).agg(F.array_join(chunks, ", ").alias("changed_fields"))


def ids_by_type(changes: DataFrame) -> DataFrame:
    """The distinct changed product ids of each type, ascending.

    A type's list is bounded by the size of its catalog.
    """
    return changes.groupBy("product_type").agg(F.array_sort(F.collect_set("product_id")).alias("product_ids"))


def key_lookup(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Catalog rows whose ``(type, id)`` appears among ``changes``, each once."""
    keys = changes.select(*PRODUCT_KEY)
    return catalog.join(keys, PRODUCT_KEY, "left_semi")


def type_allow_deny(catalog: DataFrame, allowed: DataFrame, denied=("Electricity",)) -> DataFrame:
    """Catalog rows of the allowed types (``allowed.product_type``) minus denied ones."""
    keep = allowed.select("product_type").where(~F.col("product_type").isin(*denied))
    return catalog.join(keep, "product_type", "left_semi").select(*catalog.columns)


def project_report_columns(changes: DataFrame, product_page_link) -> DataFrame:
    """Committed changes in the details layout, one row per change.

    ``product_page_link`` is a Column or a constant text.
    """
    link = product_page_link if not isinstance(product_page_link, str) else F.lit(product_page_link)
    return changes.select(
        F.to_date("updated_at").alias("updated_at"),
        "product_type",
        "product_id",
        F.col("field_name").alias("changes"),
        scrub_value("field_value").alias("new_value"),
        scrub_value("previous_field_value").alias("previous_value"),
        "scheduled_at",
        F.col("updated_at").alias("added_to_admin"),
        link.alias("product_page_link"),
    )


def impact_by_id(listings: DataFrame, changed: DataFrame) -> DataFrame:
    """Listings of changed products matched on ``(type, id)``, with their fields.

    A product placed on many pages is a skewed key; adaptive skew-join
    handling splits it.
    """
    joined = listings.join(changed.select(*PRODUCT_KEY, "changed_fields"), PRODUCT_KEY)
    return joined.select(*listings.columns, "changed_fields")


def impact_by_name(listings: DataFrame, changed_named: DataFrame, carry: tuple[str, ...] = ("changed_fields",)) -> DataFrame:
    """Legacy match on type, provider and product name (NULL equals NULL).

    ``changed_named`` has ``product_type, provider, product_name,
    changed_fields``; two changed products sharing a name both reach every
    listing of that name. ``carry`` names the columns that listings get from it.
    """
    c = changed_named.select(
        F.col("product_type").alias("_t"),
        F.col("provider").alias("_p"),
        F.col("product_name").alias("_n"),
        *carry,
    )
    cond = (
        (listings["product_type"] == c["_t"])
        & listings["provider"].eqNullSafe(c["_p"])
        & listings["product_name"].eqNullSafe(c["_n"])
    )
    return listings.join(c, cond).drop("_t", "_p", "_n")


def details_in_worklist(enriched: DataFrame, worklist_keys: DataFrame) -> DataFrame:
    """Enriched changes of products on the worklist, identical ones collapsed."""
    cols = [
        "product_type",
        "product_id",
        "field_name",
        "field_value",
        "previous_field_value",
        "scheduled_at",
        "updated_at",
    ]
    return enriched.join(worklist_keys.select(*PRODUCT_KEY), PRODUCT_KEY, "left_semi").select(*cols).distinct()


def sort_changes(enriched: DataFrame) -> DataFrame:
    """Position of each change within its day, as the details list them.

    Ordered by type, provider, product, field, time and change id, NULLs last.
    """
    dated = enriched.withColumn("updated_date", F.to_date("updated_at"))
    order = [asc(c) for c in ("product_type", "provider", "product_name", "field_name", "updated_at", "change_id")]
    return position_within(dated, ["updated_date"], order).select("change_id", "updated_date", "pos")


def monetised_products(links: DataFrame, link_versions: DataFrame, since) -> DataFrame:
    """Legacy set of monetised products.

    Active link versions created after ``since``, together with active
    current links whose type does not end in ``Version``; distinct pairs with
    no NULL part.
    """
    recent = link_versions.where((F.col("active") == 1) & (F.col("created_at") > zoneless(since))).select(*PRODUCT_KEY)
    current = links.where((F.col("active") == 1) & ~F.col("product_type").endswith("Version")).select(*PRODUCT_KEY)
    return (
        recent.unionByName(current)
        .where(F.col("product_type").isNotNull() & F.col("product_id").isNotNull())
        .distinct()
    )
