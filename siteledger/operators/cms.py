"""Operators over the CMS tables: the entity-attribute-value store of page
components, pages, authors, editors and templates.

A product listing is a component property holding a product id (as text),
whose component also has a property naming the product type. Both live in
``cms_entities``, so pairing them is a self join on the component id; the
type side is reduced to distinct ``(component, type)`` pairs first, so a
component naming its type twice adds no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger import settings
from siteledger.functions.dates import recency_score
from siteledger.functions.urls import page_link


def id_properties(entities: DataFrame, id_props=settings.ID_PROPS) -> DataFrame:
    """Entity rows holding a product id."""
    return entities.where(F.col("cms_component_prop_id").isin(*id_props))


def type_properties(entities: DataFrame, type_props=settings.TYPE_PROPS) -> DataFrame:
    """Distinct ``(component, product type)`` pairs named by type properties.

    The type text is kept exactly as stored (case and spaces count).
    """
    return (
        entities.where(F.col("cms_component_prop_id").isin(*type_props) & F.col("published_content").isNotNull())
        .select(F.col("cms_component_entity_id"), F.col("published_content").alias("product_type"))
        .distinct()
    )


def visible_components(
    entities: DataFrame, pages: DataFrame, components: DataFrame, id_props=settings.ID_PROPS
) -> DataFrame:
    """Product-id properties with content, on published pages, in shown components.

    Empty text counts as content. A row whose page or component is missing,
    or whose component's ``hidden`` flag is NULL, is dropped.
    """
    ids = id_properties(entities, id_props).where(F.col("published_content").isNotNull())
    published = pages.where(F.col("is_published") == 1).select(F.col("id").alias("_page"))
    shown = components.where(F.col("hidden") == 0).select(F.col("id").alias("_component"))
    return ids.join(shown, ids["cms_component_entity_id"] == shown["_component"], "left_semi").join(
        published, ids["cms_page_id"] == published["_page"], "left_semi"
    )


def dimension_chain(
    entities: DataFrame,
    pages: DataFrame,
    users: DataFrame,
    templates: DataFrame,
    components: DataFrame,
    id_props=settings.ID_PROPS,
) -> DataFrame:
    """Each product-id property with its page, last editor, template and
    component visibility; missing dimensions give NULL columns."""
    ids = id_properties(entities, id_props).select(
        F.col("id").alias("entity_id"), "cms_page_id", "cms_component_entity_id"
    )
    p = pages.select(
        F.col("id").alias("_page"), "path", "is_published", "updater_id", "cms_template_id"
    )
    u = users.select(F.col("id").alias("_user"), F.col("name").alias("last_updater"))
    t = templates.select(F.col("id").alias("_template"), F.col("name").alias("template"))
    c = components.select(F.col("id").alias("_component"), "hidden")
    return (
        ids.join(p, ids["cms_page_id"] == p["_page"], "left")
        .join(u, F.col("updater_id") == u["_user"], "left")
        .join(t, F.col("cms_template_id") == t["_template"], "left")
        .join(c, ids["cms_component_entity_id"] == c["_component"], "left")
        .select("entity_id", "cms_page_id", "path", "is_published", "last_updater", "template", "hidden")
    )


def page_authors(pages: DataFrame, bridge: DataFrame, authors: DataFrame) -> DataFrame:
    """One row per page and bridged author; authorless pages keep one row.

    Repeated bridge rows repeat; an unknown author id gives a NULL name.
    """
    p = pages.select(F.col("id").alias("page_id"))
    b = bridge.select(F.col("cms_page_id").alias("_bpage"), F.col("cms_author_id").alias("author_id"))
    a = authors.select(F.col("id").alias("_author"), F.col("name").alias("author_name"))
    return (
        p.join(b, p["page_id"] == b["_bpage"], "left")
        .join(a, F.col("author_id") == a["_author"], "left")
        .select("page_id", "author_id", "author_name")
    )


def eav_sibling_match(
    entities: DataFrame,
    id_props=settings.ID_PROPS,
    type_props=settings.TYPE_PROPS,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Each product-id property paired with every distinct type its component names.

    Either type property pairs with either id property. Id rows whose
    component names no type drop. ``carry`` names further id-row columns to
    keep (such as ``cms_page_id``).
    """
    ids = id_properties(entities, id_props).select(
        F.col("id").alias("entity_id"), "cms_component_entity_id", "published_content", *carry
    )
    types = type_properties(entities, type_props)
    return ids.join(types, "cms_component_entity_id").select(
        "entity_id", "cms_component_entity_id", "product_type", "published_content", *carry
    )


def id_from_text(text) -> Column:
    """The product id held as text: a whole integer once spaces are trimmed.

    Other text (letters, decimals, empty) and NULL give NULL, never an error.
    """
    trimmed = F.trim(text if isinstance(text, Column) else F.col(text))
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast("bigint"))


def polymorphic_lookup(refs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolve ``(product_type, id as text)`` references to catalog products.

    One catalog holds every type, keyed by ``(product_type, product_id)``, so
    a single left join replaces one lookup per type's table. Unresolved
    references stay, with NULL product columns.
    """
    cat = catalog.select(
        F.col("product_type").alias("_type"),
        F.col("product_id"),
        "product_name",
        "provider_name",
    )
    keyed = refs.withColumn("_ref_id", id_from_text("published_content"))
    return keyed.join(
        cat, (keyed["product_type"] == cat["_type"]) & (keyed["_ref_id"] == cat["product_id"]), "left"
    ).drop("_type", "_ref_id")


def page_defaults(pages: DataFrame, users: DataFrame, host: str = settings.PAGE_HOST) -> DataFrame:
    """Per page: last-updated time with fallback, full link and last editor.

    ``page_last_updated`` falls back to ``published_at``; ``last_updater``
    falls back to ``'unknown'`` for a missing, unknown or unnamed editor.
    """
    u = users.select(F.col("id").alias("_user"), F.col("name").alias("_uname"))
    return pages.join(u, pages["updater_id"] == u["_user"], "left").select(
        F.col("id").alias("page_id"),
        F.coalesce("page_updated_at", "published_at").alias("page_last_updated"),
        page_link("path", host).alias("page_link"),
        F.coalesce("_uname", F.lit("unknown")).alias("last_updater"),
    )


def page_recency(pages: DataFrame, as_of) -> DataFrame:
    """Freshness score of every page on ``as_of``."""
    return pages.select(F.col("id").alias("page_id"), recency_score("page_updated_at", "path", as_of).alias("recency"))


def broken_references(
    entities: DataFrame, pages: DataFrame, components: DataFrame, catalog: DataFrame, id_props=settings.ID_PROPS
) -> DataFrame:
    """Product references that lead to no catalog product, each with the first reason that holds.

    A reference works if any type its component names has a product with its
    id. ``live`` tells whether visitors see it: its page is published and its
    component shown. Each reference meets the distinct types of its component
    only, and comes back to one row before pages and components are joined.
    """
    refs = id_properties(entities, id_props).select(
        F.col("id").alias("entity_id"), "cms_page_id", "cms_component_entity_id", F.col("published_content").alias("content")
    )
    known = catalog.select("product_type").distinct().withColumn("_known", F.lit(True))
    types = type_properties(entities).join(known, "product_type", "left")
    products = catalog.select("product_type", F.col("product_id").alias("_id"), F.lit(True).alias("_found")).distinct()
    typed = refs.withColumn("_id", id_from_text("content")).join(types, "cms_component_entity_id", "left")
    tried = typed.join(products, ["product_type", "_id"], "left").groupBy(*refs.columns)
    judged = tried.agg(
        F.count("product_type").alias("_types"),
        F.coalesce(F.bool_or("_known"), F.lit(False)).alias("_known"),
        F.coalesce(F.bool_or("_found"), F.lit(False)).alias("_found"),
    ).where("NOT _found")
    text = F.trim("content")
    reason = (
        F.when(F.col("_types") == 0, "no type")
        .when(~F.col("_known"), "unknown type")
        .when(text.isNull() | (text == ""), "no id")
        .when(~text.rlike(r"^[+-]?[0-9]+\z"), "bad id")
        .otherwise("unknown product")
    )
    published = pages.where("is_published = 1").select(F.col("id").alias("cms_page_id"), F.lit(True).alias("_published")).distinct()
    shown = components.where("hidden = 0").select(F.col("id").alias("cms_component_entity_id"), F.lit(True).alias("_shown")).distinct()
    placed = judged.join(published, "cms_page_id", "left").join(shown, "cms_component_entity_id", "left")
    live = F.col("_published").isNotNull() & F.col("_shown").isNotNull()
    return placed.select("entity_id", "cms_page_id", "content", reason.alias("reason"), live.alias("live"))
