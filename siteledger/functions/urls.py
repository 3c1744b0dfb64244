"""Links to the site's product pages and CMS pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteledger import settings
from siteledger.functions._cols import as_col, lookup
from siteledger.functions.text import slugify


def page_link(path, host: str = settings.PAGE_HOST) -> Column:
    """Full link of a CMS page: host followed by the path (NULL path, NULL link)."""
    return F.concat(F.lit(host), as_col(path))


def product_url(
    product_type,
    provider_name,
    host: str = settings.PRODUCT_HOST,
    routes: dict[str, str] = settings.PRODUCT_PAGE_ROUTES,
    landing_routes: dict[str, str] = settings.LANDING_PAGE_ROUTES,
) -> Column:
    """Public product-page link of a product.

    Types with a product-page route get host + route + ``/`` + provider slug
    (NULL when the provider is NULL); landing-page types get host + route;
    any other type gets a single space, the value editors know as "no page".
    """
    t = as_col(product_type)
    route = lookup(routes, t)
    landing = lookup(landing_routes, t)
    return (
        F.when(route.isNotNull(), F.concat(F.lit(host), route, F.lit("/"), slugify(provider_name)))
        .when(landing.isNotNull(), F.concat(F.lit(host), landing))
        .otherwise(F.lit(" "))
    )


def product_deep_url(
    product_type,
    provider_name,
    product_group_name,
    product_group_id,
    product_id,
    host: str = settings.PRODUCT_HOST,
    routes: dict[str, str] = settings.DEEP_LINK_ROUTES,
    provider_routes: dict[str, str] = settings.DEEP_LINK_PROVIDER_ROUTES,
) -> Column:
    """Legacy deep link to a product inside its provider and group page.

    Deep routes give host + route + ``/provider/group/group_id?id=product_id``
    (slugs for provider and group); provider-only routes stop after the
    provider slug; other types give a single space. A NULL part gives NULL.
    """
    t = as_col(product_type)
    route = lookup(routes, t)
    provider_route = lookup(provider_routes, t)
    deep = F.concat(
        F.lit(host),
        route,
        F.lit("/"),
        slugify(provider_name),
        F.lit("/"),
        slugify(product_group_name),
        F.lit("/"),
        as_col(product_group_id).cast("string"),
        F.lit("?id="),
        as_col(product_id).cast("string"),
    )
    shallow = F.concat(F.lit(host), provider_route, F.lit("/"), slugify(provider_name))
    return (
        F.when(route.isNotNull(), deep)
        .when(provider_route.isNotNull(), shallow)
        .otherwise(F.lit(" "))
    )
