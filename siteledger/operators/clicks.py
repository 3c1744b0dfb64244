"""Operators over the click log: period filters, de-duplication and the
daily metric aggregates every click report starts from.

Scale notes. The click log is the largest table. Every operator here filters
on ``source`` and ``date`` first, so the predicates reach the Parquet scan
(and prune date partitions where the log is partitioned by date). Re-delivered
rows share their ``click_id``; they are removed by one shuffle on
``click_id``, which spreads evenly whatever the provider or product skew, and
the metric aggregates that follow are partial (map-side) aggregates whose
output is one row per group and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger import settings
from siteledger.functions.text import strip_query_string

DAILY_KEYS = ("provider", "date", "product_type", "product")


def period_filter(
    clicks: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    source: str = settings.CLICK_SOURCE,
    provider: str | None = None,
) -> DataFrame:
    """Rows of one source with ``start <= date < end``, columns unchanged.

    The period is taken on the click's local ``date``, not on when the row
    landed, so rows that arrive late still count in their own period. With
    ``provider`` the rows are limited to that provider, ignoring case.
    """
    cond = (
        (F.col("source") == F.lit(source))
        & (F.col("date") >= F.lit(start).cast("date"))
        & (F.col("date") < F.lit(end).cast("date"))
    )
    if provider is not None:
        cond = cond & (F.lower(F.col("provider_name")) == F.lower(F.lit(provider)))
    return clicks.where(cond)


def unique_clicks(clicks: DataFrame) -> DataFrame:
    """One row per click: re-delivered copies count once.

    Copies of a click are whole-row copies sharing one ``click_id``, so a
    hash-based distinct over the columns a report needs (``click_id``
    included) removes them. Project to those columns first: the distinct
    shuffles only what it is given, spread evenly by ``click_id``.
    """
    if "click_id" not in clicks.columns:
        raise ValueError("unique_clicks needs the click_id column")
    return clicks.distinct()


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULLs compare equal for this purpose."""
    return df.distinct()


def daily_product_metrics(clicks: DataFrame) -> DataFrame:
    """Clicks, applications and spend per provider, day, type and product name.

    Input: de-duplicated clicks of one period. Products of different ids that
    share a name are one row; NULL names, types and providers are groups of
    their own. ``spend`` is NULL when every click of the group has NULL spend.
    """
    return clicks.groupBy(
        F.col("provider_name").alias("provider"),
        "date",
        "product_type",
        F.col("product_name").alias("product"),
    ).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.sum("converted").cast("bigint").alias("apps"),
        F.sum("earnings_per_e2e").cast("decimal(28,2)").alias("spend"),
    )


def fill_missing(metrics: DataFrame, text_value: str | None = None) -> DataFrame:
    """Daily metrics with NULL ``apps`` as 0 and NULL ``spend`` as 0.00.

    Text columns keep their NULLs (a missing provider or product is a group
    of its own) unless ``text_value`` is given, for spreadsheets that show
    missing text as, say, ``'0'``.
    """
    filled = metrics.withColumn("apps", F.coalesce("apps", F.lit(0).cast("bigint"))).withColumn(
        "spend", F.coalesce("spend", F.lit(0).cast("decimal(28,2)"))
    )
    if text_value is not None:
        text_cols = [f.name for f in filled.schema.fields if f.dataType.typeName() == "string"]
        filled = filled.fillna(text_value, subset=text_cols)
    return filled


def provider_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per product type and provider (NULLs are groups of their own)."""
    return clicks.groupBy("product_type", F.col("provider_name").alias("provider")).agg(
        F.count(F.lit(1)).alias("clicks")
    )


def _with_margins(clicks: DataFrame, keys: tuple[str, ...], optional: tuple[tuple[str, ...], ...], flags: dict[str, str]) -> DataFrame:
    """Zero-filled daily product metrics by ``keys``, and again without each of the ``optional`` keys.

    Clicks are summed to days and products first, so only that small result is
    multiplied by the grouping sets. ``flags`` names, by key, the column that
    is true where the key is totalled over.
    """
    sets = [[F.col(k) for k in keys if k not in left_out] for left_out in ((), *optional)]
    return (
        daily_product_metrics(clicks)
        .groupingSets(sets, *(F.col(k) for k in keys))
        .agg(
            F.sum("clicks").alias("clicks"),
            F.coalesce(F.sum("apps"), F.lit(0)).cast("bigint").alias("apps"),
            F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(28,2)").alias("spend"),
            *((F.grouping(k) == 1).alias(flag) for k, flag in flags.items()),
        )
    )


def type_subtotals(clicks: DataFrame) -> DataFrame:
    """Per-product daily clicks and spend plus a per-type daily subtotal.

    ``(provider, date, type, product)`` rows have ``is_subtotal`` false;
    ``(provider, date, type)`` rows have product NULL and ``is_subtotal``
    true, so a NULL-named product is never confused with its subtotal. NULL
    spend adds 0.
    """
    found = _with_margins(clicks, DAILY_KEYS, (("product",),), {"product": "is_subtotal"})
    return found.select("provider", "date", "product_type", "product", "is_subtotal", "clicks", "spend")


def total_row(clicks: DataFrame) -> DataFrame:
    """Zero-filled daily product metrics plus a total over all days.

    Total rows have ``date`` NULL and ``is_total`` true and sum clicks, apps
    and spend of every day for one provider, type and product; there is no
    grand total across products.
    """
    found = _with_margins(clicks, DAILY_KEYS, (("date",),), {"date": "is_total"})
    return found.select("provider", "date", "product_type", "product", "clicks", "apps", "spend", "is_total")


def two_way_margins(clicks: DataFrame) -> DataFrame:
    """Date-by-product cross-tab of each type with an All row and All column.

    Four grouping sets per product type: each (date, product) cell, each
    product over all dates (``all_dates``), each date over all products
    (``all_products``) and the grand cell. Clicks, applications and spend
    are each totalled on their own; metrics are never added together.
    """
    margins = (("date",), ("product",), ("date", "product"))
    flags = {"date": "all_dates", "product": "all_products"}
    found = _with_margins(clicks, ("product_type", "date", "product"), margins, flags)
    return found.select("product_type", "date", "product", "all_dates", "all_products", "clicks", "apps", "spend")


def daily_totals(clicks: DataFrame) -> DataFrame:
    """Daily clicks and spend per provider and type, plus a period total row."""
    found = _with_margins(clicks, ("provider", "product_type", "date"), (("date",),), {"date": "is_total"})
    return found.select("provider", "product_type", "date", "is_total", "clicks", "spend")


def unpivot_metrics(metrics: DataFrame, id_cols=DAILY_KEYS) -> DataFrame:
    """One row per metric (``Clicks``, ``Apps``, ``Spend``) with a decimal value."""
    wide = metrics.select(
        *id_cols,
        F.col("clicks").cast("decimal(38,2)").alias("Clicks"),
        F.col("apps").cast("decimal(38,2)").alias("Apps"),
        F.col("spend").cast("decimal(38,2)").alias("Spend"),
    )
    return wide.unpivot(list(id_cols), list(settings.METRICS), "metric", "value")


def align_on_date(left: DataFrame, right: DataFrame, key: str = "date") -> DataFrame:
    """Full outer join of two daily blocks on ``key``; gaps of either side are 0.

    Every non-key column of both sides is zero-filled; the blocks must not
    share non-key column names.
    """
    joined = left.join(right, on=key, how="full")
    fills = {c: 0 for c in joined.columns if c != key}
    return joined.fillna(fills)


def affix_exclusion(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose ``column`` does not start with ``prefix`` (case-sensitive).

    NULL values drop, as an unknown page cannot be shown to be outside the
    excluded prefix.
    """
    return df.where(~F.col(column).startswith(prefix))


def page_views(clicks: DataFrame, start, end, excluded_prefix: str = "/gts") -> DataFrame:
    """Unique page views of ``[start, end)`` outside redirect pages, page known."""
    views = period_filter(clicks, start, end, source=settings.PAGE_VIEW_SOURCE)
    views = affix_exclusion(views, "page", excluded_prefix).select("click_id", "page", "sub_channel")
    return unique_clicks(views)


def pageviews_by_channel(
    views: DataFrame,
    search_channels=settings.SEARCH_CHANNELS,
    organic_direct=settings.ORGANIC_DIRECT_CHANNELS,
    not_paid=settings.NOT_PAID_CHANNELS,
) -> DataFrame:
    """Views per page (query string removed) split by channel.

    ``other_paid`` counts every known channel outside ``not_paid``; with the
    default lists the two named search channels count there as well as in
    ``search``, as the site's traffic reports always have.
    """
    ch = F.col("sub_channel")
    return views.groupBy(strip_query_string("page").alias("page")).agg(
        F.count_if(ch.isin(*search_channels)).alias("search"),
        F.count_if(ch.isin(*organic_direct)).alias("organic_direct"),
        F.count_if(ch.isNotNull() & ~ch.isin(*not_paid)).alias("other_paid"),
        F.count(F.lit(1)).alias("total"),
    )


def late_clicks_by_day(clicks: DataFrame) -> DataFrame:
    """Per source and click day: unique rows, rows that landed on a later
    day, and the largest delay in days.

    Late rows are why reports rebuild their whole period on every run rather
    than appending only the last day.
    """
    unique = unique_clicks(clicks.select("click_id", "source", "date", "loaded_at"))
    delay = F.datediff(F.to_date("loaded_at"), F.col("date"))
    return unique.groupBy("source", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > 0).alias("late_rows"),
        F.greatest(F.max(delay), F.lit(0)).alias("max_days_late"),
    )


def page_earnings(clicks: DataFrame, pages: DataFrame) -> DataFrame:
    """Per month and content page: views, provider clicks, applications and spend.

    A visit belongs to the page whose path equals its own, without the query
    string and one closing slash (the lowest id if several pages have it), or
    to no page (NULL). Views of redirect pages don't count. Visits are summed
    by path before the pages are joined, so a popular page is one row a month.
    """
    source, page = F.col("source"), F.col("page")
    redirect = F.coalesce(page.startswith("/gts"), F.lit(False))
    counted = (source == settings.CLICK_SOURCE) | ((source == settings.PAGE_VIEW_SOURCE) & ~redirect)
    visits = unique_clicks(clicks.where(counted).select("click_id", "date", "source", "page", "converted", "earnings_per_e2e"))
    click = source == settings.CLICK_SOURCE
    by_path = visits.groupBy(
        F.trunc("date", "month").alias("month"), F.regexp_replace(strip_query_string("page"), r"/\z", "").alias("path")
    ).agg(
        F.count_if(~click).alias("views"),
        F.count_if(click).alias("clicks"),
        F.sum(F.when(click, F.col("converted"))).alias("apps"),
        F.sum(F.when(click, F.col("earnings_per_e2e"))).alias("spend"),
    )
    ids = pages.groupBy("path").agg(F.min("id").alias("page_id"))
    return by_path.join(ids, "path", "left").groupBy("month", "page_id").agg(
        F.sum("views").alias("views"),
        F.sum("clicks").alias("clicks"),
        F.coalesce(F.sum("apps"), F.lit(0)).cast("bigint").alias("apps"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(38,2)").alias("spend"),
    )


def closed_month_corrections(clicks: DataFrame, closing_hour: int = 9) -> DataFrame:
    """Per provider and month: clicks and spend known when the month's report was closed, and those landed since.

    A month is closed at ``closing_hour`` on the first day of the next one. The
    two sides add up to the provider's clicks and spend in that month.
    """
    columns = ("click_id", "date", "loaded_at", "provider_name", "earnings_per_e2e")
    unique = unique_clicks(clicks.where(F.col("source") == settings.CLICK_SOURCE).select(*columns))
    month = F.trunc("date", "month")
    closed = F.add_months(month, 1).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(closing_hour))
    spend = F.coalesce("earnings_per_e2e", F.lit(0))
    sides = []
    for side, known in (("at_close", F.col("loaded_at") <= closed), ("since", F.col("loaded_at") > closed)):
        total = F.coalesce(F.sum(F.when(known, spend)), F.lit(0)).cast("decimal(38,2)")
        sides += [F.count_if(known).alias(f"clicks_{side}"), total.alias(f"spend_{side}")]
    return unique.groupBy(F.col("provider_name").alias("provider"), month.alias("month")).agg(*sides)
