"""Spec-driven provider click reports and the all-provider click table.

A report spec row says, for one report and product type, which metrics to
show and at which level:

* ``type``: one ``(type, TOTAL)`` column;
* ``product``: one column per product seen in the period, then a
  ``(type, TOTAL)`` subtotal only if more than one product was seen;
* ``regex``: products whose name contains a match of ``regex`` (anywhere,
  case-sensitive) go to ``(label, TOTAL)``, the rest to
  ``(other_label, TOTAL)``; an empty side has no column.

Reports are kept in long cell form, ``(report_id, period, provider,
product_type, product, metric, date, is_total, col_pos, value)``: one row per
column, metric and day on which the report had any click, missing cells 0,
plus one total row per column. ``col_pos`` numbers a report's columns: spec
types ascending, products ascending, subtotal or other label last, metrics in
spec order. The wide grid is only built for display (:func:`pivot_metrics`).

Scale: one scan and one de-duplicating shuffle serve every report and
period; clicks of unconfigured providers and types are dropped by a
semi-join with the (small) spec table before that shuffle. After the first
aggregate the data is one row per report product and day, so the windows and
the day-by-column grid below are bounded by report size (at most 31 days per
column), not by click volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteledger import settings
from siteledger.functions.dates import month_label, period_label
from siteledger.operators.clicks import period_filter, provider_clicks, unique_clicks

CELL_COLUMNS = (
    "report_id",
    "period",
    "provider",
    "product_type",
    "product",
    "metric",
    "date",
    "is_total",
    "col_pos",
    "value",
)


class SpecError(ValueError):
    """A report spec row that cannot be run."""


def validate_specs(specs: DataFrame) -> None:
    """Reject spec rows with an unknown level or metric, or a regex row
    without its pattern and both labels (it would otherwise silently reuse
    another report's grouping)."""
    bad_level = ~F.col("level").isin(*settings.REPORT_LEVELS) | F.col("level").isNull()
    bad_regex = (F.col("level") == "regex") & (
        F.col("regex").isNull() | F.col("label").isNull() | F.col("other_label").isNull()
    )
    bad_metric = F.exists(F.col("metrics"), lambda m: ~m.isin(*settings.METRICS) | m.isNull())
    bad = specs.where(bad_level | bad_regex | bad_metric | F.col("metrics").isNull()).select(
        "report_id", "product_type", "level"
    )
    rows = bad.limit(5).collect()
    if rows:
        raise SpecError(f"invalid report spec rows: {[tuple(r) for r in rows]}")


def _spec_rows(specs: DataFrame) -> DataFrame:
    # report_specs holds one row per (report_id, product_type), so no de-dup.
    return specs.select(
        "report_id",
        F.col("provider").alias("spec_provider"),
        F.lower("provider").alias("provider_key"),
        F.col("product_type").alias("spec_type"),
        "metrics",
        "level",
        "regex",
        "label",
        "other_label",
    )


def configured_clicks(clicks: DataFrame, specs: DataFrame) -> DataFrame:
    """Clicks whose provider (ignoring case) and type appear in some spec."""
    keys = specs.select(F.lower("provider").alias("_pk"), F.col("product_type").alias("_pt"))
    return clicks.join(
        keys,
        (F.lower(clicks["provider_name"]) == keys["_pk"]) & (clicks["product_type"] == keys["_pt"]),
        "left_semi",
    )


#: Click columns the report cells need.
CLICK_COLUMNS = ("click_id", "date", "provider_name", "product_type", "product_name", "converted", "earnings_per_e2e")


#: What clicks of one period are summed by before report specs are applied.
DAILY_SUM_KEYS = ("provider_name", "product_type", "product_name", "date")


def daily_sums(clicks: DataFrame, *keys: str) -> DataFrame:
    """``clicks``, ``apps`` and ``spend`` per ``keys``, provider, type, product name and day."""
    return clicks.groupBy(*keys, *DAILY_SUM_KEYS).agg(
        F.count(F.lit(1)).alias("clicks"), F.sum("converted").alias("apps"), F.sum("earnings_per_e2e").alias("spend")
    )


def report_cells(clicks: DataFrame, specs: DataFrame) -> DataFrame:
    """Long report cells for de-duplicated clicks tagged with a ``period``.

    Clicks are summed per product and day first, so specs and patterns meet few
    rows; :func:`cells_of_sums` does the rest.
    """
    return cells_of_sums(daily_sums(clicks, "period"), specs)


def cells_of_sums(daily: DataFrame, specs: DataFrame) -> DataFrame:
    """Long report cells for :func:`daily_sums` tagged with a ``period``.

    ``specs`` has one row per spec row and period to build: a report is built
    for a period only where such a row exists, so one pass can build this
    month for every report and last month for some.
    """
    spec = specs.select(
        "report_id",
        F.col("period").alias("spec_period"),
        F.col("provider").alias("spec_provider"),
        F.lower("provider").alias("provider_key"),
        F.col("product_type").alias("spec_type"),
        "metrics",
        "level",
        "regex",
        "label",
        "other_label",
    )
    j = daily.join(
        spec,
        (daily["period"] == spec["spec_period"])
        & (F.lower(daily["provider_name"]) == spec["provider_key"])
        & (daily["product_type"] == spec["spec_type"]),
    )

    def col(col_type, col_product, rank, name):
        return F.struct(
            col_type.alias("col_type"),
            col_product.cast("string").alias("col_product"),
            (F.lit(rank) if isinstance(rank, int) else rank).alias("s2"),
            name.cast("string").alias("s3"),
        )

    matched = F.coalesce(F.regexp_like(F.col("product_name"), F.col("regex")), F.lit(False))
    total = F.lit(settings.TOTAL_LABEL)
    none = F.lit(None).cast("string")
    t = F.col("spec_type")
    name = F.col("product_name")
    # Every row adds to one column, and a product-level row also to its
    # type's subtotal (dropped below when the type has a single product).
    contributions = (
        F.when(F.col("level") == "type", F.array(col(t, total, 1, none)))
        .when(F.col("level") == "product", F.array(col(t, name, 0, name), col(t, total, 1, none)))
        .when(
            F.col("level") == "regex",
            F.array(
                col(
                    F.when(matched, F.col("label")).otherwise(F.col("other_label")),
                    total,
                    F.when(matched, F.lit(0)).otherwise(F.lit(1)),
                    none,
                )
            ),
        )
    )
    # From here on rows are report cells, bounded by report size; one
    # exchange on (report_id, period) serves both windows and the final
    # per-column aggregate.
    sums = (
        j.select("report_id", "spec_period", "spec_provider", "spec_type", "metrics", "level", "date",
                 "clicks", "apps", "spend", F.explode(contributions).alias("c"))
        .select("*", "c.*")
        .groupBy("report_id", "spec_period", "spec_provider", "spec_type", "metrics", "level",
                 "col_type", "col_product", "s2", "s3", "date")
        .agg(
            F.sum("clicks").cast("decimal(38,2)").alias("Clicks"),
            F.coalesce(F.sum("apps"), F.lit(0)).cast("decimal(38,2)").alias("Apps"),
            F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(38,2)").alias("Spend"),
        )
        .withColumnRenamed("spec_period", "period")
    )

    # A product-level type gets its subtotal column only with more than one
    # product. The product count comes from dense ranks and a range frame
    # over the type's number, all within the report's window partition, so
    # the cost stays linear in the report's cells.
    by_report = Window.partitionBy("report_id", "period")
    is_product_col = (F.col("level") == "product") & (F.col("s2") == 0)
    is_subtotal = (F.col("level") == "product") & (F.col("s2") == 1)
    type_no = F.dense_rank().over(by_report.orderBy("spec_type"))
    product_rank = F.dense_rank().over(by_report.orderBy("spec_type", F.col("_is_product").desc(), "col_product"))
    same_type = by_report.orderBy("_type_no").rangeBetween(0, 0)
    ranked = (
        sums.withColumn("_is_product", is_product_col)
        .withColumn("_type_no", type_no)
        .withColumn("_product_rank", F.when(F.col("_is_product"), product_rank))
    )
    n_products = F.max("_product_rank").over(same_type) - F.min("_product_rank").over(same_type) + 1
    kept = ranked.withColumn("n_products", n_products).where(
        ~is_subtotal | (F.coalesce(F.col("n_products"), F.lit(0)) > 1)
    )
    cells = kept.select(
        "report_id", "period", "spec_provider", "spec_type", "col_type", "col_product", "s2", "s3", "date",
        F.posexplode("metrics").alias("m_pos", "metric"), "Clicks", "Apps", "Spend",
    ).withColumn(
        "value",
        F.when(F.col("metric") == "Clicks", F.col("Clicks"))
        .when(F.col("metric") == "Apps", F.col("Apps"))
        .otherwise(F.col("Spend")),
    )
    ordered = by_report.orderBy(
        F.col("spec_type").asc(), F.col("s2").asc(), F.col("s3").asc_nulls_last(), F.col("m_pos").asc()
    )
    cells = cells.select(
        "report_id",
        "period",
        F.col("spec_provider").alias("provider"),
        F.col("col_type").alias("product_type"),
        F.col("col_product").alias("product"),
        "metric",
        "date",
        "value",
        F.dense_rank().over(ordered).cast("int").alias("col_pos"),
        # Days on which the report had any click: at most the days of one
        # period, so the list stays small whatever the data size.
        F.array_sort(F.collect_set("date").over(by_report)).alias("days"),
    )
    columns = cells.groupBy("report_id", "period", "col_pos", "provider", "product_type", "product", "metric").agg(
        F.map_from_entries(F.collect_list(F.struct("date", "value"))).alias("by_day"),
        F.first("days").alias("days"),
        F.sum("value").cast("decimal(38,2)").alias("total"),
    )
    # One slot per report day plus a NULL slot for the total row.
    slots = columns.select("*", F.explode(F.concat("days", F.array(F.lit(None).cast("date")))).alias("date"))
    is_total = F.col("date").isNull()
    return slots.select(
        "report_id",
        "period",
        "provider",
        "product_type",
        "product",
        "metric",
        "date",
        is_total.alias("is_total"),
        "col_pos",
        F.when(is_total, F.col("total"))
        .otherwise(F.coalesce(F.try_element_at("by_day", F.col("date")), F.lit(0).cast("decimal(38,2)")))
        .cast("decimal(38,2)")
        .alias("value"),
    )


def provider_click_report(
    clicks: DataFrame,
    specs: DataFrame,
    start: dt.date,
    end: dt.date,
    period_label: str,
) -> DataFrame:
    """Cells of every spec'd report for clicks of ``[start, end)``."""
    period_clicks = unique_clicks(
        configured_clicks(period_filter(clicks, start, end), specs).select(*CLICK_COLUMNS)
    ).withColumn("period", F.lit(period_label))
    return report_cells(period_clicks, specs.withColumn("period", F.lit(period_label)))


def month_to_date_report(clicks: DataFrame, specs: DataFrame, as_of: dt.date) -> DataFrame:
    """:func:`provider_click_report` for the month to date of ``as_of``."""
    start = as_of.replace(day=1)
    return provider_click_report(clicks, specs, start, as_of, period_label(start))


def all_provider_report(clicks: DataFrame, start: dt.date, end: dt.date, clicks_unique: bool = False) -> DataFrame:
    """Clicks per type and provider for ``[start, end)``, ranked within type.

    ``rank_in_type`` orders by clicks descending, then provider ascending with
    NULL last, so ranks are unique. The window runs over the aggregate, whose
    size is bounded by types times providers. ``clicks_unique`` skips the
    de-duplication for a click table that holds no copies (a landed table).
    """
    period = period_filter(clicks, start, end).select("click_id", "product_type", "provider_name")
    counts = provider_clicks(period if clicks_unique else unique_clicks(period))
    return rank_by_clicks(counts, "rank_in_type")


def provider_conversion(clicks: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Clicks, applications and applications per click for each product type
    and provider over ``[start, end)``; NULL type or provider is a group.

    ``conversion`` is ``apps / clicks`` rounded to four places (missing
    ``converted`` counts as no application).
    """
    period = unique_clicks(period_filter(clicks, start, end).select("click_id", "product_type", "provider_name", "converted"))
    counts = period.groupBy("product_type", F.col("provider_name").alias("provider")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.coalesce(F.sum("converted"), F.lit(0)).cast("bigint").alias("apps"),
    )
    return counts.withColumn(
        "conversion", F.round(F.col("apps").cast("decimal(20,4)") / F.col("clicks"), 4).cast("decimal(10,4)")
    )


def rank_by_clicks(counts: DataFrame, name: str = "pos") -> DataFrame:
    """Number providers within each product type by clicks, most first."""
    w = Window.partitionBy("product_type").orderBy(F.col("clicks").desc(), F.col("provider").asc_nulls_last())
    return counts.withColumn(name, F.row_number().over(w).cast("int"))


def regex_buckets(clicks: DataFrame, specs: DataFrame, source: str = settings.CLICK_SOURCE) -> DataFrame:
    """Bucket of every product name seen for each regex-level spec row.

    Names come from clicks of the spec's provider (ignoring case) and type,
    over all dates. A name containing a match of the pattern goes to
    ``label``; others, NULL included, go to ``other_label``.
    """
    spec = _spec_rows(specs).where(F.col("level") == "regex")
    names = (
        clicks.where(F.col("source") == source)
        .select(F.lower("provider_name").alias("provider_key"), "product_type", "product_name")
        .distinct()
    )
    j = names.join(spec, (names["provider_key"] == spec["provider_key"]) & (names["product_type"] == spec["spec_type"]))
    matched = F.coalesce(F.regexp_like(F.col("product_name"), F.col("regex")), F.lit(False))
    return j.select(
        "report_id",
        F.col("spec_type").alias("product_type"),
        "product_name",
        F.when(matched, F.col("label")).otherwise(F.col("other_label")).alias("bucket"),
    ).distinct()


def report_column_order(cells: DataFrame) -> DataFrame:
    """The ordered column list of each report: one row per column and metric."""
    return cells.select("report_id", "product_type", "product", "metric", "col_pos").distinct()


def _header(product_type, product, metric) -> str:
    return f"{product_type} | {'NULL' if product is None else product} | {metric}"


def _header_order(row) -> tuple:
    product = row["product"]
    metric_no = settings.METRICS.index(row["metric"]) if row["metric"] in settings.METRICS else len(settings.METRICS)
    return (row["product_type"] or "", product == settings.TOTAL_LABEL, product is None, product or "", metric_no)


def pivot_metrics(cells: DataFrame, report_id: str | None = None) -> DataFrame:
    """Display grid: one row per report day (and total row), one column per
    ``'type | product | metric'`` header.

    With ``report_id`` only that report is shown, columns in its ``col_pos``
    order. Without it every report is stacked; columns are the union of the
    reports' headers (types, products with the subtotal last, metrics), a
    report's own cells are zero-filled and other reports' columns are NULL.
    Only the header keys, bounded by the reports' column counts, are
    collected to the driver.
    """
    from siteledger.session import shared_folder

    shared_folder(cells.sparkSession)
    # The header keys are collected before pivoting; checkpointing first
    # keeps the report from being computed twice.
    cells = cells.checkpoint()
    # Names differ in ways headers don't show (case, NULL or the text NULL), so
    # the pivot goes by the exact key.
    key = F.to_json(F.struct("product_type", "product", "metric"), {"ignoreNullFields": "false"})
    cells = cells.withColumn("_key", key)
    if report_id is not None:
        cells = cells.where(F.col("report_id") == report_id)
        heads = cells.groupBy("_key", "product_type", "product", "metric").agg(F.min("col_pos").alias("at")).orderBy("at").collect()
    else:
        heads = sorted(cells.select("_key", "product_type", "product", "metric").distinct().collect(), key=_header_order)
    days = ["report_id", "period", "date", "is_total"]
    wide = cells.groupBy(*days).pivot("_key", [h["_key"] for h in heads]).agg(F.first("value"))
    return wide.toDF(*days, *_distinct_names([_header(h["product_type"], h["product"], h["metric"]) for h in heads]))


def _distinct_names(names: list[str]) -> list[str]:
    """``names`` with a count added where one equals an earlier one but for case."""
    taken: set[str] = set()
    out = []
    for name in names:
        unique, n = name, 1
        while unique.lower() in taken:
            n += 1
            unique = f"{name} ({n})"
        taken.add(unique.lower())
        out.append(unique)
    return out


__all__ = [
    "CELL_COLUMNS",
    "SpecError",
    "all_provider_report",
    "configured_clicks",
    "month_label",
    "month_to_date_report",
    "period_label",
    "pivot_metrics",
    "provider_conversion",
    "provider_click_report",
    "rank_by_clicks",
    "regex_buckets",
    "report_cells",
    "report_column_order",
    "validate_specs",
]
