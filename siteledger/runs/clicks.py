"""Scheduled runs of the click-log reports over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.operators import clicks as ops
from siteledger.plans import click_reports as reports
from siteledger.runs.schedule import AS_OF, MTD_LABEL, MTD_START
from siteledger.sources.tables import read_table


#: Click columns that clicks per provider need.
PROVIDER_COLUMNS = ("click_id", "product_type", "provider_name")


def _period_clicks(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = reports.CLICK_COLUMNS) -> DataFrame:
    """Clicks of the month to date, each once, with the columns that a report needs."""
    log = read_table(spark, tables_dir, "click_log")
    return ops.unique_clicks(ops.period_filter(log, MTD_START, AS_OF).select(*columns))


def run_period_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbound clicks of the month to date, every column, copies kept."""
    return ops.period_filter(read_table(spark, tables_dir, "click_log"), MTD_START, AS_OF)


def run_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click log without re-delivered copies."""
    return ops.distinct_rows(read_table(spark, tables_dir, "click_log"))


def run_daily_product_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, applications and spend per provider, day, type and product."""
    return ops.daily_product_metrics(_period_clicks(spark, tables_dir))


def run_fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily product metrics with missing applications and spend as zero."""
    return ops.fill_missing(ops.daily_product_metrics(_period_clicks(spark, tables_dir)))


def run_provider_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per product type and provider for the month to date."""
    return ops.provider_clicks(_period_clicks(spark, tables_dir, PROVIDER_COLUMNS))


def run_sort_by_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers numbered within each type by clicks, most first."""
    return reports.rank_by_clicks(ops.provider_clicks(_period_clicks(spark, tables_dir, PROVIDER_COLUMNS)), "pos")


def run_type_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-product daily clicks and spend with per-type daily subtotals."""
    return ops.type_subtotals(_period_clicks(spark, tables_dir))


def run_total_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily product metrics plus a total over the period per product."""
    return ops.total_row(_period_clicks(spark, tables_dir))


def run_two_way_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date-by-product cross-tab per type with All row, column and cell."""
    return ops.two_way_margins(_period_clicks(spark, tables_dir))


def run_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily clicks and spend per provider and type, with period totals."""
    return ops.daily_totals(_period_clicks(spark, tables_dir))


def run_unpivot_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled daily product metrics, one row per metric."""
    return ops.unpivot_metrics(ops.fill_missing(ops.daily_product_metrics(_period_clicks(spark, tables_dir))))


def run_align_on_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-loan and credit-card clicks per day, aligned, gaps as zero."""
    per_type = (
        _period_clicks(spark, tables_dir, ("click_id", "date", "product_type"))
        .where(F.col("product_type").isin("HomeLoan", "CreditCard"))
        .groupBy("date", "product_type")
        .agg(F.count(F.lit(1)).alias("clicks"))
        .checkpoint()  # both sides read these few rows, not the log again
    )
    home = per_type.where(F.col("product_type") == "HomeLoan").select("date", F.col("clicks").alias("home_loan_clicks"))
    card = per_type.where(F.col("product_type") == "CreditCard").select(
        "date", F.col("clicks").alias("credit_card_clicks")
    )
    return ops.align_on_date(home, card)


def run_affix_exclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views outside redirect pages (path prefix ``/gts``)."""
    views = read_table(spark, tables_dir, "click_log").where(F.col("source") == "ga")
    return ops.affix_exclusion(views, "page", "/gts")


def run_pageviews_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views of the last seven days per page and channel group."""
    import datetime as dt

    views = ops.page_views(read_table(spark, tables_dir, "click_log"), AS_OF - dt.timedelta(days=7), AS_OF)
    return ops.pageviews_by_channel(views)


def run_strip_query_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct page of the click log with its query string removed."""
    from siteledger.functions.text import strip_query_string

    pages = read_table(spark, tables_dir, "click_log").select("page").where(F.col("page").isNotNull()).distinct()
    return pages.select("page", strip_query_string("page").alias("stripped"))


def run_report_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period bounds and labels for every day of the click log as a run date."""
    from siteledger.functions.dates import report_periods

    days = read_table(spark, tables_dir, "click_log").select(F.col("date").alias("d")).where("d IS NOT NULL").distinct()
    return days.select("d", *report_periods(F.col("d")))


def run_all_provider_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-to-date clicks per type and provider, ranked within type."""
    return reports.all_provider_report(read_table(spark, tables_dir, "click_log"), MTD_START, AS_OF)


def run_provider_click_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-to-date cells of every spec-driven provider report."""
    return reports.provider_click_report(
        read_table(spark, tables_dir, "click_log"),
        read_table(spark, tables_dir, "report_specs"),
        MTD_START,
        AS_OF,
        MTD_LABEL,
    )


def run_report_column_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered column list of every provider report for the month to date."""
    return reports.report_column_order(run_provider_click_report(spark, tables_dir))


def run_pivot_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display grid of every provider report, one column per type, product and metric."""
    return reports.pivot_metrics(run_provider_click_report(spark, tables_dir))


def run_regex_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled and other bucket of each product of regex-level reports."""
    return reports.regex_buckets(read_table(spark, tables_dir, "click_log"), read_table(spark, tables_dir, "report_specs"))


def run_late_clicks_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that landed after their click day, per source and day."""
    return ops.late_clicks_by_day(read_table(spark, tables_dir, "click_log"))


def run_provider_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-to-date clicks, applications and conversion per type and provider."""
    return reports.provider_conversion(read_table(spark, tables_dir, "click_log"), MTD_START, AS_OF)


def run_page_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, clicks, applications and spend per month and content page, over the whole log."""
    return ops.page_earnings(read_table(spark, tables_dir, "click_log"), read_table(spark, tables_dir, "cms_pages"))


def run_closed_month_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and spend per provider and month, known at its closing and landed since."""
    return ops.closed_month_corrections(read_table(spark, tables_dir, "click_log"))
