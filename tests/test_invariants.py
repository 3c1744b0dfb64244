"""Invariants of the reports on the regular tables: totals equal the sum of
their cells, regex buckets add up to their type, and results do not depend
on the number of shuffle partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from siteledger.operators.clicks import period_filter, unique_clicks
from siteledger.runs.clicks import run_provider_click_report, run_total_row, run_type_subtotals
from siteledger.runs.listings import run_page_listings, run_sort_listings
from siteledger.runs.schedule import AS_OF, MTD_START
from siteledger.sources.tables import read_table
from tests.conftest import tables_dir


def test_report_totals_equal_their_cells(spark):
    cells = run_provider_click_report(spark, tables_dir("sf0.01"))
    days = cells.where(~F.col("is_total")).groupBy("report_id", "col_pos").agg(F.sum("value").alias("s"))
    totals = cells.where("is_total").select("report_id", "col_pos", F.col("value").alias("t"))
    joined = days.join(totals, ["report_id", "col_pos"], "full")
    assert joined.where(F.col("s").isNull() | F.col("t").isNull() | (F.col("s") != F.col("t"))).count() == 0


def test_regex_buckets_add_up_to_their_type(spark):
    path = tables_dir("sf0.01")
    cells = run_provider_click_report(spark, path).where("is_total AND metric = 'Clicks'")
    specs = read_table(spark, path, "report_specs").where("level = 'regex'").collect()
    clicks = unique_clicks(
        period_filter(read_table(spark, path, "click_log"), MTD_START, AS_OF).select("click_id", "provider_name", "product_type")
    )
    for spec in specs:
        buckets = cells.where(
            (F.col("report_id") == spec["report_id"]) & F.col("product_type").isin(spec["label"], spec["other_label"])
        ).agg(F.sum("value")).first()[0] or 0
        typed = clicks.where(
            (F.lower("provider_name") == spec["provider"].lower()) & (F.col("product_type") == spec["product_type"])
        ).count()
        assert buckets == typed


def test_subtotals_equal_their_products(spark):
    rows = run_type_subtotals(spark, tables_dir("sf0.01"))
    keys = ["provider", "date", "product_type"]
    products = rows.where(~F.col("is_subtotal")).groupBy(*keys).agg(F.sum("clicks").alias("c"), F.sum("spend").alias("s"))
    subs = rows.where("is_subtotal").select(*keys, F.col("clicks").alias("c2"), F.col("spend").alias("s2"))
    cond = [products[k].eqNullSafe(subs[k]) for k in keys]
    joined = products.join(subs, cond, "full")
    assert joined.where(~(F.col("c") == F.col("c2")) | ~(F.col("s") == F.col("s2")) | F.col("c").isNull() | F.col("c2").isNull()).count() == 0
    totals = run_total_row(spark, tables_dir("sf0.01"))
    assert totals.where("is_total").agg(F.sum("clicks")).first()[0] == totals.where("NOT is_total").agg(F.sum("clicks")).first()[0]


def test_results_do_not_depend_on_partition_count(spark):
    path = tables_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(
                (
                    sorted(map(repr, run_provider_click_report(spark, path).collect())),
                    sorted(map(repr, run_page_listings(spark, path).collect())),
                    sorted(map(repr, run_sort_listings(spark, path).collect())),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
