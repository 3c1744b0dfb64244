"""Stored click sums, the totals stream and the report refresh, delivery by delivery."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from siteledger.operators.clicks import daily_product_metrics, unique_clicks
from siteledger.plans.click_reports import CLICK_COLUMNS
from siteledger.sources import click_sums
from siteledger.sources.tables import read_table
from siteledger.streaming.click_totals import read_totals, start_click_totals
from tests.conftest import tables_dir


def rows(df):
    return Counter(map(tuple, df.collect()))


def clicks_of(log):
    return unique_clicks(log.where("source = 'gts'").select(*CLICK_COLUMNS))


def test_totals_do_not_depend_on_batches_or_restarts(spark, scratch):
    """Seven files in an order that scatters days and copies of a click, read over two starts of the stream."""
    log = read_table(spark, tables_dir("sf0.001"), "click_log")
    log = log.union(log.where("click_id % 5 = 0"))
    dealt = log.withColumn("part", F.pmod(F.xxhash64("click_id", F.rand(3)), F.lit(7))).checkpoint()
    paths = [f"{scratch}/{x}" for x in ("log", "sums", "totals", "checkpoint")]
    for part in range(7):
        dealt.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(paths[0])
        if part in (3, 6):
            start_click_totals(spark, *paths, max_files_per_trigger=2).awaitTermination()
    assert rows(read_totals(spark, paths[2])) == rows(daily_product_metrics(clicks_of(log)))


def test_a_delivery_without_clicks_changes_nothing(spark, scratch):
    log = read_table(spark, tables_dir("sf0.001"), "click_log")
    assert click_sums.add_delivery(log.where("source = 'ga'"), scratch, "views") == []
    assert click_sums.read_sums(spark, scratch).count() == 0
