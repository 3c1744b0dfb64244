"""Jobs that stop, restart or meet changed surroundings (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from siteledger.plans.change_impact import worklist_by_author
from siteledger.sources import click_lake
from siteledger.sources.tables import SCHEMAS
from siteledger.streaming.change_stream import change_log_stream

RUN = dt.datetime(2026, 6, 20, 9)
WM = dt.datetime(2026, 6, 1)


def changes(spark, *rows):
    """Saves of product 10 as (change id, field, time)."""
    made = [(i, "HomeLoan", 10, field, "--- '1'\n", None, "updated", None, at, at) for i, field, at in rows]
    return spark.createDataFrame(made, SCHEMAS["field_changes"])


@pytest.fixture()
def catalog(spark):
    return spark.createDataFrame([("HomeLoan", 10, "Saver", 1, "Acme", 5, "Fixed")], SCHEMAS["product_master"])


def clicks(spark, *rows):
    """Provider clicks as (id, day)."""
    made = [
        (i, d, dt.datetime.combine(d, dt.time(9)), dt.datetime.combine(d, dt.time(10)), "gts", "Acme", "HomeLoan", 10)
        + ("Saver", 0, None, "/p", None)
        for i, d in rows
    ]
    return spark.createDataFrame(made, SCHEMAS["click_log"])


def test_stream_without_files_fails(spark, scratch):
    with pytest.raises(Exception, match="(?i)exist|no change log"):
        change_log_stream(spark, f"{scratch}/nothing")


def test_landing_that_stops_early_loses_nothing(spark, scratch):
    path, day = f"{scratch}/lake", dt.date(2026, 5, 1)
    click_lake.land_clicks(clicks(spark, (1, day), (2, dt.date(2026, 5, 2))), path)
    # Half a landing: rows of a version that was never recorded.
    half = clicks(spark, (9, day)).withColumn("version", F.lit(2))
    half.write.mode("append").partitionBy("version", "date").parquet(f"{path}/clicks")
    assert sorted(r["click_id"] for r in click_lake.read_clicks(spark, path).collect()) == [1, 2]
    click_lake.land_clicks(clicks(spark, (1, day), (3, day)), path)
    assert sorted(r["click_id"] for r in click_lake.read_clicks(spark, path).collect()) == [1, 2, 3]


def test_landed_reads_prune_days(spark, scratch):
    click_lake.land_clicks(clicks(spark, (1, dt.date(2026, 5, 1))), scratch)
    one_day = click_lake.read_clicks(spark, scratch).where(F.col("date") == dt.date(2026, 5, 1))
    plan = one_day._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
