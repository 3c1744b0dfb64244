"""Daily click sums kept up to date as clicks land.

Reports need sums per product and day, not clicks. Each delivery adds its own
partial sums, and the sums of a day are those of all deliveries together, so
neither a late click nor a repeated one makes anything be counted anew:

* ``seen`` holds the ids of counted clicks by delivery, sorted by day. A
  delivery's clicks are checked against the days it touches only.
* ``sums`` holds each delivery's partial sums per product and day.

Both are written under the delivery's name. A delivery that is applied again,
whole or after a stop halfway, replaces what it wrote before; one that arrives
under another name finds its clicks seen and adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger import settings
from siteledger.operators.clicks import unique_clicks
from siteledger.plans.click_reports import CLICK_COLUMNS, DAILY_SUM_KEYS, daily_sums
from siteledger.session import shared_folder
from siteledger.sources.report_store import append_batch, read_batches
from siteledger.sources.schema_text import struct

SEEN = struct("date date, click_id bigint")
SUMS = struct(
    "provider_name string, product_type string, product_name string, date date, clicks bigint, apps bigint, spend decimal(28,2)"
)


def add_delivery(delivery: DataFrame, path: str, name: str) -> list[dt.date]:
    """Count the provider clicks of ``delivery`` that no other delivery had; returns the days they fall on.

    Copies of a click share its day, so ids are looked up among the days of
    this delivery: a list as long as its clicks were late, at most.
    """
    spark = delivery.sparkSession
    shared_folder(spark)
    clicks = unique_clicks(delivery.where(F.col("source") == settings.CLICK_SOURCE).select(*CLICK_COLUMNS))
    days = [r[0] for r in clicks.select("date").distinct().collect()]
    earlier = read_batches(spark, f"{path}/seen", SEEN).where(F.col("date").isin(days) & (F.col("batch_id") != name))
    fresh = clicks.join(earlier.select("date", "click_id"), ["date", "click_id"], "left_anti").checkpoint()
    sums = daily_sums(fresh).withColumns({"apps": F.col("apps").cast("bigint"), "spend": F.col("spend").cast("decimal(28,2)")})
    append_batch(sums.select(*SUMS.fieldNames()), f"{path}/sums", name, order_cols=("date",))
    append_batch(fresh.select("date", "click_id"), f"{path}/seen", name, order_cols=("date", "click_id"))
    return sorted(days)


def read_sums(
    spark: SparkSession, path: str, days: list[dt.date] | None = None, between: tuple[dt.date, dt.date] | None = None
) -> DataFrame:
    """Sums per provider, type, product name and day over all deliveries, of all days, of ``days`` or of those ``between`` two."""
    parts = read_batches(spark, f"{path}/sums", SUMS)
    if days is not None:
        parts = parts.where(F.col("date").isin(days))
    if between is not None:
        parts = parts.where(F.col("date").between(*map(F.lit, between)))
    return parts.groupBy(*DAILY_SUM_KEYS).agg(
        F.sum("clicks").alias("clicks"), F.sum("apps").alias("apps"), F.sum("spend").cast("decimal(28,2)").alias("spend")
    )
