"""What catalog edits did over time: the value each field held on any day, and
the clicks a product had before and after an edit.

Both read the whole change log. A field or product may account for a large
share of it, so rows are ordered within single days first and the days are
then linked through one row each: no task orders more than one field's day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteledger import settings
from siteledger.operators.changes import PRODUCT_KEY, committed_changes

FIELD_KEY = [*PRODUCT_KEY, "field_name"]

#: Days compared on either side of a change.
EFFECT_DAYS = 7


def with_neighbour(rows: DataFrame, keys: list[str], time: str, value: str, name: str, later: bool = False) -> DataFrame:
    """``rows`` with ``name``: a struct of the previous row's ``value`` within ``keys``, or the next row's if ``later``.

    NULL where there is no such row, unlike a neighbour whose value is NULL.
    ``time`` orders the rows and is unique within ``keys``, which hold no
    NULLs. Each day is ordered on its own; its outermost row stands for it
    when days are linked.
    """
    day = F.to_date(time)
    towards, outermost = (F.desc, F.min) if later else (F.asc, F.max)
    dated = rows.withColumn("_day", day)
    same_day = Window.partitionBy(*keys, "_day").orderBy(towards(time))
    ends = dated.groupBy(*keys, "_day").agg(outermost(F.struct(F.col(time).alias("t"), F.col(value).alias("v"))).alias("_end"))
    days = Window.partitionBy(*keys).orderBy(towards("_day"))
    other_day = ends.select(*keys, "_day", F.lag(F.struct(F.col("_end.v").alias("v"))).over(days).alias("_far"))
    near = dated.withColumn("_near", F.lag(F.struct(F.col(value).alias("v"))).over(same_day))
    return near.join(other_day, [*keys, "_day"]).select(*rows.columns, F.coalesce("_near", "_far").alias(name))


def catalog_field_history(changes: DataFrame) -> DataFrame:
    """One row per period in which a catalog field held one value.

    Periods of a field leave no gaps and never overlap; the last one has no
    end. Of several changes at one time the one that arrived last counts, and
    a change to the value already held starts no new period. Order is by the
    time of the change, so rows that arrive late fall into place.
    """
    committed = committed_changes(changes).select(*FIELD_KEY, "change_id", "updated_at", "field_value")
    saves = Window.partitionBy(*FIELD_KEY, F.to_date("updated_at")).orderBy("updated_at", "change_id")
    last = committed.withColumn("_next", F.lead("updated_at").over(saves)).where(~F.col("_next").eqNullSafe(F.col("updated_at")))
    valued = with_neighbour(last.drop("_next", "change_id"), FIELD_KEY, "updated_at", "field_value", "before")
    begun = valued.where(F.col("before").isNull() | ~F.col("before.v").eqNullSafe(F.col("field_value"))).drop("before")
    periods = with_neighbour(begun, FIELD_KEY, "updated_at", "updated_at", "after", later=True)
    return periods.select(
        *FIELD_KEY, F.col("updated_at").alias("valid_from"), F.col("after.v").alias("valid_to"), F.col("field_value").alias("value")
    )


def field_values_at(history: DataFrame, day: dt.datetime) -> DataFrame:
    """The value every field held at ``day``, of a :func:`catalog_field_history`."""
    at = F.lit(day).cast("timestamp_ntz")
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(held).select(*FIELD_KEY, "value")


def change_click_effect(changes: DataFrame, clicks: DataFrame, days: int = EFFECT_DAYS) -> DataFrame:
    """Clicks on a product in the ``days`` before and after each day on which one of its fields changed.

    Clicks are summed per product and day first. A change then reads sums over
    the days around it within its product's days, so a popular product's clicks
    never meet its changes one by one. The day of the change counts for neither
    side; ``complete`` tells whether the log covers both.
    """
    edits = committed_changes(changes).select(*FIELD_KEY, F.to_date("updated_at").alias("change_date")).distinct()
    log = clicks.where(F.col("source") == settings.CLICK_SOURCE)
    edited = edits.select(*PRODUCT_KEY).distinct()
    daily = log.select("click_id", *PRODUCT_KEY, "date").join(edited, PRODUCT_KEY, "left_semi").distinct()
    daily = daily.groupBy(*PRODUCT_KEY, "date").agg(F.count(F.lit(1)).alias("clicks"))
    marks = edits.select(*PRODUCT_KEY, F.col("change_date").alias("date"), F.lit(0).cast("bigint").alias("clicks")).distinct()
    line = daily.unionByName(marks).groupBy(*PRODUCT_KEY, "date").agg(F.sum("clicks").alias("clicks"))
    around = Window.partitionBy(*PRODUCT_KEY).orderBy(F.unix_date("date"))
    sums = line.select(
        *PRODUCT_KEY,
        F.col("date").alias("change_date"),
        F.sum("clicks").over(around.rangeBetween(-days, -1)).alias("_before"),
        F.sum("clicks").over(around.rangeBetween(1, days)).alias("_after"),
    )
    covered = log.agg(F.struct(F.min("date").alias("first"), F.max("date").alias("last"))).scalar()
    whole = (F.date_sub("change_date", days) >= covered["first"]) & (F.date_add("change_date", days) <= covered["last"])
    return edits.join(sums, [*PRODUCT_KEY, "change_date"]).select(
        *FIELD_KEY,
        "change_date",
        F.coalesce("_before", F.lit(0)).cast("bigint").alias("clicks_before"),
        F.coalesce("_after", F.lit(0)).cast("bigint").alias("clicks_after"),
        F.coalesce(whole, F.lit(False)).alias("complete"),
    )
