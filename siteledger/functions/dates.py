"""Date and time rules: report periods, page freshness, time formats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteledger import settings
from siteledger.functions._cols import as_col


#: English month names, January first, as report period labels spell them.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def period_label(day: dt.date) -> str:
    """English month name and year of ``day``, such as ``'March 2026'``,
    whatever the locale of the process."""
    return f"{MONTH_NAMES[day.month - 1]} {day.year}"


def zoneless(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly the wall time of ``value``.

    Built from text, so neither the Python process's zone nor the session
    zone can shift it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _date(value) -> Column:
    if isinstance(value, (dt.date, str)):
        return F.lit(value).cast("date")
    return as_col(value)


def month_start(day) -> Column:
    """First day of the month of ``day``."""
    return F.trunc(_date(day), "month")


def prior_month_start(day) -> Column:
    """First day of the month before the month of ``day``."""
    return F.add_months(month_start(day), -1)


def month_label(day) -> Column:
    """English month name and year, such as ``'March 2026'``."""
    return F.date_format(_date(day), "MMMM yyyy")


def report_periods(run_date) -> list[Column]:
    """Period columns of a run date, in the order reports use them.

    Month to date is ``[first of month, run date)``, so the run on the 1st has
    an empty period; the prior month is the whole month before. ``back_7`` and
    ``back_40`` are the look-back dates of the page-view and change reports.
    """
    d = _date(run_date)
    return [
        month_start(d).alias("mtd_start"),
        d.alias("mtd_end"),
        (month_start(d) == d).alias("mtd_empty"),
        prior_month_start(d).alias("prior_start"),
        month_start(d).alias("prior_end"),
        month_label(d).alias("mtd_label"),
        month_label(prior_month_start(d)).alias("prior_label"),
        F.date_sub(d, 7).alias("back_7"),
        F.date_sub(d, 40).alias("back_40"),
    ]


def recency_score(
    page_updated_at,
    path,
    as_of,
    fresh_days: int = settings.FRESH_DAYS,
    best_prefix: str = settings.BEST_PAGE_PREFIX,
) -> Column:
    """Freshness score of a page: 3 when fresh, else 1.

    A page is fresh when it was never updated, when fewer than ``fresh_days``
    calendar days lie between the day of its update and ``as_of`` (an update
    after ``as_of`` counts as fresh), or when its path starts with the
    best-of prefix in any case.
    """
    updated = as_col(page_updated_at)
    fresh = (
        updated.isNull()
        | (F.datediff(_date(as_of), F.to_date(updated)) < fresh_days)
        | F.lower(as_col(path)).startswith(best_prefix.lower())
    )
    return F.when(fresh, F.lit(settings.FRESH_SCORE)).otherwise(F.lit(settings.STALE_SCORE))


def _text(ts) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` and any fraction; unlike date formats, a cast never
    moves a zone-less time through the session's zone."""
    return as_col(ts).cast("timestamp_ntz").cast("string")


def day_text(ts) -> Column:
    """``yyyy-MM-dd`` text of a timestamp."""
    return F.substring(_text(ts), 1, 10)


def minute_text(ts) -> Column:
    """``yyyy-MM-dd HH:mm`` text of a timestamp; empty text when NULL."""
    return F.coalesce(F.substring(_text(ts), 1, 16), F.lit(""))


def second_text(ts) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp."""
    return F.substring(_text(ts), 1, 19)


def parse_second_text(text) -> Column:
    """Zone-less timestamp from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.to_timestamp_ntz(as_col(text), F.lit("yyyy-MM-dd HH:mm:ss"))


def local_run_stamp(instant_utc, zone: str) -> Column:
    """File-name stamp ``yyyyMMdd_HHmm`` of a UTC instant's wall time in ``zone``.

    ``instant_utc`` is a zone-less timestamp read as UTC; daylight saving of
    the zone is applied by Spark's time-zone rules.
    """
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), as_col(instant_utc))
    return F.translate(F.substring(_text(local), 1, 16), " -:", "_")
