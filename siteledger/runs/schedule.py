"""Parameters of the scheduled run that the ``run_*`` functions use.

The run date sits inside the period covered by the source tables, and the
change watermark is the start of the run's month.
"""

from __future__ import annotations

import datetime as dt

from siteledger.functions.dates import period_label

#: Run date of the click, listing and change reports.
AS_OF = dt.date(2026, 6, 20)

#: Wall-clock time the jobs start on the run date (zone-less local time).
RUN_TIME = dt.datetime(2026, 6, 20, 9, 0, 0)

#: Initial change watermark: changes after this instant are reported.
WATERMARK = dt.datetime(2026, 6, 1, 0, 0, 0)

#: Month to date and the month before it.
MTD_START = AS_OF.replace(day=1)
MTD_LABEL = period_label(MTD_START)
PRIOR_START = (MTD_START - dt.timedelta(days=1)).replace(day=1)
PRIOR_LABEL = period_label(PRIOR_START)

#: Product type denied from the catalog rows of configured types.
DENIED_TYPE = "Electricity"

#: Time zone of the site's offices, used for file-name stamps.
LOCAL_ZONE = "Australia/Sydney"

#: Look-back of legacy monetised-product link versions, in days.
LINK_LOOKBACK_DAYS = 40
