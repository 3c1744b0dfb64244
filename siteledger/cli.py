"""Command line for the scheduled jobs.

    python -m siteledger.cli click-reports  --tables DIR --out DIR --as-of 2026-06-20 --run-time 2026-06-20T09:00 [--landed-clicks DIR]
    python -m siteledger.cli page-listings  --tables DIR --out DIR --as-of 2026-06-20 --run-time 2026-06-20T09:00
    python -m siteledger.cli change-impact  --tables DIR --out DIR --run-time 2026-06-20T09:00 --initial-watermark 2026-06-01T00:00
    python -m siteledger.cli flatten-quotes --tables DIR --out DIR --run-time 2026-06-20T09:00

``--tables`` is a folder of the site's Parquet tables; ``--out`` is the
folder the job publishes to (the change job reads the listings snapshot
that ``page-listings`` wrote there). The job's manifest or summary is
printed as JSON lines.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from siteledger.plans import jobs, schemas
from siteledger.session import build_session
from siteledger.sources.click_lake import read_clicks
from siteledger.sources.csv_snapshot import read_csv_snapshot
from siteledger.sources.tables import SCHEMAS, Tables


def _args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="siteledger")
    p.add_argument("job", choices=["click-reports", "page-listings", "change-impact", "flatten-quotes"])
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--as-of", type=dt.date.fromisoformat)
    p.add_argument("--run-time", type=dt.datetime.fromisoformat, required=True)
    p.add_argument("--initial-watermark", type=dt.datetime.fromisoformat)
    p.add_argument("--lookback-days", type=int, help="change job: also report late changes this many days back")
    p.add_argument("--landed-clicks", help="date-partitioned click table to read instead of click_log")
    p.add_argument("--master")
    return p.parse_args(argv)


def main(argv=None) -> None:
    a = _args(argv)
    spark = build_session(master=a.master)
    t = Tables(spark, a.tables)
    out = a.out.rstrip("/")
    if a.job == "click-reports":
        clicks = read_clicks(spark, a.landed_clicks) if a.landed_clicks else t.click_log
        result = jobs.click_report_job(
            spark,
            clicks,
            t.report_specs,
            a.as_of,
            a.run_time,
            f"{out}/click_reports",
            f"{out}/all_providers",
            clicks_unique=bool(a.landed_clicks),
        )
    elif a.job == "page-listings":
        tables = {name: getattr(t, name) for name in SCHEMAS if name.startswith("cms_") or name == "product_master"}
        result = jobs.page_listings_job(spark, tables, a.as_of, a.run_time, f"{out}/listings", f"{out}/snapshots")
    elif a.job == "change-impact":
        snapshot = read_csv_snapshot(spark, f"{out}/snapshots/latest", schemas.LISTINGS, with_index=True).drop("_c0")
        result = jobs.change_impact_job(
            spark, t.field_changes, t.product_master, snapshot, a.run_time,
            f"{out}/worklist", f"{out}/details", a.initial_watermark,
            dt.timedelta(days=a.lookback_days) if a.lookback_days else None,
        )
    else:
        result = jobs.quote_flatten_job(spark, t.quote_responses, a.run_time, f"{out}/quotes").groupBy("shape").count()
    for line in result.toJSON().collect():
        print(json.dumps(json.loads(line)))


if __name__ == "__main__":
    main()
