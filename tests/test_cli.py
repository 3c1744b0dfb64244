"""The command line runs the jobs end to end on the smallest tables."""

from __future__ import annotations

import json

from siteledger import cli
from tests.conftest import tables_dir


def test_listings_then_change_runs(spark, scratch, capsys):
    common = ["--tables", tables_dir("sf0.001"), "--out", scratch, "--run-time", "2026-06-20T09:00"]
    cli.main(["page-listings", *common, "--as-of", "2026-06-20"])
    manifest = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert manifest and all({"product_type", "row_count", "refreshed_at"} <= set(m) for m in manifest)
    change = ["change-impact", *common, "--initial-watermark", "2026-06-01T00:00"]
    cli.main(change)
    first = json.loads(capsys.readouterr().out.strip())
    cli.main(change)
    second = json.loads(capsys.readouterr().out.strip())
    assert first["pages"] >= 0 and second == {**second, "pages": 0, "changes": 0, "notify": False}


def test_click_reports_from_a_landed_table(spark, scratch, capsys):
    from siteledger.sources.click_lake import land_clicks
    from siteledger.sources.tables import read_table

    land_clicks(read_table(spark, tables_dir("sf0.001"), "click_log"), f"{scratch}/lake")
    args = ["click-reports", "--tables", tables_dir("sf0.001"), "--out", f"{scratch}/out", "--as-of", "2026-06-20",
            "--run-time", "2026-06-20T09:00", "--landed-clicks", f"{scratch}/lake"]
    cli.main(args)
    manifest = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert {m["period"] for m in manifest} == {"June 2026", "May 2026"}
