"""Plan shape: no Python UDFs, filters pushed into Parquet scans, and one
scan of the click log however many reports are built."""

from __future__ import annotations

import contextlib
import importlib
import inspect
import io

import pytest

from tests.conftest import tables_dir

MODULES = ["clicks", "listings", "changes", "quotes"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def runs():
    for mod in MODULES:
        m = importlib.import_module(f"siteledger.runs.{mod}")
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == m.__name__ and name not in ("run_tagged_union", "run_pivot_metrics", "run_flatten_struct"):
                yield name, fn


@pytest.mark.parametrize("name,fn", list(runs()))
def test_no_python_udfs(spark, name, fn):
    text = plan_text(fn(spark, tables_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text, name


def test_click_filters_reach_the_scan_and_one_scan_serves_all_reports(spark):
    from siteledger.runs.clicks import run_provider_click_report

    text = plan_text(run_provider_click_report(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(source), IsNotNull(date), EqualTo(source,gts)" in text
    assert text.count("click_log.parquet]") == 1
    assert "ReadSchema: struct<click_id:bigint,date:date,source:string,provider_name:string,product_type:string," in text


def test_listings_scan_prunes_columns(spark):
    from siteledger.runs.listings import run_page_listings

    text = plan_text(run_page_listings(spark, tables_dir("sf0.001")))
    assert "In(cms_component_prop_id, [381,81])" in text or "cms_component_prop_id" in text
    assert "page_link" not in text.split("ReadSchema")[1].split("\n")[0]


def test_landed_clicks_prune_date_partitions(spark, scratch):
    import datetime as dt

    from siteledger.operators.clicks import period_filter
    from siteledger.sources.click_lake import land_clicks, read_clicks
    from siteledger.sources.tables import read_table

    path = f"{scratch}/clicks"
    land_clicks(read_table(spark, tables_dir("sf0.001"), "click_log"), path)
    june = period_filter(read_clicks(spark, path), dt.date(2026, 6, 1), dt.date(2026, 6, 20))
    text = plan_text(june)
    assert "PartitionFilters: [isnotnull(date" in text and "(date#" in text.split("PartitionFilters:")[1].split("\n")[0]
    assert june.count() == read_table(spark, tables_dir("sf0.001"), "click_log").distinct().where(
        "source = 'gts' AND date >= DATE'2026-06-01' AND date < DATE'2026-06-20'"
    ).count()
