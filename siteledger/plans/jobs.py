"""The scheduled jobs: each reads its inputs, builds its reports in one plan
and publishes them to partitioned tables under paths it is given.

* :func:`click_report_job` (daily): provider click reports for this month,
  and last month for reports not yet started this month;
* :func:`click_report_refresh_job` (per delivery of clicks): the reports of
  every month that late or new clicks fall in;
* :func:`page_listings_job` (nightly): the listings inventory and the CSV
  snapshot the change job reads;
* :func:`change_impact_job` (incremental): worklist and details appended
  for changes since the last run;
* :func:`quote_flatten_job` (batch): quote responses as flat tables, with
  malformed ones set aside.

Every job is safe to rerun: partitions are replaced, appended batches carry
an id derived from their input, and nothing is deleted outside Spark's own
partition overwrite.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger import settings
from siteledger.functions.dates import period_label
from siteledger.operators.changes import PRODUCT_KEY, changed_fields, monetised_products
from siteledger.operators.clicks import period_filter, unique_clicks
from siteledger.plans import schemas
from siteledger.plans.change_impact import (
    DETAIL_LATEST,
    DETAIL_ORDER,
    changed_listings,
    detail_rows,
    enriched_changes,
    monetised_changes,
    monetised_details,
    monetised_worklist,
    run_summary,
    unreported,
    with_changed_fields,
    worklist_layout,
)
from siteledger.plans.click_reports import (
    CLICK_COLUMNS,
    all_provider_report,
    cells_of_sums,
    configured_clicks,
    report_cells,
    validate_specs,
)
from siteledger.plans.listings import listed_types, listing_order, page_listings, recent_matched_rows
from siteledger.plans.quotes import (
    envelope_benefits,
    explode_records,
    flatten_quotes,
    malformed,
    parse_responses,
    quote_records,
    records_at_path,
)
from siteledger.session import shared_folder
from siteledger.sources.click_sums import add_delivery, read_sums
from siteledger.sources.csv_snapshot import snapshot_frame, write_csv_snapshot, write_snapshot_frame
from siteledger.sources.report_store import (
    append_batch,
    overwrite_partitions,
    read_batches,
    read_manifest,
    read_partitions,
)
from siteledger.streaming.incremental import batch_id_for, watermark_value

REPORT_KEYS = ["report_id", "period"]


def file_stamp(local_time: dt.datetime) -> str:
    """``yyyyMMdd_HHmm`` stamp of a local wall time, used in file names."""
    return local_time.strftime("%Y%m%d_%H%M")


def month_rollover(specs: DataFrame, manifest: DataFrame, as_of: dt.date) -> DataFrame:
    """Periods a run must rebuild, as ``(report_id, period)`` rows.

    Always the month to date; also the prior month for every report with no
    current-month partition yet, so the last days of a month are reported
    once the month has turned.
    """
    current, prior = _labels(as_of)
    reports = specs.select("report_id").distinct()
    started = manifest.where(F.col("period") == current).select("report_id")
    return reports.withColumn("period", F.lit(current)).unionByName(
        reports.join(started, "report_id", "left_anti").withColumn("period", F.lit(prior))
    )


def _labels(as_of: dt.date) -> tuple[str, str]:
    start = as_of.replace(day=1)
    prior = (start - dt.timedelta(days=1)).replace(day=1)
    return period_label(start), period_label(prior)


def click_report_job(
    spark: SparkSession,
    clicks: DataFrame,
    specs: DataFrame,
    as_of: dt.date,
    run_time: dt.datetime,
    table_path: str,
    all_provider_path: str | None = None,
    clicks_unique: bool = False,
) -> DataFrame:
    """Rebuild the provider click reports due on ``as_of``; returns the manifest.

    One scan of the click log covers both periods; each ``(report_id,
    period)`` partition is replaced, and a report without clicks leaves an
    empty partition with a zero-count manifest entry. With
    ``clicks_unique`` (a landed click table, see ``sources.click_lake``) the
    de-duplicating shuffle is skipped.
    """
    validate_specs(specs)
    current, prior = _labels(as_of)
    mtd_start = as_of.replace(day=1)
    prior_start = (mtd_start - dt.timedelta(days=1)).replace(day=1)
    manifest = read_manifest(spark, table_path, schemas.REPORT_CELLS, REPORT_KEYS)
    shared_folder(spark)
    periods = month_rollover(specs, manifest, as_of).checkpoint()
    labels = {r["period"] for r in periods.select("period").distinct().collect()}
    start = prior_start if prior in labels else mtd_start
    tagged = configured_clicks(period_filter(clicks, start, as_of), specs).select(*CLICK_COLUMNS)
    if not clicks_unique:
        tagged = unique_clicks(tagged)
    tagged = tagged.withColumn(
        "period", F.when(F.col("date") >= F.lit(mtd_start), F.lit(current)).otherwise(F.lit(prior))
    )
    cells = report_cells(tagged, specs.join(periods, "report_id"))
    overwrite_partitions(cells, table_path, REPORT_KEYS, periods, run_time)
    if all_provider_path is not None:
        all_provider_job(spark, clicks, as_of, run_time, all_provider_path, clicks_unique)
    return read_manifest(spark, table_path, schemas.REPORT_CELLS, REPORT_KEYS)


def click_report_refresh_job(
    spark: SparkSession,
    delivery: DataFrame,
    name: str,
    specs: DataFrame,
    run_time: dt.datetime,
    sums_path: str,
    table_path: str,
) -> DataFrame:
    """Bring every month's provider click reports up to date with a delivery of clicks; returns the manifest.

    ``name`` identifies the delivery, so that applying it again changes
    nothing. Its clicks are added to the stored daily sums, and only reports
    and months that it brought clicks for are rebuilt, from those sums. A run
    that was stopped halfway is put right by applying the delivery again.
    """
    validate_specs(specs)
    days = add_delivery(delivery, sums_path, name)
    months = sorted({day.replace(day=1) for day in days})
    starts = spark.createDataFrame([(m, period_label(m)) for m in months], "month date, period string")
    log = delivery.where(F.col("source") == settings.CLICK_SOURCE).select(F.trunc("date", "month").alias("month"), "provider_name", "product_type")
    touched = log.distinct().join(starts, "month").alias("t").join(
        specs.select("report_id", "provider", F.col("product_type").alias("spec_type")).alias("s"),
        (F.lower("t.provider_name") == F.lower("s.provider")) & (F.col("t.product_type") == F.col("s.spec_type")),
    )
    shared_folder(spark)
    due = touched.select("report_id", "period").distinct().checkpoint()
    first = months[0] if months else run_time.date()
    last = (months[-1] if months else first) + dt.timedelta(days=31)
    sums = read_sums(spark, sums_path, between=(first, last)).withColumn("month", F.trunc("date", "month")).join(starts, "month")
    overwrite_partitions(cells_of_sums(sums, specs.join(due, "report_id")), table_path, REPORT_KEYS, due, run_time)
    return read_manifest(spark, table_path, schemas.REPORT_CELLS, REPORT_KEYS)


def all_provider_job(
    spark: SparkSession,
    clicks: DataFrame,
    as_of: dt.date,
    run_time: dt.datetime,
    table_path: str,
    clicks_unique: bool = False,
) -> DataFrame:
    """Rebuild the all-provider report of ``as_of``'s month; returns the manifest.

    The first run of a month (no partition for it yet, not even an empty one)
    rebuilds the prior month too, so its last day is counted.
    """
    current, prior = _labels(as_of)
    start = as_of.replace(day=1)
    periods = {current: (start, as_of)}
    manifest = read_manifest(spark, table_path, schemas.ALL_PROVIDER, ["period"])
    if manifest.where(F.col("period") == current).isEmpty():
        periods[prior] = ((start - dt.timedelta(days=1)).replace(day=1), start)
    reports = [
        all_provider_report(clicks, since, until, clicks_unique).withColumn("period", F.lit(label))
        for label, (since, until) in periods.items()
    ]
    overwrite_partitions(
        reduce(DataFrame.unionByName, reports).select(*schemas.ALL_PROVIDER.fieldNames()),
        table_path,
        ["period"],
        spark.createDataFrame([(label,) for label in periods], "period string"),
        run_time,
    )
    return read_manifest(spark, table_path, schemas.ALL_PROVIDER, ["period"])


def page_listings_job(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    as_of: dt.date,
    run_time: dt.datetime,
    listings_path: str,
    snapshot_dir: str,
) -> DataFrame:
    """Publish the listings inventory by product type and its CSV snapshots.

    ``tables`` maps source table names to DataFrames. Every covered type's
    partition is replaced (empty when the type has no listings or left the
    catalog). The
    ``latest`` snapshot the change job reads is replaced, and a copy named
    by the run's stamp is kept. Returns the manifest of the partitions.
    """
    listings = page_listings(
        tables["cms_entities"],
        tables["cms_pages"],
        tables["cms_components"],
        tables["cms_authors_pages"],
        tables["cms_authors"],
        tables["cms_users"],
        tables["cms_templates"],
        tables["product_master"],
        as_of,
    )
    # Types that left the catalog since an earlier run are emptied as well.
    earlier = read_manifest(spark, listings_path, schemas.LISTINGS, ["product_type"]).select("product_type")
    expected = listed_types(tables["product_master"]).select("product_type").union(earlier).distinct()
    overwrite_partitions(listings, listings_path, ["product_type"], expected, run_time)
    published = read_partitions(spark, listings_path, schemas.LISTINGS)
    # Index once, write twice: the latest snapshot and the stamped copy hold
    # the same rows with the same row numbers.
    frame = snapshot_frame(published, with_index=True, order_by=listing_order()).checkpoint()
    write_snapshot_frame(frame, f"{snapshot_dir}/latest")
    write_snapshot_frame(frame, f"{snapshot_dir}/{file_stamp(run_time)}")
    return read_manifest(spark, listings_path, schemas.LISTINGS, ["product_type"])


def change_impact_job(
    spark: SparkSession,
    changes: DataFrame,
    catalog: DataFrame,
    listings: DataFrame,
    run_time: dt.datetime,
    worklist_path: str,
    details_path: str,
    initial_watermark: dt.datetime,
    lookback: dt.timedelta | None = None,
) -> DataFrame:
    """Append the worklist and details for changes since the last run.

    The watermark is read from the details table before anything is written;
    both outputs go to the batch named after it, worklist first, details
    last. A run stopped between the writes restarts from the same watermark
    and replaces its own worklist batch. Changes at or before the watermark
    are not seen unless ``lookback`` is given: then changes after
    ``watermark - lookback`` are read and those already written (in earlier
    batches) are dropped, so late arrivals are reported once. Returns the
    run summary.
    """
    watermark = watermark_value(spark, details_path, initial_watermark)
    batch = batch_id_for(watermark)
    shared_folder(spark)
    since = watermark - lookback if lookback else watermark
    enriched = enriched_changes(changes, catalog, since)
    if lookback:
        written = read_batches(spark, details_path, schemas.DETAILS).where(
            (F.col("updated_at") >= F.lit(since.date())) & (F.col("batch_id") != batch)
        )
        enriched = unreported(enriched, written)
    enriched = enriched.checkpoint()
    rows = changed_listings(enriched, listings).checkpoint()
    fields = changed_fields(enriched).checkpoint()
    append_batch(worklist_layout(with_changed_fields(rows, fields), run_time), worklist_path, batch, stable=True)
    details = detail_rows(enriched, rows.select(*PRODUCT_KEY), run_time)
    append_batch(details, details_path, batch, order_cols=DETAIL_ORDER, latest=DETAIL_LATEST)
    worklist_out = read_batches(spark, worklist_path, schemas.WORKLIST).where(F.col("batch_id") == batch)
    details_out = read_batches(spark, details_path, schemas.DETAILS).where(F.col("batch_id") == batch)
    return run_summary(worklist_out, details_out, run_time)


def monetised_change_job(
    spark: SparkSession,
    changes: DataFrame,
    catalog: DataFrame,
    links: DataFrame,
    link_versions: DataFrame,
    listings: DataFrame,
    run_time: dt.datetime,
    worklist_path: str,
    details_path: str,
    initial_watermark: dt.datetime,
    link_lookback: dt.timedelta = dt.timedelta(days=40),
    denied_types: tuple[str, ...] = ("Electricity",),
) -> DataFrame:
    """Append the worklist and details of monetised products changed since the last run.

    A product counts as monetised by its current links and by link versions
    saved since ``link_lookback`` before the watermark. Restarts work as in
    :func:`change_impact_job`. Returns the run summary.
    """
    watermark = watermark_value(spark, details_path, initial_watermark)
    batch = batch_id_for(watermark)
    shared_folder(spark)
    earning = monetised_products(links, link_versions, watermark - link_lookback)
    earning = earning.where(~F.col("product_type").isin(*denied_types))
    enriched = monetised_changes(changes, catalog, earning, watermark).checkpoint()
    fresh = recent_matched_rows(listings).checkpoint()
    append_batch(monetised_worklist(enriched, fresh, run_time), worklist_path, batch)
    details = monetised_details(enriched, fresh, run_time)
    append_batch(details, details_path, batch, order_cols=DETAIL_ORDER, latest=DETAIL_LATEST)
    return run_summary(
        read_batches(spark, worklist_path, schemas.MONETISED_WORKLIST).where(F.col("batch_id") == batch),
        read_batches(spark, details_path, schemas.MONETISED_DETAILS).where(F.col("batch_id") == batch),
        run_time,
    )


def quote_flatten_job(
    spark: SparkSession,
    responses: DataFrame,
    run_time: dt.datetime,
    out_dir: str,
) -> DataFrame:
    """Flatten every stored quote response into record tables.

    Responses are parsed once (checkpointed); malformed ones go to
    ``malformed`` with their id and reason. Writes ``premiums``, ``quotes``,
    ``envelope`` and ``envelope_benefits`` record tables, the combined
    ``flat`` table and a stamped CSV copy of it. Returns the flat table.
    """
    shared_folder(spark)
    parsed = parse_responses(responses).checkpoint()
    outputs = {
        "malformed": malformed(parsed),
        "premiums": explode_records(parsed),
        "quotes": quote_records(parsed),
        "envelope": records_at_path(parsed),
        "envelope_benefits": envelope_benefits(parsed),
        "flat": flatten_quotes(parsed),
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    flat = spark.read.parquet(f"{out_dir}/flat")
    snapshot = flat.withColumn("benefit_names", F.to_json("benefit_names"))
    write_csv_snapshot(snapshot, f"{out_dir}/snapshots/{file_stamp(run_time)}")
    return flat
