"""Streaming form of the change job.

The change log is read as a file stream; every micro-batch turns its
committed changes into worklist and detail rows against the current
listings snapshot and appends them under a batch id equal to the epoch, so
a replayed epoch after a restart overwrites its own output. Source progress
lives in the query checkpoint, so a restart neither loses nor repeats input
files. Detail rows equal to rows already written by an earlier epoch are
skipped; a change qualifies by its own product's fresh listings, so the
micro-batch boundaries do not change which rows appear.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siteledger import settings
from siteledger.operators.changes import PRODUCT_KEY, changed_fields
from siteledger.plans import schemas
from siteledger.plans.change_impact import (
    DETAIL_COLUMNS,
    DETAIL_LATEST,
    DETAIL_ORDER,
    changed_listings,
    detail_rows,
    enriched_changes,
    with_changed_fields,
    worklist_layout,
)
from siteledger.session import shared_folder
from siteledger.sources.report_store import append_batch, read_batches
from siteledger.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, table: str, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The source table at ``source``, a folder of Parquet files or one file, as a stream.

    A source without files raises an error instead of streaming nothing.
    """
    files = spark.read.schema(SCHEMAS[table]).parquet(source).inputFiles()
    if not files:
        raise FileNotFoundError(f"no {table} files at {source}")
    reader = spark.readStream.schema(SCHEMAS[table])
    folder, _, name = source.rstrip("/").rpartition("/")
    if files[0].endswith(f"/{name}"):
        # Streams read folders; a lone file is picked out of its own.
        source, reader = folder, reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def change_log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change log at ``source`` as a stream, see :func:`table_stream`."""
    return table_stream(spark, "field_changes", source, max_files_per_trigger)


def process_batch(
    batch: DataFrame,
    epoch_id: int,
    catalog: DataFrame,
    listings: DataFrame,
    worklist_path: str,
    details_path: str,
    watermark: dt.datetime,
    run_time: dt.datetime,
) -> None:
    """Worklist and detail rows of one micro-batch, appended as batch ``epoch_id``."""
    spark = batch.sparkSession
    batch_id = f"epoch-{epoch_id:08d}"
    enriched = enriched_changes(batch, catalog, watermark).checkpoint()
    rows = changed_listings(enriched, listings).checkpoint()
    fields = changed_fields(enriched).checkpoint()
    append_batch(worklist_layout(with_changed_fields(rows, fields), run_time), worklist_path, batch_id, stable=True)
    details = detail_rows(enriched, rows.select(*PRODUCT_KEY), run_time)
    # Skip rows already written by earlier epochs. A repeated row has the
    # same change day, so only the days of this batch (a short list) are
    # read from the details table. The run time says when a row was written
    # and is left out, as after a restart it differs.
    days = [r[0] for r in enriched.select(F.to_date("updated_at")).distinct().collect()]
    earlier = read_batches(spark, details_path, schemas.DETAILS).where(
        F.col("updated_at").isin(days) & (F.col("batch_id") != batch_id)
    )
    same = [c for c in DETAIL_COLUMNS if c != "run_timestamp"]
    cond = [details[c].eqNullSafe(earlier[c]) for c in same]
    fresh = details.join(earlier.select(*same), cond, "left_anti")
    append_batch(fresh, details_path, batch_id, order_cols=DETAIL_ORDER, latest=DETAIL_LATEST)


def start_change_stream(
    spark: SparkSession,
    source: str,
    catalog: DataFrame,
    listings: DataFrame,
    worklist_path: str,
    details_path: str,
    checkpoint_path: str,
    watermark: dt.datetime,
    run_time: dt.datetime,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the change stream; ``available_now`` processes what is there and stops.

    The fresh listings' product keys and rows are checkpointed once, so
    micro-batches join against a stored table instead of rebuilding the
    listings each time.
    """
    shared_folder(spark)
    listings = listings.where(F.col("recency") == settings.FRESH_SCORE).checkpoint()
    stream = change_log_stream(spark, source, max_files_per_trigger)

    def each(batch: DataFrame, epoch_id: int) -> None:
        process_batch(batch, epoch_id, catalog, listings, worklist_path, details_path, watermark, run_time)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
