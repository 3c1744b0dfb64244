"""Click totals per day and product that follow a stream of clicks.

Every micro-batch adds its partial sums to the stored ones and rewrites the
totals of the days it touches. No click is too late: what was counted is kept
as click ids by day, not in stream state that a watermark would have to clear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siteledger.session import shared_folder
from siteledger.sources.click_sums import add_delivery, read_sums
from siteledger.sources.report_store import read_partitions
from siteledger.sources.schema_text import struct
from siteledger.streaming.change_stream import table_stream

TOTALS = struct(
    "provider string, date date, product_type string, product string, clicks bigint, apps bigint, spend decimal(28,2)"
)


def update_totals(batch: DataFrame, epoch_id: int, sums_path: str, totals_path: str) -> None:
    """Add one micro-batch and rewrite the totals of its days; a replayed batch leaves them as they were."""
    days = add_delivery(batch, sums_path, f"epoch-{epoch_id:08d}")
    if not days:
        return
    totals = read_sums(batch.sparkSession, sums_path, days).withColumnsRenamed({"provider_name": "provider", "product_name": "product"})
    # One task per day writes its file; totals are a few rows per product.
    rows = totals.select(*TOTALS.fieldNames(), F.lit(False).alias("is_summary")).repartition("date")
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("date").parquet(totals_path)


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The stored totals; none before the first batch with clicks."""
    return read_partitions(spark, totals_path, TOTALS)


def start_click_totals(
    spark: SparkSession,
    source: str,
    sums_path: str,
    totals_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over the click log at ``source``; ``available_now`` processes what is there and stops."""
    shared_folder(spark)
    stream = table_stream(spark, "click_log", source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda batch, epoch: update_totals(batch, epoch, sums_path, totals_path))
    writer = writer.option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
