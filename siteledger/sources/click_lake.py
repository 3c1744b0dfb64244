"""The click log as a date-partitioned lake table.

Deliveries from the click database arrive with re-sent copies and rows up to
weeks late. Landing a delivery rewrites only the days it touches: each such
day becomes the distinct union of what the table held and the new rows, so
copies disappear and late rows join their own day. Merged days are written as
a new version beside the old one and count once the version is recorded, so a
stop at any point loses nothing. Reports read the table with a date filter and
Spark prunes every other day's partition.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from siteledger.session import shared_folder
from siteledger.sources.tables import SCHEMAS

PARTITION = "date"
VERSION = StructField("version", IntegerType())


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _versions(spark: SparkSession, table_path: str) -> DataFrame:
    """(date, version) of every day of every finished landing."""
    return _read(spark, f"{table_path}/versions", StructType([SCHEMAS["click_log"][PARTITION], VERSION]))


def read_clicks(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed click table with the click log's declared column order: each day's newest finished version."""
    schema = SCHEMAS["click_log"]
    clicks = _read(spark, f"{table_path}/clicks", StructType([*schema.fields, VERSION]))
    newest = _versions(spark, table_path).groupBy(F.col(PARTITION).alias("_day")).agg(F.max("version").alias("_newest"))
    current = (clicks["version"] == newest["_newest"]) & clicks[PARTITION].eqNullSafe(newest["_day"])
    return clicks.join(newest, current, "left_semi").select(*schema.fieldNames())


def land_clicks(delivery: DataFrame, table_path: str) -> None:
    """Merge a delivery of click-log rows into the table at ``table_path``.

    The days a delivery touches are few (a delivery spans days, not the
    whole history); they are listed and read as a partition filter. Rows
    without a day are kept under a NULL partition.
    """
    spark = delivery.sparkSession
    shared_folder(spark)
    new = delivery.select(*SCHEMAS["click_log"].fieldNames())
    touched = [r[0] for r in new.select(PARTITION).distinct().collect()]
    if not touched:
        return
    held = F.col(PARTITION).isin([d for d in touched if d is not None])
    kept = read_clicks(spark, table_path).where(held | F.col(PARTITION).isNull() if None in touched else held)
    # Range partitions on (date, click_id) give each write task a contiguous
    # run of days, so a day is written as a few files, and a very large day
    # is still split across tasks by click id.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    version = (_versions(spark, table_path).agg(F.max("version")).first()[0] or 0) + 1
    (
        kept.unionByName(new)
        .distinct()
        .repartitionByRange(n, PARTITION, "click_id")
        .withColumn("version", F.lit(version))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version", PARTITION)
        .parquet(f"{table_path}/clicks")
    )
    days = spark.createDataFrame([(d, version) for d in touched], StructType([SCHEMAS["click_log"][PARTITION], VERSION]))
    days.coalesce(1).write.mode("append").parquet(f"{table_path}/versions")
