"""Spark session settings and shared scratch folders.

The jobs rely on adaptive query execution (runtime join choice, partition
coalescing and skew splitting) rather than hand-placed hints, and on a UTC
session zone because every timestamp in the source tables is a zone-less
local time that must never be shifted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every session running these jobs should carry.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Partner JSON sometimes repeats a key; keep the last value instead of
    # rejecting the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Let Spark remove checkpoint files of DataFrames no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "siteledger",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied.

    ``shuffle_partitions`` should be sized so one shuffle partition holds a
    few hundred MB at the target scale; AQE coalesces it down for small runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    # A session that already existed keeps its static settings; SQL
    # settings can still be applied to it.
    for key, value in conf.items():
        if key != "spark.sql.shuffle.partitions" and spark.conf.isModifiable(key):
            spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs cut long lineages and keep their intermediate tables here, so the
    setting must point at storage every executor can reach.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, never-before-used folder under :func:`shared_folder`."""
    return f"{shared_folder(spark)}/siteledger-{label}-{uuid.uuid4().hex[:12]}"
