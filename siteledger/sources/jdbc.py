"""Relational-database tables read into the lake over JDBC.

A table is read in parallel range slices of a numeric key: each of
``num_partitions`` tasks issues one ``WHERE key >= a AND key < b`` query, so
the database is scanned once, in parallel, and the result does not depend
on the number of slices. Column types are declared (``customSchema``) so
text, ids and money arrive with the lake's types rather than whatever the
driver reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def jdbc_options(
    url: str,
    table: str,
    schema: StructType | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    fetch_size: int = 10_000,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Reader options for one table; range-split when a key is given."""
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if schema is not None:
        opts["customSchema"] = _ddl(schema)
    if partition_column is not None and num_partitions > 1:
        if lower_bound is None or upper_bound is None:
            raise ValueError("range-split reads need lower_bound and upper_bound")
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound + 1),
            numPartitions=str(num_partitions),
        )
    opts.update(extra or {})
    return opts


def key_bounds(spark: SparkSession, url: str, table: str, key: str, extra: dict[str, str] | None = None) -> tuple:
    """``(min, max)`` of ``key``, read with one pushed-down aggregate query."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.format("jdbc").options(**jdbc_options(url, query, extra=extra)).load().first()
    return row["lo"], row["hi"]


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    partition_column: str | None = None,
    num_partitions: int = 1,
    extra: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` with declared types, split on ``partition_column`` ranges.

    Rows whose key is NULL land in the first slice, so none are lost.
    """
    lower = upper = None
    if partition_column is not None and num_partitions > 1:
        lower, upper = key_bounds(spark, url, table, partition_column, extra)
        if lower is None:
            num_partitions = 1
    opts = jdbc_options(url, table, schema, partition_column, lower, upper, num_partitions, extra=extra)
    df = spark.read.format("jdbc").options(**opts).load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
