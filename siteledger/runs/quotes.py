"""Scheduled runs of the quote-response flattening over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteledger.plans import partners
from siteledger.plans import quotes as plan
from siteledger.sources.tables import read_table


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.parse_responses(read_table(spark, tables_dir, "quote_responses"))


def run_parse_json_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity and top-level keys of every quote response."""
    return plan.parse_json_column(read_table(spark, tables_dir, "quote_responses"))


def run_flatten_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested objects of every valid response as dotted leaf columns."""
    return plan.flatten_struct(_parsed(spark, tables_dir))


def run_explode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium records of premium-shaped responses."""
    return plan.explode_records(_parsed(spark, tables_dir))


def run_records_at_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product records of envelope-shaped responses."""
    return plan.records_at_path(_parsed(spark, tables_dir))


def run_pluck_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benefit names of every envelope product record."""
    return plan.pluck_field(_parsed(spark, tables_dir))


def run_flatten_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat quote records of all three response shapes."""
    return plan.flatten_quotes(_parsed(spark, tables_dir))


def run_quote_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote records of quote-shaped responses."""
    return plan.quote_records(_parsed(spark, tables_dir))


def run_envelope_benefits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benefits of envelope product records, one row per benefit."""
    return plan.envelope_benefits(_parsed(spark, tables_dir))


def run_malformed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that are NULL, empty or not valid JSON, with the reason."""
    return plan.malformed(_parsed(spark, tables_dir))


def run_partner_quote_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each partner answers, and its lowest and median price, per destination."""
    return partners.partner_quote_prices(_parsed(spark, tables_dir))


def run_partner_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON fields of every partner's responses by month, and how they changed."""
    return partners.partner_schema_drift(_parsed(spark, tables_dir))
