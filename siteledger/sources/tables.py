"""Declared schemas of the site's source tables and a reader for them.

Tables are read with their declared schema, so a changed upstream type fails
at the scan instead of deep inside a job, and Catalyst can push filters and
column pruning straight into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siteledger.sources.schema_text import struct

SCHEMAS: dict[str, StructType] = {
    "click_log": struct(
        "click_id bigint, date date, clicked_at timestamp_ntz, loaded_at timestamp_ntz, "
        "source string, provider_name string, product_type string, product_id bigint, "
        "product_name string, converted int, earnings_per_e2e decimal(18,2), page string, "
        "sub_channel string"
    ),
    "product_master": struct(
        "product_type string, product_id bigint, product_name string, provider_id bigint, "
        "provider_name string, product_group_id bigint, product_group_name string"
    ),
    "field_changes": struct(
        "change_id bigint, product_type string, product_id bigint, field_name string, "
        "field_value string, previous_field_value string, state string, "
        "scheduled_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "cms_pages": struct(
        "id bigint, path string, is_published int, published_at timestamp_ntz, "
        "page_updated_at timestamp_ntz, updater_id bigint, cms_template_id bigint"
    ),
    "cms_components": struct("id bigint, cms_page_id bigint, kind string, hidden int"),
    "cms_entities": struct(
        "id bigint, cms_page_id bigint, cms_component_entity_id bigint, "
        "cms_component_prop_id int, published_content string"
    ),
    "cms_authors_pages": struct("cms_page_id bigint, cms_author_id bigint"),
    "cms_authors": struct("id bigint, name string"),
    "cms_users": struct("id bigint, name string"),
    "cms_templates": struct("id bigint, name string"),
    "report_specs": struct(
        "report_id string, provider string, product_type string, metrics array<string>, "
        "level string, regex string, label string, other_label string"
    ),
    "quote_responses": struct(
        "id bigint, request_url string, third_party_response string, received_at timestamp_ntz"
    ),
    "links": struct("id bigint, product_type string, product_id bigint, active int"),
    "link_versions": struct(
        "id bigint, link_id bigint, product_type string, product_id bigint, active int, created_at timestamp_ntz"
    ),
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to every source table of one folder, by attribute name.

    >>> t = Tables(spark, "/lake/site")   # doctest: +SKIP
    >>> t.click_log.where("source = 'gts'")  # doctest: +SKIP
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
