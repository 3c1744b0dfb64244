"""Reader options of range-split JDBC reads (no database is contacted)."""

from __future__ import annotations

import pytest

from siteledger.sources.jdbc import jdbc_options
from siteledger.sources.tables import SCHEMAS


def test_range_split_options():
    # The URL is made up for the test.
    opts = jdbc_options(
        "jdbc:example://db/site", "product_master", SCHEMAS["product_master"], "product_id", 1, 5000, 16
    )
    assert opts["partitionColumn"] == "product_id"
    assert (opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("1", "5001", "16")
    assert opts["customSchema"].startswith("`product_type` string, `product_id` bigint")


def test_single_slice_has_no_partition_options():
    opts = jdbc_options("jdbc:example://db/site", "product_master")
    assert "partitionColumn" not in opts and opts["dbtable"] == "product_master"


def test_range_split_needs_bounds():
    with pytest.raises(ValueError):
        jdbc_options("jdbc:example://db/site", "t", partition_column="id", num_partitions=4)
