"""Small helpers shared by the expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(value) -> Column:
    """A column for a column name or a Column."""
    return value if isinstance(value, Column) else F.col(value)


def lookup(mapping: dict[str, str], key) -> Column:
    """Value of ``key`` in a constant map; NULL when absent."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), as_col(key))
