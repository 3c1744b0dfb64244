"""Build StructTypes from ``"name type, ..."`` text without a Spark session.

Only the handful of column types the site's tables use are accepted.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
}
_DECIMAL = re.compile(r"decimal\((\d+),\s*(\d+)\)$")
_ARRAY = re.compile(r"array<(\w+)>$")


def column_type(name: str) -> T.DataType:
    name = name.strip().lower()
    if name in _SIMPLE:
        return _SIMPLE[name]
    m = _DECIMAL.match(name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    m = _ARRAY.match(name)
    if m:
        return T.ArrayType(column_type(m.group(1)))
    raise ValueError(f"unsupported column type {name!r}")


def struct(text: str) -> T.StructType:
    """``struct("id bigint, name string")`` as a StructType."""
    fields = []
    for part in re.split(r",\s*(?![^()<>]*[)>])", text.strip()):
        col, typ = part.strip().split(" ", 1)
        fields.append(T.StructField(col, column_type(typ)))
    return T.StructType(fields)
