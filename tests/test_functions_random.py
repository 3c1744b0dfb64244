"""Text rules against plain-Python versions on generated strings (all
generated for the tests), including accents, quotes, line breaks and the
markers the rules look for."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from siteledger.functions import text

PIECES = ["---", " ", "'", ";", "\n", "...", "- ", "a", "Z", "é", "Ü", "&", "?", "/", "--", "x=1", "Crédit", "ß", "İ"]


def strings(seed: int, n: int = 400):
    rng = random.Random(seed)
    out = ["", None]
    for _ in range(n):
        out.append("".join(rng.choice(PIECES) for _ in range(rng.randint(1, 12))))
    return out


def apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return {r["i"]: r["x"] for r in df.select("i", fn(F.col("v")).alias("x")).collect()}


def scrub_py(v):
    if v is None:
        return None
    return re.sub("--- ?", "", v).replace("\n", "; ").replace("';", "")


def test_scrub_value_random(spark):
    values = strings(1)
    got = apply(spark, text.scrub_value, values)
    assert all(got[i] == scrub_py(v) for i, v in enumerate(values))


def test_slugify_random(spark):
    values = strings(2)
    got = apply(spark, text.slugify, values)
    # Java and Python agree on lower case for these letters except the dotted capital I.
    for i, v in enumerate(values):
        if v is not None and "İ" not in v:
            assert got[i] == v.replace(" ", "-").lower(), v


def test_strip_query_string_random(spark):
    values = strings(3)
    got = apply(spark, text.strip_query_string, values)
    assert all(got[i] == (None if v is None else v.split("?", 1)[0]) for i, v in enumerate(values))


def test_table_names_random(spark):
    rng = random.Random(4)
    letters = "abcXYZÉq"
    values = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 8))) for _ in range(300)]
    got = apply(spark, text.table_name, values)
    for i, v in enumerate(values):
        snake = re.sub(r"([A-ZÉ])", r"_\1", v).lower()
        snake = snake[1:] if snake.startswith("_") else snake
        assert got[i] == snake + "s", v
