"""Quote partners compared: prices per destination, and drift in the shape of
their responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.operators.ordering import asc, position_within
from siteledger.plans.quotes import flatten_quotes


def partner_host(url: str = "request_url") -> Column:
    """Host a request went to, in lower case; NULL if the URL has none."""
    return F.nullif(F.lower(F.regexp_extract(url, "://([^/?:]*)", 1)), F.lit(""))


def query_parameter(name: str, url: str = "request_url") -> Column:
    """First value of a query parameter, as stored; NULL if it is missing."""
    query = F.regexp_extract(url, r"(?s)\?(.*)", 1)
    pair = F.regexp_substr(query, F.lit(rf"(?s)(?:^|(?<=&)){name}=[^&]*"))
    return F.substr(pair, F.lit(len(name) + 2))


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys`` and the exact median of ``value`` (not NULL) per group, the mean of the middle two if they are even in number.

    Values are put in order over all tasks and only the middle ones of each
    group are kept, so no task needs to hold a group.
    """
    placed = position_within(rows.select(*keys, value), keys, [asc(value)], name="_at", dtype="bigint")
    sizes = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("_n"))
    same = [placed[k].eqNullSafe(sizes[f"_{k}"]) for k in keys]
    middle = placed.join(sizes, same).where("_at BETWEEN (_n + 1) div 2 AND _n div 2 + 1")
    return middle.groupBy(*keys).agg(F.avg(value).alias("median"))


def partner_quote_prices(parsed_responses: DataFrame) -> DataFrame:
    """Per partner and destination: responses, those with an offer, offers, and their lowest and median amount.

    A missing host or destination is a group of its own. Malformed responses
    and error payloads count as responses only.
    """
    keys = ["partner", "destination"]
    named = parsed_responses.withColumns({"partner": partner_host(), "destination": query_parameter("dest")})
    offers = flatten_quotes(named, carry=tuple(keys))
    answers = offers.groupBy(*keys, "response_id").agg(F.count(F.lit(1)).alias("offers"), F.min("amount").alias("lowest"))
    medians = exact_medians(offers.where("amount IS NOT NULL"), keys, "amount")
    parts = [
        named.groupBy(*keys).agg(F.count(F.lit(1)).alias("responses")),
        answers.groupBy(*keys).agg(F.count(F.lit(1)).alias("answered"), F.sum("offers").alias("offers"), F.min("lowest").alias("lowest")),
        medians,
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part, allowMissingColumns=True)
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("responses", "answered", "offers")]
    return found.groupBy(*keys).agg(*counts, F.max("lowest").alias("lowest"), F.max("median").alias("median"))


#: JSON types in the order of their bits in a type mask.
JSON_TYPES = ("array", "boolean", "null", "number", "object", "string")

#: Paths whose keys are names of things, not of fields; they read ``*``.
NAMED_KEYS = ("$.premiums[].benefits",)


def _type_bit(kind: str) -> Column:
    return F.lit(1 << JSON_TYPES.index(kind))


def _node(path: Column, value: Column) -> Column:
    """A JSON value with its path and the bit of its type; only arrays and objects keep their parts."""
    held = F.try_variant_get(value, "$", "map<string,variant>")
    items = F.try_variant_get(value, "$", "array<variant>")
    scalar = F.schema_of_variant(value)
    bit = (
        F.when(value.isNull() | F.is_variant_null(value), _type_bit("null"))
        .when(held.isNotNull(), _type_bit("object"))
        .when(items.isNotNull(), _type_bit("array"))
        .when(scalar == "BOOLEAN", _type_bit("boolean"))
        .when(scalar == "STRING", _type_bit("string"))
        .otherwise(_type_bit("number"))
    )
    return F.struct(path.alias("path"), value.alias("value"), bit.alias("bit"))


def _nesting(text: Column) -> Column:
    """How deep arrays and objects of a JSON text are nested, brackets inside strings left out."""
    brackets = F.regexp_replace(F.regexp_replace(text, r'"(?:[^"\\]|\\.)*+"', ""), r"[^\[\]{}]+", "")
    steps = F.transform(F.split(brackets, ""), lambda b: F.when(b.isin("[", "{"), 1).when(b.isin("]", "}"), -1).otherwise(0))
    depth = F.aggregate(
        steps,
        F.struct(F.lit(0).alias("now"), F.lit(0).alias("most")),
        lambda at, step: F.struct((at["now"] + step).alias("now"), F.greatest(at["most"], at["now"] + step).alias("most")),
    )
    return depth["most"]


def response_paths(parsed_responses: DataFrame, keep: list[str], text: str = "third_party_response") -> DataFrame:
    """``keep`` columns, ``path`` and the type's ``bit`` of every value in every valid response.

    Nested values are taken apart one level after the other within one pass; the
    number of levels, a single figure, is looked up first.
    """
    valid = parsed_responses.where("valid")
    levels = valid.agg(F.max(_nesting(F.col(text)))).first()[0] or 0
    rows = valid.select(*keep, _node(F.lit("$"), F.col("doc")).alias("n"))
    for _ in range(levels):
        path, value = F.col("n.path"), F.col("n.value")
        star = path.isin(*NAMED_KEYS)
        fields = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
        of_object = F.transform(
            fields, lambda e: F.struct(F.concat(path, F.lit("."), F.when(star, "*").otherwise(e["key"])).alias("path"), e["value"].alias("value"))
        )
        of_array = F.transform(
            F.try_variant_get(value, "$", "array<variant>"), lambda v: F.struct(F.concat(path, F.lit("[]")).alias("path"), v.alias("value"))
        )
        parts = F.coalesce(of_object, of_array, F.array().cast("array<struct<path:string,value:variant>>"))
        done = F.struct(path.alias("path"), F.lit(None).cast("variant").alias("value"), F.col("n.bit").alias("bit"))
        inner = F.transform(parts, lambda p: _node(p["path"], p["value"]))
        rows = rows.select(*keep, F.explode(F.concat(F.array(done), inner)).alias("n"))
    return rows.select(*keep, "n.path", "n.bit")


def partner_schema_drift(parsed_responses: DataFrame) -> DataFrame:
    """Per partner, month and JSON path: how many responses hold it, its types, and the change since the partner's previous month.

    ``change`` is ``new``, ``gone``, ``retyped`` or ``same``. Months without a
    valid response are passed over. A response's paths are combined before
    anything is shuffled by partner, so a large partner costs its number of
    distinct paths.
    """
    month = F.trunc("received_at", "month")
    keyed = parsed_responses.withColumns({"partner": partner_host(), "month": month})
    paths = response_paths(keyed, ["partner", "month", "id"])
    per_response = paths.groupBy("partner", "month", "path", "id").agg(F.bit_or("bit").alias("mask"))
    now = per_response.groupBy("partner", "month", "path").agg(F.count(F.lit(1)).alias("responses"), F.bit_or("mask").alias("mask"))
    following = Window.partitionBy("partner").orderBy("month")
    months = now.where("path = '$'").select("partner", "month").withColumn("next", F.lead("month").over(following))
    months = months.where("next IS NOT NULL").select(F.col("partner").alias("_p"), F.col("month").alias("_m"), "next")
    before = now.join(months, now["partner"].eqNullSafe(months["_p"]) & (now["month"] == months["_m"]))
    before = before.select("partner", F.col("next").alias("month"), "path", F.col("mask").alias("earlier"))
    both = now.unionByName(before, allowMissingColumns=True).groupBy("partner", "month", "path")
    found = both.agg(F.sum("responses").alias("responses"), F.max("mask").alias("mask"), F.max("earlier").alias("earlier"))
    change = (
        F.when(F.col("earlier").isNull(), "new")
        .when(F.col("mask").isNull(), "gone")
        .when(F.col("mask") != F.col("earlier"), "retyped")
        .otherwise("same")
    )
    names = F.array(*[F.when(F.col("mask").bitwiseAND(_type_bit(t)) != 0, t) for t in JSON_TYPES])
    return found.select(
        "partner", "month", "path", F.coalesce("responses", F.lit(0)).cast("bigint").alias("responses"),
        F.array_compact(names).alias("types"), change.alias("change"),
    )
