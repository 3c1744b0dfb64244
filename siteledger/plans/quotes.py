"""Partner quote responses (nested JSON text) as flat record tables.

Responses come in three shapes: ``{"premiums": [...]}``, ``{"quotes":
[...]}`` and an XML-style envelope whose records sit at
``Envelope.Body.policyResponse.products.product`` with benefits at
``benefits.benefit``. XML-converted payloads hold a lone object where a
one-element array belongs, so every record path accepts either.

Text is parsed once into Spark's VARIANT type on the executors; fields are
read with typed ``try_variant_get`` paths, so a malformed value gives NULL
rather than failing the job, and no Python code runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, _parse_datatype_string

PREMIUMS_PATH = "$.premiums"
QUOTES_PATH = "$.quotes"
ENVELOPE_PATH = "$.Envelope.Body.policyResponse.products.product"
BENEFITS_PATH = "$.benefits.benefit"


def parsed(text) -> Column:
    """The text parsed as JSON (duplicate keys keep the last value); NULL when
    the text is NULL, empty or not exactly one JSON value.

    The parser stops after the first value, so the text is also parsed as an
    array's only element and as an object's only field, which no text with
    anything after its first value survives.
    """
    raw = text if isinstance(text, Column) else F.col(text)
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]"))), "$", "array<variant>")
    held = F.try_parse_json(F.concat(F.lit('{"v":'), raw, F.lit("}")))
    return F.when((F.size(listed) == 1) & held.isNotNull(), F.try_parse_json(raw))


def parse_responses(responses: DataFrame, text_col: str = "third_party_response") -> DataFrame:
    """Responses with ``doc`` (VARIANT) and ``valid`` (parsed completely).

    Partner JSON may repeat a key; the session is set to accept that (the
    last value wins) so such documents are not reported as malformed.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = parsed(text_col)
    return responses.withColumn("doc", doc).withColumn("valid", F.col("doc").isNotNull())


def parse_json_column(responses: DataFrame, text_col: str = "third_party_response") -> DataFrame:
    """Per response: whether it is valid JSON and its sorted top-level keys.

    ``top_keys`` is empty for a valid non-object and NULL when not valid.
    """
    p = parse_responses(responses, text_col)
    keys = F.map_keys(F.try_variant_get("doc", "$", "map<string,variant>"))
    return p.select(
        "id",
        "valid",
        F.when(F.col("valid"), F.coalesce(F.array_sort(keys), F.array().cast("array<string>"))).alias("top_keys"),
    )


def records(doc, path: str) -> Column:
    """Elements at ``path``: an array's elements, or a lone object as one.

    NULL when the path is missing or holds neither.
    """
    d = doc if isinstance(doc, Column) else F.col(doc)
    as_array = F.try_variant_get(d, path, "array<variant>")
    is_object = F.try_variant_get(d, path, "map<string,variant>").isNotNull()
    return F.coalesce(as_array, F.when(is_object, F.array(F.try_variant_get(d, path, "variant"))))


def _exploded(parsed_responses: DataFrame, path: str, id_col: str = "id") -> DataFrame:
    return parsed_responses.where("valid").select(
        F.col(id_col), F.posexplode(records("doc", path)).alias("pos", "rec")
    ).withColumn("pos", F.col("pos").cast("int"))


def field(rec: str, path: str, type_: str) -> Column:
    return F.try_variant_get(F.col(rec), path, type_)


def benefit_names(rec: str = "rec") -> Column:
    """Names of a record's benefits in order; empty list when none."""
    names = F.transform(records(F.col(rec), BENEFITS_PATH), lambda b: F.try_variant_get(b, "$.name", "string"))
    return F.coalesce(names, F.array().cast("array<string>"))


def explode_records(parsed_responses: DataFrame) -> DataFrame:
    """Premium-shaped responses as one row per premium record."""
    recs = _exploded(parsed_responses, PREMIUMS_PATH)
    benefits = F.try_variant_get(F.col("rec"), "$.benefits", "map<string,variant>")
    return recs.select(
        "id",
        "pos",
        field("rec", "$.planCode", "string").alias("plan_code"),
        field("rec", "$.planName", "string").alias("plan_name"),
        field("rec", "$.excess", "bigint").alias("excess"),
        field("rec", "$.premium", "double").alias("premium"),
        F.coalesce(F.size(benefits), F.lit(0)).cast("int").alias("benefit_count"),
    ).withColumn("benefit_count", F.when(F.col("benefit_count") < 0, 0).otherwise(F.col("benefit_count")))


def records_at_path(parsed_responses: DataFrame) -> DataFrame:
    """Envelope-shaped responses as one row per product record."""
    recs = _exploded(parsed_responses, ENVELOPE_PATH)
    return recs.select(
        "id",
        "pos",
        field("rec", "$.code", "string").alias("code"),
        field("rec", "$.name", "string").alias("name"),
        field("rec", "$.premium.amount", "double").alias("premium_amount"),
        field("rec", "$.premium.currency", "string").alias("currency"),
    )


def pluck_field(parsed_responses: DataFrame) -> DataFrame:
    """Benefit names of every envelope product record, in order."""
    recs = _exploded(parsed_responses, ENVELOPE_PATH)
    return recs.select("id", "pos", benefit_names("rec").alias("benefit_names"))


def flatten_quotes(parsed_responses: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Flat quote records of all three shapes, keyed by response and position.

    ``name`` and ``amount`` come from ``planName``/``premium``,
    ``product.name``/``price.amount`` or ``name``/``premium.amount``;
    ``benefit_names`` is set for envelope records only. ``carry`` names columns
    of the responses to keep.
    """
    shapes = [
        ("premiums", PREMIUMS_PATH, "$.planName", "$.premium", False),
        ("quotes", QUOTES_PATH, "$.product.name", "$.price.amount", False),
        ("envelope", ENVELOPE_PATH, "$.name", "$.premium.amount", True),
    ]
    # One pass over the responses: each shape's records become tagged
    # (shape, records) entries, exploded together.
    per_shape = F.array(
        *[
            F.struct(F.lit(shape).alias("shape"), records("doc", path).alias("recs"))
            for shape, path, _, _, _ in shapes
        ]
    )
    entries = parsed_responses.where("valid").select(
        F.col("id").alias("response_id"), *carry, F.explode(per_shape).alias("e")
    ).select("response_id", *carry, "e.shape", F.posexplode("e.recs").alias("pos", "rec"))

    def pick(idx: int) -> Column:
        col = None
        for shape, _, name_path, amount_path, _ in shapes:
            path = (name_path, amount_path)[idx]
            type_ = ("string", "double")[idx]
            value = field("rec", path, type_)
            col = F.when(F.col("shape") == shape, value) if col is None else col.when(F.col("shape") == shape, value)
        return col

    return entries.select(
        *carry,
        "response_id",
        "shape",
        F.col("pos").cast("int").alias("pos"),
        pick(0).alias("name"),
        pick(1).alias("amount"),
        F.when(F.col("shape") == "envelope", benefit_names("rec")).alias("benefit_names"),
    )


def malformed(parsed_responses: DataFrame) -> DataFrame:
    """Responses that are NULL, empty or not valid JSON, with the reason."""
    text = F.col("third_party_response")
    reason = (
        F.when(text.isNull(), "null")
        .when(F.trim(text) == "", "empty")
        .otherwise("invalid json")
    )
    return parsed_responses.where(~F.col("valid")).select("id", "request_url", reason.alias("reason"))


_OBJECT = re.compile(r"`(?:[^`]|``)*`|\bOBJECT<")


def discovered_schema(parsed_responses: DataFrame) -> DataType:
    """Merged type of every valid document, found by one aggregate.

    Only the type description travels to the driver.
    """
    text = parsed_responses.agg(F.schema_of_variant_agg("doc")).first()[0]
    if text is None:
        return StructType([])
    ddl = _OBJECT.sub(lambda m: "STRUCT<" if m.group(0) == "OBJECT<" else m.group(0), text)
    return _parse_datatype_string(ddl)


def _leaves(dtype: DataType, prefix: list[str]):
    if isinstance(dtype, StructType):
        for f in dtype.fields:
            yield from _leaves(f.dataType, prefix + [f.name])
    else:
        yield prefix, dtype


def _json_path(parts: list[str]) -> str:
    return "$" + "".join(f"['{p}']" for p in parts)


def _value_at(doc: Column, parts: list[str], dtype: str) -> Column:
    """The value under nested keys; paths can't spell an apostrophe, so such keys are looked up in a map."""
    path: list[str] = []
    for part in parts:
        if "'" in part or "\\" in part:
            held = F.try_variant_get(doc, _json_path(path), "map<string,variant>")
            doc, path = F.try_element_at(held, F.lit(part)), []
        else:
            path.append(part)
    return F.try_variant_get(doc, _json_path(path), dtype)


def flatten_struct(parsed_responses: DataFrame, schema: DataType | None = None) -> DataFrame:
    """Nested objects of each valid response as dotted leaf columns.

    Arrays (and values whose type differs between documents) stay whole, as
    JSON text; keys missing from a document give NULL. The column set is the
    union over all documents, discovered by :func:`discovered_schema`.
    """
    schema = schema if schema is not None else discovered_schema(parsed_responses)
    cols = [F.col("id")]
    for parts, dtype in _leaves(schema, []):
        if not parts:
            continue
        if isinstance(dtype, (ArrayType, MapType)) or dtype.typeName() in ("variant", "void"):
            value = F.to_json(_value_at(F.col("doc"), parts, "variant"))
        else:
            value = _value_at(F.col("doc"), parts, dtype.simpleString())
        cols.append(value.alias(".".join(parts)))
    return parsed_responses.where("valid").select(*cols)


def quote_records(parsed_responses: DataFrame) -> DataFrame:
    """Quote-shaped responses as one row per quote record."""
    recs = _exploded(parsed_responses, QUOTES_PATH)
    return recs.select(
        "id",
        "pos",
        field("rec", "$.id", "bigint").alias("quote_id"),
        field("rec", "$.product.name", "string").alias("product_name"),
        field("rec", "$.product.tier", "int").alias("tier"),
        field("rec", "$.price.amount", "double").alias("amount"),
        field("rec", "$.price.gst", "double").alias("gst"),
    )


def envelope_benefits(parsed_responses: DataFrame) -> DataFrame:
    """Benefits of envelope product records as a child table keyed by
    response, record position and benefit position."""
    recs = _exploded(parsed_responses, ENVELOPE_PATH)
    return recs.select("id", "pos", F.posexplode(records(F.col("rec"), BENEFITS_PATH)).alias("benefit_pos", "b")).select(
        "id",
        "pos",
        F.col("benefit_pos").cast("int").alias("benefit_pos"),
        F.try_variant_get("b", "$.name", "string").alias("name"),
        F.try_variant_get("b", "$.limit", "bigint").alias("limit"),
    )
