"""Quote-response parsing on hand-built JSON (documents made up for the tests)."""

from __future__ import annotations

from siteledger.plans.quotes import explode_records, flatten_quotes, flatten_struct, parse_json_column, parse_responses, pluck_field

SCHEMA = "id long, request_url string, third_party_response string"

DOCS = [
    (1, "u", '{"premiums": [{"planCode": "A", "premium": 10.5, "excess": 100, "benefits": {"x": 1, "y": 2}}, {"planName": "B"}]}'),
    (2, "u", '{"premiums": {"planCode": "C", "premium": "7"}}'),  # a lone object where an array belongs
    (3, "u", '{"premiums": []}'),
    (4, "u", '{"premiums": [{"planCode": "D"'),  # truncated
    (5, "u", ""),
    (6, "u", None),
    (7, "u", '  {"b": 1, "a": 2, "a": 3}  '),
    (8, "u", "[1, 2]"),
    (9, "u", '{"a": 1} trailing'),
    (10, "u", '{"Envelope": {"Body": {"policyResponse": {"products": {"product": {"name": "P", "premium": {"amount": 5}, '
              '"benefits": {"benefit": [{"name": "b1"}, {"limit": 3}]}}}}}}}'),
    (11, "u", '{"quotes": [{"product": {"name": "Q"}, "price": {"amount": 1.5}}], "status": "ok"}'),
    (12, "u", '{"error": {"code": 500}}'),
]


def test_validity_and_keys(spark):
    df = spark.createDataFrame(DOCS, SCHEMA)
    got = {r["id"]: (r["valid"], r["top_keys"]) for r in parse_json_column(df).collect()}
    assert got[1] == (True, ["premiums"])
    assert got[4] == (False, None) and got[5] == (False, None) and got[6] == (False, None)
    assert got[7] == (True, ["a", "b"])
    assert got[8] == (True, [])
    assert got[9][0] is False


def test_records_lone_objects_and_empty_arrays(spark):
    parsed = parse_responses(spark.createDataFrame(DOCS, SCHEMA))
    prem = {(r["id"], r["pos"]): r for r in explode_records(parsed).collect()}
    assert sorted(prem) == [(1, 0), (1, 1), (2, 0)]
    assert prem[(1, 0)]["benefit_count"] == 2 and prem[(1, 1)]["benefit_count"] == 0
    assert prem[(2, 0)]["premium"] == 7.0 and prem[(1, 1)]["plan_name"] == "B"
    benefits = {r["id"]: r["benefit_names"] for r in pluck_field(parsed).collect()}
    assert benefits == {10: ["b1", None]}
    flat = sorted((r["response_id"], r["shape"], r["pos"], r["name"], r["amount"]) for r in flatten_quotes(parsed).collect())
    assert flat == [
        (1, "premiums", 0, None, 10.5),
        (1, "premiums", 1, "B", None),
        (2, "premiums", 0, None, 7.0),
        (10, "envelope", 0, "P", 5.0),
        (11, "quotes", 0, "Q", 1.5),
    ]


def test_flatten_struct_dotted_leaves(spark):
    parsed = parse_responses(spark.createDataFrame(DOCS[:2] + DOCS[10:], SCHEMA))
    flat = flatten_struct(parsed)
    assert "error.code" in flat.columns and "quotes" in flat.columns
    row = {r["id"]: r for r in flat.collect()}
    assert row[12]["error.code"] == 500 and row[1]["error.code"] is None


def test_repeated_keys_are_valid_without_session_setting(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    df = spark.createDataFrame([(1, "u", '{"a": 1, "a": 2}')], SCHEMA)
    row = parse_json_column(df).first()
    assert row["valid"] is True and row["top_keys"] == ["a"]
