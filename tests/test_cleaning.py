"""Tests for raw document cleaning and schema validation."""

import json
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from shopmill.operators.cleaning import (
    clean_source,
    clean_transactions,
    filter_run_window,
)
from shopmill.operators.documents import flatten_json, lift_fields
from shopmill.operators.validation import enforce_schema, split_by_required
from shopmill.plans.screening import TooManyInvalidRowsError, validate_source
from shopmill.schemas import load_schema, parse_schema
from tests.support import (
    assert_same_rows,
    at,
    details,
    create_df,
    records,
    transaction,
    to_tuples,
    user,
)


def run_cleaning(spark, *documents):
    return records(clean_transactions(create_df(spark, "transaction_docs", documents)))


def test_run_window_includes_start_and_excludes_end(spark):
    timestamps = [
        "04-30 23:59:59.999999",
        "05-01 00:00",
        "05-07 23:59:59.999999",
        "05-08 00:00",
    ]
    df = create_df(
        spark, "last_updated timestamp", [(at(ts),) for ts in timestamps] + [(None,)]
    )
    assert to_tuples(filter_run_window(df, date(2024, 5, 8))) == [
        (at(ts),) for ts in timestamps[1:3]
    ]


def test_parses_details_into_typed_columns(spark):
    details_json = details(
        main=" a ", category="", original_price="$4,500", special_price="$40.00"
    )
    (row,) = run_cleaning(
        spark, transaction(details=details_json[:-1] + ', "quantity": "2"}', device="")
    )
    assert (row["main"], row["category"], row["device"]) == (" a ", None, None)
    assert (row["original_price"], row["special_price"], row["quantity"]) == (
        45.0,
        40.0,
        2,
    )


def test_preserves_number_formatting_in_string_fields(spark):
    details_json = '{"product_id":1.10, "main" : -2E3, "product_name": "\\"main\\":1.10", "quantity": 2.0}'
    (row,) = run_cleaning(spark, transaction(details=details_json))
    actual = row["product_id"], row["main"], row["product_name"], row["quantity"]
    assert actual == ("1.10", "-2E3", '"main":1.10', None)


def test_keeps_rows_with_invalid_details_and_nulls_product_fields(spark):
    # These malformed JSON payloads are synthetic.
    invalid_details = [
        '{"main": "a"',
        '{"main": "a"} x',
        '{"main": "a"}, {}',
        '{"main": "a"}]',
        '{"main": "a"},{"shopmill:end":0}] junk',
        '{"main": "a",}',
        "{'main': 'a'}",
        '{"main": "a", "x": NaN}',
        '[{"main": "a"}]',
        '{"Main": "a"}',
        "{}",
        "",
        None,
    ]
    rows = run_cleaning(
        spark, *[transaction(details=payload) for payload in invalid_details]
    )
    assert [row["main"] for row in rows] == [None] * len(invalid_details)


def test_ip_filter_drops_only_exact_string_matches(spark):
    ip_addresses = ["127.0.0.1", "10.0.0.0/8", "10.1.2.3", None]
    rows = run_cleaning(spark, *[transaction(ip=ip) for ip in ip_addresses])
    assert [row["ip"] for row in rows] == ["10.1.2.3", None]


def test_accepts_details_as_struct(spark):
    details_struct = F.struct(F.lit("skin").alias("main"), F.lit(3).alias("quantity"))
    documents = create_df(spark, "transaction_docs", [transaction()]).withColumn(
        "details", details_struct
    )
    assert to_tuples(clean_transactions(documents).select("main", "quantity")) == [
        ("skin", 3)
    ]


def test_lift_fields_rejects_column_name_collision(spark):
    with pytest.raises(ValueError, match="IP"):
        lift_fields(create_df(spark, "transaction_docs", []), "details", ["IP"])


def test_sources_without_rules_pass_through(spark):
    documents = create_df(spark, "product_docs", [])
    assert clean_source(documents, "product") is documents


def test_flatten_json_extracts_leaves_at_any_depth(spark):
    nested = {"leaf": 1}
    for _ in range(5):
        nested = {"in": nested}
    document = nested | {
        "": {"": None},
        "list": [{"a": 1}],
        "empty": {},
        "text": '{"a": 1}',
    }
    document |= {
        "yes": True,
        "word": "true",
        "digits": "12",
        "Digits": -12.5,
        "huge": 10**40,
    }
    df = create_df(spark, "body string", [(json.dumps(document),)])
    assert_same_rows(
        flatten_json(df, "body", []).select("path", "json_type", "text"),
        [
            ("in.in.in.in.in.leaf", "number", "1"),
            (".", "null", None),
            ("list", "array", '[{"a":1}]'),
            ("text", "string", '{"a": 1}'),
            ("yes", "boolean", "true"),
            ("word", "string", "true"),
            ("digits", "string", "12"),
            ("Digits", "number", "-12.5"),
            ("huge", "number", str(10**40)),
        ],
    )


def test_rejects_rows_with_missing_required_values(spark):
    users = [
        user(),
        user(country=" "),
        user(user_id="", age=None),
        user(last_updated=None),
    ]
    valid_df, rejected_df = split_by_required(
        create_df(spark, "user_docs", users), load_schema("user")
    )
    assert valid_df.count() == 2
    assert to_tuples(rejected_df.select("missing_columns")) == [
        ("user_id,age",),
        ("last_updated",),
    ]


def test_validation_fails_only_above_invalid_row_threshold(spark, warehouse):
    users = create_df(spark, "user_docs", [user(), user(), user(), user(age=None)])
    with pytest.raises(TooManyInvalidRowsError, match="1 of 4"):
        validate_source(users, "user", warehouse, max_bad_share=0.2)
    assert warehouse.read("screened_user_quarantine").count() == 1
    with pytest.raises(FileNotFoundError):
        warehouse.read("screened_user")

    assert validate_source(users, "user", warehouse, max_bad_share=0.25).count() == 1
    assert warehouse.read("screened_user").count() == 3


def test_enforce_schema_rejects_type_mismatch_and_null_in_required_column(spark):
    schema = parse_schema('[{"name": "stamp", "type": "STRING", "mode": "REQUIRED"}]')
    with pytest.raises(TypeError):
        enforce_schema(create_df(spark, "stamp int", []), schema)
    with pytest.raises(SparkRuntimeException, match="required column stamp"):
        enforce_schema(create_df(spark, "stamp string", [(None,)]), schema).collect()


def test_parse_schema_rejects_unknown_column_types():
    with pytest.raises(ValueError, match="place"):
        parse_schema('[{"name": "place", "type": "GEOGRAPHY"}]')
