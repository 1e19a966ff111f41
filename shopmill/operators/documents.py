"""Parse and flatten JSON documents without a predefined schema."""

import re
from collections.abc import Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.functions.costly import once
from shopmill.sources.scratch import materialize

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomly generated per process so that input documents cannot spoof it.
END_SENTINEL = uuid4().hex[:12]

# Matches JSON numbers with a fraction or exponent, which Spark's parser would reformat.
JSON_FLOAT_PATTERN = r"-?(?:0|[1-9][0-9]*)(?=[.eE])(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def with_json_fields(
    rows: DataFrame, column: str, value_type: str = "string"
) -> DataFrame:
    """Parse the JSON object in `column` into `fields`, a map of top-level keys to `value_type`.

    `fields` is null unless the column holds exactly one valid object. Spark's parser ignores
    trailing content, so a sentinel is appended and must be the next value parsed.
    """
    wrapped_json = F.concat(
        F.lit("["), F.col(column), F.lit(f',{{"{END_SENTINEL}":0}}]')
    )
    parsed = F.from_json(
        wrapped_json, f"array<map<string,{value_type}>>", STRICT_JSON_OPTIONS
    )
    is_single_object = F.map_contains_key(F.get("_parsed", 1), END_SENTINEL)
    return (
        rows.withColumn("_parsed", once(parsed))
        .withColumn("fields", F.when(is_single_object, F.get("_parsed", 0)))
        .drop("_parsed")
    )


def cast_variant(value: Column, dtype: str) -> Column:
    """Cast a variant to `string`, `bigint` or `boolean`; return null if its JSON type differs."""
    return F.when(F.schema_of_variant(value) == dtype.upper(), value.try_cast(dtype))


def quote_numbers(text: Column, names: Sequence[str]) -> Column:
    """Quote float values of the JSON fields in `names` to preserve formatting such as `1.10`."""
    name_pattern = "|".join(map(re.escape, names))
    pattern = (
        rf':(?=\s*[-0-9])(?<="(?:{name_pattern})"\s{{0,9}}:)\s*({JSON_FLOAT_PATTERN})'
    )
    return F.regexp_replace(text, pattern, ':"$1"')


def lift_fields(rows: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Replace the JSON `column` with one string column per top-level field in `names`."""
    existing_columns = {name.lower() for name in rows.columns}
    if collisions := [name for name in names if name.lower() in existing_columns]:
        raise ValueError(f"fields of {column} would hide the columns {collisions}")
    quoted_df = rows.withColumn(column, quote_numbers(F.col(column), names))
    field_columns = {name: F.col("fields")[name] for name in names}
    return (
        with_json_fields(quoted_df, column)
        .withColumns(field_columns)
        .drop(column, "fields")
    )


def _is_ambiguous(text: Column) -> Column:
    """Check whether `text` could be either a JSON string (`"12"`) or another type (`12`)."""
    return text.isin("true", "false") | F.substring(text, 1, 1).isin(*"{[-0123456789")


def _json_type(text: Column, variant: Column) -> Column:
    """Infer a field's JSON type. `variant` is only needed when `text` is ambiguous."""
    return (
        F.when(text.isNull(), "null")
        .when(~_is_ambiguous(text), "string")
        .when(F.schema_of_variant(variant) == "STRING", "string")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _explode_members(objects: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode each object in `text` to one row per top-level field, appending its key to `path`."""
    variants = F.from_json("text", "map<string,variant>", STRICT_JSON_OPTIONS)
    json_type = _json_type(F.col("text"), F.col("variants")[F.col("name")])
    return (
        with_json_fields(objects, "text")
        .withColumn(
            "variants",
            F.when(F.exists(F.map_values("fields"), _is_ambiguous), variants),
        )
        .select(
            *keep_columns, "path", "variants", F.explode("fields").alias("name", "text")
        )
        .select(
            *keep_columns,
            F.concat_ws(".", "path", "name").alias("path"),
            once(json_type).alias("json_type"),
            "text",
        )
    )


def flatten_json(
    rows: DataFrame, column: str, keep_columns: Sequence[str]
) -> DataFrame:
    """Flatten the JSON object in `column` to one row per leaf (non-object) value at any depth.

    Each row has `keep_columns`, a dotted `path`, `json_type` and `text`. Arrays are treated as
    leaves. Each pass expands one nesting level and materializes only the nested objects it finds.
    """
    is_object = F.col("json_type") == "object"
    may_have_nested_objects = F.col("text").like("%{%{%")
    root_path = F.lit(None).cast("string")
    objects = rows.select(
        *keep_columns, root_path.alias("path"), F.col(column).alias("text")
    )
    levels = [objects]
    while not (parents := objects.where(may_have_nested_objects)).isEmpty():
        objects = materialize(
            _explode_members(parents, keep_columns).where(is_object).drop("json_type")
        )
        levels.append(objects)
    return _explode_members(reduce(DataFrame.unionByName, levels), keep_columns).where(
        ~is_object
    )
