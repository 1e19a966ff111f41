"""Validate rows against a declared schema before writing them to a table."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shopmill.functions.dates import calendar_day
from shopmill.functions.text import is_non_empty, to_boolean, to_integer, to_number

TYPE_PARSERS = {
    LongType(): to_integer,
    DoubleType(): to_number,
    BooleanType(): to_boolean,
    DateType(): calendar_day,
    TimestampType(): F.try_to_timestamp,
}


def _is_missing(field: StructField) -> Column:
    value = F.col(field.name)
    return ~is_non_empty(value) if field.dataType == StringType() else value.isNull()


def is_missing_required(schema: StructType) -> Column:
    """Check whether a row is missing a value for any non-nullable column in `schema`."""
    missing_checks = [_is_missing(field) for field in schema if not field.nullable]
    return reduce(or_, missing_checks, F.lit(False))


def split_by_required(
    rows: DataFrame, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with all required values and invalid rows tagged with `missing_columns`."""
    required = [field for field in schema if not field.nullable]
    is_valid = F.lit(True)
    for field in required:
        is_valid &= ~_is_missing(field)
    missing = F.concat_ws(
        ",", *[F.when(_is_missing(field), field.name) for field in required]
    )
    return rows.where(is_valid), rows.where(~is_valid).withColumn(
        "missing_columns", missing
    )


def enforce_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Validate `rows` against `schema` and select the columns in schema order.

    Name or type mismatches raise immediately; a null in a required column fails the write job.
    """
    expected_dtypes = {field.name: field.dataType.simpleString() for field in schema}
    if dict(rows.dtypes) != expected_dtypes:
        raise TypeError(
            f"expected {schema.simpleString()}, got {rows.schema.simpleString()}"
        )

    def enforce_nullability(field: StructField) -> Column:
        if field.nullable:
            return F.col(field.name)
        null_error = F.raise_error(f"required column {field.name} is null")
        return F.coalesce(field.name, null_error).alias(field.name)

    return rows.select([enforce_nullability(field) for field in schema])


def _parse_typed_columns(schema: StructType) -> dict[str, Column]:
    """Map each non-string column in `schema` to an expression that parses it from a string."""
    typed_fields = [field for field in schema if field.dataType != StringType()]
    return {
        field.name: TYPE_PARSERS[field.dataType](F.col(field.name))
        for field in typed_fields
    }


def with_declared_types(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse the string columns of CSV records into the types declared in `schema`."""
    return records.withColumns(_parse_typed_columns(schema))


def validate_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Add `reason` with each CSV record's first schema violation, or null if it is valid."""
    parsed_columns = _parse_typed_columns(schema)
    errors = []
    for field in schema:
        raw_value = F.col(field.name)
        dtype = field.dataType.simpleString()
        if not field.nullable:
            errors.append(F.when(raw_value.isNull(), f"{field.name} is missing"))
        if field.name in parsed_columns:
            is_unparseable = raw_value.isNotNull() & parsed_columns[field.name].isNull()
            errors.append(F.when(is_unparseable, f"{field.name} is no {dtype}"))
    field_count_error = F.when(
        F.col("misshapen").isNotNull(), f"not {len(schema)} fields"
    )
    return records.withColumn("reason", F.coalesce(field_count_error, *errors))
