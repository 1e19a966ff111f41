"""Read document store exports: one document per line, in relaxed Extended JSON.

{"_id": {"$oid": "6592..."}, "last_updated": {"$date": "2024-05-01T10:00:00Z"}, "details": {}}
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampType

from shopmill.functions.text import to_integer
from shopmill.operators.cleaning import DETAIL_FIELDS
from shopmill.operators.documents import quote_numbers, cast_variant, with_json_fields
from shopmill.operators.validation import TYPE_PARSERS
from shopmill.sources.datasets import get_dataset_schema
from shopmill.sources.registry import MIXED_DATASET, get_source_dataset

OBJECT_ID_PATTERN = r"\A[0-9a-fA-F]{24}\z"
ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def _unwrap_json_value(text: Column, wrapper: str) -> Column:
    """Extract the value from `{"<wrapper>": value}`, or return `text` if it is not wrapped."""
    unwrapped = F.when(text.startswith("{"), F.get_json_object(text, f"$['{wrapper}']"))
    return F.coalesce(unwrapped, text)


def _parse_field(field: StructField) -> Column:
    if field.name == "doc_id":
        missing_id_error = F.raise_error(
            F.concat(F.lit("not a document with an _id: "), F.col("value"))
        )
        return F.coalesce(
            _unwrap_json_value(F.col("fields")["_id"], "$oid"), missing_id_error
        )
    text = F.col("fields")[field.name]
    if field.dataType == StringType():
        return text
    if field.dataType == TimestampType():
        # Dates before 1970 are exported as epoch milliseconds.
        date_text = _unwrap_json_value(_unwrap_json_value(text, "$date"), "$numberLong")
        return F.coalesce(
            F.timestamp_millis(to_integer(date_text)), F.try_to_timestamp(date_text)
        )
    return TYPE_PARSERS[field.dataType](_unwrap_json_value(text, "$numberLong"))


def read_export(spark: SparkSession, path: str, source_name: str) -> DataFrame:
    """Read the export at `path` with the source's dataset schema, keeping nested values as JSON.

    Values of the wrong type become null so that the load job can quarantine them. A line that is
    not a document indicates a corrupt export and fails the job.
    """
    dataset = get_source_dataset(source_name)
    columns = {field.name: _parse_field(field) for field in get_dataset_schema(dataset)}
    if dataset == MIXED_DATASET:
        columns |= {"source_name": F.lit(source_name), "body": F.col("value")}
    lines = spark.read.text(path).where(F.trim("value") != "")
    return with_json_fields(lines, "value").withColumns(columns).select(*columns)


def _extract_nested_string(value: Column, *wrappers: str) -> Column:
    """Extract the string nested under the `wrappers` keys, or null if there is none."""
    json_path = "$" + "".join(f"['{wrapper}']" for wrapper in wrappers)
    return cast_variant(F.try_variant_get(value, json_path, "variant"), "string")


def _parse_field_strict(field: StructField) -> Column:
    value = F.col("fields")[field.name]
    if field.name == "doc_id":
        return _extract_nested_string(F.col("fields")["_id"], "$oid")
    if field.name == "details":
        text = F.get_json_object(
            quote_numbers(F.col("value"), DETAIL_FIELDS), "$.details"
        )
        return F.when(F.schema_of_variant(value).startswith("OBJECT"), text)
    if field.dataType == TimestampType():
        text = _extract_nested_string(value, "$date")
        millis = to_integer(_extract_nested_string(value, "$date", "$numberLong"))
        epoch_timestamp = F.timestamp_micros(F.try_multiply(millis, F.lit(1000)))
        return F.coalesce(
            F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp")),
            epoch_timestamp,
        )
    return cast_variant(value, field.dataType.simpleString())


def parse_documents_strict(lines: DataFrame, source_name: str) -> DataFrame:
    """Strictly parse the exported lines in `value` into the source's dataset schema.

    A value is accepted only in the JSON format that the store writes for its column. A line that
    is not a valid document is kept in `line`, with the rejection `reason`.
    """
    schema = get_dataset_schema(get_source_dataset(source_name))
    reason = F.when(F.isnull("fields"), "not a JSON object").when(
        ~F.coalesce(F.col("doc_id").rlike(OBJECT_ID_PATTERN), F.lit(False)),
        "no readable _id",
    )
    return (
        with_json_fields(lines, "value", "variant")
        .withColumns({field.name: _parse_field_strict(field) for field in schema})
        .withColumn("reason", reason)
        .withColumn("line", F.when(F.isnotnull("reason"), F.col("value")))
        .select(*schema.names, "line", "reason")
    )
