"""Table schema definitions: JSON lists of `name`, `type` and an optional `mode`.

A column whose mode is REQUIRED becomes a non-nullable field. Spark's readers do not enforce
nullability, so the load jobs validate it (see `shopmill.operators.validation`).
"""

import json
from importlib.resources import files

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SPARK_TYPES = {
    "STRING": StringType(),
    "INTEGER": LongType(),
    "FLOAT64": DoubleType(),
    "BOOL": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
}
NULLABLE_BY_MODE = {"NULLABLE": True, "REQUIRED": False}


def parse_schema(schema_json: str) -> StructType:
    """Parse a JSON schema definition into a Spark schema."""
    fields = []
    for column in json.loads(schema_json):
        type_name = column["type"]
        mode = column.get("mode", "NULLABLE")
        if type_name not in SPARK_TYPES or mode not in NULLABLE_BY_MODE:
            raise ValueError(
                f"column {column['name']!r} cannot be declared {mode} {type_name}"
            )
        fields.append(
            StructField(column["name"], SPARK_TYPES[type_name], NULLABLE_BY_MODE[mode])
        )
    return StructType(fields)


def load_schema(name: str) -> StructType:
    """Load the schema bundled with this package as `<name>.json`."""
    return parse_schema((files(__name__) / f"{name}.json").read_text(encoding="utf-8"))


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return `schema` with `columns` appended as nullable fields."""
    return StructType(
        [*schema, *(StructField(name, dtype) for name, dtype in columns.items())]
    )
