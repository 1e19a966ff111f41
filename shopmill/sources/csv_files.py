"""Read and write landing-directory CSV files, which may contain malformed records.

Files are read as *records*: the `file_name`, every field as a string (null if empty), and
`misshapen`, the raw text of a record with the wrong number of fields. A logical file is either a
single file or, for parallel reads and writes, a directory of part files that each have the header:

    <landing>/file=transaction%2F2024-05-01.csv/first_record=250002/part-*
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from shopmill.sources import files
from shopmill.sources.scratch import materialize
from shopmill.sources.staging import CSV_DIALECT, RECORDS_PER_FILE

HEADER_RECORD_NO = 1
PART_DIR_PATTERN = r"(?:\A|/)file=([^/]*)/first_record=([0-9]+)/"


def write_csv_files(
    lines: DataFrame,
    folder: str,
    records_per_part: int = RECORDS_PER_FILE,
    subfolder: Column | None = None,
) -> None:
    """Write rows of `file_name`, `record_no` and `csv_text` as partitioned CSV files.

    `subfolder`, an expression over `file_name`, partitions the files by `delivery=<value>`.
    """
    record_no = F.col("record_no")
    first_data_no = HEADER_RECORD_NO + 1
    part_index = F.floor(
        (F.greatest(record_no, F.lit(first_data_no)) - first_data_no) / records_per_part
    )
    # CSV readers skip blank lines, so quote a record that consists of one empty field.
    csv_text = (
        F.when(F.col("csv_text") == "", '""')
        .otherwise(F.col("csv_text"))
        .alias("csv_text")
    )
    first_record = (part_index * records_per_part + first_data_no).alias("first_record")
    records = lines.select("file_name", first_record, record_no, csv_text)
    headers = records.where(record_no == HEADER_RECORD_NO).drop("first_record")
    parts = records.select("file_name", "first_record").distinct()
    output_df = records.where(record_no > HEADER_RECORD_NO).unionByName(
        parts.join(headers, "file_name")
    )
    partition_cols = ["file", "first_record"]
    if subfolder is not None:
        output_df = output_df.withColumn("delivery", subfolder)
        partition_cols = ["delivery", *partition_cols]
    (
        output_df.withColumnRenamed("file_name", "file")
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, record_no)
        .drop("record_no")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy(*partition_cols)
        .text(folder)
    )


def _to_string_schema(schema: StructType) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in (*schema.names, "misshapen")]
    )


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _scan_files(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    schema: StructType,
) -> DataFrame:
    """Read `folder` recursively, adding the relative `path` of each record's physical file."""
    files.make_dir(spark, folder)
    raw_df = (
        reader.schema(_to_string_schema(schema))
        .options(**CSV_DIALECT, multiLine=True, recursiveFileLookup=True)
        .csv(folder, mode="PERMISSIVE", columnNameOfCorruptRecord="misshapen")
    )
    absolute_path = _unescape(
        F.regexp_replace("_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", "")
    )
    relative_path = F.substr(
        absolute_path,
        F.lit(len(files.get_absolute_path(spark, folder).rstrip("/")) + 2),
    )
    logical_name = F.nullif(
        _unescape(F.regexp_extract("path", PART_DIR_PATTERN, 1)), F.lit("")
    )
    return raw_df.withColumn("path", relative_path).select(
        F.coalesce(logical_name, "path").alias("file_name"), *raw_df.columns, "path"
    )


def read_records(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the data records of all files in `folder`, matching fields to `schema` by position."""
    return _scan_files(spark, spark.read.option("header", True), folder, schema).drop(
        "path"
    )


def read_records_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the data records of the files in `folder`, processing each file once."""
    reader = spark.readStream.options(header=True, maxFilesPerTrigger=files_per_batch)
    return _scan_files(spark, reader, folder, schema).drop("path")


def read_numbered_records(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read all records in `folder`, including headers, with their `record_no`.

    A single task reads each physical file sequentially, so row IDs within a file are consecutive.
    """
    raw_df = _scan_files(spark, spark.read.option("header", False), folder, schema)
    records = materialize(raw_df.withColumn("row", F.monotonically_increasing_id()))
    header_rows = materialize(
        records.groupBy("path").agg(F.min("row").alias("header_row"))
    )
    first_record = F.regexp_extract("path", PART_DIR_PATTERN, 2).try_cast("bigint")
    offset = F.col("row") - F.col("header_row")
    record_no = F.when(
        offset > 0, F.coalesce(first_record - 1, F.lit(HEADER_RECORD_NO)) + offset
    )
    return records.join(header_rows, "path").select(
        "file_name",
        record_no.otherwise(HEADER_RECORD_NO).alias("record_no"),
        *_to_string_schema(schema).names,
    )


def parse_numbered_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse one CSV record per row into the same format as `read_numbered_records`."""
    options = CSV_DIALECT | {"columnNameOfCorruptRecord": "misshapen"}
    parsed = F.from_csv("csv_text", _to_string_schema(schema).simpleString(), options)
    return lines.withColumn("parsed", parsed).select(
        "file_name", "record_no", "parsed.*"
    )
