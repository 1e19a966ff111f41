"""Stage each source's extraction window as CSV with a header, partitioned by source and run date.

    <root>/source_name=user/run_date=2024-05-08/attempt=0001/part-*.csv

Readers use the latest successful attempt. A rerun therefore supersedes only its own files, and a
failed run leaves the previous attempt active.
"""

from collections.abc import Sequence
from datetime import date
from hashlib import sha256
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopmill.sources import files

# RFC 4180: quotes are doubled, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
STAGED_CSV_OPTIONS = CSV_DIALECT | {
    "multiLine": "true",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# Multiline CSV files cannot be split across tasks, so limit their size.
RECORDS_PER_FILE = 250_000

MAX_DIR_NAME_LENGTH = 200


def _prepend_header_rows(rows: DataFrame, header: Sequence[str]) -> DataFrame:
    """Insert `header` into the string-typed `rows` at the start of each output file."""
    header_row = F.struct(
        *[F.lit(label).alias(name) for label, name in zip(header, rows.columns)]
    )
    record = F.struct(*rows.columns)
    # The lower 33 bits of this ID are the row index within the partition.
    is_first_in_file = (
        F.monotonically_increasing_id().bitwiseAND(2**33 - 1) % RECORDS_PER_FILE == 0
    )
    lines = F.when(is_first_in_file, F.array(header_row, record)).otherwise(
        F.array(record)
    )
    return rows.select(lines.alias("lines")).select(F.inline("lines"))


class StagingArea:
    """The staged CSV files under `root`, which may be an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def write(
        self,
        rows: DataFrame,
        source_name: str,
        run_date: date,
        header: Sequence[str] | None = None,
    ) -> None:
        """Stage `rows`. Use `header` to give string columns names that Spark would reject."""
        run_dir = self._run_folder(source_name, run_date)
        attempt_numbers = [
            int(path.rpartition("=")[2]) for path in self._folders_in(run_dir)
        ]
        attempt_dir = f"{run_dir}/attempt={max(attempt_numbers, default=0) + 1:04d}"
        if header is None:
            writer = rows.write.options(header=True, maxRecordsPerFile=RECORDS_PER_FILE)
        else:
            lines = _prepend_header_rows(rows, header)
            writer = lines.write.options(
                header=False, maxRecordsPerFile=RECORDS_PER_FILE + 1
            )
        writer.options(**STAGED_CSV_OPTIONS).csv(attempt_dir)

    def find(self, source_name: str, run_date: date) -> str | None:
        """Return the directory of the latest successful attempt, or None if there is none."""
        return self._last_finished(self._run_folder(source_name, run_date))

    def read(self, source_name: str, run_date: date, schema: StructType) -> DataFrame:
        """Read the staged rows, applying `schema` by position. A malformed record fails the job."""
        attempt_dir = self.find(source_name, run_date)
        if attempt_dir is None:
            raise FileNotFoundError(f"{source_name} has not been staged for {run_date}")
        reader = self.spark.read.schema(schema).options(**STAGED_CSV_OPTIONS)
        return reader.csv(
            attempt_dir, header=True, mode="FAILFAST", maxColumns=len(schema) + 1
        )

    def quarantine(self) -> "StagingArea":
        """Return a separate area with the same layout for documents that could not be staged."""
        return StagingArea(self.spark, f"{self.root}/quarantine")

    def _folders_in(self, path: str) -> list[str]:
        return [
            f"{path}/{name}" for name in files.list_dir(self.spark, path) if "=" in name
        ]

    def _last_finished(self, run_dir: str) -> str | None:
        for attempt_dir in reversed(self._folders_in(run_dir)):
            if files.exists(self.spark, f"{attempt_dir}/_SUCCESS"):
                return attempt_dir
        return None

    def _run_folder(self, source_name: str, run_date: date) -> str:
        name = quote(source_name, safe="")
        if len(name) > MAX_DIR_NAME_LENGTH:
            name = sha256(name.encode()).hexdigest()
        return f"{self.root}/source_name={name}/run_date={run_date}"
