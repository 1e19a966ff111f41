"""Makes this package importable in tasks, whether or not it is installed on the executors."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import shopmill
from shopmill.sources import files
from shopmill.sources.scratch import get_shared_dir

Batches = Iterator[pa.RecordBatch]

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to the executors once per application.

    Tasks import it instead of unpickling a copy, so workers keep their vocabularies cached across
    tasks. A package loaded from an archive has already been distributed and is skipped.
    """
    sc = spark.sparkContext
    package_dir = Path(shopmill.__file__).parent
    with _lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for file in [*package_dir.rglob("*.py"), *package_dir.rglob("*.json")]:
                archive.writestr(
                    file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
                )
        path = f"{files.HadoopTemporaryDirectory(spark, get_shared_dir(spark), 'code').path}/shopmill.zip"
        files.write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(files.get_qualified_uri(spark, path))
        _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow` after distributing this package to the executors."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)
