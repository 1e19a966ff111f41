"""Scratch directories on storage shared by all executors."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shopmill.sources.files import HadoopTemporaryDirectory

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_local_temp_dir_lock = threading.Lock()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return this process's temporary directory, which is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="shopmill-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    with _local_temp_dir_lock:
        return f"file:{_get_local_temp_dir().name}"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that lasts until its `scratch_scope` or application ends."""
    temp_dir = HadoopTemporaryDirectory(spark, get_shared_dir(spark), label)
    if (scope := _scope.get()) is not None:
        scope.callback(temp_dir.discard)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch directories created in the block, so long jobs do not accumulate them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to shared storage as Parquet and read them back, using `spark` if given.

    This truncates the lineage, and the result survives executor loss. Spark also gets accurate size
    statistics, so a join broadcasts the result only if it is small. Otherwise both sides are
    shuffled, which lets adaptive query execution split skewed partitions.
    """
    spark = spark or rows.sparkSession
    scratch_dir = create_scratch_dir(spark, "step")
    rows.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)
