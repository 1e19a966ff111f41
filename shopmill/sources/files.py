"""Hadoop FileSystem helpers for small metadata files on local disk, HDFS or object storage."""

from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetching one "{path,path}" string from the JVM is much faster than a Py4J call per entry.
    statuses = fs.listStatus(hadoop_path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    if not joined_paths:
        return []
    parent = paths[0].getParent().toString().rstrip("/")
    return sorted(f",{joined_paths}".split(f",{parent}/")[1:])


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, including scheme and host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path, without scheme or host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def make_dir(spark: SparkSession, path: str) -> None:
    """Create the directory `path` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


class HadoopTemporaryDirectory:
    """A uniquely named temporary directory in `parent`, deleted on application exit unless kept."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent}/{label}-{uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)

    def keep_as(self, target: str) -> None:
        """Make the directory permanent by moving it to `target`, which must not exist."""
        move(self._spark, self.path, target)
        self._system.cancelDeleteOnExit(self._location)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory to `target`, which must not exist."""
    fs, source_path = _resolve_hadoop_path(spark, path)
    _, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(f"{target} was written by someone else")


def move_entries(
    spark: SparkSession, folder: str, target: str, names: Collection[str]
) -> None:
    """Move the named entries from `folder` to `target`, merging subdirectories present in both."""
    if not names:
        return
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path)
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    existing_names = set(list_dir(spark, target))
    for name in sorted(names):
        src, dst = f"{folder}/{name}", f"{target}/{name}"
        if name in existing_names and fs.getFileStatus(path_cls(dst)).isDirectory():
            move_entries(spark, src, dst, list_dir(spark, src))
        elif not fs.rename(path_cls(src), path_cls(dst)):
            raise OSError(f"could not move {src} to {dst}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, path).decode("utf-8")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write `content` to `path`, which must not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text_atomic(
    spark: SparkSession, path: str, text: str, draft_folder: str
) -> None:
    """Atomically write `text` to `path`, which must not exist, by renaming a temporary file."""
    temp_path = f"{draft_folder}/_draft-{uuid4().hex}"
    write_bytes(spark, temp_path, text.encode("utf-8"))
    move(spark, temp_path, path)
