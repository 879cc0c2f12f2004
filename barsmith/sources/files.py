"""Small-file utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import json
import uuid
from itertools import count, takewhile
from typing import Any

from pyspark.sql import DataFrame, SparkSession

COMPLETION_MARKER = "_complete.json"


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether the location is an existing folder."""
    file_system, path = _resolve(spark, location)
    return file_system.isDirectory(path)


def has_contents(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder exists and is not empty."""
    file_system, path = _resolve(spark, folder)
    return file_system.exists(path) and file_system.listStatusIterator(path).hasNext()


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's direct children. A missing folder yields an empty list."""
    file_system, path = _resolve(spark, folder)
    statuses = file_system.listStatus(path) if file_system.exists(path) else []
    return [status.getPath().getName() for status in statuses]


def contains_only_matching(spark: SparkSession, location: str, names: str) -> bool:
    """Return whether the location is missing or is a folder whose entries all match a glob."""
    file_system, path = _resolve(spark, location)
    if not file_system.exists(path):
        return True
    matching = file_system.listStatus(
        path, spark._jvm.org.apache.hadoop.fs.GlobFilter(names)
    )
    return file_system.isDirectory(path) and len(matching) == len(
        file_system.listStatus(path)
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)


def require_exists(spark: SparkSession, location: str) -> str:
    """Return ``location``, or raise ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, location):
        raise FileNotFoundError(f"No file or folder at {location}")
    return location


def write_json(spark: SparkSession, location: str, value: Any) -> None:
    """Serialize ``value`` as JSON and write it with ``write_bytes``."""
    write_bytes(spark, location, f"{json.dumps(value, indent=2)}\n".encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write to a temporary file and rename it, so an existing file stays intact until replaced."""
    file_system, path = _resolve_without_checksums(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if not file_system.rename(temp_path, path):
        hadoop = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(temp_path, path, rename_options)


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a JSON document, or return None if the file is missing or empty."""
    file_system, path = _resolve_without_checksums(spark, location)
    if not file_system.exists(path) or file_system.getFileStatus(path).getLen() == 0:
        return None
    return json.loads(read_bytes(spark, location))


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read an entire file as bytes."""
    file_system, path = _resolve_without_checksums(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def find_numbered_folders(spark: SparkSession, prefix: str) -> tuple[list[str], str]:
    """Return the consecutive completed folders ``<prefix>0``, ``<prefix>1``, ... and the next path."""
    folders = (f"{prefix}{number}" for number in count())
    completed = list(
        takewhile(
            lambda folder: exists(spark, f"{folder}/{COMPLETION_MARKER}"), folders
        )
    )
    return completed, f"{prefix}{len(completed)}"


def mark_complete(spark: SparkSession, folder: str) -> None:
    write_json(spark, f"{folder}/{COMPLETION_MARKER}", True)


class WorkingCopy:
    """A temporary Parquet copy of a DataFrame in a unique folder, deleted by ``discard``."""

    def __init__(self, rows: DataFrame, parent_folder: str):
        self._spark = rows.sparkSession
        self.folder = f"{parent_folder}/copy_{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(self.folder)

    def discard(self) -> None:
        file_system, path = _resolve(self._spark, self.folder)
        file_system.delete(path, True)


def _resolve(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _resolve_without_checksums(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Resolve a path, bypassing local checksum files, which cannot be replaced atomically with the data."""
    file_system, path = _resolve(spark, location)
    is_local = file_system.getUri().getScheme() == "file"
    return file_system.getRawFileSystem() if is_local else file_system, path
