"""Utilities for directories and small files on any Hadoop-compatible file system."""

import json
import re
import uuid
from typing import Any
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and host, so it resolves identically on every machine."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = [
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    ]
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def temp_sibling_path(path: str) -> str:
    """Return a unique temporary path next to ``path``, prefixed with an underscore so readers ignore it."""
    return f"{path.rstrip('/').rpartition('/')[0] or '.'}/_draft-{uuid.uuid4().hex}"


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if ``new_path`` already exists."""
    fs, target_path = _get_fs_and_path(spark, new_path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, path)[1], target_path
    ):
        raise OSError(f"could not rename {path} to {new_path}")


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


class OwnedDirectory:
    """A directory that this object creates and can therefore safely delete. The path must not already exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._system, self._location = _get_fs_and_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._system.deleteOnExit(self._location)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file."""
    write_text(spark, path, json.dumps(content, indent=2, default=str) + "\n")


def commit_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a new JSON file atomically by renaming a temporary file."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, json.dumps(content))
    rename(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def pin_parameters(
    spark: SparkSession, path: str, choice: dict[str, Any], subject: str
) -> None:
    """Save an output's parameters on the first run, and raise ``ValueError`` if a later run uses different ones."""
    if not exists(spark, path):
        commit_json(spark, path, choice)
    elif (saved_params := read_json(spark, path)) != choice:
        raise ValueError(f"{path} belongs to another {subject}: {saved_params}")


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """List the ``path`` and ``length`` of the data files under a path, without opening them."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return reader.load(path).select("path", "length")


def list_all_files(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`list_files`, but include empty files, which Spark lists but does not scan."""
    listing = list_files(spark, path)
    paths = pa.array(
        (unquote(uri).replace(":///", ":/", 1) for uri in listing.inputFiles()),
        pa.string(),
    )
    return (
        spark.createDataFrame(pa.table({"path": paths}))
        .join(listing, "path", "left")
        .fillna(0)
    )


def get_arrow_fs_and_path(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and path, for use on executors."""
    scheme, host, fs_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", path, re.DOTALL
    ).groups()
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), fs_path
    return arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host or ''}{quote(fs_path)}"
    )
