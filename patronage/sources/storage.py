"""Hadoop FileSystem helpers for marker and small metadata files. None of them deletes files."""

import hashlib
import json
from collections.abc import Iterable

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, creating parent directories as needed."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small JSON file."""
    write_text(spark, path, json.dumps(note, indent=2, default=str))


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file, returning an empty dict if it is missing or partially written."""
    try:
        return json.loads(_read_bytes(spark, path)) if exists(spark, path) else {}
    except json.JSONDecodeError:
        return {}


def digest(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash small files by their content and Spark tables by their part file names.

    Part file names include the write job's ID, so rewriting a table changes the digest.
    """
    hasher = hashlib.sha256()
    for path in filter(lambda path: exists(spark, path), paths):
        is_table = is_folder(spark, path)
        hasher.update(
            repr(
                list_names(spark, path) if is_table else _read_bytes(spark, path)
            ).encode()
        )
    return hasher.hexdigest()


def _read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
