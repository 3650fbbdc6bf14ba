"""Fingerprints for detecting changes to input files and settings between runs."""

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.settings import Settings
from patronage.sources.readers import has_table, locate_invoice_lines, locate_table


def input_fingerprint(
    spark: SparkSession, source: str, settings: Settings, *tables: str
) -> str:
    """Hash the settings and the file metadata of the invoice lines and any additional ``tables``.

    Only paths, sizes and modification times are used; no file is opened. A catalog table exposes
    no such metadata, so its fingerprint never matches a previous run.
    """
    lines_path, lines_format = locate_invoice_lines(
        spark, source, settings.source_format
    )
    if lines_format == "table":
        return uuid.uuid4().hex
    existing_tables = [name for name in tables if has_table(spark, source, name)]
    paths = [
        lines_path,
        *(locate_table(spark, source, name)[0] for name in existing_tables),
    ]
    return files_fingerprint(spark, paths, settings)


def files_fingerprint(spark: SparkSession, paths: list[str], settings: object) -> str:
    """Hash ``settings`` and the path, size and modification time of every file under ``paths``."""
    count, checksum = (
        _read_file_metadata(spark, paths)
        .agg(F.count("*"), F.bit_xor("identity"))
        .first()
    )
    return hashlib.sha256(f"{count} {checksum} {settings}".encode()).hexdigest()[:32]


def build_new_files_filter(
    spark: SparkSession, path: str, bookmark: list | None
) -> tuple[Column, list]:
    """Return a predicate for files newer than ``bookmark``, and a bookmark covering all files.

    If the previously seen files have changed in any way, the predicate matches every file. Read
    the table after this call so that it includes every file covered by the new bookmark.
    """
    last_mtime, expected_checksum = bookmark or (None, None)
    seen_files_checksum = F.bit_xor(
        F.when(F.col("time") <= last_mtime, F.col("identity"))
    )
    agg_exprs = seen_files_checksum, F.max("time"), F.bit_xor("identity")
    actual_checksum, *new_bookmark = (
        _read_file_metadata(spark, [path]).agg(*agg_exprs).first()
    )
    if expected_checksum is None or actual_checksum != expected_checksum:
        return F.lit(True), new_bookmark
    return F.unix_micros("_metadata.file_modification_time") > last_mtime, new_bookmark


def _read_file_metadata(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.load(paths, "binaryFile", recursiveFileLookup=True).select(
        F.unix_micros("modificationTime").alias("time"),
        F.xxhash64("path", "length", "modificationTime").alias("identity"),
    )
