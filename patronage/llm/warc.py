"""Writes web pages to WARC archives with payload deduplication, and reads them back."""

import itertools
import math
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from patronage.llm.corpus import create_task_output_dir, store, text_bytes
from patronage.llm.kernels.arrays import rows_to_batches, iter_rows
from patronage.llm.kernels.files import open_file, write_file_atomically
from patronage.llm.kernels.warc_records import (
    GZIP_WBITS,
    RECORD_SCHEMA,
    members,
    parse_record,
    write_records,
)
from patronage.operators.skew import salted_join
from patronage.runtime import materialise, shuffle_partitions

MANIFEST_SCHEMA = pa.schema(
    {"name": "string", "n_records": "int64", "n_bytes": "int64"}
)


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    crawled_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    payload_bytes_per_file: int = 2 << 30,
    gzip_level: int = 4,
) -> str:
    """Write one WARC record per row of ``pages`` (page_id, url, html) and return the output folder.

    Among rows with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    ``page_id`` becomes a response record and the rest become revisit records. The record date comes
    from the optional ``fetched_at`` column, falling back to ``crawled_at``, then the current time.
    The folder must be empty and defaults to a new directory under the shared folder. Its
    ``manifest`` table is committed last.

    Null HTML is treated as empty, and a null URL becomes about:blank. Null ids sort last. Duplicate
    rows each get their own record id and are written as revisits of the first. A very large page
    is a single record, held entirely in task memory. Other columns are ignored, and empty input
    produces no archives.
    """
    spark = pages.sparkSession
    folder = create_task_output_dir(spark, folder)
    captures = _prepare_captures(pages, crawled_at or datetime.now(UTC))
    metadata = materialise(
        captures.withColumn("size", F.length("payload")).drop("payload")
    )
    total_bytes = metadata.agg(F.sum("size")).first()[0] or 0
    num_files = max(
        shuffle_partitions(spark), math.ceil(total_bytes / payload_bytes_per_file)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_row := next(rows := iter_rows(batches), None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():08d}.warc.gz"
        rows = itertools.chain([first_row], rows)
        file_stats = write_file_atomically(
            f"{folder}/{file_name}", lambda out: write_records(out, rows, gzip_level)
        )
        yield from rows_to_batches([(file_name, *file_stats)], MANIFEST_SCHEMA, 1)

    originals = _find_original_captures(
        metadata.where(F.col("size") >= min_revisit_bytes)
    )
    captures, originals = (
        df.repartition(num_files, "capture") for df in (captures, originals)
    )
    records = captures.join(originals, "capture", "left").sortWithinPartitions(
        "capture"
    )
    store(
        records.mapInArrow(write_partition, from_arrow_schema(MANIFEST_SCHEMA)),
        f"{folder}/manifest",
    )
    return folder


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read response and revisit records, with their locations, from a folder's ``*.warc.gz`` files.

    Files are streamed, so they can be any size. A corrupt file fails the job.
    """

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for file in iter_rows(batches):
            with open_file(file["path"]) as stream:
                for offset, length, record in members(stream):
                    if fields := parse_record(record, with_payloads):
                        yield *fields, file["path"], offset, length

    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc.gz").select(
        "path"
    )
    return files.mapInArrow(
        lambda batches: rows_to_batches(read_records(batches), RECORD_SCHEMA, 512),
        from_arrow_schema(RECORD_SCHEMA),
    )


def fetch_records(captures: DataFrame) -> DataFrame:
    """Fetch the record at each index row's ``file``, ``offset`` and ``length``."""

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for path, rows in itertools.groupby(
            iter_rows(batches), lambda row: row["file"]
        ):
            with open_file(path) as stream:
                for row in rows:
                    record = zlib.decompress(
                        stream.read_at(row["length"], row["offset"]), GZIP_WBITS
                    )
                    yield *parse_record(record, True), *row.values()

    locations = captures.select("file", "offset", "length").sortWithinPartitions(
        "file", "offset"
    )
    return locations.mapInArrow(
        lambda batches: rows_to_batches(read_records(batches), RECORD_SCHEMA, 512),
        from_arrow_schema(RECORD_SCHEMA),
    )


def _prepare_captures(pages: DataFrame, crawled_at: datetime) -> DataFrame:
    """Normalise pages to WARC fields and add a ``capture`` key shared only by identical rows."""
    warc_date = F.lit(f"{crawled_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    if "fetched_at" in pages.columns:
        warc_date = F.coalesce(
            _format_warc_date(F.col("fetched_at").cast("timestamp")), warc_date
        )
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        warc_date.alias("warc_date"),
        text_bytes("html").alias("payload"),
        F.sha2(text_bytes("html"), 256).alias("digest"),
    )
    key_json = F.to_json(F.struct("page_id", "url", "warc_date", "digest"))
    return captures.withColumn("capture", F.substring(F.sha2(key_json, 256), 1, 32))


def _format_warc_date(timestamp: Column) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_string = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast(
        "string"
    )
    return F.concat(F.translate(utc_string, " ", "T"), F.lit("Z"))


def _find_original_captures(metadata: DataFrame) -> DataFrame:
    """Map each capture of a duplicated payload to its first capture, without shuffling payloads."""
    sort_key = F.struct(
        F.isnull("page_id").alias("is_last"), "page_id", "warc_date", "url", "capture"
    )
    originals = metadata.groupBy("digest").agg(
        F.min(sort_key).alias("original"), F.count("*").alias("n")
    )
    duplicates = salted_join(metadata, originals.where("n > 1"), ["digest"], "inner")
    return duplicates.select("capture", "original").distinct()
