"""A globally sorted index of WARC captures, built with an external merge sort.

Each task that reads archives sorts its own captures, and these sorted runs are persisted. The runs
are then range-partitioned by key, and a loser tree merges the run slices in each partition. The key
ends with the record's location, so even a single URL's captures can span many partitions.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.corpus import store
from patronage.llm.kernels.loser_tree import merge_table
from patronage.llm.warc import read_archives
from patronage.runtime import shuffle_partitions

INDEX_KEY = ("url_key", "timestamp", "file", "offset")
ROW_BITS = 33


def url_key(url: Column) -> Column:
    """Return a SURT-style key that sorts a site's pages together, e.g. ``com,example)/a?b=1&c=2``.

    The key ignores case, scheme, user info, ``www.``, default port, fragment and parameter order.
    """
    stripped_url = F.regexp_replace(
        F.lower(F.trim(url)), r"(?s)^[a-z][a-z0-9+.-]*://([^/?#@]*@)?|#.*", ""
    )
    pattern = (
        r"(?s)^(?:www\d*\.)?([^/?]*?)(?::80|:443|(:\d+))?(?:/([^?]*))?(?:\?(.*))?\z"
    )
    host, port, path, query = (
        F.regexp_extract(stripped_url, pattern, group) for group in (1, 2, 3, 4)
    )
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    sorted_query = F.array_join(
        F.sort_array(F.split(F.nullif(query, F.lit("")), "&")), "&"
    )
    return F.concat_ws(
        "?", F.concat(reversed_host, port, F.lit(")/"), path), sorted_query
    )


def index_archives(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    range_captures: int = 500_000,
) -> DataFrame:
    """Index a directory of archives by URL key and timestamp, writing Parquet to ``output_dir``.

    Read in file name order, the index lists each URL's captures chronologically, with ``position``
    increasing throughout. ``range_captures`` bounds the captures merged per task. A record without
    a URL or date gets an empty key or timestamp. Ties are broken by archive file and offset.
    """
    timestamp = F.substring(
        F.regexp_replace(F.coalesce("warc_date", F.lit("")), r"\D", ""), 1, 14
    )
    captures = read_archives(spark, archive_dir, with_payloads=False).drop("payload")
    captures = captures.withColumns(
        {"url_key": url_key(F.col("url")), "timestamp": timestamp}
    )
    sorted_runs = store(_numbered(captures.sortWithinPartitions(*INDEX_KEY)))

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            yield from merge_table(
                pa.Table.from_batches(buffered), "run", INDEX_KEY
            ).to_batches(10_000)

    n_partitions = max(
        shuffle_partitions(spark), math.ceil(sorted_runs.count() / range_captures)
    )
    slices = sorted_runs.repartitionByRange(
        n_partitions, *INDEX_KEY
    ).sortWithinPartitions("position")
    slices = slices.withColumn("run", F.shiftright("position", ROW_BITS)).drop(
        "position"
    )
    return store(
        _numbered(slices.mapInArrow(merge_runs, slices.schema).drop("run")), output_dir
    )


def capture_history(index: DataFrame, url: str) -> DataFrame:
    """Return a URL's captures, oldest first. Parquet statistics prune the rest of the index."""
    key = index.sparkSession.range(1).select(url_key(F.lit(url))).first()[0]
    return index.filter(F.col("url_key") == key).orderBy("position")


def _numbered(df: DataFrame) -> DataFrame:
    """Add an increasing ``position``, with the partition id above its lowest ``ROW_BITS`` bits."""
    return df.withColumn("position", F.monotonically_increasing_id())
