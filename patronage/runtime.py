"""Helpers for session setup, checkpointing, repartitioning, concurrency and driver-side data."""

import itertools
import tempfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.errors import PatronageError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 12


def session_builder(app_name: str = "patronage") -> SparkSession.Builder:
    """Return a SparkSession builder tuned for these jobs. The tuning does not affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise PatronageError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="patronage-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory.

    Later passes skip its lineage, survive executor loss and read identical floating-point sums,
    so a customer at the median always falls on the same side of it.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if unset."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured) if configured else spark.sparkContext.defaultParallelism


def repartition_for_compute(df: DataFrame, key: str, *extra_keys: str) -> DataFrame:
    """Repartition by key to the full shuffle partition count before a compute-heavy step.

    Adaptive query execution sizes partitions by bytes and would coalesce such work into a few
    tasks. Keys must be exact values so that partitioning is deterministic across task retries.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), key, *extra_keys)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def iter_row_chunks(df: DataFrame, chunk_size: int) -> Iterable[Sequence[Row]]:
    """Iterate over a configuration table in chunks of at most ``chunk_size`` rows.

    A table that fits in one chunk is collected at once, and a larger one is fetched partition by
    partition. An empty table yields one empty chunk.
    """
    head = df.take(chunk_size + 1)
    if len(head) <= chunk_size:
        return [head]
    return itertools.batched(materialise(df).toLocalIterator(), chunk_size)
