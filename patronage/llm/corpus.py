"""Document table conventions and intermediate storage helpers shared by all operators."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.errors import SettingsError
from patronage.llm.kernels.arrays import BATCH_BYTES, ROW_BYTES
from patronage.llm.kernels.files import resolve_uri
from patronage.runtime import session_builder, get_shared_dir
from patronage.sources import storage

MAX_DOC_ID = 2**63 - 1
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_bytes(name: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")


def or_empty(name: str) -> Column:
    """Cast a column to string, keeping its name and replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def row_key() -> Column:
    """Return the document sort key: the id with nulls last, then the text hash."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))
    return F.struct(doc_id.alias("doc"), F.xxhash64(text_bytes()).alias("tie"))


def total_bytes(df: DataFrame, name: str = "text") -> int:
    """Return the size of a text column in bytes, including a per-row overhead."""
    return df.agg(F.sum(F.length(text_bytes(name)) + ROW_BYTES)).first()[0] or 0


def corpus_session(app_name: str) -> SparkSession.Builder:
    """Return a session builder for text workloads. These helpers never override its settings."""
    builder = session_builder(app_name).config(ARROW_BATCH_BYTES, str(BATCH_BYTES))
    return builder.config(SHUFFLE_CLEANUP, "true")


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Spark's default suits narrow rows. The JVM and Python both retain their largest batch's memory.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, str(BATCH_BYTES))


def new_folder(spark: SparkSession, folder: str | None = None) -> str:
    """Return the qualified ``folder``, which must be empty, or a new path in the shared directory."""
    if folder and storage.list_names(spark, folder):
        raise SettingsError(f"{folder} is not empty; choose another output")
    path = folder or f"{get_shared_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    return storage.qualify_path(spark, path)


def create_task_output_dir(spark: SparkSession, folder: str | None = None) -> str:
    """Return a ``new_folder`` for tasks to write to directly. Raise if pyarrow cannot resolve it."""
    folder = new_folder(spark, folder)
    try:
        resolve_uri(folder)
    except (pa.ArrowException, OSError) as error:
        raise SettingsError(f"pyarrow cannot write to {folder}: {error}") from error
    return folder


def store(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back.

    Downstream steps then survive executor loss and benefit from column pruning. Shuffle files are
    cleaned up after the write, unless the session explicitly configures otherwise.
    """
    spark = df.sparkSession
    folder = new_folder(spark, folder)
    is_cleanup_unset = spark.conf.get(SHUFFLE_CLEANUP, None) is None
    if is_cleanup_unset:
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(folder, compression="zstd")
    finally:
        if is_cleanup_unset:
            spark.conf.unset(SHUFFLE_CLEANUP)
    return spark.read.schema(df.schema).parquet(folder)


def cache_per_worker[T](
    spark: SparkSession, build: Callable[..., T], *parts
) -> Callable[[], T]:
    """Return a getter for ``build(*parts)``, which is lazily built once per Python worker.

    ``parts`` is broadcast, so the caller must ensure that its size is bounded.
    """
    broadcast = spark.sparkContext.broadcast({"parts": parts})

    def get_or_build():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(*cache["parts"])
        return cache["built"]

    return get_or_build
