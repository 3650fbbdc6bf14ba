"""Writes a corpus as compressed token ids for model training, and reads them back.

Texts are range-partitioned by id, and each task encodes its partition into one file in the format
defined in ``kernels.planes``. The ``manifest`` table lists the files in order. It is committed
last, so its presence marks the folder as complete.
"""

import itertools
import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from patronage.errors import SettingsError
from patronage.llm.corpus import (
    create_task_output_dir,
    cache_per_worker,
    row_key,
    store,
    text_bytes,
    total_bytes,
)
from patronage.llm.kernels.arrays import rows_to_batches, slice_by_bytes, iter_rows
from patronage.llm.kernels.files import open_file, write_file_atomically
from patronage.llm.kernels.planes import TokenLayout, TokenFile, write_tokens
from patronage.llm.kernels.word_encoder import Encoder
from patronage.runtime import shuffle_partitions
from patronage.sources import storage

BYTES_AT_ONCE = 1 << 20
MANIFEST_SCHEMA = pa.schema(
    {"name": "string"} | dict.fromkeys(["n_docs", "n_tokens", "n_bytes"], "int64")
)
DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": "int64", "start": "int64", "n_tokens": "int64", "ids": "binary"}
)


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    folder: str | None = None,
    plane_bits: int = 8,
    ids_per_block: int = 1 << 16,
    text_bytes_per_file: int = 512 << 20,
) -> str:
    """Tokenize each text, append ``eos_id``, and write the token ids in ``doc_id`` order.

    ``tokenizer_path`` is a local JSON file in the ``tokenizers`` library format. The output folder
    must be empty and defaults to a new directory under the shared folder. Returns its path.

    Null or empty text produces only the EOS id. A very long text is encoded in one piece and needs
    about ten times its size in memory. Duplicate rows are all written. Null ids sort last, and ties
    on id are broken by a hash of the text. Other columns are ignored, and empty input produces no
    token files.
    """
    if plane_bits not in (1, 8) or ids_per_block < 1 or not 0 <= eos_id < 2**32:
        raise SettingsError(
            "planes have 1 or 8 bits, blocks hold an id, and ids fit in 32 bits"
        )
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    layout = TokenLayout(2 if max_token_id < 2**16 else 4, plane_bits, ids_per_block)
    folder, get_encoder = create_task_output_dir(spark, folder), cache_per_worker(
        spark, Encoder, tokenizer_json
    )

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        eos_bytes = np.uint32(eos_id).tobytes()
        for batch in batches:
            for batch_slice in slice_by_bytes(batch["text"], BYTES_AT_ONCE):
                doc_ids, texts = (
                    column[batch_slice].to_pylist() for column in batch.columns
                )
                for doc_id, ids in zip(
                    doc_ids, get_encoder().encode(texts), strict=True
                ):
                    yield doc_id, np.frombuffer(ids + eos_bytes, np.uint32)
                pa.default_memory_pool().release_unused()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_doc := next(documents := encode_documents(batches), None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():08d}.tokens"
        documents = itertools.chain([first_doc], documents)
        file_stats = write_file_atomically(
            f"{folder}/{file_name}", lambda out: write_tokens(out, documents, layout)
        )
        yield from rows_to_batches([(file_name, *file_stats)], MANIFEST_SCHEMA, 1)

    num_files = max(
        shuffle_partitions(spark), math.ceil(total_bytes(docs) / text_bytes_per_file)
    )
    texts = docs.select(
        row_key().alias("key"), F.col("doc_id").cast("long"), text_bytes().alias("text")
    ).select("key.*", "doc_id", "text")
    sorted_texts = texts.repartitionByRange(
        num_files, "doc", "tie"
    ).sortWithinPartitions("doc", "tie")
    manifest = sorted_texts.select("doc_id", "text").mapInArrow(
        write_partition, from_arrow_schema(MANIFEST_SCHEMA)
    )
    store(manifest, f"{folder}/manifest")
    return folder


def token_id_count(
    spark: SparkSession, tokenizer_path: str, text_col: str = "text"
) -> Column:
    """Return the number of ids ``write_token_files`` writes for the full text, including EOS."""
    get_encoder = cache_per_worker(
        spark, Encoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counts = []
        for batch_slice in slice_by_bytes(texts, BYTES_AT_ONCE):
            counts += [
                len(ids) // 4 + 1
                for ids in get_encoder().encode(texts[batch_slice].to_pylist())
            ]
            pa.default_memory_pool().release_unused()
        return pa.array(counts, pa.int64())

    return count(text_bytes(text_col))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, with its index (``place``) and corpus token offset (``start``)."""
    window = Window.orderBy("name")
    manifest = spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA)).parquet(
        f"{folder}/manifest"
    )
    start_offset = F.sum("n_tokens").over(window) - F.col("n_tokens")
    return manifest.withColumns(
        {"place": F.row_number().over(window) - 1, "start": start_offset}
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus token offset (``start``), ``n_tokens`` and ``ids``.

    The token ids are packed as little-endian unsigned 32-bit integers.
    """
    folder = storage.qualify_path(spark, folder)

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for file in iter_rows(batches):
            with open_file(f"{folder}/{file['name']}") as stream:
                for doc_id, start, ids in TokenFile(stream).documents():
                    yield doc_id, file["start"] + start, len(ids), ids.tobytes()

    manifest = read_manifest(spark, folder)
    return manifest.repartitionById(max(manifest.count(), 1), "place").mapInArrow(
        lambda batches: rows_to_batches(read_documents(batches), DOCUMENT_SCHEMA, 512),
        from_arrow_schema(DOCUMENT_SCHEMA),
    )
