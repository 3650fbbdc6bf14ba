"""Counts SentencePiece tokens with a finite-state transducer, without materialising them.

The vocabulary's merge rules are compiled once and broadcast. Each task splits its texts into
chunks, computes their state maps in parallel and composes them with a scan; see
``kernels.transducer``. The corpus is never shuffled.
"""

import functools
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from patronage.errors import SettingsError
from patronage.llm.corpus import cache_per_worker, text_bytes
from patronage.llm.kernels.arrays import slices_by_key
from patronage.llm.kernels.transducer import CHUNK, Transducer
from patronage.llm.merge_rules import compile_rules

BYTES_AT_ONCE = 2 << 20

# Synthetic texts that produce a count mismatch for unsupported model types or normalising models.
PROBE_TEXTS = (
    "",
    " a  b\t\n",
    "\ufb01 \uff21 e\u0301",
    "\U00013000\0",
    "<s>unbelievably",
)


def token_count(spark: SparkSession, model_path: str, text_col: str = "text") -> Column:
    """Return the SentencePiece token count of the full text, excluding BOS and EOS tokens.

    ``model_path`` must be a local BPE model file with byte fallback and no normalisation other than
    adding a leading space. Other models are rejected. Null or empty text has zero tokens.
    """
    get_transducer = cache_per_worker(
        spark, Transducer, *_compile_model(Path(model_path).read_bytes())
    )

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + CHUNK)
        counts = np.zeros(len(texts), np.int64)
        for _, batch_slice in slices_by_key(end_offsets // BYTES_AT_ONCE):
            decoded = [
                raw_text.decode(errors="replace")
                for raw_text in texts[batch_slice].to_pylist()
            ]
            counts[batch_slice] = get_transducer().count(decoded)
        return pa.array(counts)

    return count(text_bytes(text_col))


def with_token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Add or replace the ``n_bytes``, ``n_tokens`` and ``over_limit`` columns.

    The full text of every row is counted, including duplicates. A text of exactly ``limit`` tokens
    is within the limit. A very long text needs about eight times its size in memory in a single
    task. Empty input returns no rows.
    """
    count_columns = {"n_bytes": F.length(text_bytes()).cast("long")}
    count_columns["n_tokens"] = token_count(docs.sparkSession, model_path)
    return docs.withColumns(count_columns).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


@functools.lru_cache(maxsize=2)
def _compile_model(model_file: bytes) -> tuple:
    model = SentencePieceProcessor(model_proto=model_file)
    rules = compile_rules(model)
    if Transducer(*rules).count(PROBE_TEXTS).tolist() != [
        len(model.encode(text)) for text in PROBE_TEXTS
    ]:
        raise SettingsError(
            "only BPE models with byte fallback and no normalisation are supported"
        )
    return rules
