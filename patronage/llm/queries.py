"""Queries that run each operator with its production settings on the full tables of a data folder.

The tables are ``documents``, ``labels``, ``benchmark`` and ``pages``. Tokenizer files are looked up
in the ``tokenizers`` folder, which defaults to the TOKENIZER_DIR environment variable.
"""

import functools
import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from patronage.errors import SettingsError
from patronage.llm.capture_index import index_archives
from patronage.llm.chat import extract_loss_texts, parse_turns, build_window_tables
from patronage.llm.corpus import use_small_batches
from patronage.llm.decontamination import with_contamination
from patronage.llm.jaccard_join import find_similar_groups
from patronage.llm.kernels.arrays import rows_to_batches
from patronage.llm.kernels.edits import REPAIR_METRICS, reports
from patronage.llm.language_id import detect_language, fit_profiles
from patronage.llm.mixing import Mixture, MixtureConfig
from patronage.llm.quality import evaluate_quality
from patronage.llm.repair import ConversationRepair
from patronage.llm.resampling import ResamplingConfig, rank_by_importance
from patronage.llm.substring_dedup import deduplicate_substrings
from patronage.llm.token_counts import with_token_counts
from patronage.llm.token_estimates import build_vocabulary_estimator
from patronage.llm.token_files import (
    token_id_count,
    read_token_files,
    write_token_files,
)
from patronage.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from patronage.llm.warc import write_archives
from patronage.sources.readers import read_raw_table

ID_TOKENIZER, END_ID = "word_bpe_49k.json", 2
COUNT_TOKENIZER = "piece_bpe_32k.model"

DOMAIN_SOURCES = {
    "web": range(10),
    "news": range(10, 15),
    "books": range(15, 18),
    "wiki": (18, 19),
}
TRAINING_MIX = MixtureConfig(
    domains={
        f"src{n}": domain
        for domain, source_ids in DOMAIN_SOURCES.items()
        for n in source_ids
    },
    weights={
        "domain": {"web": 8, "news": 4, "books": 4, "wiki": 4},
        "lang": {"en": 2, "de": 1, "fr": 1, "es": 1},
    },
    share=1.0,
    max_epochs=2,
)
BENCHMARK_RESAMPLING_CONFIG = ResamplingConfig(
    longest=1, buckets=10_000, min_words=20, share=0.1, seed=2024
)

# (remainder, divisor): a document is held out of training if crc32(doc_id) % divisor == remainder.
TOXICITY_FOLD, LANGUAGE_FOLD = (0, 5), (2, 4)


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return how much of each document duplicates earlier text, and a digest of the remainder."""
    removed_bytes = F.col("n_bytes") - F.length("kept")
    return deduplicate_substrings(_read_documents(spark, source)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, source: str
) -> ToxicityModel:
    """Train a toxicity model on the folder's labels, holding out one fifth for testing."""
    labels = read_raw_table(spark, source, "labels")
    return fit_toxicity(docs, labels.where(~_is_held_out(*TOXICITY_FOLD)))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    docs = _read_documents(spark, source)
    score = toxicity_score(train_toxicity_model(spark, docs, source)).alias("score")
    scored = docs.select(
        "doc_id", _is_held_out(*TOXICITY_FOLD).alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and which items match."""
    tables = _read_documents(spark, source), read_raw_table(spark, source, "benchmark")
    contamination = with_contamination(*tables).select("doc_id", "contamination.*")
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(hits, 0L, (words, hit) -> words + hit.end_word - hit.first_word) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "size(hits) > 0 AS contaminated",
    )


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages to WARC archives and return each page's record from the merged index."""
    index = index_archives(
        spark, write_archives(read_raw_table(spark, source, "pages"))
    )
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return find_similar_groups(_read_documents(spark, source))


def export_token_ids(
    docs: DataFrame, tokenizers: str | None = None, output: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's offset, length and token id checksum."""
    folder = write_token_files(
        docs, _tokenizer(tokenizers, ID_TOKENIZER), END_ID, output
    )
    stored = read_token_files(docs.sparkSession, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def compute_id_tokenizer_digest(tokenizers: str | None = None) -> str:
    """Return the tokenizer file's SHA-256, to check that counting and export used the same file."""
    return hashlib.sha256(
        Path(_tokenizer(tokenizers, ID_TOKENIZER)).read_bytes()
    ).hexdigest()


def stored_token_ids(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Run ``export_token_ids`` on all documents."""
    return export_token_ids(_read_documents(spark, source), tokenizers)


def build_token_id_mixture(
    docs: DataFrame, recipe: MixtureConfig = TRAINING_MIX, tokenizers: str | None = None
) -> Mixture:
    """Build a mixture whose budget is measured in the token ids that ``export_token_ids`` writes."""
    return Mixture(
        docs,
        recipe,
        token_id_count(docs.sparkSession, _tokenizer(tokenizers, ID_TOKENIZER)),
    )


def training_mixture(
    spark: SparkSession,
    source: str,
    recipe: MixtureConfig = TRAINING_MIX,
    tokenizers: str | None = None,
) -> DataFrame:
    """Return the mixture's documents, once per epoch in which they appear."""
    return build_token_id_mixture(
        _read_documents(spark, source), recipe, tokenizers
    ).documents()


def chat_digests(turns: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Format conversations into windows, and hash the turns and loss text parsed back from them."""
    token_estimator = build_vocabulary_estimator(
        _tokenizer(tokenizers, COUNT_TOKENIZER)
    )
    digests = map(digest_windows, build_window_tables(turns, tokens=token_estimator))
    return functools.reduce(DataFrame.union, digests)


def digest_windows(windows: DataFrame) -> DataFrame:
    """Return checksums of the turns and loss text parsed from each conversation's windows.

    SHA-256 does not support partial aggregation, so this check collects each conversation's text
    into one row. Only long conversations need a shuffle for that.
    """
    turns = F.slice("turns", F.col("n_context") + 1, F.size("turns"))
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    targets = F.array_join(
        extract_loss_texts(F.col("formatted"), F.col("loss_spans")), ""
    )
    parsed_windows = windows.withColumn(
        "turns", parse_turns(F.col("formatted"))
    ).withColumns(
        {"n_turns": F.size(turns), "lines": F.array_join(lines, ""), "targets": targets}
    )

    def hash_column(name: str) -> Column:
        sorted_parts = F.sort_array(F.collect_list(F.struct("first_turn", name)))
        return F.sha2(F.array_join(sorted_parts[name], ""), 256)

    return parsed_windows.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        hash_column("lines").alias("turns_sha256"),
        F.sum(F.length("targets")).alias("loss_chars"),
        hash_column("targets").alias("loss_sha256"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
        F.count("*").alias("n_windows"),
    )


def document_token_counts(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context."""
    docs = _read_documents(spark, source)
    counts_df = with_token_counts(docs, _tokenizer(tokenizers, COUNT_TOKENIZER))
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text counts and whether it passes the quality rules."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(_read_documents(spark, source))
    violations = F.array_join("broken", ",").alias("broken_rules")
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", violations)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Detect each document's language, using profiles trained on the three quarters not held out."""
    docs = _read_documents(spark, source)
    is_held_out = _is_held_out(*LANGUAGE_FOLD)
    language = detect_language(fit_profiles(docs.where(~is_held_out)))
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), language.alias("it")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "it.lang AS lang_pred", "it.score", "it.margin"
    )


def importance_sample(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's similarity to the benchmark, and rank the 10% that are sampled."""
    target = read_raw_table(spark, source, "benchmark")
    return rank_by_importance(
        _read_documents(spark, source), target, BENCHMARK_RESAMPLING_CONFIG
    )


def repair_digests(repair: ConversationRepair) -> DataFrame:
    """Return each conversation's metrics, edit ``audit`` and a digest of its repaired turns.

    The digest covers the ``role:text`` lines. SHA-256 does not support partial aggregation, so this
    check streams all blocks of a long conversation through one task.
    """
    lines = F.expr("array_join(transform(turns, t -> t.role || ':' || t.text), '\\n')")
    columns = (
        "conv_id",
        "block",
        *REPAIR_METRICS,
        "audit",
        lines.cast("binary").alias("lines"),
    )
    single_block_df, *multi_block_dfs = (
        blocks.select(*columns) for blocks in repair.block_tables()
    )
    sorted_dfs = (
        df.repartition("conv_id").sortWithinPartitions(*columns[:2])
        for df in multi_block_dfs
    )
    blocks = functools.reduce(DataFrame.union, sorted_dfs, single_block_df)
    schema = blocks.selectExpr(
        "conv_id", *REPAIR_METRICS, "audit", "audit AS repaired_sha256"
    ).schema
    arrow_schema = to_arrow_schema(schema)
    return blocks.mapInArrow(
        lambda batches: rows_to_batches(reports(batches), arrow_schema, 1024), schema
    )


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    use_small_batches(spark)
    return read_raw_table(spark, source, "documents")


def _is_held_out(remainder: int, divisor: int) -> Column:
    return F.equal_null(
        F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(remainder)
    )


def _tokenizer(folder: str | None, name: str) -> str:
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise SettingsError(
            "name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return str(Path(folder, name))
