"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from patronage.runtime import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SYLLABLES = "ba de ki lo mu na pe ri so tu va we ßö né 語".split()

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "shard task key doc tie node root row stays count counts contamination n_bytes n_tokens tokens "
    "identity draw epochs reads weight domain kept fences n_words payload digest capture original "
    "segment turns before size toxic score a.b at number length block position origin found rank"
).split()


def random_text(seed: int, n_words: int) -> str:
    """Generate a random word sequence that is unlikely to repeat across seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(SYLLABLES) + "x"
    return " ".join(words)


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, unusual characters, long text and duplicate IDs and rows."""
    return [
        (-5, None),
        (900, ""),
        (901, " \t\n\r\x0b\x0c"),
        (902, "\0\0 É é İ ǅ ΟΔΟΣ é   \x1c\x85 😀 ▁ <|endoftext|> <s> it's 12.5"),
        (903, random_text(903, 30_000)),
        (904, "a" * 3000),
        (905, random_text(905, 60)),
        (905, random_text(905, 60)),
        (905, random_text(906, 60)),
        (None, random_text(907, 60)),
        (None, None),
        (2**62, random_text(907, 60)),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame of documents, filling missing columns with nulls."""
    padded = [(*row, *[None] * (4 - len(row))) for row in rows]
    return with_clashing_columns(
        create_local_df(spark, padded, DOCUMENTS_SCHEMA).repartition(3)
    )


def turns_table(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame of conversation turns."""
    return with_clashing_columns(
        create_local_df(spark, rows, TURNS_SCHEMA).repartition(3)
    )


def write_corpus(
    spark: SparkSession,
    data_dir: Path,
    rows: Iterable,
    labels: Iterable = (),
    items: Iterable = (),
) -> str:
    """Write documents, toxicity labels and benchmark items to ``data_dir`` and return its path."""
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark = create_local_df(spark, items, "item_id long, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns named after the operators' internal columns to expose name collisions."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def sort_in_corpus_order(rows: Iterable[Sequence]) -> list[tuple[int | None, bytes]]:
    """Return (ID, text bytes) pairs sorted by ID, nulls last, then by Spark's xxhash64 of the text."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            row[0],
            int.from_bytes(xxh64_digest(row[1], 42), signed=True),
        )

    return sorted(((row[0], (row[1] or "").encode()) for row in rows), key=sort_key)


def as_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def tokenizer_file(name: str) -> str:
    """Return the path to a public tokenizer, or skip the test if ``TOKENIZER_DIR`` is unset."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return str(Path(os.environ["TOKENIZER_DIR"], name))
