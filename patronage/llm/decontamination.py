"""Finds benchmark questions and answers in training documents.

The word n-grams of all benchmark items are compiled into one Aho-Corasick automaton, which each
worker builds once and runs over each text in one pass. The corpus is never shuffled or persisted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from patronage.errors import InputError, SettingsError
from patronage.llm.corpus import cache_per_worker, text_bytes, total_bytes
from patronage.llm.kernels.automaton import MATCH_RESULT_TYPE, Matcher

MAX_WINDOW_WORDS = 1000


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for matching n-grams of length ``words`` from the benchmark's text ``fields``.

    The benchmark is broadcast, and building its automaton takes about 15 times its size in memory
    per worker. Benchmarks over ``max_bytes`` are rejected to avoid running out of memory: raise the
    limit if the workers have capacity, or check one benchmark suite at a time.
    """

    words: int = 10
    fields: Sequence[str] = ("text",)
    max_bytes: int = 128 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.words <= MAX_WINDOW_WORDS:
            raise SettingsError(f"a window has 1 to {MAX_WINDOW_WORDS:,} words")


DEFAULT_CONTAMINATION_CONFIG = ContaminationConfig()


def detect_contamination(
    benchmark: DataFrame,
    config: ContaminationConfig = DEFAULT_CONTAMINATION_CONFIG,
    text_col: str = "text",
) -> Column:
    """Return a struct of each text's total ``n_words``, its ``hits``, and the matched ``items``.

    Hits are maximal runs of matched words, given as half-open word and character ranges in the
    original text. Item ids are sorted as strings.

    A-Z is lower-cased, and words are split on non-alphanumeric ASCII characters. Null or empty
    texts and items have no words. A very long text takes about six times its size in memory.
    Duplicate items and items that share an id count once. An item without an id still matches but
    is not listed. An empty benchmark matches nothing.
    """
    field_texts = F.explode(F.array(*config.fields)).alias("text")
    items = benchmark.select(F.col("item_id").cast("string"), field_texts)
    items = items.withColumn("text", text_bytes()).distinct()
    if (n_bytes := total_bytes(items)) > config.max_bytes:
        raise InputError(
            f"the benchmark has {n_bytes:,} bytes, and max_bytes is {config.max_bytes:,}"
        )
    get_matcher = cache_per_worker(
        benchmark.sparkSession, Matcher, items.toArrow(), config.words
    )

    @F.arrow_udf(from_arrow_type(MATCH_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return get_matcher().scan(texts)

    return scan(text_bytes(text_col))


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = DEFAULT_CONTAMINATION_CONFIG,
) -> DataFrame:
    """Add or replace the ``contamination`` column with the result of ``detect_contamination``.

    Each row, including duplicates, is checked on its text alone. Empty input gives empty output.
    """
    return docs.withColumn("contamination", detect_contamination(benchmark, config))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = DEFAULT_CONTAMINATION_CONFIG,
) -> DataFrame:
    """Drop rows that contain any benchmark n-gram, keeping all columns."""
    return docs.where(F.size(detect_contamination(benchmark, config).hits) == 0)
