"""Language identification based on n-gram rank order.

Cavnar and Trenkle (1994), "N-gram-based text categorization". A profile lists the most frequent
n-grams of a language or a document. The distance between the two is the sum of the rank differences
over the document's n-grams; an n-gram missing from the language profile gets the maximum penalty.

Profiles are fitted on all labelled texts. Counts are pre-aggregated within each task and no text is
shuffled, so the corpus may be arbitrarily skewed by language.
"""

from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from patronage.errors import InputError, SettingsError
from patronage.llm.corpus import cache_per_worker, text_bytes
from patronage.llm.kernels.profiles import (
    MAX_NGRAM_LENGTH,
    NGRAM_COUNT_SCHEMA,
    LANGUAGE_PREDICTION_TYPE,
    LanguageProfiles,
    tally_grams,
)
from patronage.operators.ranking import with_position
from patronage.operators.skew import join_lookup_table
from patronage.runtime import materialise

MAX_PROFILE_ENTRIES = 8_000_000


@dataclass(frozen=True)
class ProfileSizes:
    """The maximum number of n-grams in a ``document`` profile and in a ``language`` profile.

    A longer language profile helps with very short texts, whose n-grams are mostly rare.
    """

    document: int = 400
    language: int = 4000

    def __post_init__(self) -> None:
        if not 1 <= self.document <= self.language:
            raise SettingsError(
                "a document's profile must hold from 1 n-gram to a language's"
            )


DEFAULT_SIZES = ProfileSizes()


def fit_profiles(docs: DataFrame, sizes: ProfileSizes = DEFAULT_SIZES) -> DataFrame:
    """Fit profiles on ``docs`` (text, lang), returning ``lang``, zero-based ``rank`` and ``gram``.

    Frequency ties are broken by the n-gram's bytes. Rows with a null language or no letters are
    skipped, duplicate rows are all counted, and other columns are ignored. Empty input produces no
    profiles.
    """
    texts = docs.select(
        F.col("lang").cast("string"), text_bytes().alias("text")
    ).dropna()
    partial_counts = texts.mapInArrow(
        tally_grams, from_arrow_schema(NGRAM_COUNT_SCHEMA)
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    indexed, _ = with_position(counts, "lang", F.desc("n"), "gram")
    lang_offsets = materialise(
        indexed.groupBy("lang").agg(F.min("position").alias("first"))
    )
    top_ngrams = join_lookup_table(indexed, lang_offsets, ["lang"]).where(
        f"position - first < {sizes.language}"
    )
    unpack_expr = f"unhex(regexp_replace(lpad(hex(gram), {2 * MAX_NGRAM_LENGTH}, '0'), '(00)+$', '')) AS gram"
    return materialise(
        top_ngrams.selectExpr("lang", "int(position - first) AS rank", unpack_expr)
    )


def detect_language(
    profiles: DataFrame, sizes: ProfileSizes = DEFAULT_SIZES, text: str = "text"
) -> Column:
    """Return a struct of the nearest ``lang``, its ``score`` and its ``margin`` over the runner-up.

    The score is 1 - distance / maximum distance, computed on the full text. Ties go to the first
    language by name. A text that is null or has no letters gets 'und' with score 0, as does every
    text when there are no profiles. A very long text needs about six times its size in memory.
    """
    entries = profiles.where(F.col("rank") < sizes.language)
    if entries.count() > MAX_PROFILE_ENTRIES:
        raise InputError(
            f"the profiles rank over {MAX_PROFILE_ENTRIES:,} n-grams; shorten them"
        )
    pack_expr = (
        f"bigint(conv(rpad(hex(gram), {2 * MAX_NGRAM_LENGTH}, '0'), 16, 10)) AS gram"
    )
    model_args = (
        entries.selectExpr("lang", "rank", pack_expr).toArrow(),
        sizes.document,
        sizes.language,
    )
    get_model = cache_per_worker(profiles.sparkSession, LanguageProfiles, *model_args)

    @F.arrow_udf(from_arrow_type(LANGUAGE_PREDICTION_TYPE))
    def identify(texts: pa.Array) -> pa.Array:
        return get_model().identify(texts)

    return identify(text_bytes(text))


def with_language(
    docs: DataFrame, profiles: DataFrame, sizes: ProfileSizes = DEFAULT_SIZES
) -> DataFrame:
    """Add or replace the ``language`` column with the result of ``detect_language``.

    Each row, including duplicates, is classified by its text alone. Empty input gives empty output.
    """
    return docs.withColumn("language", detect_language(profiles, sizes))


def filter_by_language(
    docs: DataFrame,
    profiles: DataFrame,
    languages: Collection[str],
    min_score: float = 0.0,
    sizes: ProfileSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Return the rows classified as one of ``languages`` with at least ``min_score``, unchanged.

    A text whose language has no profile is still assigned the nearest one, and can only be detected
    by its low score. Texts that are null or have no letters are kept only if ``languages`` includes
    'und' and ``min_score`` allows 0. Duplicate rows are kept or dropped together, and empty input
    gives empty output.
    """
    prediction = detect_language(profiles, sizes)
    return docs.where(
        prediction.lang.isin(list(languages)) & (prediction.score >= min_score)
    )


def compute_confusion_matrix(
    docs: DataFrame, profiles: DataFrame, sizes: ProfileSizes = DEFAULT_SIZES
) -> DataFrame:
    """Count ``documents`` by true label (``lang``) and predicted language (``taken_for``).

    The ``least_score``, ``mean_score`` and ``greatest_score`` columns help to tune ``min_score``.
    Pass held-out rows that the profiles were not fitted on. Null labels form their own group,
    duplicate rows are all counted, other columns are ignored, and empty input gives empty output.
    """
    predictions = docs.select(
        F.col("lang").cast("string"), detect_language(profiles, sizes).alias("it")
    )
    return predictions.groupBy("lang", F.col("it.lang").alias("taken_for")).agg(
        F.count("*").alias("documents"),
        F.min("it.score").alias("least_score"),
        F.avg("it.score").alias("mean_score"),
        F.max("it.score").alias("greatest_score"),
    )
