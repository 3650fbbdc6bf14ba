"""Selects the documents most similar to a target set by importance resampling.

Xie et al. (2023), "Data selection for language models via importance resampling". Corpus and target
are both modelled as bags of hashed word n-grams. A document's weight is the mean log ratio of the
two models over its features, and taking the top weights after adding Gumbel noise samples without
replacement. Values are fixed-point thousandths, so results do not depend on summation order.

Each text is scanned once, using the dictionary in ``kernels.word_features``, and is never shuffled.
Counting and scoring both read the stored histograms. To score new texts later, save the output of
``learn_gains`` and apply ``importance_weight``.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from patronage.errors import InputError, SettingsError
from patronage.llm.corpus import row_key, store, text_bytes
from patronage.llm.kernels.word_features import (
    HISTOGRAM_TYPE,
    WEIGHT_TYPE,
    TOTALS_SCHEMA,
    sum_histograms,
    compute_ngram_histograms,
    compute_mean_log_ratios,
)
from patronage.operators.ranking import with_position
from patronage.operators.skew import prefilter_by_join_keys
from patronage.runtime import materialise

LOG_WEIGHT_SCALE = 1000
MAX_BUCKETS = 1 << 22


@dataclass(frozen=True)
class ResamplingConfig:
    """Resampling settings. Features are n-grams of 1 to ``longest`` words, hashed into ``buckets``.

    The hash is CRC-32. The sample size is the fraction ``share`` of the documents with at least
    ``min_words`` words, rounded down.
    """

    longest: int = 2
    buckets: int = 10_000
    min_words: int = 20
    share: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise SettingsError(
                f"a feature needs a word, and 1 to {MAX_BUCKETS:,} buckets"
            )
        if not 0 <= self.share <= 1:
            raise SettingsError("the share to draw must be from 0 to 1")


DEFAULT_RESAMPLING_CONFIG = ResamplingConfig()


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    config: ResamplingConfig = DEFAULT_RESAMPLING_CONFIG,
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for each row of ``docs``.

    The score is the weight plus noise derived from the seed and id. Sampled rows are ranked from 1
    by descending score; the rest have a null rank. Ties are broken by ascending id, then text hash.

    A-Z is lower-cased, and words are split on non-alphanumeric ASCII characters. A null or empty
    text has no features and a weight of 0. Very long texts are scanned a megabyte at a time. A null
    id gets the same noise as an empty one and sorts last in ties. Duplicate rows are all counted
    and ranked consecutively. Other columns are ignored. An empty ``target`` (text) is treated as
    uniform over the buckets, and an empty ``docs`` gives no rows.
    """
    ranked = _rank_documents(docs, target, config)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def resample(
    docs: DataFrame,
    target: DataFrame,
    config: ResamplingConfig = DEFAULT_RESAMPLING_CONFIG,
) -> DataFrame:
    """Return the rows sampled by ``rank_by_importance``, with all their columns.

    Rows with the same id and text are deduplicated, and the remaining row is repeated once for each
    of them that was sampled.
    """
    sampled = _rank_documents(docs, target, config).where("rank IS NOT NULL")
    sampled = materialise(sampled.groupBy("key").count())
    keyed_docs = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    selected = (
        prefilter_by_join_keys(keyed_docs, sampled, ["key"])
        .dropDuplicates(["key"])
        .join(sampled, "key")
    )
    return selected.select("row", F.explode(F.sequence(F.lit(1), "count"))).select(
        "row.*"
    )


def learn_gains(
    docs: DataFrame,
    target: DataFrame,
    config: ResamplingConfig = DEFAULT_RESAMPLING_CONFIG,
) -> DataFrame:
    """Fit the model used by ``rank_by_importance`` on the same rows, and return it as a table.

    Each ``bucket`` has its feature counts (``in_corpus``, ``in_target``), its log ratio (``gain``)
    and the maximum n-gram length (``longest``). Empty inputs contribute no features.
    """
    histogram = _ngram_histogram(config)
    n_buckets = config.buckets
    corpus_counts, target_counts = (
        _totals(df.select(histogram), n_buckets) for df in (docs, target)
    )
    counts = {
        "bucket": np.arange(n_buckets),
        "in_corpus": corpus_counts,
        "in_target": target_counts,
    }
    model = pa.table(
        counts | {"gain": compute_bucket_log_ratios(corpus_counts, target_counts)}
    )
    return docs.sparkSession.createDataFrame(model).withColumn(
        "longest", F.lit(config.longest)
    )


def importance_weight(model: DataFrame, text_column: str = "text") -> Column:
    """Return a struct of the full text's ``n_features`` and ``weight`` under a ``learn_gains`` model.

    Rows are scored independently, so this also works on a stream. A null or empty text has a weight
    of 0, and very long texts are scanned a megabyte at a time. Raises ``InputError`` if the model's
    buckets have gaps or duplicates.
    """
    model_df = model.select("bucket", "gain", "longest").dropna().limit(MAX_BUCKETS + 1)
    bucket_ids, log_ratios, ngram_lengths = (
        c.to_numpy() for c in model_df.toArrow().sort_by("bucket").columns
    )
    if (
        not 0 < len(bucket_ids) <= MAX_BUCKETS
        or (bucket_ids != np.arange(len(bucket_ids))).any()
    ):
        raise InputError(
            "the model must have each bucket once, as learn_gains returns it"
        )
    max_ngram = int(ngram_lengths.max())

    @F.arrow_udf(from_arrow_type(WEIGHT_TYPE))
    def weight_udf(texts: pa.Array) -> pa.Array:
        histograms = compute_ngram_histograms(texts, max_ngram, len(log_ratios))
        return compute_mean_log_ratios(
            histograms.field("buckets"), histograms.field("counts"), log_ratios
        )

    return weight_udf(text_bytes(text_column))


def compute_bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's log ratio of target to corpus probability, with add-one smoothing."""
    smoothed_corpus = corpus_counts + 1.0
    smoothed_target = target_counts + 1.0
    n_buckets = len(corpus_counts)
    ratios = (
        smoothed_target
        * float(corpus_counts.sum() + n_buckets)
        / (smoothed_corpus * float(target_counts.sum() + n_buckets))
    )
    return np.array(
        [math.floor(LOG_WEIGHT_SCALE * math.log(ratio)) for ratio in ratios.tolist()]
    )


def _rank_documents(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig
) -> DataFrame:
    scored = materialise(_score_documents(docs, target, config))
    sample_size, min_score = _find_score_cutoff(
        scored.where("is_eligible"), config.share
    )
    is_candidate = F.col("is_eligible") & (F.col("score") >= min_score)
    candidates = scored.where(is_candidate).withColumn("origin", F.spark_partition_id())
    ordered, _ = with_position(candidates, F.desc("score"), "key", "origin")
    ranked = ordered.withColumn(
        "rank", F.when(F.col("position") < sample_size, F.col("position") + 1)
    )
    return ranked.unionByName(scored.where(~is_candidate), allowMissingColumns=True)


def _ngram_histogram(config: ResamplingConfig) -> Column:
    max_ngram = config.longest
    n_buckets = config.buckets

    @F.arrow_udf(from_arrow_type(HISTOGRAM_TYPE))
    def histogram_udf(texts: pa.Array) -> pa.Array:
        return compute_ngram_histograms(texts, max_ngram, n_buckets)

    return histogram_udf(text_bytes()).alias("found")


def _score_documents(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig
) -> DataFrame:
    histogram = _ngram_histogram(config)
    n_buckets = config.buckets
    features = store(
        docs.select(F.col("doc_id").cast("long"), row_key().alias("key"), histogram)
    )
    log_ratios = compute_bucket_log_ratios(
        _totals(features, n_buckets), _totals(target.select(histogram), n_buckets)
    )

    @F.arrow_udf(from_arrow_type(WEIGHT_TYPE))
    def weight_udf(bucket_ids: pa.Array, counts: pa.Array) -> pa.Array:
        return compute_mean_log_ratios(bucket_ids, counts, log_ratios)

    is_eligible = (F.col("found.n_words") >= config.min_words).alias("is_eligible")
    weighted = features.withColumn("sums", weight_udf("found.buckets", "found.counts"))
    weighted = weighted.select("doc_id", "key", is_eligible, "sums.*")
    return weighted.withColumn("score", F.col("weight") + _gumbel_noise(config.seed))


def _totals(features: DataFrame, n_buckets: int) -> np.ndarray:
    partial_sums = features.select("found.buckets", "found.counts").mapInArrow(
        lambda batches: sum_histograms(batches, n_buckets),
        from_arrow_schema(TOTALS_SCHEMA),
    )
    bucket_ids, counts = partial_sums.groupBy("bucket").sum("n").toArrow().columns
    totals = np.zeros(n_buckets, np.int64)
    totals[bucket_ids.to_numpy()] = counts.to_numpy()
    return totals


def _gumbel_noise(seed: int) -> Column:
    hash_input = F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string"))
    hash_value = F.conv(F.sha2(hash_input, 256).substr(1, 8), 16, 10).cast("double")
    return F.floor(-LOG_WEIGHT_SCALE * F.ln(-F.ln((hash_value + 0.5) / 2**32)))


def _find_score_cutoff(eligible: DataFrame, fraction: float) -> tuple[int, int]:
    """Return the sample size and the minimum score in the sample.

    Scores are logarithms in thousandths, so any corpus has only about ten thousand distinct values
    to collect to the driver.
    """
    score_counts = (
        eligible.groupBy("score").count().toArrow().sort_by([("score", "descending")])
    )
    scores, counts = (column.to_numpy() for column in score_counts.columns)
    sample_size = math.floor(Fraction(str(fraction)) * int(counts.sum()))
    return sample_size, (
        int(scores[np.searchsorted(counts.cumsum(), sample_size)]) if len(scores) else 0
    )
