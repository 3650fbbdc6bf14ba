"""Classifies toxic text by compression distance.

One Zstandard dictionary is trained on toxic texts and another on non-toxic texts. Each window of a
document is compressed with both, and is flagged if the bytes saved by the toxic dictionary reach a
threshold. The threshold and the logistic model that converts counts to a probability are
calibrated on texts held out from dictionary training.
"""

import math
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.basics import is_in_literals
from patronage.llm.corpus import text_bytes
from patronage.llm.dictionaries import (
    Grams,
    train_dictionary,
    drop_near_duplicate_texts,
)
from patronage.llm.kernels.arrays import each_value
from patronage.llm.kernels.compression import (
    INPUT_BYTES,
    CompressorPair,
    savings_features,
    logistic,
    plain,
)
from patronage.runtime import materialise

RIDGE_PENALTY = 0.1
NEWTON_STEPS = 25


@dataclass(frozen=True)
class TrainingSampleConfig:
    """Per-class size limits for the training sample.

    Up to ``rows`` labelled ids are sampled by a seeded hash, and their texts are added in hash
    order if they fit within ``total_bytes``. Near-duplicates are dropped, keeping the first. The
    dictionaries have no other size limit.
    """

    rows: int = 4000
    total_bytes: int = 4 << 20
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Two raw compression dictionaries and their calibration parameters.

    A window is flagged if it saves at least ``threshold`` bytes. ``chance`` is the false positive
    rate: the probability that a non-toxic window is flagged.
    """

    toxic: bytes
    ordinary: bytes
    threshold: int
    chance: float
    weights: tuple[float, ...]


DEFAULT_SAMPLE_CONFIG = TrainingSampleConfig()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_config: TrainingSampleConfig = DEFAULT_SAMPLE_CONFIG,
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents labelled in ``labels`` (doc_id, toxic).

    Null labels and null ids are ignored, and an id with conflicting labels is treated as toxic. If
    either class has no examples, the model gives every text the same score below 0.5.
    """
    resolved_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    doc_labels = materialise(
        resolved_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    non_toxic, toxic = (
        drop_near_duplicate_texts(list(map(plain, texts)))
        for texts in _draw(docs, doc_labels, sample_config)
    )
    if not (non_toxic and toxic):
        return ToxicityModel(
            b"", b"", 1, 1.0, (-math.log(len(non_toxic) + 2), 0.0, 0.0)
        )

    def train_dictionaries(train_slice: slice) -> tuple[bytes, bytes]:
        toxic_ngrams = Grams(toxic[train_slice])
        non_toxic_ngrams = Grams(non_toxic[train_slice])
        return train_dictionary(toxic_ngrams, non_toxic_ngrams), train_dictionary(
            non_toxic_ngrams, toxic_ngrams
        )

    savings, is_toxic = [], []
    for fold in (0, 1):
        compressors = CompressorPair(*train_dictionaries(slice(1 - fold, None, 2)))
        savings += map(compressors.savings, toxic[fold::2] + non_toxic[fold::2])
        is_toxic += [True] * len(toxic[fold::2]) + [False] * len(non_toxic[fold::2])
    threshold, false_positive_rate, (intercept, *coefficients) = _calibrate(
        np.array(savings), np.array(is_toxic)
    )
    # Correct for oversampling the minority class, which only biases the intercept.
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    intercept += math.log(
        class_counts[True] / class_counts[False] * len(non_toxic) / len(toxic)
    )
    return ToxicityModel(
        *train_dictionaries(slice(None)),
        threshold,
        false_positive_rate,
        (intercept, *coefficients)
    )


def toxicity_score(model: ToxicityModel, text_col: str = "text") -> Column:
    """Return the probability that the full text is toxic. Null text is scored as empty."""
    toxic_dict, non_toxic_dict, threshold, false_positive_rate, weights = astuple(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        compressors = CompressorPair(toxic_dict, non_toxic_dict)
        savings = np.array(
            [compressors.savings(plain(text)) for text in each_value(texts)]
        )
        features = savings_features(
            savings.reshape(-1, INPUT_BYTES + 1), threshold, false_positive_rate
        )
        return pa.array(logistic((features * weights).sum(axis=1)))

    return score(text_bytes(text_col))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, score_threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``score_threshold``, preserving all columns.

    Rows are scored independently, including duplicates. Every window of a very long text is
    compressed, which needs about ten times its size in memory. Empty input returns no rows.
    """
    return docs.filter(toxicity_score(model) < score_threshold)


def _draw(
    docs: DataFrame, doc_labels: DataFrame, sample_config: TrainingSampleConfig
) -> list[list[bytes]]:
    """Sample the non-toxic and toxic texts, returning each list in seeded hash order."""
    doc_labels = doc_labels.withColumn(
        "draw", F.xxhash64(F.lit(sample_config.seed), "doc_id")
    )
    non_toxic, toxic = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy("draw")
        .limit(sample_config.rows)
        for label in (False, True)
    )
    texts = docs.select("doc_id", text_bytes().alias("text"))
    sampled = texts.join(F.broadcast(non_toxic.union(toxic)), "doc_id")
    sampled = materialise(
        sampled.groupBy("toxic", "draw").agg(F.min("text").alias("text"))
    )
    remaining_bytes = dict.fromkeys((False, True), sample_config.total_bytes)
    selected_hashes = []
    for sample_hash, label, size in sorted(
        sampled.select("draw", "toxic", F.length("text")).collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_hashes.append(sample_hash)
    rows = sorted(
        sampled.filter(is_in_literals("draw", selected_hashes))
        .select("draw", "toxic", "text")
        .collect()
    )
    return [
        [bytes(row.text) for row in rows if row.toxic == label]
        for label in (False, True)
    ]


def _calibrate(savings: np.ndarray, is_toxic: np.ndarray) -> tuple[int, float, tuple]:
    """Return the threshold, false positive rate and weights of the lowest-loss logistic fit."""
    non_toxic_counts = savings[~is_toxic].sum(axis=0)
    fits = []
    for threshold in range(1, max(np.count_nonzero(savings.any(axis=0)), 2)):
        false_positive_rate = float(
            (non_toxic_counts[threshold] + 1) / (non_toxic_counts[0] + 1)
        )
        loss, weights = _fit_logistic_regression(
            savings_features(savings, threshold, false_positive_rate), is_toxic
        )
        fits.append((loss, threshold, false_positive_rate, weights))
    return min(fits)[1:]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a logistic regression with a small L2 penalty and return its loss and weights."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return float(
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + RIDGE_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = logistic(features @ weights)
        hessian = features.T * (
            probs * (1 - probs)
        ) @ features + RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + RIDGE_PENALTY * weights
        )
        weights = min(
            (weights - step / 4**exponent for exponent in range(4)), key=compute_loss
        )
    return compute_loss(weights), tuple(weights.tolist())
