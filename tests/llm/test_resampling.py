"""Composed checksums and sampling match a reference that hashes each n-gram. Texts are synthetic."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.errors import InputError, SettingsError
from patronage.llm.kernels import word_features
from patronage.llm.queries import BENCHMARK_RESAMPLING_CONFIG, importance_sample
from patronage.llm.resampling import (
    ResamplingConfig,
    rank_by_importance,
    learn_gains,
    resample,
    importance_weight,
)
from tests.llm.corpora import (
    as_multiset,
    documents,
    sort_in_corpus_order,
    edge_case_texts,
    random_text,
    write_corpus,
)

ROWS = [
    *((n, random_text(n, n) + ", IT'S so" * (n % 7)) for n in range(90)),
    *edge_case_texts(),
]
TARGET = [(1, "It's so: " * 9), (1, random_text(5, 300)), (None, None)]


def hash_ngrams(text: bytes, max_ngram: int, num_buckets: int) -> tuple[int, list[int]]:
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    ngrams = (
        words[i : i + n]
        for n in range(1, max_ngram + 1)
        for i in range(len(words) - n + 1)
    )
    return len(words), [zlib.crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]


def reference_resampling(rows, target, config: ResamplingConfig) -> list[tuple]:
    def extract_features(corpus) -> list[tuple]:
        return [
            (n, *hash_ngrams(text, config.longest, config.buckets))
            for n, text in sort_in_corpus_order(corpus)
        ]

    def log_ratio(bucket: int) -> int:
        ratio = (
            (target_counts[bucket] + 1)
            * (n_source + config.buckets)
            / ((source_counts[bucket] + 1) * (n_target + config.buckets))
        )
        return math.floor(1000 * math.log(ratio))

    source_counts, target_counts = (
        Counter(b for *_, buckets in extract_features(corpus) for b in buckets)
        for corpus in (rows, target)
    )
    n_source = source_counts.total()
    n_target = target_counts.total()
    scored = []
    eligible = []
    for doc_id, n_words, buckets in extract_features(rows):
        hash_key = f"{config.seed}:{'' if doc_id is None else doc_id}"
        hash_value = int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16)
        weight = sum(map(log_ratio, buckets)) // max(len(buckets), 1)
        score = weight + math.floor(
            -1000 * math.log(-math.log((hash_value + 0.5) / 2**32))
        )
        eligible += [(-score, len(scored))] * (n_words >= config.min_words)
        scored.append((doc_id, len(buckets), weight, score))
    selected = sorted(eligible)[: round(100 * config.share) * len(eligible) // 100]
    ranks = {index: rank for rank, (_, index) in enumerate(selected, 1)}
    return [(*row, ranks.get(index)) for index, row in enumerate(scored)]


def assert_histograms(texts: list[bytes], max_ngram: int) -> None:
    actual = word_features.compute_ngram_histograms(
        pa.array(texts, pa.binary()), max_ngram, 1009
    ).to_pylist()
    for text, histogram in zip(texts, actual, strict=True):
        n_words, buckets = hash_ngrams(text, max_ngram, 1009)
        assert histogram["n_words"] == n_words
        assert dict(zip(histogram["buckets"], histogram["counts"])) == Counter(buckets)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("aaabBé語0 ,\0", max_size=40).map(str.encode), max_size=5),
    *(st.integers(1, max_value) for max_value in (4, 30, 9)),
)
def test_features_are_independent_of_slice_size_and_stride(
    texts, max_ngram, slice_bytes, stride
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(word_features, "SLICE_BYTES", slice_bytes)
        patch.setattr(word_features, "STRIDE", stride)
        assert_histograms(texts, max_ngram)


def test_handles_multi_megabyte_word():
    assert_histograms([b"one " + b"xyz" * 1_000_000 + b" two"], 3)


@pytest.mark.parametrize(
    ("how", "target"),
    [
        (ResamplingConfig(3, 97, 5, 0.5, 7), TARGET),
        (ResamplingConfig(share=1), []),
        (ResamplingConfig(share=0), []),
    ],
)
def test_weights_scores_and_ranks_match_reference(spark, how, target):
    actual = rank_by_importance(documents(spark, ROWS), documents(spark, target), how)
    assert as_multiset(actual) == as_multiset(reference_resampling(ROWS, target, how))


def test_query_matches_reference(spark, tmp_path):
    actual = importance_sample(spark, write_corpus(spark, tmp_path, ROWS, items=TARGET))
    assert {dtype for _, dtype in actual.dtypes} == {"bigint"}
    assert as_multiset(actual) == as_multiset(
        reference_resampling(ROWS, TARGET, BENCHMARK_RESAMPLING_CONFIG)
    )


def test_samples_texts_similar_to_target_and_preserves_columns(spark):
    similar = [(n, "red green blue " * 10) for n in (1, 2, 2, None)]
    unrelated = [(n, "one two three " * 10) for n in range(10, 46)]
    target = documents(spark, [(0, "red green blue " * 100_000)])
    assert as_multiset(
        resample(documents(spark, similar + unrelated), target)
    ) == as_multiset(documents(spark, similar))


def test_saved_model_gives_same_weights_in_streaming_and_batch(spark, tmp_path):
    docs = documents(spark, ROWS).select("doc_id", "text")
    config = ResamplingConfig(3, 97)
    learn_gains(docs, documents(spark, TARGET), config).write.parquet(
        f"{tmp_path}/model"
    )
    docs.write.parquet(f"{tmp_path}/arrivals")
    weight = importance_weight(spark.read.parquet(f"{tmp_path}/model"))
    stream_df = spark.readStream.schema(docs.schema).parquet(f"{tmp_path}/arrivals")
    writer = stream_df.withColumn("it", weight).select("doc_id", "it.*").writeStream
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.start(f"{tmp_path}/weights").awaitTermination()
    expected = (row[:3] for row in reference_resampling(ROWS, TARGET, config))
    assert as_multiset(spark.read.parquet(f"{tmp_path}/weights")) == as_multiset(
        expected
    )


def test_empty_tables_give_neutral_model_and_invalid_model_is_rejected(spark):
    model = learn_gains(
        documents(spark, []), documents(spark, []), ResamplingConfig(buckets=3)
    )
    assert as_multiset(model) == as_multiset(
        (bucket, 0, 0, 0, 2) for bucket in range(3)
    )
    for invalid_model in (
        model.limit(0),
        model.filter("bucket != 1"),
        model.union(model),
    ):
        with pytest.raises(InputError):
            importance_weight(invalid_model)


def test_empty_table(spark):
    assert (
        rank_by_importance(documents(spark, []), documents(spark, TARGET)).collect()
        == []
    )


@pytest.mark.parametrize("wrong", [{"longest": 0}, {"buckets": 0}, {"share": 1.5}])
def test_rejects_invalid_config(wrong):
    with pytest.raises(SettingsError):
        ResamplingConfig(**wrong)
