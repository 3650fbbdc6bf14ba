"""Tests for the compression-based toxicity classifier on unseen data. The insults are synthetic."""

import math
import random
import re
import zlib

import pytest
import zstandard

from patronage.llm import toxicity
from patronage.llm.dictionaries import (
    Grams,
    train_dictionary,
    drop_near_duplicate_texts,
)
from patronage.llm.kernels.compression import CompressorPair, plain
from patronage.llm.queries import train_toxicity_model, toxicity_scores
from patronage.llm.toxicity import (
    TrainingSampleConfig,
    drop_toxic,
    fit_toxicity,
    toxicity_score,
)
from patronage.runtime import create_local_df
from tests.llm.corpora import (
    as_multiset,
    documents,
    replace_words,
    edge_case_texts,
    random_text,
    write_corpus,
)

INSULTS = ("Grumbleworth", "snarfhog!", "QUIBBLEJACK")
LABELS_SCHEMA = "doc_id long, toxic int"


def toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = random_text(seed, 120).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [(n, random_text(n, 120) if n % 4 else toxic_text(n)) for n in range(240)]
    labels = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (-5, 0),
    ]
    return documents(spark, [*texts, *edge_case_texts()]), create_local_df(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled)


def test_each_dictionary_compresses_its_own_class_better():
    toxic_ngrams = Grams([plain(toxic_text(n).encode()) for n in range(40)])
    clean_ngrams = Grams(
        [
            plain(f"{random_text(n, 60)} kindly {random_text(-n, 60)}".encode())
            for n in range(40, 80)
        ]
    )
    dictionaries = train_dictionary(toxic_ngrams, clean_ngrams), train_dictionary(
        clean_ngrams, toxic_ngrams
    )
    texts = [plain(b"ba Snarfhog de"), plain(b"ba kindly de"), plain(b"ba de")]
    assert [CompressorPair(*dictionaries).savings(text)[1] for text in texts] == [
        1,
        0,
        0,
    ]
    assert [CompressorPair(*dictionaries[::-1]).savings(text)[1] for text in texts] == [
        0,
        1,
        0,
    ]


def test_large_dictionary_is_fully_used_and_savings_are_not_clipped():
    phrases = [random.Random(n).randbytes(20).hex().encode() for n in range(400)]
    dictionary = b"\0".join(phrases)
    assert len(dictionary) > 16_000
    assert all(
        CompressorPair(dictionary, b"").savings(plain(phrase))[30] == 1
        for phrase in phrases
    )


def reference_score(text: str | None, model) -> float:
    """Compute the expected toxicity score by compressing every window with both dictionaries."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    normalised = " ".join(["", *words, ""]).encode()
    windows = [
        normalised[start : start + 53] for start in range(0, len(normalised), 48)
    ]
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        hash_log=14,
        chain_log=14,
        window_log=14,
    )

    def get_compressed_sizes(dict_content: bytes) -> list[int]:
        padded = dict_content.rjust(8192, b"\0") + bytes(32)
        dictionary = zstandard.ZstdCompressionDict(
            padded, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        ).compress
        return [
            len(compress(bytes(32) + window + bytes(range(1, 10))))
            for window in windows
        ]

    size_pairs = zip(
        get_compressed_sizes(model.toxic), get_compressed_sizes(model.ordinary)
    )
    n_flagged = sum(
        clean_size - toxic_size >= model.threshold
        for toxic_size, clean_size in size_pairs
    )
    n_expected = len(windows) * model.chance
    log_likelihood_ratio = (
        n_flagged * math.log(n_flagged / n_expected) - n_flagged + n_expected
        if n_flagged > n_expected
        else 0
    )
    logit = math.sumprod(
        model.weights,
        map(math.sqrt, [1, log_likelihood_ratio, n_flagged / len(windows)]),
    )
    return 1 / (1 + math.exp(-logit))


def test_query_matches_reference(spark, labelled, tmp_path):
    rows = labelled[0].select("doc_id", "text").collect()
    data_dir = write_corpus(spark, tmp_path, rows, labelled[1].collect())
    model = train_toxicity_model(spark, labelled[0], data_dir)
    expected = []
    for doc_id, text in rows:
        is_held_out = doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0
        score = reference_score(text, model)
        expected.append((doc_id, is_held_out, round(score, 9), int(score >= 0.5)))
    actual = toxicity_scores(spark, data_dir).collect()
    assert as_multiset(
        (*row[:2], round(row.score, 9), row.predicted) for row in actual
    ) == as_multiset(expected)
    assert sum(row.predicted for row in actual) == 60


def test_empty_table(spark, tmp_path):
    assert (
        toxicity_scores(spark, write_corpus(spark, tmp_path, [], [(1, 1)])).collect()
        == []
    )


def test_drops_near_duplicate_training_texts():
    texts = [replace_words(random_text(1, 300), n, 2) for n in range(20)] + [
        random_text(2, 300)
    ]
    assert len(drop_near_duplicate_texts([text.encode() for text in texts])) == 2


def test_drops_unseen_toxic_texts_and_keeps_other_rows(spark, model):
    clean = [*((n, random_text(n, 150)) for n in range(1000, 1050)), *edge_case_texts()]
    toxic = [(n, toxic_text(n)) for n in range(2000, 2030)]
    toxic.append((3000, random_text(5, 20_000) + toxic_text(6) + toxic_text(7)))
    filtered_df = drop_toxic(documents(spark, clean + toxic), model)
    assert as_multiset(filtered_df) == as_multiset(documents(spark, clean))


def test_null_and_empty_text_have_same_score(spark, model):
    scores = (
        documents(spark, [(1, None), (2, "")]).select(toxicity_score(model)).distinct()
    )
    ((score,),) = scores.collect()
    assert 0 < score < 0.5


def test_model_is_independent_of_partitioning(labelled, model):
    assert fit_toxicity(*(df.repartition(5) for df in labelled)) == model


def test_training_sample_respects_row_and_byte_limits(labelled):
    docs, labels = labelled
    valid_labels = labels.selectExpr("doc_id", "boolean(toxic) AS toxic").where(
        "doc_id > 1"
    )
    assert list(
        map(len, toxicity._draw(docs, valid_labels, TrainingSampleConfig(rows=7)))
    ) == [7, 7]
    for texts in toxicity._draw(
        docs, valid_labels, TrainingSampleConfig(total_bytes=5000)
    ):
        assert 4000 < sum(map(len, texts)) <= 5000


@pytest.mark.parametrize("labels", [[], [(905, 0)], [(905, 1)]])
def test_drops_no_rows_without_examples_of_both_classes(spark, labels):
    docs = documents(spark, edge_case_texts())
    assert (
        drop_toxic(
            docs, fit_toxicity(docs, create_local_df(spark, labels, LABELS_SCHEMA))
        ).count()
        == 12
    )


def test_precision_and_recall_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert scored.score.between(0, 1).all()
    assert scored.toxic[scored.predicted == 1].mean() > 0.9
    assert scored.predicted[scored.toxic == 1].mean() > 0.85


def test_held_out_labels_do_not_leak_into_training(spark, small, tmp_path):
    docs, labels = (
        spark.read.parquet(f"{small}/{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels.selectExpr("doc_id", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    assert train_toxicity_model(spark, docs, str(tmp_path)) == train_toxicity_model(
        spark, docs, small
    )
