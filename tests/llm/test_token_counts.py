"""Token counts from the transducer match SentencePiece exactly."""

import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from patronage.errors import SettingsError
from patronage.llm.kernels import transducer
from patronage.llm.merge_rules import compile_rules
from patronage.llm.token_counts import with_token_counts
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    as_multiset,
    documents,
    edge_case_texts,
    random_text,
    tokenizer_file,
)

MODEL = "piece_bpe_32k.model"
RUNS = st.builds(
    lambda unit, n: unit * n,
    st.sampled_from([*" ▁-=*.a\n0", "ab"]),
    st.integers(1, 300),
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file(MODEL))


@pytest.fixture(scope="module")
def assert_exact(library):
    token_counter = transducer.Transducer(*compile_rules(library))

    def assert_counts_match(texts):
        assert token_counter.count(texts).tolist() == [
            len(library.encode(text)) for text in texts
        ]

    return assert_counts_match


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(RUNS | st.text(), max_size=6).map("".join), min_size=1, max_size=5
    )
)
def test_arbitrary_characters_and_non_synchronizing_runs(assert_exact, texts):
    assert_exact(texts)


def test_concatenated_random_tokens(assert_exact, library):
    rng = random.Random(0)
    assert_exact(
        [library.decode(rng.choices(range(259, len(library)), k=30)) for _ in range(40)]
    )


def test_texts_ending_near_chunk_boundary(assert_exact):
    assert_exact(
        [random_text(1, 99)[: transducer.CHUNK + offset] for offset in range(-3, 3)]
    )


def test_transition_cache_eviction_does_not_change_counts(assert_exact, monkeypatch):
    monkeypatch.setattr(transducer, "MAX_REMEMBERED", 0)
    for seed in range(2):
        assert_exact([random_text(seed, 99)])


def test_edge_case_rows_and_token_limit(spark, library):
    rows = [(1, "the the"), (2, "the the the"), *edge_case_texts()]
    actual = with_token_counts(documents(spark, rows), tokenizer_file(MODEL), limit=2)
    counts = [
        (n, len((text or "").encode()), len(library.encode(text or "")))
        for n, text in rows
    ]
    expected = [(*row, row[2] > 2) for row in counts]
    assert as_multiset(
        actual.select("doc_id", "n_bytes", "n_tokens", "over_limit")
    ) == as_multiset(expected)


def test_empty_table(spark):
    assert (
        with_token_counts(documents(spark, []), tokenizer_file(MODEL)).collect() == []
    )


def test_each_text_is_counted_once_without_a_shuffle(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    plan = get_physical_plan(with_token_counts(docs, tokenizer_file(MODEL)))
    assert (plan.count("count(cast("), plan.count("Exchange")) == (1, 0)


def test_rejects_model_that_collapses_whitespace(spark, tmp_path):
    # Patch the settings at the end of the model file to enable whitespace normalisation.
    head, _, tail = (
        Path(tokenizer_file(MODEL)).read_bytes().rpartition(b"\x18\x01\x20\x00")
    )
    (tmp_path / "other.model").write_bytes(head + b"\x18\x01\x20\x01" + tail)
    with pytest.raises(SettingsError, match="no normalisation"):
        with_token_counts(documents(spark, []), str(tmp_path / "other.model"))
