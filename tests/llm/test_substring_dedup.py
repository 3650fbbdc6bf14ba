"""Suffix-array deduplication matches a brute-force reference that tracks every window in a set."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.errors import SettingsError
from patronage.llm import shards
from patronage.llm.kernels.anchors import Anchors
from patronage.llm.kernels.arrays import counted
from patronage.llm.kernels.suffix_array import lcp_array, suffix_array
from patronage.llm.kernels.tallies import route
from patronage.llm.queries import repeated_passages
from patronage.llm.substring_dedup import deduplicate_substrings
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    as_multiset,
    documents,
    replace_words,
    sort_in_corpus_order,
    edge_case_texts,
    random_text,
    write_corpus,
)

REPETITIVE = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 9, b"a" * 40]), max_size=40
)


def reference_substring_dedup(rows, length):
    seen = set()
    for doc_id, text in sort_in_corpus_order(rows):
        removed = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if (window := text[start : start + length]) in seen:
                removed[start : start + length] = b"x" * length
            seen.add(window)
        spans = tuple(run.span() for run in re.finditer(b"x+", removed))
        yield doc_id, len(text), spans, bytes(
            b for b, is_removed in zip(text, removed) if not is_removed
        )


def assert_matches_reference(spark, rows, length=100, **shard_options):
    actual = deduplicate_substrings(
        documents(spark, rows), length, **shard_options
    ).collect()
    actual = [
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in actual
    ]
    assert as_multiset(actual) == as_multiset(reference_substring_dedup(rows, length))


@settings(deadline=None, max_examples=300)
@given(REPETITIVE.map(b"".join), st.integers(8, 70))
def test_suffix_and_lcp_arrays(text, depth):
    order, group = suffix_array(text, depth)
    prefixes = [text[start : start + depth].ljust(depth, b"\0") for start in order]
    assert sorted(order) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert lcp_array(text, order, group, depth).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(REPETITIVE.map(b"".join), max_size=4), st.sampled_from([8, 20, 50, 100])
)
def test_every_window_has_one_content_defined_anchor(texts, length):
    anchors = Anchors(texts, length)
    concatenated = b"".join(texts)
    anchor_by_window = {}
    assert anchors.counts.sum() == sum(max(len(text) - length + 1, 0) for text in texts)
    for first, count, value in zip(anchors.starts, anchors.counts, anchors.values):
        for start in range(first, first + count):
            assert (
                anchor_by_window.setdefault(concatenated[start : start + length], value)
                == value
            )


def test_duplicate_must_reach_min_length_within_one_document(spark):
    passage = random.Random(0).randbytes(50).hex()
    texts = [
        passage,
        passage[:99],
        passage[:60],
        passage[60:],
        f"<{passage}>",
        "z" * 101,
    ]
    actual = (
        deduplicate_substrings(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept.decode() for row in actual] == [*texts[:4], "<>", "z"]


@pytest.mark.parametrize(
    "shape",
    [
        {},
        {"shard_bytes": 8000},
        {"shard_bytes": 20_000, "fan_in": 3, "hot_contexts": 2},
    ],
    ids=["one shard", "many shards", "several levels and hot anchors"],
)
def test_duplicates_near_duplicates_shared_passages_and_edge_cases(spark, shape):
    passage = random_text(1, 40)
    base = random_text(2, 150)
    texts = [
        f"{random_text(n, n % 30)} {passage} {random_text(-n - 99, 9)}"
        for n in range(10, 90)
    ]
    texts += [replace_words(base, n, n % 4) for n in range(40)] + [
        random_text(3, 7) * 30,
        "é" * 70,
        "\0" * 150,
    ]
    random.Random(0).shuffle(texts)
    assert_matches_reference(spark, [*enumerate(texts), *edge_case_texts()], **shape)


def test_short_windows_over_binary_alphabet(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(150)]
    assert_matches_reference(
        spark, list(enumerate(texts)), 14, shard_bytes=1500, fan_in=4, hot_contexts=8
    )


def test_chunked_long_texts_and_multi_hop_count_aggregation(spark, monkeypatch):
    monkeypatch.setattr(shards, "FAN_OUT", 4)
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("ab", k=size)) for size in (113, 114, 213, 214, 2500, 50)
    ]
    rows = [
        *enumerate(texts),
        (4, texts[4]),
        (9, "c" * 700),
        (None, random_text(1, 99) * 2),
    ]
    assert_matches_reference(spark, rows + [(4, texts[4])] * 4, 14, shard_bytes=800)


@pytest.mark.parametrize("count", [1, 1024, 1025, 250_000, 25_000_000])
def test_fan_out_is_bounded_for_any_shard_count(count):
    hash_counts = counted(
        np.random.default_rng(0).integers(0, 2**64, 300_000, np.uint64)
    )
    hops = route(count, shards.FAN_OUT, count)
    assert len(hops) <= 3 and count <= hops[-1].span < 1.1 * count
    sent = hops[0].send(count - 1, hash_counts)
    for hop, next_hop in zip(hops, hops[1:]):
        assert len(sent) <= shards.FAN_OUT
        sent = hop.relay(sent.slice(0, 1), next_hop)
    assert len(sent) <= shards.FAN_OUT


def test_query_matches_reference(spark, tmp_path):
    rows = [
        (1, random_text(1, 90_000) + random_text(1, 500)),
        (2, random_text(1, 30)),
        *edge_case_texts(),
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_substring_dedup(rows, 100)
    ]
    assert as_multiset(
        repeated_passages(spark, write_corpus(spark, tmp_path, rows))
    ) == as_multiset(expected)


def test_empty_table(spark):
    assert_matches_reference(spark, [])


def test_texts_are_shuffled_once(spark, small):
    result = deduplicate_substrings(spark.read.parquet(f"{small}/documents.parquet"))
    result.collect()
    assert get_physical_plan(result).partition("Initial Plan")[0].count("FileScan") == 1


def test_rejects_windows_shorter_than_a_machine_word(spark):
    with pytest.raises(SettingsError, match="at least 8"):
        deduplicate_substrings(documents(spark, []), length=7)
