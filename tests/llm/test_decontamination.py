"""Tests that the automaton matches a brute-force n-gram search. All benchmark items are synthetic."""

import hashlib
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from patronage.errors import InputError
from patronage.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    with_contamination,
)
from patronage.llm.kernels import automaton
from patronage.llm.queries import benchmark_overlap
from patronage.runtime import create_local_df
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    as_multiset,
    documents,
    edge_case_texts,
    random_text,
    write_corpus,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_ITEMS = [
    (1, random_text(1, 25)),
    (10, random_text(1, 12)),
    (2, "What is 語?"),
    (2, "la la"),
    (3, None),
    (4, "?!"),
    (None, "it's 12"),
]
TEXTS = [
    f"É😀 {random_text(1, 25).replace('ba', 'BA').replace(' ', ' ,\n')}. And {random_text(1, 10)}",
    random_text(1, 9),
    "x" + random_text(1, 10),
    "la la la, what IS 語 la_la la",
    "What is 語語",
    random_text(8, 20_000) + " " + random_text(1, 11),
]
PHRASES = st.lists(st.sampled_from("aaabbc"), max_size=25).map(" ".join)


def as_binary(texts: list[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


def reference_contamination(text, benchmark=BENCHMARK_ITEMS, ngram_size=10):
    def find_words(value):
        return list(re.finditer(WORD_PATTERN, (value or "").encode().lower().decode()))

    word_matches = find_words(text)
    words = [word[0] for word in word_matches]
    hit_mask = ["."] * len(word_matches)
    matched_ids = set()
    for item_id, item_text in benchmark:
        item_words = [word[0] for word in find_words(item_text)]
        size = min(len(item_words), ngram_size)
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_mask[i : i + size] = "x" * size
                matched_ids.add(item_id)
    spans = (run.span() for run in re.finditer("x+", "".join(hit_mask)))
    hits = [
        (start, end, word_matches[start].start(), word_matches[end - 1].end())
        for start, end in spans
    ]
    return len(words), hits, sorted(map(str, matched_ids - {None}))


@pytest.fixture(scope="module")
def items(spark):
    return create_local_df(spark, BENCHMARK_ITEMS * 2, "item_id long, text string")


@settings(deadline=None, max_examples=500)
@given(
    *[st.lists(PHRASES, max_size=6)] * 2,
    *(st.integers(1, max_value) for max_value in (6, 5, 20)),
)
@example(["a b b a"], ["a b b a a a"], 2, 5, 1)
def test_automaton_matches_reference_on_overlapping_items(
    items, texts, width, lane, words_at_once
):
    table = pa.table(
        {"item_id": list(map(str, range(len(items)))), "text": as_binary(items)}
    )
    texts = [*texts, " ".join(items + texts)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(automaton, "LANE", lane)
        patch.setattr(automaton, "WORDS_AT_ONCE", words_at_once)
        actual = automaton.Matcher(table, width).scan(as_binary(texts)).to_pylist()
    actual = [
        (row["n_words"], [tuple(hit.values()) for hit in row["hits"]], row["items"])
        for row in actual
    ]
    assert actual == [
        reference_contamination(text, list(enumerate(items)), width) for text in texts
    ]


def test_automaton_memory_is_bounded_for_20mb_benchmark():
    words = (
        np.random.default_rng(0).integers(10_000, 99_999, (34_000, 100)).astype("S5")
    )
    texts = list(map(b" ".join, words.tolist()))
    table = pa.table({"item_id": list(map(str, range(len(texts)))), "text": texts})
    tracemalloc.start()
    matcher = automaton.Matcher(table, 10)
    current_bytes, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert table.nbytes > 20e6 and current_bytes < 150e6 and peak_bytes < 400e6
    actual = matcher.scan(pa.array([b" ".join(words[777, 5:end]) for end in (14, 15)]))
    assert actual.field("items").to_pylist() == [[], ["777"]]


def test_rejects_benchmark_exceeding_broadcast_limit(spark, items):
    with pytest.raises(InputError, match="max_bytes"):
        drop_contaminated(
            documents(spark, []), items, ContaminationConfig(max_bytes=300)
        )


def test_benchmark_overlap_matches_reference(spark, tmp_path):
    rows = [*enumerate(TEXTS), *edge_case_texts()]
    expected = []
    for doc_id, text in rows:
        n_words, hits, item_ids = reference_contamination(text)
        n_hit_words = sum(end - start for start, end, *_ in hits)
        digest = hashlib.sha256(",".join(item_ids).encode())
        expected.append(
            (
                doc_id,
                n_words,
                n_hit_words,
                len(item_ids),
                digest.hexdigest(),
                n_hit_words > 0,
            )
        )
    actual = benchmark_overlap(
        spark, write_corpus(spark, tmp_path, rows, items=BENCHMARK_ITEMS)
    )
    assert as_multiset(actual) == as_multiset(expected)


def test_reports_hits_items_and_original_text_offsets(spark, items):
    rows = [*enumerate(TEXTS), *edge_case_texts()]
    actual = with_contamination(documents(spark, rows), items).collect()
    assert as_multiset(row[:2] for row in actual) == as_multiset(rows)
    assert [row.contamination for row in actual] == [
        reference_contamination(row.text) for row in actual
    ]


def test_keeps_clean_rows_with_all_columns(spark, items):
    clean_docs = drop_contaminated(documents(spark, enumerate(TEXTS)), items)
    assert as_multiset(clean_docs) == as_multiset(
        documents(spark, [(n, TEXTS[n]) for n in (1, 2, 4)])
    )


def test_matches_question_and_answer_fields_separately(spark):
    benchmark = create_local_df(
        spark, [("q", "who won", "the blue team")], "item_id string, q string, a string"
    )
    docs = documents(spark, enumerate(["Who won?", "The blue team.", "won the blue"]))
    clean_docs = drop_contaminated(
        docs, benchmark, ContaminationConfig(fields=("q", "a"))
    )
    assert clean_docs.select("doc_id").collect() == [(2,)]


def test_empty_tables(spark, items):
    assert drop_contaminated(documents(spark, []), items).count() == 0
    assert (
        drop_contaminated(documents(spark, enumerate(TEXTS)), items.limit(0)).count()
        == 6
    )


def test_corpus_is_scanned_once_and_never_shuffled(spark, small, items):
    plan = get_physical_plan(
        drop_contaminated(spark.read.parquet(f"{small}/documents.parquet"), items)
    )
    assert list(map(plan.count, ["FileScan", "ArrowEvalPython", "Exchange"])) == [
        1,
        1,
        0,
    ]
