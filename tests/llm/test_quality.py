"""Tests for text counts, quantile sketch accuracy and per-group IQR outlier fences."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import quantile_sketch
from patronage.llm.kernels.text_counts import compute_text_counts
from patronage.llm.quality import (
    QualityConfig,
    drop_low_quality,
    fences,
    evaluate_quality,
    sketch_quality_metrics,
)
from patronage.llm.queries import quality_verdicts
from patronage.operators import skew
from patronage.runtime import create_local_df
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    as_multiset,
    documents,
    edge_case_texts,
    random_text,
    write_corpus,
)

RULES = ("word_length", "symbols", "duplicate_lines", "repeated_words")


def with_symbols(seed: int) -> str:
    return random_text(seed, 80).replace(" ", "# ", 40 + seed % 5)


def counts_of(*texts: str) -> list[tuple]:
    result = compute_text_counts(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return [tuple(counts.values()) for counts in result.to_pylist()]


def counted_by_hand(text: str) -> tuple:
    words = re.findall(word_pattern := r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    counts = Counter(trigrams := list(zip(words, words[1:], words[2:])))
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbols, duplicates = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines),
        duplicates,
        len(repeated),
    )


def reference_verdicts(rows) -> dict[int, tuple]:
    """Map each doc_id to its counts, base-rule result and largest log-ratio excess over a fence."""
    results, log_ratios = {}, {}
    for doc_id, text, lang, source in rows:
        words, chars, symbols, lines, dups, repeated = counted_by_hand(text or "")
        base_failed = words < 50 or 100 * repeated > 50 * words
        results[doc_id] = (words, chars, symbols, dups, repeated, base_failed), math.inf
        pairs = (
            (chars, words),
            (symbols, words),
            (dups, lines - dups),
            (repeated, words - repeated),
        )
        if not base_failed:
            metrics = [(math.log((a + 0.5) / (b + 0.5)), a) for a, b in pairs]
            log_ratios[doc_id] = (lang or "", source or ""), metrics

    def smooth_quartiles(scope: tuple, rule: int) -> np.ndarray:
        values = [
            metrics[rule][0]
            for group, metrics in log_ratios.values()
            if group[: len(scope)] == scope
        ]
        exact = np.quantile(values, [0.25, 0.5, 0.75], method="inverted_cdf")
        parent = smooth_quartiles(scope[:-1], rule) if scope else exact
        weight = len(values) / (len(values) + 100)
        widening = (
            weight * (1 - weight) * abs(exact[1] - parent[1]) * np.array([-0.5, 0, 0.5])
        )
        return weight * exact + (1 - weight) * parent + widening

    groups = {group for group, _ in log_ratios.values()}
    quartiles = {
        group: [smooth_quartiles(group, rule)[::2] for rule in range(4)]
        for group in groups
    }
    for doc_id, (group, metrics) in log_ratios.items():
        upper_excess = [
            x - q3 - 3 * (q3 - q1)
            for (x, n), (q1, q3) in zip(metrics, quartiles[group])
            if n
        ]
        q1, q3 = quartiles[group][0]
        results[doc_id] = results[doc_id][0], max(
            *upper_excess, q1 - 3 * (q3 - q1) - metrics[0][0]
        )
    return results


@pytest.mark.parametrize(
    ("text", "counts"),
    [
        ("", (0, 0, 0, 0, 0, 0)),
        ("é\xa0😀 <a|b>\x0b#*$%&\x1c", (3, 14, 8, 1, 0, 0)),
        ("a\n \n \na\na\r\na", (4, 4, 0, 4, 2, 4)),
        ("a b c d a b c e A b c", (11, 11, 0, 1, 0, 6)),
    ],
)
def test_text_counts(text, counts):
    assert counts_of(text) == [counts]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("aaaé#    \n\n\r\x1c\x85", max_size=30), max_size=5))
def test_batch_counts_match_per_text_reference(texts):
    assert counts_of(*texts) == list(map(counted_by_hand, texts))


def test_sketches_merge_exactly_and_preserve_accuracy(spark):
    rng = random.Random(0)
    values = sorted([0.0] * 300 + [rng.lognormvariate(0, 4) for _ in range(1700)])
    rows = [(rng.randrange(5), value) for value in (*values, None, -1.0)]
    df = create_local_df(spark, rows, "part int, value double")
    merged = quantile_sketch.merge(
        quantile_sketch.build_sketch(df, ["part"], "value"), []
    )
    assert as_multiset(merged) == as_multiset(
        quantile_sketch.build_sketch(df, [], "value")
    )
    levels = {"low": 0.1, "middle": 0.5, "high": 0.999, "top": 1.0}
    exact = [values[math.ceil(level * 2000) - 1] for level in levels.values()]
    actual = quantile_sketch.estimate_quantiles(merged, [], levels).first()
    assert list(actual) == pytest.approx(
        [2000, *exact], rel=quantile_sketch.RELATIVE_ACCURACY
    )


@pytest.mark.parametrize("broadcast_rows", [100, 0])
def test_fences_are_per_source_with_language_fallback(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    code_texts = [
        random_text(n, 80).replace(" ", "# ", 20 + n % 40) for n in range(100)
    ]
    rows = [(n, random_text(n, 80), "en", "news") for n in range(800)]
    rows += [(1000, text, lang, "code") for text in code_texts for lang in ("en", "de")]
    groups = [
        ("en", "news"),
        ("en", "code"),
        ("en", "rare"),
        ("de", "rare"),
        (None, None),
    ]
    rows += [(-n, with_symbols(0), *group) for n, group in enumerate(groups, 1)]
    rows += [(-6, " ".join(f"{n:030}" for n in range(80)), "en", "news")]
    rejected_df = evaluate_quality(
        documents(spark, rows), QualityConfig(prior_texts=20)
    ).where("NOT kept")
    actual = dict(rejected_df.select("doc_id", "broken").collect())
    assert actual == {
        -1: ["symbols"],
        -3: ["symbols"],
        -5: ["symbols"],
        -6: ["word_length"],
    }


def test_fences_adapt_gradually_to_each_source(spark):
    transforms = {
        "plain": lambda text: text,
        "word_length": lambda text: text.replace(" ", "ish "),
        "symbols": lambda text: text.replace(" ", "# ", 9),
        "duplicate_lines": lambda text: text.replace("\n", "\nnext\n"),
        "repeated_words": lambda text: f"{text} {' '.join(text.split()[:9])}",
    }
    texts = [
        random_text(n, 60 + n % 40).replace(" ", "\n", 6 + n % 4) for n in range(150)
    ]
    rows = [
        (0, transform(text), "en", name)
        for name, transform in transforms.items()
        for text in texts
    ]
    rows += [
        (0, with_symbols(0), "en", f"{size}")
        for size in (1, 99, 100)
        for _ in range(size)
    ]
    rows += [(0, text, "en", "bulk") for text in texts * 6]
    actual = fences(sketch_quality_metrics(documents(spark, rows))).collect()
    upper = {
        row.source: {rule: fence.high for rule, fence in row.fences.items()}
        for row in actual
    }
    assert all(upper[rule][rule] > 1.2 * upper["plain"][rule] for rule in RULES), upper
    upper_1, upper_99, upper_100 = (
        upper[size]["symbols"] for size in ("1", "99", "100")
    )
    assert (
        abs(math.log(upper_100 / upper_99)) < abs(math.log(upper_100 / upper_1)) / 100
    )


def test_outlier_language_is_accepted_with_enough_samples(spark):
    long_words = " ".join(f"{n:030}" for n in range(80))
    rows = [(0, random_text(n % 50, 80), "en", "web") for n in range(2000)]
    rows += [
        (size, long_words, f"x{size}", "web")
        for size in (2, 40, 300)
        for _ in range(size)
    ]
    rejected_df = (
        evaluate_quality(documents(spark, rows)).where("NOT kept").select("doc_id")
    )
    assert rejected_df.collect() == [(2,), (2,)]


def test_query_matches_exact_quartile_reference(spark, medium, tmp_path):
    input_rows = spark.read.parquet(f"{medium}/documents.parquet").collect()
    rows = [row[:4] for row in input_rows]
    rows += [(-n, text, None, None) for n, (_, text) in enumerate(edge_case_texts(), 1)]
    actual = quality_verdicts(spark, write_corpus(spark, tmp_path, rows)).collect()
    expected = reference_verdicts(rows)
    assert {row.doc_id: row[1:7] for row in actual} == {
        n: stats for n, (stats, _) in expected.items()
    }
    # A fence amplifies quartile error by a factor of seven, and smoothing can double that.
    unambiguous = [
        row
        for row in actual
        if abs(expected[row.doc_id][1]) > 14 * quantile_sketch.RELATIVE_ACCURACY
    ]
    assert len(unambiguous) > 0.98 * len(rows) and any(
        row.broken_rules for row in unambiguous
    )
    assert [row.kept for row in unambiguous] == [
        expected[row.doc_id][1] < 0 for row in unambiguous
    ]


def test_base_rules_at_boundary_values(spark):
    def make_text(n_repeated: int, n_unique: int) -> str:
        return " ".join(
            f"w{n:03}" for n in [*range(n_repeated + n_unique), *range(n_repeated)]
        )

    texts = [make_text(0, 49), make_text(0, 50), make_text(15, 30), make_text(15, 29)]
    actual = (
        evaluate_quality(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.base_failed for row in actual] == [True, False, False, True]


def test_filter_handles_edge_cases_and_preserves_columns(spark):
    filtered_df = drop_low_quality(documents(spark, edge_case_texts()))
    verdicts = reference_verdicts(
        [(n, text, None, None) for n, (_, text) in enumerate(edge_case_texts())]
    )
    expected = [row for n, row in enumerate(edge_case_texts()) if verdicts[n][1] <= 0]
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert len(expected) == 5 and as_multiset(filtered_df) == as_multiset(
        documents(spark, expected)
    )


def test_empty_table(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_verdicts_agree_with_labels(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    results = quality_verdicts(spark, medium).join(labels, "doc_id").toPandas()
    results = results[results.n_words >= 50]
    assert results.kept[results.quality == 1].mean() > 0.99
    assert results.kept[results.quality == 0].mean() < 0.1
