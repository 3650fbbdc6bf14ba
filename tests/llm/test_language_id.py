"""Language profiles and distances match a naive n-gram implementation. All texts are synthetic."""

import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.errors import InputError, SettingsError
from patronage.llm import language_id
from patronage.llm.kernels import profiles
from patronage.llm.language_id import ProfileSizes, fit_profiles, with_language
from patronage.llm.queries import document_languages
from tests.llm.corpora import (
    as_multiset,
    documents,
    edge_case_texts,
    random_text,
    write_corpus,
)

ROWS = [
    *((n, random_text(n, 40), "xa") for n in range(12)),
    *((n, random_text(n, 40)[::-1].upper(), "xb") for n in range(12, 24)),
    *((n, "किताब पढ़ो, καλή μέρα! " * n, "xc") for n in range(24, 30)),
    (30, "12.5 ?! ́", "xd"),
    (31, "Щ", None),
    *((*row, "xa") for row in edge_case_texts()),
]


def grams_of(text: str | None) -> Counter:
    has_letter = regex.search(r"\p{L}", text or "")
    words = regex.findall(r"[\p{L}\p{M}]+", text.lower()) if has_letter else []
    padded = [f" {word} ".encode() for word in words]
    grams = (
        w[i : i + n] for w in padded for n in range(1, 6) for i in range(len(w) - n + 1)
    )
    return Counter(gram for gram in grams if gram != b" ")


def rank_ngrams(counts: Counter, size: int) -> dict[bytes, int]:
    top_grams = sorted(counts, key=lambda gram: (-counts[gram], gram))[:size]
    return {gram: rank for rank, gram in enumerate(top_grams)}


def reference_profiles(rows, sizes: ProfileSizes) -> dict[str, dict]:
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        counts[lang].update(grams_of(text))
    return {
        lang: rank_ngrams(grams, sizes.language)
        for lang, grams in counts.items()
        if lang and grams
    }


def reference_nearest_language(
    text: str | None, lang_profiles: dict[str, dict], sizes: ProfileSizes
) -> tuple:
    if not (doc_ranks := rank_ngrams(grams_of(text), sizes.document)):
        return "und", 0.0, 0.0

    def distance(ranks: dict) -> int:
        return sum(
            abs(ranks[g] - n) if g in ranks else sizes.language
            for g, n in doc_ranks.items()
        )

    (best, lang), (second_best, _), *_ = sorted(
        (distance(lang_profiles[lang]), lang) for lang in lang_profiles
    )
    max_distance = len(doc_ranks) * sizes.language
    return (
        lang,
        pytest.approx(1 - best / max_distance),
        pytest.approx((second_best - best) / max_distance),
    )


@settings(deadline=None)
@given(st.lists(st.text("aAbİß語́ .1\n", max_size=30), max_size=5), st.integers(1, 40))
def test_ngram_counts_are_independent_of_chunk_size(texts, chunk_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(profiles, "BYTES_AT_ONCE", chunk_bytes)
        keys, counts = profiles.count_ngrams([text.encode() for text in texts])
    actual = [Counter() for _ in texts]
    for key, count in zip(keys.tolist(), counts.tolist()):
        actual[key >> 40][(key % 2**40).to_bytes(5).rstrip(b"\0")] = count
    assert actual == list(map(grams_of, texts))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from("xy"), st.text("aAbİ語\u0301 .\n", max_size=30))
    ),
    st.integers(1, 400),
)
def test_aggregation_over_distinct_words_counts_every_occurrence(rows, bytes_per_tally):
    batches = (
        pa.record_batch({"lang": [lang], "text": [text.encode()]})
        for lang, text in rows
    )
    actual, expected = Counter(), Counter()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(profiles, "BYTES_PER_TALLY", bytes_per_tally)
        for row in pa.Table.from_batches(
            profiles.tally_grams(batches), profiles.NGRAM_COUNT_SCHEMA
        ).to_pylist():
            actual[row["lang"], row["gram"].to_bytes(5).rstrip(b"\0")] += row["n"]
    for lang, text in rows:
        expected.update({(lang, gram): count for gram, count in grams_of(text).items()})
    assert actual == expected


def test_profiles_and_predictions_match_reference_with_edge_cases(spark):
    docs = documents(spark, ROWS)
    sizes = ProfileSizes(document=30, language=50)
    profiles_df = fit_profiles(docs, sizes)
    ref_profiles = reference_profiles(ROWS, sizes)
    assert as_multiset(profiles_df) == as_multiset(
        (lang, n, gram)
        for lang in ref_profiles
        for gram, n in ref_profiles[lang].items()
    )
    actual = with_language(docs, profiles_df, sizes).collect()
    assert as_multiset(row[:-1] for row in actual) == as_multiset(docs)
    assert [row.language for row in actual] == [
        reference_nearest_language(r.text, ref_profiles, sizes) for r in actual
    ]


def test_query_excludes_held_out_rows_from_training(spark, tmp_path):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2

    rows = [row for row in ROWS if row[0] not in (None, 905)]
    rows = [(n, text, "secret" if is_held_out(n) else lang) for n, text, lang in rows]
    ref_profiles = reference_profiles(
        [row for row in rows if row[2] != "secret"], sizes := ProfileSizes()
    )
    expected = [
        (n, is_held_out(n), *reference_nearest_language(text, ref_profiles, sizes))
        for n, text, _ in rows
    ]
    actual = document_languages(spark, write_corpus(spark, tmp_path, rows)).collect()
    assert sorted(actual) == sorted(expected)


def test_accuracy_on_held_out_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    predictions = (
        document_languages(spark, medium)
        .where("held_out")
        .join(docs, "doc_id")
        .toPandas()
    )
    assert len(predictions) > 200 and predictions.score.between(0, 1).all()
    assert (predictions.lang_pred == predictions.lang).mean() > 0.99


def test_unseen_language_appears_in_confusion_matrix_and_is_filtered_by_score(spark):
    docs = documents(spark, ROWS)
    train_rows = ROWS[:24]
    sizes = ProfileSizes()
    profiles_df = fit_profiles(documents(spark, train_rows))
    ref_profiles = reference_profiles(train_rows, sizes)
    scores, expected_rows = defaultdict(list), []
    for row in docs.collect():
        lang, score, _ = reference_nearest_language(row.text, ref_profiles, sizes)
        scores[row.lang, lang].append(score := getattr(score, "expected", score))
        expected_rows += [row] * (lang == "xa" and score >= 0.1)
    actual = {
        row[:2]: row[2:]
        for row in language_id.compute_confusion_matrix(docs, profiles_df).collect()
    }
    assert actual == {
        pair: pytest.approx(
            (len(values), min(values), sum(values) / len(values), max(values))
        )
        for pair, values in scores.items()
    }
    assert (
        max(max_score for (lang, _), (*_, max_score) in actual.items() if lang == "xc")
        < 0.1
    )
    assert expected_rows and as_multiset(
        language_id.filter_by_language(docs, profiles_df, {"xa"}, 0.1)
    ) == as_multiset(expected_rows)


def test_empty_tables(spark):
    empty_profiles = fit_profiles(documents(spark, []))
    assert with_language(documents(spark, []), empty_profiles).collect() == []
    assert (
        language_id.compute_confusion_matrix(
            documents(spark, []), empty_profiles
        ).collect()
        == []
    )
    assert (
        language_id.filter_by_language(
            documents(spark, []), empty_profiles, ["und"]
        ).collect()
        == []
    )
    predictions = (
        with_language(documents(spark, ROWS), empty_profiles)
        .select("language.*")
        .distinct()
    )
    assert predictions.collect() == [("und", 0.0, 0.0)]


def test_profile_size_limits_are_enforced(spark, monkeypatch):
    with pytest.raises(SettingsError):
        ProfileSizes(document=10, language=5)
    monkeypatch.setattr(language_id, "MAX_PROFILE_ENTRIES", 10)
    with pytest.raises(InputError, match="shorten"):
        language_id.detect_language(fit_profiles(documents(spark, ROWS[:1])))
