"""Token budgets match hand-computed quotas, and samples match a sequential scan of each leaf."""

import itertools

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patronage.errors import SettingsError
from patronage.llm import queries
from patronage.llm.mixing import Mixture, MixtureConfig
from patronage.operators import skew
from tests.llm.corpora import (
    as_multiset,
    documents,
    edge_case_texts,
    random_text,
    tokenizer_file,
    write_corpus,
)

DOMAINS = {"blog": "web", "forum": "web", "novel": "books"}
WORD_COUNT_SQL = "length(text) DIV 2"
SUPPLY = {
    ("en", "blog"): 1000,
    ("en", "forum"): 20,
    ("de", "blog"): 150,
    ("en", "novel"): 3000,
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Build documents of one to four words, with per-leaf word totals given by ``SUPPLY``."""
    rows = [
        ("w " * (n % 4 + 1), *leaf)
        for leaf, n_words in SUPPLY.items()
        for n in range(n_words * 4 // 10)
    ]
    return documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def reference_mixture(docs, budget, seed: int, count_tokens) -> list[tuple]:
    """Return (doc_id, epoch) for each row whose start offset is within its leaf's quota."""
    sort_key = f"shiftrightunsigned(xxhash64({seed}, e, xxhash64(doc_id, text)), 2)"
    rows = docs.withColumn(
        "draws", F.expr(f"transform(sequence(0L, 2L), e -> {sort_key})")
    )
    rows, selected = rows.fillna("", ["lang", "source"]).collect(), []
    for leaf in budget.collect():
        leaf_rows = [
            row for row in rows if (row.lang, row.source) == (leaf.lang, leaf.source)
        ]
        stream = sorted(
            (e, r.draws[e], r.doc_id, count_tokens(r.text))
            for r in leaf_rows
            for e in range(3)
        )
        offsets = itertools.accumulate((item[3] for item in stream), initial=0)
        selected += [
            (item[2], item[0])
            for item, offset in zip(stream, offsets)
            if offset < leaf.quota
        ]
    return selected


@pytest.mark.parametrize(
    ("settings", "quotas"),
    [
        pytest.param(
            {"tokens": 400},
            [80, 20, 100, 200],
            id="a sibling source makes up a shortage",
        ),
        pytest.param(
            {"tokens": 1000}, [330, 20, 150, 500], id="then a sibling language"
        ),
        pytest.param({"tokens": 3000}, [1000, 20, 150, 1830], id="then another domain"),
        pytest.param(
            {"share": 9, "max_epochs": 1.5}, [1500, 30, 225, 4500], id="all run dry"
        ),
        pytest.param(
            {"tokens": 101, "weights": {"domain": {"web": 2}, "source": {"forum": 0}}},
            [33, 0, 34, 34],
            id="weights and whole tokens",
        ),
    ],
)
def test_budget_allocation(corpus, settings, quotas):
    config = MixtureConfig(DOMAINS, **{"max_epochs": 1} | settings)
    budget = Mixture(corpus, config, F.expr(WORD_COUNT_SQL)).budget()
    actual = {(leaf.lang, leaf.source): leaf.quota for leaf in budget.collect()}
    assert actual == dict(zip(SUPPLY, quotas))


@pytest.mark.parametrize("broadcast_rows", [100, 0])
def test_each_leaf_samples_a_prefix_of_its_shuffled_epochs(
    corpus, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    config = MixtureConfig(DOMAINS, tokens=1501, max_epochs=3, seed=broadcast_rows)
    mixture = Mixture(corpus, config, F.expr(WORD_COUNT_SQL))
    expected = reference_mixture(
        corpus, mixture.budget(), config.seed, lambda text: len(text) // 2
    )
    assert as_multiset(mixture.documents().select("doc_id", "epoch")) == as_multiset(
        expected
    )


def test_query_budget_matches_exported_token_counts(spark, tmp_path):
    def count_tokens(text: str | None) -> int:
        return len(tokenizer.encode(text or "", add_special_tokens=False)) + 1

    tokenizer = Tokenizer.from_file(tokenizer_file(queries.ID_TOKENIZER))
    rows = [(n, random_text(n, 30), "en", f"src{n % 3 * 9}") for n in range(150)]
    rows += [(n, f"{n} of the " * 10, "de", "src0") for n in range(150, 250)]
    rows += [(-n, text, None, None) for n, (_, text) in enumerate(edge_case_texts(), 1)]
    mixture = queries.build_token_id_mixture(docs := documents(spark, rows))
    mixed_df = queries.training_mixture(spark, write_corpus(spark, tmp_path, rows))
    expected = reference_mixture(
        docs, mixture.budget(), queries.TRAINING_MIX.seed, count_tokens
    )
    assert as_multiset(mixed_df.select("doc_id", "epoch")) == as_multiset(expected)

    exported_df = queries.export_token_ids(mixed_df).join(
        docs.select("doc_id", "lang", "source"), "doc_id"
    )
    leaf_stats = exported_df.fillna("").groupBy("lang", "source")
    leaf_stats = leaf_stats.agg(
        F.sum("n_tokens").alias("written"), F.max("n_tokens").alias("longest")
    )
    outcome = mixture.outcome().join(leaf_stats, ["lang", "source"]).collect()
    assert sum(leaf.quota for leaf in outcome) == sum(
        count_tokens(row[1]) for row in rows
    )
    for leaf in outcome:
        assert leaf.quota <= leaf.written == leaf.supplied < leaf.quota + leaf.longest


def test_full_epochs_preserve_edge_case_rows(spark):
    docs = documents(spark, edge_case_texts()).withColumn("epoch", F.lit("own"))
    mixed_df = Mixture(docs, MixtureConfig(share=2), tokens=F.length("text")).documents(
        epoch_column=None
    )
    assert as_multiset(mixed_df) == as_multiset(docs.union(docs))


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no tokens"]
)
def test_corpus_without_tokens_yields_empty_mixture(spark, rows):
    mixture = Mixture(
        documents(spark, rows), MixtureConfig(tokens=10), F.expr(WORD_COUNT_SQL)
    )
    assert mixture.documents().collect() == []


@pytest.mark.parametrize(
    "weights", [{"lang": {"en": -1}}, {"lang": {"en": float("nan")}}, {"age": {}}]
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(SettingsError):
        MixtureConfig(weights=weights)
