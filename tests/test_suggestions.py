"""Test product recommendations: sparse matrix scoring, partitioning and holdout hit rate."""

import itertools
import tracemalloc
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest

from patronage.kernels import suggestions as kernel
from patronage.operators import suggestions
from patronage.operators.periods import Periods
from patronage.plans.marketing import suggestion_validation
from tests.comparison import assert_same_rows, run_named_sql
from tests.work import measured


@pytest.mark.parametrize("density", [0.0, 0.003, 0.3])
def test_top_candidates_match_dense_matrix_product(monkeypatch, density):
    monkeypatch.setattr(kernel, "TERMS_PER_CHUNK", 60)
    rng = np.random.default_rng(0)
    ids = np.array([f"{n:03}" for n in range(300)])
    purchased = rng.random((40, 300)) < 0.02
    affinity = (rng.random((300, 300)) < density) * rng.integers(1, 4, (300, 300)) / 4
    purchases = pa.table(
        list(ids[np.argwhere(purchased).T]), ["customer_id", "stock_code"]
    )
    pairs = *ids[np.argwhere(affinity).T], affinity[affinity > 0]
    similarities = pa.table([*pairs], ["stock_code", "candidate", "affinity"])
    actual = kernel.select_top_candidates(purchases, similarities, 3)
    expected = [
        (ids[customer_idx], ids[item_idx], scores[item_idx])
        for customer_idx, scores in enumerate(purchased @ affinity * ~purchased)
        for item_idx in np.argsort(-scores, kind="stable")[:3]
        if scores[item_idx]
    ]
    assert sorted(zip(*actual.to_pydict().values())) == sorted(expected)


def test_dense_path_matches_sparse_scores_with_bounded_memory(monkeypatch):
    rng = np.random.default_rng(0)
    ids = np.array([f"{n:03}" for n in range(200)])
    purchased = rng.random((200, 200)) < np.linspace(0, 1, 200)[:, None]
    affinity = rng.integers(0, 4, (190, 180)) / 7
    shuffled_indices = rng.permutation(np.argwhere(purchased))
    purchases = pa.table(list(ids[shuffled_indices.T]), ["customer_id", "stock_code"])
    pairs = *ids[np.argwhere(affinity).T], affinity[affinity > 0]
    similarities = pa.table([*pairs], ["stock_code", "candidate", "affinity"])
    with monkeypatch.context() as sparse_patch:
        sparse_patch.setattr(kernel, "DENSE_SHARE", 2)
        expected = sorted(
            zip(
                *kernel.select_top_candidates(purchases, similarities, 5)
                .to_pydict()
                .values()
            )
        )
    tracemalloc.start()
    try:
        actual = kernel.select_top_candidates(purchases, similarities, 5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(expected) > 900 and sorted(zip(*actual.to_pydict().values())) == expected
    assert peak_bytes < 8_000_000


def test_shuffle_scales_linearly_with_sparse_catalog_size(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "AFFINITIES_PER_BLOCK", 100_000)
    shuffle_row_counts = []
    for num_items in (3_000, 30_000):
        lines_df = spark.range(8 * num_items).selectExpr(
            "string(id DIV 8) AS customer_id",
            "string(id DIV 4) AS invoice_no",
            f"string((id DIV 8 + pmod(xxhash64(id), 30)) % {num_items}) AS stock_code",
        )
        customers_df = spark.range(0, num_items, 5).selectExpr(
            "string(id) AS customer_id"
        )
        with measured(spark) as metrics:
            assert (
                len(suggestions.recommend_products(customers_df, lines_df).toArrow())
                == num_items
            )
        shuffle_row_counts.append(metrics.rows_shuffled)
    assert shuffle_row_counts[1] < 13 * shuffle_row_counts[0], shuffle_row_counts


def test_large_basket_is_split_across_tasks_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "TILE_ARTICLES", 20)
    baskets = {
        "whole": range(200),
        "full": range(20),
        "over": range(10, 31),
        "lone": [7],
    }
    rows = [
        ("ann", invoice_no, str(n))
        for invoice_no, items in baskets.items()
        for n in items
    ]
    items_df = spark.createDataFrame(
        rows, "customer_id string, invoice_no string, stock_code string"
    )
    counts = Counter(
        p for items in baskets.values() for p in itertools.product(items, repeat=2)
    )
    cosines = {
        (a, b): n / (counts[a, a] * counts[b, b]) ** 0.5 for (a, b), n in counts.items()
    }
    actual = {
        (int(a), int(b)): value
        for a, b, value in suggestions.compute_item_similarities(items_df).collect()
    }
    assert actual == pytest.approx(cosines)

    size_exprs = (
        "spark_partition_id() AS task",
        "size(articles) * size(candidates) AS pairs",
    )
    tiles_pdf = (
        suggestions.build_basket_tiles(items_df).selectExpr(*size_exprs).toPandas()
    )
    assert tiles_pdf.pairs.sum() == counts.total() and tiles_pdf.pairs.max() <= 40**2
    assert tiles_pdf.groupby("task").pairs.sum().max() < counts.total() / 4


@pytest.mark.parametrize("catalogue", [12, 2_000])
@pytest.mark.parametrize("entries", [1, 300, 10**6])
def test_partial_counts_sum_to_unordered_pair_counts(monkeypatch, catalogue, entries):
    monkeypatch.setattr(kernel, "ENTRIES_PER_TALLY", entries)
    monkeypatch.setattr(kernel, "TERMS_PER_CHUNK", 60)
    rng = np.random.default_rng(0)
    item_ids = ["", *(f"é{n}" for n in range(catalogue))]
    baskets = [
        rng.choice(item_ids, size, False).tolist() for size in rng.integers(1, 9, 200)
    ]
    tiles = pa.table({"articles": baskets, "candidates": baskets}).to_batches(7)
    actual = Counter()
    for row in pa.Table.from_batches(kernel.tally_pairs(tiles)).to_pylist():
        for candidate, count in zip(row["candidates"], row["counts"], strict=True):
            actual[row["stock_code"], row["lot"], candidate] += count
    pairs = (
        itertools.combinations_with_replacement(sorted(items), 2) for items in baskets
    )
    expected = sorted(Counter(itertools.chain(*pairs)).items())
    assert (
        sorted(((min(a, b), max(a, b)), n) for (a, _, b), n in actual.items())
        == expected
    )


def test_item_pairs_are_not_shuffled_as_individual_rows(spark):
    items_df = spark.range(200 * 100).selectExpr(
        "'ann' AS customer_id",
        "string(id DIV 100) AS invoice_no",
        "string(pmod(xxhash64(id), 300)) AS stock_code",
    )
    with measured(spark) as metrics:
        assert suggestions.compute_item_similarities(items_df).count() == 300**2
    assert metrics.rows_shuffled < 300**2 / 2


def test_uptake_does_not_shuffle_unrecommended_items(spark):
    train_date = datetime(2024, 1, 1)
    holdout_date = datetime(2024, 1, 2)
    clean_df = spark.range(100 * 1_000).selectExpr(
        "string(id DIV 1000) AS customer_id",
        "'1' AS invoice_no",
        "string(id % 1000) AS stock_code",
        "make_timestamp_ntz(2024, 1, 1 + int(id + id DIV 1000) % 2, 0, 0, 0) AS invoice_date",
        "2D AS order_revenue",
    )
    columns = ["customer_id", "suggestion_rank", "stock_code"]
    recs_df = spark.createDataFrame([("0", 1, "1")], columns)
    with measured(spark) as metrics:
        uptake_df = suggestions.compute_holdout_uptake(
            recs_df, clean_df, Periods(train_date, train_date, holdout_date)
        )
        assert uptake_df.collect() == [(1, 1, 1, 1, 1.0, 2.0, 1.0, 1.0)]
    assert metrics.rows_shuffled < 5_000


def test_uptake_matches_hand_computed_values(spark):
    train_date = datetime(2024, 1, 1)
    holdout_date = datetime(2024, 1, 2)
    train_baskets = {"ann": "a", "bob": "a", "cy": "a", "dee": "ab", "eve": "a"}
    holdout_baskets = {"ann": "bb", "bob": "a", "dee": "b", "eve": "c", "newcomer": "b"}
    lines = [
        (customer_id, "1", item, invoice_date, 2.0)
        for invoice_date, baskets in (
            (train_date, train_baskets),
            (holdout_date, holdout_baskets),
        )
        for customer_id, items in baskets.items()
        for item in [*items, None]
    ]
    base_schema = "customer_id string, invoice_no string, stock_code string, invoice_date timestamp_ntz"
    clean_df = spark.createDataFrame(lines, f"{base_schema}, order_revenue double")
    recs = [("ann", 1, "b"), ("bob", 1, "b"), ("cy", 1, "b"), ("cy", 2, "z")]
    recs_df = spark.createDataFrame(
        recs, ["customer_id", "suggestion_rank", "stock_code"]
    )
    uptake_df = suggestions.compute_holdout_uptake(
        recs_df, clean_df, Periods(train_date, train_date, holdout_date)
    )
    first_rank, second_rank = sorted(uptake_df.collect())
    assert first_rank == pytest.approx((1, 3, 2, 1, 2 / 3, 4.0, 1 / 2, 3 / 2))
    assert second_rank == (2, 1, 0, 0, 0.0, 0.0, None, None)


@pytest.mark.parametrize("shop", ["small", "awkward", "empty"])
def test_validation_matches_reference_sql(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    assert_same_rows(
        suggestion_validation(spark, data_dir),
        run_named_sql(data_dir, "suggestion_uptake"),
    )
