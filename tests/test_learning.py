"""Tests for the ML challenger models: clusters vs. local k-means, predictions vs. holdout labels."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from patronage.jobs.rivals import (
    holdout_revenue_model,
    repurchase_classifier,
    rfm_clusters,
)
from patronage.learning.clusters import CLUSTER_FEATURES
from patronage.learning.supervised import predict_revenue
from patronage.settings import STANDARD_MODELS
from tests.comparison import assert_same_rows, run_named_sql
from tests.shop import line, write_shop


@pytest.fixture(params=["medium", "lifelike"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def lowest_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(4), []
    for _ in range(20):
        centroids = rng.choice(np.unique(points, axis=0), 4, replace=False)
        for _ in range(40):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points)
                .groupby(sq_distances.argmin(axis=1))
                .mean()
                .to_numpy()
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    score_diffs = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


@pytest.mark.parametrize("name", ["medium", "awkward"])
def test_clustering_cost_is_close_to_reference_kmeans(request, spark, tmp_path, name):
    folder = request.getfixturevalue(name)
    result = rfm_clusters(spark, folder, output=str(tmp_path)).toPandas()
    result = result.merge(
        run_named_sql(folder, "customer_summary").to_pandas(), how="outer"
    )
    raw = np.c_[
        np.log1p(result.frequency),
        result.t_days - result.recency,
        np.log(result.monetary),
    ]
    points = result[list(CLUSTER_FEATURES)].to_numpy()
    np.testing.assert_allclose(
        points, (raw - raw.mean(axis=0)) / raw.std(axis=0), atol=1e-9
    )

    centroids = result.groupby("cluster_no")[list(CLUSTER_FEATURES)].transform("mean")
    assert set(result.cluster_no) == {1, 2, 3, 4}
    np.testing.assert_allclose(
        result.distance, np.linalg.norm(points - centroids, axis=1), atol=0.02
    )
    assert (result.distance**2).sum() <= 1.2 * lowest_cost(points)
    assert "cluster_no" in (tmp_path / "clusters.txt").read_text()


def test_identical_customers_form_one_cluster(spark, uniform):
    assert {row[1:] for row in rfm_clusters(spark, uniform).collect()} == {
        (0, 0, 0, 1, 0)
    }


def test_repurchase_probabilities_beat_frequency_baseline_and_are_calibrated(
    spark, folder, tmp_path
):
    result = repurchase_classifier(spark, folder, output=str(tmp_path)).toPandas()
    result = result.merge(
        run_named_sql(folder, "prepare_customer_data").to_pandas(), how="outer"
    )
    labels = result.bought_again
    probabilities = result.repurchase_chance
    assert labels.equals(result.actual_future_purchases > 0)
    assert result.fold_no.value_counts(normalize=True).to_dict() == pytest.approx(
        dict.fromkeys(range(1, 6), 0.2), abs=0.03
    )
    auc = area_under_roc(probabilities, labels)
    assert auc > area_under_roc(result.frequency, labels) + 0.02
    assert ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.01)
    assert f"{auc:.4f}" in (tmp_path / "repurchase.txt").read_text()


def test_revenue_predictions_beat_mean_baseline(spark, folder, tmp_path):
    result = holdout_revenue_model(spark, folder, output=str(tmp_path))
    label_cols = ["customer_id", "holdout_revenue"]
    assert_same_rows(
        result.select(*label_cols),
        run_named_sql(folder, "holdout_outcomes").select(label_cols),
    )
    pdf = result.toPandas()
    labels = pdf.holdout_revenue
    predicted = pdf.predicted_revenue
    assert predicted.between(0, 3 * labels.max()).all()
    assert (labels - predicted).abs().mean() < 0.8 * (
        labels - labels.mean()
    ).abs().mean()
    spearman = labels.rank().corr(predicted.rank())
    assert spearman > 0.3
    assert f"{spearman:.4f}" in (tmp_path / "holdout_revenue.txt").read_text()


def test_out_of_fold_predictions_have_no_label_leakage(spark, small):
    dataset = run_named_sql(small, "customer_summary").join(
        run_named_sql(small, "holdout_outcomes"), "customer_id"
    )
    baseline_df = predict_revenue(
        spark.createDataFrame(dataset), STANDARD_MODELS.purchase, 90
    )
    perturbed_df = baseline_df.withColumn(
        "holdout_revenue", F.expr("if(fold_no = 1, 1e6, holdout_revenue)")
    )
    rescored_df = predict_revenue(
        perturbed_df.select(*dataset.column_names), STANDARD_MODELS.purchase, 90
    )
    first_folds = (
        scored_df.where("fold_no = 1").select("customer_id", "predicted_revenue")
        for scored_df in (baseline_df, rescored_df)
    )
    assert_same_rows(*first_folds, tolerance=1e-6)


@pytest.mark.parametrize(
    "job", [rfm_clusters, repurchase_classifier, holdout_revenue_model]
)
def test_jobs_handle_insufficient_training_data(spark, empty, uniform, tmp_path, job):
    single_customer = write_shop(
        tmp_path, {"invoice_lines": [line("1", "a", 0), line("2", "b", 9)]}
    )
    for folder, expected_count in ((empty, 0), (single_customer, 1), (uniform, 3)):
        result = job(spark, folder).toPandas()
        assert len(result) == expected_count
        assert np.isfinite(result.iloc[:, -1]).all()
