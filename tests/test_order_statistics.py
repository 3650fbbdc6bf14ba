"""Tests for distributed quantiles, tiers, histograms and ranks against numpy and pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from patronage.operators.histograms import equal_width_histogram
from patronage.operators.quantiles import exact_quantiles, exact_quantiles_by
from patronage.operators.ranking import (
    aggregate_with_median,
    compute_roc_auc,
    compute_correlations,
    with_position,
)
from patronage.operators.segments import combine_valuations, with_segment
from patronage.operators.tiers import with_tier
from patronage.operators.validation import compute_validation_metrics
from patronage.runtime import create_local_df
from tests.shop import NAN

RNG = np.random.default_rng(1)
LEVELS = [0.0, 0.25, 0.5, 0.95, 1.0]
SAMPLES = {
    "one value": [3.0],
    "both signs and zeros": [*RNG.normal(size=500), 0.0, -0.0, 0.0],
    "mostly one value": [7.0] * 3000 + [*RNG.uniform(6.99, 7.01, 1000)],
    "huge range": 10 ** RNG.uniform(-300, 300, 2000),
    "neighbouring doubles": [*(1 + np.arange(20_000) * 2.0**-52), 1.01],
}


def values_table(spark, values):
    return create_local_df(spark, [(value,) for value in values], "value double")


@pytest.fixture(scope="module")
def tied(spark):
    """Return pandas and Spark customer data with many ties, with AQE partition coalescing off."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    first = RNG.poisson(0.7, 2000).astype(float)
    pdf = pd.DataFrame(
        {
            "customer_id": [f"c{i}" for i in range(2000)],
            "first": first,
            "second": first + RNG.integers(0, 50, 2000) / 7,
            "group": RNG.choice(["big"] * 8 + ["small", None], 2000),
        }
    )
    return pdf, session.createDataFrame(pdf)


@pytest.mark.parametrize("name", SAMPLES)
def test_exact_quantiles(spark, name):
    df = values_table(spark, [*SAMPLES[name], None, NAN])
    result = exact_quantiles(df, {"value": LEVELS})["value"]
    assert result == pytest.approx(np.quantile(SAMPLES[name], LEVELS), rel=1e-15, abs=0)


def test_exact_quantiles_by_group(tied):
    pdf, df = tied
    result = exact_quantiles_by(df, F.floor("first"), {"second": [0.5]})
    medians = {group: quantiles["second"][0] for group, quantiles in result.items()}
    assert medians == pytest.approx(pdf.groupby("first").second.median().to_dict())


@pytest.mark.parametrize(
    ("values", "initials"),
    [
        ([1, 2, 3, 4, 5, None, NAN], "LLMHT--"),
        ([1, 2, 2, 2, 3, 4, 5, 6], "LLLLHHTT"),
        ([1, 1, 1, 1, 2], "LLLLT"),
    ],
)
def test_tied_values_share_lowest_tier(spark, values, initials):
    tiered = with_tier(values_table(spark, values), "value").collect()
    assert "".join((row.clv_segment or "-")[0] for row in tiered) == initials


def test_segmentation_treats_median_as_high_and_missing_as_low(spark):
    values = [(1, 3), (2, 2), (3, 1), (NAN, None)]
    segmented = with_segment(
        create_local_df(spark, values, "simple_clv_npv double, bgnbd_clv double")
    )
    result = [row.strategic_segment for row in segmented.collect()]
    assert result == ["Rising Stars", "Champions", "At Risk", "Dormant"]


def test_combine_valuations_keeps_historical_tier(spark):
    simple_df = create_local_df(
        spark,
        [("a", 1.0, 2.0, 3.0, "Low Value"), ("b", 1.0, 2.0, 3.0, "Low Value")],
        "customer_id string, simple_clv_npv double, orders_per_year double, age_years double, "
        "clv_segment string",
    )
    model_df = create_local_df(
        spark,
        [("a", 9.0, "Top Value")],
        "customer_id string, bgnbd_clv double, clv_segment string",
    )
    assert combine_valuations(simple_df, model_df).collect() == [
        ("a", 1.0, 2.0, "Low Value", 3.0, 9.0)
    ]


@pytest.mark.parametrize(
    "values", [[1.0, 1.0], np.arange(101) / 10, RNG.exponential(size=300)]
)
def test_histogram_matches_numpy(spark, values):
    df = values_table(spark, values).withColumn("bin_count", F.lit(50))
    bins = equal_width_histogram(df, "value").orderBy("bin_no").toPandas()
    counts, edges = np.histogram(values, 50)
    assert bins.customers.tolist() == counts.tolist()
    assert [*bins.bin_low, bins.bin_high.iloc[-1]] == pytest.approx(edges)


def test_positions_are_consecutive_across_partitions(tied):
    pdf, df = tied
    ranked_df, row_count = with_position(df, F.desc("first"), "customer_id")
    result = ranked_df.orderBy("position").toPandas()
    expected = pdf.sort_values(["first", "customer_id"], ascending=[False, True])
    assert result.position.tolist() == list(range(row_count))
    assert result.customer_id.tolist() == expected.customer_id.tolist()
    assert result[result["first"] == 0].sort_range.nunique() > 1


def test_rank_correlation_with_ties(tied):
    pdf, df = tied
    pair = pdf[["first", "second"]]
    expected = (2000, pair.corr().iloc[0, 1], pair.rank().corr().iloc[0, 1])
    assert compute_correlations(df, "first", "second").first() == pytest.approx(
        expected
    )


def test_chains_of_nearly_equal_values_tie_across_range_partitions(tied):
    _, df = tied
    jittered_df = df.withColumn(
        "second", F.expr("(first + 1) * (1 + hash(customer_id) * 1e-15)")
    )
    loose, strict = (
        compute_correlations(jittered_df, "first", "second", tol).first()
        for tol in (1e-6, 1e-16)
    )
    assert loose.spearman == pytest.approx(1) and strict.spearman < 0.999


def test_roc_auc_counts_ties_as_half(tied):
    pdf, df = tied
    label = pdf.second > 4
    score_diffs = np.subtract.outer(
        pdf["first"][label].to_numpy(), pdf["first"][~label].to_numpy()
    )
    result = compute_roc_auc(
        df.withColumn("label", F.col("second") > 4), ["first"], "label"
    )
    assert result.first().auc == pytest.approx((np.sign(score_diffs).mean() + 1) / 2)


def test_median_by_group(tied):
    pdf, df = tied
    result = dict(
        aggregate_with_median(df, ["group"], "second", "median").fillna("").collect()
    )
    assert result == pytest.approx(
        pdf.fillna("").groupby("group").second.median().to_dict()
    )


def test_metrics_skip_null_forecasts_and_return_null_correlation_for_constant(spark):
    pairs = create_local_df(
        spark,
        [(0, 0.1), (2, 0.1), (1, 0.1), (50, None)],
        "actual_future_purchases bigint, predicted_purchases double",
    )
    metrics = compute_validation_metrics(pairs).first()
    assert (metrics.customers, metrics.actual_mean, metrics.correlation) == (
        3,
        1.0,
        None,
    )
