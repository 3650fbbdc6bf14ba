"""Sketches, samples and Monte Carlo intervals stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from patronage.operators import charts, intervals, sketches
from patronage.operators.scoring import with_model_clv
from patronage.plans import profiles, reports, valuation
from patronage.runtime import create_local_df
from patronage.settings import STANDARD_MODELS, DEFAULT_TERMS
from tests import by_hand
from tests.comparison import assert_same_rows, run_named_sql


def assert_near_quantile(estimate: float, values: pd.Series, quantile: float):
    assert (values < estimate * (1 - 1e-12)).sum() <= (quantile + 0.001) * len(
        values
    ) + 1
    assert (values <= estimate * (1 + 1e-12)).sum() >= (quantile - 0.001) * len(
        values
    ) - 1


def test_tiers_match_approximate_quartiles(spark, lifelike):
    tiers_pdf = valuation.approx_clv_tiers(spark, lifelike).toPandas()
    (edges,) = tiers_pdf[["edge_25", "edge_50", "edge_75"]].drop_duplicates().to_numpy()
    for edge, quantile in zip(edges, (0.25, 0.5, 0.75), strict=True):
        assert_near_quantile(edge, tiers_pdf.simple_clv_npv, quantile)
    assert tiers_pdf.clv_segment.tolist() == by_hand.assign_tiers(
        tiers_pdf.simple_clv_npv, edges
    )


def test_segments_match_approximate_medians(spark, lifelike):
    segments_pdf = reports.approx_strategic_segments(spark, lifelike).toPandas()
    (medians,) = (
        segments_pdf[["simple_median", "model_median"]].drop_duplicates().to_numpy()
    )
    assert_near_quantile(medians[0], segments_pdf.simple_clv_npv, 0.5)
    assert_near_quantile(medians[1], segments_pdf.bgnbd_clv, 0.5)
    assert segments_pdf.strategic_segment.tolist() == by_hand.segments(
        segments_pdf, medians
    )


def test_order_value_quantiles(spark, awkward):
    lines = run_named_sql(awkward, "invoiced_lines").to_pandas()
    orders = lines.groupby(
        ["invoice_date", "customer_id", "invoice_no"]
    ).order_revenue.sum()
    months = orders.index.get_level_values(0).to_period("M").start_time.date
    rows = profiles.approx_order_value_quantiles(spark, awkward).collect()
    assert {row.order_month for row in rows} == {None, *months}
    for row in rows:
        values = orders[months == row.order_month] if row.order_month else orders
        assert (row.order_count, row.avg_order_value) == pytest.approx(
            (len(values), values.mean())
        )
        for name, quantile in sketches.ORDER_VALUE_LEVELS.items():
            assert_near_quantile(row[name], values, quantile)


def test_active_customer_counts_are_exact_at_low_cardinality(spark, awkward):
    lines = (
        run_named_sql(awkward, "clean_invoice_lines")
        .to_pandas()
        .dropna(subset="invoice_date")
    )
    dates = lines.invoice_date.dt.normalize()

    def count_buyers(day: pd.Timestamp, window_days: int) -> int:
        return lines.customer_id[
            (day - dates).dt.days.between(0, window_days - 1)
        ].nunique()

    expected = [
        (
            day.date(),
            (dates == day).sum(),
            count_buyers(day, 1),
            count_buyers(day, 90),
            count_buyers(day, 9999),
        )
        for day in pd.date_range(dates.min(), dates.max())
    ]
    assert any(line_count == 0 for _, line_count, *_ in expected)
    assert (
        sorted(profiles.approx_active_customers(spark, awkward).collect()) == expected
    )


def test_high_cardinality_active_customer_estimates_ignore_duplicates_and_order(spark):
    """Each customer makes one purchase, on day 0, 1 or 300."""
    offset_expr = "make_dt_interval(array(0, 1, 300)[int(id % 3)])"
    lines = spark.range(150_000).selectExpr(
        "string(id) AS customer_id",
        f"timestamp_ntz '2024-01-01' + {offset_expr} AS invoice_date",
    )
    estimates_df = sketches.active_customers(lines)
    daily_rows = sorted(estimates_df.collect())
    assert daily_rows[1][2:] == pytest.approx((50_000, 100_000, 100_000), rel=0.03)
    assert daily_rows[200][2:] == pytest.approx((0, 0, 100_000), rel=0.03)
    doubled_df = sketches.active_customers(lines.union(lines).repartition(3))
    assert_same_rows(
        doubled_df, estimates_df.withColumn("clean_lines", 2 * F.col("clean_lines"))
    )
    assert_same_rows(sketches.active_customers(lines.coalesce(1)), estimates_df)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    id_expr = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 900 = 1 THEN 'bulk' ELSE string(id % 50000) END"
    lines = spark.range(180_000).selectExpr(f"{id_expr} AS customer_id")
    assert sorted(sketches.find_heavy_hitters(lines).collect()) == [
        ("", 60_000, 1 / 3, 180_000),
        ("bulk", 200, 1 / 900, 180_000),
    ]


def test_heavy_hitter_line_counts_are_exact(spark, lifelike):
    counts = (
        run_named_sql(lifelike, "clean_invoice_lines")
        .to_pandas()
        .customer_id.value_counts()
    )
    rows = profiles.approx_heavy_customers(spark, lifelike).collect()
    assert (
        dict(row[:2] for row in rows) == counts[counts >= counts.sum() / 1000].to_dict()
    )


def test_scatter_sample_is_weighted_representative_and_deterministic(spark, lifelike):
    population = run_named_sql(lifelike, "segment_matrix").to_pandas()
    sample = reports.segment_scatter_sample(spark, lifelike).toPandas()
    for segment, stratum in population.groupby("strategic_segment"):
        stratum_sample = sample[sample.strategic_segment == segment]
        assert (
            stratum_sample.customer_id.nunique()
            == len(stratum_sample)
            == min(500, len(stratum))
        )
        assert stratum_sample.sample_weight.sum() == pytest.approx(len(stratum))
        in_lower_half = stratum_sample.bgnbd_clv <= stratum.bgnbd_clv.median()
        assert in_lower_half.mean() == pytest.approx(0.5, abs=0.06)
    rerun = charts.sample_by_segment(
        spark.createDataFrame(population).repartition(7)
    ).toPandas()
    assert set(rerun.customer_id) == set(sample.customer_id)


def simulate_discounted_margins(customer, n_draws: int = 40_000) -> np.ndarray:
    """Simulate a customer's future purchases and return the total discounted margin per draw."""
    (r, alpha, a, b), (p, q, v) = STANDARD_MODELS
    x = customer.frequency
    rng = np.random.default_rng(3)
    purchase_rate = rng.gamma(r + x, 1 / (alpha + customer.t_days), n_draws)
    spend_rate = rng.gamma(p * x + q, 1 / (v + x * customer.monetary), n_draws)
    dropout_prob = rng.beta(a, b + x, n_draws)
    active = rng.random(n_draws) < customer.prob_alive
    day, clv = np.zeros(n_draws), np.zeros(n_draws)
    while active.any():
        day += rng.exponential(1 / purchase_rate)
        active &= day <= 1080
        clv += (
            active
            * 0.4
            * rng.gamma(p, 1 / spend_rate)
            * (1 + 0.1 / 12) ** -np.ceil(day / 30)
        )
        active &= rng.random(n_draws) >= dropout_prob
    return clv


def test_clv_intervals_have_nominal_coverage(spark):
    rows = [
        ("new", 0, 0, 5, 80.0),
        ("quiet", 3, 20, 200, 50.0),
        ("keen", 25, 270, 275, 400.0),
    ]
    ddl = "customer_id string, frequency bigint, recency bigint, t_days bigint, monetary double"
    scored_df = with_model_clv(create_local_df(spark, rows, ddl))
    intervals_df = intervals.estimate_clv_intervals(
        scored_df, STANDARD_MODELS, DEFAULT_TERMS
    )
    for customer, row in zip(
        sorted(scored_df.collect()), sorted(intervals_df.collect()), strict=True
    ):
        draws = simulate_discounted_margins(customer)
        assert row.bgnbd_clv == pytest.approx(draws.mean(), rel=0.05)
        assert row.chance_of_nothing == pytest.approx((draws == 0).mean(), abs=0.01)
        bounds = {0.05: row.clv_low, 0.5: row.clv_median, 0.95: row.clv_high}
        for quantile, bound in bounds.items():
            assert (
                (draws < bound).mean() - 0.025
                <= quantile
                <= (draws <= bound).mean() + 0.025
            )


def test_every_customer_has_finite_ordered_interval(spark, awkward):
    intervals_df = valuation.customer_clv_intervals(spark, awkward)
    is_ordered = F.expr(
        "0 <= clv_low AND clv_low <= clv_median AND clv_median <= clv_high"
    )
    valid_df = intervals_df.where(is_ordered & (F.col("clv_high") < np.inf))
    assert valid_df.count() == run_named_sql(awkward, "customer_summary").num_rows


@pytest.mark.parametrize(
    "query",
    [
        valuation.approx_clv_tiers,
        valuation.customer_clv_intervals,
        reports.approx_strategic_segments,
        reports.segment_scatter_sample,
        profiles.approx_active_customers,
        profiles.approx_order_value_quantiles,
        profiles.approx_heavy_customers,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
