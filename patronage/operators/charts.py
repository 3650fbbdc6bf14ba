"""Build the dataset for each chart. Rendering is left to the user's visualisation tool."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.basics import correlation, double, total
from patronage.operators.histograms import equal_width_histogram
from patronage.operators.quantiles import QuantileMethod, exact_quantiles
from patronage.operators.segments import (
    with_segment_at_thresholds,
    with_segment_details,
)
from patronage.operators.summary import frequency_group
from patronage.settings import DAYS_PER_MONTH, OUTLIER_QUANTILE

# Histogram bin counts: CLV (report, dashboard), then prob_alive (all customers, per segment).
VALUE_BINS = (50, 40)
BASE_BINS, SEGMENT_BINS = 40, 30


def clv_histogram(
    stored: DataFrame,
    bin_counts: Sequence[int] = VALUE_BINS,
    quantiles: QuantileMethod = exact_quantiles,
) -> DataFrame:
    """Bin model CLV, excluding high outliers. The mean and median markers include all customers."""
    median, cap = quantiles(stored, {"bgnbd_clv": [0.5, OUTLIER_QUANTILE]})["bgnbd_clv"]
    trimmed = stored.filter(F.col("bgnbd_clv") <= cap).select(
        "bgnbd_clv", F.explode(F.lit(list(bin_counts))).alias("bin_count")
    )
    markers = {
        "mean_clv": stored.agg(F.avg("bgnbd_clv")).scalar(),
        "median_clv": double(median),
    }
    return equal_width_histogram(trimmed, "bgnbd_clv").withColumns(markers)


def prob_alive_histograms(stored: DataFrame) -> DataFrame:
    """Build ``prob_alive`` histograms for all customers ('All') and for each segment."""
    populations = F.stack(
        F.lit(2),
        F.lit("All"),
        F.lit(BASE_BINS),
        "strategic_segment",
        F.lit(SEGMENT_BINS),
    )
    stacked = stored.select("prob_alive", populations.alias("population", "bin_count"))
    return equal_width_histogram(stacked, "prob_alive", by=["population"]).drop(
        "bin_count"
    )


def holdout_predictions(stored: DataFrame) -> DataFrame:
    """Return actual and predicted purchases per customer, with their means and the axis limit."""
    purchase_cols = ["actual_future_purchases", "predicted_purchases"]
    points = stored.select("customer_id", *purchase_cols).dropna(subset=purchase_cols)
    markers = points.agg(
        F.avg(purchase_cols[0]).alias("actual_mean"),
        F.avg(purchase_cols[1]).alias("pred_mean"),
        F.max(F.greatest(*purchase_cols)).alias("axis_max"),
    ).first()
    return points.withColumns(
        {name: double(marker) for name, marker in markers.asDict().items()}
    )


def purchase_count_histogram(stored: DataFrame) -> DataFrame:
    """Bin actual and predicted purchases by nearest integer, up to their pooled 95th percentile."""
    pooled = (
        stored.select(
            F.col("actual_future_purchases").cast("double").alias("actual"),
            F.col("predicted_purchases").alias("predicted"),
        )
        .dropna()
        .unpivot([], ["actual", "predicted"], "kind", "amount")
    )
    (cap,) = exact_quantiles(pooled, {"amount": [OUTLIER_QUANTILE]})["amount"]
    max_bin = -1 if cap is None else math.floor(cap)
    nearest_bin = F.least(F.floor(F.col("amount") + 0.5), F.lit(max_bin))
    binned = pooled.filter(F.col("amount") <= max_bin + 0.5).select(
        nearest_bin.alias("purchases"), "kind"
    )
    all_bins = stored.sparkSession.range(max_bin + 1).toDF("purchases")
    return (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy("purchases")
        .agg(
            F.count_if(F.col("kind") == "actual").alias("actual_customers"),
            F.count_if(F.col("kind") == "predicted").alias("predicted_customers"),
        )
    )


def with_matrix_reference_lines(
    stored: DataFrame, quantiles: QuantileMethod = exact_quantiles
) -> DataFrame:
    """Add the segment, both median lines, and the ``agreement_limit`` where the diagonal ends."""
    levels = [0.5, OUTLIER_QUANTILE]
    clv_quantiles = quantiles(stored, {"simple_clv_npv": levels, "bgnbd_clv": levels})
    (simple_median, simple_cap), (model_median, model_cap) = clv_quantiles.values()
    limit = F.least(double(simple_cap), double(model_cap))
    return with_segment_at_thresholds(stored, simple_median, model_median).withColumn(
        "agreement_limit", limit
    )


def segment_matrix(
    stored: DataFrame, quantiles: QuantileMethod = exact_quantiles
) -> DataFrame:
    """Return historical vs. model CLV per customer, with the scatter plot's reference lines."""
    points = with_matrix_reference_lines(stored, quantiles)
    segment_sizes = points.groupBy("strategic_segment").agg(
        F.count("*").alias("segment_size")
    )
    return with_segment_details(points, segment_sizes).select(
        "customer_id",
        "simple_clv_npv",
        "bgnbd_clv",
        "strategic_segment",
        "segment_size",
        "simple_median",
        "model_median",
        "agreement_limit",
    )


def build_agreement_grid(stored: DataFrame, bins: int = 20) -> DataFrame:
    """Bin the segment matrix into a density grid, with an overflow bin starting at the limit."""
    limit = F.col("agreement_limit")
    simple_clv = F.col("simple_clv_npv")
    model_clv = F.col("bgnbd_clv")

    def assign_bin(value: Column) -> Column:
        bin_no = F.floor(F.try_divide(value * bins, limit)) + 1
        return F.when(value < limit, bin_no).otherwise(bins + 1).cast("int")

    bin_cols = [
        assign_bin(simple_clv).alias("simple_bin"),
        assign_bin(model_clv).alias("model_bin"),
    ]
    return (
        with_matrix_reference_lines(stored)
        .groupBy(*bin_cols, "strategic_segment")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(model_clv > simple_clv).alias("model_higher"),
        )
    )


def build_inactivity_grid(scored: DataFrame) -> DataFrame:
    """Aggregate customers and scores by frequency group and whole months since last purchase."""
    months_inactive = F.expr(
        f"int((t_days - recency) DIV {DAYS_PER_MONTH}) AS months_silent"
    )
    return scored.groupBy(
        frequency_group().alias("frequency_group"), months_inactive
    ).agg(
        F.count("*").alias("customers"),
        F.avg("prob_alive").alias("avg_prob_alive"),
        F.avg("predicted_purchases").alias("avg_predicted_purchases"),
        F.avg("actual_future_purchases").alias("avg_actual_purchases"),
        F.sum("bgnbd_clv").alias("total_clv"),
    )


def sample_by_segment(
    stored: DataFrame, per_segment: int = 500, seed: int = 0
) -> DataFrame:
    """Draw a deterministic uniform sample per segment, with weights summing to the segment size.

    Selects the customers with the smallest hashes, so each task only emits its local top N rows.
    """
    points = stored.select(
        "customer_id", "strategic_segment", "simple_clv_npv", "bgnbd_clv"
    )
    samples = [
        points.filter(F.col("strategic_segment") == segment)
        .orderBy(F.xxhash64(F.lit(seed), "customer_id"), "customer_id")
        .limit(per_segment)
        .withColumn("sample_weight", F.lit(size / min(size, per_segment)))
        for segment, size in points.groupBy("strategic_segment").count().collect()
    ]
    empty_sample = points.limit(0).withColumn("sample_weight", F.lit(1.0))
    return reduce(DataFrame.unionByName, samples, empty_sample)


def top_customers(
    segmented: DataFrame, count: int = 20, on_dashboard: int = 10
) -> DataFrame:
    """Return the top customers by model CLV, with long report labels and short dashboard labels."""
    sort_cols = [F.desc("bgnbd_clv"), "customer_id"]
    rank = F.row_number().over(Window.orderBy(*sort_cols))
    short_label = F.concat(F.lit("C-"), F.right("customer_id", F.lit(4)))
    top_n = segmented.orderBy(*sort_cols).limit(count)
    return top_n.select(
        "customer_id",
        rank.alias("clv_rank"),
        "bgnbd_clv",
        "strategic_segment",
        F.concat(F.lit("Customer "), "customer_id").alias("long_label"),
        F.when(rank <= on_dashboard, short_label).alias("short_label"),
    )


def dashboard_kpis(scored: DataFrame) -> DataFrame:
    """Aggregate scored customers and their holdout counts into one row of dashboard KPIs."""
    return scored.agg(
        F.count("*").alias("customers"),
        F.avg("bgnbd_clv").alias("avg_clv"),
        total("bgnbd_clv").alias("portfolio_clv"),
        F.avg("prob_alive").alias("avg_prob_alive"),
        F.expr("avg(abs(actual_future_purchases - predicted_purchases)) AS mae"),
        correlation("actual_future_purchases", "predicted_purchases").alias(
            "correlation"
        ),
    )
