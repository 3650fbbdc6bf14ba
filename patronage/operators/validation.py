"""Model validation: goodness of fit on the training period and accuracy on the holdout."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.basics import (
    constant_array,
    correlation,
    is_positive,
    total,
    weighted_mean,
)
from patronage.functions.clock import instant, period_number
from patronage.functions.purchases import (
    purchase_probability,
    expected_purchases,
    log_likelihood,
)
from patronage.operators.frames import fill_missing_labels
from patronage.operators.occasions import get_purchase_times
from patronage.operators.periods import Periods
from patronage.operators.ranking import with_position
from patronage.operators.scoring import forecast_by_period
from patronage.operators.summary import MAX_FREQUENCY_GROUP, frequency_group
from patronage.runtime import iter_row_chunks, repartition_for_compute
from patronage.settings import COLUMN_MODELS, PurchaseModel

MODELS_PER_PASS = 256


def compute_validation_metrics(
    forecast: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the error and correlation of ``predicted_purchases`` for customers with a forecast."""
    actual_col = "actual_future_purchases"
    predicted_col = "predicted_purchases"
    error = F.col(actual_col) - F.col(predicted_col)
    masked_df = forecast.withColumn(
        actual_col, F.when(F.isnotnull(predicted_col), F.col(actual_col))
    )
    return masked_df.groupBy(*by).agg(
        F.count(error).alias("customers"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        correlation(actual_col, predicted_col).alias("correlation"),
        F.avg(actual_col).alias("actual_mean"),
        F.avg(predicted_col).alias("pred_mean"),
    )


def compare_purchase_models(
    summary: DataFrame, models: DataFrame, holdout_days: int
) -> DataFrame:
    """Compute training log-likelihood and holdout error for each ``model_id`` with valid parameters.

    Customers with identical inputs are scored once, and models are evaluated in batches, with one
    pass over the data per batch.
    """
    input_cols = ["frequency", "t_days", "recency", "actual_future_purchases"]
    weighted_df = repartition_for_compute(
        summary.groupBy(*input_cols).agg(F.count("*").alias("weight")), *input_cols[:2]
    )
    model = COLUMN_MODELS.purchase
    error_expr = "actual_future_purchases - predicted"
    valid_models = models.filter(is_positive(*model)).select("model_id", *model)
    score_cols = {
        "fit": log_likelihood(model),
        "predicted": expected_purchases(model, holdout_days),
    }

    def evaluate_batch(batch: Sequence) -> DataFrame:
        candidates = constant_array(
            (row.asDict() for row in batch), valid_models.schema.simpleString()
        )
        return (
            weighted_df.select("*", F.inline(candidates))
            .withColumns(score_cols)
            .groupBy("model_id")
            .agg(
                weighted_mean("fit", "weight").alias("mean_log_likelihood"),
                weighted_mean("predicted", "weight").alias("pred_mean"),
                weighted_mean(f"abs({error_expr})", "weight").alias("mae"),
                F.sqrt(weighted_mean(f"pow({error_expr}, 2)", "weight")).alias("rmse"),
            )
        )

    return reduce(
        DataFrame.unionByName,
        map(evaluate_batch, iter_row_chunks(valid_models, MODELS_PER_PASS)),
    )


def compute_calibration_by_frequency(
    summary: DataFrame, model: PurchaseModel, holdout_days: int
) -> DataFrame:
    """Compare actual and predicted holdout purchases by frequency group."""
    score_cols = {
        "frequency_group": frequency_group(),
        "predicted": expected_purchases(model, holdout_days),
        "chance": purchase_probability(model, holdout_days),
    }
    return (
        summary.withColumns(score_cols)
        .groupBy("frequency_group")
        .agg(
            F.count("*").alias("customers"),
            F.avg("actual_future_purchases").alias("actual_mean"),
            F.avg("predicted").alias("pred_mean"),
            F.avg(F.signum("actual_future_purchases")).alias("actual_buyer_share"),
            F.avg("chance").alias("pred_buyer_share"),
        )
    )


def compare_spend_by_frequency(scored_df: DataFrame) -> DataFrame:
    """Compare actual and predicted order value of holdout buyers by frequency group.

    ``past_mae`` is the error of a naive baseline that predicts each customer's historical mean.
    """
    return (
        scored_df.filter("actual_future_purchases > 0")
        .withColumn("actual", F.expr("holdout_revenue / actual_future_purchases"))
        .groupBy(frequency_group().alias("frequency_group"))
        .agg(
            F.count("*").alias("buyers"),
            F.avg("actual").alias("actual_mean"),
            F.avg("predicted_avg_value").alias("pred_mean"),
            F.expr("avg(abs(actual - predicted_avg_value)) AS model_mae"),
            F.expr("avg(abs(actual - monetary)) AS past_mae"),
        )
    )


def track_holdout_purchases(
    materialised_summary: DataFrame,
    clean_df: DataFrame,
    periods: Periods,
    model: PurchaseModel,
) -> DataFrame:
    """Compute the scored customers' cumulative actual and expected purchases per holdout day."""
    holdout_day = period_number(instant(periods.split), "purchased_at", 1).alias(
        "period_no"
    )
    daily_actuals = (
        get_purchase_times(clean_df.filter(periods.in_holdout()))
        .groupBy("customer_id", holdout_day)
        .count()
        .join(materialised_summary, "customer_id", "left_semi")
        .groupBy("period_no")
        .agg(F.sum("count").alias("purchases"))
    )
    running_window = Window.orderBy("period_no")
    return (
        forecast_by_period(
            materialised_summary, model, periods.holdout_days, period_days=1
        )
        .join(daily_actuals, "period_no", "left")
        .select(
            F.col("period_no").alias("day_no"),
            F.sum(F.coalesce("purchases", F.lit(0)))
            .over(running_window)
            .alias("actual_cumulative"),
            F.sum("expected_purchases")
            .over(running_window)
            .alias("expected_cumulative"),
        )
        .withColumn(
            "actual_to_expected",
            F.try_divide("actual_cumulative", "expected_cumulative"),
        )
    )


def compute_decile_lift(materialised_df: DataFrame) -> DataFrame:
    """Compute holdout revenue and lift by decile to compare how well each CLV ranks future spend."""
    valuation_names = {"simple_clv_npv": "simple", "bgnbd_clv": "model"}
    unpivoted_df = materialised_df.withColumnsRenamed(valuation_names).unpivot(
        ["customer_id", "holdout_revenue"],
        list(valuation_names.values()),
        "valuation",
        "value",
    )
    ranked_df, row_count = with_position(
        unpivoted_df, "valuation", F.desc("value"), "customer_id"
    )
    customer_count = max(row_count // 2, 1)
    decile = F.expr(
        f"int(10 * (position % {customer_count}) DIV {customer_count}) + 1"
    ).alias("decile")
    deciles = ranked_df.groupBy("valuation", decile).agg(
        F.count("*").alias("customers"),
        F.avg("value").alias("avg_clv"),
        F.sum("holdout_revenue").alias("holdout_revenue"),
    )
    valuation_window = Window.partitionBy("valuation")
    cumulative_revenue = F.sum("holdout_revenue").over(
        valuation_window.orderBy("decile")
    )
    total_revenue = F.max("cumulative").over(valuation_window)
    return deciles.withColumn("cumulative", cumulative_revenue).select(
        *deciles.columns,
        F.try_divide(
            F.expr("holdout_revenue / customers"), total_revenue / customer_count
        ).alias("lift"),
        F.try_divide("cumulative", total_revenue).alias("cumulative_share"),
    )


def check_frequency_fit(summary: DataFrame, model: PurchaseModel) -> DataFrame:
    """Compare observed and expected customer counts for each number of repeat purchases.

    A customer makes k repeat purchases either by staying active through exactly k purchase
    opportunities, or by having at least k and dropping out after the k-th. The number of
    opportunities is negative binomial, and the top group covers the whole upper tail.
    """
    group = F.col("frequency_group")
    customer_count = F.col("count")
    nbd_prob = F.col("t_days") / (F.col("t_days") + model.alpha)
    nbd_pmf = F.col("ways") * F.pow(1 - nbd_prob, model.r) * F.pow(nbd_prob, group)
    constants = constant_array(
        _frequency_constants(model),
        "struct<frequency_group int, ways double, stays double, leaves double>",
    )
    totals = (
        summary.groupBy("t_days", frequency_group().alias("seen"))
        .count()
        .select("*", F.inline(constants))
        .groupBy("frequency_group", "stays", "leaves")
        .agg(
            total(F.when(F.col("seen") == group, customer_count)).alias(
                "observed_customers"
            ),
            F.sum(customer_count * nbd_pmf).alias("exactly"),
            F.sum(customer_count).alias("everyone"),
        )
    )
    tail_count = F.expr(
        "everyone + exactly - sum(exactly) OVER (ORDER BY frequency_group)"
    )
    expected_count = F.col("stays") * F.col("exactly") + F.col("leaves") * tail_count
    counts = totals.select(
        group, "observed_customers", expected_count.alias("expected_customers")
    )
    groups = range(MAX_FREQUENCY_GROUP + 1)
    return fill_missing_labels(
        counts, "frequency_group", groups, zero=counts.columns[1:]
    )


def _frequency_constants(model: PurchaseModel) -> list[dict]:
    def survival_probability(num_purchases: int) -> float:
        return math.prod(
            (model.b + k) / (model.a + model.b + k) for k in range(num_purchases)
        )

    constants = []
    for frequency in range(MAX_FREQUENCY_GROUP + 1):
        survival_prob = (
            survival_probability(frequency) if frequency < MAX_FREQUENCY_GROUP else 0.0
        )
        nbd_coefficient = math.prod((model.r + k) / (k + 1) for k in range(frequency))
        dropout_prob = survival_probability(frequency - 1) - survival_prob
        constants.append(
            {
                "frequency_group": frequency,
                "ways": nbd_coefficient,
                "stays": survival_prob,
                "leaves": dropout_prob,
            }
        )
    return constants
