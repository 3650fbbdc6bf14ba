"""Model-based CLV: churn-adjusted expected purchases multiplied by expected order value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.basics import Operand, double, sql_expr, total
from patronage.functions.purchases import (
    discounted_purchases_if_alive,
    period_purchases_if_alive,
    prob_alive,
    purchases_if_alive,
)
from patronage.functions.spend import expected_order_value
from patronage.operators.tiers import summarise_tiers
from patronage.runtime import repartition_for_compute
from patronage.settings import (
    FORECAST_DAYS,
    ALIVE_PROBABILITY_THRESHOLD,
    STANDARD_MODELS,
    DEFAULT_TERMS,
    Models,
    PurchaseModel,
    ValuationTerms,
)

MODEL_VALUE_COLUMNS = (
    "prob_alive",
    "predicted_purchases",
    "predicted_avg_value",
    "clv_if_alive",
    "bgnbd_clv",
)
PERIODS_PER_CALL = 48


def with_purchase_forecast(
    summary: DataFrame,
    model: PurchaseModel = STANDARD_MODELS.purchase,
    days: Operand = FORECAST_DAYS,
) -> DataFrame:
    """Add ``prob_alive`` and the ``predicted_purchases`` over the next ``days``."""
    p_alive = prob_alive(model)
    purchases = p_alive * purchases_if_alive(model, days)
    return summary.withColumns(
        {"prob_alive": p_alive, "predicted_purchases": purchases}
    )


def with_model_clv(
    summary: DataFrame,
    models: Models = STANDARD_MODELS,
    terms: ValuationTerms = DEFAULT_TERMS,
    days: Operand = FORECAST_DAYS,
) -> DataFrame:
    """Add the purchase forecast, ``predicted_avg_value`` and the discounted value ``bgnbd_clv``.

    ``clv_if_alive`` is the same value conditional on the customer being active.
    """
    order_value = expected_order_value(models.spend)
    revenue = order_value * F.get(
        discounted_purchases_if_alive(models.purchase, [terms]), 0
    )
    return with_purchase_forecast(summary, models.purchase, days).withColumns(
        {
            "predicted_avg_value": order_value,
            "clv_if_alive": revenue * terms.margin,
            "bgnbd_clv": revenue
            * sql_expr("prob_alive * {margin}", margin=terms.margin),
        }
    )


def forecast_by_period(
    forecast: DataFrame,
    model: PurchaseModel,
    periods: int,
    period_days: int,
    by: Sequence[str] = (),
    since_first_purchase: bool = False,
    after: int = 0,
    **per_purchase: str,
) -> DataFrame:
    """Sum ``expected_purchases`` by group and one-based future ``period_no``.

    Periods count from now, or from each customer's first purchase with ``since_first_purchase``.
    To extend an existing forecast, set ``after`` to the number of periods already computed.
    ``per_purchase`` maps additional output names to customer columns, which are multiplied by
    expected purchases and summed.

    Active customers with the same frequency and age share a forecast, so it is evaluated once per
    combination and period. This bounds the work regardless of the number of customers.
    """
    p_alive = F.col("prob_alive")
    weights = {"expected_purchases": p_alive}
    weights |= {name: p_alive * F.col(source) for name, source in per_purchase.items()}
    grouped_weights = forecast.groupBy(*by, "frequency", "t_days").agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    batch_size = min(max(periods - after, 1), PERIODS_PER_CALL)
    batch_offsets = F.sequence(
        F.lit(after), F.lit(max(periods - 1, after)), F.lit(batch_size)
    )
    offset_expr = (
        f"skipped - t_days / {period_days}" if since_first_purchase else "skipped"
    )
    purchases = period_purchases_if_alive(model, period_days, offset_expr, batch_size)
    return (
        repartition_for_compute(grouped_weights, "frequency", "t_days")
        .withColumn("skipped", F.explode(batch_offsets))
        .select("*", F.posexplode_outer(purchases).alias("place", "purchases"))
        .groupBy(*by, F.expr("skipped + place + 1").alias("period_no"))
        .agg(*(F.sum(F.col(name) * F.col("purchases")).alias(name) for name in weights))
        .filter(F.col("period_no") <= periods)
    )


def profile_forecast(forecast: DataFrame) -> DataFrame:
    """Return one row with forecast averages and the count and share of likely active customers."""
    likely_alive = F.count_if(F.col("prob_alive") > ALIVE_PROBABILITY_THRESHOLD)
    return forecast.agg(
        F.count("*").alias("customers"),
        F.avg("predicted_purchases").alias("avg_predicted_purchases"),
        F.avg("prob_alive").alias("avg_prob_alive"),
        likely_alive.alias("likely_alive"),
        F.try_divide(likely_alive, F.count("*")).alias("likely_alive_share"),
    )


def compute_portfolio_stats(scored: DataFrame, median: float | None) -> DataFrame:
    """Return one row with the mean and total of ``bgnbd_clv`` and the supplied median."""
    return scored.agg(
        F.count("*").alias("customers"),
        F.avg("bgnbd_clv").alias("avg_clv"),
        total("bgnbd_clv").alias("total_clv"),
        double(median).alias("median_clv"),
    )


def summarise_model_tiers(tiered: DataFrame) -> DataFrame:
    """Summarise model CLV, probability of being active and expected purchases by tier."""
    means = {
        "avg_prob_alive": "prob_alive",
        "avg_pred_purchases": "predicted_purchases",
    }
    return summarise_tiers(tiered, "bgnbd_clv", **means).orderBy("tier_order")
