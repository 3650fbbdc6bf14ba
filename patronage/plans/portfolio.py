"""Portfolio-level financial reports: CLV by scenario, over time, by country and by cohort."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import history, movements, portfolio
from patronage.operators.cleaning import deduplicate_feed
from patronage.operators.segments import with_simple_and_model_clv
from patronage.operators.totals import (
    compute_order_values,
    aggregate_before_after_totals,
)
from patronage.plans.base import CustomerBase
from patronage.runtime import materialise
from patronage.settings import DEFAULTS, Settings
from patronage.sources.readers import read_table


def scenario_valuation(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute portfolio value and segment changes for each margin, rate and horizon scenario."""
    summary_df = CustomerBase.read(spark, source, settings).summary()
    scenarios_df = read_table(spark, source, "valuation_scenarios")
    return portfolio.scenario_valuation(
        summary_df, scenarios_df, settings.models, settings.terms
    )


def monthly_value_forecast(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down model CLV by segment and month of the horizon, for budgeting."""
    base = CustomerBase.read(spark, source, settings)
    segmented_df = base.segmented(
        "frequency", "t_days", "prob_alive", "predicted_avg_value"
    )
    return portfolio.forecast_monthly_value(
        segmented_df, settings.models.purchase, settings.terms
    )


def clv_by_country_and_cohort(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate CLV by country and acquisition month, with subtotals."""
    base = CustomerBase.read(spark, source, settings)
    segmented_df = base.segmented("customer_id", "first_purchase")
    return portfolio.aggregate_clv_by_country_and_cohort(
        portfolio.with_home_country(segmented_df, base.clean)
    )


def acquisition_payback(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the break-even customer acquisition cost by country and payback period in months."""
    base = CustomerBase.read(spark, source, settings)
    scored_df = base.customers(
        "customer_id",
        "first_purchase",
        "frequency",
        "t_days",
        "prob_alive",
        "predicted_avg_value",
    )
    customers_df = materialise(portfolio.with_home_country(scored_df, base.clean))
    orders_df = compute_order_values(base.clean.filter(base.periods.in_training()))
    return portfolio.acquisition_payback(
        customers_df, orders_df, settings.models.purchase, settings.terms
    )


def value_concentration(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the top customers' share of portfolio value and the Gini coefficient."""
    base = CustomerBase.read(spark, source, settings)
    return portfolio.value_concentration(base.stored("customer_id", "bgnbd_clv"))


def value_movements(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute each customer's post-feed model CLV change to time, purchases and order value."""
    base = CustomerBase.read(spark, source, settings)
    feed_df = deduplicate_feed(read_table(spark, source, "invoice_feed"))
    totals_df = aggregate_before_after_totals(base.clean, feed_df)
    return movements.compute_value_movements(totals_df, settings.models, settings.terms)


def value_bridge(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile portfolio value before and after the feed, by bridge step and segment."""
    return movements.build_value_bridge(value_movements(spark, source, settings))


def segment_migration(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track monthly migration of customers and their value between strategic segments."""
    base = CustomerBase.read(spark, source, settings)
    snapshots_df = history.build_monthly_snapshots(base.clean, base.periods)
    return history.segment_migration(
        with_simple_and_model_clv(snapshots_df, settings.models, settings.terms)
    )


def cohort_retention(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute observed retention and realised margin for each monthly cohort."""
    base = CustomerBase.read(spark, source, settings)
    return history.cohort_retention(base.clean, settings.terms)


def prob_alive_history(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each customer's P(alive) just before each repeat purchase."""
    base = CustomerBase.read(spark, source, settings)
    return history.prob_alive_history(base.clean, settings.models.purchase)
