"""Validation of the configured models against observed customer behaviour."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import validation
from patronage.operators.ranking import compute_correlations
from patronage.operators.segments import MEDIAN_LEVELS
from patronage.operators.summary import HOLDOUT_COLUMNS, repeat_buyers
from patronage.plans.base import CustomerBase
from patronage.settings import DEFAULTS, Settings
from patronage.sources.readers import read_table

SPEND_COLUMNS = ("frequency", "monetary")

# Relative tolerance for floating-point sums that differ only because of summation order.
SUMMATION_TOLERANCE = 1e-13


def validation_metrics(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the purchase forecast's error and correlation against the full holdout period."""
    base = CustomerBase.read(spark, source, settings)
    forecast_df = base.customers("actual_future_purchases", "predicted_purchases")
    return validation.compute_validation_metrics(forecast_df)


def compare_stored_models(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare stored purchase models by training likelihood and holdout error on this dataset."""
    base = CustomerBase.read(spark, source, settings)
    models_df = read_table(spark, source, "stored_models")
    summary_df = base.summary_with_holdout()
    return validation.compare_purchase_models(
        summary_df, models_df, base.periods.holdout_days
    )


def calibration_by_frequency(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare predicted and actual purchases over the full holdout, by training frequency."""
    base = CustomerBase.read(spark, source, settings)
    return validation.compute_calibration_by_frequency(
        base.summary_with_holdout(), settings.models.purchase, base.periods.holdout_days
    )


def holdout_tracking(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track expected versus actual cumulative purchases by holdout day to show drift."""
    base = CustomerBase.read(spark, source, settings)
    scored_df = base.stored("customer_id", "frequency", "t_days", "prob_alive")
    return validation.track_holdout_purchases(
        scored_df, base.clean, base.periods, settings.models.purchase
    )


def clv_decile_lift(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report holdout revenue by decile of each CLV method, to compare how they rank customers."""
    base = CustomerBase.read(spark, source, settings)
    return validation.compute_decile_lift(
        base.stored("customer_id", "holdout_revenue", *MEDIAN_LEVELS)
    )


def frequency_fit_check(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare observed and expected customer counts by number of repeat purchases."""
    base = CustomerBase.read(spark, source, settings)
    return validation.check_frequency_fit(base.summary(), settings.models.purchase)


def spend_independence_check(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the correlation of frequency and order value, which the spend model assumes is 0."""
    customers_df = CustomerBase.read(spark, source, settings).stored(
        "customer_id", *SPEND_COLUMNS
    )
    corr_df = compute_correlations(
        repeat_buyers(customers_df), *SPEND_COLUMNS, tolerance=SUMMATION_TOLERANCE
    )
    return corr_df.withColumnRenamed("customers", "repeat_buyers")


def spend_validation(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the spend model with a historical-mean baseline on holdout order values."""
    base = CustomerBase.read(spark, source, settings)
    scored_df = base.customers(*SPEND_COLUMNS, "predicted_avg_value", *HOLDOUT_COLUMNS)
    return validation.compare_spend_by_frequency(scored_df)
