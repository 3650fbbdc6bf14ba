"""Preparation steps from raw invoice lines to the customer summary, with data quality audits."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import audits, occasions, periods, summary
from patronage.plans.base import CustomerBase
from patronage.settings import DEFAULTS, Settings
from patronage.sources.export_records import parse_records
from patronage.sources.readers import read_table


def export_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Report received, skipped, rejected and accepted record counts and revenue per export file."""
    return audits.summarise_export_quality(
        parse_records(read_table(spark, source, "invoice_export"))
    )


def clean_invoice_lines(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter out anonymous, cancelled and non-positive invoice lines and add line revenue."""
    return CustomerBase.read(spark, source, settings).clean


def transaction_profile(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the input: raw and clean line counts, distinct customers and date range."""
    base = CustomerBase.read(spark, source, settings)
    return periods.profile_transactions(base.lines)


def split_profile(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the date ranges and line counts of the training and holdout periods."""
    base = CustomerBase.read(spark, source, settings)
    return periods.profile_split(base.clean, base.periods)


def order_values(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the value and line count of each order in the training period."""
    base = CustomerBase.read(spark, source, settings)
    return summary.compute_order_values(base.clean.filter(base.periods.in_training()))


def customer_summary(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each customer's frequency, recency, age and mean order value as of the split."""
    return CustomerBase.read(spark, source, settings).summary()


def customer_base_profile(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report one-time versus repeat buyers, and mean frequency, order value and age."""
    return summary.profile_customer_base(
        CustomerBase.read(spark, source, settings).summary()
    )


def purchase_day_summary(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute model inputs by the standard convention that same-day invoices are one purchase."""
    base = CustomerBase.read(spark, source, settings)
    return occasions.summarise_purchase_days(base.clean, base.periods.split)


def match_cancellations(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each cancellation to the purchase it most likely reverses."""
    return audits.match_cancellations(CustomerBase.read(spark, source, settings).lines)


def cleaning_sensitivity(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much of each customer's historical CLV is due to duplicate or cancelled lines."""
    base = CustomerBase.read(spark, source, settings)
    clv_df = base.customers("customer_id", "simple_clv_npv")
    return audits.cleaning_sensitivity(
        clv_df, base.lines.filter(base.periods.in_training())
    )


def invoice_consistency_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find invoices with multiple timestamps or customers.

    These distort order aggregates and can span the training/holdout split.
    """
    base = CustomerBase.read(spark, source, settings)
    return audits.find_inconsistent_invoices(base.clean, base.periods)
