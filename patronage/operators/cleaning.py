"""Filter invoice lines to valid purchases.

Strings are compared without normalisation, repeated lines are all counted, and cancellations are
dropped rather than netted against the original purchases.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.basics import holds, is_positive, nan_as_null, share_of_report
from patronage.operators.frames import fill_missing_labels
from patronage.operators.skew import has_hot_key
from patronage.runtime import repartition_for_compute
from patronage.sources.schemas import CANCELLATION_PREFIX

OUTCOMES = (
    "anonymous",
    "cancellation",
    "bad_quantity",
    "bad_price",
    "undated",
    "unnumbered",
    "usable",
)


def is_cancellation() -> Column:
    """Check whether the invoice number starts with the cancellation prefix (false if null)."""
    return holds(F.startswith("invoice_no", F.lit(CANCELLATION_PREFIX)))


def is_clean() -> Column:
    """Check for a non-cancellation line with a customer ID and a positive quantity and price."""
    return (
        F.isnotnull("customer_id")
        & ~is_cancellation()
        & is_positive("quantity", "unit_price")
    )


def line_revenue() -> Column:
    """Compute line revenue as quantity times unit price."""
    return F.expr("quantity * unit_price")


def line_outcome() -> Column:
    """Classify a line with the first matching label in ``OUTCOMES``."""
    return (
        F.when(F.isnull("customer_id"), "anonymous")
        .when(is_cancellation(), "cancellation")
        .when(~holds(is_positive("quantity")), "bad_quantity")
        .when(~holds(is_positive("unit_price")), "bad_price")
        .when(F.isnull("invoice_date"), "undated")
        .when(F.isnull("invoice_no"), "unnumbered")
        .otherwise("usable")
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Filter to clean lines and add ``order_revenue``. Null invoice dates and numbers are kept."""
    return lines.filter(is_clean()).withColumn("order_revenue", line_revenue())


def filter_invoiced_lines(cleaned_lines: DataFrame) -> DataFrame:
    """Return the clean lines that have both an invoice number and an invoice date."""
    return cleaned_lines.filter("invoice_no IS NOT NULL AND invoice_date IS NOT NULL")


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Clean the feed and remove redelivered lines.

    Redeliveries are exact duplicates, so they can be removed within each order. This keeps an
    order's lines in one partition, where they can be summed before the next shuffle. Only hot keys
    use ``distinct``, which spreads their lines across partitions and deduplicates map-side first.
    """
    line_keys = ["line_id", "batch_no"]
    order_keys = ["customer_id", "invoice_no", "invoice_date"]
    lines = clean_lines(feed).select(*line_keys, *order_keys, "order_revenue")
    is_hot_key = has_hot_key(lines, order_keys)
    order_window = Window.partitionBy(*order_keys).orderBy(*line_keys, "order_revenue")
    # Duplicates share a rank, so row_number equals rank only for the first occurrence.
    is_first = F.row_number().over(order_window) == F.rank().over(order_window)
    non_skewed = repartition_for_compute(
        lines.filter(~is_hot_key), *order_keys
    ).withColumn("is_first", is_first)
    return (
        non_skewed.filter("is_first")
        .drop("is_first")
        .union(lines.filter(is_hot_key).distinct())
    )


def summarise_outcomes(lines: DataFrame) -> DataFrame:
    """Return the line count, line share and total amount for each label in ``OUTCOMES``."""
    totals = lines.groupBy(line_outcome().alias("outcome")).agg(
        F.count("*").alias("line_count"),
        F.sum(nan_as_null(line_revenue())).alias("amount"),
    )
    return fill_missing_labels(
        totals, "outcome", OUTCOMES, zero=["line_count", "amount"]
    ).select(
        "outcome",
        "line_count",
        share_of_report("line_count").alias("line_share"),
        "amount",
    )


def find_unusable_lines(lines: DataFrame) -> DataFrame:
    """Return the lines excluded from all valuations, with the reason in ``outcome``."""
    return lines.withColumn("outcome", line_outcome()).filter("outcome <> 'usable'")
