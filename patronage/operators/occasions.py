"""Count purchases by invoice, timestamp or calendar day instead of by order."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.clock import date_of, instant
from patronage.operators.cleaning import filter_invoiced_lines


def get_purchase_times(cleaned_lines: DataFrame) -> DataFrame:
    """Return the earliest line timestamp for each customer and invoice number."""
    purchases = filter_invoiced_lines(cleaned_lines).groupBy(
        "customer_id", "invoice_no"
    )
    return purchases.agg(F.min("invoice_date").alias("purchased_at"))


def aggregate_purchase_occasions(
    cleaned_lines: DataFrame, occasion: Column
) -> DataFrame:
    """Aggregate ``revenue`` and ``new_invoices`` by customer and ``occasion`` (timestamp or date).

    An invoice counts as new on the occasion of its earliest line. Grouping sets compute both
    metrics in a single scan.
    """
    lines = filter_invoiced_lines(cleaned_lines).withColumns(
        {"occasion": occasion, "seen": occasion}
    )
    occasion_keys = ("customer_id", "occasion")
    invoice_keys = ("customer_id", "invoice_no")
    subtotals = lines.groupingSets(
        [occasion_keys, invoice_keys], *occasion_keys, "invoice_no"
    ).agg(F.min("seen").alias("seen"), F.sum("order_revenue").alias("revenue"))
    return subtotals.groupBy("customer_id", F.col("seen").alias("occasion")).agg(
        F.sum(F.when(F.isnull("invoice_no"), F.col("revenue"))).alias("revenue"),
        F.count("invoice_no").alias("new_invoices"),
    )


def summarise_purchase_days(
    cleaned_lines: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Compute the RFM model inputs using the standard daily convention.

    Invoices on the same calendar day count as one purchase. ``monetary`` excludes the first one.
    """
    cutoff = instant(as_of)
    day = F.col("occasion")
    first_day = F.col("first_day")
    repeat_spend = F.avg(F.when(day > first_day, F.col("revenue")))
    return (
        aggregate_purchase_occasions(
            cleaned_lines.filter(F.col("invoice_date") <= cutoff),
            date_of("invoice_date"),
        )
        .withColumn("first_day", F.min(day).over(Window.partitionBy("customer_id")))
        .groupBy("customer_id")
        .agg(
            (F.count("*") - 1).alias("frequency"),
            F.datediff(F.max(day), F.min(day)).cast("bigint").alias("recency"),
            F.datediff(date_of(cutoff), F.min(day)).cast("bigint").alias("t_days"),
            F.coalesce(repeat_spend, F.lit(0.0)).alias("monetary"),
            (F.sum("new_invoices") - 1).alias("invoice_frequency"),
        )
        .filter("t_days > 0")
    )
