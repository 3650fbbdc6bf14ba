"""Data quality audits of export files, cancellations, duplicate lines and inconsistent invoices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.basics import is_positive, nan_as_null, total
from patronage.functions.clock import elapsed_days
from patronage.operators.cleaning import (
    clean_lines,
    filter_invoiced_lines,
    is_cancellation,
    is_clean,
    line_revenue,
)
from patronage.operators.periods import Periods
from patronage.operators.skew import prefilter_by_join_keys
from patronage.operators.timeline import as_of_join
from patronage.runtime import materialise
from patronage.sources.export_records import ERROR_STATUSES


def summarise_export_quality(parsed_records: DataFrame) -> DataFrame:
    """Return record counts by status and clean-line metrics for each export file."""
    statuses = {
        "skipped": "skipped",
        **{status: status for status in ERROR_STATUSES},
        "accepted": "ok",
    }
    is_clean_line = F.col("is_clean")
    return (
        parsed_records.withColumn("is_clean", is_clean())
        .groupBy("file_name")
        .agg(
            F.count("*").alias("records"),
            *(
                F.count_if(F.col("status") == code).alias(name)
                for name, code in statuses.items()
            ),
            F.count_if(is_clean_line).alias("clean_lines"),
            F.count_distinct(F.when(is_clean_line, F.col("customer_id"))).alias(
                "customers"
            ),
            total(F.when(is_clean_line, line_revenue())).alias("revenue"),
        )
    )


def match_cancellations(lines: DataFrame) -> DataFrame:
    """Match each cancellation to the customer's latest purchase of that product at or before it."""
    join_keys = ["customer_id", "stock_code"]
    cancellation_keys = ["invoice_no", *join_keys, "invoice_date"]
    cancellations = materialise(
        lines.filter(is_cancellation())
        .dropna(subset=cancellation_keys)
        .groupBy(*cancellation_keys)
        .agg(F.count("*").alias("line_count"))
    )
    purchases = filter_invoiced_lines(clean_lines(lines)).filter(
        "stock_code IS NOT NULL"
    )
    purchases = prefilter_by_join_keys(purchases, cancellations, join_keys)
    matched = as_of_join(
        cancellations,
        purchases,
        join_keys,
        "invoice_date",
        ["invoice_date", "invoice_no"],
    )
    return matched.select(
        *cancellations.columns,
        F.col("match.invoice_no").alias("matched_invoice_no"),
        F.col("match.invoice_date").alias("matched_date"),
        elapsed_days("match.invoice_date", "invoice_date").alias("days_to_cancel"),
    )


def cleaning_sensitivity(
    customer_values: DataFrame, training_lines: DataFrame
) -> DataFrame:
    """Measure how much of each customer's historical CLV comes from duplicate and cancelled lines.

    ``training_lines`` must contain raw lines. Descriptions can be long, so lines with the same
    customer, timestamp and amount are distinguished by a hash of all columns to limit shuffle size.
    """
    is_sale = is_clean() & F.isnotnull("invoice_no")
    is_refund = is_cancellation() & is_positive("unit_price")
    line_columns = {
        "content": F.xxhash64(*map(F.xxhash64, training_lines.columns)),
        "amount": F.abs(nan_as_null(line_revenue()))
        * F.when(is_cancellation(), -1).otherwise(1),
    }
    customer_totals = (
        training_lines.filter(is_sale | is_refund)
        .withColumns(line_columns)
        .groupBy("customer_id", "invoice_date", *line_columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("customer_id")
        .agg(
            F.expr("sum(greatest(amount, 0) * copies) AS revenue"),
            F.expr("sum(greatest(amount, 0) * (copies - 1)) AS repeated_revenue"),
            F.expr("sum(greatest(-amount, 0) * copies) AS cancelled_amount"),
        )
    )
    return (
        customer_values.select("customer_id", "simple_clv_npv")
        .join(customer_totals, "customer_id")
        .selectExpr(
            "*",
            "simple_clv_npv * repeated_revenue / revenue AS repeated_npv",
            "simple_clv_npv * least(1, cancelled_amount / revenue) AS cancelled_npv",
        )
    )


def find_inconsistent_invoices(cleaned_lines: DataFrame, periods: Periods) -> DataFrame:
    """Return invoice numbers associated with more than one customer or timestamp."""
    by_customer = ("invoice_no", "customer_id")
    by_time = ("invoice_no", "invoice_date")
    grouped = filter_invoiced_lines(cleaned_lines).groupingSets(
        [by_customer, by_time], *by_customer, "invoice_date"
    )
    invoices = (
        grouped.agg(
            F.count("*").alias("lines"), F.sum("order_revenue").alias("revenue")
        )
        .groupBy("invoice_no")
        .agg(
            F.count("customer_id").alias("customer_count"),
            F.count("invoice_date").alias("date_count"),
            F.expr("sum(lines) FILTER (WHERE customer_id IS NOT NULL) AS line_count"),
            F.expr("sum(revenue) FILTER (WHERE customer_id IS NOT NULL) AS revenue"),
            F.min("invoice_date").alias("first_date"),
            F.max("invoice_date").alias("last_date"),
        )
    )
    crosses_split = periods.in_training("first_date") & periods.in_holdout("last_date")
    inconsistent = invoices.filter("customer_count > 1 OR date_count > 1")
    return inconsistent.withColumn("crosses_split", crosses_split)
