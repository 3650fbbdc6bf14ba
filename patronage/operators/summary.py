"""Per-customer summary of frequency, recency, age and monetary value, the input to every valuation."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.basics import ColumnOrName
from patronage.functions.clock import elapsed_days, instant
from patronage.operators.cleaning import filter_invoiced_lines
from patronage.operators.periods import Periods
from patronage.operators.totals import (
    aggregate_customer_totals,
    compute_order_values,
    order_value_if,
    aggregate_period_totals,
)

SUMMARY_COLUMNS = (
    "customer_id",
    "first_purchase",
    "last_purchase",
    "n_orders",
    "mean_order_value",
    "frequency",
    "recency",
    "t_days",
    "monetary",
)
HOLDOUT_COLUMNS = ("actual_future_purchases", "holdout_revenue")
MAX_FREQUENCY_GROUP = 7


def customer_summary(clean_df: DataFrame, as_of: datetime | None) -> DataFrame:
    """Build the customer summary from the invoice lines at or before ``as_of``."""
    return summarise_orders(compute_order_values(clean_df), as_of)


def summary_with_holdout(clean_df: DataFrame, periods: Periods) -> DataFrame:
    """Build the summary as of the split, with each customer's holdout invoice count and revenue."""
    return summarise_periods(
        aggregate_period_totals(filter_invoiced_lines(clean_df), periods),
        instant(periods.split),
    )


def summarise_splits(clean_df: DataFrame, all_periods: Sequence[Periods]) -> DataFrame:
    """Compute ``summary_with_holdout`` for several splits in one pass, keyed by ``split_no``."""
    value_exprs, split_structs = {}, []
    for split_no, periods in enumerate(all_periods):
        value_exprs[f"known{split_no}"] = order_value_if(periods.in_training())
        value_exprs[f"later{split_no}"] = order_value_if(periods.in_holdout())
        split_structs.append(
            f"({split_no} AS split_no, known{split_no} AS known, later{split_no} AS later)"
        )
    totals = aggregate_customer_totals(compute_order_values(clean_df), **value_exprs)
    split_totals = totals.selectExpr(
        "customer_id", f"inline(array({', '.join(split_structs)}))"
    )
    split_times = F.array([instant(periods.split) for periods in all_periods])
    return summarise_periods(split_totals, F.get(split_times, "split_no"), "split_no")


def build_latest_summary(
    materialised_totals: DataFrame, *extra_cols: str
) -> tuple[DataFrame, datetime | None]:
    """Return the summary of the totals to date, with no holdout, and its as-of timestamp."""
    (as_of,) = materialised_totals.agg(F.max("latest_line")).first()
    return (
        summarise_totals(
            materialised_totals.filter("n_orders > 0"), instant(as_of), *extra_cols
        ),
        as_of,
    )


def summarise_orders(
    orders: DataFrame, as_of: datetime | None, *sum_cols: str
) -> DataFrame:
    """Summarise the orders at or before ``as_of``, including per-customer sums of ``sum_cols``."""
    cutoff = instant(as_of)
    orders_to_date = orders.filter(F.col("invoice_date") <= cutoff)
    totals = aggregate_customer_totals(
        orders_to_date, *sum_cols, known=F.col("order_value")
    )
    return summarise_totals(totals.select("*", "known.*"), cutoff, *sum_cols)


def summarise_periods(
    totals: DataFrame, split_time: Column, *extra_cols: str
) -> DataFrame:
    """Build the summary and ``HOLDOUT_COLUMNS`` from the ``known`` and ``later`` totals."""
    flattened = totals.selectExpr(
        "*",
        "known.*",
        "later.n_orders AS actual_future_purchases",
        "later.revenue AS holdout_revenue",
    )
    return summarise_totals(flattened, split_time, *HOLDOUT_COLUMNS, *extra_cols)


def summarise_totals(
    totals: DataFrame, as_of: ColumnOrName, *extra_cols: str
) -> DataFrame:
    """Return ``SUMMARY_COLUMNS`` for customers who first ordered at least a day before ``as_of``."""
    return (
        with_rfm(totals, as_of)
        .filter("t_days > 0")
        .select(*SUMMARY_COLUMNS, *extra_cols)
    )


def with_rfm(totals: DataFrame, as_of: ColumnOrName) -> DataFrame:
    """Derive the models' frequency, recency, age and monetary value from customer totals.

    Frequency counts repeat invoices, and recency is the customer's age at the last purchase, not
    the time since that purchase.
    """
    mean_order_value = F.expr("revenue / order_count")
    return totals.withColumns(
        {
            "mean_order_value": mean_order_value,
            "frequency": F.expr("n_orders - 1"),
            "recency": elapsed_days("first_purchase", "last_purchase"),
            "t_days": elapsed_days("first_purchase", as_of),
            "monetary": mean_order_value,
        }
    )


def frequency_group() -> Column:
    """Return the number of repeat purchases, capped at ``MAX_FREQUENCY_GROUP``."""
    return F.expr(f"int(least(frequency, {MAX_FREQUENCY_GROUP}))")


def repeat_buyers(summary: DataFrame) -> DataFrame:
    """Filter to customers with more than one invoice."""
    return summary.filter("frequency > 0")


def profile_customer_base(summary: DataFrame) -> DataFrame:
    """Return one row of one-time and repeat buyer counts, and mean frequency, order value and age."""
    customer_count = F.count("*")
    one_time_count = F.count_if(F.col("frequency") == 0)
    return summary.agg(
        customer_count.alias("customers"),
        one_time_count.alias("one_time_buyers"),
        F.try_divide(one_time_count, customer_count).alias("one_time_share"),
        (customer_count - one_time_count).alias("repeat_buyers"),
        F.try_divide(customer_count - one_time_count, customer_count).alias(
            "repeat_share"
        ),
        F.avg("frequency").alias("avg_frequency"),
        F.avg("monetary").alias("avg_monetary"),
        F.avg("t_days").alias("avg_t_days"),
    )
