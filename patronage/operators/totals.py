"""Aggregate clean invoice lines into running totals per customer.

Lines roll up to orders, orders to invoices and invoices to customers. Each step partially aggregates
before the shuffle, and only the last is keyed by customer alone, so a skewed account stays spread
across all tasks until it is reduced to one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.cleaning import filter_invoiced_lines
from patronage.operators.periods import Periods
from patronage.runtime import materialise

ORDER_KEY = ("customer_id", "invoice_no", "invoice_date")

# Maps each customer total to the aggregate function that merges partial results. ``n_orders`` counts
# distinct invoice numbers, and ``order_count`` distinct (invoice number, timestamp) pairs.
TOTAL_AGGREGATIONS = {
    "first_purchase": "min",
    "last_purchase": "max",
    "n_orders": "sum",
    "order_count": "sum",
    "revenue": "sum",
}


def aggregate_orders(clean_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate value, line count and ``extra_aggs`` by ``ORDER_KEY``, keeping null keys."""
    return clean_df.groupBy(*ORDER_KEY).agg(
        F.expr("sum(order_revenue) AS order_value"),
        F.expr("count(*) AS line_count"),
        *extra_aggs,
    )


def compute_order_values(clean_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per order. An invoice with two timestamps or customers counts as two orders."""
    return aggregate_orders(filter_invoiced_lines(clean_df), *extra_aggs)


def aggregate_customer_totals(
    orders: DataFrame, *sums: str, **value_exprs: Column
) -> DataFrame:
    """Compute a struct of ``TOTAL_AGGREGATIONS`` per customer for each name in ``value_exprs``.

    Each expression returns the value of the orders it includes and null for the rest. Subsets such
    as training and holdout orders therefore share one aggregation and need no join.
    The columns named in ``sums`` are summed over all orders.
    """
    invoice_aggs = [f"sum({name}) AS {name}" for name in sums]
    customer_aggs = invoice_aggs.copy()
    for subset in value_exprs:
        invoice_aggs += [
            f"min(invoice_date) FILTER (WHERE {subset} IS NOT NULL) AS {subset}_first_purchase",
            f"max(invoice_date) FILTER (WHERE {subset} IS NOT NULL) AS {subset}_last_purchase",
            f"least(count({subset}), 1) AS {subset}_n_orders",
            f"count({subset}) AS {subset}_order_count",
            f"coalesce(sum({subset}), 0) AS {subset}_revenue",
        ]
        customer_aggs += [
            f"{agg_func}({subset}_{name}) AS {subset}_{name}"
            for name, agg_func in TOTAL_AGGREGATIONS.items()
        ]
    struct_exprs = (
        f"struct({', '.join(f'{subset}_{name} AS {name}' for name in TOTAL_AGGREGATIONS)}) AS {subset}"
        for subset in value_exprs
    )
    return (
        orders.withColumns(value_exprs)
        .groupBy("customer_id", "invoice_no")
        .agg(*map(F.expr, invoice_aggs))
        .groupBy("customer_id")
        .agg(*map(F.expr, customer_aggs))
        .selectExpr("customer_id", *sums, *struct_exprs)
    )


def order_value_if(condition: Column) -> Column:
    """Return ``order_value`` if ``condition`` holds, else null, for ``aggregate_customer_totals``."""
    return F.when(condition, F.col("order_value"))


def aggregate_period_totals(clean_df: DataFrame, periods: Periods) -> DataFrame:
    """Compute training (``known``) and holdout (``later``) totals for each customer in ``clean_df``.

    ``line_count``, ``train_lines`` and ``holdout_lines`` also count lines with no invoice number.
    """
    has_invoice_no = F.isnotnull("invoice_no")
    line_count = F.col("line_count")
    in_training = periods.in_training()
    in_holdout = periods.in_holdout()
    count_cols = {
        "train_lines": F.when(in_training, line_count),
        "holdout_lines": F.when(in_holdout, line_count),
    }
    return aggregate_customer_totals(
        aggregate_orders(clean_df).withColumns(count_cols),
        "line_count",
        *count_cols,
        known=order_value_if(has_invoice_no & in_training),
        later=order_value_if(has_invoice_no & in_holdout),
    )


def aggregate_totals_to_date(orders: DataFrame, *value_cols: str) -> DataFrame:
    """Apply ``aggregate_customer_totals`` to each value column, allowing null invoice numbers.

    Lines without an invoice number are not purchases, but they do advance the as-of time. The totals
    therefore include ``latest_line``, the timestamp of the customer's last line, invoiced or not.
    """
    invoiced_exprs = {
        f"{value_col}_numbered": F.expr(f"nvl2(invoice_no, {value_col}, NULL)")
        for value_col in value_cols
    }
    totals = aggregate_customer_totals(
        orders,
        **invoiced_exprs,
        **{value_col: F.col(value_col) for value_col in value_cols},
    )
    struct_cols = (
        F.col(invoiced_col)
        .withField("latest_line", F.col(f"{value_col}.last_purchase"))
        .alias(value_col)
        for invoiced_col, value_col in zip(invoiced_exprs, value_cols, strict=True)
    )
    return totals.select("customer_id", *struct_cols)


def aggregate_before_after_totals(
    history: DataFrame, new_lines: DataFrame
) -> DataFrame:
    """Materialise a clean history's totals to date ``before`` and ``after`` adding ``new_lines``.

    Both are computed in one pass. Customers found only in ``new_lines`` have no orders in ``before``.
    """
    old_lines = history.withColumn("old_revenue", F.col("order_revenue"))
    lines = old_lines.unionByName(new_lines, allowMissingColumns=True).filter(
        "invoice_date IS NOT NULL"
    )
    orders = aggregate_orders(lines, F.expr("sum(old_revenue) AS old_value"))
    totals = aggregate_totals_to_date(orders, "old_value", "order_value")
    return materialise(totals.toDF("customer_id", "before", "after"))


def split_before_after_totals(
    history: DataFrame, new_lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``aggregate_before_after_totals`` as separate before and after DataFrames."""
    totals = aggregate_before_after_totals(history, new_lines)
    return totals.select("customer_id", "before.*"), totals.select(
        "customer_id", "after.*"
    )
