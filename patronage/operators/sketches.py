"""Sales profiling with mergeable sketches whose size does not grow with the data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.basics import is_in_literals, report_total, share_of_report
from patronage.functions.clock import date_of, month_start, time_block
from patronage.operators.quantiles import SKETCH_ACCURACY

# A sketch retains 2 ** 14 hashes: exact up to that cardinality, with 0.8% standard error above it.
SKETCH_BITS = 14
ACTIVE_DAYS = 90
HEAVY_HITTER_SHARE = 0.001
ORDER_VALUE_LEVELS = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def active_customers(clean_lines: DataFrame) -> DataFrame:
    """Estimate daily, trailing ``ACTIVE_DAYS`` and cumulative distinct customers for every date.

    Lines are aggregated into one sketch per day and grouped into blocks of ``ACTIVE_DAYS``. A
    trailing window is a prefix of one block plus a suffix of the previous block, so no sketch is
    merged more than a few times.
    """
    daily_sales = (
        clean_lines.filter("invoice_date IS NOT NULL")
        .groupBy(date_of("invoice_date").alias("sale_date"))
        .agg(
            F.count("*").alias("lines"),
            F.theta_sketch_agg(F.xxhash64("customer_id"), SKETCH_BITS).alias("buyers"),
        )
    )
    date_window = Window.orderBy("sale_date")
    gap_end = F.coalesce(
        F.date_sub(F.lead("sale_date").over(date_window), 1), "sale_date"
    )
    calendar = (
        daily_sales.withColumn("idle_until", gap_end)
        .withColumn("shown", F.explode(F.sequence("sale_date", "idle_until")))
        .selectExpr(
            "shown AS sale_date",
            "if(shown = sale_date, lines, 0) AS clean_lines",
            "if(shown = sale_date, buyers, NULL) AS buyers",
        )
    )
    block_window = Window.partitionBy(time_block("sale_date", ACTIVE_DAYS))
    sketch_union = F.theta_union_agg("buyers", SKETCH_BITS)
    sketches = calendar.withColumns(
        {
            "head": sketch_union.over(block_window.orderBy("sale_date")),
            "tail": sketch_union.over(block_window.orderBy(F.desc("sale_date"))),
            "customers_to_date": F.theta_sketch_estimate(
                sketch_union.over(date_window)
            ),
        }
    )
    previous_tail = F.lag("tail", ACTIVE_DAYS - 1).over(date_window)
    trailing_count = F.theta_sketch_estimate(
        F.theta_union("head", previous_tail, SKETCH_BITS)
    )
    return sketches.select(
        "sale_date",
        "clean_lines",
        F.coalesce(F.theta_sketch_estimate("buyers"), F.lit(0)).alias("customers_day"),
        F.coalesce(trailing_count, "customers_to_date").alias(
            f"customers_{ACTIVE_DAYS}_days"
        ),
        "customers_to_date",
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Compute the count, mean and approximate quantiles of order value by month.

    The rollup row, with a null month, covers all orders.
    """
    levels = list(ORDER_VALUE_LEVELS.values())
    estimates = F.percentile_approx("order_value", levels, SKETCH_ACCURACY)
    return (
        orders.withColumn("order_month", month_start("invoice_date"))
        .rollup("order_month")
        .agg(
            F.count("*").alias("order_count"),
            F.avg("order_value").alias("avg_order_value"),
            *(estimates[i].alias(name) for i, name in enumerate(ORDER_VALUE_LEVELS)),
        )
    )


def find_heavy_hitters(
    clean_lines: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find customers with at least ``min_share`` of all lines, without shuffling the others.

    A frequent-items sketch returns a bounded candidate list that includes every such customer,
    and a second pass counts only those candidates.
    """
    hashes = clean_lines.select(
        "customer_id", F.xxhash64("customer_id").alias("id_hash")
    )
    (candidates,) = hashes.freqItems(["id_hash"], support=min_share / 2).first()
    is_candidate = is_in_literals("id_hash", candidates)
    return (
        hashes.groupBy(F.when(is_candidate, F.col("customer_id")).alias("customer_id"))
        .agg(F.count("*").alias("estimated_lines"))
        .select(
            "*",
            share_of_report("estimated_lines").alias("line_share"),
            report_total("estimated_lines").alias("total_lines"),
        )
        .filter(F.isnotnull("customer_id") & (F.col("line_share") >= min_share))
    )
