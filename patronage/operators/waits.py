"""Non-parametric estimates of the time to next purchase (Kaplan and Meier 1958)."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.clock import elapsed_days, instant
from patronage.operators.occasions import get_purchase_times
from patronage.operators.timeline import with_running_aggregates
from patronage.runtime import materialise

MAX_FREQUENCY_GROUP = 7
RETURN_HORIZON_DAYS = 90


def count_interpurchase_intervals(
    clean_df: DataFrame, observation_end: datetime | None
) -> DataFrame:
    """Count all (``waits``) and completed (``returned``) intervals by group and length ``day_no``.

    Each purchase starts an interval that ends at the next purchase. Its ``frequency_group`` is the
    customer's number of earlier purchases, capped at ``MAX_FREQUENCY_GROUP``. Each customer's last
    interval is right-censored at ``observation_end``.
    """
    purchase_times = get_purchase_times(clean_df).groupBy("customer_id", "purchased_at")
    purchase_times = materialise(purchase_times.agg(F.count("*").alias("n")))
    running_inputs = purchase_times.selectExpr(
        "*", "n AS earlier", "purchased_at AS previous"
    )
    running_aggs = {"earlier": F.sum, "previous": F.max}
    history = with_running_aggregates(
        running_inputs,
        ["customer_id"],
        "purchased_at",
        running_aggs,
        include_current=False,
    )
    # For tied timestamps, the first purchase ends the previous interval and the rest have zero duration.
    purchases = history.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("tie")
    )
    duration = F.when(
        F.col("tie") == 0, elapsed_days("previous", "purchased_at")
    ).otherwise(0)
    completed = purchases.select(
        F.expr("zeroifnull(earlier) + tie - 1"), duration, F.lit(1)
    )
    last_purchases = purchase_times.groupBy("customer_id").agg(
        F.expr("sum(n) n"), F.expr("max(purchased_at) at")
    )
    censored = last_purchases.select(
        F.col("n") - 1, elapsed_days("at", instant(observation_end)), F.lit(0)
    )
    intervals = (
        completed.union(censored)
        .toDF("number", "days", "returned")
        .filter("number >= 0")
    )
    group = F.expr(f"int(least(number, {MAX_FREQUENCY_GROUP})) AS frequency_group")
    return intervals.groupBy(group, F.expr("int(days) AS day_no")).agg(
        F.count("*").alias("waits"), F.sum("returned").alias("returned")
    )


def estimate_return_curves(
    clean_df: DataFrame, observation_end: datetime | None
) -> DataFrame:
    """Estimate cumulative and next-90-day repurchase probability by group and days of inactivity.

    Each window partition has one row per day, regardless of the number of customers.
    """
    counts = materialise(count_interpurchase_intervals(clean_df, observation_end))
    group_col = "frequency_group"
    max_durations = counts.groupBy(group_col).agg(F.max("day_no").alias("longest"))
    day_spine = max_durations.select(
        "*", F.explode(F.sequence(F.lit(0), "longest")).alias("day_no")
    )
    day_window = Window.partitionBy(group_col).orderBy("day_no")
    at_risk_count = F.sum("waits").over(
        Window.partitionBy(group_col).orderBy(F.desc("day_no"))
    )
    survival_prob = F.product(1 - F.col("returned") / F.col("waiting"))
    horizon_return_prob = 1 - survival_prob.over(
        day_window.rowsBetween(1, RETURN_HORIZON_DAYS)
    )
    life_table = (
        day_spine.join(counts, [group_col, "day_no"], "left")
        .fillna(0)
        .withColumn("waiting", at_risk_count)
    )
    return life_table.select(
        group_col,
        "day_no",
        "waiting",
        "returned",
        (1 - survival_prob.over(day_window)).alias("return_chance"),
        F.when(
            F.col("day_no") + RETURN_HORIZON_DAYS <= F.col("longest"),
            horizon_return_prob,
        ).alias("next_90_chance"),
    )
