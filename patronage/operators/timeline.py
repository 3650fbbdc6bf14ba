"""Skew-resistant running aggregates, as-of joins and look-ahead sums.

A window partitioned by customer would send the largest account to a single task. Here, hot keys
are sub-partitioned by hour.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from patronage.functions.clock import days, hour_number, negate_time, time_block
from patronage.operators.skew import has_hot_key
from patronage.runtime import materialise


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, Callable[[str], Column]],
    include_current: bool = True,
) -> DataFrame:
    """Replace each named column with its running ``F.sum``, ``F.min`` or ``F.max`` per key.

    Timestamps must be non-null, and unique within a key unless ``include_current`` is set. Hot keys
    are split into hourly blocks. Each block gets a seed row that carries over the aggregate of the
    earlier blocks and has a null timestamp so that it sorts first.
    """
    materialised_df = materialise(df)
    bucketed_df = materialised_df.withColumn(
        "block", F.when(has_hot_key(materialised_df, keys), hour_number(time_col))
    )

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_func(name).over(window) for name, agg_func in aggregates.items()
        }

    seed_rows = (
        bucketed_df.filter("block IS NOT NULL")
        .groupBy(*keys, "block")
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregates.items()))
        .withColumns(
            aggregate_over(
                _preceding_rows_window(Window.partitionBy(*keys).orderBy("block"))
            )
        )
    )
    running_window = Window.partitionBy(*keys, "block").orderBy(time_col)
    return (
        bucketed_df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            aggregate_over(
                running_window
                if include_current
                else _preceding_rows_window(running_window)
            )
        )
        .filter(F.isnotnull(time_col))
        .drop("block")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    match_cols: Sequence[str],
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its ``time_col``.

    ``match_cols`` lists the right columns to return in the ``match`` struct: the timestamp first,
    then any tie-breakers, with the greatest value preferred. The struct is null for unmatched rows.
    Join keys and timestamps must not be null.
    """
    deduplicated_right = right.groupBy(
        *join_keys, F.col(match_cols[0]).alias(time_col)
    ).agg(F.max(F.struct(*match_cols)).alias("match"))
    combined_df = left.withColumn("is_left", F.lit(True)).unionByName(
        deduplicated_right, allowMissingColumns=True
    )
    return (
        with_running_aggregates(combined_df, join_keys, time_col, {"match": F.max})
        .filter("is_left")
        .drop("is_left")
    )


def sales_in_window(
    window_starts: DataFrame, sales: DataFrame, start_col: str, length_days: int
) -> DataFrame:
    """Sum each customer's sales from ``start_col`` to ``length_days`` later, both inclusive.

    ``sales`` has ``customer_id``, ``invoice_date`` and ``revenue``. Rows of ``window_starts`` must
    be distinct; those with a sale in their window are returned with ``first_purchase_at`` and
    ``revenue``. Time is split into blocks of the window length, so a window is the tail of one block
    plus the head of the next. Running sums in both directions then cover all windows without a
    range join.
    """
    is_tail = F.explode(F.lit([True, False])).alias("is_tail")
    boundary_time = F.when(F.col("is_tail"), F.col(start_col)).otherwise(
        F.col(start_col) + days(length_days)
    )
    boundary_events = window_starts.select("*", is_tail).withColumn(
        "time", boundary_time
    )
    sale_events = sales.select("*", is_tail, F.col("invoice_date").alias("time"))
    events = boundary_events.unionByName(
        sale_events, allowMissingColumns=True
    ).withColumns(
        {
            "span_block": time_block("time", length_days),
            "time": F.when(F.col("is_tail"), negate_time("time")).otherwise(
                F.col("time")
            ),
        }
    )
    partition_keys = ["customer_id", "span_block", "is_tail"]
    return (
        with_running_aggregates(
            events, partition_keys, "time", {"invoice_date": F.min, "revenue": F.sum}
        )
        .filter(F.isnotnull(start_col) & F.isnotnull("invoice_date"))
        .groupBy(*window_starts.columns)
        .agg(
            F.min("invoice_date").alias("first_purchase_at"),
            F.sum("revenue").alias("revenue"),
        )
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
