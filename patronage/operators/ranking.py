"""Global ranking without the single-task bottleneck of an unpartitioned window.

The table is range-partitioned, sorted and materialised. A row's position is its index within its
partition plus the sizes of the preceding partitions, so only those sizes reach the driver.
Input DataFrames should already be materialised, except for ``number_sorted_rows``.
"""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.basics import ColumnOrName, constant_array, correlation
from patronage.runtime import materialise


def with_position(df: DataFrame, *sort_cols: ColumnOrName) -> tuple[DataFrame, int]:
    """Add a zero-based ``position`` and its ``sort_range``, and also return the row count.

    End ``sort_cols`` with a unique column so that a frequent value is split across partitions.
    """
    return number_sorted_rows(df.orderBy(*sort_cols))


def number_sorted_rows(
    sorted_rows: DataFrame, keep: Callable[[DataFrame], DataFrame] = materialise
) -> tuple[DataFrame, int]:
    """Number globally sorted rows as in ``with_position``, using ``keep`` to materialise them."""
    indexed = keep(
        sorted_rows.withColumns(
            {
                "sort_range": F.spark_partition_id(),
                "row_id": F.monotonically_increasing_id(),
            }
        )
    )
    partitions = sorted(
        indexed.groupBy("sort_range").agg(F.min("row_id"), F.count("*")).collect()
    )
    starts = [0, *itertools.accumulate(size for _, _, size in partitions)]
    offsets = {
        partition_id: start - first_id
        for (partition_id, first_id, _), start in zip(partitions, starts)
    }
    offset_array = constant_array(
        map(offsets.get, range(max(offsets, default=0) + 1)), "bigint"
    )
    position = F.col("row_id") + offset_array[F.col("sort_range")]
    return indexed.withColumn("position", position).drop("row_id"), starts[-1]


def compute_mean_ranks(
    df: DataFrame,
    measures: Sequence[str],
    keep: Sequence[str] = (),
    tolerance: float = 0.0,
) -> DataFrame:
    """Return a one-based ``rank`` per customer and ``measure``; ties share their mean rank.

    A value also ties with the previous one if it is within a relative ``tolerance`` of that value.
    """
    id_cols = ["customer_id", *keep]
    values = df.unpivot(id_cols, list(measures), "measure", "value")
    ranked, row_count = with_position(values, "measure", "value", "customer_id")
    ranked = ranked.withColumn("tie", F.col("value"))
    if tolerance:
        ranked = _with_tie_groups(ranked, tolerance)

    # Including sort_range in the join key avoids a hot key when most customers share a value.
    join_keys = ["sort_range", "measure", "tie"]
    tie_window = Window.partitionBy("measure", "tie")
    midpoint = (F.min("first").over(tie_window) + F.max("last").over(tie_window)) / 2
    mean_ranks = (
        ranked.groupBy(*join_keys)
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
        .select(
            *join_keys,
            (F.try_mod(midpoint, F.lit(row_count // len(measures))) + 1).alias("rank"),
        )
    )
    return ranked.join(mean_ranks, join_keys).select(
        *id_cols, "measure", "value", "rank"
    )


def compute_correlations(
    df: DataFrame, first_col: str, second_col: str, tolerance: float = 0.0
) -> DataFrame:
    """Return one row with the customer count and two columns' Pearson and Spearman correlations."""
    pairs = (
        compute_mean_ranks(df, [first_col, second_col], tolerance=tolerance)
        .groupBy("customer_id")
        .agg(
            *(
                F.max(F.when(F.col("measure") == measure, F.col(field))).alias(
                    f"{prefix}_{field}"
                )
                for prefix, measure in (("first", first_col), ("second", second_col))
                for field in ("value", "rank")
            )
        )
    )
    spearman = correlation("first_rank", "second_rank")
    return pairs.agg(
        F.count("*").alias("customers"),
        F.when(spearman.isNotNull(), correlation("first_value", "second_value")).alias(
            "pearson"
        ),
        spearman.alias("spearman"),
    )


def compute_roc_auc(
    df: DataFrame, score_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Compute each score's ``auc``, the probability that a positive outranks a negative.

    Ties count as one half.
    """
    positives = F.count_if(label_col)
    negatives = F.count_if(~F.col(label_col))
    mean_rank = F.avg(F.when(F.col(label_col), F.col("rank")))
    return (
        compute_mean_ranks(df, score_cols, keep=[label_col])
        .groupBy(F.col("measure").alias("score"))
        .agg(F.try_divide(mean_rank - (positives + 1) / 2, negatives).alias("auc"))
    )


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    median_col: str,
    *aggregates: Column,
) -> DataFrame:
    """Group customers by ``keys`` and compute ``aggregates`` and the exact median of ``value_col``.

    Scales to any number and size of groups, since each group's middle rows are joined by position.
    """
    ranked, _ = with_position(df, *keys, value_col, "customer_id")
    midpoint = (F.min("position") + F.max("position")) / 2
    groups = ranked.groupBy(*keys).agg(
        *aggregates, F.array(F.floor(midpoint), F.ceil(midpoint)).alias("middle")
    )
    passthrough_aggs = [
        F.max(name).alias(name) for name in groups.columns[len(keys) : -1]
    ]
    return (
        groups.withColumn("position", F.explode("middle"))
        .join(ranked.select("position", value_col), "position")
        .groupBy(*keys)
        .agg(*passthrough_aggs, F.avg(value_col).alias(median_col))
    )


def _with_tie_groups(ranked: DataFrame, tolerance: float) -> DataFrame:
    """Add ``tie``, the start position of the row's run of nearly equal values.

    Runs are detected within each partition, then propagated across partition boundaries using one
    summary row per partition and measure.
    """

    def mark_run_start(value_col: str, previous: Column, position_col: str) -> Column:
        is_tied = F.col(value_col) - previous <= tolerance * F.abs(previous)
        return F.when(is_tied, None).otherwise(F.col(position_col))

    keys = ["sort_range", "measure"]
    partition_window = Window.partitionBy(*keys).orderBy("position")
    previous = F.coalesce(F.lag("value").over(partition_window), "value")
    rows = ranked.withColumn("tie", mark_run_start("value", previous, "position"))
    rows = materialise(rows.withColumn("tie", F.max("tie").over(partition_window)))
    agg_exprs = (
        "min(value) low",
        "max(value) high",
        "min(position) first",
        "max(tie) last_tie",
    )
    boundary_window = Window.partitionBy("measure").orderBy("sort_range")
    run_start = mark_run_start("low", F.lag("high").over(boundary_window), "first")
    bounds = rows.groupBy(*keys).agg(*map(F.expr, agg_exprs))
    bounds = bounds.select(
        *keys,
        F.coalesce(run_start, F.lag("last_tie").over(boundary_window)).alias("tie"),
    )
    boundary_ties = bounds.select(
        *keys, F.max("tie").over(boundary_window).alias("carried")
    )
    return rows.join(boundary_ties, keys).withColumn(
        "tie", F.coalesce("tie", "carried")
    )
