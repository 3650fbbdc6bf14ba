"""Histograms whose counts are exactly consistent with the reported bin edges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.runtime import create_local_df


def equal_width_histogram(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Bin ``value_col`` for a small number of groups, keyed by ``by`` and a ``bin_count`` column.

    Bins span each group's minimum to maximum, padded by 0.5 on both sides if the two are equal.
    Bins include their lower edge, and the last also includes its upper edge. Empty bins are kept.
    """
    keys = [*by, "bin_count"]
    padding = f"if(min({value_col}) = max({value_col}), 0.5D, 0)"
    bounds = df.groupBy(*keys).agg(
        F.expr(f"min({value_col}) - {padding} AS low"),
        F.expr(f"max({value_col}) + {padding} AS high"),
    )
    local_bounds = create_local_df(
        df.sparkSession, bounds.collect(), bounds.schema.toDDL()
    )

    # Floating-point division can be off by one bin, so check the estimate against the bin edges.
    estimated_bin = f"least(int(try_divide({value_col} - low, high - low) * bin_count) + 1, bin_count)"
    bin_no = f"""CASE
        WHEN {value_col} < {_upper_edge("guess - 1")} THEN guess - 1
        WHEN {value_col} >= {_upper_edge("guess")} AND guess < bin_count THEN guess + 1
        ELSE guess
    END AS bin_no"""
    binned = (
        df.join(F.broadcast(local_bounds), keys)
        .withColumn("guess", F.expr(estimated_bin))
        .selectExpr(*local_bounds.columns, bin_no, value_col)
    )
    all_bins = local_bounds.selectExpr("*", "explode(sequence(1, bin_count)) AS bin_no")
    return (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy(*all_bins.columns)
        .agg(
            F.expr(_upper_edge("bin_no - 1")).alias("bin_low"),
            F.expr(_upper_edge("bin_no")).alias("bin_high"),
            F.count(value_col).alias("customers"),
        )
        .drop("low", "high")
    )


def _upper_edge(bin_no: str) -> str:
    return (
        f"if({bin_no} = bin_count, high, low + ({bin_no}) * ((high - low) / bin_count))"
    )
