"""Quartile-based value tiers. Ties share a tier, so tiers may be uneven in size or empty."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.basics import as_sql, constant_array, double, ordinal
from patronage.operators.quantiles import (
    QuantileMethod,
    approximate_quantiles,
    exact_quantiles,
)

# Tier labels in ascending order, and the quantile levels that separate them.
TIERS = ("Low Value", "Mid Value", "High Value", "Top Value")
QUARTILES = (0.25, 0.5, 0.75)


def assign_tier(value: str, edges: Sequence[float | None]) -> Column:
    """Return the lowest tier whose upper edge is at least ``value``, or null for a null or NaN."""
    tier_index_expr = " + ".join(
        f"int(nanvl({value}, NULL) > {as_sql(edge)})" for edge in edges
    )
    return F.get(constant_array(TIERS, "string"), F.expr(tier_index_expr))


def with_tier(
    materialised_df: DataFrame, value: str, quantiles: QuantileMethod = exact_quantiles
) -> DataFrame:
    """Add ``clv_segment`` by bucketing ``value`` into quartile tiers."""
    edges = quantiles(materialised_df, {value: QUARTILES})[value]
    return materialised_df.withColumn("clv_segment", assign_tier(value, edges))


def with_approximate_tier(materialised_df: DataFrame, value: str) -> DataFrame:
    """Add ``clv_segment`` using approximate quartiles, and the three quartiles as ``edge_*``."""
    edges = approximate_quantiles(materialised_df, {value: QUARTILES})[value]
    edge_cols = {
        f"edge_{100 * level:.0f}": double(edge) for level, edge in zip(QUARTILES, edges)
    }
    return materialised_df.withColumns(
        {"clv_segment": assign_tier(value, edges), **edge_cols}
    )


def summarise_tiers(tiered_df: DataFrame, value: str, **mean_cols: str) -> DataFrame:
    """Aggregate customer count, value and the means of ``mean_cols`` for each non-empty tier."""
    tier_order = ordinal("clv_segment", TIERS).alias("tier_order")
    return tiered_df.groupBy("clv_segment").agg(
        tier_order,
        F.count("*").alias("customers"),
        F.avg(value).alias("avg_clv"),
        F.sum(value).alias("total_clv"),
        *(F.avg(source_col).alias(name) for name, source_col in mean_cols.items()),
    )
