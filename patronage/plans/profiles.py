"""Fast, sketch-based profiling of very large sales histories."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import sketches
from patronage.operators.totals import compute_order_values
from patronage.plans.base import CustomerBase
from patronage.settings import DEFAULTS, Settings


def approx_active_customers(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate daily, rolling 90-day and cumulative distinct customer counts for each day."""
    return sketches.active_customers(CustomerBase.read(spark, source, settings).clean)


def approx_order_value_quantiles(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median and upper quantiles of order value, by month and overall."""
    base = CustomerBase.read(spark, source, settings)
    return sketches.estimate_order_value_quantiles(compute_order_values(base.clean))


def approx_heavy_customers(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find heavy hitters: customers with at least 1/1000 of all lines, who skew averages."""
    return sketches.find_heavy_hitters(CustomerBase.read(spark, source, settings).clean)
