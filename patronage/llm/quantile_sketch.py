"""Quantile sketches stored as tables of counts in logarithmic buckets.

Masson, Rim and Lee (2019), "DDSketch". Sketches merge by summing their counts, so the result does
not depend on how the data was partitioned, and sketches of different days or groups can be stored
and combined. A quantile's relative error is at most ``RELATIVE_ACCURACY``. Covering twelve orders
of magnitude takes 7,000 rows.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ACCURACY = 0.002
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ACCURACY) / (1 - RELATIVE_ACCURACY)

# Low enough that this bucket's value underflows to exactly 0.
ZERO_BUCKET = -(10**6)


def build_sketch(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return the count ``n`` per key and ``bucket``. Null and negative values are excluded."""
    bucket = F.coalesce(
        F.ceil(F.ln(value_column) / math.log(BUCKET_GROWTH_FACTOR)), F.lit(ZERO_BUCKET)
    ).alias("bucket")
    return (
        df.filter(F.col(value_column) >= 0)
        .groupBy(*keys, bucket)
        .agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Return each key's count ``n`` and one column per named quantile in ``levels``."""
    key_window = Window.partitionBy(*keys)
    count_columns = {
        "through": F.sum("n").over(key_window.orderBy("bucket")),
        "total": F.sum("n").over(key_window),
    }
    bucket_value = F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket") * (
        1 - RELATIVE_ACCURACY
    )
    quantiles = (
        F.min(F.when(F.col("through") >= level * F.col("total"), bucket_value)).alias(
            name
        )
        for name, level in levels.items()
    )
    return (
        sketches.withColumns(count_columns)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), *quantiles)
    )
