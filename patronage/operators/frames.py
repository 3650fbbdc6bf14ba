"""Add report rows for labels that have no data."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.basics import constant_array


def fill_missing_labels(
    totals: DataFrame, key: str, labels: Iterable, zero: Sequence[str]
) -> DataFrame:
    """Return one row per label. Missing labels get 0 in the ``zero`` columns and null elsewhere.

    ``totals`` is already grouped by ``key`` over the same few labels, so one partition is enough.
    """
    label_col = F.explode(constant_array(labels, dict(totals.dtypes)[key])).alias(key)
    all_labels = totals.sparkSession.range(1, numPartitions=1).select(label_col)
    return (
        totals.unionByName(all_labels, allowMissingColumns=True)
        .coalesce(1)
        .groupBy(key)
        .agg(
            *(
                F.expr(f"max({name}) AS {name}")
                for name in totals.columns
                if name != key
            )
        )
        .fillna(0, list(zero))
    )
