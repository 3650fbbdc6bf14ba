"""Distributed log-likelihood aggregation for model fitting.

Each Newton step is one pass over all rows, in which tasks sum the log-likelihood and its
derivatives; only those sums leave the executors. Multiple fits share a pass, and a fit's rows can
be in any partition, so one large fit does not cause skew.

``rows`` always has the columns ``fit``, ``weights`` and the likelihood's features. Fit ids start at
0, and the ``weights`` array holds the row's sample weight in its own fit and each subsequent one,
so a row used by many fits is stored and transferred only once.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.basics import is_in_literals
from patronage.kernels.objective import PenalisedObjective

# Above this many rows, partial sums are aggregated in a shuffle before being collected.
MAX_PARTIAL_SUMS = 10_000


def explode_fit_weights(rows: DataFrame) -> DataFrame:
    """Explode ``weights`` into one row per ``fit``, keeping rows with a positive ``weight``."""
    return (
        rows.selectExpr("*", "posexplode(weights) AS (further, weight)")
        .filter("weight > 0")
        .selectExpr("fit + further AS fit", "weight", *rows.columns[2:])
    )


def sum_terms(
    rows: DataFrame,
    problems: PenalisedObjective,
    fits: np.ndarray,
    parameters: np.ndarray,
) -> np.ndarray:
    """Sum the weights and likelihood terms for each of ``fits`` at its ``parameters`` in one pass.

    A fit may be listed multiple times with different parameters.
    """
    num_params = parameters.shape[1]
    num_terms = 2 + num_params + num_params * (num_params + 1) // 2
    sum_partition = partial(problems.sum_partition, fits, parameters)
    filtered_df = rows.filter(is_in_literals("fit", fits) | (F.size("weights") > 1))
    sums_df = filtered_df.mapInArrow(sum_partition, "place long, sums array<double>")
    if rows.rdd.getNumPartitions() * len(fits) > MAX_PARTIAL_SUMS:
        totals_sql = f"array({', '.join(f'sum(sums[{i}])' for i in range(num_terms))})"
        sums_df = sums_df.groupBy("place").agg(F.expr(totals_sql))
    totals = np.zeros((len(fits), num_terms))
    for index, partial_sums in sums_df.collect():
        totals[index] += partial_sums
    return totals
