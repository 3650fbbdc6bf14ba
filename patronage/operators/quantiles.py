"""Exact quantiles without sorting or collecting the values.

Spark's ``percentile`` merges every distinct value in one task. Here each pass instead builds a
bounded histogram and keeps the bucket containing the target rank. A pass narrows the range by a
factor of about 4,000, so billions of customers need four passes, and ties add no cost.
"""

import bisect
import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.basics import as_sql, nan_as_null

BUCKETS_PER_DOUBLING = 32
BUCKETS_PER_PASS = 4096
SKETCH_ACCURACY = 10_000

Levels = Mapping[str, Sequence[float]]
Quantiles = dict[str, list[float | None]]
QuantileMethod = Callable[[DataFrame, Levels], Quantiles]


class _Bucket(NamedTuple):
    """A histogram bucket for one series, where a series is one column within one group."""

    series: int
    low: float
    high: float
    size: int

    def split_sql(self, index: int) -> str:
        """Build the CASE branch that maps this bucket's values to its index and a sub-bucket."""
        low, high = as_sql(self.low), as_sql(self.high)
        linear_bucket = (
            f"floor((value - {low}) / ({high} - {low}) * {BUCKETS_PER_PASS})"
        )
        sub_bucket = "value" if self.size <= BUCKETS_PER_PASS else linear_bucket
        return (
            f"WHEN series = {self.series} AND value BETWEEN {low} AND {high} "
            f"THEN ({index} AS parent, double({sub_bucket}) AS finer)"
        )


class _RankSearch(NamedTuple):
    """Search state for the value at zero-based ``rank`` within ``bucket``."""

    bucket: _Bucket
    rank: int

    @property
    def value(self) -> float | None:
        if self.rank == 0 or self.bucket.low == self.bucket.high:
            return self.bucket.low
        return self.bucket.high if self.rank == self.bucket.size - 1 else None


def exact_quantiles(stored: DataFrame, levels: Levels) -> Quantiles:
    """Compute the quantiles of each named column, interpolated at position ``level * (n - 1)``.

    Nulls and NaN are ignored. A column with no values returns ``None`` at every level.
    """
    return exact_quantiles_by(stored, F.lit(0), levels).get(0) or _null_quantiles(
        levels
    )


def exact_quantiles_by(
    stored: DataFrame, group: Column, levels: Levels
) -> dict[int, Quantiles]:
    """Compute ``exact_quantiles`` for a few integer-keyed groups (e.g. months) in shared passes."""
    columns = list(levels)
    values = (
        stored.select(group.alias("group_no"), F.posexplode(F.array(columns)))
        .selectExpr(
            f"group_no * {len(columns)} + pos AS series", "double(col) AS value"
        )
        .filter("value IS NOT NULL AND NOT isnan(value)")
    )
    # Logarithmic buckets need no prior knowledge of the range: doubles span only 2,100 doublings.
    magnitude = f"floor(log2(abs(value)) * {BUCKETS_PER_DOUBLING})"
    histograms = _compute_histograms(values, "series", "signum(value)", magnitude)

    positions, searches = {}, {}
    for series, buckets in histograms.items():
        max_rank = sum(bucket.size for bucket in buckets) - 1
        positions[series] = [
            level * max_rank for level in levels[columns[series % len(columns)]]
        ]
        for rank in itertools.chain.from_iterable(
            map(_bounding_ranks, positions[series])
        ):
            searches[series, rank] = _locate_rank(buckets, rank)
    while pending := {
        key: search for key, search in searches.items() if search.value is None
    }:
        searches |= _refine_searches(values, pending)

    def interpolate(series: int, position: float) -> float:
        lower, upper = (
            searches[series, rank].value for rank in _bounding_ranks(position)
        )
        return lower if lower == upper else lower + (upper - lower) * (position % 1)

    result = defaultdict(lambda: _null_quantiles(levels))
    for series, targets in positions.items():
        group_no, col_index = divmod(series, len(columns))
        result[group_no][columns[col_index]] = [
            interpolate(series, position) for position in targets
        ]
    return dict(result)


class QuantileCache:
    """Cache ``exact_quantiles`` across the steps of a job, computing each column only once.

    The first request for a column computes all ``levels`` that any step may need.
    """

    def __init__(
        self, levels: Sequence[float], cached: Quantiles | None = None
    ) -> None:
        self._levels, self.found = levels, cached or {}

    def __call__(self, stored: DataFrame, levels: Levels) -> Quantiles:
        if uncached_cols := [name for name in levels if name not in self.found]:
            self.found |= exact_quantiles(
                stored, dict.fromkeys(uncached_cols, self._levels)
            )
        return {
            name: [self.found[name][self._levels.index(level)] for level in col_levels]
            for name, col_levels in levels.items()
        }


def approximate_quantiles(df: DataFrame, levels: Levels) -> Quantiles:
    """Estimate quantiles in one pass, with a rank error of at most ``n / SKETCH_ACCURACY``."""
    sketches = [
        F.percentile_approx(nan_as_null(name), list(col_levels), SKETCH_ACCURACY).alias(
            name
        )
        for name, col_levels in levels.items()
    ]
    estimates = df.agg(*sketches).first().asDict()
    return _null_quantiles(levels) | {
        name: values for name, values in estimates.items() if values
    }


def _refine_searches(
    values: DataFrame, searches: dict[tuple, _RankSearch]
) -> dict[tuple, _RankSearch]:
    """Narrow each search to a sub-bucket of its current bucket, in a single pass."""
    buckets = sorted({search.bucket for search in searches.values()})
    cases = " ".join(bucket.split_sql(i) for i, bucket in enumerate(buckets))
    candidates = values.selectExpr("*", f"CASE {cases} END AS split").filter(
        "split IS NOT NULL"
    )
    histograms = _compute_histograms(candidates, "split.parent", "split.finer")
    return {
        key: _locate_rank(histograms[buckets.index(search.bucket)], search.rank)
        for key, search in searches.items()
    }


def _compute_histograms(
    values: DataFrame, key_expr: str, *bucket_exprs: str
) -> dict[int, list[_Bucket]]:
    agg_exprs = ("min(series)", "min(value)", "max(value)", "count(*)")
    counts = values.groupBy(*map(F.expr, (key_expr, *bucket_exprs))).agg(
        *map(F.expr, agg_exprs)
    )
    histograms = defaultdict(list)
    for row in zip(*(column.to_pylist() for column in counts.toArrow())):
        histograms[row[0]].append(_Bucket(*row[-len(agg_exprs) :]))
    return {key: sorted(buckets) for key, buckets in histograms.items()}


def _locate_rank(buckets: list[_Bucket], rank: int) -> _RankSearch:
    starts = [0, *itertools.accumulate(bucket.size for bucket in buckets)]
    index = bisect.bisect_right(starts, rank) - 1
    return _RankSearch(buckets[index], rank - starts[index])


def _bounding_ranks(position: float) -> tuple[int, int]:
    return math.floor(position), math.ceil(position)


def _null_quantiles(levels: Levels) -> Quantiles:
    return {name: [None] * len(col_levels) for name, col_levels in levels.items()}
