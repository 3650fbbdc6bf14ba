"""Sort keys for stored tables, and range filters on them that enable Parquet page skipping.

A *slot* is an integer sort key derived from a row's key. Its high bits follow an ordering that
clusters new rows, such as invoice number or time. A batch therefore touches one dense slot range
plus a few outliers, which a list of ranges can cover while matching very few unrelated rows.
"""

import functools
import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.basics import is_in_literals
from patronage.operators import skew

PAGE_ROWS = 500
MAX_RANGES = 4096
# More comparisons would exceed the size limit for a single generated method.
MAX_RANGES_PER_SCAN = 128
# Use finer quantiles in the tails, where a single outlier could distort the density estimate.
TAIL_PROBABILITIES = 0.5 ** np.arange(6, 13)
QUANTILE_LEVELS = np.sort(
    [*np.linspace(0, 1, 33), *TAIL_PROBABILITIES, *(1 - TAIL_PROBABILITIES)]
)
MAX_LISTED_SLOTS = 20_000
HASH_BITS = 24

Ranges = Sequence[tuple[int, int]]


def ordered_slot_sql(number: str, *key: str) -> str:
    """Build SQL for a slot ordered by the integer ``number``, with a ``key`` hash as tiebreaker."""
    low_bits = f"pmod(xxhash64({', '.join(key)}), {1 << HASH_BITS})"
    return f"shiftleft(coalesce(bigint({number}), -1), {HASH_BITS}) + {low_bits}"


def serial_number_sql(name: str) -> str:
    """Build SQL that extracts the digits of an ID as an integer: 'INV-24/0107' becomes 240107."""
    return f"try_cast(right(regexp_replace({name}, '[^0-9]+', ''), 18) AS bigint)"


def slot_quantiles() -> Column:
    """Return an aggregate of approximate ``_slot`` quantiles describing the row distribution."""
    return F.percentile_approx("_slot", QUANTILE_LEVELS.tolist())


def filter_by_slots(
    rows: DataFrame, slots: DataFrame, folders: Sequence[Sequence[int]]
) -> DataFrame:
    """Filter ``rows`` to ``slots``, using the row counts and slot quantiles in ``folders``.

    Only a bounded number of cells and their min/max slots is collected to the driver, regardless
    of the slot count. A cell is either a single slot or a range bucket of stored rows. Slots past
    the stored range share one cell, so many new keys do not degrade pruning for late-arriving ones.
    """
    slots = slots.distinct()
    cell = F.col("_slot")
    rows_per_cell = 0
    while len(cells := _collect_cells(slots, cell)) > MAX_LISTED_SLOTS:
        rows_per_cell = max(16 * rows_per_cell, PAGE_ROWS)
        cell = F.floor(_estimate_row_position(folders) / rows_per_cell)
    if not len(cells):
        return rows.limit(0)
    lows, highs, counts = cells[np.argsort(cells[:, 0])].T
    # Estimated row positions are rounded, so adjacent cells may overlap.
    highs = np.maximum.accumulate(highs)
    gap_pages = (
        _estimate_rows_below(lows[1:], folders)
        - _estimate_rows_below(highs[:-1], folders)
    ) / PAGE_ROWS
    scans = itertools.batched(
        covering_ranges(lows, highs, gap_pages), MAX_RANGES_PER_SCAN
    )
    rows = functools.reduce(
        DataFrame.union,
        (rows.filter(_build_range_predicate(ranges)) for ranges in scans),
    )
    if not rows_per_cell:
        return rows.filter(is_in_literals("_slot", lows.tolist()))
    # Joining directly on _slot would push each scan's filters to this side and reread it per scan.
    lookup_keys = slots.select(F.bitwise_not("_slot").alias("inverse"))
    lookup_keys = (
        F.broadcast(lookup_keys)
        if counts.sum() <= skew.MAX_BROADCAST_KEYS
        else lookup_keys
    )
    return rows.join(
        lookup_keys, F.bitwise_not("_slot") == F.col("inverse"), "left_semi"
    )


def covering_ranges(
    lows: np.ndarray, highs: np.ndarray, gap_pages: np.ndarray
) -> Ranges:
    """Merge sorted, disjoint ranges into at most ``MAX_RANGES`` inclusive ranges.

    ``gap_pages`` is the estimated page count between consecutive ranges. The largest gaps are
    preserved if they are likely to contain a full page.
    """
    largest_gaps = np.argsort(-gap_pages)[: MAX_RANGES - 1]
    split_indices = np.sort(largest_gaps[gap_pages[largest_gaps] >= 2])
    starts = lows[np.append(0, split_indices + 1)]
    ends = highs[np.append(split_indices, -1)]
    return list(zip(starts.tolist(), ends.tolist(), strict=True))


def _estimate_rows_below(
    slots: np.ndarray, folders: Sequence[Sequence[int]]
) -> np.ndarray:
    estimates = (
        count * np.interp(slots, quantiles, QUANTILE_LEVELS)
        for count, *quantiles in folders
        if quantiles
    )
    return sum(estimates, np.zeros(len(slots)))


def _estimate_row_position(folders: Sequence[Sequence[int]]) -> Column:
    """Estimate the number of stored rows that sort before ``_slot``."""
    knots = np.unique(
        [0, *(quantile for _, *quantiles in folders for quantile in quantiles)]
    )
    cumulative_counts = _estimate_rows_below(knots, folders)

    @F.arrow_udf("double")
    def interpolate_position(slots: pa.Array) -> pa.Array:
        return pa.array(np.interp(slots.to_numpy(), knots, cumulative_counts))

    return interpolate_position("_slot")


def _collect_cells(slots: DataFrame, cell: Column) -> np.ndarray:
    agg_exprs = F.min("_slot"), F.max("_slot"), F.count("*")
    cells = slots.withColumn("cell", cell).groupBy("cell").agg(*agg_exprs)
    return np.column_stack(cells.limit(MAX_LISTED_SLOTS + 1).toArrow().columns[1:])


def _build_range_predicate(ranges: Ranges) -> str:
    """Build a balanced OR tree for page skipping; Parquet sees only the min/max of an IN list."""
    low = ranges[0][0]
    high = ranges[-1][1]
    mid = len(ranges) // 2
    if mid:
        return f"({_build_range_predicate(ranges[:mid])} OR {_build_range_predicate(ranges[mid:])})"
    return f"_slot = {low}" if low == high else f"_slot >= {low} AND _slot <= {high}"
