"""Count 64-bit fingerprints across all shards, shuffling only a few bytes per fingerprint.

Each shard range-partitions its sorted, distinct fingerprints into cells. A cell responds with a
one-byte frequency level per fingerprint in the same order, so no positions need to be shuffled.
When the shard count exceeds the fan-out limit, counting becomes a tree aggregation: cells sum the
partial counts of adjacent shards and forward the totals, and responses follow the reverse path.

The high 32 bits of a fingerprint determine its cell, so the last hop sends only the low 32 bits.
A rare collision there can overestimate a count, but never underestimate it.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from patronage.llm.kernels.arrays import (
    Counts,
    concat_binary_arrays,
    lengths_to_offsets,
    slices_by_key,
    rows_to_table,
)

FINGERPRINT_COUNT_SCHEMA = pa.schema(
    {"cell": "int64", "sender": "int64", "marks": "binary", "counts": "binary"}
)
FREQUENCY_LEVEL_SCHEMA = pa.schema(
    {"sender": "int64", "cell": "int64", "levels": "binary"}
)
LEVELS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Hop:
    """An aggregation stage that shuffles fingerprints from ``span`` adjacent shards to ``span`` cells.

    Each sender's first occurrence of a fingerprint adds one to the total, up to ``most_senders``.
    Additional occurrences within a sender are not subject to that cap.
    """

    span: int
    most_senders: int
    mark_type: type
    count_type: type

    def send(self, sender: int, fingerprint_counts: Counts) -> pa.Table:
        """Partition a sender's fingerprints and counts into one row per non-empty target cell."""
        fingerprints = fingerprint_counts[0].astype(self.mark_type)
        first_cell = sender // self.span * self.span
        counts = np.minimum(
            fingerprint_counts[1], np.iinfo(self.count_type).max
        ).astype(self.count_type)
        rows = (
            (
                first_cell + bucket,
                sender,
                fingerprints[cell_slice].tobytes(),
                counts[cell_slice].tobytes(),
            )
            for bucket, cell_slice in slices_by_key(
                (fingerprint_counts[0] >> 32) * self.span >> 32
            )
        )
        return rows_to_table(rows, FINGERPRINT_COUNT_SCHEMA)

    def relay(self, partial_counts: pa.Table, next_hop: "Hop") -> pa.Table:
        """Aggregate one cell's partial counts and partition the totals for the next hop."""
        fingerprints, totals, _ = self._totals(partial_counts)
        return next_hop.send(partial_counts["cell"][0].as_py(), (fingerprints, totals))

    def answer(
        self, partial_counts: pa.Table, frequency_table: pa.Table | None = None
    ) -> pa.Table:
        """Return the frequency level of each fingerprint in a cell, as one row per sender.

        Levels come from the next hop's ``frequency_table`` if given, or else the cell's own totals.
        """
        _, totals, inverse = self._totals(partial_counts)
        levels = (
            quantise_count(totals)
            if frequency_table is None
            else _levels(frequency_table)
        )[inverse]
        sizes = [
            len(packed) // self.mark_type().itemsize
            for packed in partial_counts["marks"].to_pylist()
        ]
        sender_levels = [
            chunk.tobytes()
            for chunk in np.split(levels, lengths_to_offsets(sizes)[1:-1])
        ]
        return pa.table(
            [partial_counts["sender"], partial_counts["cell"], sender_levels],
            schema=FREQUENCY_LEVEL_SCHEMA,
        )

    def _totals(
        self, partial_counts: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        fingerprints, inverse = np.unique(
            concat_binary_arrays(partial_counts["marks"], self.mark_type),
            return_inverse=True,
        )
        extra_counts = np.bincount(
            inverse, concat_binary_arrays(partial_counts["counts"], self.count_type) - 1
        )
        return (
            fingerprints,
            np.minimum(np.bincount(inverse), self.most_senders) + extra_counts,
            inverse,
        )


def route(n_shards: int, fan_out: int, max_senders: int) -> list[Hop]:
    """Plan the fewest hops that aggregate all shards with at most ``fan_out`` rows per sender."""
    n_hops = next(depth for depth in range(1, 64) if fan_out**depth >= n_shards)
    widths = range(math.floor(n_shards ** (1 / n_hops)), fan_out + 1)
    width = next(width for width in widths if width**n_hops >= n_shards)
    fingerprint_types = [*[np.uint64] * (n_hops - 1), np.uint32]
    count_types = [np.uint8, *[np.uint32] * n_hops]
    return [
        Hop(width ** (hop + 1), max_senders, fingerprint_types[hop], count_types[hop])
        for hop in range(n_hops)
    ]


def quantise_count(count: np.ndarray | int) -> np.ndarray:
    """Quantise a count to a one-byte, log-scale frequency level. Only a count of 1 maps to 0."""
    return np.minimum(np.ceil(LEVELS_PER_DOUBLING * np.log2(count)), 255).astype(
        np.uint8
    )


def lookup_frequency_levels(
    fingerprints: np.ndarray, frequency_table: pa.Table
) -> np.ndarray:
    """Return the corpus-wide frequency level of each fingerprint that a shard counted."""
    _, inverse = np.unique(fingerprints, return_inverse=True)
    return _levels(frequency_table)[inverse]


def _levels(frequency_table: pa.Table) -> np.ndarray:
    return concat_binary_arrays(frequency_table.sort_by("cell")["levels"], np.uint8)
