"""Assign each text window an anchor (minimizer): the minimum hash of the k-grams it contains.

Identical windows have the same anchor, and adjacent windows usually do too (Schleimer, Wilkerson
and Aiken 2003, "Winnowing"). A segment is a run of consecutive windows with the same anchor.
"""

from collections.abc import Sequence

import numpy as np

from patronage.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    is_run_start,
    lengths_to_offsets,
    run_starts_and_lengths,
    mix64,
)

WINDOWS_PER_CHUNK = 1 << 15


class Anchors:
    """Anchor segments for a batch of texts, with offsets into the concatenated texts."""

    def __init__(self, texts: Sequence[bytes], length: int) -> None:
        self.text_starts = lengths_to_offsets(list(map(len, texts)))
        empty_columns = [np.empty(0, dtype) for dtype in ("i8", "i8", "u8", "u8", bool)]
        chunk_segments = [
            _split_by_anchor(
                text[start : start + WINDOWS_PER_CHUNK + length - 1],
                offset + start,
                length,
            )
            for text, offset in zip(texts, self.text_starts[:-1].tolist(), strict=True)
            for start in range(0, len(text) - length + 1, WINDOWS_PER_CHUNK)
        ]
        columns = map(np.concatenate, zip(empty_columns, *chunk_segments, strict=True))
        self.starts, self.counts, min_hashes, boundary_hashes, self._is_periodic = (
            columns
        )
        self.values = mix64(min_hashes)
        unique_segments = np.unique(
            self.values ^ boundary_hashes, True, return_inverse=True, return_counts=True
        )
        _, self._distinct, self._kind, self._copies = unique_segments

    def fingerprints(self) -> np.ndarray:
        """Return one anchor hash per distinct segment, for corpus-wide frequency counting."""
        return self.values[self._distinct]

    def classify(
        self, levels: np.ndarray, hot_level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-segment masks for repeated anchors and hot anchors (seen in many contexts)."""
        is_shared = (levels > 0) | (self._copies > 1)
        return (
            is_shared[self._kind] | self._is_periodic,
            levels[self._kind] >= hot_level,
        )


def _split_by_anchor(text: bytes, offset: int, length: int) -> tuple[np.ndarray, ...]:
    """Return each segment's start, window count, anchor, boundary hash and repeated-anchor flag."""
    hashes = sliding_uint64_view(text) * GOLDEN_RATIO_64
    width = 8
    hashes ^= hashes >> 29
    while 6 * width <= length:
        hashes = hashes[:-width] * (GOLDEN_RATIO_64 + 2 * width) + hashes[width:]
        width *= 2
    min_hashes = hashes
    span = 1
    kgrams_per_window = length - width + 1
    while span < kgrams_per_window:
        step = min(span, kgrams_per_window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span += step
    is_start = is_run_start(min_hashes)
    starts, counts = run_starts_and_lengths(is_start)
    anchor_repeats = (hashes[: len(min_hashes)] == min_hashes) & ~np.append(
        is_start[1:], True
    )
    boundary_hashes = (
        hashes[starts] * GOLDEN_RATIO_64
        + hashes[starts + counts + kgrams_per_window - 2]
    )
    return (
        offset + starts,
        counts,
        min_hashes[starts],
        boundary_hashes,
        np.logical_or.reduceat(anchor_repeats, starts),
    )
