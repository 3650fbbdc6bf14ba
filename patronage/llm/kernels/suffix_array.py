"""Depth-limited suffix arrays and longest common prefix (LCP) arrays for duplicate detection.

Larsson and Sadakane (2007), "Faster suffix sorting"; Kasai et al. (2001), "Linear-time
longest-common-prefix computation in suffix arrays and its applications". Texts are treated as
right-padded with zero bytes.
"""

import numpy as np

from patronage.llm.kernels.arrays import sliding_uint64_view, is_run_start

LANE = 64


def suffix_array(text: bytes, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by at least their first ``depth`` bytes; return the order and their group ids.

    Uses prefix doubling: each pass doubles the sorted depth and re-sorts only the groups that are
    still tied. A group's id is its first position in the suffix array.
    """
    keys = sliding_uint64_view(text + bytes(7), ">").astype(np.uint64)
    order = np.argsort(keys).astype(np.int32)
    keys = keys[order]
    suffixes = order
    positions = np.arange(len(text), dtype=np.int32)
    group_ids = np.full(len(text) + depth, -1, np.int32)
    sorted_depth = 8
    while True:
        is_group_start = is_run_start(keys)
        group_ids[suffixes] = np.maximum.accumulate(
            np.where(is_group_start, positions, 0)
        )
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        if sorted_depth >= depth or not len(positions):
            return order, group_ids[: len(text)]
        keys = (group_ids[suffixes].astype(np.int64) << 32) + group_ids[
            suffixes + sorted_depth
        ]
        refined_order = np.argsort(keys, kind="stable")
        keys = keys[refined_order]
        suffixes = suffixes[refined_order]
        order[positions] = suffixes
        sorted_depth *= 2


def lcp_array(
    text: bytes, order: np.ndarray, group_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each suffix array entry and its predecessor, capped at ``depth``.

    The LCP at text offset ``i`` is at least the LCP at ``i - 1`` minus one. The text is split into
    vectorised lanes that each propagate this lower bound. Tied suffixes have a known LCP and need
    no comparison, but the bound does not hold after a tie.
    """
    words = sliding_uint64_view(text + bytes(depth + 8))
    predecessors = np.empty_like(order)
    predecessors[order] = np.concatenate([order[:1], order[:-1]])
    needs_comparison = group_ids != group_ids[predecessors]
    lcp = np.full(len(text), depth, np.int32)
    lower_bounds = np.zeros(-(-len(text) // LANE), np.int32)
    for step in range(min(LANE, len(text))):
        lanes = np.flatnonzero(needs_comparison[step::LANE])
        suffixes = lanes * LANE + step
        prev_suffixes = predecessors[suffixes]
        match_lengths = lower_bounds[lanes]
        active = np.arange(len(lanes))
        while len(active):
            offsets = match_lengths[active]
            diff_bits = (
                words[suffixes[active] + offsets]
                ^ words[prev_suffixes[active] + offsets]
            )
            match_lengths[active] = offsets + (
                np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
            )
            active = active[(diff_bits == 0) & (offsets + 8 < depth)]
        lcp[suffixes] = match_lengths = np.minimum(match_lengths, depth)
        lower_bounds[:] = 0
        lower_bounds[lanes] = np.maximum(match_lengths - 1, 0)
    lcp[order[:1]] = 0
    return lcp[order]


def prefix_ranks(text: bytes, depth: int) -> np.ndarray:
    """Return the dense rank of the ``depth``-byte substring at each offset of the text."""
    order, group_ids = suffix_array(text, depth)
    ranks = np.empty_like(order)
    ranks[order] = (
        np.cumsum(lcp_array(text, order, group_ids, depth) < depth, dtype=np.int32) - 1
    )
    return ranks
