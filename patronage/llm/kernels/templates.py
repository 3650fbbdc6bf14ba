"""Pigeonhole signatures for large groups of rows that share a template and have no rare columns.

A *slot* is a position in the template, and a *filler* is the set of columns that one value of that
slot contributes. A row's symbol in a slot is the filler it shares the most columns with, and its
margin is the lead over the runner-up. Where two rows have different symbols, they differ by at
least the sum of their margins. This bounds the number of slots in which a row can differ from a
matching row: its tolerance.

With the slots partitioned into tolerance + k parts, two matching rows agree exactly on some k parts
(Arasu, Ganti and Kaushik 2006). Each combination of k parts gives a signature. This holds for any
slots and fillers, so inferring them from a sample affects the cost but never the result.
"""

import itertools
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronage.llm.kernels.arrays import counted, mix64

# The columns of each filler of each slot.
SLOTS_TYPE = pa.list_(pa.list_(pa.list_(pa.int64())))
TEMPLATE_TYPE = pa.struct(
    {"slots": SLOTS_TYPE, "tolerance": pa.int64(), "parts": pa.int64()}
)

MAX_ANALYSED_COLUMNS = 2048
MIN_SHARE = 0.01
ALIKE, EXCLUSIVE = 0.8, 0.1
MAX_SIGNATURES = 512

Slots = list[list[list[int]]]


def select_template(
    sample: pa.StructArray, n_blocks: float, threshold: Fraction
) -> dict | None:
    """Return the ``TEMPLATE_TYPE`` value that needs the fewest block products.

    Return None if no template is cheaper than comparing all pairs of blocks.
    """
    slots = _infer_slots(sample.field("columns"))
    symbols, margins = _read(sample.field("columns"), slots)
    median_margins = np.median(margins, axis=0)
    best_template = None
    min_cost = n_blocks**2 / 2
    for min_margin in np.unique(median_margins[median_margins > 0]):
        slot_ids = np.flatnonzero(median_margins >= min_margin)
        tolerances = _compute_tolerances(sample, margins[:, slot_ids], threshold)
        for tolerance in np.unique(tolerances).tolist():
            uncovered_ratio = np.mean(tolerances > tolerance)
            for n_parts, n_signatures, collisions in _enumerate_signature_schemes(
                symbols[:, slot_ids], tolerance
            ):
                if (
                    cost := n_signatures * n_blocks
                    + (collisions / 2 + uncovered_ratio) * n_blocks**2
                ) < min_cost:
                    selected_slots = [slots[slot_id] for slot_id in slot_ids]
                    min_cost = cost
                    best_template = {
                        "slots": selected_slots,
                        "tolerance": tolerance,
                        "parts": n_parts,
                    }
    return best_template


def compute_signatures(
    rows: pa.StructArray, template: dict, threshold: Fraction
) -> list[np.ndarray | None]:
    """Return each row's signatures, or None for a row whose tolerance exceeds the template's."""
    symbols, margins = _read(rows.field("columns"), template["slots"])
    hashes = _hash_parts(symbols, template["parts"])
    tolerance = template["tolerance"]
    combinations = itertools.combinations(hashes, len(hashes) - tolerance)
    signatures = np.column_stack(list(map(sum, combinations))).view(np.int64)
    is_covered = _compute_tolerances(rows, margins, threshold) <= tolerance
    return [
        row if covered else None
        for row, covered in zip(signatures, is_covered, strict=True)
    ]


def _infer_slots(rows: pa.ListArray) -> Slots:
    """Group co-occurring columns into fillers, and fillers that rarely co-occur into slots."""
    columns, counts = counted(rows.flatten().to_numpy())
    minority_counts = np.minimum(counts, len(rows) - counts)
    candidates = np.argsort(-minority_counts, kind="stable")[:MAX_ANALYSED_COLUMNS]
    columns = columns[candidates[minority_counts[candidates] > MIN_SHARE * len(rows)]]
    incidence = np.zeros((len(columns), len(rows)), np.float32)
    incidence[_find_column_entries(rows, columns)[::-1]] = 1
    cooccurrences = incidence @ incidence.T
    frequencies = incidence.sum(axis=1)
    is_similar = cooccurrences >= ALIKE * (
        np.add.outer(frequencies, frequencies) - cooccurrences
    )
    fillers = {}
    is_unassigned = np.ones(len(columns), bool)
    for column in range(len(columns)):
        if is_unassigned[column]:
            fillers[column] = columns[is_similar[column] & is_unassigned].tolist()
            is_unassigned &= ~is_similar[column]

    slots = []
    occupancy = np.zeros((len(fillers), len(rows)), np.float32)
    for column in sorted(fillers, key=lambda column: -len(fillers[column])):
        candidate_slots = occupancy[: len(slots) + 1]
        expected_overlap = candidate_slots.sum(axis=1) * frequencies[column] / len(rows)
        slot_id = np.argmax(
            candidate_slots @ incidence[column] <= EXCLUSIVE * expected_overlap
        )
        slots += [[]] * (slot_id == len(slots)).item()
        slots[slot_id].append(fillers[column])
        occupancy[slot_id] = np.maximum(occupancy[slot_id], incidence[column])
    return slots


def _find_column_entries(
    rows: pa.ListArray, columns: np.ndarray | list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and the index into ``columns`` of each entry found in ``columns``."""
    indices = (
        pc.index_in(rows.flatten(), pa.array(columns, pa.int64()))
        .fill_null(-1)
        .to_numpy()
    )
    return (
        np.arange(len(rows)).repeat(rows.value_lengths())[indices >= 0],
        indices[indices >= 0],
    )


def _read(rows: pa.ListArray, slots: Slots) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's symbol and margin in each slot."""
    width = max([2, *map(len, slots)])
    cell_by_column = {
        column: slot_id * width + symbol
        for slot_id, slot in enumerate(slots)
        for symbol, filler in enumerate(slot)
        for column in filler
    }
    row_ids, column_indices = _find_column_entries(rows, list(cell_by_column))
    counts = np.zeros((len(rows), len(slots) * width), np.int32)
    np.add.at(
        counts,
        (row_ids, np.fromiter(cell_by_column.values(), np.int64)[column_indices]),
        1,
    )
    counts = counts.reshape(len(rows), len(slots), width)
    return counts.argmax(axis=2), np.diff(np.sort(counts, axis=2), axis=2)[:, :, -1]


def _compute_tolerances(
    rows: pa.StructArray, margins: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the number of slots in which each row may differ from a matching row.

    At threshold t, two matching rows differ in at most (1 - t) / (1 + t) of their combined size.
    """
    numerator, denominator = threshold.as_integer_ratio()
    budgets = rows.field("n_shingles").to_numpy()[:, None] * (denominator - numerator)
    return (
        np.sort(margins, axis=1).cumsum(axis=1) * (denominator + numerator) <= budgets
    ).sum(axis=1)


def _enumerate_signature_schemes(
    symbols: np.ndarray, tolerance: int
) -> Iterator[tuple[int, int, float]]:
    """Yield each part count with its signature count and expected collisions per pair of rows."""
    for n_parts in range(tolerance + 1, symbols.shape[1] + 1):
        if (n_signatures := math.comb(n_parts, tolerance)) > MAX_SIGNATURES:
            return
        bucket_sizes = (counted(hashes)[1] for hashes in _hash_parts(symbols, n_parts))
        collision_probs = [
            (size * (size - 1)).sum() / len(symbols) ** 2 for size in bucket_sizes
        ]
        yield n_parts, n_signatures, np.poly(np.negative(collision_probs))[
            n_parts - tolerance
        ]


def _hash_parts(symbols: np.ndarray, n_parts: int) -> list[np.ndarray]:
    hashes = mix64(
        (symbols + (np.arange(1, symbols.shape[1] + 1) << 32)).astype(np.uint64)
    )
    return [hashes[:, part::n_parts].sum(axis=1) for part in range(n_parts)]
