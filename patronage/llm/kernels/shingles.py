"""Jaccard similarity via block multiplication of the document-shingle incidence matrix."""

import functools
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from patronage.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    is_run_start,
    lengths_to_offsets,
    ranges,
    rows_to_table,
)
from patronage.llm.kernels.tallies import lookup_frequency_levels
from patronage.llm.kernels.words import map_words

NODE_TYPE = pa.struct({"doc": pa.int64(), "tie": pa.int64()})
INCIDENCE_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "node": NODE_TYPE,
        "n_shingles": "int64",
        "set_id": "binary",
        "columns": pa.list_(pa.int64()),
    }
)
LINK_SCHEMA = pa.schema({"node": NODE_TYPE, "root": NODE_TYPE, "links": "int64"})

# Use dense multiplication for columns that contribute to more than this fraction of the product.
DENSE_SHARE = 1 / 512
PANEL_COLUMNS = 1024


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles.

    A text with fewer than ``shingle_size`` words is treated as a single shingle.
    """
    word_hashes = map_words(
        text.lower(), functools.partial(map, xxh3_64_intdigest), np.uint64
    )
    n_shingles = max(len(word_hashes) - shingle_size + 1, 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(shingle_size, len(word_hashes))):
        shingles = (
            shingles * GOLDEN_RATIO_64 + word_hashes[offset : offset + n_shingles]
        )
    shingles = np.sort(shingles)
    return shingles[is_run_start(shingles)]


def all_shingles(texts: Sequence[bytes], shingle_size: int) -> np.ndarray:
    """Concatenate the shingle sets of the given texts."""
    return np.concatenate([shingle_set(text, shingle_size) for text in texts])


def incidence_rows(
    docs: pa.Table, frequency_table: pa.Table, shingle_size: int, threshold: Fraction
) -> pa.Table:
    """Return each document's shingle count and, if it can reach ``threshold``, its shared shingles.

    ``columns`` lists the shared shingles by ascending frequency level. When documents in a shard
    have identical shingle sets, it is populated only for the first.
    """
    shingle_sets = [
        shingle_set(text, shingle_size) for text in docs["text"].to_pylist()
    ]
    levels = lookup_frequency_levels(np.concatenate(shingle_sets), frequency_table)
    levels = np.split(levels, lengths_to_offsets(list(map(len, shingle_sets)))[1:-1])
    key_columns = (docs[name].to_pylist() for name in ("doc_id", "doc", "tie"))
    rows, seen = [], set()
    for shingles, doc_levels, doc_id, doc, tie in zip(
        shingle_sets, levels, *key_columns, strict=True
    ):
        set_id = columns = None
        n_shared = np.count_nonzero(doc_levels)
        if (
            n_shared
            and n_shared * threshold.denominator >= len(shingles) * threshold.numerator
        ):
            if (set_id := xxh3_128_digest(shingles)) not in seen:
                columns = shingles[
                    np.argsort(doc_levels, kind="stable")[-n_shared:]
                ].view(np.int64)
            seen.add(set_id)
        rows.append((doc_id, (doc, tie), len(shingles), set_id, columns))
    return rows_to_table(rows, INCIDENCE_SCHEMA)


def block_links(
    block_pairs: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Link similar rows by multiplying each ``left`` block by ``right``, or by itself if null.

    Each linked row is emitted once per block pair, with its link count and the root of its
    connected component within that pair. The output is therefore linear in the block size.
    """
    for batch in block_pairs:
        link_batches = [
            _compute_links(left.values, right.values, threshold)
            for left, right in zip(batch["left"], batch["right"], strict=True)
        ]
        yield from pa.Table.from_batches(
            link_batches, LINK_SCHEMA
        ).combine_chunks().to_batches()


def count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute ``left @ right.T`` for sparse binary matrices stored as per-row column lists."""
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    rows = [
        np.repeat(np.arange(len(side)), side.value_lengths()) for side in (left, right)
    ]
    columns = np.split(encoded.indices.to_numpy(), [len(rows[0])])
    column_nnz = [
        np.bincount(side, minlength=len(encoded.dictionary)) for side in columns
    ]
    is_dense = column_nnz[0] * column_nnz[1] > DENSE_SHARE * len(left) * len(right)
    rows = [
        side[np.argsort(column_ids)]
        for side, column_ids in zip(rows, columns, strict=True)
    ]
    column_offsets = [lengths_to_offsets(side)[:-1] for side in column_nnz]

    def get_nonzero_indices(
        side: int, column_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        nnz = column_nnz[side][column_ids]
        return rows[side][ranges(column_offsets[side][column_ids], nnz)], np.arange(
            len(column_ids)
        ).repeat(nnz)

    product = np.zeros((len(left), len(right)), np.int64)
    for panel in _panels(is_dense):
        dense = [np.zeros((n_rows, len(panel)), np.float32) for n_rows in product.shape]
        dense[0][get_nonzero_indices(0, panel)] = dense[1][
            get_nonzero_indices(1, panel)
        ] = 1
        product += (dense[0] @ dense[1].T).astype(np.int64)
    for panel in _panels(~is_dense & (column_nnz[0] * column_nnz[1] > 0)):
        left_rows, panel_indices = get_nonzero_indices(0, panel)
        right_rows, left_indices = get_nonzero_indices(1, panel[panel_indices])
        np.add.at(
            product.reshape(-1), left_rows[left_indices] * len(right) + right_rows, 1
        )
    return product


def _panels(column_mask: np.ndarray) -> Iterator[np.ndarray]:
    column_ids = np.flatnonzero(column_mask)
    return (
        column_ids[start : start + PANEL_COLUMNS]
        for start in range(0, len(column_ids), PANEL_COLUMNS)
    )


def _compute_links(
    left: pa.StructArray, right: pa.StructArray | None, threshold: Fraction
) -> pa.RecordBatch:
    other = left if right is None else right
    overlaps = count_overlaps(left.field("columns"), other.field("columns"))
    size_sums = np.add.outer(
        left.field("n_shingles").to_numpy(), other.field("n_shingles").to_numpy()
    )
    adjacency = (
        overlaps * threshold.denominator >= (size_sums - overlaps) * threshold.numerator
    )
    if right is None:
        rows = left
        np.fill_diagonal(adjacency, False)
    else:
        rows = pa.concat_arrays([left, right])
        cross_links = adjacency
        adjacency = np.zeros((len(rows),) * 2, bool)
        adjacency[: len(left), len(left) :], adjacency[len(left) :, : len(left)] = (
            cross_links,
            cross_links.T,
        )
    link_counts = adjacency @ rows.field("copies").to_numpy()
    linked_indices = np.flatnonzero(link_counts)
    nodes = rows.field("node").cast(NODE_TYPE)
    roots = _find_roots(adjacency, linked_indices)
    return pa.record_batch(
        [nodes.take(linked_indices), nodes.take(roots), link_counts[linked_indices]],
        schema=LINK_SCHEMA,
    )


def _find_roots(adjacency: np.ndarray, linked_indices: np.ndarray) -> np.ndarray:
    roots = np.full(len(adjacency), -1)
    for root in linked_indices.tolist():
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots[linked_indices]
