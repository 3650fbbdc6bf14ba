"""Per-task recommendation kernels: basket co-occurrence counts and top-k articles per block.

Both matrix products are computed row by row (Gustavson 1978), so their cost scales with the number
of non-zero entries.
"""

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TERMS_PER_CHUNK = 1 << 20
# Density threshold at which terms are summed in a dense rows-by-candidates array.
DENSE_SHARE = 1 / 8
ENTRIES_PER_TALLY = 4_000_000
# Hash each article's candidates into buckets so that best sellers do not skew a single task.
NUM_BUCKETS = 16
SUGGESTION_SCHEMA = pa.schema(
    {"customer_id": "string", "stock_code": "string", "score": "float64"}
)
COOCCURRENCE_SCHEMA = pa.schema(
    {
        "stock_code": "string",
        "lot": "int32",
        "candidates": pa.list_(pa.string()),
        "counts": pa.list_(pa.int32()),
    }
)


def tally_pairs(tiles: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial co-occurrence ``counts`` for each article and bucket of ``candidates``.

    Every task keys a given pair by the same article and bucket. Only about ``ENTRIES_PER_TALLY``
    tile entries are buffered at a time.
    """
    buffer, num_entries = [], 0
    for batch in tiles:
        buffer.append(batch)
        num_entries += sum(len(column.flatten()) for column in batch.columns)
        if num_entries >= ENTRIES_PER_TALLY:
            yield from _count_cooccurrences(pa.Table.from_batches(buffer))
            buffer, num_entries = [], 0
    if num_entries:
        yield from _count_cooccurrences(pa.Table.from_batches(buffer))


def select_top_candidates(
    purchases: pa.Table, affinities: pa.Table, count: int
) -> pa.Table:
    """Return each customer's top ``count`` unpurchased candidates, ranked by summed affinity."""
    customers = purchases["customer_id"].unique()
    articles, candidates = (
        affinities[key].unique().sort() for key in ("stock_code", "candidate")
    )
    matrix = _AffinityMatrix(
        _places(affinities["stock_code"], articles),
        _places(affinities["candidate"], candidates),
        affinities["affinity"].to_numpy(),
        height=len(articles) + 1,
        width=len(candidates) + 1,
    )
    owner = _places(purchases["customer_id"], customers)
    rows, columns = (
        _places(purchases["stock_code"], known) for known in (articles, candidates)
    )
    # Sum terms in article order so that floating-point rounding is deterministic.
    order = np.argsort(owner * matrix.height + rows)
    is_dense = len(affinities) >= DENSE_SHARE * matrix.height * matrix.width
    top_k = _top_k_dense if is_dense else _top_k_sparse
    results = [SUGGESTION_SCHEMA.empty_table()]
    for customer_idx, candidate_idx, scores in top_k(
        matrix, owner[order], rows[order], columns[order], count
    ):
        keys = customers.take(customer_idx), candidates.take(candidate_idx)
        results.append(pa.table([*keys, scores], schema=SUGGESTION_SCHEMA))
    return pa.concat_tables(results)


class _AffinityMatrix(NamedTuple):
    """A block's affinities in COO format. Unknown articles map to the empty last row and column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int


def _top_k_sparse(
    matrix: _AffinityMatrix,
    owner: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    count: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield customer indices, top unpurchased candidates and scores from a sparse matrix."""
    row_order = np.argsort(matrix.rows)
    width = matrix.width
    candidates = matrix.columns[row_order]
    affinities = matrix.values[row_order]
    row_nnz = np.bincount(matrix.rows, minlength=matrix.height)
    terms = row_nnz[rows]
    starts = (row_nnz.cumsum() - row_nnz)[rows]
    for chunk in _chunks(owner, terms):
        row_offsets = (owner[chunk] - owner[chunk.start]) * width
        sizes = terms[chunk]
        entry_idx = _concat_ranges(starts[chunk], sizes)
        flat_idx, scores = _sums(
            row_offsets.repeat(sizes) + candidates[entry_idx], affinities[entry_idx]
        )
        scores[np.isin(flat_idx, row_offsets + columns[chunk])] = 0
        top_idx = _top_k_per_group(flat_idx // width, scores, count)
        customer_idx, candidate_idx = np.divmod(flat_idx[top_idx], width)
        yield customer_idx + owner[chunk.start], candidate_idx, scores[top_idx]


def _top_k_dense(
    matrix: _AffinityMatrix,
    owner: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    count: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the same results as ``_top_k_sparse`` by summing whole rows of a dense matrix."""
    dense_matrix = np.zeros((matrix.height, matrix.width))
    np.add.at(dense_matrix, (matrix.rows, matrix.columns), matrix.values)
    for chunk in _chunks(owner, np.full(len(owner), matrix.width)):
        score_rows = owner[chunk] - owner[chunk.start]
        group_starts = _group_starts(score_rows) + chunk.start
        sizes = np.bincount(score_rows)
        scores = np.empty((len(sizes), matrix.width))
        for size in np.unique(sizes):
            size_mask = sizes == size
            scores[size_mask] = dense_matrix[
                rows[group_starts[size_mask, None] + np.arange(size)]
            ].sum(axis=1)
        scores[score_rows, columns[chunk]] = 0
        for _ in range(count):
            max_idx = scores.argmax(axis=1)
            customer_idx = np.flatnonzero(scores[np.arange(len(sizes)), max_idx] > 0)
            yield customer_idx + owner[chunk.start], max_idx[customer_idx], scores[
                customer_idx, max_idx[customer_idx]
            ]
            scores[customer_idx, max_idx[customer_idx]] = 0


def _count_cooccurrences(tiles: pa.Table) -> Iterator[pa.RecordBatch]:
    flat_columns = [
        pc.list_flatten(tiles[column]) for column in ("articles", "candidates")
    ]
    stock_codes, buckets = _sort_by_bucket(
        pa.concat_arrays([column.unique() for column in flat_columns]).unique()
    )
    article_idx, candidate_idx = (
        _places(column, stock_codes) for column in flat_columns
    )
    article_order = np.argsort(article_idx)
    width = len(stock_codes)
    tile_idx = pc.list_parent_indices(tiles["articles"]).to_numpy()[article_order]
    lengths = pc.list_value_length(tiles["candidates"]).to_numpy().astype(np.int64)
    article_idx = article_idx[article_order]
    terms = lengths[tile_idx]
    starts = (lengths.cumsum() - lengths)[tile_idx]
    for chunk in _chunks(article_idx, terms):
        row_offsets = (article_idx[chunk] - article_idx[chunk.start]) * width
        sizes = terms[chunk]
        flat_idx, counts = _sums(
            row_offsets.repeat(sizes)
            + candidate_idx[_concat_ranges(starts[chunk], sizes)]
        )
        rows, columns = np.divmod(flat_idx + article_idx[chunk.start] * width, width)
        triu_mask = rows <= columns
        rows, columns, counts = rows[triu_mask], columns[triu_mask], counts[triu_mask]
        group_starts = _group_starts(rows * NUM_BUCKETS + buckets[columns])
        list_offsets = np.append(group_starts, len(rows))
        list_columns = (
            pa.ListArray.from_arrays(list_offsets, values)
            for values in (stock_codes.take(columns), counts)
        )
        keys = stock_codes.take(rows[group_starts]), buckets[columns[group_starts]]
        yield pa.record_batch([*keys, *list_columns], schema=COOCCURRENCE_SCHEMA)


def _sort_by_bucket(stock_codes: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Sort stock codes by hash bucket, then by code, and return them with their buckets."""
    stock_codes = stock_codes.sort()
    buckets = np.array(
        [zlib.crc32(code.encode()) % NUM_BUCKETS for code in stock_codes.to_pylist()]
    )
    order = np.argsort(buckets, kind="stable")
    return stock_codes.take(order), buckets[order]


def _chunks(groups: np.ndarray, terms: np.ndarray) -> Iterator[slice]:
    """Slice sorted groups into chunks of about ``TERMS_PER_CHUNK`` terms, keeping groups intact."""
    term_offsets = terms.cumsum() - terms
    group_starts = _group_starts(groups)
    chunk_starts = group_starts[
        _group_starts(term_offsets[group_starts] // TERMS_PER_CHUNK)
    ]
    return map(slice, chunk_starts, [*chunk_starts[1:], len(groups)])


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    indices = (starts + sizes - sizes.cumsum()).repeat(sizes)
    indices += np.arange(len(indices))
    return indices


def _sums(
    keys: np.ndarray, terms: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of ``terms`` per key, or counts if omitted.

    ``terms`` must be positive.
    """
    if len(keys) >= DENSE_SHARE * keys.max(initial=0):
        dense_sums = np.bincount(keys, terms)
        return (unique_keys := np.flatnonzero(dense_sums)), dense_sums[unique_keys]
    unique_keys, inverse_idx = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse_idx, terms)


def _top_k_per_group(groups: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Return indices of the top positive scores per sorted group, breaking ties by lowest index."""
    group_starts = _group_starts(groups)
    scores = scores.copy()
    top_idx = [np.empty(0, np.int64)]
    for _ in range(count if len(groups) else 0):
        group_max = np.maximum.reduceat(scores, group_starts).repeat(
            np.diff(group_starts, append=len(groups))
        )
        max_idx = np.flatnonzero((scores == group_max) & (group_max > 0))
        top_idx.append(max_idx[_group_starts(groups[max_idx])])
        scores[top_idx[-1]] = 0
    return np.concatenate(top_idx)


def _group_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))


def _places(values: pa.ChunkedArray, known: pa.Array) -> np.ndarray:
    """Return each value's index in ``known``, or ``len(known)`` if it is not found."""
    return pc.index_in(values, known).fill_null(len(known)).to_numpy().astype(np.int64)
