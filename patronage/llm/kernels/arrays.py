"""NumPy helpers for runs, ranges and hashing, and for conversion to and from Arrow."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
ROW_BYTES = 64
BATCH_BYTES = 8 << 20

Counts = tuple[np.ndarray, np.ndarray]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    lengths = lengths.astype(np.int64)
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_starts_and_lengths(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert a run-start mask to start indices and run lengths."""
    starts = np.flatnonzero(is_start)
    return starts, np.append(starts[1:], len(is_start))[: len(starts)] - starts


def slices_by_key(sorted_keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Return a ``(key, slice)`` pair for each distinct key in a sorted array."""
    starts, lengths = run_starts_and_lengths(is_run_start(sorted_keys))
    slices = map(slice, starts.tolist(), (starts + lengths).tolist())
    return zip(sorted_keys[starts].tolist(), slices, strict=True)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them sorted."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer that spreads uint64 values uniformly over their range."""
    values = (values ^ (values >> 31)) * GOLDEN_RATIO_64
    values = (values ^ (values >> 29)) * GOLDEN_RATIO_64
    return values ^ (values >> 32)


def sliding_uint64_view(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return a zero-copy uint64 view of every full eight-byte sliding window."""
    return np.ndarray((max(len(data) - 7, 0),), f"{byte_order}u8", data, strides=(1,))


def each_value(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Iterate lazily over a column's values to avoid copying a whole batch of long texts."""
    return (value.as_py() for value in column)


def concat_binary_arrays(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> np.ndarray:
    """Concatenate the arrays serialized in a binary column into one NumPy array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def rows_to_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    """Convert row tuples to an Arrow table."""
    columns = list(zip(*rows, strict=True))
    return (
        pa.table(list(map(list, columns)), schema=schema)
        if columns
        else schema.empty_table()
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of Arrow batches as dicts, converting them in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def rows_to_batches(
    rows: Iterable[Sequence], schema: pa.Schema, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Stream tuples into Arrow batches of ``max_rows`` rows, flushing early at ``BATCH_BYTES``."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(
            len(value) for value in row if isinstance(value, (bytes, str))
        )
        if len(buffer) == max_rows or buffered_bytes >= BATCH_BYTES:
            yield from rows_to_table(buffer, schema).to_batches()
            buffer, buffered_bytes = [], 0
    yield from rows_to_table(buffer, schema).to_batches() if buffer else ()


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a column into slices of about ``target_bytes``. A slice's first text may be longer."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + ROW_BYTES, dtype=np.int64)
    return (chunk for _, chunk in slices_by_key(ends // target_bytes))


def counted(keys: np.ndarray) -> Counts:
    """Return the sorted distinct keys and their counts."""
    keys = np.sort(keys)
    starts, counts = run_starts_and_lengths(is_run_start(keys))
    return keys[starts], counts


def sum_counts(partials: Iterable[Counts]) -> Counts:
    """Sum partial ``counted`` results by key, using about twice the memory of the output."""
    buffer = []
    for partial in partials:
        buffer.append(partial)
        if sum(len(keys) for keys, _ in buffer) > 2 * len(buffer[0][0]):
            buffer = [_merge_counts(buffer)]
    return (
        buffer[0]
        if len(buffer) == 1
        else _merge_counts([*buffer, counted(np.empty(0, np.int64))])
    )


def _merge_counts(partials: Sequence[Counts]) -> Counts:
    keys, counts = map(np.concatenate, zip(*partials, strict=True))
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(is_run_start(keys := keys[order]))
    return keys[starts], np.add.reduceat(counts[order], starts)
