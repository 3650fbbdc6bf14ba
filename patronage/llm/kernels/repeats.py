"""Substring deduplication: find duplicate windows per shard, merge shards and remove duplicates.

Stages exchange ``RUN_SCHEMA`` rows. A row holds either a sorted run for a merge cell (a partition
of a merge level), or confirmed duplicate windows being returned to their source shard. A run
consists of pieces (ranges of consecutive windows), their bytes and the suffix order of their
windows, all compressed.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from zstandard import compress, decompress

from patronage.llm.kernels.anchors import Anchors
from patronage.llm.kernels.arrays import (
    sliding_uint64_view,
    is_run_start,
    concat_binary_arrays,
    merge_intervals,
    lengths_to_offsets,
    ranges,
    run_starts_and_lengths,
    mix64,
    slices_by_key,
    rows_to_table,
)
from patronage.llm.kernels.suffix_array import prefix_ranks
from patronage.llm.kernels.tallies import lookup_frequency_levels, quantise_count

RUN_SCHEMA = pa.schema(
    {"cell": "int64"} | dict.fromkeys(["text", "pieces", "order", "repeats"], "binary")
)
SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
DEDUPLICATED_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "n_bytes": "int64",
        "spans": pa.list_(SPAN_TYPE),
        "kept": "binary",
    }
)
# Parts of a long text still contain their duplicate spans at this stage. ``copy`` distinguishes
# the parts of identical rows.
PART_SCHEMA = pa.schema(
    [
        *DEDUPLICATED_SCHEMA,
        ("doc", "int64"),
        ("tie", "int64"),
        ("copy", "int64"),
        ("part", "int32"),
    ]
)

# ``place`` packs the shard id (high 32 bits) and an offset into the shard's texts (low 32 bits).
DOC_ORDER_KEY = ("doc", "tie", "part")
PIECE_DTYPE = np.dtype(
    [
        *((name, "i8") for name in (*DOC_ORDER_KEY, "place")),
        ("route", "u8"),
        ("count", "i4"),
    ]
)
REPEAT_DTYPE = np.dtype([("start", "u4"), ("end", "u4")])


@dataclass(frozen=True)
class MergeLevel:
    """One level of the merge tree, combining the runs of ``span`` adjacent shards."""

    span: int

    def cells(self, pieces: np.ndarray) -> np.ndarray:
        """Assign each piece to a merge cell by its shard group and ``route`` partition key."""
        n_buckets = 2 * self.span
        buckets = ((pieces["route"] >> 32) * n_buckets >> 32).astype(np.int64)
        return (pieces["place"] >> 32) // self.span * n_buckets + buckets


class Windows:
    """The sliding windows of a set of pieces, with consecutive ids assigned in piece order."""

    def __init__(
        self, text: bytes, pieces: np.ndarray, offsets: np.ndarray, length: int
    ) -> None:
        self.text = text
        self.pieces = pieces
        self.offsets = offsets
        self.length = length
        self.firsts = lengths_to_offsets(pieces["count"])[:-1]
        self.piece = np.repeat(np.arange(len(pieces), dtype=np.int32), pieces["count"])

    def at(self, window_ids: np.ndarray) -> np.ndarray:
        """Return the start offsets of the given windows in the text."""
        piece_ids = self.piece[window_ids]
        return self.offsets[piece_ids] + window_ids - self.firsts[piece_ids]

    def strings(self, window_ids: np.ndarray) -> np.ndarray:
        """Return the given windows as fixed-width byte strings for use as NumPy search keys."""
        shape = (len(self.text) - self.length + 1,)
        return np.ndarray(shape, f"S{self.length}", self.text, strides=(1,))[
            self.at(window_ids)
        ]

    def hashes(self, window_ids: np.ndarray) -> np.ndarray:
        """Hash the full contents of each given window."""
        words = sliding_uint64_view(self.text)
        starts = self.at(window_ids)
        hashes = np.uint64(0)
        for offset in (*range(0, self.length - 8, 8), self.length - 8):
            hashes = mix64(hashes + words[starts + offset])
        return hashes

    def repeat_rows(self, is_first: np.ndarray) -> Iterator[tuple]:
        """Yield one row per shard with the ranges of windows that are not first occurrences."""
        start_ids, counts = run_starts_and_lengths(
            is_run_start(self.piece) | is_run_start(is_first)
        )
        starts = self._places(start_ids[~is_first[start_ids]])
        starts, ends = merge_intervals(starts, starts + counts[~is_first[start_ids]])
        duplicates = np.column_stack([starts, ends]).astype(np.uint32)
        for shard, shard_slice in slices_by_key(starts >> 32):
            yield shard, None, None, None, duplicates[shard_slice].tobytes()

    def run_rows(
        self, sorted_ids: np.ndarray, is_hot: np.ndarray, level: MergeLevel
    ) -> Iterator[tuple]:
        """Partition suffix-ordered windows into one sorted run per cell of the next level.

        Windows of a hot piece are partitioned individually by content hash to avoid skew.
        """
        ranks = np.full(len(self.piece), -1, np.int32)
        ranks[sorted_ids] = np.arange(len(sorted_ids))
        is_start = (
            is_run_start(self.piece) | is_run_start(ranks < 0) | is_hot[self.piece]
        )
        start_ids, counts = run_starts_and_lengths(is_start)
        start_ids, counts = (
            start_ids[ranks[start_ids] >= 0],
            counts[ranks[start_ids] >= 0],
        )
        pieces = self.pieces[self.piece[start_ids]]
        needs_rehash = is_hot[self.piece[start_ids]]
        pieces["place"], pieces["count"] = self._places(start_ids), counts
        pieces["route"][needs_rehash] = self.hashes(start_ids[needs_rehash])
        cell_order = np.argsort(cells := level.cells(pieces), kind="stable")
        pieces = pieces[cell_order]
        start_ids = start_ids[cell_order]
        counts = counts[cell_order]
        ranks = ranks[ranges(start_ids, counts)]
        bounds = lengths_to_offsets(counts)
        starts = self.at(start_ids)
        text_slices = list(
            map(slice, starts.tolist(), (starts + counts + self.length - 1).tolist())
        )
        for cell, cell_slice in slices_by_key(cells[cell_order]):
            order = np.argsort(
                ranks[bounds[cell_slice.start] : bounds[cell_slice.stop]]
            )
            order = _compress_byte_planes(order.astype(np.min_scalar_type(len(order))))
            text = b"".join(map(self.text.__getitem__, text_slices[cell_slice]))
            yield cell, compress(text, 1), _compress_byte_planes(
                pieces[cell_slice]
            ), order, None

    def _places(self, window_ids: np.ndarray) -> np.ndarray:
        piece_ids = self.piece[window_ids]
        return self.pieces["place"][piece_ids] + window_ids - self.firsts[piece_ids]


def search_shard(
    docs: pa.Table,
    frequency_table: pa.Table,
    length: int,
    hot_threshold: int,
    merge_level: MergeLevel,
) -> pa.Table:
    """Find duplicate windows within a shard by suffix-sorting its shared passages.

    Returns the duplicate ranges, plus sorted runs of first occurrences for ``merge_level``.
    """
    docs = _sort_docs(docs)
    texts = docs["text"].to_pylist()
    anchors = Anchors(texts, length)
    frequency_levels = lookup_frequency_levels(anchors.fingerprints(), frequency_table)
    is_shared, is_hot = anchors.classify(
        frequency_levels, quantise_count(hot_threshold)
    )
    starts = anchors.starts[is_shared]
    doc_indices = np.searchsorted(anchors.text_starts, starts, "right") - 1
    pieces = np.empty(len(starts), PIECE_DTYPE)
    for name in DOC_ORDER_KEY:
        pieces[name] = docs[name].fill_null(0).to_numpy()[doc_indices]
    pieces["place"] = (docs["shard"][0].as_py() << 32) + starts
    pieces["route"], pieces["count"] = (
        anchors.values[is_shared],
        anchors.counts[is_shared],
    )

    span_starts, span_ends = merge_intervals(
        starts, starts + pieces["count"] + length - 1
    )
    passages = b"".join(
        map(
            b"".join(texts).__getitem__,
            map(slice, span_starts.tolist(), span_ends.tolist()),
        )
    )
    shifts = (lengths_to_offsets(span_ends - span_starts)[:-1] - span_starts)[
        np.searchsorted(span_starts, starts, "right") - 1
    ]
    windows = Windows(passages, pieces, starts + shifts, length)

    window_ids = np.arange(len(windows.piece), dtype=np.int32)
    first_id_by_rank = np.full(len(passages), len(window_ids), np.int32)
    np.minimum.at(
        first_id_by_rank,
        prefix_ranks(passages, length)[windows.at(window_ids)],
        window_ids,
    )
    sorted_ids = first_id_by_rank[first_id_by_rank < len(window_ids)]
    is_first = np.zeros(len(window_ids), bool)
    is_first[sorted_ids] = True
    next_runs = windows.run_rows(sorted_ids, is_hot[is_shared], merge_level)
    return rows_to_table([*windows.repeat_rows(is_first), *next_runs], RUN_SCHEMA)


def merge_cell(rows: pa.Table, length: int, next_level: MergeLevel | None) -> pa.Table:
    """Merge the sorted runs of one cell, forwarding only the first occurrence of each window.

    Byte-identical pieces are deduplicated without a search. At the last level, pieces with a
    unique ``route`` key also skip the search.
    """
    duplicate_rows, rows = rows.filter(rows["text"].is_null()), rows.filter(
        rows["text"].is_valid()
    )
    if not len(rows):
        return duplicate_rows.cast(RUN_SCHEMA)
    pieces_by_run = [
        _decompress_byte_planes(compressed, PIECE_DTYPE)
        for compressed in rows["pieces"].to_pylist()
    ]
    text = b"".join(map(decompress, rows["text"].to_pylist()))
    pieces = np.concatenate(pieces_by_run)
    offsets = lengths_to_offsets(pieces["count"] + length - 1)
    windows = Windows(text, pieces, offsets[:-1], length)

    doc_order = np.lexsort(
        [pieces[name] for name in ("place", *reversed(DOC_ORDER_KEY))]
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(pieces), buffers
    ).dictionary_encode()
    distinct_ids = doc_order[
        np.unique(encoded.indices.to_numpy()[doc_order], return_index=True)[1]
    ]
    _, inverse, route_counts = np.unique(
        pieces["route"][distinct_ids], return_inverse=True, return_counts=True
    )
    merge_status = np.zeros(
        len(pieces), np.int8
    )  # 0: duplicate, 1: unique, 2: needs merging
    merge_status[distinct_ids] = (
        2 if next_level else np.minimum(route_counts[inverse], 2)
    )
    merge_status = merge_status[windows.piece]

    sorted_runs, run_offset = [], 0
    for run_pieces, order in zip(pieces_by_run, rows["order"].to_pylist(), strict=True):
        n_windows = int(run_pieces["count"].sum())
        run = (
            _decompress_byte_planes(order, np.min_scalar_type(n_windows)).astype(
                np.int64
            )
            + run_offset
        )
        sorted_runs.append(run[merge_status[run] == 2])
        run_offset += n_windows
    sorted_ids = _merge_all(windows, sorted_runs, np.argsort(doc_order))
    is_first = merge_status == 1
    is_first[sorted_ids] = True
    next_runs = (
        windows.run_rows(sorted_ids, np.zeros(len(pieces), bool), next_level)
        if next_level
        else ()
    )
    merged_rows = rows_to_table(
        [*windows.repeat_rows(is_first), *next_runs], RUN_SCHEMA
    )
    return pa.concat_tables([duplicate_rows.cast(RUN_SCHEMA), merged_rows])


def remove_shard_spans(
    docs: pa.Table, duplicate_rows: pa.Table, length: int
) -> pa.Table:
    """Return each document's duplicate spans and remaining bytes as ``PART_SCHEMA`` rows.

    Parts of long texts are left intact for ``remove_long_text_spans``.
    """
    docs, duplicates = _sort_docs(docs), concat_binary_arrays(
        duplicate_rows["repeats"], REPEAT_DTYPE
    )
    texts = docs["text"].to_pylist()
    sizes = list(map(len, texts))
    doc_offsets = lengths_to_offsets(sizes)
    start_order = np.argsort(duplicates["start"])
    starts, ends = (
        duplicates[bound][start_order].astype(np.int64) for bound in REPEAT_DTYPE.names
    )
    spans = [[] for _ in texts]
    for row, doc_slice in slices_by_key(
        np.searchsorted(doc_offsets, starts, "right") - 1
    ):
        span_starts, span_ends = merge_intervals(
            starts[doc_slice], ends[doc_slice] + length - 1
        )
        spans[row] = _spans(
            span_starts - doc_offsets[row], span_ends - doc_offsets[row]
        )
        if not docs["part"][row].is_valid:
            texts[row] = _remove_spans(texts[row], spans[row])
    is_new_key = [
        is_run_start(docs[name].fill_null(0).to_numpy()) for name in DOC_ORDER_KEY
    ]
    copy_indices = np.arange(len(docs)) - np.repeat(
        *run_starts_and_lengths(np.any(is_new_key, axis=0))
    )
    key_columns = docs["doc"], docs["tie"], copy_indices, docs["part"]
    return pa.table(
        [docs["doc_id"], sizes, spans, texts, *key_columns], schema=PART_SCHEMA
    )


def remove_long_text_spans(parts: pa.Table, part_bytes: int) -> pa.Table:
    """Reassemble a long text from its parts and remove the duplicate spans found in any part."""
    order = np.argsort(parts["part"].to_numpy()).tolist()
    texts = [parts["kept"][row].as_buffer() for row in order]
    text = b"".join([*(text[:part_bytes] for text in texts[:-1]), texts[-1]])
    part_spans = parts["spans"].combine_chunks()
    part_offsets = (parts["part"].to_numpy().astype(np.int64) * part_bytes).repeat(
        part_spans.value_lengths()
    )
    starts, ends = (
        bound.to_numpy() + part_offsets for bound in part_spans.flatten().flatten()
    )
    spans = _spans(*merge_intervals(starts, ends))
    return rows_to_table(
        [(parts["doc_id"][0].as_py(), len(text), spans, _remove_spans(text, spans))],
        DEDUPLICATED_SCHEMA,
    )


def _spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    return list(zip(starts.tolist(), ends.tolist(), strict=True))


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    retained_spans = itertools.batched(
        [0, *itertools.chain.from_iterable(spans), len(text)], 2
    )
    return b"".join(text[start:end] for start, end in retained_spans)


def _compress_byte_planes(values: np.ndarray) -> bytes:
    """Compress values as byte planes: all first bytes, then all second bytes, and so on."""
    return compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def _decompress_byte_planes(compressed: bytes, dtype: np.dtype) -> np.ndarray:
    planes = np.frombuffer(decompress(compressed), np.uint8).reshape(dtype.itemsize, -1)
    return np.frombuffer(planes.T.tobytes(), dtype)


def _sort_docs(docs: pa.Table) -> pa.Table:
    return docs.sort_by([(name, "ascending") for name in DOC_ORDER_KEY])


def _merge_all(
    windows: Windows, sorted_runs: list[np.ndarray], piece_ranks: np.ndarray
) -> np.ndarray:
    """Merge runs pairwise using binary search, keeping the first occurrence of each window."""

    def merge_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_keys = windows.strings(left)
        right_keys = windows.strings(right)
        positions = np.searchsorted(left_keys, right_keys)
        is_match = left_keys[np.minimum(positions, len(left_keys) - 1)] == right_keys
        match_positions = positions[is_match]
        right_matches = right[is_match]
        is_earlier = (
            piece_ranks[windows.piece[right_matches]]
            < piece_ranks[windows.piece[left[match_positions]]]
        )
        left[match_positions[is_earlier]] = right_matches[is_earlier]
        return np.insert(left, positions[~is_match], right[~is_match])

    pending = [run for run in sorted_runs if len(run)] or sorted_runs[:1]
    while len(pending) > 1:
        pairs = itertools.batched(pending, 2)
        pending = [merge_pair(*pair) if len(pair) == 2 else pair[0] for pair in pairs]
    return pending[0]
