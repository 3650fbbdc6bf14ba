"""Hashed word n-gram features, computed with an Aho-Corasick automaton of the input's words.

Texts are concatenated and processed in chunks. Each distinct word of a chunk is added to an
automaton between two delimiters, with its CRC and length as the payload. A single scan emits the
payloads in order, and adjacent payloads are combined into the CRCs of longer n-grams. N-gram
strings are never materialised, and the size of an automaton is bounded by its chunk.
"""

import itertools
import zlib
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa

from patronage.llm.kernels.arrays import (
    Counts,
    sum_counts,
    slice_by_bytes,
    counted,
    lengths_to_offsets,
    run_starts_and_lengths,
)
from patronage.llm.kernels.checksums import shift_crcs
from patronage.llm.kernels.words import NORMALIZATION_TABLE

SLICE_BYTES = 1 << 20
# Words are split at stream offsets that are multiples of this, which bounds the automaton's depth.
STRIDE = 1 << 12

PAYLOAD_DTYPE = np.dtype([("end", "<i8"), ("crc", "<u4"), ("length", "<u4")])
HISTOGRAM_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "buckets": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int64()),
    }
)
TOTALS_SCHEMA = pa.schema({"bucket": "int64", "n": "int64"})
WEIGHT_TYPE = pa.struct({"n_features": pa.int64(), "weight": pa.int64()})


def compute_ngram_histograms(
    texts: pa.Array, longest: int, buckets: int
) -> pa.StructArray:
    """Return each text's word count and per-bucket counts of n-grams up to ``longest`` words."""
    batches = (
        texts[span].to_pylist() for span in slice_by_bytes(texts, 4 * SLICE_BYTES)
    )
    histograms = [_compute_histograms(batch, longest, buckets) for batch in batches]
    return pa.chunked_array(histograms, HISTOGRAM_TYPE).combine_chunks()


def sum_histograms(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Sum the histograms of one partition."""
    totals = np.zeros(buckets, np.int64)
    for batch in batches:
        np.add.at(
            totals,
            *(batch[name].flatten().to_numpy() for name in ("buckets", "counts")),
        )
    yield pa.record_batch(
        [np.flatnonzero(totals), totals[totals > 0]], schema=TOTALS_SCHEMA
    )


def compute_mean_log_ratios(
    buckets: pa.ListArray, counts: pa.ListArray, log_ratios: np.ndarray
) -> pa.StructArray:
    """Return each histogram's feature count and mean log ratio, rounded down (0 if empty)."""
    offsets, counts = (
        lengths_to_offsets(counts.value_lengths().to_numpy()),
        counts.flatten().to_numpy(),
    )
    weighted_ratios = counts * log_ratios[buckets.flatten().to_numpy()]
    n_features, sums = (
        np.diff(lengths_to_offsets(values)[offsets])
        for values in (counts, weighted_ratios)
    )
    return pa.StructArray.from_arrays(
        [n_features, sums // np.maximum(n_features, 1)], type=WEIGHT_TYPE
    )


def iter_word_payloads(stream: bytes) -> Iterator[np.ndarray]:
    """Yield a ``PAYLOAD_DTYPE`` array of words per chunk. The stream must end in a space."""
    is_space = np.frombuffer(stream, np.uint8) == ord(" ")
    carryover = np.empty(0, PAYLOAD_DTYPE)
    for start in range(0, len(stream), SLICE_BYTES):
        fragments = np.concatenate(
            [carryover, _scan_chunk(stream[start : start + SLICE_BYTES], start)]
        )
        is_word_end = is_space[fragments["end"]]
        n_complete = np.flatnonzero(is_word_end).max(initial=-1) + 1
        fragments, carryover = fragments[:n_complete], fragments[n_complete:]
        word_starts, n_fragments = run_starts_and_lengths(
            np.roll(is_word_end[:n_complete], 1)
        )
        words = fragments[word_starts + n_fragments - 1]
        partial_crcs = shift_crcs(
            fragments["crc"], words["end"].repeat(n_fragments) - fragments["end"]
        )
        words["crc"] = np.bitwise_xor.reduceat(partial_crcs, word_starts)
        words["length"] = np.add.reduceat(fragments["length"], word_starts)
        yield words


def _scan_chunk(chunk: bytes, start: int) -> np.ndarray:
    """Scan a chunk with an automaton built from its own words, and return the matched payloads."""
    delimited = b" %b " % b" ".join(
        chunk[i : i + STRIDE] for i in range(0, len(chunk), STRIDE)
    )
    automaton = ahocorasick.Automaton()
    for word in sorted(set(delimited.split())):
        automaton.add_word(
            f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word)
        )
    automaton.make_automaton()
    matches = automaton.iter(delimited.decode("latin-1")) if len(automaton) else ()
    payloads = np.fromiter(itertools.chain.from_iterable(matches), "<i8").view(
        PAYLOAD_DTYPE
    )
    payloads["end"] += start - 1 - (payloads["end"] - 1) // (STRIDE + 1)
    return payloads


def _compute_histograms(
    texts: Sequence[bytes], longest: int, buckets: int
) -> pa.StructArray:
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    n_words = np.zeros(len(texts), np.int64)

    def iter_feature_counts() -> Iterator[Counts]:
        carryover = np.empty(0, PAYLOAD_DTYPE)
        for new_words in iter_word_payloads(
            b" ".join([*texts, b""]).translate(NORMALIZATION_TABLE)
        ):
            words = np.concatenate([carryover, new_words])
            text_ids = np.searchsorted(text_ends, words["end"], "right")
            n_words[:] += np.bincount(text_ids[len(carryover) :], minlength=len(texts))
            for lag, crcs in enumerate(_iter_ngram_hashes(words, longest)):
                ngram_ends = np.arange(max(lag, len(carryover)), len(words))
                ngram_ends = ngram_ends[
                    text_ids[ngram_ends] == text_ids[ngram_ends - lag]
                ]
                yield counted(
                    text_ids[ngram_ends] * buckets + crcs[ngram_ends - lag] % buckets
                )
            carryover = words[max(len(words) - longest + 1, 0) :]

    keys, counts = sum_counts(iter_feature_counts())
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * buckets).astype(
        np.int32
    )
    values = (keys % buckets).astype(np.int32), counts
    list_arrays = (pa.ListArray.from_arrays(offsets, column) for column in values)
    return pa.StructArray.from_arrays([n_words, *list_arrays], type=HISTOGRAM_TYPE)


def _iter_ngram_hashes(words: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """Yield the CRCs of all space-joined word n-grams, for n from 1 to ``longest``."""
    crcs = words["crc"]
    yield crcs
    for offset in range(1, longest):
        prefix_crcs = shift_crcs(crcs[:-1], np.ones_like(crcs[:-1])) ^ np.uint32(
            zlib.crc32(b" ")
        )
        crcs = shift_crcs(prefix_crcs, words["length"][offset:]) ^ words["crc"][offset:]
        yield crcs
