"""Trains a compression dictionary that discriminates one class of texts from another.

zstandard's built-in trainer covers a class's most frequent substrings (Liao et al. 2016), but those
are the same in toxic and ordinary prose. This trainer covers the substrings specific to the class.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np

from patronage.llm.kernels.arrays import (
    sliding_uint64_view,
    is_run_start,
    merge_intervals,
    run_starts_and_lengths,
    mix64,
)
from patronage.llm.kernels.compression import MIN_MATCH

CONTEXT_BITS = 64 - 8 * MIN_MATCH
MIN_TEXTS = 2
MIN_RATIO = 15
NEIGHBOUR_RADIUS = 8


def drop_near_duplicate_texts(texts: Sequence[bytes]) -> list[bytes]:
    """Drop texts with at least half their shingles in earlier texts, to avoid overcounting."""
    index_bits = len(texts).bit_length()
    postings = [
        _distinct(_context_hashes(text) << index_bits) | index
        for index, text in enumerate(texts)
    ]
    sizes = list(map(len, postings))
    (postings := np.concatenate([np.empty(0, np.uint64), *postings])).sort()
    first_text_ids = postings[is_run_start(postings >> index_bits)] % 2**index_bits
    new_counts = np.bincount(first_text_ids.view(np.int64), minlength=len(texts))
    return [
        text
        for text, n_new, size in zip(texts, new_counts, sizes, strict=True)
        if 2 * n_new > size
    ]


class Grams:
    """Counts of the ``MIN_MATCH``-byte n-grams in texts, each counted once per distinct context."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.texts = texts
        packed_keys = [
            _grams(text) << CONTEXT_BITS | _context_hashes(text) >> 8 * MIN_MATCH
            for text in texts
        ]
        ngrams = (
            _distinct(np.concatenate([np.empty(0, np.uint64), *packed_keys]))
            >> CONTEXT_BITS
        )
        starts, self.counts = run_starts_and_lengths(is_run_start(ngrams))
        self.values = ngrams[starts]
        self.total = max(len(ngrams), 1)

    def is_typical_against(self, other: "Grams") -> np.ndarray:
        """Flag n-grams significantly overrepresented versus ``other``, allowing for multiple testing."""
        counts = self.counts
        other_counts = np.zeros(len(self.counts))
        _, self_indices, other_indices = np.intersect1d(
            self.values, other.values, True, return_indices=True
        )
        other_counts[self_indices] = other.counts[other_indices]
        prior = self.total / (self.total + other.total)
        log_likelihood_ratio = counts * np.log(counts / (counts + other_counts) / prior)
        log_likelihood_ratio += other_counts * np.log(
            np.maximum(other_counts, 1) / (counts + other_counts) / (1 - prior)
        )
        is_overrepresented = (
            counts / self.total >= MIN_RATIO * other_counts / other.total
        )
        return is_overrepresented & (log_likelihood_ratio >= np.log1p(len(counts)))


def train_dictionary(target: Grams, background: Grams) -> bytes:
    """Build a dictionary from runs of class-specific n-grams, highest document frequency last.

    An n-gram near a much more frequent one is excluded, as it qualifies only through that neighbour.
    """
    is_typical = target.is_typical_against(background)
    typical_ngrams = np.append(target.values[is_typical], np.uint64(2**64 - 1))
    counts = np.append(target.counts[is_typical], 0)
    doc_freqs = Counter()
    for text in target.texts if is_typical.any() else ():
        indices = np.searchsorted(typical_ngrams, ngrams := _grams(text))
        starts = np.flatnonzero(typical_ngrams[indices] == ngrams)
        scores = np.zeros(len(text) + 2 * NEIGHBOUR_RADIUS, int)
        scores[starts + NEIGHBOUR_RADIUS] = counts[indices[starts]]
        local_max = scores[starts[:, None] + np.arange(2 * NEIGHBOUR_RADIUS + 1)].max(
            axis=1
        )
        starts = starts[2 * scores[starts + NEIGHBOUR_RADIUS] > local_max]
        run_starts, run_ends = merge_intervals(starts, starts + 1)
        doc_freqs.update(
            sorted(
                {
                    text[span]
                    for span in map(slice, run_starts, run_ends + MIN_MATCH - 1)
                }
            )
        )
    content = b""
    for substring, n_texts in doc_freqs.most_common():
        if n_texts >= MIN_TEXTS and substring not in content:
            content = b"%b\0%b" % (substring, content)
    return content


def _grams(text: bytes) -> np.ndarray:
    return sliding_uint64_view(text + bytes(7), ">") >> CONTEXT_BITS


def _context_hashes(text: bytes) -> np.ndarray:
    """Hash the 24-byte shingle around each offset."""
    words = sliding_uint64_view(bytes(8) + text + bytes(15))
    return mix64(mix64(words[:-16]) + words[8:-8] * 3 + mix64(words[16:] + 1))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[is_run_start(values)]
