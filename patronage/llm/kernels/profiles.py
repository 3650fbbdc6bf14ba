"""N-gram counting, ranking and out-of-place distance scoring for language identification.

An n-gram is one to five UTF-8 bytes of a lowercased word padded with a space on each side. It is
encoded as an integer that sorts in byte order, so counting needs no hashing and ties are broken
deterministically.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from patronage.llm.kernels.arrays import (
    Counts,
    sum_counts,
    slice_by_bytes,
    counted,
    each_value,
    sliding_uint64_view,
    is_run_start,
    lengths_to_offsets,
    ranges,
    run_starts_and_lengths,
    slices_by_key,
)

MAX_NGRAM_LENGTH = 5
NGRAM_BITS = 8 * MAX_NGRAM_LENGTH
BYTES_AT_ONCE = 1 << 16
BYTES_PER_TALLY = 16 << 20

NGRAM_COUNT_SCHEMA = pa.schema({"lang": "string", "gram": "int64", "n": "int64"})
LANGUAGE_PREDICTION_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "margin": pa.float64()}
)
UNDETERMINED = "und"

LETTER = regex.compile(r"\p{L}")
WORD_SEPARATOR = regex.compile(r"[^\p{L}\p{M} ]+")


def count_ngrams(texts: Sequence[bytes]) -> Counts:
    """Count the n-grams in each text. The high bits of each key hold the text's index."""
    return _count_ngrams_per_text(list(map(_normalise_text, texts)))


def tally_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per ``lang``, flushing every ``BYTES_PER_TALLY`` input bytes."""
    texts_by_lang = defaultdict(list)
    buffered_bytes = 0
    for batch in batches:
        for lang, text in zip(
            batch["lang"].to_pylist(), each_value(batch["text"]), strict=True
        ):
            texts_by_lang[lang].append(_normalise_text(text))
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= BYTES_PER_TALLY:
            yield from _ngram_count_batches(texts_by_lang)
            texts_by_lang = defaultdict(list)
            buffered_bytes = 0
    yield from _ngram_count_batches(texts_by_lang)


class LanguageProfiles:
    """Ranked n-gram profiles for all languages, indexed by n-gram."""

    def __init__(
        self, entries: pa.Table, document_profile_size: int, language_profile_size: int
    ) -> None:
        entries = entries.sort_by("gram")
        self._names = pa.array(
            [UNDETERMINED, *entries["lang"].unique().sort().to_pylist()]
        )
        self._languages = pc.index_in(entries["lang"], self._names[1:]).to_numpy() + 1
        self._grams = entries["gram"].to_numpy()
        self._ranks = entries["rank"].to_numpy()
        self._document_size = document_profile_size
        self._penalty = language_profile_size

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language of each text, as a ``LANGUAGE_PREDICTION_TYPE`` struct."""
        chunks = (
            texts[chunk_slice].to_pylist()
            for chunk_slice in slice_by_bytes(texts, BYTES_AT_ONCE // 2)
        )
        return pa.chunked_array(
            list(map(self._verdicts, chunks)), LANGUAGE_PREDICTION_TYPE
        ).combine_chunks()

    def _verdicts(self, texts: Sequence[bytes]) -> pa.StructArray:
        text_ids, ngrams, ranks = _top_ngrams(count_ngrams(texts), self._document_size)
        match_starts = np.searchsorted(self._grams, ngrams)
        match_counts = np.searchsorted(self._grams, ngrams, "right") - match_starts
        entry_indices = ranges(match_starts, match_counts)
        n_langs = len(self._names)
        # An n-gram missing from a profile incurs the full penalty, so only matches need scoring.
        similarity = self._penalty - np.abs(
            self._ranks[entry_indices] - ranks.repeat(match_counts)
        )
        flat_indices = (
            text_ids.repeat(match_counts) * n_langs + self._languages[entry_indices]
        )
        similarity = np.bincount(
            flat_indices, similarity, len(texts) * n_langs
        ).reshape(len(texts), n_langs)
        profile_sizes = np.bincount(text_ids, minlength=len(texts))
        top_scores = (
            np.sort(similarity, axis=1)[:, -2:]
            / (np.maximum(profile_sizes, 1) * self._penalty)[:, None]
        )
        similarity[profile_sizes > 0, 0] = -1
        columns = (
            self._names.take(similarity.argmax(axis=1)),
            top_scores[:, -1],
            np.ptp(top_scores, axis=1),
        )
        return pa.StructArray.from_arrays(columns, type=LANGUAGE_PREDICTION_TYPE)


def _normalise_text(text: bytes) -> bytes:
    """Return the lowercased words surrounded by spaces, or empty bytes if there are no letters."""
    decoded = text.decode(errors="replace")
    if not LETTER.search(decoded):
        return b""
    lowered = decoded.lower()
    starts = range(0, 2 * len(decoded), BYTES_AT_ONCE)
    chunks = (
        WORD_SEPARATOR.sub(" ", lowered[start : start + BYTES_AT_ONCE]).encode()
        for start in starts
    )
    return b"".join([b" ", *chunks, b" "])


def _count_ngrams_per_text(normalised_texts: Sequence[bytes]) -> Counts:
    buffer = b"".join(normalised_texts)
    offsets = lengths_to_offsets(list(map(len, normalised_texts)))
    text_prefixes = np.arange(len(normalised_texts)) << NGRAM_BITS

    def count_chunk(start: int) -> Counts:
        key_prefixes = text_prefixes.repeat(
            np.diff(offsets.clip(start, start + BYTES_AT_ONCE))
        )
        chunk = buffer[start : start + len(key_prefixes) + 7].ljust(
            len(key_prefixes) + 7
        )
        return counted(_grams(chunk, key_prefixes))

    return sum_counts(map(count_chunk, range(0, len(buffer), BYTES_AT_ONCE)))


def _count_ngrams_pooled(normalised_texts: Sequence[bytes]) -> Counts:
    """Count n-grams across all texts combined.

    No n-gram spans two words, so each distinct word is processed only once. Words with the same
    frequency are counted as one text, and its counts are multiplied by that frequency.
    """
    words = pc.ascii_split_whitespace(
        pa.array(normalised_texts, pa.large_string())
    ).flatten()
    words, frequencies = (
        words.cast(pa.large_binary()).value_counts().sort(by="counts").flatten()
    )
    frequency_slices = dict(slices_by_key(frequencies.to_numpy()))
    texts = [
        b" ".join([b"", *words[word_slice].to_pylist(), b""])
        for word_slice in frequency_slices.values()
    ]
    keys, counts = _count_ngrams_per_text(texts)
    ngrams, inverse = np.unique(keys % (1 << NGRAM_BITS), return_inverse=True)
    weighted_counts = (
        counts * np.fromiter(frequency_slices, np.int64)[keys >> NGRAM_BITS]
    )
    return ngrams, np.bincount(inverse, weighted_counts).astype(np.int64)


def _grams(chunk: bytes, key_prefixes: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams starting at each byte of ``chunk`` except the last seven."""
    size = len(key_prefixes)
    is_letter = np.frombuffer(chunk, np.uint8) != ord(" ")
    full_keys = (sliding_uint64_view(chunk, ">") >> (64 - NGRAM_BITS)).view(
        np.int64
    ) | key_prefixes
    is_ngram = [is_letter[:size], is_letter[:size] | is_letter[1:-6], is_letter[1:-6]]
    for offset in range(2, MAX_NGRAM_LENGTH - 1):
        is_ngram.append(is_ngram[-1] & is_letter[offset : offset + size])
    masks = (
        -1 << 8 * unused_bytes for unused_bytes in reversed(range(MAX_NGRAM_LENGTH))
    )
    return np.concatenate(
        [
            full_keys[is_valid] & mask
            for is_valid, mask in zip(is_ngram, masks, strict=True)
        ]
    )


def _top_ngrams(
    ngram_counts: Counts, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's ``size`` most frequent n-grams as (text index, n-gram, rank) arrays."""
    keys, counts = ngram_counts
    order = np.argsort((keys >> NGRAM_BITS << NGRAM_BITS) - counts, kind="stable")
    starts, lengths = run_starts_and_lengths(is_run_start(keys >> NGRAM_BITS))
    positions = ranges(starts, lengths := np.minimum(lengths, size))
    text_ids, ngrams = np.divmod(keys[order[positions]], 1 << NGRAM_BITS)
    return text_ids, ngrams, positions - starts.repeat(lengths)


def _ngram_count_batches(
    texts_by_lang: dict[str, list[bytes]],
) -> Iterator[pa.RecordBatch]:
    for lang, normalised_texts in texts_by_lang.items():
        ngrams, counts = _count_ngrams_pooled(normalised_texts)
        yield pa.record_batch(
            [pa.repeat(lang, len(ngrams)), ngrams, counts], schema=NGRAM_COUNT_SCHEMA
        )
