"""Text statistics for the quality rules. Words and lines are held as integer ids, not objects."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronage.llm.kernels.arrays import slice_by_bytes, counted, each_value

COUNT_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
COUNTS_TYPE = pa.struct(dict.fromkeys(COUNT_NAMES, pa.int64()))

BYTES_AT_ONCE = 1 << 18
REPEAT_NGRAM_SIZE = 3
SYMBOLS = b"#*$%&|<>"
SPACES_AND_CONTINUATIONS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


def compute_text_counts(texts: pa.Array) -> pa.StructArray:
    """Return a ``COUNTS_TYPE`` struct for each UTF-8 text."""
    chunks = [
        _compute_counts(texts[span]) for span in slice_by_bytes(texts, BYTES_AT_ONCE)
    ]
    return pa.chunked_array(chunks, COUNTS_TYPE).combine_chunks()


def _compute_counts(texts: pa.Array) -> pa.StructArray:
    def count_per_text(text_ids: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(text_ids, np.arange(len(texts) + 1, dtype=text_ids.dtype))
        )

    def count_bytes_excluding(excluded: bytes) -> np.ndarray:
        return np.array(
            [len(text.translate(None, excluded)) for text in each_value(texts)]
        )

    strings = texts.cast(pa.binary()).view(pa.string())
    line_ids, line_text_ids = _numbered(pc.split_pattern(strings, "\n"))
    n_lines, (distinct_keys, _) = count_per_text(line_text_ids), counted(
        line_text_ids.astype(np.int64) << 32 | line_ids
    )
    word_ids, word_text_ids = _numbered(pc.ascii_split_whitespace(strings))
    counts = (
        count_per_text(word_text_ids),
        count_bytes_excluding(SPACES_AND_CONTINUATIONS),
        pc.binary_length(texts).to_numpy() - count_bytes_excluding(SYMBOLS),
        n_lines,
        n_lines - count_per_text(distinct_keys >> 32),
        count_per_text(word_text_ids[_is_repeated(word_ids, word_text_ids)]),
    )
    return pa.StructArray.from_arrays(counts, type=COUNTS_TYPE)


def _numbered(segments: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the dictionary-encoded id and the text index of each non-blank segment."""
    encoded = segments.flatten().dictionary_encode()
    is_nonblank = (
        pc.binary_length(pc.ascii_ltrim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    text_ids = np.arange(len(segments), dtype=np.int32).repeat(segments.value_lengths())
    is_nonblank = is_nonblank[segment_ids := encoded.indices.to_numpy()]
    return segment_ids[is_nonblank], text_ids[is_nonblank]


def _is_repeated(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in its text."""
    n_windows = max(len(word_ids) - REPEAT_NGRAM_SIZE + 1, 0)
    columns = [
        word_ids[offset : offset + n_windows] for offset in range(REPEAT_NGRAM_SIZE)
    ]
    # The sort is stable, so identical n-grams from the same text end up adjacent.
    order = np.lexsort(columns).astype(np.int32)
    is_duplicate = (text_ids[:n_windows] == text_ids[REPEAT_NGRAM_SIZE - 1 :])[
        order[1:]
    ]
    for column in (*columns, text_ids):
        is_duplicate &= np.diff(column[order]) == 0
    is_repeated = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_NGRAM_SIZE):
        is_repeated[order[1:][is_duplicate] + offset] = is_repeated[
            order[:-1][is_duplicate] + offset
        ] = True
    return is_repeated
