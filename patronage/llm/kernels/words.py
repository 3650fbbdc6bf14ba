"""Splits UTF-8 texts into words without materialising the full word list of a very long text."""

import re
from collections.abc import Callable, Iterable

import numpy as np

# Lowercases A-Z and replaces every non-alphanumeric ASCII character with a space.
NORMALIZATION_TABLE = bytes(
    n if n > 127 or chr(n).isalnum() else 32 for n in range(256)
).lower()

CHUNK_BYTES = 1 << 20
WORD_END = re.compile(rb"\s|\Z")


def map_words(
    text: bytes, map_fn: Callable[[list[bytes]], Iterable[int]], dtype: type
) -> np.ndarray:
    """Split on ASCII whitespace and map each word to a number, in chunks of about a megabyte."""
    results, start = [np.empty(0, dtype)], 0
    while start < len(text):
        end = WORD_END.search(text, start + CHUNK_BYTES).start()
        words, start = text[start:end].split(), end
        results.append(np.fromiter(map_fn(words), dtype, len(words)))
    return results[-1] if len(results) <= 2 else np.concatenate(results)
