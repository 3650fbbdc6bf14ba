"""Compare the compressed sizes of text windows under two zstandard dictionaries."""

import re

import numpy as np
from zstandard import (
    DICT_TYPE_RAWCONTENT,
    STRATEGY_GREEDY,
    ZstdCompressionDict,
    ZstdCompressionParameters,
    ZstdCompressor,
)

MIN_MATCH = 6
MIN_DICTIONARY_BYTES = 8 << 10

# Windows overlap so that each minimum-length match falls in exactly one. They stay below zstandard's
# 64-literal threshold for entropy coding, so compressed size depends only on matches.
STRIDE = 48
WINDOW = STRIDE + MIN_MATCH - 1

# A compressible prefix stops zstandard from storing a short window raw, which would hide savings.
PRIMER = bytes(32)
# Trailing padding is needed because the match finder stops before the end of its input.
PADDING = bytes(range(1, 10))
# Total input size per window, and so an upper bound on the bytes a dictionary can save.
INPUT_BYTES = len(PRIMER) + WINDOW + len(PADDING)

SIZE_PARAMETERS = ("hash_log", "chain_log", "window_log")
PUNCTUATION_TO_SPACE = bytes(
    n if n > 127 or chr(n).isalnum() else 32 for n in range(256)
)


def plain(text: bytes) -> bytes:
    """Normalize text to lower case, with single spaces around words and no ASCII punctuation."""
    lowered = (
        text.lower()
        if text.isascii()
        else text.decode(errors="replace").lower().encode()
    )
    return re.sub(b"  +", b" ", b" %b " % lowered.translate(PUNCTUATION_TO_SPACE))


class CompressorPair:
    """Two identically configured compressors, with a toxic and a baseline dictionary."""

    def __init__(self, toxic: bytes, baseline: bytes) -> None:
        dict_size = max(len(toxic), len(baseline), MIN_DICTIONARY_BYTES)
        self._toxic, self._ordinary = (
            _build_compressor(content, dict_size).compress
            for content in (toxic, baseline)
        )
        self._unmatched = len(
            self._toxic(PRIMER + bytes(range(128, 128 + WINDOW)) + PADDING)
        )

    def savings(self, text: bytes) -> np.ndarray:
        """Count, for each s, the windows where the toxic dictionary saves at least s bytes.

        ``text`` must be normalized with ``plain``. Entry 0 counts all windows. Windows with no match
        under the toxic compressor cannot have savings, so they skip baseline compression.
        """
        compress_toxic = self._toxic
        compress_baseline = self._ordinary
        unmatched_size = self._unmatched
        windows = (
            PRIMER + text[start : start + WINDOW] + PADDING
            for start in range(0, len(text), STRIDE)
        )
        bytes_saved = [
            (
                len(compress_baseline(window)) - size
                if (size := len(compress_toxic(window))) < unmatched_size
                else 0
            )
            for window in windows
        ]
        counts = np.bincount(np.maximum(bytes_saved, 0), minlength=INPUT_BYTES + 1)
        return counts[::-1].cumsum()[::-1]


def savings_features(
    savings: np.ndarray, threshold: int, base_rate: float
) -> np.ndarray:
    """Return square-rooted features per text: intercept, excess score and flagged-window fraction.

    Windows are flagged if they save at least ``threshold`` bytes. The excess score is a Poisson
    log-likelihood ratio against the ``base_rate`` of non-toxic text, so the number of flagged windows
    needed for a given score grows with text length, but far less than proportionally.
    """
    n_windows = savings[:, 0]
    n_flagged = savings[:, threshold]
    observed = np.maximum(n_flagged, expected := n_windows * base_rate)
    excess = observed * np.log(observed / expected) - observed + expected
    return np.sqrt(
        np.column_stack(
            [np.ones(len(n_windows)), excess.clip(0), n_flagged / n_windows]
        )
    )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _build_compressor(content: bytes, dict_size: int) -> ZstdCompressor:
    bits = (dict_size + len(PRIMER) + INPUT_BYTES).bit_length()
    parameters = ZstdCompressionParameters(
        strategy=STRATEGY_GREEDY,
        min_match=MIN_MATCH,
        **dict.fromkeys(SIZE_PARAMETERS, bits),
    )
    # zstandard derives table sizes from the dictionary, so pad all dictionaries to the same size.
    padded = (content + PRIMER).rjust(dict_size + len(PRIMER), b"\0")
    dictionary = ZstdCompressionDict(padded, dict_type=DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return ZstdCompressor(dict_data=dictionary, compression_params=parameters)
