"""Compute the CRC-32 of concatenated strings from their individual CRCs and lengths alone.

A CRC is linear over GF(2): crc(A + B) = shift(crc(A), len(B)) XOR crc(B).
"""

import zlib

import numpy as np

BYTE_VALUES = (
    np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
)


def shift_crcs(crcs: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Return each CRC's contribution to a combined CRC when ``suffix_lengths`` bytes follow it."""
    crcs = crcs.astype(np.uint32)
    for power in range(int(suffix_lengths.max(initial=0)).bit_length()):
        indices = np.flatnonzero(suffix_lengths >> power & 1)
        crcs[indices] = _apply_shift_table(SHIFT_TABLES[power], crcs[indices])
    return crcs


def _apply_shift_table(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce(
        [table[byte_index][crcs >> 8 * byte_index & 255] for byte_index in range(4)]
    )


def _build_shift_tables() -> list[np.ndarray]:
    """Build lookup tables that shift a CRC by 2**k bytes, indexed by byte position and value."""
    shift_one_byte = np.vectorize(
        lambda crc: zlib.crc32(b"\0", crc) ^ zlib.crc32(b"\0"), [np.uint32]
    )
    tables = [shift_one_byte(BYTE_VALUES)]
    while len(tables) < 32:
        tables.append(_apply_shift_table(tables[-1], tables[-1]))
    return tables


SHIFT_TABLES = _build_shift_tables()
