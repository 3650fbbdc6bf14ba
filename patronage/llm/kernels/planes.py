"""Token file format: blocks of token ids, transposed into separately compressed bit or byte planes.

All numbers are little-endian. A file contains the following sections, in order:

* chunks: one per block of ids, stored as one zstandard frame per plane, least significant first;
* document table: one frame of int64 triples (document id, non-null id flag, token count);
* chunk index: int64 offsets of every plane, then of the document table, then of the index itself;
* footer (``FOOTER_FORMAT``): magic, bytes per id, bits per plane, ids per block, total token count.
"""

import struct
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from zstandard import ZstdCompressor, ZstdDecompressor

MAGIC = b"TOKPLAN1"
FOOTER_FORMAT = "<8sBBIQ"


@dataclass(frozen=True)
class TokenLayout:
    """Token storage layout: bytes per id (2 or 4), bits per plane (1 or 8) and ids per block."""

    id_bytes: int
    plane_bits: int
    block_ids: int

    @property
    def planes(self) -> int:
        """The number of planes per block."""
        return 8 * self.id_bytes // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> np.ndarray:
        """Transpose a block of ids into one row of bytes per plane."""
        planes = (
            ids.astype(f"<u{self.id_bytes}").view(np.uint8).reshape(-1, self.id_bytes).T
        )
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return np.ascontiguousarray(planes)

    def from_planes(self, planes: np.ndarray, count: int) -> np.ndarray:
        """Reconstruct a block of ``count`` ids from its planes."""
        if self.plane_bits == 1:
            bits = np.unpackbits(planes, axis=1, count=count)
            planes = np.packbits(bits, axis=0, bitorder="little")
        return sum(
            plane.astype("<u4") << 8 * byte_index
            for byte_index, plane in enumerate(planes)
        )


def write_tokens(
    stream: pa.NativeFile,
    documents: Iterable[tuple[int | None, np.ndarray]],
    layout: TokenLayout,
) -> tuple[int, int, int]:
    """Write ``(doc_id, token_ids)`` pairs and return the document, token and byte counts."""
    compress = ZstdCompressor(level=1, write_checksum=True).compress
    offsets = [0]
    doc_table = array("q")
    buffer = []
    n_buffered = 0

    def write_blocks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), layout.block_ids):
            for plane in layout.to_planes(ids[start : start + layout.block_ids]):
                offsets.append(offsets[-1] + stream.write(compress(plane)))

    for doc_id, ids in documents:
        doc_table.extend((doc_id or 0, doc_id is not None, len(ids)))
        buffer.append(ids)
        if (n_buffered := n_buffered + len(ids)) >= layout.block_ids:
            full_blocks, remainder = np.split(
                np.concatenate(buffer), [n_buffered - n_buffered % layout.block_ids]
            )
            write_blocks(full_blocks)
            buffer, n_buffered = [remainder], len(remainder)
    if n_buffered:
        write_blocks(np.concatenate(buffer))
    offsets.append(
        offsets[-1] + stream.write(compress(np.array(doc_table, "<i8").tobytes()))
    )
    n_tokens = sum(doc_table[2::3])
    layout_fields = layout.id_bytes, layout.plane_bits, layout.block_ids
    footer = struct.pack(FOOTER_FORMAT, MAGIC, *layout_fields, n_tokens)
    n_bytes = offsets[-1] + stream.write(np.array(offsets, "<i8").tobytes() + footer)
    return len(doc_table) // 3, n_tokens, n_bytes


class TokenFile:
    """Random-access token file reader that decompresses only the chunks in the requested range."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        self._decompress = ZstdDecompressor().decompress
        footer_offset = stream.size() - struct.calcsize(FOOTER_FORMAT)
        footer = stream.read_at(struct.calcsize(FOOTER_FORMAT), footer_offset)
        magic, *layout_fields, self.n_tokens = struct.unpack(FOOTER_FORMAT, footer)
        if magic != MAGIC:
            raise ValueError("not a token file, or one that was cut short")
        self.layout = TokenLayout(*layout_fields)
        index_size = 8 * (
            -(-self.n_tokens // self.layout.block_ids) * self.layout.planes + 2
        )
        self._index = np.frombuffer(
            stream.read_at(index_size, footer_offset - index_size), "<i8"
        ).tolist()
        self._latest = (None, None)

    def read(self, start: int, count: int) -> np.ndarray:
        """Read up to ``count`` ids from token offset ``start``, as little-endian uint32."""
        block_size = self.layout.block_ids
        end = min(start + count, self.n_tokens)
        block_starts = range(start - start % block_size, end, block_size)
        parts = [
            self._block(base // block_size)[max(start - base, 0) : end - base]
            for base in block_starts
        ]
        return np.concatenate([np.empty(0, "<u4"), *parts])

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield each document's id, starting token offset and token ids."""
        start = 0
        for doc_id, has_id, count in struct.iter_unpack(
            "<3q", self._frame(len(self._index) - 2)
        ):
            yield doc_id if has_id else None, start, self.read(start, count)
            start += count

    def _block(self, block_index: int) -> np.ndarray:
        if self._latest[0] != block_index:
            n_planes = self.layout.planes
            block_size = self.layout.block_ids
            frames = b"".join(
                map(
                    self._frame,
                    range(block_index * n_planes, (block_index + 1) * n_planes),
                )
            )
            planes = np.frombuffer(frames, np.uint8).reshape(n_planes, -1)
            count = min(block_size, self.n_tokens - block_index * block_size)
            self._latest = block_index, self.layout.from_planes(planes, count)
        return self._latest[1]

    def _frame(self, frame_index: int) -> bytes:
        start, end = self._index[frame_index : frame_index + 2]
        return self._decompress(self._stream.read_at(end - start, start))
