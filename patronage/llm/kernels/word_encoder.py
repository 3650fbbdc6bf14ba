"""Encodes texts with the tokenizers library, caching per word when that cannot change the ids."""

import json
import re
import string
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from patronage.llm.kernels.arrays import lengths_to_offsets

# The normalizers and pre-tokenizers of a lowercasing BPE with end-of-word markers. They process
# each whitespace-delimited word independently, and split it into pieces with this pattern.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Characters that those steps map independently, and the equivalent pattern for words made of them.
# The dotted capital I is excluded because it lowercases to a letter plus a combining mark.
LETTERS = "".join(
    letter for letter in map(chr, range(0x180)) if letter.lower().isalpha()
)
PLAIN_CHARS = LETTERS + string.digits + string.punctuation
PLAIN_WORD = re.compile(f"[{re.escape(PLAIN_CHARS)}]+")
PLAIN_PIECE = re.compile(
    f"[{LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\\s0-9{LETTERS}]+"
)

# 1 for ASCII letters and 3 for ASCII digits and punctuation, so a diff of 2 marks a piece boundary.
BYTE_CLASSES = bytes(
    1 if bytes([n]).isalpha() else 3 * (32 < n < 127) for n in range(256)
)
# UTF-8 lead bytes of the combining marks, which compose differently with uppercase letters.
COMBINING_MARK_PREFIXES = (b"\xcc", b"\xcd")

REMEMBERED_BYTES = 48 << 20


class Encoder:
    """Produces the same token ids as the library, without special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode() for token in added_tokens]
        self._is_wordwise = _is_wordwise(json.loads(definition))
        if self._is_wordwise:
            pieces = (
                tokenizer.pre_tokenizer.pre_tokenize_str(char)[0][0]
                for char in PLAIN_CHARS
            )
            self._spelling = dict(zip(map(ord, PLAIN_CHARS), pieces, strict=True))
            self._tokenize = tokenizer.model.tokenize
            self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each full UTF-8 text, packed as unsigned 32-bit integers."""
        if not self._is_wordwise:
            return list(map(self._by_library, texts))
        words = pc.ascii_split_whitespace(self._with_fewer_forms(texts))
        encoded = words.flatten().view(pa.binary()).dictionary_encode()
        ids = self._look_up(encoded.dictionary).take(encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def _with_fewer_forms(self, texts: Sequence[bytes]) -> pa.StringArray:
        """Lowercase the texts and split off punctuation wherever that preserves the token ids."""
        contents, byte_classes = [], []
        for text in texts:
            keep_verbatim = any(
                map(text.__contains__, (*COMBINING_MARK_PREFIXES, *self._added))
            )
            contents.append(text if keep_verbatim else text.lower())
            byte_classes.append(
                bytes(len(text)) if keep_verbatim else text.translate(BYTE_CLASSES)
            )
        content, byte_classes = (
            np.frombuffer(b"".join(parts), np.uint8)
            for parts in (contents, byte_classes)
        )
        boundaries = np.flatnonzero(np.diff(byte_classes) == 2) + 1
        offsets = lengths_to_offsets(list(map(len, texts)))
        offsets = (offsets + np.searchsorted(boundaries, offsets)).astype(np.int32)
        buffers = map(pa.py_buffer, (offsets, np.insert(content, boundaries, ord(" "))))
        return pa.StringArray.from_buffers(len(texts), *buffers)

    def _look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of distinct words, encoding only the cache misses."""
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        indices = np.full(len(words) + 1, -1)
        indices[pc.index_in(self._words, words).fill_null(-1).to_numpy()] = np.arange(
            len(self._ids)
        )
        misses = np.flatnonzero(indices[:-1] < 0)
        indices[misses], words = len(self._ids) + np.arange(len(misses)), words.take(
            misses
        )
        ids = pa.array(
            map(self._by_word, words.to_numpy(zero_copy_only=False)), pa.binary()
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, ids])
        return self._ids.take(indices[:-1])

    def _by_word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if word.isalpha() and word.islower():
            return self._by_model(text)
        if not PLAIN_WORD.fullmatch(text) or any(map(word.__contains__, self._added)):
            return self._by_library(word)
        pieces = PLAIN_PIECE.findall(text.lower())
        return b"".join(
            [self._by_model(piece.translate(self._spelling)) for piece in pieces]
        )

    def _by_model(self, piece: str) -> bytes:
        return array("I", [token.id for token in self._tokenize(piece)]).tobytes()

    def _by_library(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()


def _is_wordwise(definition: dict) -> bool:
    """Return whether the tokenizer uses the steps above and all added tokens are verbatim tags."""
    added_tokens = definition["added_tokens"]
    return (
        (definition["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers") == WORD_SPLITTERS
        and all(
            re.fullmatch(r"<\S+", token["content"]) and not token["normalized"]
            for token in added_tokens
        )
    )
