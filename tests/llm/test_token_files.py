"""Token files round-trip the IDs from the tokenizers library, sequentially and by random access."""

import functools
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patronage.llm.kernels import word_encoder
from patronage.llm.kernels.planes import TokenLayout, TokenFile, write_tokens
from patronage.llm.kernels.word_encoder import LETTERS, Encoder
from patronage.llm.token_files import read_manifest, read_token_files, write_token_files
from tests.llm.corpora import (
    documents,
    sort_in_corpus_order,
    edge_case_texts,
    random_text,
    tokenizer_file,
)

PARTS = [*LETTERS, *".,;:!?'  \ń <|1Σ", "'s", "the", "<|endoftext|>"]


@functools.cache
def encoders(name: str) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(PARTS)
        | st.sampled_from(PARTS[-19:])
        | st.characters(codec="utf-8")
    )
)
def test_word_caching_does_not_change_token_ids(parts):
    encoder, tokenizer = encoders("word_bpe_49k.json")
    texts = ["".join(parts), "", " ".join(parts), LETTERS, *parts[:5]]
    for text, ids in zip(
        texts, encoder.encode([text.encode() for text in texts]), strict=True
    ):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, np.uint32).tolist() == expected


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    encoder, _ = encoders("word_bpe_49k.json")
    texts = [random_text(seed, 200).encode() for seed in range(4)]
    expected = encoder.encode(texts)
    monkeypatch.setattr(word_encoder, "REMEMBERED_BYTES", 0)
    assert [encoder.encode([text])[0] for text in texts] == expected


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=40), max_size=6),
    st.builds(
        TokenLayout,
        st.sampled_from([2, 4]),
        st.sampled_from([1, 8]),
        st.integers(1, 30),
    ),
    st.integers(0, 100),
    st.integers(0, 100),
)
def test_reads_any_range_from_bit_and_byte_planes(sequences, layout, start, count):
    sequences = [
        [token_id % 256**layout.id_bytes for token_id in ids] for ids in sequences
    ]
    stream = pa.BufferOutputStream()
    sizes = write_tokens(
        stream, [(n, np.array(ids, "u4")) for n, ids in enumerate(sequences)], layout
    )
    content = stream.getvalue()
    all_ids = sum(sequences, [])
    file = TokenFile(pa.BufferReader(content))
    assert sizes == (len(sequences), len(all_ids), content.size)
    assert [ids.tolist() for _, _, ids in file.documents()] == sequences
    assert file.read(start, count).tolist() == all_ids[start : start + count]


def test_planes_hold_the_same_byte_or_bit_of_every_id():
    ids = np.array([0x0102, 0x0304, 0x0001])
    assert TokenLayout(2, 8, 3).to_planes(ids).tolist() == [[2, 4, 1], [1, 3, 0]]
    assert TokenLayout(2, 1, 3).to_planes(ids)[:3].tolist() == [
        [0b00100000],
        [0b10000000],
        [0b01000000],
    ]


@pytest.mark.parametrize(
    ("name", "end_id", "plane_bits"),
    [("word_bpe_49k.json", 2, 8), ("byte_bpe_50k.json", 70_000, 1)],
)
def test_round_trip_in_doc_id_order(spark, tmp_path, name, end_id, plane_bits):
    rows = [
        *((n * 37 % 101, random_text(n, n)) for n in range(100)),
        *edge_case_texts(),
    ]
    output_dir = write_token_files(
        documents(spark, rows),
        tokenizer_file(name),
        end_id,
        str(tmp_path),
        plane_bits,
        4096,
    )
    expected, start = [], 0
    for doc_id, text in sort_in_corpus_order(rows):
        ids = [
            *encoders(name)[1].encode(text.decode(), add_special_tokens=False).ids,
            end_id,
        ]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert (
        sorted(read_token_files(spark, output_dir).collect(), key=lambda row: row.start)
        == expected
    )
    files = read_manifest(spark, output_dir).collect()
    uncompressed_bytes = start * (2 if end_id < 2**16 else 4)
    assert (
        len(files) > 1
        and sum(file.n_bytes for file in files) < 0.75 * uncompressed_bytes
    )


def test_empty_table(spark):
    output_dir = write_token_files(
        documents(spark, []), tokenizer_file("word_bpe_49k.json"), 2
    )
    assert read_token_files(spark, output_dir).collect() == []


def test_rejects_truncated_file():
    stream = pa.BufferOutputStream()
    write_tokens(stream, [(1, np.arange(99))], TokenLayout(2, 8, 16))
    with pytest.raises(ValueError, match="cut short"):
        TokenFile(pa.BufferReader(stream.getvalue()[:-1]))
