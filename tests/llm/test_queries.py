"""Queries match their reference SQL and do not require the package on executors."""

import hashlib
import importlib
import pkgutil
import subprocess
import sys
import zlib

import numpy as np
import pytest
from pyspark import cloudpickle
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from patronage.llm import kernels, queries
from patronage.runtime import create_local_df
from tests.comparison import assert_same_rows, run_named_sql
from tests.llm.corpora import as_multiset, edge_case_texts, tokenizer_file, write_corpus


@pytest.mark.parametrize(
    "name",
    ["benchmark_overlap", "near_copy_groups", "archived_pages", "importance_sample"],
)
def test_query_matches_reference_sql(spark, medium, name):
    assert_same_rows(getattr(queries, name)(spark, medium), run_named_sql(medium, name))


def test_token_id_checksums_match_tokenizers_library(spark, small):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.ID_TOKENIZER))
    expected = []
    start = 0
    for row in sorted(spark.read.parquet(f"{small}/documents.parquet").collect()):
        ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert as_multiset(queries.stored_token_ids(spark, small)) == as_multiset(expected)


def test_token_counts_match_sentencepiece(spark, tmp_path):
    model = SentencePieceProcessor(model_file=tokenizer_file(queries.COUNT_TOKENIZER))
    rows = [
        *edge_case_texts(),
        (1, " ".join(["the"] * 4096)),
        (2, " ".join(["the"] * 4097)),
    ]
    counts = [
        (n, len((text or "").encode()), len(model.encode(text or "")))
        for n, text in rows
    ]
    actual = queries.document_token_counts(spark, write_corpus(spark, tmp_path, rows))
    assert as_multiset(actual) == as_multiset((*row, row[2] > 4096) for row in counts)


def test_revisit_records_refer_to_first_page_with_same_payload(spark, tmp_path):
    pages = [html for _, html in edge_case_texts()] + ["x" * 99, "x" * 100] * 2
    rows = [
        (n, f"http://example.org/{n % 3}" if n % 4 else None, h)
        for n, h in enumerate(pages)
    ]
    pages_df = create_local_df(spark, rows, "page_id long, url string, html string")
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    payloads = [(html or "").encode() for html in pages]
    expected = []
    for n, payload in enumerate(payloads):
        first_id = payloads.index(payload) if len(payload) >= 100 else n
        record_fields = ("response", None) if first_id == n else ("revisit", first_id)
        expected.append(
            (n, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    assert as_multiset(queries.archived_pages(spark, str(tmp_path))) == as_multiset(
        expected
    )


def test_kernels_unpickle_without_package_installed(tmp_path):
    names = (
        info.name
        for info in pkgutil.iter_modules(kernels.__path__, f"{kernels.__name__}.")
    )
    members = [
        member
        for module in map(importlib.import_module, names)
        for member in vars(module).values()
        if getattr(member, "__module__", None) == module.__name__
    ]
    script = "import pickle, sys; sys.modules['patronage'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(members),
        cwd=tmp_path,
        check=True,
    )
