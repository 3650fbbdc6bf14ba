"""Each pipeline stage is applied to the previous stage's output. The corpus is synthetic."""

import pytest

import corpus_pipeline
from patronage.llm.runs import StagedRun
from patronage.llm.token_files import read_token_files
from patronage.sources.output import Output
from tests.llm.corpora import (
    as_multiset,
    replace_words,
    edge_case_texts,
    random_text,
    tokenizer_file,
    write_corpus,
)
from tests.outages import outage_before_writing

CLEAN_DOCS = [(n, random_text(n, 80), "en", f"src{n % 20}") for n in range(120)]
TOXIC_DOCS = [
    (n, random_text(n, 80).replace(" ", " snarfhog ", 4), "en", "src0")
    for n in range(200, 240)
]
DUPLICATE_DOCS = [
    (300 + n, replace_words(random_text(n, 80), n, n % 2), "de", "src1")
    for n in range(6)
]
CONTAMINATED_DOCS = [
    (400, f"{random_text(400, 70)} {random_text(500, 12)}", "en", "src2")
]


@pytest.fixture(autouse=True)
def needs_tokenizer():
    tokenizer_file("word_bpe_49k.json")


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rows = (
        CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + edge_case_texts()
    )
    labels = [(row[0], 0) for row in CLEAN_DOCS[:90]] + [
        (row[0], 1) for row in TOXIC_DOCS[:30]
    ]
    source = write_corpus(
        spark, tmp_path / "in", rows, labels, [(1, random_text(500, 30))]
    )
    result = corpus_pipeline.run(spark, source, str(tmp_path / "out"))

    paths = [
        "in/documents.parquet",
        *(f"out/{name}" for name, _ in corpus_pipeline.STAGES[:-1]),
    ]
    tables = [spark.read.parquet(str(tmp_path / path)) for path in paths]
    assert all(table.dtypes == tables[0].dtypes for table in tables)
    raw, non_toxic, deduped, decontaminated, mixed = (
        as_multiset(table.select("doc_id")) for table in tables
    )
    assert raw - non_toxic == as_multiset(row[:1] for row in TOXIC_DOCS)
    assert non_toxic - deduped == as_multiset(
        row[:1] for row in [*DUPLICATE_DOCS, (905,), (None,)]
    )
    assert deduped - decontaminated == as_multiset([(400,)])
    assert set(mixed) <= set(decontaminated) and max(mixed.values()) > 1
    tokens_df = read_token_files(spark, str(tmp_path / "out" / "tokens"))
    assert (
        as_multiset(result.select("doc_id"))
        == as_multiset(tokens_df.select("doc_id"))
        == mixed
    )


def test_resume_reruns_only_the_failed_stage(spark, tmp_path):
    source = write_corpus(
        spark, tmp_path / "in", CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    expected = as_multiset(corpus_pipeline.run(spark, source))
    output = str(tmp_path / "out")
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    for name in stage_names:
        with outage_before_writing(f"_finished/{name}"):
            corpus_pipeline.run(spark, source, output)
    assert corpus_pipeline.get_token_dir(spark, output) is None
    for _ in range(2):
        assert as_multiset(corpus_pipeline.run(spark, source, output)) == expected
    written = {path.name for path in (tmp_path / "out").glob("[a-z]*")}
    assert written == {
        name + suffix for name in (*stage_names, "tokens") for suffix in ("", "-2")
    }
    tokens_df = read_token_files(spark, corpus_pipeline.get_token_dir(spark, output))
    assert (
        as_multiset(tokens_df.selectExpr("doc_id", "start", "n_tokens", "crc32(ids)"))
        == expected
    )


def test_reruns_from_first_stage_with_changed_input_or_output(spark, tmp_path):
    def run_stages(fingerprint: str) -> str:
        staged_run = StagedRun(Output(spark, str(tmp_path)), fingerprint)
        executed = []
        for name in "abc":
            staged_run.stage(name, lambda: executed.append(name) or spark.range(1))
        return "".join(executed)

    assert [run_stages(fingerprint) for fingerprint in ("first", "first")] == [
        "abc",
        "",
    ]
    spark.range(5).write.parquet(f"{tmp_path}/b", mode="append")
    assert [run_stages(fingerprint) for fingerprint in ("first", "second")] == [
        "bc",
        "abc",
    ]


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
