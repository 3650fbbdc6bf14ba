"""Turns a table of raw documents into token files for training.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage is checkpointed to Parquet and read back by the next, so losing an executor recomputes
at most part of one stage, and an interrupted run resumes from its unfinished stage.
"""

import argparse
import functools

from pyspark.sql import DataFrame, SparkSession

from patronage.llm import queries
from patronage.llm.corpus import corpus_session, use_small_batches
from patronage.llm.decontamination import (
    DEFAULT_CONTAMINATION_CONFIG,
    drop_contaminated,
)
from patronage.llm.jaccard_join import DEFAULT_SIMILARITY, drop_near_duplicates
from patronage.llm.runs import StagedRun, get_completed_output_path
from patronage.llm.toxicity import DEFAULT_SAMPLE_CONFIG, drop_toxic
from patronage.sources.fingerprint import files_fingerprint
from patronage.sources.output import Output
from patronage.sources.readers import locate_table, read_raw_table

INPUTS = ("documents", "labels", "benchmark")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Each row is scored on its full text, so duplicate rows get the same result. Null text is scored
    as empty text, and a score of exactly 0.5 counts as toxic. Other columns are preserved, null or
    not, and empty input returns an empty DataFrame.
    """
    use_small_batches(spark)
    return drop_toxic(docs, queries.train_toxicity_model(spark, docs, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, comparing full texts.

    The smallest id is kept, with nulls last and ties broken by text hash. Duplicate rows are kept
    once. Null and blank texts never count as duplicates. Other columns are preserved, and empty
    input returns an empty DataFrame.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote the benchmark in ``sf_dir`` anywhere in their text.

    Rows are checked independently, including duplicates, and null or empty texts are kept. Other
    columns are preserved, and empty input returns an empty DataFrame.
    """
    return drop_contaminated(docs, read_raw_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to the target weights, measured in exported tokens.

    Upsampled documents keep their id and all columns, and no document is truncated. Null or empty
    text counts as one end-of-document token, and a null language or source as an empty string. Rows
    with the same id and text are sampled together. Empty input returns an empty DataFrame.
    """
    return queries.build_token_id_mixture(docs).documents(epoch_column=None)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files and return each document's location in them.

    Every row is written in full, ordered by id with nulls last and ties broken by text hash. Null
    or empty text produces only the end-of-document token. Other columns are ignored, and empty
    input writes no files.
    """
    return queries.export_token_ids(docs, output=output)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Writes one table per stage and the token directory (see ``get_token_dir``) to ``output``, which
    defaults to a new subdirectory of the shared directory. A rerun with the same output skips
    completed stages unless the input files or settings have changed or a stage's output is missing.
    """
    use_small_batches(spark)
    input_paths = [locate_table(spark, sf_dir, name)[0] for name in INPUTS]
    settings = (
        DEFAULT_SAMPLE_CONFIG,
        DEFAULT_SIMILARITY,
        DEFAULT_CONTAMINATION_CONFIG,
        queries.TRAINING_MIX,
    )
    fingerprint = files_fingerprint(
        spark, input_paths, (*settings, queries.compute_id_tokenizer_digest())
    )
    staged_run = StagedRun(
        Output(spark, output).reserved_for("corpus_pipeline"), fingerprint
    )

    def run_stage(stage, docs: DataFrame) -> DataFrame:
        stage_kwargs = (
            {"output": staged_run.new_folder("tokens")} if stage is write_tokens else {}
        )
        return stage(spark, docs, sf_dir, **stage_kwargs)

    docs = read_raw_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged_run.stage(name, functools.partial(run_stage, stage, docs))
    return docs


def get_token_dir(spark: SparkSession, output: str) -> str | None:
    """Return a completed run's token directory: ``tokens``, numbered if the stage was retried."""
    return get_completed_output_path(Output(spark, output), STAGES[-1][0], "tokens")


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("source", help="a folder with documents, labels and benchmark")
    parser.add_argument(
        "output", help="a folder for the results, or that of a stopped run"
    )
    args = parser.parse_args()
    spark = corpus_session("corpus pipeline").getOrCreate()
    doc_count = run(spark, args.source, args.output).count()
    print(f"{doc_count:,} documents in {get_token_dir(spark, args.output)}")


if __name__ == "__main__":
    main()
