"""The CLI passes options to jobs and reports failures with an error message and exit code."""

import pytest

from patronage.catalog import COMMANDS
from patronage.cli import build_parser, main
from patronage.plans.valuation import model_clv
from patronage.settings import Models, Settings, ValuationTerms
from patronage.sources.model_files import save_models
from patronage.sources.readers import read_invoice_lines
from tests.comparison import assert_same_rows


def test_help_lists_every_command():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in COMMANDS)


def test_query_applies_terms_models_and_column_mapping_and_writes_result(
    spark, awkward, tmp_path
):
    models = Models.of(0.5, 30.0, 1.0, 3.0, 2.0, 3.0, 100.0)
    save_models(spark, f"{tmp_path}/models.json", models)
    renamed_df = read_invoice_lines(spark, awkward).withColumnRenamed(
        "customer_id", "buyer"
    )
    renamed_df.write.parquet(f"{tmp_path}/sales")
    arguments = (
        f"model_clv --input {tmp_path}/sales --format parquet --map customer_id buyer "
        f"--margin 0.2 --horizon-years 1 --models {tmp_path}/models.json --output {tmp_path}"
    )
    assert main(arguments.split()) == 0
    expected = model_clv(
        spark, awkward, Settings(terms=ValuationTerms(0.2, 0.1, 1), models=models)
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/model_clv"), expected)


def test_job_logs_metrics_and_writes_output(spark, awkward, tmp_path, caplog):
    assert main(["simple_clv_job", "--input", awkward, "--output", str(tmp_path)]) == 0
    assert all(
        name in caplog.text
        for name in ("raw_lines", "one_time_buyers", "portfolio_clv")
    )
    assert (tmp_path / "customer_summary.csv" / "_SUCCESS").exists()


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("--input {folder}/nowhere", "has no table invoice_lines"),
        (
            "--input {folder}/prices.csv",
            "missing or unmapped: quantity, invoice_date, customer_id",
        ),
        ("--input {folder}/prices.csv --margin 0", "margin above 0"),
        ("--input {folder}/prices.csv --train-fraction 2", "training fraction"),
        ("--input {folder}/prices.csv --split-at 2024-06-01T00:00Z", "no time zone"),
    ],
)
def test_failure_reports_error_and_writes_no_output(
    spark, tmp_path, capsys, arguments, message
):
    (tmp_path / "prices.csv").write_text("invoice_no,unit_price\n1,2\n")
    command = f"full_valuation_run --output {tmp_path}/out {arguments.format(folder=tmp_path)}"
    assert main(command.split()) == 1
    assert message in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
