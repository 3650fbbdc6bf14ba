"""End-to-end tests for the valuation pipeline: results, side outputs and resuming after failure."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from patronage.errors import InputError
from patronage.jobs import stages
from patronage.jobs.full_run import full_valuation_run, resume_valuation_run
from patronage.jobs.progress import ValuationRun
from patronage.jobs.single_stage import (
    probabilistic_clv_job,
    publish_report_tables,
    segment_customers_job,
)
from patronage.plans.marketing import campaign_list
from patronage.settings import DEFAULTS, Settings, ValuationTerms
from patronage.sources.model_files import load_models
from patronage.sources.output import Output
from tests import by_hand
from tests.comparison import assert_same_rows, run_named_sql
from tests.outages import outage_before_writing
from tests.shop import line, write_table

MODEL_INDEPENDENT_COLUMNS = [
    "customer_id",
    "simple_clv_npv",
    "simple_segment",
    "frequency",
    "t_days",
    "monetary",
]


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> Output:
    return Output(spark, str(tmp_path_factory.mktemp("run")))


@pytest.fixture(scope="module")
def predictions(spark, awkward, finished):
    return full_valuation_run(spark, awkward, output=finished.folder)


@pytest.fixture(scope="module")
def models(spark, finished, predictions):
    return load_models(spark, finished.path(stages.MODELS_FILE))


def test_predictions_are_consistent_with_fitted_models(awkward, predictions, models):
    expected = run_named_sql(awkward, "segment_customers_job").select(
        MODEL_INDEPENDENT_COLUMNS
    )
    assert_same_rows(predictions.select(*MODEL_INDEPENDENT_COLUMNS), expected)
    pdf = predictions.toPandas()
    for objective, model in zip(
        (by_hand.purchase_objective, by_hand.spend_objective), models
    ):
        assert (
            objective(pdf)(model) <= by_hand.find_minimum(objective(pdf), model) + 1e-8
        )
    expected_clv = [
        by_hand.model_value(models, customer) for customer in pdf.itertuples()
    ]
    assert pdf.bgnbd_clv.tolist() == pytest.approx(expected_clv, rel=1e-8)
    assert pdf.strategic_segment.tolist() == by_hand.segments(pdf)


def test_saved_models_reproduce_predictions_and_reports(
    spark, awkward, finished, predictions, models, tmp_path
):
    settings = Settings(models=models)
    rerun_output = Output(spark, str(tmp_path))
    assert_same_rows(segment_customers_job(spark, awkward, settings), predictions)
    publish_report_tables(spark, awkward, output=rerun_output.folder)
    reports = publish_report_tables(
        spark, awkward, settings, rerun_output.folder
    ).collect()
    assert len(reports) == 11
    for name in (f"reports/{report.report_name}" for report in reports):
        assert_same_rows(rerun_output.read_table(name), finished.read_table(name))


def test_run_writes_summary_files(finished, predictions):
    out_dir = Path(finished.folder)
    total_clv = predictions.agg(F.sum("bgnbd_clv")).first()[0]
    summary = (out_dir / "executive_summary.txt").read_text()
    assert all(
        text in summary for text in ("Rising Stars", "Call.", f"{total_clv:,.4f}")
    )
    assert all(
        text in (out_dir / "fitted_models.txt").read_text()
        for text in ("alpha", "rmse")
    )
    header = (
        next((out_dir / stages.SUMMARY_FILE).glob("*.csv"))
        .read_text()
        .partition("\n")[0]
    )
    assert header.endswith("monetary,actual_future_purchases")


def test_probabilistic_clv_job_matches_full_run(spark, awkward, predictions):
    scored_df = probabilistic_clv_job(spark, awkward)
    shared_cols = [name for name in scored_df.columns if name in predictions.columns]
    assert_same_rows(
        scored_df.select(*shared_cols), predictions.select(*shared_cols), tolerance=1e-6
    )
    pdf = scored_df.toPandas()
    assert pdf.clv_segment.tolist() == by_hand.assign_tiers(pdf.bgnbd_clv)


def test_resumed_run_fits_once_and_matches_uninterrupted_run(
    spark, awkward, finished, predictions, monkeypatch
):
    calls, fit_models = [], stages.fit_models
    monkeypatch.setattr(
        stages, "fit_models", lambda *args: calls.append(1) or fit_models(*args)
    )
    scorecard = resume_valuation_run(spark, awkward)
    assert len(calls) == 1
    assert_same_rows(
        scorecard, finished.read_table("reports/segment_scorecard"), tolerance=1e-6
    )
    assert ValuationRun(awkward, DEFAULTS, finished).advance() == ()


def test_reuses_only_completed_stages_with_unchanged_input_and_settings(
    spark, awkward, tmp_path
):
    source = shutil.copytree(awkward, tmp_path / "in")
    output = Output(spark, str(tmp_path / "out"))

    def run_stages(settings: Settings = DEFAULTS) -> list[str]:
        return list(ValuationRun(str(source), settings, output).advance("simple_value"))

    with outage_before_writing("simple_value.txt"):
        run_stages()
    assert run_stages() == ["simple_value"]

    with outage_before_writing("preparation.txt"):
        run_stages(Settings(terms=ValuationTerms(margin=0.1), train_fraction=0.5))
    assert run_stages() == ["preparation", "simple_value"]

    write_table(source, "invoice_lines", [line("9", "late", 3)], part=1)
    assert run_stages() == ["preparation", "simple_value"]


def test_overwritten_or_missing_outputs_are_recomputed(
    spark, awkward, uniform, finished, predictions
):
    expected = predictions.toArrow()
    segment_customers_job(spark, uniform, output=finished.folder)
    assert_same_rows(
        full_valuation_run(spark, awkward, output=finished.folder), expected
    )
    Path(finished.path("executive_summary.txt")).unlink()
    assert ValuationRun(awkward, DEFAULTS, finished).advance("segments") == (
        "segments",
    )


def test_input_directory_requires_playbook_unless_standard_playbook_is_enabled(
    spark, tmp_path
):
    write_table(tmp_path, "invoice_lines", [line("1", "ann", 0), line("2", "ann", 8)])
    with pytest.raises(InputError, match="has no table segment_playbook"):
        full_valuation_run(spark, str(tmp_path))
    from_dir_df = campaign_list(spark, str(tmp_path), Settings(standard_playbook=True))
    from_table_df = campaign_list(spark, f"{tmp_path}/invoice_lines.parquet")
    assert (
        from_dir_df.first().next_action == from_table_df.first().next_action == "retain"
    )
