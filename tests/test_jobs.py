"""Tests for batch job outputs, failure recovery and idempotent reruns."""

import json
import logging
import shutil
from datetime import date

import pytest

from patronage.errors import FitError, InputError
from patronage.fitting import estimation
from patronage.jobs.intake import cleaning_audit, ingest_invoice_export, temporal_split
from patronage.jobs.ledger import CustomerLedger
from patronage.jobs.refit import refit_with_feed
from patronage.jobs.requests import check_model_inputs, score_requests_job
from patronage.jobs.single_stage import prepare_customer_data
from patronage.jobs.upkeep import (
    monthly_customer_snapshots,
    refresh_clv_predictions,
    upsert_customer_summary,
)
from patronage.plans.base import CustomerBase
from patronage.settings import Settings, ValuationTerms
from patronage.sources.batch_table import BatchTable
from patronage.sources.output import Output
from tests import by_hand
from tests.comparison import assert_same_rows, run_named_sql
from tests.outages import outage_before_writing
from tests.shop import EXPORT_TEXTS, START, make_edge_case_shop, line, write_table
from tests.work import measured


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def source(awkward, tmp_path):
    """Return a copy of the edge-case dataset that a test can modify."""
    return shutil.copytree(awkward, tmp_path / "in")


def test_prepare_customer_data_overwrites_previous_output(
    spark, small, awkward, output
):
    prepare_customer_data(spark, small, output=output)
    summary = prepare_customer_data(spark, awkward, output=output)
    assert_same_rows(summary, run_named_sql(awkward, "prepare_customer_data"))


def test_ingest_loads_records_once_and_quarantines_malformed_text(
    spark, source, output
):
    ingest_invoice_export(spark, str(source), output)
    write_table(source, "invoice_export", [(100, "later.csv", EXPORT_TEXTS[3])], part=1)
    records = ingest_invoice_export(spark, str(source), output)
    assert_same_rows(records, run_named_sql(source, "ingest_invoice_export"))
    quarantine_df = BatchTable.open(Output(spark, output), "quarantine").rows()
    assert {row.raw_text for row in quarantine_df.collect()} == set(EXPORT_TEXTS[8:])


def test_audit_quarantines_every_unusable_line(spark, awkward, output):
    audit = cleaning_audit(spark, awkward, output=output).where("outcome <> 'usable'")
    quarantined = (
        spark.read.parquet(f"{output}/quarantined_lines").groupBy("outcome").count()
    )
    assert sorted(quarantined.collect()) == sorted(
        audit.select("outcome", "line_count").collect()
    )


def test_temporal_split_partitions_output_by_period(spark, awkward, output):
    temporal_split(spark, awkward, Settings(train_fraction=0.5), output)
    train, holdout = (
        spark.read.parquet(f"{output}/split_lines/period_name={name}")
        .toPandas()
        .invoice_date
        for name in ("train", "holdout")
    )
    assert train.max().isoformat() <= "2024-03-01T00:00:00" < holdout.min().isoformat()


def test_invalid_requests_are_quarantined(spark, awkward, output, caplog):
    check_model_inputs(spark, awkward, output)
    checked = run_named_sql(awkward, "checked_requests").to_pylist()
    invalid_rows = spark.read.parquet(f"{output}/offending_requests").collect()
    assert sorted(
        (row.request_id, sorted(row.broken_rules)) for row in invalid_rows
    ) == sorted(
        (row["request_id"], sorted(row["broken_rules"]))
        for row in checked
        if row["broken_rules"]
    )
    with caplog.at_level(logging.WARNING):
        rejected_df = score_requests_job(spark, awkward, output=output).where(
            "status <> 'ok'"
        )
    quarantine_df = spark.read.parquet(f"{output}/rejected")
    assert_same_rows(
        *(df.select("request_id", "status") for df in (quarantine_df, rejected_df))
    )
    assert "2 models have q at most 1" in caplog.text
    models_without_mean = spark.read.parquet(f"{output}/models_without_mean").collect()
    assert sorted(model.model_id for model in models_without_mean) == [2, 3]


def test_snapshot_rebuild_overwrites_only_target_month(spark, awkward, output):
    before = monthly_customer_snapshots(spark, awkward, output=output).toPandas()
    double_margin = Settings(terms=ValuationTerms(margin=0.8))
    after = monthly_customer_snapshots(
        spark, awkward, double_margin, output, month=date(2024, 3, 15)
    )
    before.loc[before.snapshot_date == date(2024, 3, 1), "simple_clv_npv"] *= 2
    assert_same_rows(after, spark.createDataFrame(before, after.schema))


def test_upsert_recovers_and_is_idempotent_without_history(
    spark, awkward, source, output
):
    initial_summary = upsert_customer_summary(
        spark, str(source), output=output, through_batch=1
    )
    assert {row.last_batch_no for row in initial_summary.collect()} == {None, 1}
    source = shutil.copytree(
        source, f"{source}-later", ignore=lambda *_: ["invoice_lines.parquet"]
    )
    with outage_before_writing("customers/_commit", skip=1):
        upsert_customer_summary(spark, str(source), output=output)
    for _ in range(2):
        summary = upsert_customer_summary(spark, str(source), output=output)
        assert_same_rows(summary, run_named_sql(awkward, "upsert_customer_summary"))


def test_upsert_requires_history_for_initial_load(spark, tmp_path):
    write_table(tmp_path, "invoice_feed", [])
    with pytest.raises(InputError, match="invoice_lines"):
        upsert_customer_summary(spark, str(tmp_path))


def test_upsert_matches_full_rebuild_after_correction_and_failure(
    spark, source, output
):
    upsert_customer_summary(spark, str(source), output=output)
    write_table(source, "invoice_lines", make_edge_case_shop()["invoice_lines"][::2])
    with outage_before_writing("customers/_commit"):
        upsert_customer_summary(spark, str(source), output=output)
    summary = upsert_customer_summary(spark, str(source), output=output)
    assert_same_rows(summary, run_named_sql(source, "upsert_customer_summary"))


def test_late_arriving_file_for_merged_batch_adds_only_new_lines(spark, source, output):
    upsert_customer_summary(spark, str(source), output=output)
    sales = [line("77", "100", 130), line("78", "newest", 131), line(None, "100", 170)]
    metadata = {"batch_no": 1, "posted_at": START}
    late_rows = [
        sale | metadata | {"line_id": 5000 + i} for i, sale in enumerate(sales)
    ]
    write_table(
        source,
        "invoice_feed",
        late_rows + make_edge_case_shop()["invoice_feed"][:40],
        part=1,
    )
    summary = upsert_customer_summary(spark, str(source), output=output)
    assert_same_rows(summary, run_named_sql(source, "upsert_customer_summary"))


def test_small_batch_merge_cost_is_independent_of_history_size(spark, tmp_path):
    def make_customer_base(count: int):
        keys = "string(id) AS customer_id", "string(id) AS invoice_no"
        values = (
            "TIMESTAMP_NTZ '2024-01-01' AS invoice_date",
            "1D AS quantity",
            "2D AS unit_price",
        )
        return CustomerBase(spark.range(count).selectExpr(*keys, *values, "0 AS batch"))

    costs = []
    for history_size in (200_000, 1_000_000):
        ledger = CustomerLedger(
            Output(spark, f"{tmp_path}/{history_size}"),
            make_customer_base(history_size),
        )
        with measured(spark) as metrics:
            ledger.merge(make_customer_base(2).clean, [0])
        assert [row.revenue for row in ledger.last_changed().collect()] == [4.0, 4.0]
        costs.append(metrics)
    assert all(
        metrics.rows_read < 150_000 and metrics.rows_shuffled < 100 for metrics in costs
    ), costs


def test_refresh_recovers_from_failure_and_is_idempotent(spark, awkward, output):
    with outage_before_writing("_commit", skip=1):
        refresh_clv_predictions(spark, awkward, output=output)
    stored_df = BatchTable.open(Output(spark, output), "predictions").current()
    previous = run_named_sql(awkward, "refresh_clv_predictions").select(
        ["customer_id", "previous_clv"]
    )
    assert_same_rows(
        stored_df.selectExpr("customer_id", "bgnbd_clv previous_clv"),
        previous.drop_null(),
    )
    for _ in range(2):
        predictions = refresh_clv_predictions(spark, awkward, output=output)
        assert_same_rows(predictions, run_named_sql(awkward, "refresh_clv_predictions"))


def test_refresh_matches_full_rebuild_after_settings_or_history_change(
    spark, source, output
):
    refresh_clv_predictions(
        spark, str(source), Settings(terms=ValuationTerms(margin=0.8)), output
    )
    history = make_edge_case_shop()["invoice_lines"]
    corrected = [row for row in history if row["customer_id"] != "103"] + [
        line("5", "found", 9)
    ]
    for lines in (history, corrected):
        write_table(source, "invoice_lines", lines)
        refreshed = refresh_clv_predictions(spark, str(source), output=output)
        assert_same_rows(refreshed, run_named_sql(source, "refresh_clv_predictions"))


def test_refit_keeps_active_models_until_convergence_and_resumes(
    spark, small, tmp_path, output, monkeypatch
):
    def read_active_models() -> dict:
        return json.loads((tmp_path / "out" / "models.json").read_text())

    source = tmp_path / "in"
    write_table(source, "invoice_feed", [])
    shutil.copy(f"{small}/invoice_lines.parquet", source)
    refit_with_feed(spark, str(source), output=output)
    previous_models = read_active_models()

    shutil.copy(f"{small}/invoice_feed.parquet", source / "invoice_feed.parquet")
    with monkeypatch.context() as patch, pytest.raises(FitError):
        patch.setattr(estimation, "MAX_PASSES", 2)
        refit_with_feed(spark, str(source), output=output)
    assert read_active_models() == previous_models

    def fit_with_warm_start_check(
        self, starts, on_step, original_fit=estimation.BatchEstimator.fit
    ):
        assert starts, "started from nothing"
        return original_fit(self, starts, on_step)

    monkeypatch.setattr(estimation.BatchEstimator, "fit", fit_with_warm_start_check)
    param_changes = refit_with_feed(spark, str(source), output=output).toPandas()
    assert read_active_models()["as_of"] > previous_models["as_of"]
    assert (
        list(read_active_models()["parameters"].values())
        == param_changes.new_value.tolist()
    )

    versions = (
        run_named_sql(small, "summaries_before_and_after_feed")
        .to_pandas()
        .groupby("version")
    )
    for version, customers in versions:
        values = param_changes[f"{version}_value"].to_numpy()
        for objective, params in (
            (by_hand.purchase_objective(customers), values[:4]),
            (by_hand.spend_objective(customers), values[4:]),
        ):
            assert objective(params) <= by_hand.find_minimum(objective, params) + 1e-8
