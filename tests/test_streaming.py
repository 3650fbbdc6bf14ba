"""Test that streaming results are independent of arrival order, batch size and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from patronage.catalog import COMMANDS
from patronage.errors import InputError, SettingsError
from patronage.operators.scoring import forecast_by_period
from patronage.settings import Settings, ValuationTerms
from patronage.sources import batch_table
from patronage.streaming.customers import stream_churn_alerts, stream_customer_clv
from patronage.streaming.forecast import stream_forecast_monitor
from patronage.streaming.runner import TriggerConfig
from patronage.streaming.sales import stream_clean_feed, stream_order_values
from tests.comparison import assert_same_rows, run_named_sql
from tests.outages import outage_before_writing
from tests.shop import START, make_edge_case_shop, line, write_shop, write_table

FILE_BY_FILE = TriggerConfig(files_per_batch=1)
NUM_PARTS = 3

# The last table each job commits within a micro-batch.
FINAL_TABLES = {
    "stream_order_values": "orders",
    "stream_daily_revenue": "days",
    "stream_forecast_monitor": "comparison",
    "stream_campaign_conversions": "conversions",
    "stream_customer_clv": "scores",
    "stream_churn_alerts": "alerts",
}


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes one part file of shuffled edge-case feed and contact data."""
    shop = make_edge_case_shop()
    write_table(tmp_path / "in", "invoice_lines", shop["invoice_lines"])

    def write_part(part: int) -> None:
        for name in ("invoice_feed", "campaign_contacts"):
            write_table(tmp_path / "in", name, shop[name][part::NUM_PARTS], part)

    return write_part


def start(job, spark, tmp_path):
    return job(
        spark, str(tmp_path / "in"), output=str(tmp_path / "out"), pace=FILE_BY_FILE
    )


def write_feed_line(tmp_path, line_id: int, invoice_line: dict) -> None:
    feed_record = invoice_line | {"line_id": line_id, "batch_no": 1, "posted_at": START}
    write_table(tmp_path / "in", "invoice_feed", [feed_record], part=line_id)


@pytest.mark.parametrize("name", FINAL_TABLES)
def test_stream_recovers_from_mid_batch_failure_with_compaction(
    spark, awkward, tmp_path, deliver, monkeypatch, name
):
    monkeypatch.setattr(batch_table, "PARTS_PER_MERGE", 2)
    deliver(0)
    deliver(1)
    with outage_before_writing(f"{FINAL_TABLES[name]}/_commit", skip=1):
        start(COMMANDS[name], spark, tmp_path)
    deliver(2)
    assert_same_rows(
        start(COMMANDS[name], spark, tmp_path), run_named_sql(awkward, name)
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_customer_clv", "customers"),
        ("stream_churn_alerts", "customers"),
        ("stream_forecast_monitor", "buyers"),
    ],
)
def test_stream_recovers_from_failure_after_first_table_write(
    spark, tmp_path, deliver, name, table
):
    deliver(0)
    deliver(1)
    with outage_before_writing(f"{table}/_commit", skip=1):
        start(COMMANDS[name], spark, tmp_path)
    assert_same_rows(
        start(COMMANDS[name], spark, tmp_path), run_named_sql(tmp_path / "in", name)
    )


@pytest.mark.parametrize(
    "name", ["stream_customer_clv", "stream_churn_alerts", "stream_forecast_monitor"]
)
def test_stream_matches_full_recompute_after_history_correction(
    spark, tmp_path, deliver, name
):
    deliver(0)
    initial_rows = start(COMMANDS[name], spark, tmp_path).collect()
    daily_purchases = [line(f"d{day}", "ann", day) for day in range(100, 121)]
    corrected_lines = make_edge_case_shop()["invoice_lines"][::2] + daily_purchases
    write_table(tmp_path / "in", "invoice_lines", corrected_lines)
    updated_df = start(COMMANDS[name], spark, tmp_path)
    assert set(updated_df.collect()) != set(initial_rows)
    assert_same_rows(updated_df, run_named_sql(tmp_path / "in", name))


def test_settings_change_rescores_stream_and_requires_history(spark, tmp_path):
    def compute_clv(source: str, margin: float) -> float:
        job_args = Settings(terms=ValuationTerms(margin=margin)), str(tmp_path / "out")
        return (
            stream_customer_clv(spark, f"{tmp_path}/{source}", *job_args)
            .first()
            .bgnbd_clv
        )

    write_table(tmp_path / "in", "invoice_lines", [line("1", "ann", 0)])
    for base_dir in (tmp_path, tmp_path / "later"):
        write_feed_line(base_dir, 1, line("2", "ann", 9))
    assert compute_clv("in", 0.2) == pytest.approx(compute_clv("in", 0.4) / 2)
    with pytest.raises(InputError, match="invoice_lines"):
        compute_clv("later/in", 0.2)


def test_clean_feed_writes_lines_exactly_once_across_restarts(
    spark, awkward, tmp_path, deliver
):
    for part in range(NUM_PARTS):
        deliver(part)
        clean_df = start(stream_clean_feed, spark, tmp_path)
    assert_same_rows(clean_df, run_named_sql(awkward, "stream_clean_feed"))
    stored_df = spark.read.parquet(str(tmp_path / "out" / "lines"))
    assert_same_rows(
        stored_df.select("line_id"),
        run_named_sql(awkward, "feed_lines").select(["line_id"]),
    )


def test_churn_alert_fires_as_event_time_advances_and_is_retracted_by_late_data(
    spark, tmp_path
):
    daily_purchases = [line(str(day), "ann", day) for day in range(20)]
    write_shop(tmp_path / "in", {"invoice_lines": daily_purchases})
    write_feed_line(tmp_path, 1, line(None, "bob", 60))
    (alert,) = start(stream_churn_alerts, spark, tmp_path).collect()
    assert alert.customer_id == "ann"
    write_feed_line(tmp_path, 2, line("late", "ann", 59))
    assert start(stream_churn_alerts, spark, tmp_path).collect() == []


def test_out_of_order_line_moves_purchase_to_earlier_week(spark, tmp_path):
    def get_weekly_purchases() -> list[tuple[int, int]]:
        comparison_df = start(stream_forecast_monitor, spark, tmp_path)
        return sorted(comparison_df.select("week_no", "actual_purchases").collect())

    write_table(
        tmp_path / "in", "invoice_lines", [line("1", "ann", 0), line("2", "ann", 10)]
    )
    write_feed_line(tmp_path, 1, line("3", "ann", 25))
    assert get_weekly_purchases() == [(1, 0), (2, 0), (3, 1)]
    write_feed_line(tmp_path, 2, line("3", "ann", 17))
    assert get_weekly_purchases() == [(1, 1)]


def test_monitor_forecasts_each_week_once(spark, tmp_path, monkeypatch):
    def forecast_spy(*args, **kwargs):
        forecast_df = forecast_by_period(*args, **kwargs)
        forecast_weeks.extend(row.period_no for row in forecast_df.collect())
        return forecast_df

    forecast_weeks = []
    monkeypatch.setattr("patronage.streaming.forecast.forecast_by_period", forecast_spy)
    write_table(
        tmp_path / "in", "invoice_lines", [line("1", "ann", 0), line("2", "ann", 10)]
    )
    for week in (2, 60):
        write_feed_line(tmp_path, week, line(f"w{week}", "ann", 10 + 7 * week))
        comparison_df = start(stream_forecast_monitor, spark, tmp_path)
    assert sorted(forecast_weeks) == list(range(1, 61))
    assert_same_rows(
        comparison_df, run_named_sql(tmp_path / "in", "stream_forecast_monitor")
    )


def test_interval_trigger_processes_new_files_until_stopped(spark, tmp_path):
    write_feed_line(tmp_path, 1, line("1", "ann", 0))
    job_args = (
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        TriggerConfig(interval="1 second"),
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream_order_values, spark, *job_args)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                write_feed_line(tmp_path / "staging", 2, line("1", "ann", 0))
                part_path = "in/invoice_feed.parquet/part-2.parquet"
                (tmp_path / part_path).hardlink_to(tmp_path / "staging" / part_path)
                while (
                    sum(progress.numInputRows for progress in query.recentProgress) < 2
                ):
                    query.processAllAvailable()
            finally:
                query.stop()
    assert future.result().select("order_value", "line_count").collect() == [(20.0, 2)]


def test_stream_rejects_output_path_of_another_job(spark, tmp_path):
    write_feed_line(tmp_path, 1, line("1", "ann", 0))
    start(stream_clean_feed, spark, tmp_path)
    with pytest.raises(SettingsError, match="holds the state of stream_clean_feed"):
        start(stream_order_values, spark, tmp_path)


def test_stream_preserves_session_config(spark, awkward):
    original_conf = spark.conf.getAll
    stream_clean_feed(spark, awkward)
    assert spark.conf.getAll == original_conf
