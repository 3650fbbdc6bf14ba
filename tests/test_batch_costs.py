"""The cost of a batch of thousands of invoices is roughly independent of the stored data size."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.catalog import COMMANDS
from patronage.jobs.ledger import CustomerLedger
from patronage.jobs.upkeep import upsert_customer_summary
from patronage.plans.base import CustomerBase
from patronage.settings import STANDARD_MODELS
from patronage.sources import slots
from patronage.sources.batch_table import BatchTable
from patronage.sources.output import Output
from patronage.streaming import campaigns, forecast, runner, sales
from patronage.streaming.alerts import ChurnMonitor
from tests.work import measured

NEW, LATE = 4800, 200


def invoices(ids_df, customer_expr: str = "pmod(xxhash64(id), 20000)"):
    """Build one invoice line per ``id``, dated ``id`` seconds after the start of 2024."""
    return ids_df.selectExpr(
        f"string({customer_expr}) AS customer_id",
        "concat('INV-', id) AS invoice_no",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-01-01') AS invoice_date",
        "1D AS quantity",
        "2D AS unit_price",
        "id AS line_id",
        "TIMESTAMP_NTZ '2025-01-01' AS posted_at",
    )


def make_next_batch(spark, n_stored: int):
    """Build a batch of new invoices plus late-arriving lines spread across the stored ones."""
    ids_df = spark.range(n_stored, n_stored + NEW).union(
        spark.range(7, n_stored, n_stored // LATE)
    )
    return invoices(ids_df).withColumns(
        {"batch": F.lit(0), "line_id": -F.col("line_id")}
    )


@pytest.fixture
def costs(spark, monkeypatch) -> list[int]:
    """Record the number of rows read by each micro-batch of the test's streams."""

    def for_each_measured_batch(
        stream, output, trigger_config, process_batch, is_stored
    ):
        def measure_batch(batch_df, batch_id):
            with measured(spark) as metrics:
                process_batch(batch_df, batch_id)
            rows_read.append(metrics.rows_read)

        runner.for_each_batch(stream, output, trigger_config, measure_batch, is_stored)

    rows_read = []
    for module in (campaigns, forecast, sales):
        monkeypatch.setattr(module, "for_each_batch", for_each_measured_batch)
    return rows_read


@pytest.mark.parametrize(
    ("most", "ranges"),
    [
        (1, [(0, 41)]),
        (2, [(0, 21), (30, 41)]),
        (9, [(0, 1), (10, 21), (30, 31), (40, 41)]),
    ],
)
def test_covering_ranges_skip_gaps_with_most_rows(monkeypatch, most, ranges):
    monkeypatch.setattr(slots, "MAX_RANGES", most)
    starts = np.arange(0, 50, 10)
    assert (
        slots.covering_ranges(starts, starts + 1, np.array([3, 0.5, 90, 2])) == ranges
    )


def test_lookup_prunes_pages_when_keys_exceed_list_limit(spark, tmp_path):
    slot_expr = slots.ordered_slot_sql("id", "id")
    table = BatchTable(
        Output(spark, str(tmp_path)), "ids", "id bigint", ["id"], slot_expr
    )
    table.upsert(0, spark.range(2_000_000).union(spark.range(10**11, 10**11 + 1)))
    result_df = table.current(
        near=spark.range(50_000).union(spark.range(50_000, 2_000_000, 5000))
    )
    with measured(spark) as metrics:
        assert len(result_df.toArrow()) == 50_000 + 390
    assert metrics.rows_read < 400_000, metrics


def test_lookup_prunes_pages_for_late_keys_among_many_new_keys(spark, tmp_path):
    slot_expr = slots.ordered_slot_sql("id DIV 100000", "id")
    table = BatchTable(
        Output(spark, str(tmp_path)), "ids", "id bigint", ["id"], slot_expr
    )
    table.upsert(0, spark.range(1_000_000))
    late = range(7, 1_000_000, 10_000)
    keys_df = spark.range(1_000_000, 1_300_000).union(
        spark.range(late.start, late.stop, late.step)
    )
    result_df = table.current(near=keys_df)
    with measured(spark) as metrics:
        assert set(late) <= set(result_df.toArrow()["id"].to_pylist())
    assert metrics.rows_read - keys_df.count() < 100_000, metrics


@pytest.mark.parametrize("stored", [0, 30_000])
def test_lookup_is_exact_with_coarse_slot_buckets(spark, tmp_path, monkeypatch, stored):
    monkeypatch.setattr(slots, "MAX_LISTED_SLOTS", 3)
    table = BatchTable(Output(spark, str(tmp_path)), "ids", "id bigint", ["id"])
    table.append(0, spark.range(stored))
    table.append(1, spark.range(0))
    matched_ids = (
        table.rows(near=spark.range(-70, 40_000, 7)).toArrow()["id"].to_pylist()
    )
    assert sorted(matched_ids) == list(range(0, stored, 7))


def test_ledger_merge_cost_is_independent_of_history_size(spark, tmp_path):
    costs = []
    for n_stored in (1_000_000, 5_000_000):
        history = CustomerBase(invoices(spark.range(n_stored)))
        ledger = CustomerLedger(Output(spark, f"{tmp_path}/{n_stored}"), history)
        with measured(spark) as metrics:
            ledger.merge(CustomerBase(make_next_batch(spark, n_stored)).clean, [0])
        totals = ledger.totals().agg(F.sum("n_orders"), F.sum("revenue")).first()
        assert totals == (n_stored + NEW, 2 * (n_stored + NEW + LATE))
        costs.append(metrics)
    assert costs[1].rows_read < 1.1 * costs[0].rows_read < 400_000, costs
    assert costs[1].rows_shuffled < 1.1 * costs[0].rows_shuffled, costs


def test_upsert_reads_only_new_feed_files_unless_older_files_change(spark, tmp_path):
    def append_to_feed(ids_df, batch_no: int) -> None:
        lines_df = invoices(ids_df, "id % 10").withColumn("batch_no", F.lit(batch_no))
        lines_df.write.parquet(f"{tmp_path}/invoice_feed.parquet", mode="append")

    def upsert_and_count_orders() -> int:
        summary_df = upsert_customer_summary(
            spark, str(tmp_path), output=f"{tmp_path}/out"
        )
        return summary_df.agg(F.sum("n_orders")).first()[0]

    invoices(spark.range(10), "id").write.parquet(f"{tmp_path}/invoice_lines.parquet")
    append_to_feed(spark.range(10, 200_000), 1)
    assert upsert_and_count_orders() == 200_000
    append_to_feed(spark.range(200_000, 200_100), 2)
    with measured(spark) as metrics:
        assert upsert_and_count_orders() == 200_100
    assert metrics.rows_read < 10_000, metrics

    existing_files = set(tmp_path.glob("invoice_feed.parquet/part-*"))
    append_to_feed(spark.range(200_100, 200_200), 1)
    for file in set(tmp_path.glob("invoice_feed.parquet/part-*")) - existing_files:
        os.utime(file, (0, 10**9))
    assert upsert_and_count_orders() == 200_200


def test_redelivered_lines_do_not_trigger_full_batch_rescan(spark, tmp_path):
    def ingest_and_count_orders(ids_df) -> int:
        lines_df = invoices(ids_df, "id % 10").withColumn("batch_no", F.lit(1))
        lines_df.write.parquet(f"{tmp_path}/invoice_feed.parquet", mode="append")
        summary_df = upsert_customer_summary(
            spark, str(tmp_path), output=f"{tmp_path}/out"
        )
        assert {row.monetary for row in summary_df.collect()} == {2}
        return summary_df.agg(F.sum("n_orders")).first()[0]

    invoices(spark.range(10), "id").write.parquet(f"{tmp_path}/invoice_lines.parquet")
    assert ingest_and_count_orders(spark.range(10, 400_000)) == 400_000
    with measured(spark) as metrics:
        assert ingest_and_count_orders(spark.range(10, 440_000, 20_000)) == 400_002
    assert metrics.rows_read < 30_000 and metrics.rows_shuffled < 1_000, metrics


@pytest.mark.parametrize(
    ("name", "counted"),
    [
        ("stream_order_values", "count(*)"),
        ("stream_forecast_monitor", "sum(actual_purchases)"),
    ],
)
def test_micro_batch_reads_are_independent_of_stream_length(
    spark, tmp_path, costs, name, counted
):
    history_df = invoices(spark.range(-200_000, -1), "pmod(id, 20000)")
    for n_stored in (200_000, 800_000):
        source = f"{tmp_path}/in{n_stored}"
        output = f"{tmp_path}/out{n_stored}"
        history_df.write.parquet(f"{source}/invoice_lines.parquet")
        for lines_df in (
            invoices(spark.range(n_stored)),
            make_next_batch(spark, n_stored),
        ):
            lines_df.write.parquet(f"{source}/invoice_feed.parquet", mode="append")
            result_df = COMMANDS[name](spark, source, output=output)
        assert result_df.selectExpr(counted).first() == (n_stored + NEW,)
    assert costs[3] < 1.1 * costs[1], costs


@pytest.mark.parametrize(
    ("name", "figures", "expected", "most_rows"),
    [
        (
            "stream_daily_revenue",
            ["sum(customers)", "sum(raw_lines)"],
            (600_100, 600_130),
            50_000,
        ),
        (
            "stream_campaign_conversions",
            ["count(*)", "sum(revenue)"],
            (30, 120),
            200_000,
        ),
    ],
)
def test_late_lines_do_not_trigger_full_period_rescan(
    spark, tmp_path, costs, name, figures, expected, most_rows
):
    def make_lines(*range_args: int):
        return invoices(spark.range(*range_args), "id")

    late_df = make_lines(70, 6_000_000, 200_000).withColumn(
        "line_id", -F.col("line_id")
    )
    contacts_df = late_df.selectExpr(
        "line_id AS contact_id", "customer_id", "invoice_date AS sent_at"
    )
    contacts_df.write.parquet(f"{tmp_path}/campaign_contacts.parquet")
    for df in (
        make_lines(0, 6_000_000, 10),
        make_lines(6_000_000, 6_001_000, 10).union(late_df),
    ):
        df.write.parquet(f"{tmp_path}/invoice_feed.parquet", mode="append")
        result_df = COMMANDS[name](spark, str(tmp_path), output=f"{tmp_path}/out")
    assert result_df.selectExpr(*figures).first() == expected
    assert costs[1] < most_rows, costs


def test_churn_monitor_reads_only_customers_with_expired_timers(spark, tmp_path):
    daily_buyer_df = invoices(spark.range(0, 40 * 86_400, 86_400), "'steady'")
    history_df = invoices(spark.range(400_000), "id").union(daily_buyer_df)
    ledger = CustomerLedger(
        output := Output(spark, str(tmp_path)), CustomerBase(history_df)
    )
    monitor = ChurnMonitor(output, ledger, STANDARD_MODELS.purchase)
    future_df = invoices(spark.range(10**7, 10**7 + 1), "'other'").withColumn(
        "batch", F.lit(0)
    )
    ledger.merge(CustomerBase(future_df).clean, [0])
    with measured(spark) as metrics:
        monitor.advance(0)
    assert [alert.customer_id for alert in monitor.open_alerts().collect()] == [
        "steady"
    ]
    assert metrics.rows_read < 10_000, metrics
