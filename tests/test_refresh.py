"""Tests for the prediction refresh: shuffle volume and handling of synthetic edge-case lines."""

import pytest
from pyspark.sql import functions as F

from patronage.jobs.upkeep import refresh_clv_predictions
from patronage.operators import skew
from patronage.operators.cleaning import clean_lines, deduplicate_feed
from patronage.operators.totals import split_before_after_totals
from patronage.sources.batch_table import BatchTable
from patronage.sources.output import Output
from patronage.sources.readers import read_table
from tests.comparison import assert_same_rows, run_named_sql
from tests.shop import NAN, START, line, lines_table, write_shop, write_table
from tests.work import measured


@pytest.fixture
def many_tasks(spark):
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def feed_lines(spark, folder, count: int, invoice_expr: str):
    """Write a feed for one customer and timestamp; ``invoice_expr`` maps ``id`` to an invoice."""
    lines = spark.range(count).selectExpr(
        "xxhash64(id) AS line_id",
        "1 AS batch_no",
        "'ann' AS customer_id",
        f"string({invoice_expr}) AS invoice_no",
        "TIMESTAMP_NTZ '2024-02-01' AS invoice_date",
        "1D AS quantity",
        "2D AS unit_price",
    )
    return Output(spark, str(folder)).write_table("feed", lines)


def test_predictions_are_not_shuffled_on_write(
    spark, tmp_path, monkeypatch, many_tasks
):
    def replace_with_metrics(
        table, batch, rows, original_replace=BatchTable.replace, **kwargs
    ):
        with measured(spark) as metrics:
            original_replace(table, batch, rows, **kwargs)
        shuffle_counts.append(metrics.rows_shuffled)

    shuffle_counts, customer_count = [], 500
    monkeypatch.setattr(BatchTable, "replace", replace_with_metrics)
    history = [
        line(str(i), str(i), i % 50, unit_price=i + 1.0) for i in range(customer_count)
    ]
    edge_cases = [
        line("a", None, 3),
        line(None, "1", 60),
        line("b", "2", None),
        line("c", "3", 5, NAN),
    ]
    new_lines = [*edge_cases, line("4", "4", 4), line("5", "5", 70), line("d", "", 65)]
    feed = [
        dict(row, line_id=i, batch_no=1, posted_at=START)
        for i, row in enumerate(new_lines)
    ]
    source = write_shop(
        tmp_path, {"invoice_lines": history + edge_cases * 2, "invoice_feed": feed * 2}
    )
    refreshed = refresh_clv_predictions(spark, source)
    assert_same_rows(refreshed, run_named_sql(source, "refresh_clv_predictions"))
    # Spark uses a broadcast join for a merge this small, so only per-task row counts are shuffled.
    assert (
        len(shuffle_counts) == 2 and max(shuffle_counts) < customer_count / 10
    ), shuffle_counts


def test_lookup_in_full_scan_table_is_exact_and_scans_once(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    table = BatchTable(output, "ids", "id bigint", ["id"], read_whole=True)
    table.replace(0, spark.range(0))
    assert table.current().count() == 0
    table.replace(1, spark.range(1_000_000))
    result = BatchTable.open(output, "ids").current(
        near=spark.range(0, 1_100_000, 2000)
    )
    with measured(spark) as metrics:
        assert sorted(row.id for row in result.collect()) == list(
            range(0, 1_000_000, 2000)
        )
    assert metrics.rows_read <= 1_000_000, metrics


def test_feed_lines_are_shuffled_once_then_aggregated_to_orders(
    spark, tmp_path, many_tasks
):
    feed = feed_lines(spark, tmp_path, 20_000, "id DIV 20")
    history = clean_lines(lines_table(spark, [line("first", "ann", 0)]))
    with measured(spark) as metrics:
        _, after = split_before_after_totals(history, deduplicate_feed(feed))
    assert after.select("n_orders", "revenue").collect() == [(1001, 40_010)]
    assert metrics.rows_shuffled < 20_000 + 3 * 1000, metrics


def test_skewed_order_is_spread_across_partitions(spark, tmp_path, many_tasks):
    feed = feed_lines(spark, tmp_path, 600_000, "if(id % 2 = 0, 0, id DIV 20)")
    partition_counts = deduplicate_feed(feed).groupBy(F.spark_partition_id()).count()
    sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == 600_000 and max(sizes) < 100_000, sizes


@pytest.mark.parametrize("hot_key_rows", [1, 4, 1000])
def test_deduplicate_feed_removes_only_exact_duplicates(
    spark, tmp_path, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(skew, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    base_row = line("1", "ann", 0, line_id=1, batch_no=1)
    changes = [{"line_id": 2}, {"batch_no": 2}, {"quantity": 2.0}, {"customer_id": ""}]
    changes += [{}, {"unit_price": NAN}, *({name: None} for name in base_row)]
    for rows, expected_count in (
        ([base_row | change for change in changes] * 2, 9),
        ([], 0),
    ):
        write_table(tmp_path, "invoice_feed", rows)
        feed = read_table(spark, str(tmp_path), "invoice_feed")
        result = deduplicate_feed(feed).toArrow()
        assert len(result) == expected_count
        assert_same_rows(
            result, clean_lines(feed).select(result.column_names).distinct()
        )
