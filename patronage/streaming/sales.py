"""Streaming jobs that build clean lines, orders and daily totals from the invoice feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.basics import total
from patronage.functions.clock import date_of, days
from patronage.operators.cleaning import (
    clean_lines,
    filter_invoiced_lines,
    is_clean,
    line_outcome,
    line_revenue,
)
from patronage.operators.totals import ORDER_KEY, aggregate_orders
from patronage.runtime import materialise
from patronage.sources.batch_table import BatchTable
from patronage.sources.output import Output
from patronage.sources.slots import ordered_slot_sql
from patronage.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_lines,
    for_each_batch,
    read_feed,
    run_stream,
)

LINE_COLUMNS = ("invoice_no", "customer_id", "invoice_date", "quantity", "unit_price")
ORDERS_SCHEMA = (
    "customer_id string, invoice_no string, invoice_date timestamp_ntz, order_value double, "
    "line_count bigint, last_posted_at timestamp_ntz"
)
EPOCH_MINUTE_SQL = "(unix_date(date(invoice_date)) * 24L + hour(invoice_date)) * 60 + minute(invoice_date)"
DAY_KEY = ("sale_date", "country")
VISIT_KEY = (*DAY_KEY, "customer_id")
VISITS_SCHEMA = (
    "sale_date date, country string, customer_id string, raw_lines bigint, clean_lines bigint, "
    "customers bigint, revenue double, late_lines bigint"
)
DAILY_METRICS = ("raw_lines", "clean_lines", "customers", "revenue", "late_lines")
DAYS = (
    "sale_date date, country string, raw_lines bigint, clean_lines bigint, customers bigint, "
    "revenue double, late_lines bigint"
)


def stream_clean_feed(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate the feed, write clean lines with revenue and quarantine the rest with a reason."""
    output_dir = Output(spark, output).reserved_for("stream_clean_feed")
    deduplicated = read_feed(spark, source, pace).dropDuplicates(["line_id"])
    lines = deduplicated.withColumns(
        {
            "order_revenue": line_revenue(),
            "outcome": line_outcome(),
            "shelf": F.when(is_clean(), "clean").otherwise("quarantine"),
        }
    )
    writer = lines.writeStream.format("parquet").partitionBy("shelf")
    run_stream(writer.option("path", output_dir.path("lines")), output_dir, pace)
    stored_lines = spark.read.schema(lines.schema).parquet(output_dir.path("lines"))
    return stored_lines.filter("shelf = 'clean'").select(
        "line_id", *LINE_COLUMNS, "order_revenue"
    )


def stream_order_values(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally aggregate lines into orders, upserting an order as more of its lines arrive.

    Orders are clustered by invoice time, so a micro-batch only reads those near its own time range.
    """
    output_dir = Output(spark, output).reserved_for("stream_order_values")
    feed = read_feed(spark, source, pace)
    lines = deduplicate_lines(
        filter_invoiced_lines(clean_lines(feed)),
        *ORDER_KEY,
        "order_revenue",
        "posted_at"
    )
    orders_table = BatchTable(
        output_dir,
        "orders",
        ORDERS_SCHEMA,
        ORDER_KEY,
        ordered_slot_sql(EPOCH_MINUTE_SQL, *ORDER_KEY),
    )

    def upsert_orders(batch_df: DataFrame, batch_id: int) -> None:
        if not orders_table.has(batch_id):
            updates = materialise(
                aggregate_orders(batch_df, F.max("posted_at").alias("last_posted_at"))
            )
            orders_table.upsert(
                batch_id,
                _aggregate_orders(
                    updates.unionByName(orders_table.current(near=updates))
                ),
            )

    for_each_batch(lines, output_dir, pace, upsert_orders, orders_table.has)
    return orders_table.current()


def stream_daily_revenue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain line counts, buyer counts and revenue by day and country, including late data.

    An exact distinct buyer count requires storing each customer's daily visits. A micro-batch looks
    up only its own visits and increments the stored totals, so late data never recomputes a full day.
    """
    output_dir = Output(spark, output).reserved_for("stream_daily_revenue")
    feed = read_feed(spark, source, pace)
    dated_lines = feed.filter("invoice_date IS NOT NULL")
    lines = deduplicate_lines(dated_lines, *LINE_COLUMNS, "country", "posted_at")
    day_slot_sql = ordered_slot_sql("unix_date(sale_date)", *VISIT_KEY)
    visits_table = BatchTable(
        output_dir, "visits", VISITS_SCHEMA, VISIT_KEY, day_slot_sql
    )
    daily_table = BatchTable(output_dir, "days", DAYS, DAY_KEY)

    def upsert_daily_totals(batch_df: DataFrame, batch_id: int) -> None:
        if not visits_table.has(batch_id):
            visits_table.append(
                batch_id,
                _flag_new_buyers(
                    materialise(_aggregate_visits(batch_df)), visits_table
                ),
            )
        updates = visits_table.last_rows().drop("customer_id")
        daily_table.upsert(
            batch_id,
            _aggregate_daily_totals(
                updates.unionByName(daily_table.current(near=updates))
            ),
        )

    for_each_batch(lines, output_dir, pace, upsert_daily_totals, visits_table.has)
    return daily_table.current()


def _aggregate_orders(parts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("order_value", "line_count"))
    return parts.groupBy(*ORDER_KEY).agg(
        *sums, F.max("last_posted_at").alias("last_posted_at")
    )


def _aggregate_visits(lines: DataFrame) -> DataFrame:
    """Aggregate lines by day, country and customer, grouping invalid lines under a null customer."""
    is_valid = F.isnotnull("customer_id")
    is_late = F.col("posted_at") > F.col("invoice_date") + days(1)
    return (
        lines.withColumn("customer_id", F.when(is_clean(), F.col("customer_id")))
        .groupBy(date_of("invoice_date").alias("sale_date"), "country", "customer_id")
        .agg(
            F.count("*").alias("raw_lines"),
            F.count_if(is_valid).alias("clean_lines"),
            total(F.when(is_valid, line_revenue())).alias("revenue"),
            F.count_if(is_valid & is_late).alias("late_lines"),
        )
    )


def _flag_new_buyers(seen: DataFrame, visits_table: BatchTable) -> DataFrame:
    """Set ``customers`` to 1 for visits that have a customer and are not yet stored, otherwise 0."""
    stored_visits = visits_table.rows(near=seen.filter("customer_id IS NOT NULL"))
    existing_keys = stored_visits.select(F.struct(*VISIT_KEY).alias("known")).distinct()
    is_new = F.isnotnull("customer_id") & F.isnull("known")
    joined = seen.join(existing_keys, F.struct(*VISIT_KEY) == F.col("known"), "left")
    return joined.withColumn("customers", is_new.cast("long"))


def _aggregate_daily_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in DAILY_METRICS)
    )
