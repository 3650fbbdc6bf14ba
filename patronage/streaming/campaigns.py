"""Streaming conversion attribution for marketing contacts and purchases that arrive out of order.

A stream-stream join would match each contact to all of the customer's lines in the next two weeks,
and skew large accounts into a single task. Instead, both streams are appended to one events table,
and each micro-batch recomputes only the contacts that its events can affect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.clock import time_block
from patronage.operators.cleaning import clean_lines, filter_invoiced_lines
from patronage.operators.timeline import sales_in_window
from patronage.runtime import materialise
from patronage.settings import RESPONSE_DAYS
from patronage.sources.batch_table import BatchTable
from patronage.sources.output import Output
from patronage.sources.readers import read_stream
from patronage.sources.slots import ordered_slot_sql
from patronage.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    read_feed,
)

# Contact events set ``contact_id``. Sales, aggregated by customer and timestamp, set ``revenue``.
EVENTS_SCHEMA = "customer_id string, time timestamp_ntz, contact_id bigint, revenue double, block bigint"
BLOCK_KEY = ["customer_id", "block"]
CONVERSIONS_SCHEMA = (
    "contact_id bigint, customer_id string, sent_at timestamp_ntz, "
    "first_purchase_at timestamp_ntz, revenue double"
)


def stream_campaign_conversions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track contacts that convert within two weeks, with their first purchase time and revenue."""
    job_output = Output(spark, output).reserved_for("stream_campaign_conversions")
    contacts = read_stream(
        spark, source, "campaign_contacts", pace.files_per_batch
    ).selectExpr("customer_id", "sent_at AS time", "contact_id")
    sales = filter_invoiced_lines(
        clean_lines(read_feed(spark, source, pace))
    ).selectExpr("customer_id", "invoice_date AS time", "line_id", "order_revenue")
    combined = contacts.dropna().unionByName(sales, allowMissingColumns=True)
    deduplicated = combined.dropDuplicates(["contact_id", "line_id"])
    slot_expr = ordered_slot_sql("block", "customer_id")
    events = BatchTable(
        job_output, "events", EVENTS_SCHEMA, ["customer_id", "time"], slot_expr
    )
    conversions = BatchTable(
        job_output, "conversions", CONVERSIONS_SCHEMA, ["contact_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        block = time_block("time", RESPONSE_DAYS).alias("block")
        grouped = batch_df.groupBy("customer_id", "time", "contact_id", block)
        events.append(batch_id, grouped.agg(F.sum("order_revenue").alias("revenue")))
        conversions.upsert(batch_id, _compute_affected_conversions(events))

    for_each_batch(deduplicated, job_output, pace, process_batch, events.has)
    return conversions.current()


def _compute_affected_conversions(events: BatchTable) -> DataFrame:
    """Recompute the conversions that the latest batch of events may have changed.

    Events are bucketed into two-week blocks. A sale can match the customer's contacts in the same
    or previous block, and those contacts can match sales up to the block after the sale's. Each
    block is clustered by customer, so a late event requires reading three pages of the table.

    A conversion changes only when a contact matches a sale and at least one of them is new. Other
    contacts are filtered out before the running sums, which shuffle two rows per contact.
    """
    new_events = events.last_rows().withColumn("is_new", F.lit(True))
    prior_events = materialise(
        events.rows(near=_replicate_to_blocks(new_events, -1, 0, 1), include_last=False)
    )
    candidates = new_events.unionByName(prior_events.withColumn("is_new", F.lit(False)))
    contact_events = candidates.filter("contact_id IS NOT NULL")
    sale_events = candidates.filter("revenue IS NOT NULL")
    attribution_blocks = (
        _replicate_to_blocks(sale_events, -1, 0)
        .groupBy(BLOCK_KEY)
        .agg(F.max("is_new").alias("new_sale"))
    )
    affected = contact_events.join(attribution_blocks, BLOCK_KEY).filter(
        "is_new OR new_sale"
    )
    contacts = affected.selectExpr("contact_id", "customer_id", "time AS sent_at")
    sales = sale_events.selectExpr("customer_id", "time AS invoice_date", "revenue")
    return sales_in_window(contacts, sales, "sent_at", RESPONSE_DAYS)


def _replicate_to_blocks(events: DataFrame, *offsets: int) -> DataFrame:
    """Replicate each event once per offset, adding the offset to its ``block``."""
    blocks = F.array(*(F.col("block") + offset for offset in offsets))
    return events.withColumn("block", F.explode(blocks))
