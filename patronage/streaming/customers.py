"""Streaming jobs that update customer lifetime value (CLV) scores and churn alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.jobs.ledger import BY_CUSTOMER, CustomerLedger, init_from_history
from patronage.operators.cleaning import clean_lines, filter_invoiced_lines
from patronage.operators.scoring import with_model_clv
from patronage.operators.summary import with_rfm
from patronage.operators.totals import ORDER_KEY
from patronage.settings import DEFAULTS, Settings
from patronage.sources.batch_table import BatchTable
from patronage.streaming.alerts import ChurnMonitor
from patronage.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_lines,
    for_each_batch,
    read_feed,
)

SCORES_SCHEMA = (
    "customer_id string, first_purchase timestamp_ntz, last_purchase timestamp_ntz, "
    "frequency bigint, recency bigint, monetary double, predicted_purchases double, "
    "bgnbd_clv double"
)


def stream_customer_clv(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Rescore each buyer in the feed as of their last purchase, including their historical data."""
    job_output, history = init_from_history(
        "stream_customer_clv", spark, source, settings, output
    )
    feed = read_feed(spark, source, pace)
    lines = deduplicate_lines(
        filter_invoiced_lines(clean_lines(feed)), *ORDER_KEY, "order_revenue"
    )
    ledger = CustomerLedger(job_output, history)
    scores_table = BatchTable(job_output, "scores", SCORES_SCHEMA, *BY_CUSTOMER)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger.merge(batch_df.withColumn("batch", F.lit(batch_id)), [batch_id])
        changed = with_rfm(ledger.last_changed(), "last_purchase")
        scores = with_model_clv(
            changed, settings.models, settings.terms, settings.forecast_days
        )
        scores_table.upsert(batch_id, scores)

    for_each_batch(lines, job_output, pace, process_batch, ledger.has_lines_of)
    return scores_table.current()


def stream_churn_alerts(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track customers who were likely active at the end of the historical data but no longer are.

    Event time is the latest clean line timestamp across all customers, so it also advances for
    customers with no purchases. A new or late-arriving purchase can resolve an alert. See
    ``alerts`` for how a micro-batch detects both cases.
    """
    job_output, history = init_from_history(
        "stream_churn_alerts", spark, source, settings, output
    )
    feed = read_feed(spark, source, pace)
    lines = deduplicate_lines(clean_lines(feed), *ORDER_KEY, "order_revenue")
    ledger = CustomerLedger(job_output, history)
    monitor = ChurnMonitor(job_output, ledger, settings.models.purchase)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger.merge(batch_df.withColumn("batch", F.lit(batch_id)), [batch_id])
        monitor.advance(batch_id)

    for_each_batch(lines, job_output, pace, process_batch, ledger.has_lines_of)
    return monitor.open_alerts()
