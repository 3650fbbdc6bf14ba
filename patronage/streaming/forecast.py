"""Compare live purchases with the forecast to detect when the purchase model needs refitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.basics import total
from patronage.functions.clock import instant, period_number
from patronage.jobs.ledger import (
    BY_CUSTOMER,
    BY_INVOICE,
    INVOICE_KEY,
    init_from_history,
    required,
)
from patronage.operators.cleaning import clean_lines, filter_invoiced_lines
from patronage.operators.occasions import get_purchase_times
from patronage.operators.scoring import forecast_by_period
from patronage.operators.segments import (
    MEDIAN_LEVELS,
    with_simple_and_model_clv,
    with_segment,
)
from patronage.operators.summary import customer_summary
from patronage.operators.totals import ORDER_KEY
from patronage.plans.base import CustomerBase
from patronage.runtime import materialise
from patronage.settings import DEFAULTS, PurchaseModel, Settings
from patronage.sources.batch_table import BatchTable
from patronage.sources.output import Output
from patronage.sources.slots import ordered_slot_sql
from patronage.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    read_feed,
)

DAYS_PER_WEEK = 7
BASELINE_SCHEMA = (
    "customer_id string, strategic_segment string, frequency bigint, t_days bigint, "
    "prob_alive double"
)
PURCHASES_SCHEMA = (
    "customer_id string, invoice_no string, week_no int, previous_week int"
)
BUYER_KEY = ["customer_id", "week_no"]
BUYERS_SCHEMA = (
    "customer_id string, week_no int, purchases bigint, previous_purchases bigint"
)
SEGMENT_WEEK_KEY = ["strategic_segment", "week_no"]
COMPARISON_SCHEMA = (
    "strategic_segment string, week_no int, actual_purchases bigint, buyers bigint, "
    "expected_purchases double"
)


def stream_forecast_monitor(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track actual purchase and buyer counts alongside the forecast, by segment and week.

    The historical baseline is scored and segmented once, on the first run. A purchase is dated by
    its earliest line, so redeliveries are idempotent and need no deduplication state. A micro-batch
    finds the new or backdated purchases, then the affected buyers, and applies only those deltas.
    """
    job_output, history = init_from_history(
        "stream_forecast_monitor", spark, source, settings, output
    )
    feed = read_feed(spark, source, pace)
    baseline = _get_or_create_baseline(history, job_output)
    as_of = instant(baseline.details["as_of"])
    lines = filter_invoiced_lines(clean_lines(feed)).filter(
        F.col("invoice_date") > as_of
    )
    purchases = BatchTable(job_output, "purchases", PURCHASES_SCHEMA, *BY_INVOICE)
    buyers = BatchTable(
        job_output,
        "buyers",
        BUYERS_SCHEMA,
        BUYER_KEY,
        ordered_slot_sql("week_no", "customer_id"),
    )
    comparison = BatchTable(job_output, "comparison", COMPARISON_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not purchases.has(batch_id):
            week = period_number(as_of, "purchased_at", DAYS_PER_WEEK)
            batch_purchases = materialise(
                get_purchase_times(batch_df).withColumn("week_no", week)
            )
            purchases.upsert(
                batch_id, _filter_new_or_earlier_purchases(batch_purchases, purchases)
            )
        buyers.upsert(batch_id, _compute_buyer_updates(purchases.last_rows(), buyers))
        deltas = _compute_count_deltas(buyers.last_rows(), baseline)
        comparison.replace(
            batch_id,
            _update_comparison(
                comparison.current(), deltas, baseline, settings.models.purchase
            ),
        )

    for_each_batch(
        lines.select(*ORDER_KEY), job_output, pace, process_batch, purchases.has
    )
    return comparison.current()


def _get_or_create_baseline(history: CustomerBase | None, output: Output) -> BatchTable:
    table = BatchTable(output, "baseline", BASELINE_SCHEMA, *BY_CUSTOMER)
    if not table.has(0):
        base = required(history)
        summary = customer_summary(base.clean, base.periods.end)
        scored = with_simple_and_model_clv(
            summary, base.settings.models, base.settings.terms
        )
        metrics = scored.select(
            "customer_id", "frequency", "t_days", "prob_alive", *MEDIAN_LEVELS
        )
        table.append(0, with_segment(materialise(metrics)), as_of=base.periods.end)
    return table


def _filter_new_or_earlier_purchases(
    seen: DataFrame, purchases: BatchTable
) -> DataFrame:
    existing = purchases.current(near=seen).selectExpr(
        *INVOICE_KEY, "week_no AS previous_week"
    )
    return seen.join(existing, INVOICE_KEY, "left").filter(
        "(week_no < previous_week) IS NOT FALSE"
    )


def _compute_buyer_updates(
    purchase_updates: DataFrame, buyers: BatchTable
) -> DataFrame:
    unpivot_expr = "stack(2, week_no, 1, previous_week, -1) AS (week_no, change)"
    deltas = purchase_updates.selectExpr("customer_id", unpivot_expr).dropna()
    return (
        deltas.unionByName(buyers.current(near=deltas), allowMissingColumns=True)
        .groupBy(*BUYER_KEY)
        .agg(
            (total("purchases") + total("change")).alias("purchases"),
            total("purchases").alias("previous_purchases"),
        )
    )


def _compute_count_deltas(buyers: DataFrame, baseline: BatchTable) -> DataFrame:
    return buyers.join(baseline.current(near=buyers), "customer_id").selectExpr(
        *SEGMENT_WEEK_KEY,
        "purchases - previous_purchases AS actual_purchases",
        "least(purchases, 1) - least(previous_purchases, 1) AS buyers",
    )


def _update_comparison(
    previous: DataFrame, deltas: DataFrame, baseline: BatchTable, model: PurchaseModel
) -> DataFrame:
    """Apply ``deltas`` to the comparison, forecasting only the weeks it does not yet cover."""
    sum_exprs = (F.sum(name).alias(name) for name in ("actual_purchases", "buyers"))
    grouped = previous.unionByName(deltas, allowMissingColumns=True).groupBy(
        *SEGMENT_WEEK_KEY
    )
    counts = materialise(
        grouped.agg(*sum_exprs, F.count("expected_purchases").alias("forecasts"))
    )
    max_week_exprs = (
        F.expr(f"max(if({name} > 0, week_no, 0))") for name in ("buyers", "forecasts")
    )
    actual_weeks, forecast_weeks = (
        week or 0 for week in counts.agg(*max_week_exprs).first()
    )
    forecast = previous.filter(F.col("week_no") <= actual_weeks).select(
        *SEGMENT_WEEK_KEY, "expected_purchases"
    )
    if actual_weeks > forecast_weeks:
        new_forecast = forecast_by_period(
            baseline.current(),
            model,
            actual_weeks,
            DAYS_PER_WEEK,
            by=SEGMENT_WEEK_KEY[:1],
            after=forecast_weeks,
        )
        forecast = forecast.unionByName(
            new_forecast.withColumnRenamed("period_no", "week_no")
        )
    return forecast.join(counts, SEGMENT_WEEK_KEY, "left").fillna(
        0, ["actual_purchases", "buyers"]
    )
