"""Standalone jobs for each valuation stage, starting from the raw invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from patronage.jobs import stages
from patronage.operators import segments
from patronage.operators.quantiles import QuantileCache
from patronage.plans.base import CustomerBase, read_playbook
from patronage.runtime import materialise
from patronage.settings import DEFAULTS, Settings
from patronage.sources.output import Output


def prepare_customer_data(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Clean and split the lines, and write each customer's summary with their holdout purchases."""
    output_dir = Output(spark, output)
    summary = stages.prepare(CustomerBase.read(spark, source, settings), output_dir)
    return output_dir.read_csv(stages.SUMMARY_FILE, summary.schema)


def simple_clv_job(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Build the customer summary, and add a discounted historical CLV and a quartile tier."""
    output_dir = Output(spark, output)
    summary = stages.prepare(CustomerBase.read(spark, source, settings), output_dir)
    return stages.run_historical_valuation(summary, output_dir, settings).drop(
        "actual_future_purchases"
    )


def probabilistic_clv_job(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Fit and save both models, predict purchases and CLV, and validate on the holdout."""
    summary_columns = ["customer_id", *segments.RFM_COLUMNS]
    summary = CustomerBase.read(spark, source, settings).stored(
        *summary_columns, "actual_future_purchases"
    )
    output_dir = Output(spark, output)
    quantiles = QuantileCache(stages.QUANTILE_LEVELS)
    return stages.run_model_valuation(summary, output_dir, settings, quantiles).select(
        *summary_columns,
        "predicted_purchases",
        "prob_alive",
        "predicted_avg_value",
        "bgnbd_clv",
        "clv_segment",
        "actual_future_purchases",
    )


def segment_customers_job(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Segment customers with the configured models, and write the predictions and summary."""
    output_dir = Output(spark, output)
    playbook = read_playbook(spark, source, settings)
    scored_df = CustomerBase.read(spark, source, settings).stored(
        *(name for name in segments.PREDICTION_COLUMNS if not name.endswith("_segment"))
    )
    segmented_df = segments.with_tier_and_segment(scored_df)
    totals = materialise(segments.aggregate_segment_totals(segmented_df))
    stages.publish_segments(segmented_df, totals, output_dir, playbook)
    return stages.read_predictions(output_dir, segmented_df)


def publish_report_tables(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Score the customers once, write all report tables, and return the size of each."""
    output_dir = Output(spark, output)
    playbook = read_playbook(spark, source, settings)
    columns = [
        "customer_id",
        "prob_alive",
        "predicted_purchases",
        "actual_future_purchases",
    ]
    scored_df = CustomerBase.read(spark, source, settings).stored(
        *columns, *segments.MEDIAN_LEVELS
    )
    quantiles = QuantileCache(stages.QUANTILE_LEVELS)
    segmented_df = segments.with_segment(scored_df, quantiles)
    totals = materialise(segments.aggregate_segment_totals(segmented_df))
    reports = stages.publish_reports(
        segmented_df, totals, output_dir, playbook, quantiles
    )
    return stages.summarise_report_sizes(reports)
