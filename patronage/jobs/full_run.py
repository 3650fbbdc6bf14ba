"""End-to-end valuation pipeline that can be stopped after any stage and resumed."""

from pyspark.sql import DataFrame, SparkSession

from patronage.jobs import stages
from patronage.jobs.progress import ValuationRun
from patronage.settings import DEFAULTS, Settings
from patronage.sources.output import Output


def full_valuation_run(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Run every stage from raw invoice lines to reports, and return the predictions.

    Writes the fitted models, validated CLV, segments, predictions and all reports. Stages already
    completed in the same output directory, with the same input and settings, are skipped.
    """
    output_dir = Output(spark, output)
    run = ValuationRun(source, settings, output_dir)
    run.advance()
    return stages.read_predictions(output_dir, run.segmented())


def resume_valuation_run(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Run the valuation through model fitting, then stop and resume it in a second run.

    This exercises recovery on real data. Returns the segment scorecard written by the second run.
    """
    output_dir = Output(spark, output)
    ValuationRun(source, settings, output_dir).advance(stop_after="fitted_models")
    ValuationRun(source, settings, output_dir).advance()
    return output_dir.read_table("reports/segment_scorecard")
