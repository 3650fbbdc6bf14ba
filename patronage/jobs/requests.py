"""Jobs that validate and score customer metrics submitted by other retailers."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import requests
from patronage.runtime import run_concurrently, materialise
from patronage.settings import DEFAULTS, PARAMETER_NAMES, Settings
from patronage.sources.output import Output
from patronage.sources.readers import read_table

log = logging.getLogger(__name__)

REQUEST_COLUMNS = ("request_id", "model_id", "customer_ref", "status")
UNDEFINED_MEAN_TABLE = "models_without_mean"


def check_model_inputs(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count the violations of each model input rule, and write the invalid requests."""
    validated_df = requests.validate_requests(
        read_table(spark, source, "scoring_requests")
    )
    Output(spark, output).write_table(
        "offending_requests", validated_df.filter("size(broken_rules) > 0")
    )
    return requests.count_rule_violations(validated_df)


def score_requests_job(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Score each request with the stored model it references, and quarantine invalid requests."""
    output_dir = Output(spark, output)
    models = read_table(spark, source, "stored_models")
    validated_df = requests.validate_requests(
        read_table(spark, source, "scoring_requests")
    )
    status_df = materialise(requests.with_status(validated_df, models))
    is_valid = F.col("status") == "ok"
    scored_df = requests.score_requests(
        status_df.filter(is_valid), settings.terms, settings.forecast_days
    )
    tasks = [
        partial(
            output_dir.write_table,
            "scores",
            scored_df.select(*REQUEST_COLUMNS, *requests.SCORE_COLUMNS),
        ),
        partial(
            output_dir.write_table,
            "rejected",
            status_df.filter(~is_valid).drop(*PARAMETER_NAMES),
        ),
        partial(_warn_on_undefined_means, models, output_dir),
    ]
    scores, rejected_df, _ = run_concurrently(spark, tasks)
    return scores.unionByName(
        rejected_df.select(*REQUEST_COLUMNS), allowMissingColumns=True
    )


def _warn_on_undefined_means(models: DataFrame, output: Output) -> None:
    affected_models = output.write_table(
        UNDEFINED_MEAN_TABLE, requests.filter_valid_models(models).filter("q <= 1")
    )
    if count := affected_models.count():
        log.warning(
            "%d models have q at most 1, and give one-time buyers negative or missing values; "
            "%s lists them",
            count,
            output.path(UNDEFINED_MEAN_TABLE),
        )
