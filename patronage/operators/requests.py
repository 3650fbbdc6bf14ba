"""Validation and scoring of externally submitted customer RFM values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.basics import is_missing, is_positive
from patronage.operators.scoring import with_model_clv
from patronage.operators.skew import join_lookup_table
from patronage.runtime import repartition_for_compute
from patronage.settings import (
    FORECAST_DAYS,
    PARAMETER_NAMES,
    COLUMN_MODELS,
    DEFAULT_TERMS,
    ValuationTerms,
)

RFM_COLUMNS = ("frequency", "recency", "t_days", "monetary")
SCORE_COLUMNS = (
    "prob_alive",
    "predicted_purchases",
    "predicted_avg_value",
    "bgnbd_clv",
)

# A request with a missing RFM value fails only this rule. Others run all of VALIDATION_RULES.
MISSING_VALUE = "missing_value"
VALIDATION_RULES = {
    "bad_frequency": "frequency < 0 OR frequency % 1 <> 0",
    "bad_age": "t_days <= 0",
    "recency_out_of_range": "recency < 0 OR recency > t_days",
    "recency_without_repeat": "frequency = 0 AND recency <> 0",
    "bad_monetary": "monetary <= 0",
}


def broken_rules() -> Column:
    """Return the names of the rules that a row's ``RFM_COLUMNS`` violate; empty if valid."""
    violations = F.array_compact(
        F.array(
            *(
                F.when(F.expr(condition), name)
                for name, condition in VALIDATION_RULES.items()
            )
        )
    )
    is_incomplete = F.greatest(*map(is_missing, RFM_COLUMNS))
    return F.when(is_incomplete, F.lit([MISSING_VALUE])).otherwise(violations)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate retried requests and add ``broken_rules``."""
    return requests.distinct().withColumn("broken_rules", broken_rules())


def count_rule_violations(validated: DataFrame) -> DataFrame:
    """Count the requests that violate each rule and those that are 'valid'."""
    conditions = {
        name: F.array_contains("broken_rules", name)
        for name in (MISSING_VALUE, *VALIDATION_RULES)
    }
    conditions["valid"] = F.size("broken_rules") == 0
    counts = validated.agg(
        F.count("*").alias("everyone"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    return counts.unpivot("everyone", list(conditions), "rule_name", "requests").select(
        "rule_name",
        "requests",
        F.try_divide("requests", "everyone").alias("request_share"),
    )


def filter_valid_models(models: DataFrame) -> DataFrame:
    """Return the stored models whose seven parameters are all positive."""
    return models.filter(is_positive(*PARAMETER_NAMES)).select(
        "model_id", *PARAMETER_NAMES
    )


def with_status(validated: DataFrame, models: DataFrame) -> DataFrame:
    """Add each request's model parameters and its ``status``: 'ok' or the rejection reason."""
    with_model = join_lookup_table(validated, filter_valid_models(models), ["model_id"])
    status = (
        F.when(F.isnull("r"), "bad_model")
        .when(F.size("broken_rules") > 0, "bad_input")
        .when(F.col("horizon_days") < 0, "bad_horizon")
        .otherwise("ok")
    )
    return with_model.withColumn("status", status)


def score_requests(
    accepted: DataFrame,
    terms: ValuationTerms = DEFAULT_TERMS,
    default_days: int = FORECAST_DAYS,
) -> DataFrame:
    """Add ``SCORE_COLUMNS`` to accepted requests, using each one's model and forecast horizon."""
    days = f"coalesce(horizon_days, {default_days})"
    return with_model_clv(
        repartition_for_compute(accepted, "request_id"), COLUMN_MODELS, terms, days
    )
