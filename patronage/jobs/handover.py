"""Jobs whose steps run independently and share only persisted models and valuations."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronage.jobs import stages
from patronage.operators import segments
from patronage.operators.historical import with_simple_clv
from patronage.operators.scoring import with_model_clv
from patronage.operators.summary import customer_summary
from patronage.operators.tiers import with_tier
from patronage.plans.base import CustomerBase
from patronage.plans.modelling import fit_bgnbd, fit_gamma_gamma, fit_gamma_gamma_scaled
from patronage.runtime import run_concurrently, materialise
from patronage.settings import DEFAULTS, Settings
from patronage.sources.export_records import parse_records
from patronage.sources.model_files import load_models
from patronage.sources.output import Output
from patronage.sources.readers import read_columns, read_table

SCORE_COLUMNS = (
    "prob_alive",
    "predicted_purchases",
    "predicted_avg_value",
    "bgnbd_clv",
)
MODEL_VALUATION_COLUMNS = ("customer_id", *segments.RFM_COLUMNS, *SCORE_COLUMNS)
SIMPLE_VALUATION_COLUMNS = (
    "customer_id",
    "simple_clv_npv",
    "orders_per_year",
    "age_years",
    "clv_segment",
)


def score_export_customers(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Score the customers in the raw export, as of its latest sale, with the configured models."""
    valid_lines = parse_records(read_table(spark, source, "invoice_export")).filter(
        "status = 'ok'"
    )
    base = CustomerBase(
        valid_lines.drop("raw_text", "description"), settings, needs_parsing=True
    )
    return Output(spark, output).write_table("scores", _compute_model_valuation(base))


def fit_then_score_job(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Fit and save both models, then load them and score the customers in the raw export.

    This chains three commands that can also be run separately, passing the output path as --models.
    """
    output_path = Output(spark, output).folder
    fit_fns = fit_bgnbd, (
        fit_gamma_gamma_scaled if settings.scaled_spend else fit_gamma_gamma
    )
    run_concurrently(
        spark,
        [partial(fit_fn, spark, source, settings, output_path) for fit_fn in fit_fns],
    )
    scoring_settings = replace(settings, models=load_models(spark, output_path))
    return score_export_customers(spark, source, scoring_settings, output_path)


def combine_valuations_job(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    simple_valuation: str | None = None,
    model_valuation: str | None = None,
) -> DataFrame:
    """Segment the customers present in both persisted valuations, and write the predictions.

    If no Parquet path is given for a valuation, it is first computed from the source and written:
    the historical valuation as of the split date, and the model valuation as of the latest sale.
    """
    output_dir = Output(spark, output)
    if not (simple_valuation and model_valuation):
        base = CustomerBase.read(spark, source, settings)
    if not simple_valuation:
        simple_clv_df = materialise(with_simple_clv(base.summary(), settings.terms))
        output_dir.write_table(
            "simple_valuation", with_tier(simple_clv_df, "simple_clv_npv")
        )
    if not model_valuation:
        output_dir.write_table("model_valuation", _compute_model_valuation(base))
    combined_df = segments.combine_valuations(
        read_columns(
            spark,
            simple_valuation or output_dir.path("simple_valuation"),
            SIMPLE_VALUATION_COLUMNS,
        ),
        read_columns(
            spark,
            model_valuation or output_dir.path("model_valuation"),
            MODEL_VALUATION_COLUMNS,
        ),
    )
    segmented_df = segments.with_segment(materialise(combined_df))
    output_dir.write_csv(
        stages.PREDICTIONS_FILE, segmented_df.select(*segments.PREDICTION_COLUMNS)
    )
    return stages.read_predictions(output_dir, segmented_df)


def _compute_model_valuation(base: CustomerBase) -> DataFrame:
    summary = customer_summary(base.clean, base.periods.end)
    settings = base.settings
    scored_df = with_model_clv(
        summary, settings.models, settings.terms, settings.forecast_days
    )
    return scored_df.select(*MODEL_VALUATION_COLUMNS)
