"""The five valuation stages. Each writes its own outputs and passes a customer table downstream."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.fitting.models import FittedModels, fit_models
from patronage.functions.basics import total
from patronage.functions.clock import date_of, instant
from patronage.operators import charts, historical, scoring, segments
from patronage.operators.periods import describe_periods
from patronage.operators.quantiles import QuantileCache, QuantileMethod, exact_quantiles
from patronage.operators.summary import profile_customer_base, summarise_periods
from patronage.operators.tiers import QUARTILES, with_tier
from patronage.operators.totals import aggregate_period_totals
from patronage.operators.validation import compute_validation_metrics
from patronage.plans.base import CustomerBase
from patronage.runtime import run_concurrently, materialise, create_local_df
from patronage.settings import OUTLIER_QUANTILE, Settings
from patronage.sources.model_files import save_models
from patronage.sources.output import Output

SUMMARY_FILE = "customer_summary.csv"
PREDICTIONS_FILE = "clv_predictions.csv"
MODELS_FILE = "models.json"
REPORTS = (
    "segment_scorecard",
    "model_comparison",
    "segment_distribution",
    "campaign_list",
    "segment_matrix",
    "clv_histogram",
    "prob_alive_histograms",
    "holdout_predictions",
    "purchase_count_histogram",
    "top_customers",
    "dashboard_kpis",
)

# All CLV quantile levels required by any stage or report.
QUANTILE_LEVELS = (*QUARTILES, OUTLIER_QUANTILE)

# Persists a DataFrame and returns the persisted copy.
PersistFn = Callable[[DataFrame], DataFrame]


def build_customer_summary(totals: DataFrame) -> DataFrame:
    """Build the customer summary with holdout purchases from the totals ``prepare`` persists."""
    return summarise_periods(totals, F.col("split")).drop("holdout_revenue")


def prepare(
    base: CustomerBase, output: Output, keep: PersistFn = materialise
) -> DataFrame:
    """Build and write the customer summary, and report on invoice lines, periods and customers."""
    periods = base.periods
    totals = keep(
        aggregate_period_totals(base.clean, periods).withColumn(
            "split", instant(periods.split)
        )
    )
    summary = build_customer_summary(totals)
    line_stats = totals.agg(
        F.lit(base.extent.raw_lines).alias("raw_lines"),
        total("line_count").alias("clean_lines"),
        F.count("*").alias("customers"),
        date_of(instant(periods.start)).alias("first_date"),
        date_of(instant(periods.end)).alias("last_date"),
    )
    period_counts = totals.agg(
        *(total(name).alias(name) for name in ("train_lines", "holdout_lines"))
    )
    report = {
        "Invoice lines": line_stats,
        "Periods": describe_periods(period_counts, periods),
        "Customers": profile_customer_base(summary),
    }
    run_concurrently(
        output.spark,
        [
            partial(output.write_csv, SUMMARY_FILE, summary),
            partial(output.report, "preparation", report),
        ],
    )
    return summary


def run_historical_valuation(
    summary: DataFrame,
    output: Output,
    settings: Settings,
    quantiles: QuantileMethod = exact_quantiles,
) -> DataFrame:
    """Add the historical CLV and its tier, and report the tiers and the portfolio total."""
    simple_clv_df = historical.with_simple_clv(summary, settings.terms)
    tiered_df = with_tier(simple_clv_df, "simple_clv_npv", quantiles)
    report = {"Historical value by tier": historical.summarise_simple_tiers(tiered_df)}
    output.report("simple_value", report)
    return tiered_df


def run_model_valuation(
    summary: DataFrame,
    output: Output,
    settings: Settings,
    quantiles: QuantileCache,
    keep: PersistFn = materialise,
) -> DataFrame:
    """Fit and save both models, add their scores and tier, and report validation metrics."""
    fits = fit_models(summary, settings.penalizer, settings.scaled_spend)
    save_models(output.spark, output.path(MODELS_FILE), fits.models)
    scores = scoring.with_model_clv(
        summary, fits.models, settings.terms, settings.forecast_days
    )
    persisted_scores = keep(scores)
    tiered_df = with_tier(persisted_scores, "bgnbd_clv", quantiles)
    (median,) = quantiles(persisted_scores, {"bgnbd_clv": [0.5]})["bgnbd_clv"]
    report = {
        "Fitted models": _summarise_fits(fits, output),
        f"Forecast of {settings.forecast_days} days": scoring.profile_forecast(
            persisted_scores
        ),
        "Model value": scoring.compute_portfolio_stats(persisted_scores, median),
        "Model value by tier": scoring.summarise_model_tiers(tiered_df),
        "Forecast against the holdout": compute_validation_metrics(persisted_scores),
    }
    output.report("fitted_models", report)
    return tiered_df


def publish_segments(
    segmented_df: DataFrame, totals: DataFrame, output: Output, playbook: DataFrame
) -> None:
    """Write the predictions file and an executive summary of the segment totals."""
    totals = totals.coalesce(1)
    summary = {
        "Segment scorecard": segments.segment_scorecard(totals),
        "Segment actions": segments.get_segment_actions(playbook.coalesce(1)),
        "Model comparison": segments.model_comparison(totals),
        "Segment distribution": segments.segment_distribution(totals),
    }
    predictions = segmented_df.select(*segments.PREDICTION_COLUMNS)
    run_concurrently(
        output.spark,
        [
            partial(output.write_csv, PREDICTIONS_FILE, predictions),
            partial(output.report, "executive_summary", summary),
        ],
    )


def publish_reports(
    segmented_df: DataFrame,
    totals: DataFrame,
    output: Output,
    playbook: DataFrame,
    quantiles: QuantileMethod,
) -> dict[str, DataFrame]:
    """Write each of ``REPORTS`` to its own directory, and return the written tables by name."""
    totals = totals.coalesce(1)
    builders = {
        "segment_scorecard": partial(segments.segment_scorecard, totals),
        "model_comparison": partial(segments.model_comparison, totals),
        "segment_distribution": partial(segments.segment_distribution, totals),
        "campaign_list": partial(segments.campaign_list, segmented_df, playbook),
        "segment_matrix": partial(charts.segment_matrix, segmented_df, quantiles),
        "clv_histogram": partial(
            charts.clv_histogram, segmented_df, quantiles=quantiles
        ),
        "prob_alive_histograms": partial(charts.prob_alive_histograms, segmented_df),
        "holdout_predictions": partial(charts.holdout_predictions, segmented_df),
        "purchase_count_histogram": partial(
            charts.purchase_count_histogram, segmented_df
        ),
        "top_customers": partial(charts.top_customers, segmented_df),
        "dashboard_kpis": partial(charts.dashboard_kpis, segmented_df),
    }

    def write_report(name: str) -> DataFrame:
        return output.write_table(f"reports/{name}", builders[name]())

    report_dfs = run_concurrently(
        output.spark, [partial(write_report, name) for name in REPORTS]
    )
    return dict(zip(REPORTS, report_dfs, strict=True))


def summarise_report_sizes(reports: dict[str, DataFrame]) -> DataFrame:
    """Return each report's row count and the sum of its ``customers`` column, if present."""

    def compute_size(name: str, report: DataFrame) -> DataFrame:
        customers = F.col("customers") if "customers" in report.columns else F.lit(None)
        return report.agg(
            F.lit(name).alias("report_name"),
            F.count("*").alias("row_count"),
            F.sum(customers.cast("bigint")).alias("customers_sum"),
        )

    return reduce(DataFrame.unionByName, map(compute_size, reports, reports.values()))


def read_predictions(output: Output, segmented_df: DataFrame) -> DataFrame:
    """Read the predictions CSV using the schema of the DataFrame it was written from."""
    return output.read_csv(
        PREDICTIONS_FILE, segmented_df.select(*segments.PREDICTION_COLUMNS).schema
    )


def _summarise_fits(fits: FittedModels, output: Output) -> DataFrame:
    return create_local_df(
        output.spark,
        [
            (model, parameter, value, fit.objective, fit.customers, fit.iterations)
            for model, fit in fits._asdict().items()
            for parameter, value in fit.model._asdict().items()
        ],
        "model string, parameter string, estimate double, objective double, customers bigint, "
        "iterations int",
    )
