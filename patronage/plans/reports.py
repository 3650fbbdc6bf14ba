"""Executive summary tables and chart datasets."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import charts, segments
from patronage.operators.quantiles import approximate_quantiles
from patronage.plans.base import CustomerBase
from patronage.settings import DEFAULTS, Settings

ACTUAL_PREDICTED_COLUMNS = ("actual_future_purchases", "predicted_purchases")


def segment_scorecard(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise size, CLV and P(alive) for each of the four strategic segments."""
    base = CustomerBase.read(spark, source, settings)
    return segments.segment_scorecard(
        segments.aggregate_segment_totals(base.segmented("prob_alive"))
    )


def segment_distribution(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each segment's share of customers and of model CLV, largest segment first."""
    base = CustomerBase.read(spark, source, settings)
    return segments.segment_distribution(
        segments.aggregate_segment_totals(base.segmented("prob_alive"))
    )


def model_comparison(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much historical CLV overestimates portfolio value relative to model CLV."""
    base = CustomerBase.read(spark, source, settings)
    totals_df = base.customers(*segments.MEDIAN_LEVELS).agg(
        *segments.portfolio_aggregates()
    )
    return segments.model_comparison(totals_df)


def approx_strategic_segments(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign strategic segments using single-pass approximate medians."""
    clv_df = CustomerBase.read(spark, source, settings).stored(
        "customer_id", *segments.MEDIAN_LEVELS
    )
    return segments.with_segment(clv_df, approximate_quantiles).select(
        *clv_df.columns, "strategic_segment", "simple_median", "model_median"
    )


def segment_matrix(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build scatter plot data of historical versus model CLV per customer, with reference lines."""
    base = CustomerBase.read(spark, source, settings)
    return charts.segment_matrix(base.stored("customer_id", *segments.MEDIAN_LEVELS))


def model_agreement_grid(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bin the segment matrix into a density grid that stays small for any number of customers."""
    base = CustomerBase.read(spark, source, settings)
    return charts.build_agreement_grid(base.stored(*segments.MEDIAN_LEVELS))


def frequency_silence_grid(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a heat map of predicted and actual purchases by frequency and months of inactivity."""
    base = CustomerBase.read(spark, source, settings)
    columns = ("frequency", "recency", "t_days", "prob_alive", "bgnbd_clv")
    return charts.build_inactivity_grid(
        base.customers(*columns, *ACTUAL_PREDICTED_COLUMNS)
    )


def segment_scatter_sample(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Draw a deterministic, weighted sample of each segment that is small enough to plot."""
    base = CustomerBase.read(spark, source, settings)
    return charts.sample_by_segment(base.segmented("customer_id"))


def clv_histogram(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build 50-bin and 40-bin histograms of model CLV up to its 95th percentile."""
    return charts.clv_histogram(
        CustomerBase.read(spark, source, settings).stored("bgnbd_clv")
    )


def prob_alive_histograms(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build histograms of P(alive), overall and by segment."""
    base = CustomerBase.read(spark, source, settings)
    return charts.prob_alive_histograms(base.segmented("prob_alive"))


def holdout_predictions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's predicted purchases and actual holdout purchases."""
    base = CustomerBase.read(spark, source, settings)
    return charts.holdout_predictions(
        base.stored("customer_id", *ACTUAL_PREDICTED_COLUMNS)
    )


def purchase_count_histogram(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build histograms of actual and predicted holdout purchases with integer bins."""
    base = CustomerBase.read(spark, source, settings)
    return charts.purchase_count_histogram(base.stored(*ACTUAL_PREDICTED_COLUMNS))


def top_customers(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 20 customers by CLV, with their segment and chart labels."""
    return charts.top_customers(
        CustomerBase.read(spark, source, settings).segmented("customer_id")
    )


def dashboard_kpis(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the dashboard KPIs: customer count, CLV, P(alive) and forecast error."""
    base = CustomerBase.read(spark, source, settings)
    return charts.dashboard_kpis(
        base.customers("bgnbd_clv", "prob_alive", *ACTUAL_PREDICTED_COLUMNS)
    )
