"""Jobs that train and evaluate ML challenger models for the segments and valuations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.learning import clusters, supervised
from patronage.operators.ranking import compute_roc_auc, compute_correlations
from patronage.operators.segments import RFM_COLUMNS
from patronage.plans.base import CustomerBase
from patronage.settings import DEFAULTS, Settings
from patronage.sources.output import Output


def rfm_clusters(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Fit four customer clusters on frequency, inactivity and spend, and report the centroids."""
    rfm_df = CustomerBase.read(spark, source, settings).stored(
        "customer_id", *RFM_COLUMNS
    )
    features = clusters.standardise(rfm_df)
    clustered_df = clusters.with_cluster(features, clusters.fit_centroids(features))
    Output(spark, output).report(
        "clusters", {"Clusters": clusters.cluster_profile(clustered_df)}
    )
    return clustered_df


def repurchase_classifier(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Predict holdout repurchases out of sample, and compare ROC AUC with the purchase model."""
    base = CustomerBase.read(spark, source, settings)
    summary = base.customers(
        "customer_id", *RFM_COLUMNS, "actual_future_purchases", "predicted_purchases"
    )
    model = settings.models.purchase
    holdout_days = base.periods.holdout_days
    scored_df = supervised.predict_repurchase_probability(summary, model, holdout_days)
    auc_df = compute_roc_auc(
        scored_df, ["repurchase_chance", "predicted_purchases"], "bought_again"
    )
    Output(spark, output).report("repurchase", {"Area under the ROC curve": auc_df})
    return scored_df.select(
        "customer_id", "bought_again", "fold_no", "repurchase_chance"
    )


def holdout_revenue_model(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Predict each customer's holdout revenue out of sample, and report MAE and correlation."""
    base = CustomerBase.read(spark, source, settings)
    summary = base.customers("customer_id", *RFM_COLUMNS, "holdout_revenue")
    model = settings.models.purchase
    holdout_days = base.periods.holdout_days
    scored_df = supervised.predict_revenue(summary, model, holdout_days)
    report = {
        "Error": scored_df.agg(
            F.expr("avg(abs(holdout_revenue - predicted_revenue)) AS mae")
        ),
        "Correlation": compute_correlations(
            scored_df, "predicted_revenue", "holdout_revenue"
        ),
    }
    Output(spark, output).report("holdout_revenue", report)
    return scored_df.select(
        "customer_id", "holdout_revenue", "fold_no", "predicted_revenue"
    )
