"""Marketing queries for campaign targeting, suppression and attribution."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import campaigns, segments, suggestions, waits
from patronage.plans.base import CustomerBase, read_playbook
from patronage.settings import DEFAULTS, Settings
from patronage.sources.readers import read_table


def campaign_list(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every customer with their segment's action, strategy and budget priority."""
    segmented_df = CustomerBase.read(spark, source, settings).segmented(
        "customer_id", "prob_alive"
    )
    return segments.campaign_list(segmented_df, read_playbook(spark, source, settings))


def win_back_list(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank At Risk customers by the value that reactivation would add, with their top product."""
    base = CustomerBase.read(spark, source, settings)
    segmented_df = base.segmented(
        "customer_id", "last_purchase", "prob_alive", "clv_if_alive"
    )
    return campaigns.win_back_list(segmented_df, base.clean, base.periods)


def retention_budget(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the maximum worthwhile retention and win-back spend for each segment."""
    base = CustomerBase.read(spark, source, settings)
    return campaigns.retention_budget(base.segmented("prob_alive", "clv_if_alive"))


def rising_star_suggestions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend to each Rising Star the five unpurchased products most similar to their purchases."""
    return _recommend_for_rising_stars(CustomerBase.read(spark, source, settings))


def suggestion_validation(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the holdout hit rate of Rising Star recommendations with a popularity baseline."""
    base = CustomerBase.read(spark, source, settings)
    return suggestions.compute_holdout_uptake(
        _recommend_for_rising_stars(base), base.clean, base.periods
    )


def lapse_deadlines(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the days left to contact each active repeat buyer before they have likely churned."""
    scored_df = CustomerBase.read(spark, source, settings).customers(
        "customer_id", "frequency", "recency", "t_days", "prob_alive", "bgnbd_clv"
    )
    return campaigns.lapse_deadlines(scored_df, settings.models.purchase)


def time_to_next_purchase(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the time to next purchase and how repurchase probability declines with inactivity."""
    base = CustomerBase.read(spark, source, settings)
    return waits.estimate_return_curves(base.clean, base.extent.end)


def dormant_suppression(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List Dormant customers, flagging those who did not respond to two reactivation attempts."""
    base = CustomerBase.read(spark, source, settings)
    contacts = read_table(spark, source, "campaign_contacts")
    segmented_df = base.segmented("customer_id")
    return campaigns.dormant_suppression(
        segmented_df, base.clean, contacts, base.periods
    )


def campaign_attribution(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare retention spend with subsequent holdout revenue, by segment and channel."""
    base = CustomerBase.read(spark, source, settings)
    contacts = read_table(spark, source, "campaign_contacts")
    segmented_df = base.segmented("customer_id")
    return campaigns.campaign_attribution(
        segmented_df, base.clean, contacts, base.periods
    )


def _recommend_for_rising_stars(base: CustomerBase) -> DataFrame:
    rising_stars = base.segmented("customer_id").filter(
        f"strategic_segment = '{segments.RISING_STARS}'"
    )
    return suggestions.recommend_products(
        rising_stars, base.clean.filter(base.periods.in_training())
    )
