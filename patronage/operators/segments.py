"""Assignment and summaries of the four strategic segments, based on historical and model CLV."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.basics import (
    constant_array,
    double,
    ordinal,
    share_of_report,
    total,
)
from patronage.operators.frames import fill_missing_labels
from patronage.operators.historical import with_simple_clv
from patronage.operators.quantiles import QuantileMethod, exact_quantiles
from patronage.operators.scoring import with_model_clv
from patronage.operators.tiers import QUARTILES, assign_tier
from patronage.runtime import create_local_df
from patronage.settings import STANDARD_MODELS, DEFAULT_TERMS, Models, ValuationTerms
from patronage.sources.schemas import TABLES, ddl

# Segments in reporting order: high on both CLVs, on historical only, on model only, on neither.
SEGMENTS = ("Champions", "At Risk", "Rising Stars", "Dormant")
CHAMPIONS, AT_RISK, RISING_STARS, DORMANT = SEGMENTS

STANDARD_PLAYBOOK = (
    (
        CHAMPIONS,
        "retain",
        "HIGH",
        "Look after them personally and let them see new ranges first.",
    ),
    (
        AT_RISK,
        "win back",
        "HIGH",
        "Get in touch soon, with an offer on what they used to buy.",
    ),
    (
        RISING_STARS,
        "nurture",
        "MEDIUM",
        "Help them find more of the range while the habit forms.",
    ),
    (
        DORMANT,
        "reactivate",
        "LOW",
        "Try the cheapest channel twice, then leave them alone.",
    ),
)

SIMPLE_COLUMNS = ("simple_clv_npv", "orders_per_year", "simple_segment", "age_years")
MODEL_COLUMNS = (
    "bgnbd_clv",
    "prob_alive",
    "predicted_purchases",
    "predicted_avg_value",
)
RFM_COLUMNS = ("frequency", "recency", "t_days", "monetary")
PREDICTION_COLUMNS = (
    "customer_id",
    *SIMPLE_COLUMNS,
    *MODEL_COLUMNS,
    *RFM_COLUMNS,
    "strategic_segment",
)
MEDIAN_LEVELS = {"simple_clv_npv": [0.5], "bgnbd_clv": [0.5]}


def standard_playbook(spark: SparkSession) -> DataFrame:
    """Return the default action for each segment, for use when no custom playbook is supplied."""
    return create_local_df(spark, STANDARD_PLAYBOOK, ddl(TABLES["segment_playbook"]))


def with_simple_and_model_clv(
    summary: DataFrame,
    models: Models = STANDARD_MODELS,
    terms: ValuationTerms = DEFAULT_TERMS,
) -> DataFrame:
    """Add both the historical and the model CLV columns without a join."""
    return with_model_clv(with_simple_clv(summary, terms), models, terms)


def combine_valuations(simple_clv: DataFrame, model_clv: DataFrame) -> DataFrame:
    """Join separately computed valuations, renaming the historical tier to ``simple_segment``."""
    historical = simple_clv.withColumnRenamed("clv_segment", "simple_segment")
    predicted = model_clv.drop("clv_segment")
    return historical.select("customer_id", *SIMPLE_COLUMNS).join(
        predicted, "customer_id"
    )


def with_segment_at_medians(scored: DataFrame) -> DataFrame:
    """Add ``strategic_segment`` using each row's ``simple_median`` and ``model_median``.

    A value equal to its median counts as high, and a missing value counts as low.
    """
    is_simple_high = F.expr("nanvl(simple_clv_npv, NULL) >= simple_median")
    is_model_high = F.expr("nanvl(bgnbd_clv, NULL) >= model_median")
    segment = (
        F.when(is_simple_high & is_model_high, CHAMPIONS)
        .when(is_simple_high, AT_RISK)
        .when(is_model_high, RISING_STARS)
        .otherwise(DORMANT)
    )
    return scored.withColumn("strategic_segment", segment)


def with_segment_at_thresholds(
    scored: DataFrame, simple_median: float | None, model_median: float | None
) -> DataFrame:
    """Add the given medians as columns and use them to assign ``strategic_segment``."""
    medians = {
        "simple_median": double(simple_median),
        "model_median": double(model_median),
    }
    return with_segment_at_medians(scored.withColumns(medians))


def with_segment(
    scored: DataFrame, quantiles: QuantileMethod = exact_quantiles
) -> DataFrame:
    """Segment customers at both CLV medians, which are exact unless another method is given.

    ``scored`` should be materialised.
    """
    medians = quantiles(scored, MEDIAN_LEVELS)
    return with_segment_at_thresholds(
        scored, *medians["simple_clv_npv"], *medians["bgnbd_clv"]
    )


def with_tier_and_segment(scored: DataFrame) -> DataFrame:
    """Add the historical tier (``simple_segment``) and strategic segment in shared quantile passes.

    ``scored`` should be materialised.
    """
    quantiles = exact_quantiles(scored, MEDIAN_LEVELS | {"simple_clv_npv": QUARTILES})
    edges, (model_median,) = quantiles["simple_clv_npv"], quantiles["bgnbd_clv"]
    tiered = scored.withColumn("simple_segment", assign_tier("simple_clv_npv", edges))
    return with_segment_at_thresholds(tiered, edges[QUARTILES.index(0.5)], model_median)


def aggregate_segment_totals(segmented: DataFrame) -> DataFrame:
    """Aggregate each non-empty segment for the scorecard, distribution and comparison reports."""
    return segmented.groupBy("strategic_segment").agg(
        *portfolio_aggregates(),
        F.avg("bgnbd_clv").alias("avg_clv"),
        F.avg("prob_alive").alias("avg_prob_alive"),
    )


def portfolio_aggregates() -> list[Column]:
    """Return aggregate expressions for the customer count and both CLV totals."""
    sums = F.sum("simple_clv_npv").alias("simple_total"), F.sum("bgnbd_clv").alias(
        "total_clv"
    )
    return [F.count("*").alias("customers"), *sums]


def segment_scorecard(totals: DataFrame) -> DataFrame:
    """Report size, CLV and probability of being active for all four segments.

    ``totals`` is the output of ``aggregate_segment_totals``.
    """
    all_segments = fill_missing_labels(
        totals, "strategic_segment", SEGMENTS, zero=["customers", "total_clv"]
    )
    return all_segments.select(
        "strategic_segment",
        ordinal("strategic_segment", SEGMENTS).alias("segment_order"),
        "customers",
        share_of_report("customers").alias("share_of_base"),
        "avg_clv",
        "total_clv",
        share_of_report("total_clv").alias("share_of_portfolio"),
        "avg_prob_alive",
    ).orderBy("segment_order")


def segment_distribution(totals: DataFrame) -> DataFrame:
    """Report each non-empty segment's share of customers and of model CLV.

    ``totals`` is the output of ``aggregate_segment_totals``.
    """
    size_window = Window.orderBy(F.desc("customers"), "strategic_segment")
    return totals.select(
        "strategic_segment",
        F.row_number().over(size_window).alias("size_rank"),
        "customers",
        share_of_report("customers").alias("customer_share"),
        "total_clv",
        share_of_report("total_clv").alias("clv_share"),
    )


def with_segment_details(segmented: DataFrame, details: DataFrame) -> DataFrame:
    """Add columns from a lookup table with at most one row per segment; null if unmatched."""
    detail_rows = details.filter(F.col("strategic_segment").isin(*SEGMENTS)).collect()
    by_segment = {row.strategic_segment: row.asDict() for row in detail_rows}
    row_type = details.drop("strategic_segment").schema.simpleString()
    lookup_array = constant_array(map(by_segment.get, SEGMENTS), row_type)
    matched_row = F.element_at(lookup_array, ordinal("strategic_segment", SEGMENTS))
    return segmented.withColumn("details", matched_row).select(
        *segmented.columns, "details.*"
    )


def get_segment_actions(playbook: DataFrame) -> DataFrame:
    """Return the playbook rows for the four segments, in reporting order."""
    order = ordinal("strategic_segment", SEGMENTS)
    return playbook.filter(order > 0).orderBy(order)


def campaign_list(segmented: DataFrame, playbook: DataFrame) -> DataFrame:
    """Return every customer with their segment's action, or null if the playbook has no entry."""
    return with_segment_details(segmented, playbook).select(
        "customer_id",
        "strategic_segment",
        "bgnbd_clv",
        "prob_alive",
        "next_action",
        "budget_priority",
        "strategy",
    )


def model_comparison(totals: DataFrame) -> DataFrame:
    """Return one row comparing the two CLV totals from ``portfolio_aggregates``.

    ``overestimate_share`` is their difference as a share of the historical total.
    """
    simple_total = total("simple_total")
    model_total = total("total_clv")
    return totals.agg(
        total("customers").alias("customers"),
        simple_total.alias("simple_total"),
        model_total.alias("model_total"),
        (simple_total - model_total).alias("difference"),
        F.try_divide(simple_total - model_total, simple_total).alias(
            "overestimate_share"
        ),
    )
