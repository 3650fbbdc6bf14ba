"""Portfolio finance reports: scenarios, monthly forecasts, country breakdowns and concentration."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from patronage.functions.basics import (
    as_sql,
    is_positive,
    nan_as_null,
    report_total,
    total,
)
from patronage.functions.clock import elapsed_days, month_start
from patronage.functions.purchases import discounted_purchases_if_alive, prob_alive
from patronage.functions.spend import expected_order_value
from patronage.operators.frames import fill_missing_labels
from patronage.operators.historical import with_simple_clv
from patronage.operators.quantiles import exact_quantiles
from patronage.operators.ranking import aggregate_with_median, with_position
from patronage.operators.scoring import forecast_by_period
from patronage.operators.segments import AT_RISK
from patronage.operators.skew import salted_join
from patronage.runtime import iter_row_chunks, materialise, create_local_df
from patronage.settings import DAYS_PER_MONTH, Models, PurchaseModel, ValuationTerms

SCENARIOS_PER_PASS = 64
SCENARIO_RESULT_SCHEMA = (
    "scenario_id bigint, simple_total double, model_total double, model_median double, "
    "moved_customers bigint"
)


def scenario_valuation(
    summary: DataFrame, scenarios: DataFrame, models: Models, terms: ValuationTerms
) -> DataFrame:
    """Value the portfolio per valid scenario and count segment changes relative to ``terms``."""
    valid_scenarios = scenarios.filter(
        is_positive("margin")
        & (nan_as_null("discount_rate") >= 0)
        & (F.col("horizon_years") >= 1)
    )
    results = (
        _evaluate_scenarios(summary, chunk, models, terms)
        for chunk in iter_row_chunks(valid_scenarios, SCENARIOS_PER_PASS)
    )
    return reduce(DataFrame.unionByName, results)


def _evaluate_scenarios(
    summary: DataFrame, scenarios: Sequence[Row], models: Models, terms: ValuationTerms
) -> DataFrame:
    """Evaluate a batch of scenarios, scoring the customers only once.

    The margin scales all values uniformly, as does every term in the historical formula. Model
    CLV is therefore computed once per distinct discount rate and horizon, the only inputs that
    can change a customer's segment.
    """

    def to_unit_margin_terms(scenario: Row | ValuationTerms) -> ValuationTerms:
        return ValuationTerms(1.0, scenario.discount_rate, scenario.horizon_years)

    distinct_terms = list(dict.fromkeys(map(to_unit_margin_terms, [terms, *scenarios])))
    value_cols = [f"value_{i}" for i in range(len(distinct_terms))]
    scores = {
        "per_purchase": prob_alive(models.purchase)
        * expected_order_value(models.spend),
        "purchases": discounted_purchases_if_alive(models.purchase, distinct_terms),
    }
    scored = materialise(
        with_simple_clv(
            summary, ValuationTerms(margin=1.0, discount_rate=0.0, horizon_years=1)
        )
        .withColumns(scores)
        .selectExpr(
            "simple_clv AS yearly_revenue",
            *(
                f"per_purchase * purchases[{i}] AS {name}"
                for i, name in enumerate(value_cols)
            ),
        )
    )
    medians = exact_quantiles(scored, dict.fromkeys(value_cols, [0.5]))
    is_high = {
        name: f"({name} >= {as_sql(medians[name][0])}) IS TRUE" for name in value_cols
    }
    was_high = is_high[value_cols[0]]
    totals = scored.agg(
        F.sum("yearly_revenue").alias("yearly_revenue"),
        *(total(name).alias(name) for name in value_cols),
        *(
            F.expr(f"count_if(({is_high[name]}) <> ({was_high})) AS moved_{name}")
            for name in value_cols
        ),
    ).first()

    def build_result_row(scenario: Row) -> tuple:
        name = value_cols[distinct_terms.index(to_unit_margin_terms(scenario))]
        margin = scenario.margin
        (median,) = medians[name]
        return (
            scenario.scenario_id,
            margin
            * totals.yearly_revenue
            * to_unit_margin_terms(scenario).annuity_factor,
            margin * totals[name],
            median and margin * median,
            totals[f"moved_{name}"],
        )

    results = (
        map(build_result_row, scenarios) if totals.yearly_revenue is not None else []
    )
    return create_local_df(summary.sparkSession, results, SCENARIO_RESULT_SCHEMA)


def forecast_monthly_value(
    segmented: DataFrame, model: PurchaseModel, terms: ValuationTerms
) -> DataFrame:
    """Forecast purchases, revenue and discounted margin per segment and month."""
    monthly_forecast = forecast_by_period(
        segmented,
        model,
        periods=12 * terms.horizon_years,
        period_days=DAYS_PER_MONTH,
        by=["strategic_segment"],
        expected_revenue="predicted_avg_value",
    )
    compound_factor = F.pow(F.lit(1 + terms.discount_rate / 12), "month_no")
    running_window = Window.partitionBy("strategic_segment").orderBy("month_no")
    return (
        monthly_forecast.withColumnRenamed("period_no", "month_no")
        .withColumn(
            "discounted_margin",
            F.col("expected_revenue") * terms.margin / compound_factor,
        )
        .withColumn("cumulative_clv", F.sum("discounted_margin").over(running_window))
    )


def with_home_country(summary: DataFrame, clean_lines: DataFrame) -> DataFrame:
    """Add ``home_country``, the minimum country among lines dated exactly ``first_purchase``.

    No line with an invoice number predates ``first_purchase``, so the earliest per country is
    sufficient. Lines without an invoice number can predate it, so all their timestamps are kept.
    """
    unnumbered_line_time = F.when(F.isnull("invoice_no"), F.col("invoice_date"))
    country_candidates = (
        clean_lines.filter("country IS NOT NULL")
        .groupBy("customer_id", "country", unnumbered_line_time)
        .agg(F.min("invoice_date").alias("first_purchase"))
        .groupBy("customer_id", "first_purchase")
        .agg(F.min("country").alias("home_country"))
    )
    return summary.join(country_candidates, ["customer_id", "first_purchase"], "left")


def aggregate_clv_by_country_and_cohort(segmented: DataFrame) -> DataFrame:
    """Aggregate CLV by home country and first-purchase month, with subtotals.

    ``segmented`` should be materialised.
    """
    grouping_sets_sql = """stack(4,
        'both', home_country, cohort,
        'country', home_country, NULL,
        'cohort', NULL, cohort,
        'total', NULL, NULL
    ) AS (group_level, home_country, cohort_month)"""
    stacked = segmented.withColumn("cohort", month_start("first_purchase")).selectExpr(
        "customer_id",
        "simple_clv_npv",
        "bgnbd_clv",
        "strategic_segment",
        grouping_sets_sql,
    )
    keys = ["group_level", "home_country", "cohort_month"]
    groups = aggregate_with_median(
        stacked,
        keys,
        "bgnbd_clv",
        "median_clv",
        F.count("*").alias("customers"),
        F.count_if(F.col("strategic_segment") == AT_RISK).alias("at_risk"),
        F.avg("simple_clv_npv").alias("avg_simple_clv"),
        F.avg("bgnbd_clv").alias("avg_clv"),
        F.sum("bgnbd_clv").alias("total_clv"),
    )
    return groups.select(
        *keys,
        "customers",
        "at_risk",
        "avg_simple_clv",
        "avg_clv",
        "median_clv",
        "total_clv",
    )


def acquisition_payback(
    scored: DataFrame, orders: DataFrame, model: PurchaseModel, terms: ValuationTerms
) -> DataFrame:
    """Compute cumulative discounted margin per customer by home country and month of tenure.

    Elapsed months use actual ``orders`` and the remaining months use the forecast.
    ``scored`` should be materialised.
    """
    months = 12 * terms.horizon_years
    keys = ["home_country", "month_no"]
    expected = forecast_by_period(
        scored,
        model,
        months,
        DAYS_PER_MONTH,
        keys[:1],
        True,
        expected="predicted_avg_value",
    ).withColumnRenamed("period_no", "month_no")
    customers = scored.select("customer_id", "home_country", "first_purchase")
    tenure_month = (
        elapsed_days("first_purchase", "invoice_date") / DAYS_PER_MONTH
    ).cast("int") + 1
    realised = salted_join(materialise(orders), customers, ["customer_id"], "inner")
    realised = realised.select(
        "home_country", tenure_month.alias("month_no"), "order_value"
    )
    acquisitions = scored.selectExpr("home_country", "1 AS month_no", "1 AS arrival")
    combined = reduce(
        lambda a, b: a.unionByName(b, True), [expected, realised, acquisitions]
    )
    by_month = combined.filter(F.col("month_no") <= months).groupBy(*keys)
    by_month = by_month.agg(
        F.count("arrival").alias("customers"),
        total("order_value").alias("realised_revenue"),
        total("expected").alias("expected_revenue"),
    )
    running_window = Window.partitionBy("home_country").orderBy("month_no")
    margin = terms.margin * F.expr("realised_revenue + expected_revenue")
    cumulative_margin = F.sum(
        margin / F.pow(F.lit(1 + terms.discount_rate / 12), "month_no")
    ).over(running_window)
    customer_count = F.sum("customers").over(running_window)
    return by_month.withColumns(
        {
            "customers": customer_count,
            "break_even_cost": cumulative_margin / customer_count,
        }
    )


def value_concentration(scored: DataFrame) -> DataFrame:
    """Compute the model CLV of the top 1 to 100 percent of customers, and the Gini coefficient.

    On sorted values, the sum of all pairwise differences reduces to a position-weighted sum.
    ``scored`` should be materialised.
    """
    ranked, customer_count = with_position(scored, F.desc("bgnbd_clv"), "customer_id")
    percent = F.expr(f"int(100 * position DIV {max(customer_count, 1)}) + 1").alias(
        "top_percent"
    )
    buckets = ranked.groupBy(percent).agg(
        F.count("*").alias("customers"),
        F.sum("bgnbd_clv").alias("clv"),
        F.min("bgnbd_clv").alias("entry_clv"),
        F.sum(F.expr(f"({customer_count - 1} - 2 * position) * bgnbd_clv")).alias(
            "lead"
        ),
    )
    running_window = Window.orderBy("top_percent")
    cumulative_clv = F.sum("clv").over(running_window)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_clv = F.sum("clv").over(full_window)
    percents = range(1, 101) if customer_count else []
    return fill_missing_labels(
        buckets, "top_percent", percents, zero=["customers"]
    ).select(
        "top_percent",
        F.sum("customers").over(running_window).alias("customers"),
        cumulative_clv.alias("cumulative_clv"),
        F.min("entry_clv").over(running_window).alias("entry_clv"),
        F.try_divide(cumulative_clv, total_clv).alias("clv_share"),
        F.try_divide(report_total("lead"), total_clv * customer_count).alias("gini"),
    )
