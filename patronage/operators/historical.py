"""The historical valuation: every customer keeps ordering at their past rate, and nobody leaves."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.basics import sql_expr, nan_as_null, report_total
from patronage.operators.skew import join_lookup_table
from patronage.operators.summary import summarise_orders
from patronage.operators.tiers import summarise_tiers
from patronage.operators.totals import compute_order_values
from patronage.settings import (
    DAYS_PER_YEAR,
    MIN_AGE_YEARS,
    DEFAULT_TERMS,
    ValuationTerms,
)

SIMPLE_VALUE_COLUMNS = ("age_years", "orders_per_year", "simple_clv", "simple_clv_npv")
NEGLIGIBLE_MARGIN = 1e-9


def with_simple_clv(
    summary: DataFrame, terms: ValuationTerms = DEFAULT_TERMS
) -> DataFrame:
    """Add ``age_years``, ``orders_per_year``, ``simple_clv`` and its present value.

    The order rate uses a minimum age to avoid inflating the annualised rate for new customers.
    """
    age_years = sql_expr("t_days / {year}", year=DAYS_PER_YEAR)
    orders_per_year = F.try_divide(
        "n_orders", F.greatest(age_years, F.lit(MIN_AGE_YEARS))
    )
    yearly_margin = (
        sql_expr("monetary * {margin}", margin=terms.margin) * orders_per_year
    )
    return summary.withColumns(
        {
            "age_years": age_years,
            "orders_per_year": orders_per_year,
            "simple_clv": yearly_margin * terms.horizon_years,
            "simple_clv_npv": yearly_margin * terms.annuity_factor,
        }
    )


def summarise_simple_tiers(tiered: DataFrame) -> DataFrame:
    """Summarise historical CLV by tier, adding the ``portfolio_clv`` total to every row."""
    mean_cols = {"avg_aov": "monetary", "avg_frequency": "orders_per_year"}
    tiers = summarise_tiers(tiered, "simple_clv_npv", **mean_cols)
    return tiers.withColumn("portfolio_clv", report_total("total_clv")).orderBy(
        "tier_order"
    )


def product_margin_clv(
    cleaned_lines: DataFrame,
    catalog: DataFrame,
    as_of: datetime | None,
    terms: ValuationTerms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute each customer's historical CLV at both the flat margin and actual product margins.

    Lines with no unit cost fall back to the flat margin in ``terms``.
    """
    unit_costs = catalog.select(
        "stock_code", nan_as_null("unit_cost").alias("unit_cost")
    )
    line_cost = sql_expr(
        "coalesce(quantity * unit_cost, order_revenue * {rest})", rest=1 - terms.margin
    )
    orders = compute_order_values(
        join_lookup_table(cleaned_lines, unit_costs, ["stock_code"]),
        F.sum(line_cost).alias("goods_cost"),
        F.count_if(F.isnull("unit_cost")).alias("uncosted_lines"),
    )
    summary = summarise_orders(
        orders, as_of, "order_value", "goods_cost", "uncosted_lines"
    )
    raw_margin = F.expr("1 - goods_cost / order_value")
    margin = F.when(F.abs(raw_margin) <= NEGLIGIBLE_MARGIN, 0.0).otherwise(raw_margin)
    return with_simple_clv(summary, terms).select(
        "customer_id",
        "simple_clv_npv",
        F.col("order_value").alias("revenue"),
        "goods_cost",
        "uncosted_lines",
        margin.alias("margin"),
        (F.col("simple_clv_npv") * margin / terms.margin).alias("margin_clv_npv"),
    )
