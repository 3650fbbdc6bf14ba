"""Customer lifetime value (CLV) from the historical formula and from the configured models."""

from pyspark.sql import DataFrame, SparkSession

from patronage.errors import InputError
from patronage.operators import historical, intervals, scoring
from patronage.operators.cleaning import clean_lines, filter_invoiced_lines
from patronage.operators.periods import find_periods
from patronage.operators.quantiles import exact_quantiles
from patronage.operators.skew import salted_join
from patronage.operators.summary import summarise_orders
from patronage.operators.tiers import with_approximate_tier, with_tier
from patronage.operators.totals import aggregate_orders
from patronage.plans.base import CustomerBase
from patronage.runtime import materialise
from patronage.settings import DEFAULTS, ColumnMapping, Settings
from patronage.sources.readers import as_invoice_lines, read_raw_table, read_table

# Column mapping for the TPC-H schema. Returned line items are treated as cancellations.
WAREHOUSE_MAPPING = ColumnMapping(
    columns={
        "invoice_no": "o_orderkey",
        "customer_id": "o_custkey",
        "invoice_date": "o_orderdate",
        "quantity": "l_quantity",
        "unit_price": "try_divide(l_extendedprice, l_quantity)",
    },
    cancelled="l_returnflag = 'R'",
)


def simple_tier_summary(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise historical CLV by quartile tier and for the whole portfolio."""
    base = CustomerBase.read(spark, source, settings)
    clv_df = base.stored("simple_clv_npv", "monetary", "orders_per_year")
    return historical.summarise_simple_tiers(with_tier(clv_df, "simple_clv_npv"))


def mapped_source_clv(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    line_key: str = "lineitem.l_orderkey",
    order_key: str = "orders.o_orderkey",
) -> DataFrame:
    """Compute historical CLV from a warehouse with separate order and line item tables.

    ``line_key`` and ``order_key`` give the join keys as ``table.column``. Joined rows are converted
    to invoice lines using ``settings.mapping``, falling back to ``WAREHOUSE_MAPPING``.
    """
    items_df, headers_df = (
        _read_with_join_key(spark, source, key) for key in (line_key, order_key)
    )
    joined_df = salted_join(items_df, headers_df, ["join_key"], "inner")
    lines_df = as_invoice_lines(joined_df, settings.mapping or WAREHOUSE_MAPPING)

    # The split must be computed before the summary. Checkpoint the orders to avoid a second join.
    orders_df = materialise(aggregate_orders(clean_lines(lines_df)))
    periods = find_periods(orders_df, settings.train_fraction).with_split_at(
        settings.split_at
    )
    summary_df = summarise_orders(filter_invoiced_lines(orders_df), periods.split)
    clv_df = historical.with_simple_clv(summary_df, settings.terms).select(
        "customer_id", "n_orders", "recency", "t_days", "monetary", "simple_clv_npv"
    )
    return with_tier(materialise(clv_df), "simple_clv_npv")


def product_margin_clv(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each customer's historical CLV using the margins of the products they bought."""
    base = CustomerBase.read(spark, source, settings)
    catalog_df = read_table(spark, source, "stock_catalog")
    return historical.product_margin_clv(
        base.clean, catalog_df, base.periods.split, settings.terms
    )


def approx_clv_tiers(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign historical CLV tiers using single-pass approximate quartiles."""
    clv_df = CustomerBase.read(spark, source, settings).stored(
        "customer_id", "simple_clv_npv"
    )
    return with_approximate_tier(clv_df, "simple_clv_npv")


def purchase_forecast(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's P(alive) and predicted purchases."""
    return CustomerBase.read(spark, source, settings).customers(
        "customer_id",
        "frequency",
        "recency",
        "t_days",
        "prob_alive",
        "predicted_purchases",
    )


def forecast_profile(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report mean predicted purchases and how many customers are likely still active."""
    return scoring.profile_forecast(purchase_forecast(spark, source, settings))


def model_clv(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each customer's expected order value, discounted model CLV and quartile tier."""
    base = CustomerBase.read(spark, source, settings)
    return with_tier(
        base.stored("customer_id", "predicted_avg_value", "bgnbd_clv"), "bgnbd_clv"
    )


def model_portfolio_stats(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the mean, total and exact median model CLV across all customers."""
    clv_df = CustomerBase.read(spark, source, settings).stored("bgnbd_clv")
    (median,) = exact_quantiles(clv_df, {"bgnbd_clv": [0.5]})["bgnbd_clv"]
    return scoring.compute_portfolio_stats(clv_df, median)


def model_tier_summary(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise CLV, P(alive) and predicted purchases by model CLV tier."""
    base = CustomerBase.read(spark, source, settings)
    clv_df = base.stored("bgnbd_clv", "prob_alive", "predicted_purchases")
    return scoring.summarise_model_tiers(with_tier(clv_df, "bgnbd_clv"))


def customer_clv_intervals(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    coverage: float = intervals.COVERAGE,
    draws: int = intervals.NUM_DRAWS,
) -> DataFrame:
    """Estimate a prediction interval for each customer's discounted CLV."""
    clv_df = CustomerBase.read(spark, source, settings).stored(
        "customer_id", "frequency", "t_days", "monetary", "prob_alive", "bgnbd_clv"
    )
    return intervals.estimate_clv_intervals(
        clv_df, settings.models, settings.terms, coverage, draws
    )


def _read_with_join_key(
    spark: SparkSession, source: str, table_and_key: str
) -> DataFrame:
    table_name, _, key_column = table_and_key.partition(".")
    df = read_raw_table(spark, source, table_name)
    if key_column not in df.columns:
        raise InputError(f"the table {table_name} has no column {key_column}")
    return df.withColumn("join_key", df[key_column])
