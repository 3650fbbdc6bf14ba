"""Customer history: monthly snapshots, segment migration and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.clock import (
    elapsed_days,
    instant,
    just_before,
    month_number,
    start_of_month_number,
)
from patronage.functions.purchases import prob_alive
from patronage.operators.cleaning import filter_invoiced_lines
from patronage.operators.occasions import aggregate_purchase_occasions
from patronage.operators.periods import Periods
from patronage.operators.quantiles import exact_quantiles_by
from patronage.operators.segments import MEDIAN_LEVELS, with_segment_at_medians
from patronage.operators.summary import summarise_totals
from patronage.operators.timeline import with_running_aggregates
from patronage.operators.totals import TOTAL_AGGREGATIONS, compute_order_values
from patronage.runtime import materialise, create_local_df
from patronage.settings import (
    ALIVE_PROBABILITY_THRESHOLD,
    DEFAULT_TERMS,
    PurchaseModel,
    ValuationTerms,
)

NEW_CUSTOMER = "New"


def build_monthly_snapshots(cleaned_lines: DataFrame, periods: Periods) -> DataFrame:
    """Build the customer summary as of the start of each month (``snapshot_date``).

    Orders are aggregated once, into the first snapshot that includes them. Running totals then
    cover at most one row per customer and month, and are forward-filled over months without orders.
    """
    last_month = month_number(instant(periods.end))
    invoice_months = (
        compute_order_values(cleaned_lines)
        .withColumn("month", month_number(just_before("invoice_date")) + 1)
        .filter(F.col("month") <= last_month)
        .groupBy("customer_id", "invoice_no", "month")
        .agg(
            F.min("invoice_date").alias("first_purchase"),
            F.max("invoice_date").alias("last_purchase"),
            F.count("*").alias("order_count"),
            F.sum("order_value").alias("revenue"),
        )
    )
    first_month = F.min("month").over(Window.partitionBy("customer_id", "invoice_no"))
    agg_exprs = {
        name: F.expr(f"{agg_func}({name})")
        for name, agg_func in TOTAL_AGGREGATIONS.items()
    }
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    snapshots = (
        invoice_months.withColumn(
            "n_orders", (F.col("month") == first_month).cast("bigint")
        )
        .groupBy("customer_id", "month")
        .agg(*(aggregate.alias(name) for name, aggregate in agg_exprs.items()))
        .withColumns(
            {
                name: aggregate.over(customer_window)
                for name, aggregate in agg_exprs.items()
            }
        )
        .withColumn(
            "valid_until",
            F.coalesce(F.lead("month").over(customer_window) - 1, last_month),
        )
        .withColumn("month", F.explode(F.sequence("month", "valid_until")))
        .withColumn("snapshot_date", start_of_month_number("month"))
    )
    return summarise_totals(
        snapshots, F.col("snapshot_date").cast("timestamp_ntz"), "snapshot_date"
    )


def segment_migration(valued_snapshots: DataFrame) -> DataFrame:
    """Aggregate customer counts and model CLV by snapshot, previous segment and current segment."""
    month = month_number("snapshot_date").alias("month")
    snapshots = materialise(
        valued_snapshots.select(month, "customer_id", *MEDIAN_LEVELS)
    )
    medians_by_month = exact_quantiles_by(snapshots, F.col("month"), MEDIAN_LEVELS)
    medians = create_local_df(
        snapshots.sparkSession,
        [
            (month_no, *values["simple_clv_npv"], *values["bgnbd_clv"])
            for month_no, values in medians_by_month.items()
        ],
        "month int, simple_median double, model_median double",
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    transitions = with_segment_at_medians(
        snapshots.join(F.broadcast(medians), "month")
    ).select(
        start_of_month_number("month").alias("snapshot_date"),
        F.lag("strategic_segment", default=NEW_CUSTOMER)
        .over(customer_window)
        .alias("from_segment"),
        F.col("strategic_segment").alias("to_segment"),
        F.lag("bgnbd_clv", default=0.0).over(customer_window).alias("clv_before"),
        "bgnbd_clv",
    )
    return transitions.groupBy("snapshot_date", "from_segment", "to_segment").agg(
        F.count("*").alias("customers"),
        F.sum("clv_before").alias("clv_before"),
        F.sum("bgnbd_clv").alias("clv_after"),
    )


def cohort_retention(
    cleaned_lines: DataFrame, terms: ValuationTerms = DEFAULT_TERMS
) -> DataFrame:
    """Compute active customers, revenue and cumulative margin by monthly cohort and month."""
    activity = (
        filter_invoiced_lines(cleaned_lines)
        .groupBy("customer_id", month_number("invoice_date").alias("month"))
        .agg(F.sum("order_revenue").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active"), F.sum("revenue").alias("revenue"))
    )

    # One row per cohort and active month remains. Expand each to fill the inactive months after it.
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    last_month = F.max("month").over(Window.partitionBy())
    month_ranges = activity.withColumns(
        {
            "cohort_size": F.first("active").over(cohort_window),
            "revenue_so_far": F.sum("revenue").over(cohort_window),
            "idle_until": F.coalesce(
                F.lead("month").over(cohort_window) - 1, last_month
            ),
        }
    )
    active_customers = F.expr("if(shown = month, active, 0)")
    return month_ranges.withColumn(
        "shown", F.explode(F.sequence("month", "idle_until"))
    ).select(
        start_of_month_number("cohort").alias("cohort_month"),
        F.expr("shown - cohort").alias("month_offset"),
        "cohort_size",
        active_customers.alias("active_customers"),
        (active_customers / F.col("cohort_size")).alias("retention"),
        F.expr("if(shown = month, revenue, 0)").alias("revenue"),
        (F.expr("revenue_so_far / cohort_size") * terms.margin).alias(
            "cumulative_margin_per_customer"
        ),
    )


def prob_alive_history(cleaned_lines: DataFrame, model: PurchaseModel) -> DataFrame:
    """Compute ``prob_alive`` just before each of a customer's repeat purchase occasions."""
    purchase_time = F.col("occasion")
    occasions = aggregate_purchase_occasions(
        cleaned_lines, F.col("invoice_date")
    ).select(
        "customer_id",
        "occasion",
        "new_invoices",
        purchase_time.alias("first"),
        purchase_time.alias("latest"),
    )
    agg_funcs = {"new_invoices": F.sum, "first": F.min, "latest": F.max}
    return (
        with_running_aggregates(
            occasions, ["customer_id"], "occasion", agg_funcs, include_current=False
        )
        .filter("latest IS NOT NULL")
        .select(
            "customer_id",
            purchase_time.alias("invoice_date"),
            (F.col("new_invoices") - 1).alias("frequency"),
            elapsed_days("first", "latest").alias("recency"),
            elapsed_days("first", purchase_time).alias("t_days"),
            elapsed_days("latest", purchase_time).alias("gap_days"),
        )
        .withColumn("prob_alive", prob_alive(model))
        .withColumn("comeback", F.col("prob_alive") <= ALIVE_PROBABILITY_THRESHOLD)
    )
