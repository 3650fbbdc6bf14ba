"""Decompose each customer's change in model CLV since the previous valuation.

CLV is the expected order value times a *multiple*: the margin times the expected discounted future
purchases. The bridge from opening to closing CLV changes one factor at a time:

- ``ageing``: the effect of elapsed time, assuming no new purchases;
- ``buying``: the effect of new purchases on the multiple, at the opening order value;
- ``spending``: the effect of new orders on the expected order value;
- ``acquisition``: the full CLV of a customer with no previous valuation.

The steps sum to the total change. All of a customer's states are in one row, so no join is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.basics import ordinal, total
from patronage.functions.clock import elapsed_days, instant
from patronage.functions.purchases import discounted_purchases_if_alive, prob_alive
from patronage.functions.spend import expected_order_value
from patronage.operators.frames import fill_missing_labels
from patronage.operators.historical import with_simple_clv
from patronage.operators.segments import SEGMENTS, with_segment
from patronage.operators.summary import with_rfm
from patronage.runtime import materialise
from patronage.settings import STANDARD_MODELS, DEFAULT_TERMS, Models, ValuationTerms

NEW_CUSTOMER_SEGMENT = "New"
BRIDGE_STEPS = ("ageing", "buying", "spending", "acquisition")
AMOUNT_COLUMNS = ("opening_clv", *BRIDGE_STEPS, "closing_clv", "realised_margin")


def compute_value_movements(
    totals: DataFrame,
    models: Models = STANDARD_MODELS,
    terms: ValuationTerms = DEFAULT_TERMS,
) -> DataFrame:
    """Compute each customer's ``previous_segment`` and ``AMOUNT_COLUMNS``.

    ``totals`` is the output of ``aggregate_before_after_totals``. Each snapshot (before and after)
    is valued as of its latest line and includes customers whose first order is at least a day old
    at that time, so anyone below that age in the earlier snapshot counts as new.
    ``realised_margin`` is the margin already earned on the added revenue and is excluded from
    closing CLV.
    """
    latest_times = totals.agg(
        F.max("before.latest_line"), F.max("after.latest_line")
    ).first()
    opening_time, closing_time = map(instant, latest_times)

    def with_state(
        df: DataFrame, state_col: str, totals_col: str, as_of: Column
    ) -> DataFrame:
        summary = with_simple_clv(
            with_rfm(df.select("*", f"{totals_col}.*"), as_of), terms
        )
        purchases = F.get(discounted_purchases_if_alive(models.purchase, [terms]), 0)
        state = F.struct(
            (terms.margin * prob_alive(models.purchase) * purchases).alias("multiple"),
            expected_order_value(models.spend).alias("order_value"),
            "simple_clv_npv",
        )
        return summary.select(*df.columns, state.alias(state_col))

    was_valued = F.zeroifnull(elapsed_days("before.first_purchase", opening_time)) > 0
    customers = totals.filter(elapsed_days("after.first_purchase", closing_time) > 0)
    customers = with_state(customers, "closing", "after", closing_time)
    closing_cols = (
        "customer_id",
        F.expr("closing.multiple * closing.order_value AS closing_clv"),
        (terms.margin * F.expr("after.revenue - before.revenue")).alias(
            "realised_margin"
        ),
    )
    existing_customers = with_state(
        customers.filter(was_valued), "opening", "before", opening_time
    )
    existing_customers = with_state(
        existing_customers, "idle", "before", closing_time
    ).select(
        *closing_cols,
        "opening.simple_clv_npv",
        F.expr("opening.multiple * opening.order_value AS bgnbd_clv"),
        F.expr("(idle.multiple - opening.multiple) * opening.order_value AS ageing"),
        F.expr("(closing.multiple - idle.multiple) * opening.order_value AS buying"),
        F.expr(
            "closing.multiple * (closing.order_value - opening.order_value) AS spending"
        ),
        F.lit(0.0).alias("acquisition"),
    )
    existing_customers = with_segment(
        materialise(existing_customers)
    ).withColumnsRenamed(
        {"strategic_segment": "previous_segment", "bgnbd_clv": "opening_clv"}
    )
    new_customer_cols = dict.fromkeys(["opening_clv", *BRIDGE_STEPS], F.lit(0.0))
    new_customer_cols |= {
        "previous_segment": F.lit(NEW_CUSTOMER_SEGMENT),
        "acquisition": F.col("closing_clv"),
    }
    new_customers = (
        customers.filter(~was_valued)
        .select(*closing_cols)
        .withColumns(new_customer_cols)
    )
    output_cols = "customer_id", "previous_segment", *AMOUNT_COLUMNS
    return existing_customers.select(*output_cols).union(
        new_customers.select(*output_cols)
    )


def build_value_bridge(movements: DataFrame) -> DataFrame:
    """Sum ``compute_value_movements`` output for all four previous segments and new customers."""
    segments = (*SEGMENTS, NEW_CUSTOMER_SEGMENT)
    segment_totals = movements.groupBy("previous_segment").agg(
        F.count("*").alias("customers"),
        *(total(name).alias(name) for name in AMOUNT_COLUMNS),
    )
    bridge = fill_missing_labels(
        segment_totals,
        "previous_segment",
        segments,
        zero=["customers", *AMOUNT_COLUMNS],
    )
    return bridge.orderBy(ordinal("previous_segment", segments))
