"""Marketing outputs: retention budgets, win-back and suppression lists, campaign attribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.basics import nan_as_null, total
from patronage.functions.clock import days, elapsed_days, instant
from patronage.functions.purchases import days_until_prob_alive
from patronage.operators.periods import Periods
from patronage.operators.ranking import with_position
from patronage.operators.segments import AT_RISK, DORMANT
from patronage.operators.skew import prefilter_by_join_keys, salted_join
from patronage.operators.timeline import as_of_join
from patronage.operators.totals import compute_order_values
from patronage.runtime import materialise
from patronage.settings import ALIVE_PROBABILITY_THRESHOLD, RESPONSE_DAYS, PurchaseModel

MAX_IGNORED_ATTEMPTS = 2


def recoverable_value() -> Column:
    """Return the increase in a customer's predicted CLV if they were certain to be active."""
    return F.expr("clv_if_alive * (1 - prob_alive)")


def retention_budget(customer_segments: DataFrame) -> DataFrame:
    """Compute the break-even spend for each segment, in total and per customer.

    If a customer churned today, their predicted CLV would be lost, so it caps retention spend.
    Win-back spend on customers who have already churned is capped by the recoverable value.
    """
    return customer_segments.groupBy("strategic_segment").agg(
        F.count("*").alias("customers"),
        F.sum("bgnbd_clv").alias("retention_ceiling"),
        F.avg("bgnbd_clv").alias("retention_per_customer"),
        F.sum(recoverable_value()).alias("win_back_ceiling"),
        F.avg(recoverable_value()).alias("win_back_per_customer"),
    )


def win_back_list(
    stored: DataFrame, cleaned_lines: DataFrame, periods: Periods
) -> DataFrame:
    """Rank At Risk customers by recoverable CLV."""
    at_risk = stored.filter(F.col("strategic_segment") == AT_RISK).select(
        "customer_id",
        "prob_alive",
        elapsed_days("last_purchase", instant(periods.split)).alias("days_silent"),
        recoverable_value().alias("recoverable_clv"),
    )
    ranked, _ = with_position(at_risk, F.desc("recoverable_clv"), "customer_id")
    at_risk_lines = prefilter_by_join_keys(
        cleaned_lines.filter(periods.in_training()), ranked, ["customer_id"]
    )
    return ranked.join(
        find_most_frequent_products(at_risk_lines), "customer_id", "left"
    ).select(
        "customer_id",
        (F.col("position") + 1).alias("priority_rank"),
        *at_risk.columns[1:],
        "usual_stock_code",
    )


def find_most_frequent_products(cleaned_lines: DataFrame) -> DataFrame:
    """Return each customer's most frequent stock code by line count, as ``usual_stock_code``.

    Ties are broken by the smallest stock code.
    """
    most_frequent_code = F.min(F.struct(-F.col("count"), "stock_code"))["stock_code"]
    return (
        cleaned_lines.filter("stock_code IS NOT NULL")
        .groupBy("customer_id", "stock_code")
        .count()
        .groupBy("customer_id")
        .agg(most_frequent_code.alias("usual_stock_code"))
    )


def lapse_deadlines(scored_customers: DataFrame, model: PurchaseModel) -> DataFrame:
    """Compute the remaining days of inactivity until ``prob_alive`` falls to the threshold.

    Only repeat buyers currently above ``ALIVE_PROBABILITY_THRESHOLD`` are included.
    """
    days_inactive = F.expr("t_days - recency")
    return scored_customers.filter(
        (F.col("frequency") > 0) & (F.col("prob_alive") > ALIVE_PROBABILITY_THRESHOLD)
    ).select(
        "customer_id",
        "prob_alive",
        "bgnbd_clv",
        days_inactive.alias("days_silent"),
        (
            days_until_prob_alive(model, ALIVE_PROBABILITY_THRESHOLD) - days_inactive
        ).alias("days_left"),
    )


def dormant_suppression(
    customer_segments: DataFrame,
    cleaned_lines: DataFrame,
    contacts: DataFrame,
    periods: Periods,
) -> DataFrame:
    """Return Dormant customers with their holdout contact counts and a suppression flag."""
    latest_purchases = cleaned_lines.groupBy("customer_id").agg(
        F.max("invoice_date").alias("latest_purchase")
    )
    dormant_segment = customer_segments.filter(F.col("strategic_segment") == DORMANT)
    dormant = materialise(
        latest_purchases.join(dormant_segment, "customer_id", "left_semi")
    )
    holdout_contacts = contacts.filter(periods.in_holdout("sent_at")).drop(
        "channel", "contact_cost"
    )
    attempts = salted_join(
        holdout_contacts, dormant, ["customer_id"], "inner"
    ).distinct()
    unanswered_count = F.count_if(F.col("sent_at") > F.col("latest_purchase"))
    return (
        dormant.unionByName(attempts, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.count("contact_id").alias("attempts"),
            F.max("latest_purchase").alias("latest_purchase"),
            unanswered_count.alias("unanswered"),
            (unanswered_count >= MAX_IGNORED_ATTEMPTS).alias("suppress"),
        )
    )


def campaign_attribution(
    customer_segments: DataFrame,
    cleaned_lines: DataFrame,
    contacts: DataFrame,
    periods: Periods,
    response_days: int = RESPONSE_DAYS,
) -> DataFrame:
    """Aggregate holdout contacts, their cost and attributed orders by segment and channel.

    Uses last-touch attribution: each order is credited to the customer's latest contact within the
    preceding ``response_days``.
    """
    holdout_contacts = contacts.filter(
        periods.in_holdout("sent_at") & F.isnotnull("customer_id")
    )
    sales = (
        compute_order_values(cleaned_lines.filter(periods.in_holdout()))
        .groupBy("customer_id", "invoice_date")
        .agg(F.count("*").alias("orders"), F.sum("order_value").alias("revenue"))
    )
    contact_columns = ["sent_at", "contact_id", "channel"]
    attributed_sales = (
        as_of_join(
            sales, holdout_contacts, ["customer_id"], "invoice_date", contact_columns
        )
        .filter(F.col("invoice_date") <= F.col("match.sent_at") + days(response_days))
        .select("customer_id", "match.contact_id", "match.channel", "orders", "revenue")
    )
    costs = holdout_contacts.select(
        "customer_id", "contact_id", "channel", "contact_cost"
    )
    by_contact = (
        costs.unionByName(attributed_sales, allowMissingColumns=True)
        .groupBy("customer_id", "contact_id", "channel")
        .agg(
            F.max(nan_as_null("contact_cost")).alias("cost"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
    by_customer = by_contact.groupBy("customer_id", "channel").agg(
        F.count("*").alias("contacts"),
        F.count("orders").alias("converted_contacts"),
        total("cost").alias("total_cost"),
        total("orders").alias("credited_orders"),
        total("revenue").alias("credited_revenue"),
    )
    return (
        by_customer.join(
            customer_segments.select("customer_id", "strategic_segment"), "customer_id"
        )
        .groupBy("strategic_segment", "channel")
        .agg(*(F.sum(name).alias(name) for name in by_customer.columns[2:]))
    )
