"""Test marketing and finance queries against hand-computed results on a tiny synthetic dataset.

Transactions span days 0 to 120, so the train/holdout split falls on day 90. Ann is a Champion, Bob
is At Risk, Cy is a Rising Star and Dee is Dormant.
"""

import math
from datetime import date, timedelta
from types import SimpleNamespace

import numpy as np
import pytest

from patronage.catalog import COMMANDS
from patronage.operators import suggestions
from patronage.settings import STANDARD_MODELS
from tests import by_hand
from tests.comparison import run_named_sql
from tests.shop import NAN, START, line, write_shop

TICK = timedelta(microseconds=1)


def day(offset: float):
    return START + timedelta(days=offset)


def sale(invoice_no, customer_id, time, price, stock_code="nut", quantity=1.0):
    return line(
        invoice_no, customer_id, time, quantity, float(price), stock_code=stock_code
    )


LINES = [
    *(sale(f"a{n}", "ann", n, 100) for n in range(0, 91, 10)),
    *(
        sale(f"b{n}", "bob", n, 50, item)
        for n in range(1, 7)
        for item in ("nut", "Washer")
    ),
    *[sale("c1", "cy", 40, 40, "bolt")] * 2,
    sale("c2", "cy", 88, 80),
    *(sale(f"d{n}", "dee", n, 10, None) for n in (20, 21)),
    sale("a100", "ann", 105, 130),
    sale("a101", "ann", day(105) + TICK, 70),
    sale("c3", "cy", 120, 50),
    sale(None, "dee", 100, 5),
    sale("C1", "cy", 88, 500, quantity=-1.0),
    sale("C2", "cy", day(88) - TICK, 1, quantity=2.0),
    *[sale("C3", "ann", day(100) - TICK, 1)] * 2,
]
CONTACTS = [
    *[(1, "ann", day(91), "sms", 2.0)] * 2,
    (2, "ann", day(91), None, NAN),
    (3, "dee", day(90), "sms", 1.0),
    (4, "dee", day(100), "sms", 1.0),
    *[(5, "dee", day(120), "sms", 1.0)] * 2,
    (6, "dee", day(120), "sms", None),
    (7, "dee", day(120) + TICK, "sms", 1.0),
]
SCENARIOS = [(1, 0.8, 0.1, 3), (2, 0.5, 0.0, 2), (3, 0.4, -0.1, 3), (4, NAN, 0.1, 3)]

# (frequency, recency, customer age, monetary value) as of the split date.
CUSTOMER_SUMMARIES = {
    "ann": (9, 90, 90, 100),
    "bob": (5, 5, 89, 100),
    "cy": (1, 48, 50, 80),
    "dee": (1, 1, 70, 10),
}


def value(frequency, recency, t_days, monetary) -> float:
    summary = SimpleNamespace(
        frequency=frequency, recency=recency, t_days=t_days, monetary=monetary
    )
    return by_hand.model_value(STANDARD_MODELS, summary)


def reference_prob_alive(frequency, recency, t_days, *_) -> float:
    odds_factor = ((60 + t_days) / (60 + recency)) ** (frequency + 0.8)
    return 1 / (1 + 0.6 / (frequency + 1.5) * odds_factor) if frequency else 1.0


VALUES = {customer: value(*summary) for customer, summary in CUSTOMER_SUMMARIES.items()}
ANN, BOB, CY, _ = VALUES.values()
TOTAL = sum(VALUES.values())


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    tables = {
        "invoice_lines": LINES,
        "campaign_contacts": CONTACTS,
        "valuation_scenarios": SCENARIOS,
    }
    data_dir = write_shop(tmp_path_factory.mktemp("worked"), tables)
    return lambda name: sorted(
        COMMANDS[name](spark, data_dir).collect(), key=lambda row: str(row[:3])
    )


def test_win_back_list_breaks_item_ties_by_code_point(rows_of):
    prob_alive = reference_prob_alive(*CUSTOMER_SUMMARIES["bob"])
    (actual,) = rows_of("win_back_list")
    assert actual == pytest.approx(
        ("bob", 1, prob_alive, 84, BOB / prob_alive - BOB, "Washer")
    )


def test_retention_budget_reports_value_at_risk_and_win_back_value(rows_of):
    actual = {row.strategic_segment: row[1:] for row in rows_of("retention_budget")}
    for segment, customer in zip(
        ["Champions", "At Risk", "Rising Stars", "Dormant"], CUSTOMER_SUMMARIES
    ):
        clv = VALUES[customer]
        win_back_value = (
            VALUES[customer] / reference_prob_alive(*CUSTOMER_SUMMARIES[customer])
            - VALUES[customer]
        )
        assert actual[segment] == pytest.approx(
            (1, clv, clv, win_back_value, win_back_value)
        )


def test_prob_alive_is_half_at_each_lapse_deadline(rows_of):
    actual = rows_of("lapse_deadlines")
    assert (
        reference_prob_alive(*CUSTOMER_SUMMARIES["bob"])
        < 0.5
        < reference_prob_alive(*CUSTOMER_SUMMARIES["dee"])
    )
    inactive_days = [(row.customer_id, row.days_silent) for row in actual]
    assert inactive_days == [("ann", 0), ("cy", 2), ("dee", 69)]
    for row in actual:
        frequency, recency, age, _ = CUSTOMER_SUMMARIES[row.customer_id]
        assert reference_prob_alive(
            frequency, recency, age + row.days_left
        ) == pytest.approx(0.5)


def test_suppression_counts_holdout_contacts_as_unanswered_strictly_after_last_sale(
    rows_of,
):
    assert rows_of("dormant_suppression") == [("dee", 3, day(100), 2, True)]


def test_attribution_uses_two_week_window_and_breaks_ties_by_highest_contact_id(
    rows_of,
):
    assert rows_of("campaign_attribution") == [
        ("Champions", "sms", 1, 0, 2.0, 0, 0.0),
        ("Champions", None, 1, 1, 0.0, 1, 130.0),
        ("Dormant", "sms", 3, 0, 2.0, 0, 0.0),
    ]


def test_cancellation_matches_purchase_at_or_before_its_timestamp(rows_of):
    assert [(row.invoice_no, *row[4:]) for row in rows_of("match_cancellations")] == [
        ("C1", 1, "c2", day(88), 0),
        ("C2", 1, None, None, None),
        ("C3", 2, "a90", day(90), 9),
    ]


def test_cleaning_sensitivity_counts_duplicates_and_caps_cancellations(rows_of):
    ann, _, cy, _ = rows_of("cleaning_sensitivity")
    assert ann[2:] == (1000, 0, 0, 0, 0)
    assert cy[2:] == pytest.approx(
        (160, 40, 502, cy.simple_clv_npv / 4, cy.simple_clv_npv)
    )


def test_cohort_retention_groups_by_calendar_month(rows_of):
    actual = rows_of("cohort_retention")
    assert [(row.cohort_month.month, *row[1:4], row.revenue) for row in actual] == [
        (1, 0, 3, 3, 1020),
        (1, 1, 3, 1, 200),
        (1, 2, 3, 1, 400),
        (1, 3, 3, 1, 200),
        (2, 0, 1, 1, 80),
        (2, 1, 1, 1, 80),
        (2, 2, 1, 1, 50),
    ]
    assert actual[3].cumulative_margin_per_customer == pytest.approx(0.4 * 1820 / 3)


def test_segment_migration_starts_customers_as_new_and_drops_none(rows_of):
    actual = rows_of("segment_migration")
    new_counts = [
        (row.snapshot_date, row.customers)
        for row in actual
        if row.from_segment == "New"
    ]
    assert sum(count for month, count in new_counts if month == date(2024, 2, 1)) == 3
    (cy,) = (row for row in actual if row[:2] == (date(2024, 3, 1), "New"))
    assert cy[3:] == pytest.approx((1, 0, value(0, 0, 20, 80)))
    march_clv_after = sum(
        row.clv_after for row in actual if row.snapshot_date.month == 3
    )
    april_clv_before = sum(
        row.clv_before for row in actual if row.snapshot_date.month == 4
    )
    assert april_clv_before == pytest.approx(march_clv_after)


def test_scenario_clv_scales_with_margin_and_is_undiscounted_at_zero_rate(rows_of):
    double_margin, undiscounted = rows_of("scenario_valuation")
    assert double_margin[2:] == pytest.approx(
        (2 * TOTAL, 2 * np.median([*VALUES.values()]), 0)
    )
    annual_revenue = 365.25 * (1000 / 90 + 600 / 89 + 160 / 50 + 20 / 70)
    assert undiscounted.simple_total == pytest.approx(annual_revenue * 0.5 * 2)


def test_concentration_rounds_customer_count_up_and_matches_pairwise_gini(rows_of):
    actual = {row.top_percent: row for row in rows_of("value_concentration")}
    gini = sum(abs(a - b) for a in VALUES.values() for b in VALUES.values()) / (
        8 * TOTAL
    )
    assert actual[25] == pytest.approx((25, 1, ANN, ANN, ANN / TOTAL, gini))
    assert actual[26] == pytest.approx((26, 2, ANN + CY, CY, (ANN + CY) / TOTAL, gini))


def test_decile_lift_with_four_customers(rows_of):
    actual = [
        (*row[:2], *row[4:])
        for row in rows_of("clv_decile_lift")
        if row.holdout_revenue
    ]
    ann, cy = (200, 3.2, 0.8), (50, 0.8, 1.0)
    assert actual == [
        ("model", 1, *ann),
        ("model", 3, *cy),
        ("simple", 1, *ann),
        ("simple", 6, *cy),
    ]


def test_spend_validation_compares_model_with_historical_means(rows_of):
    actual = {row[0]: row for row in rows_of("spend_validation")}
    predicted_spend = 6 * (500 + 80) / (6 + 3)
    assert set(actual) == {1, 7}
    assert actual[1][-2:] == pytest.approx((predicted_spend - 50, 80 - 50))


def test_inactivity_grid_buckets_by_whole_months_and_caps_frequency(rows_of):
    actual = [
        (*row[:3], row.avg_actual_purchases)
        for row in rows_of("frequency_silence_grid")
    ]
    assert actual == [(1, 0, 1, 1), (1, 2, 1, 0), (5, 2, 1, 0), (7, 0, 1, 2)]


def test_payback_uses_months_since_customer_acquisition(rows_of):
    actual = {row.month_no: row for row in rows_of("acquisition_payback")}
    assert [actual[month].realised_revenue for month in range(1, 6)] == [
        1000,
        380,
        300,
        100,
        0,
    ]
    assert actual[1] == pytest.approx(
        (None, 1, 4, 1000, 0, 0.4 * 1000 / (1 + 0.1 / 12) / 4)
    )
    assert actual[2].expected_revenue > 0 and len(actual) == 36


def test_time_to_next_purchase_handles_right_censored_intervals(spark, tmp_path):
    days = {"ann": [0, 2, 2], "bob": [0, 1], "cy": [99], "dee": [100], "eve": [5]}
    lines = [
        sale(f"{n}", customer, time, 1)
        for customer in days
        for n, time in enumerate(days[customer])
    ]
    data_dir = write_shop(tmp_path, {"invoice_lines": lines})
    actual = {
        row[:2]: row[2:]
        for row in COMMANDS["time_to_next_purchase"](spark, data_dir).collect()
    }
    assert actual[0, 0] == pytest.approx((5, 0, 0, 1 - 3 / 4 * 1 / 2))
    assert actual[0, 1] == pytest.approx((4, 1, 1 / 4, 1 / 2))
    assert (actual[0, 5], actual[0, 6]) == ((1, 0, 5 / 8, 0), (1, 0, 5 / 8, None))
    assert actual[1, 0] == (2, 1, 1 / 2, 0)
    assert len(actual) == 96 + 100 + 99


def test_recommendation_scores_use_basket_cosine_similarity(rows_of):
    (actual,) = rows_of("rising_star_suggestions")
    assert actual == pytest.approx(("cy", 1, "Washer", 6 / math.sqrt(17 * 6)))


@pytest.mark.parametrize("broadcast_keys", [10**6, 0])
def test_recommendations_are_top_candidates_regardless_of_partitioning(
    spark, small, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(suggestions, "MAX_BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(suggestions, "OWNED_PER_BLOCK", 50)
    monkeypatch.setattr(suggestions, "AFFINITIES_PER_BLOCK", 5_000)
    actual = COMMANDS["rising_star_suggestions"](spark, small).toPandas()
    candidates_pdf = run_named_sql(small, "rising_star_candidates").to_pandas()
    scores = candidates_pdf.set_index(["customer_id", "candidate"]).score
    actual = actual.sort_values(["customer_id", "suggestion_rank"])
    top_scores = scores.groupby("customer_id").nlargest(5).tolist()
    assert top_scores and actual.score.tolist() == pytest.approx(top_scores)
    assert scores[zip(actual.customer_id, actual.stock_code)].tolist() == pytest.approx(
        top_scores
    )


@pytest.mark.parametrize(
    ("prices", "correlation"),
    [
        ([1024 + step * 2.0**-30 for step in range(3)], 1.0),
        ([7 * (1024 - step * 2.0**-30) for step in range(3)], -1.0),
        ([1024 + step * 2.0**-34 for step in range(3)], None),
    ],
    ids=["tiny differences count", "at any scale", "a chain of noise is one tie"],
)
def test_spend_independence(spark, tmp_path, prices, correlation):
    lines = [
        sale(f"{n}", f"{idx}", n, price)
        for idx, price in enumerate(prices)
        for n in range(idx + 2)
    ]
    data_dir = write_shop(
        tmp_path, {"invoice_lines": [*lines, sale("9", "late", 120, 1)]}
    )
    actual = COMMANDS["spend_independence_check"](spark, data_dir).first()
    assert actual == pytest.approx((3, correlation, correlation), abs=1e-3)
