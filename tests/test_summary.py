"""Test cleaning, the train/holdout split and customer summaries against hand-computed values."""

from datetime import datetime

import pytest

from patronage.errors import SettingsError
from patronage.operators.periods import Periods, profile_split, profile_transactions
from patronage.plans.base import CustomerBase
from patronage.settings import Models, Settings, ValuationTerms
from tests.shop import NAN, line, lines_table

LINES = [
    line("1001", "ann", "2011-01-01 10:00", 2, 5),
    line("1001", "ann", "2011-01-01 10:00", 2, 5),
    line("1002", "ann", "2011-01-31 09:00", 4, 10),
    line("C1003", "ann", "2011-02-01 09:00", 1, 10),
    line("1004", None, "2011-02-02 09:00", 1, 10),
    line("1005", "bob", "2011-02-03 09:00", 0, 10),
    line("1006", "bob", "2011-02-03 09:00", 1, NAN),
    line("1007", "bob", "2011-03-01 10:00", 1, 30),
    line("1007", "bob", "2011-03-01 10:01", 1, 10),
    line("1008", "cam", "2011-02-10 08:00", 1, 8),
    line("1009", "cam", "2011-02-10 18:00", 1, 14),
    line(None, "ann", "2011-02-15 10:00", 1, 7),
    line("1010", "dee", "2011-03-17 10:00", 1, 50),
    line("1011", "ann", "2011-03-17 10:01", 1, 15),
    line("1012", "eli", "2011-04-11 12:00", 1, 99),
]


@pytest.fixture(scope="module")
def base(spark):
    return CustomerBase(lines_table(spark, LINES))


def test_profile_counts_duplicate_and_null_invoice_lines(base):
    assert profile_transactions(base.lines).first()[:3] == (15, 11, 5)


def test_split_preserves_time_of_day_across_dst_transition(base):
    assert base.periods.split == datetime(2011, 3, 17, 10)
    periods_df = profile_split(base.clean, base.periods).select(
        "period_days", "line_count"
    )
    assert sorted(periods_df.collect()) == [(25, 2), (75, 9)]


def test_split_is_not_truncated_by_floating_point_error():
    periods = Periods.spanning(
        datetime(2024, 1, 1), datetime(2024, 4, 10), train_fraction=0.29
    )
    assert (periods.split - periods.start).days == 29


def test_rfm_summary_matches_hand_computed_values(base):
    metric_cols = [
        "frequency",
        "recency",
        "t_days",
        "monetary",
        "actual_future_purchases",
    ]
    assert sorted(base.customers("customer_id", *metric_cols).collect()) == [
        ("ann", 1, 29, 75, 30, 1),
        ("bob", 0, 0, 16, 20, 0),
        ("cam", 1, 0, 35, 11, 0),
    ]


def test_historical_clv_applies_minimum_customer_age(base):
    clvs = dict(base.customers("customer_id", "simple_clv_npv").collect())
    assert clvs == pytest.approx(
        {"ann": 290.663261, "bob": 198.948159, "cam": 218.842975}
    )


def test_historical_clv_with_custom_terms_and_no_holdout(spark):
    settings = Settings(terms=ValuationTerms(0.5, 0.0, 2), train_fraction=1.0)
    base = CustomerBase(lines_table(spark, LINES), settings)
    clvs = dict(base.customers("customer_id", "simple_clv_npv").collect())
    assert clvs["dee"] == pytest.approx(50 * 10 * 2 * 0.5)


def test_rejects_non_positive_model_parameter():
    with pytest.raises(SettingsError, match="above 0"):
        Settings(models=Models.of(0.8, 60.0, NAN, 2.5, 6.0, 4.0, 500.0))
