"""A split at a chosen time takes the place of the one that the training fraction gives."""

from datetime import datetime

import pytest

from patronage.operators.periods import Periods
from patronage.plans.base import CustomerBase
from patronage.plans.preparation import customer_summary, split_profile
from patronage.plans.reports import holdout_predictions
from patronage.settings import Settings
from tests.comparison import assert_same_rows
from tests.work import measured

JANUARY, MARCH, MAY, JULY = (datetime(2024, month, 1) for month in (1, 3, 5, 7))


@pytest.mark.parametrize(
    "query", [customer_summary, split_profile, holdout_predictions]
)
def test_explicit_split_matches_equivalent_train_fraction(spark, awkward, query):
    by_fraction = Settings(train_fraction=0.5)
    by_timestamp = Settings(
        split_at=CustomerBase.read(spark, awkward, by_fraction).periods.split
    )
    assert_same_rows(
        query(spark, awkward, by_timestamp), query(spark, awkward, by_fraction)
    )


def test_summary_with_explicit_split_avoids_eager_scan(spark, awkward):
    with measured(spark) as metrics:
        customer_summary(spark, awkward, Settings(split_at=MARCH))
    assert metrics.rows_read == 0


def test_split_outside_date_range_leaves_one_period_empty():
    periods = Periods.spanning(MARCH, MAY)
    assert periods.with_split_at(JULY) == Periods(MARCH, JULY, JULY)
    assert periods.with_split_at(JANUARY) == Periods(JANUARY, JANUARY, MAY)
    assert Periods.spanning(None, None).with_split_at(MAY) == Periods(None, None, None)
