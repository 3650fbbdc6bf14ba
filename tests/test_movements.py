"""Tests for the CLV bridge between two valuations, using synthetic data as of days 100 and 130."""

from types import SimpleNamespace

import pytest

from patronage.operators.movements import BRIDGE_STEPS, build_value_bridge
from patronage.plans.portfolio import value_movements
from patronage.runtime import materialise
from patronage.settings import Settings, ValuationTerms
from tests import by_hand
from tests.comparison import run_named_sql
from tests.shop import START, TRUE_MODELS, line, write_shop

TERMS = ValuationTerms(margin=0.25, horizon_years=1)
HISTORY = [
    *(
        line(f"{name}{day}", name, day)
        for name in ("silent", "back", "amended")
        for day in (0, 60)
    ),
    line("y1", "young", 100),
]
FEED = [
    line("b3", "back", 120, unit_price=40.0),
    line("amended60", "amended", 60, unit_price=20.0),
    line("n1", "new", 110),
    line("t1", "today", 130),
]


def value(frequency: int, recency: int, t_days: int, monetary: float) -> float:
    features = {
        "frequency": frequency,
        "recency": recency,
        "t_days": t_days,
        "monetary": monetary,
    }
    return by_hand.model_value(TRUE_MODELS, SimpleNamespace(**features), TERMS)


@pytest.fixture(scope="module")
def movements(spark, tmp_path_factory):
    feed = [
        sale | {"line_id": i, "batch_no": 1, "posted_at": START}
        for i, sale in enumerate(FEED)
    ]
    tables = {"invoice_lines": HISTORY, "invoice_feed": feed * 2}
    folder = write_shop(tmp_path_factory.mktemp("movements"), tables)
    return materialise(
        value_movements(spark, folder, Settings(models=TRUE_MODELS, terms=TERMS))
    )


def test_each_clv_change_is_attributed_to_its_own_bridge_step(movements):
    opening = value(1, 60, 100, 10)
    idle = value(1, 60, 130, 10)
    repurchased = value(2, 120, 130, 20)
    # The repeat purchase changes the expected order value from 4 * 210 / 6 to 4 * 240 / 10.
    at_old_order_value = repurchased * 140 / 96
    expected = {
        "silent": (opening, idle - opening, 0, 0, 0, idle, 0),
        "back": (
            *(
                opening,
                idle - opening,
                at_old_order_value - idle,
                repurchased - at_old_order_value,
            ),
            *(0, repurchased, 10),
        ),
        "amended": (
            opening,
            idle - opening,
            0,
            idle * 10 / 210,
            0,
            value(1, 60, 130, 20),
            5,
        ),
        "young": (0, 0, 0, 0, value(0, 0, 30, 10), value(0, 0, 30, 10), 0),
        "new": (0, 0, 0, 0, value(0, 0, 20, 10), value(0, 0, 20, 10), 2.5),
    }
    result = {row.customer_id: row[2:] for row in movements.collect()}
    assert result == {
        name: pytest.approx(amounts) for name, amounts in expected.items()
    }


def test_bridge_reconciles_and_includes_empty_segments(movements):
    bridge = build_value_bridge(movements).collect()
    assert [row.customers for row in bridge] == [3, 0, 0, 0, 2]
    for row in bridge:
        assert row.opening_clv + sum(
            row[step] for step in BRIDGE_STEPS
        ) == pytest.approx(row.closing_clv)


def test_bridge_steps_reconcile_stored_and_refreshed_predictions(spark, awkward):
    refreshed = run_named_sql(awkward, "refresh_clv_predictions").to_pandas()
    refreshed = refreshed.fillna({"previous_clv": 0, "previous_segment": "New"})
    joined = value_movements(spark, awkward).toPandas().merge(refreshed, "outer")
    assert len(joined) == len(refreshed)
    closing_clv = joined.previous_clv + joined[list(BRIDGE_STEPS)].sum(axis=1)
    assert closing_clv.tolist() == pytest.approx(joined.bgnbd_clv.tolist())
