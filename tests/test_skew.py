"""Tests that skew-aware operators return the same results as their standard equivalents."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronage.catalog import COMMANDS
from patronage.operators import skew
from patronage.operators.timeline import as_of_join, with_running_aggregates
from tests.comparison import assert_same_rows, run_named_sql
from tests.shop import START

ROW_COUNT = 30_000
EVENTS_SCHEMA = "key string, time timestamp_ntz, amount bigint"


@pytest.fixture(scope="module")
def events() -> pd.DataFrame:
    """Return events with unique timestamps, where one hot key holds about half the rows."""
    rng = np.random.default_rng(2)
    keys = np.where(
        rng.random(ROW_COUNT) < 0.5, "big", rng.integers(0, 500, ROW_COUNT).astype(str)
    )
    times = [
        START + timedelta(seconds=int(offset))
        for offset in rng.integers(1, 900, ROW_COUNT).cumsum()
    ]
    pdf = pd.DataFrame(
        {"key": keys, "time": times, "amount": rng.integers(0, 99, ROW_COUNT)}
    )
    return pdf.astype({"time": "datetime64[us]"})


def to_spark_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False), EVENTS_SCHEMA
    )


def test_only_skewed_key_is_flagged_as_hot(spark, events):
    df = to_spark_df(spark, events)
    hot_df = df.where(skew.has_hot_key(df, ["key"]))
    assert hot_df.select("key").distinct().collect() == [("big",)]


@pytest.mark.parametrize("include_current", [True, False])
def test_running_sum_accumulates_across_hot_key_blocks(spark, events, include_current):
    sums = with_running_aggregates(
        to_spark_df(spark, events), ["key"], "time", {"amount": F.sum}, include_current
    )
    expected = events.groupby("key").amount.cumsum() - (
        0 if include_current else events.amount
    )
    assert (
        sums.fillna(0).orderBy("time").toPandas().amount.tolist() == expected.tolist()
    )


def test_as_of_join_matches_across_empty_blocks(spark, events):
    offers = events[events.amount < 2]
    joined = as_of_join(
        to_spark_df(spark, events),
        to_spark_df(spark, offers),
        ["key"],
        "time",
        ["time", "amount"],
    )
    result = joined.orderBy("time").select("match.time").toPandas().time
    expected = pd.merge_asof(
        events, offers.assign(matched=offers.time), on="time", by="key"
    )
    assert result.tolist() == expected.matched.tolist()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_does_not_drop_or_duplicate_rows(spark, how):
    fact_df = spark.range(ROW_COUNT).selectExpr(
        "id", "if(id % 2 = 0, 7, nullif(id % 999, 5)) AS key"
    )
    dim_df = spark.range(0, 999, 7).selectExpr("int(id) AS key", "-id AS detail")
    assert_same_rows(
        skew.salted_join(fact_df, dim_df, ["key"], how),
        fact_df.join(dim_df, "key", how),
    )


def test_salt_count_scales_with_key_frequency_not_shuffle_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "shuffle_partitions", lambda _: 8000)
    key_expr = "CASE WHEN id < 600000 THEN 0 WHEN id < 900000 THEN id % 20 + 1 ELSE id END AS key"
    fact_df = spark.range(900_100).selectExpr(key_expr)
    salt_counts = dict(
        fact_df.distinct().select("key", skew.salts_per_key(fact_df, ["key"])).collect()
    )
    assert (salt_counts[0], salt_counts[900_000]) == (128, 1)
    assert sum(salt_counts.values()) < 2 * 900_000 / skew.HOT_KEY_ROWS + len(
        salt_counts
    )


@pytest.mark.parametrize(
    "name",
    [
        "campaign_attribution",
        "dormant_suppression",
        "mapped_source_clv",
        "match_cancellations",
        "prob_alive_history",
        "product_margin_clv",
        "score_requests_job",
        "stream_campaign_conversions",
        "win_back_list",
    ],
)
def test_result_matches_sql_with_hot_keys_and_broadcast_disabled(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr(skew, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 4)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(COMMANDS[name](spark, awkward), run_named_sql(awkward, name))
