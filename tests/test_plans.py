"""Tests for the physical plan properties that determine scalability."""

import re
import subprocess
import sys

import numpy as np
from pyspark import cloudpickle

from patronage.kernels.batches import per_distinct_row
from patronage.kernels.forecast import discounted_purchases
from patronage.kernels.likelihood import purchase_terms
from patronage.kernels.objective import PenalisedObjective
from patronage.plans.base import CustomerBase
from patronage.plans.preparation import customer_summary
from patronage.plans.reports import dashboard_kpis, top_customers
from patronage.settings import DEFAULTS
from patronage.sources.batch_table import BatchTable
from patronage.sources.output import Output
from tests.comparison import get_physical_plan
from tests.work import measured


def test_summary_scans_five_columns_once_and_partially_aggregates_before_shuffles(
    spark, small
):
    plan = get_physical_plan(customer_summary(spark, small))
    (scanned_cols,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert len(scanned_cols.split(",")) == 5
    assert "PushedFilters: [IsNotNull" in plan
    exchange_children = re.findall(r"Exchange .*\n(.*)", plan)
    assert len(exchange_children) == 3
    assert all(
        "HashAggregate" in node and "partial_" in node for node in exchange_children
    )


def test_dashboard_kpis_combine_periods_and_models_without_join(spark, small):
    plan = get_physical_plan(dashboard_kpis(spark, small))
    assert (
        plan.count("FileScan"),
        plan.count("ArrowEvalPython"),
        plan.count("Join"),
    ) == (1, 1, 0)


def test_closed_form_scores_avoid_python_udfs(spark, small):
    base = CustomerBase.read(spark, small, DEFAULTS)
    scores = base.customers("simple_clv_npv", "prob_alive", "predicted_avg_value")
    assert "Python" not in get_physical_plan(scores)


def test_top_customers_avoids_global_sort(spark, small):
    plan = get_physical_plan(top_customers(spark, small))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_batch_table_reads_latest_rows_without_shuffle(spark, tmp_path):
    table = BatchTable(Output(spark, str(tmp_path)), "keys", "id bigint", ["id"])
    table.upsert(0, spark.range(1000))
    table.upsert(1, spark.range(5))
    with measured(spark) as metrics:
        assert len(table.current().collect()) == 1000
    assert metrics.rows_shuffled == 0


def test_kernels_unpickle_without_package_installed(tmp_path):
    objective = PenalisedObjective(purchase_terms, np.ones((1, 4)), np.ones(4))
    payload = cloudpickle.dumps(
        [objective.sum_partition, discounted_purchases, per_distinct_row]
    )
    script = "import pickle, sys; sys.modules['patronage'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )
