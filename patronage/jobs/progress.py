"""Runs the valuation stages in order and checkpoints progress after each one."""

import itertools
import logging
from functools import partial

from pyspark.sql import DataFrame

from patronage.jobs import stages
from patronage.operators.quantiles import QuantileCache
from patronage.operators.segments import (
    PREDICTION_COLUMNS,
    aggregate_segment_totals,
    with_segment,
)
from patronage.plans.base import CustomerBase, read_playbook
from patronage.settings import Settings
from patronage.sources import storage
from patronage.sources.fingerprint import input_fingerprint
from patronage.sources.output import Output

log = logging.getLogger(__name__)

# Output paths of each stage, in execution order.
STAGE_OUTPUTS = {
    "preparation": ("stages/totals", stages.SUMMARY_FILE, "preparation.txt"),
    "simple_value": (
        "stages/simple_value",
        "stages/simple_quantiles.json",
        "simple_value.txt",
    ),
    "fitted_models": (
        "stages/model_value",
        "stages/model_quantiles.json",
        stages.MODELS_FILE,
        "fitted_models.txt",
    ),
    "segments": ("stages/segments", stages.PREDICTIONS_FILE, "executive_summary.txt"),
    "reports": tuple(f"reports/{name}" for name in stages.REPORTS),
}
STAGES = tuple(STAGE_OUTPUTS)
DOWNSTREAM_COLUMNS = {*PREDICTION_COLUMNS, "actual_future_purchases"}


class ValuationRun:
    """A single run of the valuation pipeline. Each stage reads the output of upstream stages.

    A completed stage is checkpointed with a digest of its outputs. It is rerun if the input or
    settings have changed, or if any of its outputs is missing or was overwritten by another job.
    """

    def __init__(self, source: str, settings: Settings, output: Output) -> None:
        self._settings = settings
        self._output = output
        self._spark = output.spark
        self._base = CustomerBase.read(self._spark, source, settings)
        self._playbook = read_playbook(self._spark, source, settings)
        self._fingerprint = input_fingerprint(
            self._spark, source, settings, "segment_playbook"
        )
        self._tables: dict[str, DataFrame] = {}

    def advance(self, stop_after: str = STAGES[-1]) -> tuple[str, ...]:
        """Run the pending ``STAGES`` up to and including ``stop_after``, and return their names."""
        stage_fns = [
            self._prepare,
            self._value_by_history,
            self._fit,
            self._segment,
            self._publish,
        ]
        checkpoint_path = self._output.path("_progress.json")
        saved_digests = storage.read_json(self._spark, checkpoint_path).get(
            self._fingerprint, {}
        )
        valid_stages = itertools.takewhile(
            lambda name: saved_digests.get(name) == self._digest(name), STAGES
        )
        completed = {name: saved_digests[name] for name in valid_stages}
        first_index = len(completed)
        last_index = STAGES.index(stop_after)
        for index in range(first_index, last_index + 1):
            log.info("stage %d of %d: %s", index + 1, len(STAGES), STAGES[index])
            stage_fns[index]()
            completed[STAGES[index]] = self._digest(STAGES[index])
            storage.write_json(
                self._spark, checkpoint_path, {self._fingerprint: completed}
            )
        return STAGES[first_index : last_index + 1]

    def segmented(self) -> DataFrame:
        """Return the scored customers with their segments. The models must already be fitted."""
        return with_segment(self._load("model_value"), self._quantiles())

    def _digest(self, stage: str) -> str:
        return storage.digest(self._spark, map(self._output.path, STAGE_OUTPUTS[stage]))

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        self._tables[name] = self._output.write_table(f"stages/{name}", df)
        return self._tables[name]

    def _hand_on(self, name: str, customers: DataFrame) -> DataFrame:
        return self._store(
            name, customers.drop(*set(customers.columns) - DOWNSTREAM_COLUMNS)
        )

    def _load(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._output.read_table(f"stages/{name}")
        return self._tables[name]

    def _quantiles(self) -> QuantileCache:
        paths = (
            self._output.path(f"stages/{kind}_quantiles.json")
            for kind in ("simple", "model")
        )
        simple_quantiles, model_quantiles = (
            storage.read_json(self._spark, path) for path in paths
        )
        return QuantileCache(stages.QUANTILE_LEVELS, simple_quantiles | model_quantiles)

    def _note_quantiles(self, kind: str, quantiles: QuantileCache) -> None:
        path = self._output.path(f"stages/{kind}_quantiles.json")
        storage.write_json(self._spark, path, quantiles.found)

    def _prepare(self) -> None:
        stages.prepare(self._base, self._output, partial(self._store, "totals"))

    def _value_by_history(self) -> None:
        summary = stages.build_customer_summary(self._load("totals"))
        quantiles = QuantileCache(stages.QUANTILE_LEVELS)
        tiered_df = stages.run_historical_valuation(
            summary, self._output, self._settings, quantiles
        )
        self._hand_on(
            "simple_value", tiered_df.withColumnRenamed("clv_segment", "simple_segment")
        )
        self._note_quantiles("simple", quantiles)

    def _fit(self) -> None:
        simple_clv_df = self._load("simple_value")
        quantiles = QuantileCache(stages.QUANTILE_LEVELS)
        persist_fn = partial(self._hand_on, "model_value")
        stages.run_model_valuation(
            simple_clv_df, self._output, self._settings, quantiles, persist_fn
        )
        self._note_quantiles("model", quantiles)

    def _segment(self) -> None:
        totals = self._store(
            "segments", aggregate_segment_totals(segmented_df := self.segmented())
        )
        stages.publish_segments(segmented_df, totals, self._output, self._playbook)

    def _publish(self) -> None:
        tables = self.segmented(), self._load("segments")
        stages.publish_reports(*tables, self._output, self._playbook, self._quantiles())
