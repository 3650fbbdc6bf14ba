"""Retrain both models on new sales while preserving the active model version."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronage.fitting.estimation import BatchEstimator, prepare_training_rows
from patronage.fitting.families import PURCHASE, ModelFamily, Model, get_spend_family
from patronage.fitting.models import warn_if_mean_undefined
from patronage.jobs.stages import MODELS_FILE
from patronage.operators.cleaning import deduplicate_feed
from patronage.operators.summary import build_latest_summary
from patronage.operators.totals import split_before_after_totals
from patronage.plans.base import CustomerBase
from patronage.runtime import run_concurrently, create_local_df
from patronage.settings import DEFAULTS, Models, Settings
from patronage.sources import storage
from patronage.sources.fingerprint import input_fingerprint
from patronage.sources.model_files import load_models, save_models
from patronage.sources.output import Output
from patronage.sources.readers import read_table


def refit_with_feed(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Fit both models on the history with and without the feed, and compare their parameters.

    Every version is saved under ``versions/`` with its as-of time. ``models.json`` holds the active
    version, and the new version is promoted only after both of its fits have converged.
    """
    output_dir = Output(spark, output)
    base = CustomerBase.read(spark, source, settings)
    feed_lines = deduplicate_feed(read_table(spark, source, "invoice_feed"))
    old_version = input_fingerprint(spark, source, settings)
    new_version = input_fingerprint(spark, source, settings, "invoice_feed")
    version_paths = [
        _version_path(output_dir, name) for name in (old_version, new_version)
    ]
    active_path = output_dir.path(MODELS_FILE)

    def promote_version(path: str) -> None:
        storage.write_json(spark, active_path, storage.read_json(spark, path))

    def fit_old(totals: DataFrame) -> None:
        _fit_version(totals, old_version, output_dir, settings)
        if not storage.read_json(spark, active_path):
            promote_version(version_paths[0])

    if not all(storage.read_json(spark, path) for path in version_paths):
        old_totals, new_totals = split_before_after_totals(base.clean, feed_lines)
        fit_new = partial(_fit_version, new_totals, new_version, output_dir, settings)
        run_concurrently(spark, [partial(fit_old, old_totals), fit_new])
    promote_version(version_paths[1])
    old_params, new_params = (
        load_models(spark, path).parameters() for path in version_paths
    )
    return create_local_df(
        spark,
        [
            (
                name,
                old_params[name],
                new_params[name],
                new_params[name] / old_params[name],
            )
            for name in old_params
        ],
        "parameter_name string, old_value double, new_value double, ratio double",
    )


def _version_path(output: Output, name: str) -> str:
    return output.path(f"versions/{name}.json")


def _fit_version(
    totals: DataFrame, name: str, output: Output, settings: Settings
) -> None:
    """Fit and save the named model version, unless it already exists.

    Each fit checkpoints the optimiser's current points after every pass, so a restart can resume.
    """
    spark = output.spark
    path = _version_path(output, name)
    if storage.read_json(spark, path):
        return
    summary, as_of = build_latest_summary(totals)

    def fit(family: ModelFamily) -> Model:
        checkpoint_path = output.path(f"_progress/{name}-{family.name}.json")
        saved_points = storage.read_json(spark, checkpoint_path).get("points", [])
        (result,) = BatchEstimator(
            family, prepare_training_rows(summary, family), [settings.penalizer]
        ).fit(
            starts=[family.model(*point) for point in saved_points],
            on_step=lambda points: storage.write_json(
                spark, checkpoint_path, {"points": points}
            ),
        )
        return result.model

    families = [PURCHASE, get_spend_family(settings.scaled_spend)]
    models = Models(
        *run_concurrently(spark, [partial(fit, family) for family in families])
    )
    warn_if_mean_undefined(models.spend)
    save_models(spark, path, models, as_of=as_of)
