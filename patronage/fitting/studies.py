"""Batched fits for per-market models, penalizer tuning and rolling backtests."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from patronage.errors import FitError
from patronage.fitting.estimation import (
    BatchEstimator,
    FitResult,
    prepare_training_rows,
)
from patronage.fitting.families import PURCHASE, ModelFamily
from patronage.functions.basics import Operand, constant_array
from patronage.operators.periods import Periods
from patronage.operators.scoring import with_purchase_forecast
from patronage.operators.summary import summarise_splits
from patronage.operators.validation import compute_validation_metrics
from patronage.runtime import (
    run_concurrently,
    iter_row_chunks,
    materialise,
    create_local_df,
)
from patronage.settings import FORECAST_DAYS, PENALIZER, COLUMN_MODELS

MIN_REPEAT_BUYERS = 30
GROUPS_PER_SEARCH = 2000
PENALIZERS = (0.0001, 0.001, 0.01, 0.1)
TRAIN_PERCENTS = (45, 55, 65, 75)

PURCHASE_PARAMETERS = "r double, alpha double, a double, b double"
HOLDOUT_COLUMNS = (*PURCHASE.features, "actual_future_purchases")


def fit_by_group(
    summary: DataFrame, group: str, penalizer: float = PENALIZER
) -> DataFrame:
    """Fit a purchase model per ``group`` value. Groups with too few repeat buyers get nulls."""
    counts_df = materialise(
        summary.groupBy(group).agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("frequency") > 0).alias("repeat_buyers"),
        )
    )
    has_enough_buyers = F.col("repeat_buyers") >= MIN_REPEAT_BUYERS
    result_schema = (
        f"{counts_df.schema.toDDL()}, {PURCHASE_PARAMETERS}, objective double"
    )

    def fit_batch(groups: Sequence[Row]) -> DataFrame:
        fit_ids_df = create_local_df(
            summary.sparkSession,
            enumerate(row[group] for row in groups),
            f"number int, member_of {dict(summary.dtypes)[group]}",
        )
        joined_df = summary.join(
            F.broadcast(fit_ids_df), F.col(group).eqNullSafe(F.col("member_of"))
        )
        training_df = prepare_training_rows(joined_df, PURCHASE, "number")
        fits = BatchEstimator(PURCHASE, training_df, [penalizer] * len(groups)).fit()
        results = [
            (*row, *fit.model, fit.objective)
            for row, fit in zip(groups, fits, strict=True)
        ]
        return create_local_df(summary.sparkSession, results, result_schema)

    batches = filter(
        None, iter_row_chunks(counts_df.filter(has_enough_buyers), GROUPS_PER_SEARCH)
    )
    null_cols = dict.fromkeys(
        [*PURCHASE.model._fields, "objective"], F.lit(None).cast("double")
    )
    small_groups_df = counts_df.filter(~has_enough_buyers).withColumns(null_cols)
    return reduce(DataFrame.unionByName, map(fit_batch, batches), small_groups_df)


def tune_penalizer(
    summary: DataFrame, holdout_days: int, penalizers: Sequence[float] = PENALIZERS
) -> DataFrame:
    """Fit once per penalizer and flag the lowest holdout MAE, breaking ties by largest penalizer."""
    training_df = prepare_training_rows(
        summary, PURCHASE, weights=["1"] * len(penalizers)
    )
    fits = BatchEstimator(PURCHASE, training_df, penalizers).fit()
    exploded_df = summary.selectExpr(
        "*", f"explode(sequence(0, {len(fits) - 1})) AS fit"
    )
    metrics = _holdout_errors(exploded_df, fits, holdout_days)
    best = min(metrics, key=lambda row: (row.mae, -penalizers[row.fit]))
    return create_local_df(
        summary.sparkSession,
        [
            (row.fit + 1, penalizer, *fit.model, row.mae, row.rmse, row is best)
            for penalizer, fit, row in zip(penalizers, fits, metrics, strict=True)
        ],
        f"candidate int, penalizer double, {PURCHASE_PARAMETERS}, "
        "mae double, rmse double, is_best boolean",
    )


def rolling_backtest(
    clean_df: DataFrame,
    span: Periods,
    penalizer: float = PENALIZER,
    forecast_days: int = FORECAST_DAYS,
    train_percents: Sequence[int] = TRAIN_PERCENTS,
) -> DataFrame:
    """Refit at each percentage cutoff of the time span and validate on the following holdout."""
    if span.start is None:
        raise FitError("there are no customers to fit the purchase model to")
    windows = [
        Periods.spanning(span.start, span.end, percent / 100).with_holdout_of(
            forecast_days
        )
        for percent in train_percents
    ]
    summaries = summarise_splits(clean_df, windows)
    splits_df = materialise(summaries.selectExpr("split_no AS fit", *HOLDOUT_COLUMNS))
    fits = BatchEstimator(
        PURCHASE,
        prepare_training_rows(splits_df, PURCHASE, "fit"),
        [penalizer] * len(windows),
    ).fit()
    horizons = ", ".join(str(window.holdout_days) for window in windows)
    metrics = _holdout_errors(splits_df, fits, f"array({horizons})[fit]")
    return create_local_df(
        clean_df.sparkSession,
        [
            (
                percent,
                window.split,
                window.holdout_days,
                fit.customers,
                *fit.model,
                fit.objective,
                *row[2:],
            )
            for percent, window, fit, row in zip(
                train_percents, windows, fits, metrics, strict=True
            )
        ],
        "train_percent int, cutoff timestamp_ntz, horizon_days int, customers bigint, "
        f"{PURCHASE_PARAMETERS}, objective double, "
        "mae double, rmse double, correlation double, actual_mean double, pred_mean double",
    )


def standard_errors(
    summary: DataFrame, families: Sequence[ModelFamily], penalizer: float = PENALIZER
) -> DataFrame:
    """Fit each model family and return every parameter's estimate and standard error."""

    def estimate_parameters(family: ModelFamily) -> list[tuple]:
        estimator = BatchEstimator(
            family, prepare_training_rows(summary, family), [penalizer]
        )
        (fit,) = estimator.fit()
        parameters = zip(
            fit.model._fields, fit.model, estimator.standard_errors(fit.model)
        )
        return [(*parameter, fit.customers) for parameter in parameters]

    results = run_concurrently(
        summary.sparkSession,
        [partial(estimate_parameters, family) for family in families],
    )
    return create_local_df(
        summary.sparkSession,
        [row for rows in results for row in rows],
        "parameter_name string, estimate double, std_error double, customers bigint",
    )


def with_fitted_parameters(df: DataFrame, fits: Sequence[FitResult]) -> DataFrame:
    """Add one column per model parameter, looked up by each row's ``fit`` id."""
    fields = ", ".join(f"{name} double" for name in fits[0].model._fields)
    models = constant_array((fit.model._asdict() for fit in fits), f"struct<{fields}>")
    return df.withColumn("model", models[F.col("fit")]).select(*df.columns, "model.*")


def _holdout_errors(
    customers: DataFrame, fits: Sequence[FitResult], days: Operand
) -> list[Row]:
    with_params_df = with_fitted_parameters(customers, fits)
    forecast_df = with_purchase_forecast(with_params_df, COLUMN_MODELS.purchase, days)
    return sorted(compute_validation_metrics(forecast_df, by=["fit"]).collect())
