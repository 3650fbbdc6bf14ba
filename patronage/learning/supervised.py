"""Out-of-fold holdout predictions: each customer is scored by a model trained without them.

Features are bounded so that outlier accounts cannot dominate a fit or push scores out of range.
"""

from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.basics import constant_array
from patronage.functions.purchases import purchase_probability, prob_alive
from patronage.runtime import run_concurrently, materialise
from patronage.settings import PurchaseModel

FOLDS = 5
RIDGE = 0.001

FEATURES = (
    "least(log1p(frequency), 5)",
    "double(frequency = 0)",
    "recency / t_days",
    "log1p(t_days)",
    "log1p(t_days - recency)",
    "prob_alive",
    "ln((chance + 0.005) / (1.005 - chance))",
)


def predict_repurchase_probability(
    summary_df: DataFrame, model: PurchaseModel, holdout_days: int
) -> DataFrame:
    """Add the label ``bought_again`` and its ``repurchase_chance`` from logistic regression."""
    labelled_df = summary_df.withColumn(
        "bought_again", F.col("actual_future_purchases") > 0
    )
    examples_df = _build_training_examples(
        labelled_df, "double(bought_again)", model, holdout_days
    )
    classifier = LogisticRegression(family="binomial", regParam=RIDGE, tol=1e-4)
    scored_df = with_out_of_fold_score(examples_df, classifier)
    return scored_df.withColumn("repurchase_chance", F.expr("1 / (1 + exp(-score))"))


def predict_revenue(
    summary_df: DataFrame, model: PurchaseModel, holdout_days: int
) -> DataFrame:
    """Add ``predicted_revenue``: the customer's run rate times a learned multiplier.

    Predicting a multiplier rather than an amount lets accounts of all sizes share one model. The
    target is log-transformed, so predictions are typical revenues and underestimate the total.
    """
    expected_purchases = (
        (F.col("frequency") + model.r) / (F.col("t_days") + model.alpha) * holdout_days
    )
    run_rate_df = summary_df.withColumn(
        "run_rate", F.col("monetary") * expected_purchases
    )
    log_multiplier = "log1p(coalesce(try_divide(holdout_revenue, run_rate), 0))"
    examples_df = _build_training_examples(
        run_rate_df, log_multiplier, model, holdout_days
    )
    scored_df = with_out_of_fold_score(
        examples_df, LinearRegression(solver="normal", regParam=RIDGE)
    )
    return scored_df.withColumn(
        "predicted_revenue", F.expr("run_rate * expm1(greatest(score, 0))")
    )


def with_out_of_fold_score(
    materialised_df: DataFrame, estimator: Estimator
) -> DataFrame:
    """Add the linear ``score`` of a model trained on all rows outside the row's own ``fold_no``.

    A fold with an empty training set scores 0.
    """

    def fit_fold(fold_no: int) -> list[float]:
        train_df = materialised_df.filter(F.col("fold_no") != fold_no)
        if train_df.isEmpty():
            return [0.0] * (len(FEATURES) + 1)
        vectors_df = train_df.select(
            "label", array_to_vector(F.col("features")).alias("features")
        )
        model = estimator.copy().fit(vectors_df)
        return [*model.coefficients.toArray().tolist(), model.intercept]

    fit_tasks = [partial(fit_fold, fold_no) for fold_no in range(1, FOLDS + 1)]
    weights = constant_array(
        run_concurrently(materialised_df.sparkSession, fit_tasks), "array<double>"
    )
    dot_product = " + ".join(
        f"weights[{i}] * features[{i}]" for i in range(len(FEATURES))
    )
    return (
        materialised_df.withColumn("weights", F.element_at(weights, F.col("fold_no")))
        .withColumn("score", F.expr(f"{dot_product} + weights[{len(FEATURES)}]"))
        .drop("weights", "features", "label")
    )


def _build_training_examples(
    summary_df: DataFrame, label_expr: str, model: PurchaseModel, holdout_days: int
) -> DataFrame:
    probability_columns = {
        "prob_alive": prob_alive(model),
        "chance": purchase_probability(model, holdout_days),
    }
    return materialise(
        summary_df.withColumns(probability_columns).selectExpr(
            *summary_df.columns,
            f"int(pmod(xxhash64(customer_id), {FOLDS})) + 1 AS fold_no",
            f"array({', '.join(FEATURES)}) AS features",
            f"{label_expr} AS label",
        )
    )
