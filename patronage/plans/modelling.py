"""Model fitting, tuning, backtesting and uncertainty estimation."""

from pyspark.sql import DataFrame, SparkSession

from patronage.fitting import bootstrap, studies
from patronage.fitting.families import PURCHASE, get_spend_family
from patronage.fitting.models import fit_purchase_model, fit_spend_model
from patronage.operators.portfolio import with_home_country
from patronage.plans.base import CustomerBase
from patronage.runtime import materialise, create_local_df
from patronage.settings import DEFAULTS, Settings
from patronage.sources.model_files import save_model
from patronage.sources.output import Output

SPEND_FIT_SCHEMA = (
    "p double, q double, v double, objective double, population_mean double"
)


def fit_bgnbd(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Fit the BG/NBD purchase and dropout model to all customers.

    The model is saved to the output directory, which can be passed as --models once it also
    contains a spend model.
    """
    summary_df = CustomerBase.read(spark, source, settings).summary()
    fit = fit_purchase_model(summary_df, settings.penalizer)
    save_model(spark, Output(spark, output).folder, fit.model)
    return create_local_df(
        spark,
        [(*fit.model, fit.objective, fit.customers, fit.iterations)],
        f"{studies.PURCHASE_PARAMETERS}, objective double, customers bigint, iterations int",
    )


def fit_gamma_gamma(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Fit the Gamma-Gamma spend model to repeat buyers.

    The model is saved to the output directory, which can be passed as --models once it also
    contains a purchase model.
    """
    summary_df = CustomerBase.read(spark, source, settings).summary()
    model, objective, num_buyers, _, iterations = fit_spend_model(
        summary_df, settings.penalizer
    )
    save_model(spark, Output(spark, output).folder, model)
    return create_local_df(
        spark,
        [
            (
                *model,
                objective,
                model.population_mean,
                model.q > 1,
                num_buyers,
                iterations,
            )
        ],
        f"{SPEND_FIT_SCHEMA}, finite_mean boolean, repeat_buyers bigint, iterations int",
    )


def fit_gamma_gamma_scaled(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Fit the spend model independently of the currency unit, constrained to q >= 1."""
    summary_df = CustomerBase.read(spark, source, settings).summary()
    fit = fit_spend_model(summary_df, settings.penalizer, scaled=True)
    model, objective, num_buyers, mean_monetary, iterations = fit
    save_model(spark, Output(spark, output).folder, model)
    return create_local_df(
        spark,
        [
            (
                *model,
                objective,
                model.population_mean,
                mean_monetary,
                num_buyers,
                iterations,
            )
        ],
        f"{SPEND_FIT_SCHEMA}, mean_monetary double, repeat_buyers bigint, iterations int",
    )


def fit_bgnbd_by_country(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a separate purchase model for each country with enough repeat buyers."""
    base = CustomerBase.read(spark, source, settings)
    customers_df = with_home_country(base.summary(), base.clean)
    features_df = materialise(customers_df.select("home_country", *PURCHASE.features))
    return studies.fit_by_group(features_df, "home_country", settings.penalizer)


def penalizer_search(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Grid-search the purchase model's penalizer and flag the one with the lowest holdout error."""
    base = CustomerBase.read(spark, source, settings)
    customers_df = base.stored(*studies.HOLDOUT_COLUMNS)
    return studies.tune_penalizer(customers_df, base.periods.holdout_days)


def rolling_backtest(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refit and validate the purchase model at several cutoff dates."""
    base = CustomerBase.read(spark, source, settings)
    return studies.rolling_backtest(
        base.clean, base.periods, settings.penalizer, settings.forecast_days
    )


def parameter_standard_errors(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the standard errors of the seven fitted parameters."""
    features_df = CustomerBase.read(spark, source, settings).stored(
        *PURCHASE.features, "monetary"
    )
    families = [PURCHASE, get_spend_family(settings.scaled_spend)]
    return studies.standard_errors(features_df, families, settings.penalizer)


def bootstrap_portfolio_interval(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bootstrap a 95% interval for total model CLV, refitting both models on customer resamples."""
    summary_df = CustomerBase.read(spark, source, settings).summary()
    return bootstrap.portfolio_interval(summary_df, settings)
