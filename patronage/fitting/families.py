"""Model family definitions: training population, features and regularisation."""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

from patronage.kernels.likelihood import purchase_terms, spend_terms
from patronage.settings import PurchaseModel, SpendModel

Model = PurchaseModel | SpendModel

# Averaging in log space limits the influence of a single outlier account.
GEOMETRIC_MEAN_GAP_SQL = (
    "exp(sum(weight * (log1p(t_days) - ln(frequency + 0.5))) / sum(weight))"
)
GEOMETRIC_MEAN_ORDER_VALUE_SQL = "exp(sum(weight * ln(monetary)) / sum(weight))"


@dataclass(frozen=True)
class ModelFamily:
    """Specification of a model, its training population and its regularisation.

    Attributes:
        members, condition: A description of the eligible customers, and their SQL filter.
        features, requirement: The likelihood's input columns, and a SQL predicate validating them.
        features_repeat: Whether enough customers share feature values to justify pre-aggregation.
        scale, scaled: A SQL aggregate, and the parameter divided by it in the penalty term.
        guesses: Initial parameters, as numbers or SQL aggregates. Each is run on the full data.
        at_least_one: A parameter with a lower bound of 1.
    """

    name: str
    model: type[Model]
    likelihood: Callable[..., list[np.ndarray]]
    members: str
    condition: str
    features: tuple[str, ...]
    requirement: str
    features_repeat: bool
    guesses: tuple[Model, ...]
    scale: str
    scaled: str | None = None
    at_least_one: str | None = None


PURCHASE = ModelFamily(
    name="purchase",
    model=PurchaseModel,
    likelihood=purchase_terms,
    members="customers",
    condition="true",
    features=("frequency", "recency", "t_days"),
    requirement="frequency >= 0 AND frequency % 1 = 0 AND recency BETWEEN 0 AND t_days",
    features_repeat=True,
    # A small customer base can have a second local minimum with near-zero churn.
    guesses=(
        PurchaseModel(1, GEOMETRIC_MEAN_GAP_SQL, 0.3, 1),
        PurchaseModel(1, GEOMETRIC_MEAN_GAP_SQL, 1e-6, 0.01),
    ),
    scale="max(t_days)",
    scaled="alpha",
)
SPEND = ModelFamily(
    name="spend",
    model=SpendModel,
    likelihood=spend_terms,
    members="repeat buyers",
    condition="frequency > 0",
    features=("frequency", "monetary"),
    requirement="frequency % 1 = 0 AND monetary > 0 AND NOT isnan(monetary)",
    features_repeat=False,
    guesses=(SpendModel(1, 1, 1),),
    scale="sum(weight * monetary) / sum(weight)",
)
SCALED_SPEND = replace(
    SPEND,
    guesses=(SpendModel(2, 2, GEOMETRIC_MEAN_ORDER_VALUE_SQL),),
    scaled="v",
    at_least_one="q",
)


def get_spend_family(scaled: bool) -> ModelFamily:
    """Return the default spend family, or the scale-invariant one with q >= 1 if ``scaled``."""
    return SCALED_SPEND if scaled else SPEND
