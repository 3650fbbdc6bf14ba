"""What the BG/NBD model says about a customer with ``frequency``, ``recency`` and ``t_days``.

Closed forms are native expressions. Only the hypergeometric series and ln Gamma go through Arrow.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.basics import Operand, sql_expr
from patronage.kernels.batches import per_distinct_row
from patronage.kernels.forecast import (
    discounted_purchases,
    purchases_by_horizon,
    purchases_by_period,
)
from patronage.kernels.likelihood import purchase_terms
from patronage.settings import DAYS_PER_MONTH, PurchaseModel, ValuationTerms


def prob_alive(model: PurchaseModel) -> Column:
    """The chance that the customer is still active. Nobody leaves before a repeat purchase."""
    return sql_expr(
        """if(frequency = 0, 1, 1 / (1 + exp(
            ln({a} / (frequency - 1 + {b}))
            + (frequency + {r}) * log1p((t_days - recency) / (recency + {alpha}))
        )))""",
        **model._asdict(),
    )


def days_until_prob_alive(model: PurchaseModel, chance: float) -> Column:
    """The days after the last purchase at which ``prob_alive`` has fallen to ``chance``.

    It is null for one-time buyers, whose chance never falls.
    """
    return sql_expr(
        """if(frequency = 0, NULL, greatest(0, (recency + {alpha}) * expm1(
            ln((1 / {chance} - 1) * (frequency - 1 + {b}) / {a}) / (frequency + {r})
        )))""",
        chance=chance,
        **model._asdict(),
    )


def purchase_probability_if_alive(model: PurchaseModel, days: Operand) -> Column:
    """An active customer's chance of at least one purchase in the next ``days``."""
    sql = "-expm1(-(frequency + {r}) * log1p({days} / (t_days + {alpha})))"
    return sql_expr(sql, days=days, **model._asdict())


def purchase_probability(model: PurchaseModel, days: Operand) -> Column:
    """The chance of at least one purchase in the next ``days``."""
    return prob_alive(model) * purchase_probability_if_alive(model, days)


def purchases_if_alive(model: PurchaseModel, days: Operand) -> Column:
    """Expected purchases in the next ``days`` of an active customer; recency plays no part."""

    def kernel(r, alpha, a, b, x, age, horizon):
        return purchases_by_horizon(r, alpha, a, b, x, age, horizon[:, None])[:, 0]

    return apply_kernel(kernel, "double", *model, "frequency", "t_days", days)


def expected_purchases(model: PurchaseModel, days: Operand) -> Column:
    """Expected purchases in the next ``days``."""
    return prob_alive(model) * purchases_if_alive(model, days)


def period_purchases_if_alive(
    model: PurchaseModel, period_days: int, skipped: Operand, periods: int
) -> Column:
    """An array of an active customer's purchases in each period after the ``skipped`` ones."""
    kernel = partial(purchases_by_period, period_days=period_days, periods=periods)
    return apply_kernel(kernel, "array<double>", *model, "frequency", "t_days", skipped)


def discounted_purchases_if_alive(
    model: PurchaseModel, all_terms: Sequence[ValuationTerms]
) -> Column:
    """An active customer's purchases over the horizon, each month discounted at its end.

    The result is an array with one element per ``all_terms``, which share one monthly forecast.
    """
    discounts = [monthly_discounts(terms) for terms in all_terms]
    kernel = partial(
        discounted_purchases, period_days=DAYS_PER_MONTH, discounts=discounts
    )
    return apply_kernel(kernel, "array<double>", *model, "frequency", "t_days")


def log_likelihood(model: PurchaseModel) -> Column:
    """The log-likelihood of the customer's history."""

    def kernel(*arguments):
        return purchase_terms(*arguments)[0]

    return apply_kernel(kernel, "double", *model, "frequency", "recency", "t_days")


def monthly_discounts(terms: ValuationTerms) -> np.ndarray:
    """The present value of 1 at the end of each month of the horizon."""
    return (1 + terms.discount_rate / 12) ** -np.arange(
        1.0, 12 * terms.horizon_years + 1
    )


def apply_kernel(kernel: Callable, result_type: str, *operands: Operand) -> Column:
    """Apply a numpy function of vectors in Arrow batches. Constants are not sent with every row."""

    def with_constants(*vectors: np.ndarray) -> np.ndarray:
        varying, size = iter(vectors), len(vectors[0])
        return kernel(
            *(
                next(varying) if isinstance(one, str) else np.full(size, one)
                for one in operands
            )
        )

    def model_kernel(*columns: pa.Array) -> pa.Array:
        return per_distinct_row(with_constants, columns)

    columns = [F.expr(operand) for operand in operands if isinstance(operand, str)]
    return F.arrow_udf(model_kernel, result_type)(*columns)
