"""Gamma-Gamma predictions from a customer's ``frequency`` and ``monetary`` columns."""

from pyspark.sql import Column

from patronage.functions.basics import sql_expr
from patronage.settings import SpendModel


def expected_order_value(model: SpendModel) -> Column:
    """Return the customer's mean order value, shrunk towards the population mean.

    Shrinkage is stronger for customers with fewer orders. If q < 1, one-time buyers get a negative
    value, which is not clipped. The result is null when the denominator is 0.
    """
    sql = "try_divide({p} * ({v} + frequency * monetary), {p} * frequency + {q} - 1)"
    return sql_expr(sql, **model._asdict())
