"""Column helpers for consistent handling of numeric literals, nulls, NaN and empty groups."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A number, or a SQL expression such as a column name.
Operand = float | str | None


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through."""
    return F.col(value) if isinstance(value, str) else value


def sql_expr(sql: str, **operands: Operand) -> Column:
    """Build a Column from a SQL template by substituting ``operands`` for its ``{placeholders}``."""
    return F.expr(
        sql.format_map({name: as_sql(value) for name, value in operands.items()})
    )


def as_sql(operand: Operand) -> str:
    """Render an operand as SQL. Numbers become exact double literals rather than decimals."""
    if isinstance(operand, str):
        return f"({operand})"
    return "double(NULL)" if operand is None else f"{float(operand)!r}D"


def double(value: float | None) -> Column:
    """Return a double literal, or a typed null for ``None``."""
    return F.expr(as_sql(value))


def is_positive(*col_names: str) -> Column:
    """Check that all columns are finite and positive. NaN fails, as Spark sorts it above infinity."""
    return F.expr(
        " AND ".join(
            f"{name} > 0 AND {name} < double('Infinity')" for name in col_names
        )
    )


def is_in_literals(expression: str, literals: Iterable[int | str]) -> Column:
    """Build an ``IN`` predicate in a single JVM call, even for thousands of SQL literals."""
    in_list = ", ".join(map(str, literals))
    return F.expr(f"{expression} IN ({in_list})" if in_list else "false")


def is_missing(value: ColumnOrName) -> Column:
    """Check whether the value is null or NaN."""
    return F.isnull(nan_as_null(value))


def nan_as_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since aggregates skip nulls but propagate NaN."""
    return F.nanvl(value, F.lit(None))


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.equal_null(condition, F.lit(True))


def total(value: ColumnOrName) -> Column:
    """Sum the values, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def weighted_mean(value: str, weight: str) -> Column:
    """Return the weighted mean, where each row represents ``weight`` customers."""
    return sql_expr(
        "try_divide(sum({value} * {weight}), sum({weight}))", value=value, weight=weight
    )


def correlation(col1: str, col2: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant."""
    return sql_expr(
        """CASE WHEN min({x}) < max({x}) AND min({y}) < max({y})
            THEN try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))
        END""",
        x=col1,
        y=col2,
    )


def report_total(col_name: str) -> Column:
    """Sum a column over an unpartitioned window. Use only on small, already aggregated reports."""
    return F.expr(f"sum({col_name}) OVER ()")


def share_of_report(col_name: str) -> Column:
    """Return each row's fraction of ``report_total``, or null if the total is 0."""
    return F.try_divide(col_name, report_total(col_name))


def ordinal(label: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return the 1-based position of ``label`` in ``labels``."""
    return F.array_position(constant_array(labels, "string"), column(label)).cast("int")


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal from a short list of settings, for lookups or exploding."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def uniform_hash(*cols: ColumnOrName) -> Column:
    """Hash ``cols`` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / 2**53
