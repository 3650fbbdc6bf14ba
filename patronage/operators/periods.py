"""Training and holdout periods, split by time range rather than by row count."""

import math
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.clock import date_of, elapsed_days, instant
from patronage.operators.cleaning import is_clean
from patronage.settings import TRAIN_FRACTION


@dataclass(frozen=True)
class Periods:
    """Bounds of the training period ``[start, split]`` and the holdout period ``(split, end]``.

    All three are ``None`` when no clean line has a date, in which case no predicate matches.
    The bounds are literals in the query plan, so they need no join and allow predicate pushdown.
    """

    start: datetime | None
    split: datetime | None
    end: datetime | None

    @classmethod
    def spanning(
        cls,
        start: datetime | None,
        end: datetime | None,
        train_fraction: float = TRAIN_FRACTION,
    ) -> "Periods":
        """Split a time range after a whole number of days, keeping the start's time of day."""
        if start is None:
            return cls(None, None, None)
        train_days = math.floor(Fraction(str(train_fraction)) * (end - start).days)
        return cls(start, start + timedelta(days=train_days), end)

    def with_split_at(self, split: datetime | None) -> "Periods":
        """Override the split time if one is given, extending the range to include it."""
        if split is None or self.start is None:
            return self
        return Periods(min(self.start, split), split, max(self.end, split))

    def with_holdout_of(self, days: int) -> "Periods":
        """Return a copy with the holdout truncated to at most ``days`` whole days."""
        return replace(
            self, end=self.split + timedelta(days=min(days, self.holdout_days))
        )

    @property
    def holdout_days(self) -> int:
        """Number of whole days in the holdout period."""
        return (self.end - self.split).days if self.end else 0

    def in_training(self, time_col: str = "invoice_date") -> Column:
        """Check whether ``time_col`` is at or before ``split``."""
        return F.col(time_col) <= instant(self.split)

    def in_holdout(self, time_col: str = "invoice_date") -> Column:
        """Check whether ``time_col`` is after ``split`` and at or before ``end``."""
        return (F.col(time_col) > instant(self.split)) & (
            F.col(time_col) <= instant(self.end)
        )


def find_periods(
    cleaned_lines: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> Periods:
    """Find the periods in one pass that shuffles a single row per task."""
    start, end = cleaned_lines.agg(F.min("invoice_date"), F.max("invoice_date")).first()
    return Periods.spanning(start, end, train_fraction)


def with_period(cleaned_lines: DataFrame, periods: Periods) -> DataFrame:
    """Drop undated lines and add ``period_name`` ('train' or 'holdout')."""
    period_name = F.when(periods.in_training(), "train").otherwise("holdout")
    return cleaned_lines.filter("invoice_date IS NOT NULL").withColumn(
        "period_name", period_name
    )


def profile_split(cleaned_lines: DataFrame, periods: Periods) -> DataFrame:
    """Return each period's bounds, length and line count, or no rows if no line has a date."""
    line_counts = cleaned_lines.agg(
        F.count_if(periods.in_training()).alias("train_lines"),
        F.count_if(periods.in_holdout()).alias("holdout_lines"),
    )
    return describe_periods(line_counts, periods)


def describe_periods(line_counts: DataFrame, periods: Periods) -> DataFrame:
    """Build the ``profile_split`` report from one row of ``train_lines`` and ``holdout_lines``."""
    bounds = {
        f"{name}_at": instant(timestamp) for name, timestamp in asdict(periods).items()
    }
    stack_expr = """stack(2,
        'train', start_at, split_at, train_lines,
        'holdout', split_at, end_at, holdout_lines
    ) AS (period_name, period_start, period_end, line_count)"""
    days = elapsed_days("period_start", "period_end").alias("period_days")
    return (
        line_counts.withColumns(bounds)
        .filter("start_at IS NOT NULL")
        .selectExpr(stack_expr)
        .select("period_name", "period_start", "period_end", days, "line_count")
    )


def profile_transactions(lines: DataFrame) -> DataFrame:
    """Return one row with line counts and the clean lines' customer count and date range."""
    is_clean_line = F.col("is_clean")
    clean_timestamp = F.when(is_clean_line, F.col("invoice_date"))
    return lines.withColumn("is_clean", is_clean()).agg(
        F.count("*").alias("raw_lines"),
        F.count_if(is_clean_line).alias("clean_lines"),
        F.count_distinct(F.when(is_clean_line, F.col("customer_id"))).alias(
            "customers"
        ),
        date_of(F.min(clean_timestamp)).alias("first_date"),
        date_of(F.max(clean_timestamp)).alias("last_date"),
    )
