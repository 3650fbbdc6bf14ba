"""Shared pipeline from raw invoice lines to the customer tables used by most queries and jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from patronage.operators.cleaning import clean_lines, is_clean
from patronage.operators.historical import SIMPLE_VALUE_COLUMNS, with_simple_clv
from patronage.operators.periods import Periods
from patronage.operators.scoring import MODEL_VALUE_COLUMNS, with_model_clv
from patronage.operators.segments import MEDIAN_LEVELS, standard_playbook, with_segment
from patronage.operators.summary import (
    HOLDOUT_COLUMNS,
    customer_summary,
    summary_with_holdout,
)
from patronage.runtime import materialise
from patronage.settings import DEFAULTS, Settings
from patronage.sources.output import Output
from patronage.sources.readers import (
    locate_invoice_lines,
    read_invoice_lines,
    read_table,
)


class CustomerBase:
    """Raw invoice ``lines`` and the customer tables derived from them using ``settings``.

    Lines that need parsing, such as CSV input, are written to a table on first use, so later
    passes avoid both re-parsing and the limited parallelism of whole-file reads.
    """

    def __init__(
        self,
        lines: DataFrame,
        settings: Settings = DEFAULTS,
        needs_parsing: bool = False,
    ) -> None:
        self._lines = lines
        self._needs_parsing = needs_parsing
        self.settings = settings

    @classmethod
    def read(
        cls, spark: SparkSession, source: str, settings: Settings
    ) -> "CustomerBase":
        """Create a ``CustomerBase`` from the invoice lines in ``source``."""
        _, source_format = locate_invoice_lines(spark, source, settings.source_format)
        return cls(
            read_invoice_lines(spark, source, settings),
            settings,
            "csv" in source_format,
        )

    @cached_property
    def lines(self) -> DataFrame:
        """All invoice lines, before cleaning."""
        if self._needs_parsing:
            return Output(self._lines.sparkSession).write_table(
                "parsed_lines", self._lines
            )
        return self._lines

    @cached_property
    def clean(self) -> DataFrame:
        """The clean lines with their revenue."""
        return clean_lines(self.lines)

    @cached_property
    def extent(self) -> Row:
        """The ``raw_lines`` count, and the ``start`` and ``end`` timestamps of the clean lines."""
        clean_timestamp = F.when(is_clean(), F.col("invoice_date"))
        stats = self.lines.agg(
            F.count("*"), F.min(clean_timestamp), F.max(clean_timestamp)
        )
        return stats.toDF("raw_lines", "start", "end").first()

    @property
    def periods(self) -> Periods:
        """The training and holdout periods, derived from the lazily computed ``extent``."""
        default_periods = Periods.spanning(
            self.extent.start, self.extent.end, self.settings.train_fraction
        )
        return default_periods.with_split_at(self.settings.split_at)

    def summary(self) -> DataFrame:
        """Return the customer summary as of the split. Setting ``split_at`` avoids an extra scan."""
        return customer_summary(
            self.clean, self.settings.split_at or self.periods.split
        )

    def summary_with_holdout(self) -> DataFrame:
        """Return the customer summary with each customer's holdout purchases and revenue."""
        return summary_with_holdout(self.clean, self.periods)

    def customers(self, *columns: str) -> DataFrame:
        """Compute only the requested summary, holdout and value columns for each customer."""
        settings = self.settings
        requested_cols = set(columns)
        df = (
            self.summary_with_holdout()
            if requested_cols & set(HOLDOUT_COLUMNS)
            else self.summary()
        )
        if requested_cols & set(SIMPLE_VALUE_COLUMNS):
            df = with_simple_clv(df, settings.terms)
        if requested_cols & set(MODEL_VALUE_COLUMNS):
            df = with_model_clv(
                df, settings.models, settings.terms, settings.forecast_days
            )
        return df.select(*dict.fromkeys(columns))

    def stored(self, *columns: str) -> DataFrame:
        """Materialise ``customers`` for reuse across multiple passes."""
        return materialise(self.customers(*columns))

    def segmented(self, *columns: str) -> DataFrame:
        """Return ``stored`` customers with both CLVs, their medians and the ``strategic_segment``."""
        return with_segment(self.stored(*columns, *MEDIAN_LEVELS))


def read_playbook(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read ``segment_playbook`` from a data directory.

    Use the standard playbook if ``source`` points directly to invoice lines or the settings request it.
    """
    is_lines_path = (
        locate_invoice_lines(spark, source, settings.source_format)[0] == source
    )
    if is_lines_path or settings.standard_playbook:
        return standard_playbook(spark)
    return read_table(spark, source, "segment_playbook")
