"""Business assumptions, model parameters and the default settings for all jobs."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from numbers import Real
from typing import NamedTuple

from patronage.errors import SettingsError

TRAIN_FRACTION = 0.75
FORECAST_DAYS = 90
PENALIZER = 0.01
ALIVE_PROBABILITY_THRESHOLD = 0.5
OUTLIER_QUANTILE = 0.95
RESPONSE_DAYS = 14
DAYS_PER_YEAR = 365.25
DAYS_PER_MONTH = 30
MIN_AGE_YEARS = 0.1


@dataclass(frozen=True)
class ValuationTerms:
    """Financial assumptions for a valuation: gross margin, annual discount rate and horizon."""

    margin: float = 0.40
    discount_rate: float = 0.10
    horizon_years: int = 3

    def __post_init__(self) -> None:
        is_valid_horizon = self.horizon_years >= 1 and self.horizon_years % 1 == 0
        if not (self.margin > 0 and self.discount_rate >= 0 and is_valid_horizon):
            raise SettingsError(
                f"{self} needs a margin above 0, a rate of at least 0 and a whole number of years"
            )

    @property
    def annuity_factor(self) -> float:
        """Present value of 1 paid at the end of each year of the horizon."""
        if self.discount_rate == 0:
            return float(self.horizon_years)
        log_growth = self.horizon_years * math.log1p(self.discount_rate)
        return -math.expm1(-log_growth) / self.discount_rate


class PurchaseModel(NamedTuple):
    """BG/NBD: daily purchase rate ~ Gamma(r, alpha), dropout probability per purchase ~ Beta(a, b).

    Each parameter is a number, or a column name when parameters vary by row.
    """

    r: float | str
    alpha: float | str
    a: float | str
    b: float | str


class SpendModel(NamedTuple):
    """Gamma-Gamma: order value ~ Gamma(p, nu), with nu ~ Gamma(q, v) across customers."""

    p: float | str
    q: float | str
    v: float | str

    @property
    def population_mean(self) -> float | None:
        """Mean order value across all customers; only meaningful when q > 1."""
        return None if self.q == 1 else self.p * self.v / (self.q - 1)


class Models(NamedTuple):
    """The purchase and spend models used to compute CLV."""

    purchase: PurchaseModel
    spend: SpendModel

    @classmethod
    def of(cls, r, alpha, a, b, p, q, v) -> "Models":
        """Build both models from their seven parameters."""
        return cls(PurchaseModel(r, alpha, a, b), SpendModel(p, q, v))

    def parameters(self) -> dict[str, float]:
        """Return the seven parameters by name; ``Models.of(**parameters)`` is the inverse."""
        return self.purchase._asdict() | self.spend._asdict()

    def are_valid(self) -> bool:
        """Return whether every parameter is a finite positive number."""
        values = self.parameters().values()
        return all(isinstance(value, Real) and 0 < value < math.inf for value in values)


DEFAULT_TERMS = ValuationTerms()

# Parameters for typical wholesale behaviour. Reports use them unless fitted models are provided.
STANDARD_MODELS = Models.of(r=0.8, alpha=60.0, a=0.6, b=2.5, p=6.0, q=4.0, v=500.0)
PARAMETER_NAMES = tuple(STANDARD_MODELS.parameters())

# Scores each row with the parameters in its own columns.
COLUMN_MODELS = Models.of(*PARAMETER_NAMES)


@dataclass(frozen=True)
class ColumnMapping:
    """Mapping from a source schema to the invoice line schema.

    ``columns`` gives a SQL expression, often just a column name, for each column named differently
    in the source. Matching ignores case, spaces and underscores, so ``CustomerID`` resolves to
    ``customer_id`` without a mapping. ``cancelled`` is a SQL predicate for sources that mark
    cancellations with a flag rather than in the invoice number.
    """

    columns: Mapping[str, str] = field(default_factory=dict)
    cancelled: str | None = None


@dataclass(frozen=True)
class Settings:
    """All configuration that affects the result of a query or job.

    Attributes:
        terms: Margin, discount rate and horizon for both historical and model CLV.
        models: Models used to score customers when none are fitted.
        train_fraction: Fraction of the date range used for training, before the holdout.
        forecast_days: Purchase forecast horizon in days.
        penalizer: L2 regularisation coefficient in the fitting objective.
        scaled_spend: Fit the spend model independently of the currency unit, with q >= 1.
        source_format: One of 'parquet', 'csv', 'flat_csv', 'orc' or 'table'. Set when the source
            points directly to invoice lines and the format cannot be inferred from its name.
        mapping: Column mapping for sources whose names differ from the invoice line schema.
        standard_playbook: Use the built-in actions per segment instead of the data directory's.
        split_at: Timezone-naive timestamp at which training ends; overrides ``train_fraction``.
            Queries that need no holdout then scan the lines once instead of twice.
    """

    terms: ValuationTerms = DEFAULT_TERMS
    models: Models = STANDARD_MODELS
    train_fraction: float = TRAIN_FRACTION
    forecast_days: int = FORECAST_DAYS
    penalizer: float = PENALIZER
    scaled_spend: bool = False
    source_format: str | None = None
    mapping: ColumnMapping | None = None
    standard_playbook: bool = False
    split_at: datetime | None = None

    def __post_init__(self) -> None:
        if not (
            0 < self.train_fraction <= 1
            and self.forecast_days >= 0
            and self.penalizer >= 0
        ):
            raise SettingsError(
                "the training fraction must be in (0, 1], and neither the forecast days nor the "
                "penalizer may be negative"
            )
        if self.split_at and self.split_at.tzinfo:
            raise SettingsError(
                "the split is a wall-clock time, and takes no time zone"
            )
        if not self.models.are_valid():
            raise SettingsError(f"every parameter must be above 0 in {self.models}")


DEFAULTS = Settings()
