"""Registry of all queries and jobs by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from patronage.jobs import (
    full_run,
    handover,
    intake,
    refit,
    requests,
    rivals,
    single_stage,
    upkeep,
)
from patronage.plans import (
    marketing,
    modelling,
    portfolio,
    preparation,
    profiles,
    reports,
    validation,
    valuation,
)
from patronage.streaming import campaigns, customers, forecast, sales

Command = Callable[..., DataFrame]

MODULES = (
    full_run,
    single_stage,
    handover,
    intake,
    upkeep,
    refit,
    requests,
    rivals,
    preparation,
    valuation,
    modelling,
    validation,
    reports,
    marketing,
    portfolio,
    profiles,
    sales,
    customers,
    forecast,
    campaigns,
)

# Every public function defined in these modules takes a SparkSession and a source.
COMMANDS: dict[str, Command] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
