"""Command-line interface with one subcommand per query or job, each with its own options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from patronage.catalog import COMMANDS, Command
from patronage.errors import PatronageError
from patronage.runtime import session_builder
from patronage.settings import DEFAULTS, ColumnMapping, Settings, ValuationTerms
from patronage.sources.model_files import load_models
from patronage.sources.output import Output
from patronage.sources.readers import FORMATS
from patronage.streaming.runner import AVAILABLE_NOW, TriggerConfig

# Options passed through to any command that has a parameter of the same name.
COMMAND_OPTIONS = {
    "month": {
        "type": date.fromisoformat,
        "help": "rebuild only the month of this date",
    },
    "through_batch": {"type": int, "help": "leave later batches for the next start"},
    "line_key": {
        "metavar": "TABLE.COLUMN",
        "help": "the line table and its order number",
    },
    "order_key": {"metavar": "TABLE.COLUMN", "help": "the order table and its key"},
    "simple_valuation": {
        "metavar": "TABLE",
        "help": "a stored historical valuation to combine",
    },
    "model_valuation": {
        "metavar": "TABLE",
        "help": "a stored model valuation to combine",
    },
    "coverage": {
        "type": float,
        "help": "the chance that a value falls within its range",
    },
    "draws": {"type": int, "help": "futures drawn for each frequency and age"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        run(session_builder(f"patronage {args.command}").getOrCreate(), args)
    except PatronageError as error:
        print(f"patronage: {error}", file=sys.stderr)
        return 1
    return 0


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the command and show its first rows. Query results are written if ``--output`` is set."""
    command = COMMANDS[args.command]
    parameters = inspect.signature(command).parameters
    kwargs = {name: value for name, value in vars(args).items() if name in parameters}
    if "settings" in parameters:
        kwargs["settings"] = _settings(spark, args)
    if "pace" in parameters:
        kwargs["pace"] = TriggerConfig(args.files_per_batch, args.every)
    result_df = command(spark, **kwargs)
    if args.output and "output" not in parameters:
        result_df = Output(spark, args.output).write_table(args.command, result_df)
    result_df.show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        "patronage", description="Customer lifetime value on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command)
        help_text = description.partition("\n")[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=help_text, description=description),
            command,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Command) -> None:
    parameters = inspect.signature(command).parameters
    add = parser.add_argument
    add(
        "--input",
        dest="source",
        required=True,
        help="a data folder, or the invoice lines",
    )
    add("--output", required="output" in parameters, help="the folder for the results")
    for name, option in COMMAND_OPTIONS.items():
        if name in parameters:
            add(
                f"--{name.replace('_', '-')}",
                default=parameters[name].default,
                **option,
            )
    if "pace" in parameters:
        add("--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch)
        add(
            "--every",
            metavar="INTERVAL",
            help="keep running, and look for files this often",
        )
    if "settings" in parameters:
        _add_settings(parser)


def _add_settings(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("settings").add_argument
    terms = DEFAULTS.terms
    add(
        "--margin", type=float, default=terms.margin, help="gross margin, as a fraction"
    )
    add(
        "--discount-rate",
        type=float,
        default=terms.discount_rate,
        help="yearly, as a fraction",
    )
    add("--horizon-years", type=int, default=terms.horizon_years)
    add(
        "--train-fraction",
        type=float,
        default=DEFAULTS.train_fraction,
        help="of the time span",
    )
    add(
        "--split-at",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="end training here instead",
    )
    add("--forecast-days", type=int, default=DEFAULTS.forecast_days)
    add("--penalizer", type=float, default=DEFAULTS.penalizer)
    add(
        "--scaled-spend",
        action="store_true",
        help="fit spend unit-free and with q at least 1",
    )
    add(
        "--models",
        metavar="PATH",
        help="a models.json, or the output folder of both fits",
    )
    add(
        "--standard-playbook",
        action="store_true",
        help="use the built-in actions per segment",
    )
    add("--format", choices=FORMATS, help="the input is invoice lines in this format")
    add("--map", nargs=2, action="append", default=[], metavar=("COLUMN", "SQL"))
    add("--cancelled", metavar="SQL", help="the condition that marks a cancelled line")


def _settings(spark: SparkSession, args: argparse.Namespace) -> Settings:
    has_mapping = args.map or args.cancelled
    return Settings(
        terms=ValuationTerms(args.margin, args.discount_rate, args.horizon_years),
        models=load_models(spark, args.models) if args.models else DEFAULTS.models,
        train_fraction=args.train_fraction,
        forecast_days=args.forecast_days,
        penalizer=args.penalizer,
        scaled_spend=args.scaled_spend,
        source_format=args.format,
        mapping=ColumnMapping(dict(args.map), args.cancelled) if has_mapping else None,
        standard_playbook=args.standard_playbook,
        split_at=args.split_at,
    )
