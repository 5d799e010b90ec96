"""Helpers for declaring CLI commands, plus shared arguments and output formatting."""

import json
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from lakekit.sources.warehouse import Warehouse
from lakekit.streaming.batches import DEFAULT_TRIGGER_INTERVAL

Argument = tuple[str, dict[str, Any]]
Handler = Callable[[Warehouse, Namespace], int | None]


class Command(NamedTuple):
    """A CLI subcommand. `run` may return an exit code, and its docstring is the help text."""

    name: str
    arguments: tuple[Argument, ...]
    run: Handler


def command(name: str, *arguments: Argument) -> Callable[[Handler], Command]:
    """Return a decorator that wraps a handler in a `Command`."""
    return partial(Command, name, arguments)


def argument(flag: str, **kwargs: Any) -> Argument:
    """Declare a CLI argument. `kwargs` are passed to `ArgumentParser.add_argument`."""
    return flag, kwargs


def pair(text: str) -> tuple[str, str]:
    """Parse NAME=VALUE into a (name, value) tuple."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def moment(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def get_trigger_interval(options: Namespace) -> str | None:
    """Return the trigger interval set through `TRIGGER_ARGS`, or None for `--once`."""
    return None if options.once else options.trigger


def print_record(record: Mapping[str, Any]) -> None:
    """Print a record as one line of JSON."""
    print(json.dumps(record, default=str))


def print_report(report_df: DataFrame) -> None:
    """Collect a small report to the driver and print each row as one line of JSON."""
    for row in report_df.collect():
        print_record(row.asDict())


RULES_ARG = argument(
    "--rule", type=pair, action="append", default=[], metavar="NAME=CONDITION"
)
MODEL_VERSION_ARG = argument("--model-version", type=int, help="default: the newest")
SILVER_TABLE_ARGS = (
    argument("--transactions", default="transactions_silver"),
    argument("--customers", default="customers_silver"),
)
SCD2_COLUMN_ARGS = (
    argument("--keys", nargs="+", required=True, help="columns that identify a thing"),
    argument(
        "--tracked",
        nargs="+",
        required=True,
        help="columns whose change starts a version",
    ),
)
TRIGGER_ARGS = (
    argument(
        "--trigger", default=DEFAULT_TRIGGER_INTERVAL, help="the time between batches"
    ),
    argument("--once", action="store_true", help="stop when the present files are in"),
)
