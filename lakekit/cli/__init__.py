"""Command-line interface with one subcommand per job, operating on a single warehouse."""

import argparse
import logging
import sys
from collections.abc import Sequence

from lakekit.cli import layers, models, streams, tables
from lakekit.maintenance.job import MaintenanceError
from lakekit.quality.job import QualityGateError
from lakekit.session import build_session
from lakekit.sources.table import TableError
from lakekit.sources.warehouse import Warehouse

COMMANDS = (*layers.COMMANDS, *models.COMMANDS, *streams.COMMANDS, *tables.COMMANDS)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return 1 on a table, quality gate, maintenance or stage failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakekit").setLevel(logging.INFO)
    try:
        return options.run(Warehouse(build_session(), options.warehouse), options) or 0
    except (TableError, QualityGateError, MaintenanceError) as error:
        print(error, file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakekit", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, arguments, handler in COMMANDS:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in arguments:
            subparser.add_argument(flag, **kwargs)
    return parser
