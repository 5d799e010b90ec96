"""Commands that describe, maintain, clone and restore tables."""

from argparse import Namespace

from lakekit.cli.command import argument, command, moment, print_record, print_report
from lakekit.maintenance.clones import clone
from lakekit.maintenance.job import MaintenancePolicy, maintain
from lakekit.maintenance.retention import DEFAULT_RETAIN_HOURS, vacuum
from lakekit.maintenance.stats import describe_tables
from lakekit.quality.profile import profile_numeric
from lakekit.sources.catalog import publish_view
from lakekit.sources.warehouse import Warehouse

_TABLE = argument("table")
_TABLES = argument("tables", nargs="+")
_RETENTION_ARG = argument("--retain-hours", type=float, default=DEFAULT_RETAIN_HOURS)


@command("adopt", _TABLE, argument("path"))
def _adopt(warehouse: Warehouse, options: Namespace) -> None:
    """Register existing Parquet files as a table without copying them."""
    warehouse.table(options.table).adopt(options.path)


@command("profile", _TABLE)
def _profile(warehouse: Warehouse, options: Namespace) -> None:
    """Print summary statistics for a table's numeric columns."""
    print_report(profile_numeric(warehouse.read(options.table)))


@command("history", _TABLE, argument("--limit", type=int, default=10))
def _history(warehouse: Warehouse, options: Namespace) -> None:
    """Print a table's recent version history."""
    print_report(warehouse.table(options.table).history(options.limit))


@command("stats", _TABLES)
def _stats(warehouse: Warehouse, options: Namespace) -> None:
    """Print each table's location, age, size and properties."""
    print_report(describe_tables([warehouse.table(name) for name in options.tables]))


@command(
    "maintain", _TABLES, argument("--cluster-by", nargs="+", default=()), _RETENTION_ARG
)
def _maintain(warehouse: Warehouse, options: Namespace) -> None:
    """Compact or cluster tables, expire their old versions and print their statistics."""
    policy = MaintenancePolicy(options.cluster_by, options.retain_hours)
    print_report(maintain(warehouse, dict.fromkeys(options.tables, policy)))


@command("vacuum", _TABLE, _RETENTION_ARG, argument("--dry-run", action="store_true"))
def _vacuum(warehouse: Warehouse, options: Namespace) -> None:
    """Expire a table's old versions and save a list of unreferenced files."""
    report = vacuum(
        warehouse.table(options.table), options.retain_hours, dry_run=options.dry_run
    )
    file_summary = {"released": report.released, "listing": report.listing}
    print_record({"expired": list(report.expired), **file_summary})


@command(
    "restore", _TABLE, argument("--version", type=int), argument("--as-of", type=moment)
)
def _restore(warehouse: Warehouse, options: Namespace) -> None:
    """Restore an earlier version of a table by committing it as a new version."""
    if options.version is None and options.as_of is None:
        raise SystemExit("restore needs --version or --as-of")
    warehouse.table(options.table).restore(options.version, options.as_of)


@command(
    "clone",
    argument("source"),
    argument("target"),
    argument("--deep", action="store_true"),
)
def _clone(warehouse: Warehouse, options: Namespace) -> None:
    """Clone a table. Deep clones copy data files; shallow clones reference their directories."""
    clone(
        warehouse.table(options.source), warehouse.table(options.target), options.deep
    )


@command("publish", _TABLES, argument("--schema", required=True))
def _publish(warehouse: Warehouse, options: Namespace) -> None:
    """Publish each table's latest version as a SQL view in a Spark catalog schema."""
    for name in options.tables:
        publish_view(warehouse.table(name), options.schema)


COMMANDS = (
    _adopt,
    _profile,
    _history,
    _stats,
    _maintain,
    _vacuum,
    _restore,
    _clone,
    _publish,
)
