"""Maintenance job: compact or cluster, vacuum and collect statistics for each table in turn."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from lakekit.functions.times import utc_now
from lakekit.maintenance.layout import cluster, compact
from lakekit.maintenance.retention import DEFAULT_RETAIN_HOURS, vacuum
from lakekit.maintenance.stats import STATS_SCHEMA, table_stats
from lakekit.sources.datasets import create_summary_df
from lakekit.sources.table import VersionedTable
from lakekit.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT_SCHEMA = f"""
    {STATS_SCHEMA}, files_before bigint, bytes_before bigint, versions_expired int,
    files_deleted bigint, files_released bigint, freed_listing string
"""


@dataclass(frozen=True)
class MaintenancePolicy:
    """Maintenance settings for one table. Without `cluster_by`, it is compacted, not clustered."""

    cluster_by: Sequence[str] = ()
    retain_hours: float = DEFAULT_RETAIN_HOURS


class MaintenanceError(Exception):
    """Raised when maintenance of a table fails. The remaining tables are not processed."""


def maintain(
    warehouse: Warehouse,
    policies: Mapping[str, MaintenancePolicy],
    at: datetime | None = None,
) -> DataFrame:
    """Maintain the tables in `policies`, in order, and return one report row per table."""
    at = at or utc_now()
    reports = []
    for name, policy in policies.items():
        try:
            reports.append(_maintain_table(warehouse.table(name), policy, at))
        except Exception as error:
            raise MaintenanceError(
                f"the maintenance of {name} failed: {error}"
            ) from error
        log.info("maintained %s: %s", name, reports[-1])
    return create_summary_df(warehouse.spark, reports, REPORT_SCHEMA)


def _maintain_table(
    table: VersionedTable, policy: MaintenancePolicy, at: datetime
) -> dict:
    if policy.cluster_by:
        layout_report = cluster(table, policy.cluster_by, at=at)
    else:
        layout_report = compact(table, at=at)
    vacuum_report = vacuum(table, policy.retain_hours, at)
    return {
        **table_stats(table),
        "files_before": layout_report.files_before,
        "bytes_before": layout_report.bytes_before,
        "versions_expired": len(vacuum_report.expired),
        "files_deleted": vacuum_report.deleted,
        "files_released": vacuum_report.released,
        "freed_listing": vacuum_report.listing,
    }
