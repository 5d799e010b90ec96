"""Maintenance queries over the retail datasets in a data directory.

The source datasets are never modified. Tables are written to and read from a scratch warehouse.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.columns import DATA_FILE
from lakekit.maintenance.layout import cluster
from lakekit.maintenance.stats import file_ranges
from lakekit.retail import RUN_TIME
from lakekit.sources.table import VersionedTable
from lakekit.sources.warehouse import Warehouse

CLUSTER_COLUMNS = ("merchant_id", "transaction_date")
MIN_FILES = 16


def _build_clustered_table(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> VersionedTable:
    table = Warehouse.scratch(spark, "maintenance").adopt(
        data_dir, "transactions_silver", RUN_TIME
    )
    cluster(table, columns, min_files=MIN_FILES, at=RUN_TIME)
    return table


def clustered_transactions(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CLUSTER_COLUMNS
) -> DataFrame:
    """Return all transaction versions after clustering, each with its data file name."""
    df = _build_clustered_table(spark, data_dir, columns).read(with_file=True)
    return df.withColumn("file_name", F.substring_index(DATA_FILE, "/", -1)).drop(
        DATA_FILE
    )


def clustered_file_ranges(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CLUSTER_COLUMNS
) -> DataFrame:
    """Return per-file min/max values of the clustering columns for the clustered transactions."""
    return file_ranges(_build_clustered_table(spark, data_dir, columns), columns)
