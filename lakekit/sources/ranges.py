"""Range-partition rows by key so that updating a subset of keys rewrites few files."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.session import CONCURRENT_WRITER_SETTINGS

RANGE_FOLDER = "_range"

# Maximum number of range directories per write. Larger writes put multiple files in each.
MAX_RANGES = 4096

# Avoid small files with a minimum partition size, and preserve the sort order on write.
RANGE_WRITE_CONFIG = {
    **CONCURRENT_WRITER_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4m",
}


def partition_by_range(
    rows: DataFrame, order: Sequence[Column], files: int | None = None
) -> DataFrame:
    """Range-partition and sort `rows` by `order`, adding a `_range` column.

    `files` sets the number of partitions. By default, it depends on the data size.
    """
    partitioned_df = (
        rows.repartitionByRange(files, *order)
        if files
        else rows.repartitionByRange(*order)
    )
    max_partitions = files or int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    range_id = F.floor(F.spark_partition_id() / ceil(max_partitions / MAX_RANGES))
    return partitioned_df.sortWithinPartitions(*order).withColumn(
        RANGE_FOLDER, range_id
    )
