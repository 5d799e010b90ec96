"""Make this package available to Python code that runs on the executors."""

import gc
import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from lakekit.session import new_scratch_path
from lakekit.sources.storage import Storage

_ARCHIVE = "lakekit-code.zip"


def ship_package(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors, unless it has already been shipped."""
    package_dir = Path(__file__).resolve().parent
    already_shipped = any(
        path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles
    )
    # If the package is not a directory, it was already submitted as an archive.
    if already_shipped or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{new_scratch_path(spark, 'code')}/{_ARCHIVE}"
    storage = Storage(spark, path)
    storage.publish(path, buffer.getvalue())
    spark.sparkContext.addPyFile(storage.to_uri(storage.qualify(path)))


@cache
def freeze_imports() -> None:
    """Exclude the objects this process has loaded so far from future garbage collection.

    A Python worker runs garbage collection after every task, and rescanning the imported libraries
    takes longer than a short task itself.
    """
    gc.collect()
    gc.freeze()
