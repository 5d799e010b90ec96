"""Hash-based record fingerprints."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakekit.columns import named

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# Pin the serialization options so that fingerprints are stable across sessions.
_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": _TIME_FORMAT,
    "timestampNTZFormat": _TIME_FORMAT,
}


def fingerprint(columns: Iterable[str]) -> Column:
    """Return the hex SHA-256 of the columns, serialized in order as a compact JSON object.

    Null columns are omitted, so adding columns to a table does not change the fingerprints of
    existing rows. Timestamps are hashed at millisecond precision.
    """
    return F.sha2(F.to_json(F.struct(*map(named, columns)), _JSON_OPTIONS), 256)
