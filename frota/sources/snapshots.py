"""Timestamped CSV snapshots, the exchange format between extraction, users and the bronze layer."""

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from frota.functions.dates import as_utc
from frota.sources.filesystem import FileSystem

# Matches the staging directory of a snapshot that is still being written.
STAGING_NAME_PATTERN = r"_draft-[0-9a-f]{32}"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    # Keep part files small enough for the loaders to read without splitting.
    "maxRecordsPerFile": 200_000,
}


def timestamped_name(prefix: str, ts: datetime) -> str:
    return f"{prefix}_{as_utc(ts):%Y%m%d_%H%M%S}.csv"


def next_available_timestamp(
    fs: FileSystem, folder: str, prefix: str, ts: datetime
) -> datetime:
    """Return the first second at or after ``ts`` whose snapshot name is unused in ``folder``."""
    while fs.exists(f"{folder}/{timestamped_name(prefix, ts)}"):
        ts += timedelta(seconds=1)
    return ts


def write_snapshot(df: DataFrame, folder: str, prefix: str, ts: datetime) -> str:
    """Write a new ``<prefix>_YYYYMMDD_HHMMSS.csv`` snapshot to ``folder`` and return its path.

    A snapshot is a directory of part files, written in parallel and each with a header; sort order
    is preserved across them. It is renamed into place once complete and is immutable afterwards.
    """
    fs = FileSystem(df.sparkSession, folder)
    staging_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    df.write.options(**_CSV_OPTIONS).csv(staging_path)
    path = f"{folder}/{timestamped_name(prefix, next_available_timestamp(fs, folder, prefix, ts))}"
    fs.publish(staging_path, path)
    return path
