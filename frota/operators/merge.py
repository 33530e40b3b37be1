"""Upserts into partitioned lake tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frota.operators.joins import lookup
from frota.settings import APPENDS_PER_MERGE, BUCKET_BYTES
from frota.sources.lake import Lake, CommitMarkers
from frota.sources.scratch import staged_table

BUCKET = "bucket"


def get_partition_values(df: DataFrame, partition_by: str) -> list:
    """Collect the distinct partition values. There is one per directory, so the result is small."""
    return [value for (value,) in df.select(partition_by).distinct().collect()]


def upsert(
    lake: Lake, table: str, changes: DataFrame, keys: Sequence[str], partition_by: str
) -> DataFrame:
    """Upsert ``changes`` by key and return the updated table.

    Only the affected partitions are rewritten, and they are committed atomically, so an
    interrupted upsert leaves the table unchanged. ``changes`` must have unique, non-null keys
    and is read several times.
    """
    if not lake.exists(table):
        return lake.replace(table, changes, partition_by)
    existing, keys = lake.read(table), list(keys)
    affected = changes.select(partition_by)
    if partition_by not in keys:
        affected = affected.union(
            existing.join(changes, keys, "left_semi").select(partition_by)
        )
    partitions = get_partition_values(affected, partition_by)
    unchanged = lake.read_partitions(table, partitions).join(changes, keys, "left_anti")
    merged = unchanged.unionByName(changes).select(*existing.columns)
    return lake.replace_partitions(table, merged, partition_by, partitions)


def write_changed_partitions(
    lake: Lake,
    table: str,
    existing: DataFrame,
    desired: DataFrame,
    keys: Sequence[str],
    partition_by: str,
    markers: CommitMarkers | None = None,
) -> DataFrame:
    """Replace ``existing``, a subset of the table, with ``desired``. Keys must be unique in both.

    Only the partitions in which the two differ are rewritten.
    """
    signed = desired.selectExpr("*", "1 AS _sign").unionByName(
        existing.selectExpr("*", "-1 AS _sign")
    )
    net_counts = signed.groupBy(desired.columns).agg(F.sum("_sign").alias("_sign"))
    changes = staged_table(net_counts.filter("_sign != 0"))
    partitions = get_partition_values(changes, partition_by)
    unchanged = lake.read_partitions(table, partitions).join(
        changes, list(keys), "left_anti"
    )
    merged = changes.filter("_sign > 0").drop("_sign").unionByName(unchanged)
    return lake.replace_partitions(table, merged, partition_by, partitions, markers)


def append_partials(
    lake: Lake,
    table: str,
    partials: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    markers: CommitMarkers,
) -> None:
    """Append partial results to a merge-on-read table, unless it already has these commit markers.

    Readers must apply ``combine``. This suits keys without locality, which would affect every
    bucket. Existing data is rewritten only when enough appends accumulate to trigger compaction.
    """
    if lake.has_marks(table, markers):
        return
    version = lake.version(table)
    if version and len(version.folders) > APPENDS_PER_MERGE.get(lake.spark):
        lake.replace(
            table, combine(lake.read(table).unionByName(partials)), marks=markers
        )
    else:
        lake.append(table, partials, markers)


def upsert_if_newer(
    lake: Lake,
    table: str,
    batch: DataFrame,
    keys: Sequence[str],
    time_col: str,
    partition_by: str,
) -> DataFrame:
    """Insert a batch's new keys and update existing rows where the batch is strictly newer.

    Returns the updated table with ``merge_action``: inserted, updated or kept. The upsert is
    idempotent: replaying the same batch leaves every row unchanged.
    """
    if partition_by in keys:
        batch = staged_table(batch)
        existing = lake.read_partitions(
            table, get_partition_values(batch, partition_by)
        )
    else:
        existing = lake.read(table)
    existing_times = existing.select(*keys, F.col(time_col).alias("_stored"))
    action = (
        F.when(F.col("_stored").isNull(), "inserted")
        .when(F.col(time_col) > F.col("_stored"), "updated")
        .alias("merge_action")
    )
    with_action = lookup(batch, existing_times, keys).select(*batch.columns, action)
    changes = staged_table(with_action.filter(F.col("merge_action").isNotNull()))
    merged = upsert(lake, table, changes.drop("merge_action"), keys, partition_by)
    actions = changes.select(*keys, "merge_action")
    return lookup(merged, actions, keys).fillna("kept", "merge_action")


def merge_partials(
    lake: Lake,
    table: str,
    partials: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    bucket_key: Column,
    markers: CommitMarkers,
) -> list[int]:
    """Merge partial results into the table, unless it already has these commit markers.

    ``combine`` reduces existing and new rows to one per key. The table is bucketed by
    ``bucket_key``, an integer that depends only on a row's key. Only buckets with new rows are
    read and rewritten, and their IDs are returned. When the table exceeds its target bucket size,
    it is fully rewritten into at least twice as many buckets.
    """
    prev_markers = lake.marks(table)
    if lake.has_marks(table, markers):
        return prev_markers["touched"]
    full_buckets = lake.stored_bytes(table) // BUCKET_BYTES.get(lake.spark)
    num_buckets = max(prev_markers.get("buckets", 1), 2 ** full_buckets.bit_length())
    bucket = F.pmod(bucket_key, F.lit(num_buckets)).cast("int")

    affected_buckets = list(range(num_buckets))
    if num_buckets > 1 and num_buckets == prev_markers["buckets"]:
        partials = staged_table(partials)
        affected_buckets = get_partition_values(
            partials.withColumn(BUCKET, bucket), BUCKET
        )
    if lake.exists(table):
        partials = partials.unionByName(
            lake.read_partitions(table, affected_buckets).drop(BUCKET)
        )
    combined = combine(partials).withColumn(BUCKET, bucket)
    markers = {**markers, "buckets": num_buckets, "touched": affected_buckets}
    lake.replace_partitions(
        table,
        combined,
        BUCKET,
        affected_buckets,
        markers,
        shuffle=len(affected_buckets) > 1,
    )
    return affected_buckets
