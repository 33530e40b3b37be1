"""Lake maintenance: table inventory, ad hoc SQL and small-file compaction."""

from pyspark.sql import DataFrame, SparkSession

from frota.sources.lake import Lake
from frota.sources.run_log import RunLog, logged_run
from frota.sources.scratch import create_small_dataframe


def lake_tables(spark: SparkSession, lake: Lake | str) -> DataFrame:
    """List every published table with its row count, size in bytes and superseded folders."""
    lake = Lake.open(spark, lake)
    rows = [
        (
            name,
            lake.read(name).count(),
            lake.stored_bytes(name),
            lake.superseded_folders(name),
        )
        for name in lake.tables()
    ]
    schema = "table string, row_count bigint, bytes bigint, superseded array<string>"
    return create_small_dataframe(spark, rows, schema)


def query_lake(spark: SparkSession, lake: Lake | str, sql: str) -> DataFrame:
    """Register the lake's tables in the session catalog and run a Spark SQL query.

    The run log is available as the ``obs_run_log`` view.
    """
    lake = Lake.open(spark, lake)
    for name in lake.tables():
        lake.register(name)
    run_log = RunLog(lake)
    if lake.files.exists(run_log.path):
        run_log.read().createOrReplaceTempView("obs_run_log")
    return spark.sql(sql)


def compact_table(spark: SparkSession, lake: Lake | str, table: str) -> DataFrame:
    """Compact a table's small files. Run this between runs of the stream that writes to it."""
    with logged_run(spark, lake, "compact_table") as lake:
        df, version = lake.read(table), lake.version(table)
        df = df if version.partition_by else df.hint("rebalance")
        return lake.replace(table, df, version.partition_by, version.marks)
