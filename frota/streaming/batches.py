"""Helpers for reading file streams and applying each micro-batch to lake tables exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from frota.schemas import INPUT_TABLES
from frota.settings import is_local, session_defaults
from frota.sources.filesystem import escape_glob
from frota.sources.lake import Lake, CommitMarkers
from frota.sources.scratch import create_small_dataframe

FILES_PER_BATCH = 1000

# Use RocksDB to keep state on executor disks instead of the heap, unless the session overrides it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream.

    Spark replays the last batch after a crash. Each table is committed with the batch's commit
    markers (``marks``), so a replay can tell which tables already contain the batch.
    """

    lake: Lake
    rows: DataFrame
    marks: CommitMarkers

    def is_new_to(self, table: str) -> bool:
        """Return True if this batch has not been committed to the table yet."""
        return not self.lake.has_marks(table, self.marks)


def read_table_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files in a directory using an input table's schema."""
    return read_file_stream(spark, input_dir, INPUT_TABLES[table], files_per_batch)


def read_file_stream(
    spark: SparkSession, input_dir: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files in a directory, regardless of their age.

    The default ``maxFileAge`` would skip files more than a week older than the newest file.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(escape_glob(input_dir))


def run_stream_to_table(
    lake: Lake,
    table: str,
    stream: DataFrame,
    batch_handler: Callable[[MicroBatch], None],
    output_mode: str = "append",
) -> DataFrame:
    """Apply all available data to a table in micro-batches and return the stored table.

    The checkpoint is stored under the table's path, so the next run resumes its progress and state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(MicroBatch(lake, batch_df, {"batch": batch_id}))

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{lake.path(table)}/_stream")
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
    )
    with session_defaults(lake.spark, _stream_defaults(lake.spark)):
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
    if not lake.exists(table):
        process_batch(create_small_dataframe(lake.spark, [], stream.schema), -1)
    return lake.read(table)


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    # Spark lists every file in a batch again, by default with one task per file.
    cores = str(spark.sparkContext.defaultParallelism)
    defaults = _STATE_DEFAULTS | {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores
    }
    if is_local(spark):
        # Every batch commits each state partition; the default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = cores
    return defaults
