"""Append-only log of job start times and outcomes."""

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from frota.functions.dates import as_utc, utc_date
from frota.functions.personal_data import redact_message
from frota.schemas import DATE, RUN_LOG
from frota.settings import shuffle_partitions
from frota.sources.filesystem import escape_glob
from frota.sources.lake import Lake, Output
from frota.sources.scratch import create_small_dataframe

TABLE = "obs.run_log"
STORED_SCHEMA = StructType([*RUN_LOG.fields, StructField("run_date", DATE)])


class RunLog:
    """A lake's run log, stored as plain Parquet and partitioned by each run's UTC start date."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.path = lake.path(TABLE)

    def create(self) -> None:
        """Create the namespace and an empty table if they do not exist."""
        self.lake.create_namespaces("obs")
        empty_df = create_small_dataframe(self.lake.spark, [], STORED_SCHEMA)
        empty_df.write.mode("ignore").partitionBy("run_date").parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Append a batch without changing existing records. Appends must not run concurrently."""
        dated_df = df.to(RUN_LOG).withColumn("run_date", utc_date(F.col("started_at")))
        # Even a small batch spans many date partitions, which should be written in parallel.
        num_tasks = shuffle_partitions(self.lake.spark)
        output_df = dated_df.withColumn("part", F.spark_partition_id())
        output_df = output_df.repartitionByRange(num_tasks, "run_date", "part").drop(
            "part"
        )
        output_df.write.mode("append").partitionBy("run_date").parquet(self.path)

    def record(
        self,
        run_id: str,
        job: str,
        status: str,
        started_at: datetime,
        error: str | None = None,
    ) -> None:
        """Append one record. Error messages are redacted because they may contain row data.

        This does not launch a Spark job, so any number of jobs can log concurrently, and a failure
        is recorded even if the application has lost its executors.
        """
        started_at = as_utc(started_at)
        ended_at = None if status == "RUNNING" else datetime.now(UTC)
        values = (
            run_id,
            job,
            status,
            started_at,
            ended_at,
            error and redact_message(error),
        )
        buffer = io.BytesIO()
        pq.write_table(
            pa.table([[value] for value in values], to_arrow_schema(RUN_LOG)), buffer
        )
        path = f"{self.path}/run_date={started_at.date()}/part-{uuid.uuid4()}.parquet"
        self.lake.files.publish_bytes(path, buffer.getvalue())

    def read(self) -> DataFrame:
        """Read all records. Filter on ``run_date`` for partition pruning."""
        return self.lake.spark.read.schema(STORED_SCHEMA).parquet(
            escape_glob(self.path)
        )


@contextmanager
def logged_run(spark: SparkSession, output: Output, job: str) -> Iterator[Lake]:
    """Open the output lake and record the block's start, outcome and any error in its run log."""
    lake = Lake.open(spark, output)
    log = RunLog(lake)
    run_id = str(uuid.uuid4())
    started_at = datetime.now(UTC)
    log.record(run_id, job, "RUNNING", started_at)
    try:
        yield lake
    except Exception as error:
        log.record(
            run_id, job, "FAILED", started_at, f"{type(error).__name__}: {error}"
        )
        raise
    log.record(run_id, job, "SUCCESS", started_at)
