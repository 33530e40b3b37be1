"""Streaming alerts for failed, slow and stuck runs, based on run log records.

A run's records can arrive out of order and arbitrarily late, so each batch's runs are appended to
a table. Only those runs are re-evaluated, and only month partitions whose alerts change are
rewritten.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.functions.dates import timestamp_literal, seconds_between, utc_month
from frota.operators.merge import append_partials, write_changed_partitions
from frota.plans.operations import ERROR, RUNNING, SUCCESS, fold_runs, parse_run_states
from frota.settings import DEFAULT_RUN_TIME
from frota.sources.lake import Lake, CommitMarkers, Output
from frota.sources.run_log import logged_run
from frota.sources.scratch import staged_table
from frota.streaming.batches import (
    FILES_PER_BATCH,
    MicroBatch,
    run_stream_to_table,
    read_table_stream,
)

AGGREGATED_RUNS = "obs.folded_runs"
RUN_ALERTS = "obs.run_alerts"

_MONTH = "start_month"


@dataclass(frozen=True)
class AlertCheck:
    """Evaluates runs as of ``check_time`` against a duration limit of ``limit_s`` seconds."""

    check_time: datetime
    limit_s: float

    @property
    def marks(self) -> CommitMarkers:
        return {"check": repr(self)}

    def alert(self) -> Column:
        """Return a run's alert type, or null if no alert applies."""
        state = F.col("run_state")
        elapsed_s = seconds_between(
            F.col("started_at"), timestamp_literal(self.check_time)
        )
        return (
            F.when(state == ERROR, "failed")
            .when((state == SUCCESS) & (F.col("duration_s") > self.limit_s), "slow")
            .when((state == RUNNING) & (elapsed_s > self.limit_s), "stuck")
        )

    def apply(self, batch: MicroBatch) -> None:
        """Append a batch's runs and evaluate them together with their earlier records."""
        changed_runs = staged_table(fold_runs(batch.rows))
        append_partials(
            batch.lake, AGGREGATED_RUNS, changed_runs, fold_runs, batch.marks
        )
        self.publish(
            batch.lake,
            changed_runs if batch.lake.has_marks(RUN_ALERTS, self.marks) else None,
        )

    def publish(self, lake: Lake, changed_runs: DataFrame | None = None) -> DataFrame:
        """Refresh the alerts for ``changed_runs``, or for all runs if it is None."""

        def read_affected_rows(table: str) -> DataFrame:
            df = lake.read(table)
            return (
                df
                if changed_runs is None
                else df.join(changed_runs, "run_id", "left_semi")
            )

        evaluated_runs = fold_runs(read_affected_rows(AGGREGATED_RUNS)).withColumn(
            "alert", self.alert()
        )
        month = utc_month(F.col("started_at")).alias(_MONTH)
        columns = ("run_id", "job", "alert", "started_at", "duration_s", month)
        alerts = evaluated_runs.dropna(subset="alert").select(*columns)
        if not lake.exists(RUN_ALERTS):
            return lake.replace(RUN_ALERTS, alerts, _MONTH, self.marks)
        existing_alerts = read_affected_rows(RUN_ALERTS)
        return write_changed_partitions(
            lake, RUN_ALERTS, existing_alerts, alerts, ["run_id"], _MONTH, self.marks
        )


def stream_run_alerts(
    spark: SparkSession,
    arrivals: str,
    output: Output = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    limit_s: float = 3600,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain one alert per run that failed, exceeded ``limit_s`` or is stuck at ``run_time``."""
    check = AlertCheck(run_time, limit_s)
    with logged_run(spark, output, "stream_run_alerts") as lake:
        records = parse_run_states(
            read_table_stream(spark, arrivals, "run_log", files_per_batch)
        )
        records = records.withColumn("error_message", F.lit(None).cast("string"))
        run_stream_to_table(lake, RUN_ALERTS, records, check.apply)
        # A different limit or a later check time can trigger alerts even without new records.
        if not lake.has_marks(RUN_ALERTS, check.marks):
            check.publish(lake)
        return lake.read(RUN_ALERTS).drop(_MONTH)
