"""Job monitoring based on the run log: run states, health, daily statistics and incidents."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.functions.dates import timestamp_literal, seconds_between, utc_date
from frota.functions.personal_data import redact
from frota.functions.text import normalize_whitespace
from frota.operators.ordered import OrderedGroups, exact_quantile, with_value_ranks
from frota.operators.projection import with_columns_evaluated_once
from frota.settings import DEFAULT_RUN_TIME
from frota.sources.lake import Lake, Output
from frota.sources.run_log import RunLog
from frota.sources.scratch import checkpoint
from frota.sources.tables import Source, read_table

ERROR = "error"
SUCCESS = "success"
RUNNING = "running"


def parse_run_states(records: DataFrame) -> DataFrame:
    """Return valid log records, normalizing both status naming conventions to ``run_state``."""
    status = F.lower(F.trim("status"))
    state = F.when(status == "failed", ERROR).otherwise(status)
    complete_records = records.dropna(subset=["run_id", "job", "started_at"])
    normalized = with_columns_evaluated_once(complete_records, run_state=state).drop(
        "status"
    )
    return normalized.filter(F.col("run_state").isin(ERROR, SUCCESS, RUNNING))


def fold_runs(stated: DataFrame) -> DataFrame:
    """Aggregate log records to one row per run, with state precedence error > success > running.

    Re-aggregating the output with later records gives the same result as aggregating all at once.
    """
    failed = F.col("run_state") == ERROR
    succeeded = F.col("run_state") == SUCCESS
    ended_at = F.when(
        F.bool_or(failed), F.max(F.when(failed, F.col("ended_at")))
    ).otherwise(F.max(F.when(succeeded, F.col("ended_at"))))
    state = (
        F.when(F.bool_or(failed), ERROR)
        .when(F.bool_or(succeeded), SUCCESS)
        .otherwise(RUNNING)
    )
    duration = seconds_between(F.min("started_at"), ended_at)
    return stated.groupBy("run_id").agg(
        F.min("job").alias("job"),
        state.alias("run_state"),
        F.min("started_at").alias("started_at"),
        ended_at.alias("ended_at"),
        F.when(duration >= 0, duration).alias("duration_s"),
        F.min("error_message").alias("error_message"),
    )


def run_log_append(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Append the source's run records to the lake's run log, creating it if needed.

    Start records are written first, so a monitor never sees a run's end before its start.
    """
    log = RunLog(Lake.open(spark, output))
    records = read_table(spark, source, "run_log")
    is_start = F.col("status").eqNullSafe("RUNNING")
    log.create()
    log.append(records.filter(is_start))
    log.append(records.filter(~is_start))
    return log.read()


def run_states(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the log's start and end records into one state per run."""
    return fold_runs(parse_run_states(read_table(spark, source, "run_log")))


def job_health(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    max_age_hours: float = 24,
) -> DataFrame:
    """Classify each job by its latest run: FAIL if failed, WARN if running or stale, else OK."""
    runs = run_states(spark, source).filter(
        F.col("started_at") <= timestamp_literal(run_time)
    )
    jobs = runs.groupBy("job").agg(
        F.max(F.struct("started_at", "run_id", "run_state")).alias("last"),
        F.max(F.when(F.col("run_state") == SUCCESS, F.col("started_at"))).alias(
            "last_success_at"
        ),
    )
    is_stale = F.col("last.started_at") < timestamp_literal(
        run_time - timedelta(hours=max_age_hours)
    )
    health = (
        F.when(F.col("last.run_state") == ERROR, "FAIL")
        .when((F.col("last.run_state") == RUNNING) | is_stale, "WARN")
        .otherwise("OK")
    )
    return jobs.select(
        "job",
        "last.run_id",
        "last.run_state",
        "last.started_at",
        health.alias("health"),
        "last_success_at",
    )


def job_daily_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute run counts and duration statistics of successful runs per job and UTC day."""
    state = F.col("run_state")
    runs = run_states(spark, source).select(
        "job",
        utc_date(F.col("started_at")).alias("run_date"),
        state,
        F.when(state == SUCCESS, F.col("duration_s")).alias("duration"),
    )
    return (
        with_value_ranks(runs, ["job", "run_date"], "duration")
        .groupBy("job", "run_date")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(state == ERROR).alias("failed_runs"),
            F.count_if(state == RUNNING).alias("unfinished_runs"),
            F.avg("duration").alias("mean_duration_s"),
            exact_quantile("duration", 0.95).alias("p95_duration_s"),
        )
    )


def failure_incidents(
    spark: SparkSession, source: Source, retries: int = 3
) -> DataFrame:
    """Group each job's consecutive failures into incidents; critical if all ``retries`` failed."""
    finished = run_states(spark, source).filter(F.col("run_state") != RUNNING)
    finished = checkpoint(finished.select("job", "run_id", "run_state", "started_at"))
    run_key = F.struct("started_at", "run_id")
    # Failures in one incident share the same next success, which precedes them in descending order.
    newest_first = OrderedGroups.of(
        finished, ["job"], [F.desc("started_at"), F.desc("run_id")]
    )
    runs = newest_first.last_before(
        "recovery", F.when(F.col("run_state") == SUCCESS, run_key)
    ).rows()
    incidents = runs.filter(F.col("run_state") == ERROR).groupBy("job", "recovery")
    return incidents.agg(
        F.min(run_key).alias("first"), F.count("*").alias("failed_runs")
    ).select(
        "job",
        F.col("first.run_id").alias("first_run_id"),
        F.col("first.started_at").alias("opened_at"),
        "failed_runs",
        F.col("recovery.started_at").alias("recovered_at"),
        seconds_between(F.col("first.started_at"), F.col("recovery.started_at")).alias(
            "outage_s"
        ),
        (F.col("failed_runs") > retries).alias("critical"),
    )


def failure_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Group failed runs by cause to show which fix would prevent the most failures.

    A ``cause`` is the full error message with PII redacted and each number replaced by ``#``.
    """
    failed_runs = run_states(spark, source).filter(F.col("run_state") == ERROR)
    cause = normalize_whitespace(
        F.regexp_replace(redact(F.col("error_message")), r"\d+", "#")
    )
    return failed_runs.groupBy(cause.alias("cause")).agg(
        F.count("*").alias("failed_runs"),
        F.count_distinct("job").alias("jobs"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )
