"""Tests for lake tables, the run log and the shared scratch directory."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from frota import settings
from frota.operators.merge import merge_partials, upsert
from frota.plans import operations, upkeep
from frota.sources.lake import Lake
from frota.sources.run_log import RunLog, logged_run
from frota.sources.scratch import (
    new_scratch_path,
    get_scratch_dir,
    create_small_dataframe,
)
from frota.sources.tables import read_table
from tests.odd_rows import run_log_row
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    logged_statuses,
    session_with_conf,
    write_tables,
)

TABLE = "silver.things"
SCHEMA = "key string, day date"
MONDAY = date(2025, 9, 1)
TUESDAY = date(2025, 9, 2)
FRIDAY = date(2025, 9, 5)


def create_test_df(lake, *rows):
    return create_small_dataframe(lake.spark, rows, SCHEMA)


def test_replace_overwrites_rows_schema_and_partitions(lake):
    before_df = lake.replace(
        TABLE, create_test_df(lake, ("a", MONDAY), ("b", None)), "day"
    )
    lake.replace(TABLE, lake.spark.range(2))
    assert_same_rows(lake.read(TABLE), [(0,), (1,)])
    assert_same_rows(lake.spark.table(TABLE), [(0,), (1,)])
    assert_same_rows(before_df, [("a", MONDAY), ("b", None)])
    assert lake.tables() == [TABLE]
    assert len(lake.superseded_folders(TABLE)) == 1


def test_sql_readers_see_only_current_version(lake):
    other_session = lake.spark.newSession()
    for day in (MONDAY, TUESDAY, FRIDAY):
        lake.replace(TABLE, create_test_df(lake, ("a", day), ("b", None)), "day")
        assert_same_rows(other_session.table(TABLE), [("a", day), ("b", None)])
    upsert(lake, TABLE, create_test_df(lake, ("c", MONDAY)), ["key"], "day")
    assert_same_rows(
        lake.spark.table(TABLE), [("a", FRIDAY), ("b", None), ("c", MONDAY)]
    )
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        lake.spark.read.parquet(lake.path(TABLE))


def test_failed_write_leaves_table_unchanged(lake):
    lake.replace(TABLE, lake.spark.range(2))
    failing_df = lake.spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(Exception, match="is not true"):
        lake.replace(TABLE, failing_df)
    assert lake.superseded_folders(TABLE) == []
    assert_same_rows(lake.read(TABLE), [(0,), (1,)])
    assert_same_rows(lake.spark.table(TABLE), [(0,), (1,)])


def test_append_accumulates_rows_and_enforces_schema(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/odd [name] {{a}}+=1")
    for batch_id in range(5):
        lake.append(
            TABLE, spark.range(batch_id, batch_id + 1, 1, 1), {"batch": batch_id}
        )
    assert lake.read(TABLE).count() == spark.table(TABLE).count() == 5
    assert lake.has_marks(TABLE, {"batch": 4}) and not lake.has_marks(
        TABLE, {"batch": 5}
    )
    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        lake.append(TABLE, create_test_df(lake))


def test_read_last_partition_prunes_other_partitions(lake):
    lake.replace(
        TABLE, create_test_df(lake, ("a", MONDAY), ("b", FRIDAY), ("c", None)), "day"
    )
    latest_df = lake.read_last_partition(TABLE)
    assert_same_rows(latest_df, [("b", FRIDAY)])
    assert len(latest_df.inputFiles()) == 1
    lake.replace(TABLE, create_test_df(lake), "day")
    assert lake.read_last_partition(TABLE).isEmpty()


def test_upsert_moves_key_and_rewrites_only_affected_partitions(lake):
    before_df = lake.replace(
        TABLE, create_test_df(lake, ("a", MONDAY), ("b", TUESDAY)), "day"
    )
    after_df = upsert(lake, TABLE, create_test_df(lake, ("a", FRIDAY)), ["key"], "day")
    assert_same_rows(after_df, [("a", FRIDAY), ("b", TUESDAY)])
    [unchanged_file] = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert f"day={TUESDAY}" in unchanged_file
    [superseded_dir] = lake.superseded_folders(TABLE)
    assert superseded_dir.endswith(f"day={MONDAY}")


def test_merge_partials_increases_bucket_count_and_is_idempotent(spark, tmp_path):
    session = session_with_conf(spark, {settings.BUCKET_BYTES.key: 8_000})
    lake = Lake(session, tmp_path)

    def sum_counts(df):
        return df.groupBy("id").agg(F.sum("seen").alias("seen"))

    def merge_batch(batch_id, num_keys):
        batch_df = session.range(num_keys).withColumn("seen", F.lit(1))
        return merge_partials(
            lake, TABLE, batch_df, sum_counts, F.col("id"), {"batch": batch_id}
        )

    assert merge_batch(0, 2_000) == [0]
    assert merge_batch(1, 1) == merge_batch(1, 1) == [0, 1]
    assert merge_batch(2, 1) == [0]
    assert_same_rows(lake.read(TABLE).groupBy("seen").count(), [(3, 1), (1, 1_999)])


def test_lake_tables_can_be_compacted_listed_and_queried(spark, lake):
    for batch_id in range(3):
        lake.append(TABLE, create_test_df(lake, ("a", MONDAY)), {"batch": batch_id})
    assert len(upkeep.compact_table(spark, lake.root, TABLE).inputFiles()) == 1
    assert lake.has_marks(TABLE, {"batch": 2})
    [table_info] = upkeep.lake_tables(spark, lake.root).collect()
    assert (table_info[:2], table_info["bytes"] > 0, len(table_info["superseded"])) == (
        (TABLE, 3),
        True,
        3,
    )
    sql = "SELECT count(*), (SELECT count(*) FROM obs_run_log) FROM silver.things"
    assert upkeep.query_lake(spark, lake.root, sql).first() == (3, 2)


def test_missing_tables_are_reported_by_name(lake):
    with pytest.raises(FileNotFoundError, match=TABLE):
        lake.read(TABLE)
    with pytest.raises(FileNotFoundError, match="raw_fipe.parquet"):
        read_table(lake.spark, lake.root, "raw_fipe")


def test_runs_are_logged_with_redacted_errors_and_can_be_monitored(spark, lake):
    with logged_run(spark, lake, "good"):
        pass
    with pytest.raises(KeyError), logged_run(spark, lake, "bad"):
        # The license plate is synthetic test data.
        raise KeyError("ZZZ-9999")
    assert logged_statuses(lake) == [("good", "SUCCESS"), ("bad", "FAILED")]
    errors_df = operations.run_states(spark, lake).select("job", "error_message")
    assert_same_rows(errors_df, [("good", None), ("bad", "KeyError: '[PLACA]'")])
    health_df = operations.job_health(
        spark, lake.root, parse_timestamp("2999-01-01")
    ).select("job", "health")
    assert_same_rows(health_df, [("good", "WARN"), ("bad", "FAIL")])


def test_run_log_is_partitioned_by_day_and_create_is_idempotent(spark, lake, tmp_path):
    records = [
        run_log_row("a", "RUNNING"),
        run_log_row("a", "SUCCESS"),
        run_log_row("b", None, started=None),
    ]
    operations.run_log_append(spark, write_tables(tmp_path, run_log=records), lake)
    log = RunLog(lake)
    log.create()
    assert log.read().count() == 3
    assert len(list(Path(log.path, "run_date=2025-11-30").glob("*.parquet"))) == 2


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster_session)
