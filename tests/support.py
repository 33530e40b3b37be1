"""Test helpers for building input tables, running jobs and comparing results."""

import io
import math
import os
import re
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from frota import settings
from frota.plans.sql import build_statement
from frota.schemas import INPUT_TABLES
from frota.sources.lake import Lake
from frota.sources.run_log import RunLog

LARGE_DATA_CONF = {
    settings.ROWS_PER_TASK.key: 3,
    settings.NAMES_PER_TILE.key: 12,
    settings.TEXTS_PER_BUCKET.key: 2,
    settings.SMALL_INPUT_BYTES.key: 0,
    settings.MONTH_LABELS.key: 9,
    settings.WHOLE_FILE_BYTES.key: 300,
    settings.BUCKET_BYTES.key: 8_000,
    settings.DENSE_LEVELS.key: 14,
    settings.BOUNDS_PER_SCORE.key: 0,
    settings.APPENDS_PER_MERGE.key: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}


class Scenario(NamedTuple):
    spark: SparkSession
    source: str


def session_with_conf(spark: SparkSession, overrides: dict) -> SparkSession:
    session = spark.newSession()
    for key, value in overrides.items():
        session.conf.set(key, str(value))
    return session


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp. Tests represent all timestamps as naive UTC datetimes."""
    return datetime.fromisoformat(text)


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name])), path
    )


def write_tables(source_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    for table_name in INPUT_TABLES:
        write_table(
            source_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(source_dir)


def write_landing_files(landing_dir: Path, files: list[dict]) -> str:
    """Write each ``landed_files`` row to a file and set its modification time."""
    for file in files:
        path = landing_dir / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_text"].encode())
        micros = (file["modified_at"] - parse_timestamp("1970-01-01")) // timedelta(
            microseconds=1
        )
        os.utime(path, ns=(micros * 1000, micros * 1000))
    return str(landing_dir)


def _plain(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def records(table: DataFrame | pa.Table) -> list[dict]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        {name: _plain(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def read_rows(source: Path | str, table_name: str) -> list[dict]:
    return records(pq.read_table(f"{source}/{table_name}.parquet"))


def run_sql(source: str, query: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_name in INPUT_TABLES:
            connection.read_parquet(f"{source}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()


def run_reference_sql(source: str, query_name: str) -> pa.Table:
    return run_sql(source, build_statement(query_name))


def sorted_rows(rows: DataFrame | pa.Table | list) -> list[tuple]:
    """Sort rows by non-float columns first so that rounding errors do not affect the order."""

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value:.5e}" if isinstance(value, float) else "" for value in row
        ]

    rows = records(rows) if isinstance(rows, DataFrame | pa.Table) else rows
    return sorted(
        (tuple(r.values() if isinstance(r, dict) else r) for r in rows), key=sort_key
    )


def assert_same_rows(actual, expected) -> None:
    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-8) or (a != a and b != b)
        return a == b

    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def submit_cases(request, run_case: Callable) -> dict[tuple, Future]:
    """Run ``run_case(name, scenario)`` concurrently for all selected test cases in a module.

    Small jobs are dominated by Spark query planning, so this is much faster than a serial run.
    """
    pool = ThreadPoolExecutor(6)
    request.addfinalizer(lambda: pool.shutdown(cancel_futures=True))
    cases = dict.fromkeys(
        (item.callspec.params["name"], item.callspec.params["scenario"])
        for item in request.session.items
        if item.module is request.module and "scenario" in item.fixturenames
    )
    return {case: pool.submit(run_case, *case) for case in cases}


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan with untruncated metadata."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def max_method_bytecode_size(df: DataFrame) -> int:
    """Return the bytecode size of the largest generated method. The JIT limit is 8,000 bytes."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as codegen_output:
        df.explain("codegen")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output.getvalue()))
    )


def record_calls(monkeypatch, target, name: str) -> list[tuple]:
    """Spy on a function and return a list that collects the positional arguments of each call."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def logged_statuses(lake: Lake) -> list[tuple[str, str]]:
    """Return ``(job, status)`` for each finished run, ordered by start time."""
    finished_df = (
        RunLog(lake).read().where("ended_at IS NOT NULL").orderBy("started_at")
    )
    return [(row["job"], row["status"]) for row in finished_df.collect()]
