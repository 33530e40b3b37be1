import os
from pathlib import Path

import pytest

from frota.session import build_session
from frota.sources.lake import Lake
from tests import odd_rows
from tests.support import (
    LARGE_DATA_CONF,
    Scenario,
    read_rows,
    session_with_conf,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # The suite runs thousands of tiny jobs, so JIT optimization and checksums are not worth the overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("frota-tests", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that forces all large-data code paths and uses a non-UTC time zone."""
    return session_with_conf(spark, LARGE_DATA_CONF)


@pytest.fixture(params=["spark", "strained"])
def either(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(data_dir, tmp_path_factory):
    """Write the smallest dataset plus edge cases, skewed so a third of the rows duplicate one row."""
    tables = {
        name: odd_rows.add_edge_case_rows(name, read_rows(data_dir / "sf0.001", name))
        for name in odd_rows.EDGE_CASE_ROWS
    }
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="session")
def scenarios(spark, strained, data_dir, odd_tables):
    return {
        "usual": Scenario(spark, str(data_dir / "sf0.01")),
        "odd": Scenario(strained, odd_tables),
    }


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
