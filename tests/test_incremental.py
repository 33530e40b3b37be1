"""Tests that incremental refresh matches a full reload as files are added, modified and deleted."""

from pathlib import Path

import pytest

from frota.plans.bronze import FEEDS, PRICES
from frota.plans.incremental import incremental_refresh
from frota.plans.silver import SILVER_PRICES
from frota.sources.lake import Lake
from tests.brute_force import files as slow
from tests.odd_rows import file_row
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    write_landing_files,
    write_tables,
)

PRICE_HEADER = "marca,modelo,valor,data_consulta\n"
THEFT_HEADER = "marca,modelo_susep,indice_roubo_percentual,data_extracao\n"

JULY_PRICE_FILE = file_row(
    "fipe/july.csv", PRICE_HEADER + "Fiat,Uno,1,julho 2025\nshort", "2025-07-02"
)
AUGUST_PRICE_FILE = file_row(
    "fipe/august.csv", PRICE_HEADER + "Fiat,Uno,2,agosto 2025", "2025-08-02"
)
CORRECTED_PRICE_FILE = file_row(
    "fipe/august.csv", PRICE_HEADER + "Fiat,Uno,3,agosto 2025", "2025-08-20"
)
OLD_THEFT_FILE = file_row(
    "susep/a.csv", THEFT_HEADER + "FIAT,UNO,1.5,2025-07-01 00:00:00", "2025-07-02"
)
NEW_THEFT_FILE = file_row(
    "susep/b.csv", THEFT_HEADER + "FIAT,UNO,9,2025-08-01 00:00:00", "2025-07-03"
)
QUOTE_FILE = file_row("seguros/a.csv", "modelo,valor_seguro\nUno,100", "2020-01-01")


def build_expected_gold(files: list[dict], scratch_dir: Path):
    bronze_tables = {f"raw_{feed.name}": slow.load(files, feed) for feed in FEEDS}
    return run_reference_sql(write_tables(scratch_dir, **bronze_tables), "vehicle_360")


@pytest.fixture
def refresh(spark, lake, tmp_path_factory):
    def refresh_and_verify(*files):
        gold_df = incremental_refresh(
            spark, write_landing_files(tmp_path_factory.mktemp("landing"), files), lake
        )
        assert_same_rows(
            gold_df, build_expected_gold(files, tmp_path_factory.mktemp("bronze"))
        )
        for feed in FEEDS:
            bronze_df = lake.read(feed.table).drop("file_path", "semana_arquivo")
            assert_same_rows(bronze_df, slow.load(files, feed))

    return refresh_and_verify


def test_refresh_handles_added_modified_and_deleted_files(refresh, lake):
    def get_data_files(*tables):
        return {path for table in tables for path in lake.read(table).inputFiles()}

    refresh()
    refresh(JULY_PRICE_FILE, OLD_THEFT_FILE)
    initial_files = get_data_files(PRICES.table, SILVER_PRICES)
    refresh(
        JULY_PRICE_FILE, OLD_THEFT_FILE, AUGUST_PRICE_FILE, NEW_THEFT_FILE, QUOTE_FILE
    )
    refresh(JULY_PRICE_FILE, OLD_THEFT_FILE, CORRECTED_PRICE_FILE)
    assert initial_files < get_data_files(PRICES.table, SILVER_PRICES)
    assert lake.read(PRICES.quarantine).count() == 1
    versions = list(map(lake.version, lake.tables()))
    refresh(JULY_PRICE_FILE, OLD_THEFT_FILE, CORRECTED_PRICE_FILE)
    assert versions == list(map(lake.version, lake.tables()))


def test_file_deleted_after_failed_run_leaves_no_stale_rows(refresh, monkeypatch):
    original_publish = Lake._publish

    def publish_and_crash(lake, table, *args):
        result = original_publish(lake, table, *args)
        if table == SILVER_PRICES:
            raise OSError("made-up crash")
        return result

    refresh(JULY_PRICE_FILE)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Lake, "_publish", publish_and_crash)
        refresh(JULY_PRICE_FILE, AUGUST_PRICE_FILE, NEW_THEFT_FILE)
    refresh(JULY_PRICE_FILE, NEW_THEFT_FILE)
